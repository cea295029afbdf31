"""Mirror every table in a CDC stream, discovering tables and schemas automatically."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from sluiceway.concurrency import run_concurrently
from sluiceway.functions import json_values as json
from sluiceway.functions.arrays import let
from sluiceway.functions.sql import identifier, literal, struct_of
from sluiceway.operators import changes, codec, column_types
from sluiceway.operators.changes import SOURCE_TABLE_KEY
from sluiceway.operators.keyed import first_by_key
from sluiceway.schemas import LOG_ORDER
from sluiceway.sources.state import StateTable
from sluiceway.streaming.job import Locations, MicroBatchJob

# Sanity limit on total columns across all tables. A real database's stream would not exceed it.
MAX_COLUMNS = 100_000

_TABLE_SCHEMA = "schema_name STRING, table_name STRING"
_CHANGE = "_change"
_CHANGE_FIELDS = ("row_id", "lsn", "op", *LOG_ORDER)
_CHANGE_SCHEMA = """row_id BIGINT, lsn BIGINT, op STRING, appended_at TIMESTAMP, topic STRING,
    partition_no INT, log_offset BIGINT"""

TableName = tuple[str, str]
# Maps column names to SQL types, with ``id`` first and the rest sorted by name.
Layout = dict[str, str]


class TableMirror(MicroBatchJob):
    """Maintains a typed replica of every captured table in ``tables/<schema>.<table>``.

    A table is created on its first record. A column is added when a schema first declares it or a
    row first populates it. Each batch upserts only the changed rows. A table is rewritten only when
    a column's type widens, and is then rebuilt from the raw rows to avoid data loss.
    """

    def __init__(self, spark: SparkSession, locations: Locations):
        super().__init__(spark, locations)
        self.quarantine = self._quarantine()
        self._columns = StateTable(
            spark,
            f"{locations.state}/columns",
            f"{_TABLE_SCHEMA}, name STRING, sql_type STRING, since BIGINT",
            lambda rows: first_by_key(
                rows, [*SOURCE_TABLE_KEY, "name", "sql_type"], ["since"]
            ),
        )
        self._sent = StateTable(
            spark,
            f"{locations.state}/rows",
            f"{_TABLE_SCHEMA}, {_CHANGE_SCHEMA}, row STRING, days ARRAY<STRING>",
            lambda rows: changes.get_latest_changes(
                rows, [*SOURCE_TABLE_KEY, "row_id"]
            ),
        )
        self._tables: dict[tuple[TableName, str], StateTable] = {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        wrapped, unwrapped = (
            json.member("value", path) for path in ("$.payload.after", "$.after")
        )
        parsed = json.parse_json_strict("record_value")
        after_image = let(parsed, "value", f"coalesce({wrapped}, {unwrapped})")
        decoded = changes.decode_envelopes(stream, with_declared_columns=True)
        return decoded.withColumn("after", expr(f"if(op = 'd', NULL, {after_image})"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = codec.filter_valid(batch)
        raw_rows = events.selectExpr(
            *SOURCE_TABLE_KEY,
            *_CHANGE_FIELDS,
            "to_json(after) AS row",
            f"{column_types.DATE_COLUMNS_EXPR} AS days",
        )
        declared_columns = column_types.declarations(events).selectExpr(
            "*", f"{batch_id}L AS since"
        )
        changed_tables, *_ = run_concurrently(
            self.spark,
            lambda: set(
                _collect_bounded_catalog(raw_rows.select(*SOURCE_TABLE_KEY).distinct())
            ),
            lambda: self._sent.update(raw_rows, batch_id),
            lambda: self._columns.update(declared_columns, batch_id),
            lambda: self.quarantine.write(codec.filter_rejected(batch), batch_id),
        )
        catalog = _collect_bounded_catalog(self._columns.read(batch_id + 1))
        old_layouts = _build_layouts(
            [column for column in catalog if column.since < batch_id]
        )

        def sync_table(name: TableName, layout: Layout) -> None:
            table = self._table(name, layout)
            if (
                name in old_layouts
                and _stored(old_layouts[name]).items() <= _stored(layout).items()
            ):
                table.update(_to_typed_rows(raw_rows, name, layout), batch_id)
            else:
                table.replace(
                    _to_typed_rows(self._sent.read(batch_id + 1), name, layout),
                    batch_id,
                )

        tables_to_sync = [
            item
            for item in _build_layouts(catalog).items()
            if item[0] in changed_tables
        ]
        run_concurrently(
            self.spark, *(partial(sync_table, *item) for item in tables_to_sync)
        )

    def tables(self) -> dict[TableName, DataFrame]:
        """Return the current rows of each mirrored table, keyed by (schema, name)."""
        return {
            name: self._table(name, layout)
            .read()
            .filter(f"{_CHANGE}.op != 'd'")
            .drop(_CHANGE)
            for name, layout in _build_layouts(
                _collect_bounded_catalog(self._columns.read())
            ).items()
        }

    def _table(self, name: TableName, layout: Layout) -> StateTable:
        # The names come from input records, so escape them to prevent path traversal.
        folder = ".".join(
            quote(part, safe="").replace(".", "%2E") or "%" for part in name
        )
        columns = [
            f"{identifier(column)} {sql_type}"
            for column, (_, sql_type) in _stored(layout).items()
        ]
        schema = ", ".join([*columns, f"{_CHANGE} STRUCT<{_CHANGE_SCHEMA}>"])
        table = StateTable(
            self.spark,
            f"{self.locations.output}/tables/{folder}",
            schema,
            _get_latest_changes,
        )
        return self._tables.setdefault((name, schema), table)


def _collect_bounded_catalog(catalog: DataFrame) -> list[Row]:
    entries = catalog.take(MAX_COLUMNS + 1)
    if len(entries) > MAX_COLUMNS:
        raise ValueError(
            f"the stream has brought more than {MAX_COLUMNS} tables or columns"
        )
    return entries


def _build_layouts(catalog: list[Row]) -> dict[TableName, Layout]:
    layouts: dict[TableName, Layout] = {}
    for column in sorted(
        catalog, key=lambda column: (column.name != "id", column.name)
    ):
        layout = layouts.setdefault((column.schema_name, column.table_name), {})
        current_type = layout.get(column.name, column.sql_type)
        layout[column.name] = column_types.find_common_type(
            [current_type, column.sql_type]
        )
    return layouts


def _stored(layout: Layout) -> dict[str, tuple[str, str]]:
    """Map each stored column name to its source name and SQL type.

    Spark column names are case-insensitive, so collisions are resolved by appending underscores.
    """
    columns, used_names = {}, {"", _CHANGE}
    for source_name, sql_type in layout.items():
        name = source_name.replace("${", "$_{")
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns[name] = source_name, sql_type
    return columns


def _to_typed_rows(raw_rows: DataFrame, name: TableName, layout: Layout) -> DataFrame:
    """Filter ``raw_rows`` to one table and cast them to its storage schema."""

    def cast_column(source_name: str, sql_type: str) -> str:
        value = f"try_element_at(_fields, {literal(source_name)})"
        return column_types.cast_variant(
            value, sql_type, f"array_contains(days, {literal(source_name)})"
        )

    columns = _stored(layout)
    return (
        raw_rows.filter(
            f"schema_name = {literal(name[0])} AND table_name = {literal(name[1])}"
        )
        .selectExpr("*", f"{json.members('try_parse_json(row)')} AS _fields")
        .selectExpr(
            *(cast_column(*spec) for spec in columns.values()),
            struct_of(_CHANGE_FIELDS),
        )
        .toDF(*columns, _CHANGE)
    )


def _get_latest_changes(rows: DataFrame) -> DataFrame:
    with_metadata = rows.selectExpr("struct(*) AS stored", f"{_CHANGE}.*")
    return changes.get_latest_changes(with_metadata, ["row_id"]).select("stored.*")
