"""Decode and encode change data capture (CDC) event envelopes.

An envelope is ``{before, after, source: {schema, table, txId, lsn, ts_ms}, op, ts_ms}``, optionally
wrapped as ``{schema, payload}``. ``op`` is r (read), c, u or d, and ``after`` is the full new row.
Events with the same table, key and ``lsn`` are duplicates; deduplication keeps the first to arrive.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import DataFrame

from sluiceway.functions import json_values as json
from sluiceway.functions.arrays import let
from sluiceway.functions.sql import (
    evaluate_all_once,
    identifier,
    identifiers,
    literal,
    once,
    struct_of,
)
from sluiceway.functions.times import (
    time_from_millis,
    wall_time_from_millis,
    wall_time_to_timestamp,
)
from sluiceway.operators.keyed import first_by_key
from sluiceway.schemas import LOG_ORDER, empty_dataframe

TOPIC_PREFIX = "postgres-cdc"
# Matches topics named <prefix>.<schema>.<table>.
CHANGE_TOPIC_PATTERN = re.compile(r"[^.]+\.[^.]+\..+")

SOURCE_TABLE_KEY = ("schema_name", "table_name")
QUALIFIED_NAME_EXPR = "concat(schema_name, '.', table_name) AS source_table"
# The first event in this sort order determines the row's current state.
LATEST_CHANGE_ORDER = ("-lsn", *LOG_ORDER)

_EMBEDDED_SCHEMA = """STRUCT<fields ARRAY<STRUCT<field STRING, fields ARRAY<STRUCT<
    field STRING, type STRING, name STRING, parameters STRUCT<scale STRING>>>>>>"""
_DECLARED_COLUMNS_EXPR = """transform(
    filter(get(filter(_json.schema.fields, part -> part.field = 'after'), 0).fields,
           entry -> entry.field IS NOT NULL AND entry.type IS NOT NULL),
    entry -> struct(entry.field AS name, entry.type AS type, entry.name AS meaning,
                    try_cast(entry.parameters.scale AS INT) AS scale))"""


class ColumnType(Enum):
    """A captured column's type. Decimals are serialized as strings, timestamps as epoch millis."""

    TEXT = "STRING"
    INT = "INT"
    BIGINT = "BIGINT"
    MONEY = "DECIMAL(38, 2)"
    WALL_TIME = "TIMESTAMP_NTZ"

    @property
    def wire_type(self) -> str:
        """The SQL type of the serialized JSON value."""
        return "STRING" if self in (ColumnType.TEXT, ColumnType.MONEY) else "BIGINT"

    def read(self, name: str, struct_column: str = "after") -> str:
        """Return SQL that decodes field ``name`` of a row or key; null if missing or invalid."""
        field_ref = f"{struct_column}.{identifier(name)}"
        if self is ColumnType.WALL_TIME:
            return wall_time_from_millis(f"try_cast({field_ref} AS BIGINT)")
        return f"try_cast({field_ref} AS {self.value})"

    def write(self, column: str) -> str:
        """Return SQL that converts ``column`` to its wire format."""
        if self is ColumnType.WALL_TIME:
            return f"unix_millis({wall_time_to_timestamp(column)})"
        return f"string({column})" if self is ColumnType.MONEY else column


_ROW_ID = {"id": ColumnType.BIGINT}


@dataclass(frozen=True)
class CapturedTable:
    """A CDC source table with its primary ``key`` and non-key ``columns``.

    The default key, an integer ``id``, is read from the event's row images. A custom key is read
    only from the record key and is matched exactly.
    """

    schema: str
    name: str
    columns: Mapping[str, ColumnType]
    key: Mapping[str, ColumnType] = field(default_factory=_ROW_ID.copy)

    def __post_init__(self) -> None:
        reserved_names = [entry.split()[0] for entry in _EVENT_SCHEMA.split(",")]
        names = [name.lower() for name in (*self.key, *self.columns, *reserved_names)]
        if not self.key or len(set(names)) < len(names):
            raise ValueError(
                f"{self.qualified_name} needs a key, and names that differ from each other and from"
                f" {', '.join(reserved_names)}"
            )

    @property
    def has_row_id(self) -> bool:
        """Whether the primary key is the default integer ``id``."""
        return self.key == _ROW_ID

    @property
    def all_columns(self) -> dict[str, ColumnType]:
        """The key columns followed by the non-key columns."""
        return {**self.key, **self.columns}

    @property
    def qualified_name(self) -> str:
        """The table name as ``<schema>.<table>``."""
        return f"{self.schema}.{self.name}"

    def only(self, *names: str) -> "CapturedTable":
        """Return a copy pruned to the key and named columns, so no others are parsed or shuffled."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def topic(self, prefix: str = TOPIC_PREFIX) -> str:
        """Return the name of this table's CDC topic."""
        return f"{prefix}.{self.qualified_name}"

    def schema_of(self, names: Iterable[str], *extra_fields: str) -> str:
        """Return the DDL schema of the named columns, followed by ``extra_fields``."""
        fields = [
            f"{identifier(name)} {self.all_columns[name].value}" for name in names
        ]
        return ", ".join([*fields, *extra_fields])

    @property
    def event_schema(self) -> str:
        """The DDL schema of this table's typed events."""
        return self.schema_of(self.all_columns, _EVENT_SCHEMA)


_EVENT_SCHEMA = """op STRING, lsn BIGINT, transaction_id BIGINT, committed_at TIMESTAMP,
    appended_at TIMESTAMP, topic STRING, partition_no INT, log_offset BIGINT"""

USERS = CapturedTable(
    "public",
    "users",
    {
        "name": ColumnType.TEXT,
        "email": ColumnType.TEXT,
        "created_at": ColumnType.WALL_TIME,
        "tier": ColumnType.TEXT,
    },
)
ORDERS = CapturedTable(
    "public",
    "orders",
    {
        "user_id": ColumnType.BIGINT,
        "product_name": ColumnType.TEXT,
        "quantity": ColumnType.INT,
        "order_date": ColumnType.WALL_TIME,
    },
)
PAYMENTS = CapturedTable(
    "public",
    "payments",
    {
        "order_id": ColumnType.BIGINT,
        "amount": ColumnType.MONEY,
        "created_at": ColumnType.WALL_TIME,
    },
)


def decode_envelopes(
    records: DataFrame,
    tables: Sequence[CapturedTable] = (),
    with_declared_columns: bool = False,
) -> DataFrame:
    """Add the decoded change event and ``problem`` (null for a valid event) to every record.

    The event columns are schema_name, table_name, op, lsn, row_id, transaction_id, committed_at and
    ``after``: the new row with the columns of all ``tables``, or null for a delete. If any table
    has a custom key, ``row_key`` holds the record key's fields; a null key part is invalid.
    ``declared_columns`` lists each column's (name, type, meaning, scale) from a wrapped record's
    embedded schema.
    """
    row_schema = _merge_wire_schemas([_ROW_ID, *(table.columns for table in tables)])
    envelope_schema = f"""before STRUCT<id BIGINT>, after STRUCT<{row_schema}>, op STRING,
        source STRUCT<schema VARIANT, table VARIANT, txId BIGINT, lsn BIGINT, ts_ms BIGINT>"""
    value_schema = f"{envelope_schema}, payload STRUCT<{envelope_schema}>"
    if with_declared_columns:
        value_schema += f", schema {_EMBEDDED_SCHEMA}"
    key_expr = json.from_json_strict(
        "record_key", "id BIGINT, payload STRUCT<id BIGINT>"
    )
    key_id_expr = let(key_expr, "key", "coalesce(key.payload.id, key.id)")
    parsed = records.selectExpr(
        "*",
        f"{json.from_json_strict('record_value', value_schema)} AS _json",
        """if(_json.payload.op IS NOT NULL, _json.payload,
              struct(_json.before, _json.after, _json.op, _json.source)) AS _envelope""",
    ).selectExpr(
        "*",
        f"{json.text_at('_envelope.source.schema')} AS schema_name",
        f"{json.text_at('_envelope.source.table')} AS table_name",
        "_envelope.op",
        "_envelope.source.lsn",
        f"""if(_envelope.op = 'd', coalesce(_envelope.before.id, {key_id_expr}),
               try_cast(_envelope.after.id AS BIGINT)) AS row_id""",
    )
    custom_key_tables = [table for table in tables if not table.has_row_id]
    output_exprs = [
        f"""CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
            WHEN _json IS NULL THEN 'not_json_object'
            WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
            WHEN schema_name IS NULL OR table_name IS NULL THEN 'no_table'
            WHEN lsn IS NULL OR lsn < 1 THEN 'no_lsn'
            {" ".join(map(_key_error_clause, custom_key_tables))}
            WHEN row_id IS NULL THEN 'no_row_id'
        END AS problem""",
        *SOURCE_TABLE_KEY,
        "op",
        "lsn",
        "row_id",
        "_envelope.source.txId AS transaction_id",
        f"{time_from_millis('_envelope.source.ts_ms')} AS committed_at",
        "if(op = 'd', NULL, _envelope.after) AS after",
    ]
    if with_declared_columns:
        output_exprs.append(
            f"if(_json.payload.op IS NULL, NULL, {_DECLARED_COLUMNS_EXPR}) AS declared_columns"
        )
    if custom_key_tables:
        parsed = parsed.selectExpr(
            "*", f"{once(_record_key_expr(custom_key_tables))} AS row_key"
        )
        output_exprs.append("row_key")
    return parsed.selectExpr(
        *identifiers(records.columns), evaluate_all_once(output_exprs)
    )


def _record_key_expr(tables: Sequence[CapturedTable]) -> str:
    """Return SQL that parses the record key, wrapped or not, into a struct of all key columns."""
    key_schema = _merge_wire_schemas(table.key for table in tables)
    wrapped_key = f"{json.from_json_strict('record_key', f'payload STRUCT<{key_schema}>')}.payload"
    key_columns = identifiers(
        dict.fromkeys(name for table in tables for name in table.key)
    )
    key_struct = struct_of(f"key.{name} AS {name}" for name in key_columns)
    unwrapped_key = let(
        json.from_json_strict("record_key", key_schema), "key", key_struct
    )
    return f"""coalesce(if(contains(string(record_key), '"payload"'), {wrapped_key}, NULL), {unwrapped_key})"""


def _key_error_clause(table: CapturedTable) -> str:
    null_checks = (
        f"{col_type.read(name, 'row_key')} IS NULL"
        for name, col_type in table.key.items()
    )
    return f"WHEN {_table_predicate(table)} THEN if({' OR '.join(null_checks)}, 'null_key_part', NULL)"


def _merge_wire_schemas(schemas: Iterable[Mapping[str, ColumnType]]) -> str:
    """Merge schemas into one DDL field list, falling back to STRING where wire types conflict."""
    wire_types = {}
    for columns in schemas:
        for name, col_type in columns.items():
            is_compatible = (
                wire_types.get(name, col_type.wire_type) == col_type.wire_type
            )
            wire_types[name] = col_type.wire_type if is_compatible else "STRING"
    return ", ".join(
        f"{identifier(name)} {wire_type}" for name, wire_type in wire_types.items()
    )


def change_events(records: DataFrame, tables: Sequence[CapturedTable]) -> DataFrame:
    """Return the valid change events for ``tables``, including duplicates.

    A value containing neither a quoted table name nor an escape sequence cannot refer to any of
    the tables, so it is filtered out before parsing.
    """
    substrings = ["\\", *(f'"{table.name}"' for table in tables)]
    prefilter = " OR ".join(
        f"contains(string(record_value), {literal(substring)})"
        for substring in substrings
    )
    table_filter = " OR ".join(_table_predicate(table) for table in tables)
    decoded = decode_envelopes(records.filter(prefilter), tables)
    return decoded.filter(f"problem IS NULL AND ({table_filter})")


def _table_predicate(table: CapturedTable) -> str:
    return (
        f"schema_name = {literal(table.schema)} AND table_name = {literal(table.name)}"
    )


def select_typed_events(decoded: DataFrame, table: CapturedTable) -> DataFrame:
    """Select the valid events for ``table`` from ``decoded`` and cast them to its ``event_schema``."""
    key_exprs = [
        f"{col_type.read(name, 'row_key')} {identifier(name)}"
        for name, col_type in table.key.items()
    ]
    return decoded.filter(f"problem IS NULL AND {_table_predicate(table)}").selectExpr(
        *(["row_id AS id"] if table.has_row_id else key_exprs),
        *(
            f"{col_type.read(name)} AS {identifier(name)}"
            for name, col_type in table.columns.items()
        ),
        "op",
        "lsn",
        "transaction_id",
        "committed_at",
        *LOG_ORDER,
    )


def decode_table_events(records: DataFrame, table: CapturedTable) -> DataFrame:
    """Decode raw records into typed events for one table."""
    return select_typed_events(change_events(records, [table]), table)


def align_to_event_schema(df: DataFrame, table: CapturedTable) -> DataFrame:
    """Align ``df`` to the ``event_schema`` of ``table``, filling missing columns with null."""
    empty_events = empty_dataframe(df.sparkSession, table.event_schema)
    return empty_events.unionByName(df, allowMissingColumns=True).selectExpr(
        *identifiers(empty_events.columns)
    )


def snapshot_to_events(snapshot: DataFrame, table: CapturedTable) -> DataFrame:
    """Convert snapshot rows to read events at ``lsn`` 0, so they precede every change."""
    return align_to_event_schema(
        snapshot.selectExpr("*", "'r' AS op", "0L AS lsn"), table
    )


def distinct_changes(
    events: DataFrame, key_columns: Sequence[str] = ("id",)
) -> DataFrame:
    """Deduplicate events by key and ``lsn``, keeping the first record and a count in ``copies``."""
    return first_by_key(events, [*key_columns, "lsn"], LOG_ORDER, "count(*) AS copies")


def build_table_history(
    snapshot: DataFrame, records: DataFrame, table: CapturedTable
) -> DataFrame:
    """Union a table's snapshot, as read events, with its deduplicated changes."""
    changes = distinct_changes(
        decode_table_events(records, table), list(table.key)
    ).drop("copies")
    return snapshot_to_events(snapshot, table).unionByName(changes)


def get_latest_changes(
    events: DataFrame, key_columns: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the highest-``lsn`` change per key, including deletes, regardless of arrival order."""
    return first_by_key(events, key_columns, LATEST_CHANGE_ORDER)


def get_latest_table_events(
    snapshot: DataFrame, records: DataFrame, table: CapturedTable
) -> DataFrame:
    """Return the latest event per key. A single aggregation handles deduplication and ordering."""
    events = snapshot_to_events(snapshot, table).unionByName(
        decode_table_events(records, table)
    )
    return get_latest_changes(events, list(table.key))


def encode_envelopes(
    events: DataFrame, table: CapturedTable, topic_prefix: str
) -> DataFrame:
    """Encode typed events as unwrapped envelopes keyed by primary key, with ``lsn`` and ``row_id``.

    For a table with a custom key, ``row_id`` is a hash of the key and deletes have no row image.
    """

    def to_wire_struct(columns: Mapping[str, ColumnType]) -> str:
        typed_columns = zip(identifiers(columns), columns.values())
        return struct_of(
            f"{col_type.write(name)} AS {name}" for name, col_type in typed_columns
        )

    def to_json_bytes(value: str) -> str:
        return f"binary(to_json({value}, map('ignoreNullFields', 'false')))"

    key_expr = to_wire_struct(table.key)
    envelope_expr = f"""struct(
        if(op = 'd' AND {table.has_row_id}, {key_expr}, NULL) AS before,
        if(op = 'd', NULL, {to_wire_struct(table.all_columns)}) AS after,
        struct({literal(table.schema)} AS schema, {literal(table.name)} AS table,
               transaction_id AS txId, lsn, unix_millis(committed_at) AS ts_ms) AS source,
        op,
        unix_millis(appended_at) AS ts_ms)"""
    return events.selectExpr(
        f"{literal(table.topic(topic_prefix))} AS topic",
        f"{to_json_bytes(key_expr)} AS record_key",
        f"{to_json_bytes(envelope_expr)} AS record_value",
        f"{'id' if table.has_row_id else f'xxhash64({key_expr})'} AS row_id",
        "lsn",
    )
