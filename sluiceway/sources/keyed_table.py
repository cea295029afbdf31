"""A Parquet table that supports upserts by key and rewrites only the partitions that change.

Spark's dynamic partition overwrite deletes a partition before its replacement is in place, so a
failure in between loses rows. Here, new partitions are written alongside the old ones and committed
atomically by saving a small layout file that lists the table's partitions.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, expr
from pyspark.sql.types import FloatType, StructType

from sluiceway.folders import FileSystem, materialize
from sluiceway.functions.json_values import to_lossless_json
from sluiceway.functions.sql import identifiers
from sluiceway.operators.key_ranges import KeyOrder
from sluiceway.operators.keyed import lookup_join, upsert
from sluiceway.operators.table_comparison import compare_tables
from sluiceway.sources.widening import is_readable_as

PARTITION_ROWS = 2_000_000


class _Layout(NamedTuple):
    """A table version. ``cuts`` are the range boundaries; ``folders[n]`` stores range ``n``."""

    version: int
    schema: dict
    cuts: list[str]
    folders: list[str | None]

    def without_empty_ranges(self) -> "_Layout":
        """Return this layout with each empty range merged into the preceding one."""
        non_empty = [
            (boundary, folder)
            for boundary, folder in zip([None, *self.cuts], self.folders)
            if folder
        ]
        boundaries, folders = zip(*(non_empty or [(None, None)]))
        return self._replace(cuts=list(boundaries[1:]), folders=list(folders))


class KeyedTable:
    """A single-writer table with one row per value of ``keys``, range-partitioned by key.

    Range partitioning co-locates new and recent ids, so a batch of them touches few partitions.
    Partitions that exceed twice ``partition_rows`` are split, and empty ones are dropped. Key
    comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_rows: int = PARTITION_ROWS,
    ):
        self.path = path
        self._spark = spark
        self._keys = keys
        self._partition_rows = partition_rows
        self._files = FileSystem(spark, path)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self._versions():
            self.upsert(df)

    def read(self) -> DataFrame:
        """Read all rows without a shuffle. Columns added later are null in older partitions."""
        layout = self._layout()
        return self._load(layout, range(len(layout.folders)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, scanning only their partitions."""
        layout = self._layout()
        lookup_keys = self._typed_keys(keys_df, layout)
        existing_df = self._load(layout, self._touched(lookup_keys, layout))
        return lookup_join(existing_df, lookup_keys, self._keys, "left_semi")

    def upsert(self, updates: DataFrame, deletes: DataFrame | None = None) -> None:
        """Insert or replace rows from ``updates``, which must have at most one row per key.

        Rows whose key is in ``deletes`` are removed in the same commit, unless also updated.

        New columns are added to the table, and columns missing from ``updates`` are null in the
        upserted rows. Columns are widened to the incoming type, such as int to bigint. Partitions
        with no changed rows are not rewritten, even on a schema change, so repeating an upsert
        writes nothing. ``updates`` is read more than once and should be materialized first.
        """
        empty_layout = _Layout(-1, updates.schema.jsonValue(), [], [None])
        previous = self._layout() if self._versions() else empty_layout
        updates = self._in_all_columns(updates, previous)
        layout = previous._replace(schema=updates.schema.jsonValue())
        deletes = self._typed_keys(
            updates.limit(0) if deletes is None else deletes, layout
        )
        row_counts = self._changing_partitions(updates, deletes, layout)
        if row_counts:
            layout = self._rewrite(
                updates, deletes, layout, row_counts
            ).without_empty_ranges()
        if (
            row_counts
            or previous is empty_layout
            or updates.dtypes != self._load(previous, []).dtypes
        ):
            layout = layout._replace(version=previous.version + 1)
            self._files.write_text(
                self._layout_file(layout.version), json.dumps(layout._asdict())
            )
            self._files.discard_inside_own(self.superseded())

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows whose key is in ``keys_df``. Unknown and duplicate keys are allowed."""
        self.upsert(self._load(self._layout(), []), keys_df)

    def resync(self, source: DataFrame, max_deletes: int | None = None) -> DataFrame:
        """Reconcile the table with ``source``, a materialized full snapshot, and return the diff.

        This repairs drift caused by lost changes or manual edits. The diff is the output of
        ``compare_tables``. Nothing is written if the snapshot has duplicate keys or is missing more
        than ``max_deletes`` existing rows, as can happen with a truncated export.
        """
        self.create(source.limit(0))
        differences = materialize(
            compare_tables(self.read(), source, self._keys), "differences"
        )
        counts = dict(differences.groupBy("difference").count().collect())
        if "repeated" in counts:
            raise ValueError(
                f"several rows of the dump share one value of {', '.join(self._keys)}"
            )
        if max_deletes is not None and counts.get("extra", 0) > max_deletes:
            raise ValueError(
                f"the dump lacks {counts['extra']} rows, and {max_deletes} may go"
            )
        updates = differences.filter("source IS NOT NULL").select("source.*")
        self.upsert(
            updates, deletes=differences.filter("source IS NULL").select("key.*")
        )
        return differences

    def superseded(self) -> list[str]:
        """Return the partition paths not referenced by the current or previous table version.

        An upsert deletes those written by this instance. The table's owner must clean up the rest.
        """
        live_layouts = map(self._layout, self._versions()[-2:])
        referenced = {name for layout in live_layouts for name in layout.folders}
        return [
            f"{self.path}/{name}"
            for name in self._stored("rows-*")
            if name not in referenced
        ]

    def _in_all_columns(self, updates: DataFrame, layout: _Layout) -> DataFrame:
        empty_df = self._load(layout, [])
        widened_df = empty_df.limit(0).unionByName(updates, allowMissingColumns=True)
        for stored_field, widened_field in zip(empty_df.schema, widened_df.schema):
            old_type = stored_field.dataType
            new_type = widened_field.dataType
            # Boundaries are serialized at float precision and would parse to different doubles.
            shifts_boundaries = (
                stored_field.name in self._keys and old_type == FloatType() != new_type
            )
            if shifts_boundaries or not is_readable_as(old_type, new_type):
                mismatch = (
                    f"{old_type.simpleString()}, not as {new_type.simpleString()}"
                )
                raise ValueError(
                    f"the column {stored_field.name} is stored as {mismatch}"
                )
        return widened_df

    def _typed_keys(self, df: DataFrame, layout: _Layout) -> DataFrame:
        keys = identifiers(self._keys)
        return self._load(layout, []).limit(0).select(keys).union(df.select(keys))

    def _touched(self, df: DataFrame, layout: _Layout) -> list[int]:
        if not layout.cuts:
            return [0]
        range_ids = df.selectExpr(self._range(df, layout.cuts)).distinct().collect()
        return [range_id for (range_id,) in range_ids]

    def _changing_partitions(
        self, updates: DataFrame, deletes: DataFrame, layout: _Layout
    ) -> dict[int, int]:
        """Return the post-upsert row count of each partition that would change."""
        keys = identifiers(self._keys)
        digest = f"unhex(sha({to_lossless_json('struct(*)')}))"
        existing_df = self._load(
            layout, self._touched(updates.select(keys).union(deletes), layout)
        )
        partition_stats = (
            existing_df.selectExpr(
                *keys, f"{digest} AS _old", "NULL AS _new", "false AS _named"
            )
            .union(updates.selectExpr(*keys, "NULL", digest, "true"))
            .union(deletes.selectExpr(*keys, "NULL", "NULL", "true"))
            .groupBy(keys)
            .agg(
                expr("count(_new) AS _updates"),
                expr("count(_new) > 0 OR NOT bool_or(_named) AS _stays"),
                expr(
                    "bool_or(_named) AND max(_old) IS DISTINCT FROM max(_new) AS _differs"
                ),
            )
            .groupBy(expr(self._range(updates, layout.cuts)))
            .agg(count_if("_stays"), bool_or("_differs"), F.max("_updates"))
            .collect()
        )
        if any(max_updates_per_key > 1 for *_, max_updates_per_key in partition_stats):
            raise ValueError(
                f"several updates share one value of {', '.join(self._keys)}"
            )
        return {
            range_id: count
            for range_id, count, changed, _ in partition_stats
            if changed
        }

    def _rewrite(
        self,
        updates: DataFrame,
        deletes: DataFrame,
        layout: _Layout,
        row_counts: dict[int, int],
    ) -> _Layout:
        """Rewrite the partitions listed in ``row_counts`` and return the resulting layout."""
        order = KeyOrder.of(updates, self._keys)

        def apply_changes(range_ids: Sequence[int]) -> DataFrame:
            in_ranges = f"{order.range_number(layout.cuts)} IN ({', '.join(map(str, range_ids))})"
            retained_df = lookup_join(
                self._load(layout, range_ids), deletes, self._keys, "left_anti"
            )
            return upsert(retained_df, updates.filter(in_ranges), self._keys)

        boundaries, oversized = layout.cuts, [
            n for n in row_counts if row_counts[n] > 2 * self._partition_rows
        ]
        if oversized:
            count = sum(row_counts[range_id] for range_id in oversized)
            new_boundaries = order.cuts(
                apply_changes(oversized), count, self._partition_rows
            )
            boundaries = order.sorted(self._spark, [*boundaries, *new_boundaries])

        folder_name = f"rows-{uuid.uuid4().hex}"
        merged_df = apply_changes(list(row_counts)).selectExpr(
            "*", self._range(updates, boundaries)
        )
        sorted_df = merged_df.hint("rebalance", "_range").sortWithinPartitions(
            "_range", *order.columns
        )
        self._files.write_once(sorted_df, f"{self.path}/{folder_name}", ["_range"])

        unchanged = (
            None if n in row_counts else folder
            for n, folder in enumerate(layout.folders)
        )
        folder_by_boundary = dict(zip([None, *layout.cuts], unchanged))
        folders = [folder_by_boundary.get(boundary) for boundary in [None, *boundaries]]
        for new_folder in self._stored(folder_name):
            folders[int(new_folder.rpartition("=")[2])] = new_folder
        return layout._replace(cuts=boundaries, folders=folders)

    def _range(self, df: DataFrame, boundaries: Sequence[str]) -> str:
        return f"{KeyOrder.of(df, self._keys).range_number(boundaries)} AS _range"

    def _load(self, layout: _Layout, range_ids: Iterable[int]) -> DataFrame:
        folders = [
            f"{self.path}/{layout.folders[n]}" for n in range_ids if layout.folders[n]
        ]
        return self._spark.read.load(
            folders, "parquet", StructType.fromJson(layout.schema)
        )

    def _stored(self, pattern: str) -> list[str]:
        folders = self._files.glob(f"{self.path}/{pattern}/_range=*")
        return ["/".join(folder.split("/")[-2:]) for folder in folders]

    def _versions(self) -> list[int]:
        files = self._files.glob(f"{self.path}/layout-*.json")
        return sorted(
            int(name.removesuffix(".json").rpartition("-")[2]) for name in files
        )

    def _layout(self, version: int | None = None) -> _Layout:
        versions = self._versions() if version is None else [version]
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no table yet")
        return _Layout(
            **json.loads(self._files.read_text(self._layout_file(versions[-1])))
        )

    def _layout_file(self, version: int) -> str:
        return f"{self.path}/layout-{version}.json"


def superseded_partitions(spark: SparkSession, root: str) -> list[str]:
    """List the ``superseded`` partitions of all keyed tables in ``root`` without deleting them."""
    initial_layouts = FileSystem(spark, root).glob(f"{root}/*/layout-0.json")
    tables = (
        KeyedTable(spark, path.rpartition("/")[0], []) for path in initial_layouts
    )
    return [folder for table in tables for folder in table.superseded()]
