"""Publish a change data capture (CDC) feed with one topic per table, starting with its snapshot.

Each run first checkpoints its input offsets and snapshot chunk boundaries, which determine the
feed batch that each step writes. Batch writes are idempotent. After a failure at any point, the
next call therefore resumes the run with the same result and retries only the interrupted step.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sluiceway.concurrency import cached, run_concurrently
from sluiceway.folders import FileSystem, materialize
from sluiceway.functions.sql import identifiers, literal
from sluiceway.operators import changes, codec
from sluiceway.operators.changes import CapturedTable
from sluiceway.operators.key_ranges import KeyOrder
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.records import OFFSETS_PER_BATCH, PARTITION, place
from sluiceway.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from sluiceway.sources.batches import BatchTable
from sluiceway.sources.replay import compute_chunk_boundaries, rows_per_chunk

SNAPSHOT_LSN = 1

_EVENT_KEY = ["topic", "record_key", "lsn"]
_FEED_SCHEMA = f"{RECORD_SCHEMA}, row_id BIGINT, lsn BIGINT"
_QUARANTINE_SCHEMA = f"{RECORD_SCHEMA}, reason STRING"
_PROGRESS_SCHEMA = "topic STRING, partition_no INT, read_to BIGINT, tables STRING"

Sources = Sequence[tuple[CapturedTable, DataFrame]]
PublishCallback = Callable[[], None]


class _PublishPlan(NamedTuple):
    """The plan for one run. Each chunk maps table names to the key range bounds to snapshot."""

    number: int
    tables: str
    first_batch: int
    chunks: list[Mapping[str, Sequence[str | None]]]
    copied: list[str]


class ChangeFeed:
    """A change feed stored in ``path/topics``, with topics named ``<topic_prefix>.<schema>.<table>``.

    ``partitions`` sets the partition count per topic. Snapshots are copied in key ranges of about
    ``chunk_rows`` rows, which defaults to the size of a change batch. The source is queried one
    range at a time, so it should be indexed or sorted by key, and must use the same string
    collation as Spark. Input records without a change event are written to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic_prefix: str,
        partitions: int = 1,
        chunk_rows: int | None = None,
    ):
        self._spark = spark
        self._prefix = topic_prefix
        self._partitions = partitions
        self._chunk_rows = chunk_rows or rows_per_chunk(spark)
        self._runs = f"{path}/runs"
        self._files = FileSystem(spark, path)
        self.topics = BatchTable(spark, f"{path}/topics", _FEED_SCHEMA, PARTITION)
        self.quarantine = BatchTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)
        self._reach = BatchTable(spark, f"{path}/captured", _PROGRESS_SCHEMA)

    def publish(
        self,
        sources: Sources,
        records: DataFrame,
        follow: PublishCallback | None = None,
    ) -> None:
        """Append each table's unpublished snapshot rows and change ``records`` to the feed.

        Each table is snapshotted once, and no change is published twice. A chunk that is read late
        may contain newer values, which the change events then reapply at higher LSNs. If a
        ``follow`` callback is given, the changes are split into batches, and the callback is
        invoked after the snapshot and after each batch.
        """
        tables = ",".join(sorted(table.qualified_name for table, _ in sources))
        run_number = len(self._files.glob(f"{self._runs}/*/done"))
        if self._files.exists(self._plan_file(run_number)):
            interrupted_plan = self._run(run_number, tables, sources)
            if interrupted_plan.tables != tables:
                raise ValueError(
                    f"a run for the tables {interrupted_plan.tables} must be finished first"
                )
            self._finish(interrupted_plan, sources, records, follow)
            run_number += 1
            if self._unread(records, tables, run_number).isEmpty():
                return
        self._finish(self._run(run_number, tables, sources), sources, records, follow)

    def records(self) -> DataFrame:
        """Return all published records."""
        return self.topics.read().selectExpr(*RECORD_COLUMNS)

    def _run(self, run_number: int, tables: str, sources: Sources) -> _PublishPlan:
        """Load the plan for a run, creating and saving it first if it does not exist."""

        def build_plan() -> dict:
            copied_tables = (
                self._run(run_number - 1, tables, sources).copied if run_number else []
            )
            new_sources = [
                (table, df)
                for table, df in sources
                if table.qualified_name not in copied_tables
            ]
            copied_tables += [table.qualified_name for table, _ in new_sources]
            first_batch = len(self.topics.batch_ids())
            return _PublishPlan(
                run_number,
                tables,
                first_batch,
                self._chunks(new_sources),
                copied_tables,
            )._asdict()

        return _PublishPlan(
            **self._files.decided_once(self._plan_file(run_number), build_plan)
        )

    def _chunks(self, sources: Sources) -> list[dict]:
        """Split large tables into key ranges and pack small tables into shared chunks where they fit."""
        chunks, remaining_capacity = [], -1
        row_counts = run_concurrently(self._spark, *(df.count for _, df in sources))
        for (table, df), row_count in zip(sources, row_counts):
            if row_count <= remaining_capacity:
                chunks[-1][table.qualified_name] = (None, None)
            else:
                boundaries = KeyOrder.of(df, list(table.key)).cuts(
                    df, row_count, self._chunk_rows
                )
                chunks += [
                    {table.qualified_name: key_range}
                    for key_range in pairwise([None, *boundaries, None])
                ]
                remaining_capacity = self._chunk_rows
            remaining_capacity -= row_count
        return chunks

    def _finish(
        self,
        plan: _PublishPlan,
        sources: Sources,
        records: DataFrame,
        follow: PublishCallback | None,
    ) -> None:
        tables = [table for table, _ in sources]
        with cached(
            changes.decode_envelopes(self._input(plan, records), tables)
        ) as decoded_df:
            unpublished_df, *_ = run_concurrently(
                self._spark,
                lambda: materialize(
                    self._unpublished(plan, tables, decoded_df), "outgoing-changes"
                ),
                lambda: self._copy_snapshots(plan, sources, decoded_df),
                lambda: self.quarantine.write(
                    codec.filter_rejected(decoded_df), plan.number
                ),
            )
        if follow and plan.chunks:
            follow()
        boundaries = self._files.decided_once(
            f"{self._runs}/{plan.number}/instalments.json",
            lambda: (
                sorted(set(compute_chunk_boundaries(unpublished_df, "lsn")))
                if follow
                else []
            ),
        )
        lsn_ranges = pairwise([0, *boundaries, 2**63 - 1])
        for batch_id, (low, high) in enumerate(
            lsn_ranges, plan.first_batch + len(plan.chunks)
        ):
            self._write(
                unpublished_df.filter(f"lsn > {low} AND lsn <= {high}"),
                tables,
                batch_id,
            )
            if follow:
                follow()
        self._files.write_text(f"{self._runs}/{plan.number}/done", "")

    def _input(self, plan: _PublishPlan, records: DataFrame) -> DataFrame:
        """Return the unread ``records`` up to the end offsets saved on the run's first attempt."""
        latest_offsets = records.groupBy(*PARTITION).agg(
            expr("max(log_offset) AS read_to")
        )
        self._reach.write(
            latest_offsets.withColumn("tables", lit(plan.tables)), plan.number
        )
        end_offsets = self._reach.read([plan.number]).select(*PARTITION, "read_to")
        joined_df = lookup_join(
            self._unread(records, plan.tables, plan.number), end_offsets, PARTITION
        )
        return joined_df.filter("log_offset <= read_to").drop("read_to")

    def _unread(self, records: DataFrame, tables: str, run_number: int) -> DataFrame:
        """Return the ``records`` that no run before ``run_number`` has read for the same ``tables``."""
        if not run_number:
            return records
        progress_df = self._reach.read(range(run_number)).filter(
            f"tables = {literal(tables)}"
        )
        consumed_offsets = progress_df.groupBy(*PARTITION).agg(
            expr("max(read_to) AS read_to")
        )
        joined_df = lookup_join(records, consumed_offsets, PARTITION, "left")
        return joined_df.filter("read_to IS NULL OR log_offset > read_to").drop(
            "read_to"
        )

    def _copy_snapshots(
        self, plan: _PublishPlan, sources: Sources, decoded_df: DataFrame
    ) -> None:
        written_batch_ids = set(self.topics.batch_ids())
        for batch_id, chunk in enumerate(plan.chunks, plan.first_batch):
            if batch_id in written_batch_ids:
                continue
            snapshot_dfs = [
                self._reads(table, df, chunk[table.qualified_name], decoded_df)
                for table, df in sources
                if table.qualified_name in chunk
            ]
            # Assigning offsets takes several passes, so materialize to ensure they see the same rows.
            events = materialize(
                reduce(DataFrame.union, snapshot_dfs), "snapshot-chunk"
            )
            self._write(events, [table for table, _ in sources], batch_id)

    def _reads(
        self,
        table: CapturedTable,
        df: DataFrame,
        key_range: Sequence[str | None],
        decoded_df: DataFrame,
    ) -> DataFrame:
        """Build snapshot read events for a key range, excluding rows with a change at the snapshot LSN."""
        key_cols = list(table.key)
        overrides_df = changes.select_typed_events(decoded_df, table).filter(
            f"lsn = {SNAPSHOT_LSN}"
        )
        range_df = df.filter(KeyOrder.of(df, key_cols).between(*key_range))
        snapshot_df = lookup_join(
            range_df,
            overrides_df.select(identifiers(key_cols)).distinct(),
            key_cols,
            "left_anti",
        )
        read_events = changes.snapshot_to_events(snapshot_df, table).withColumn(
            "lsn", expr(f"{SNAPSHOT_LSN}L")
        )
        return changes.encode_envelopes(read_events, table, self._prefix)

    def _unpublished(
        self, plan: _PublishPlan, tables: Sequence[CapturedTable], decoded_df: DataFrame
    ) -> DataFrame:
        def encode_changes(table: CapturedTable) -> DataFrame:
            deduplicated_df = changes.distinct_changes(
                changes.select_typed_events(decoded_df, table), [*table.key]
            )
            return changes.encode_envelopes(deduplicated_df, table, self._prefix)

        events = reduce(DataFrame.union, map(encode_changes, tables))
        if not plan.first_batch:
            return events
        # Duplicates can only occur at or above the minimum input LSN. Feed files are organized by
        # LSN, so this filter lets the scan skip older data.
        (min_lsn,) = codec.filter_valid(decoded_df).selectExpr("min(lsn)").first()
        published_df = self.topics.read(range(plan.first_batch)).filter(
            col("lsn") >= lit(min_lsn)
        )
        return events.join(published_df, _EVENT_KEY, "left_anti")

    def _write(
        self, events: DataFrame, tables: Sequence[CapturedTable], batch_id: int
    ) -> None:
        partitions = {table.topic(self._prefix): self._partitions for table in tables}
        records = place(
            events, partitions, ["lsn", "row_id"], batch_id * OFFSETS_PER_BATCH
        )
        self.topics.write(
            records.selectExpr("*", "current_timestamp() AS appended_at"), batch_id
        )

    def _plan_file(self, run_number: int) -> str:
        return f"{self._runs}/{run_number}/plan.json"
