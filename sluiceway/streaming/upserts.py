"""Apply a stream of change records to a copy-on-write table that stores one row per key."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.concurrency import cached, run_concurrently
from sluiceway.operators import changes, codec
from sluiceway.operators.changes import CapturedTable
from sluiceway.operators.replicas import surviving
from sluiceway.schemas import empty_dataframe
from sluiceway.sources.keyed_table import PARTITION_ROWS, KeyedTable
from sluiceway.streaming.job import Locations, MicroBatchJob


class TableUpserter(MicroBatchJob):
    """Upserts and deletes the ``rows`` of ``table``; malformed records go to ``quarantine``.

    A batch rewrites only the key ranges it modifies, and no merge is needed on read. This suits a
    read-heavy table whose changes cluster in a few ranges, such as its newest ids. If every batch
    touches keys across the whole table, ``ReplicaSync`` writes less.

    Batches may arrive in any order. Tombstones are stored in a separate table so that an older
    change cannot restore a deleted row. Retrying a batch that failed between the two table writes
    is idempotent, since anything it wrote was already the latest change for its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        table: CapturedTable,
        partition_rows: int = PARTITION_ROWS,
    ):
        super().__init__(spark, locations)
        self._table = table
        self.rows, self._deleted = (
            KeyedTable(
                spark,
                f"{base_dir}/{table.qualified_name}",
                list(table.key),
                partition_rows,
            )
            for base_dir in (locations.output, locations.state)
        )
        self.quarantine = self._quarantine()

    def seed(self, snapshot: DataFrame) -> None:
        """Create the table from its initial snapshot, unless it already exists."""
        self.rows.create(changes.snapshot_to_events(snapshot, self._table))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return changes.decode_envelopes(stream, [self._table])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = all_changes = changes.select_typed_events(batch, self._table)
        for target in (self.rows, self._deleted):
            target.create(empty_dataframe(self.spark, self._table.event_schema))
            all_changes = all_changes.unionByName(target.lookup(events))
        with cached(
            changes.get_latest_changes(all_changes, list(self._table.key))
        ) as latest:
            live_rows = surviving(latest)
            tombstones = latest.filter("op = 'd'")
            run_concurrently(
                self.spark,
                lambda: self.rows.upsert(live_rows, deletes=tombstones),
                lambda: self._deleted.upsert(tombstones, deletes=live_rows),
                lambda: self.quarantine.write(codec.filter_rejected(batch), batch_id),
            )
