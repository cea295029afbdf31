"""Keyed state that a micro-batch job can join against, stored as Parquet in a shared folder.

Spark's built-in state store is private to one operator and cannot be joined against. Moderation
needs two tables with different keys, and replicas are read by other jobs, so both use this module.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from sluiceway.folders import FileSystem
from sluiceway.operators.keyed import lookup_join

_SEED = -1
MAX_BROADCAST_KEYS = 2_000_000
BUCKET_BYTES = 4 * 2**20

_MAX_BUCKETS = 2**16
# Spark's readers skip folders whose names start with an underscore.
_INDEX = "_by_key"


class StateSegment(NamedTuple):
    """A folder that holds the merged updates of batches ``first`` through ``last``."""

    first: int
    last: int


class StateTable:
    """A table whose contents are the result of applying ``merge`` to the updates of all batches.

    ``merge`` reduces rows by key and must give the same result however the rows are grouped, like
    taking the latest row or a sum. Each batch writes only its own updates, so write volume scales
    with batch size, not state size. Above ``max_parts`` segments, the newer ones are compacted.

    Each batch reads the state as of the previous batch, so a retry sees the same state. If a lookup
    ``key`` is set, large segments also get an index: a copy split into small buckets by key hash. A
    lookup then scans only the buckets of the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_parts: int = 16,
        key: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._max_parts = max_parts
        self._key = key
        self._key_hash = f"xxhash64({', '.join(key)})"
        self._files = FileSystem(spark, path)

    def seed(self, rows: DataFrame) -> None:
        """Write the initial state that precedes the first batch, unless state already exists."""
        if not self._parts():
            self._write(rows, StateSegment(_SEED, _SEED))

    def seed_stream(self) -> DataFrame:
        """Return a stream that emits all rows passed to ``seed`` in its first batch."""
        return self._spark.readStream.schema(self._schema).parquet(
            f"{self.path}/batches_*_{_SEED}"
        )

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch's ``rows`` into the table."""
        self._write(self._merge(rows), StateSegment(batch_id, batch_id))
        segments = self._parts(before=batch_id + 1)
        if len(segments) > self._max_parts:
            self._compact(segments)
        self._tidy(batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows`` as of this batch. Intended for small state."""
        self._write(rows, StateSegment(_SEED, batch_id))
        self._tidy(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the state from batches earlier than ``before``, or by default the latest state."""
        return self._merge(self.updates(before))

    def updates(self, before: int | None = None) -> DataFrame:
        """Return the rows that ``read`` would merge."""
        return self._load(map(self._folder, self._parts(before)))

    def size(self) -> int:
        """Return the total size in bytes of the table's current segments."""
        return sum(self._files.size(self._folder(segment)) for segment in self._parts())

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the ``updates`` whose key is in ``keys_df``.

        Key types must match the table's. Small key sets are broadcast as hashes to filter their
        buckets without a shuffle. Larger ones fall back to a regular semi join.
        """
        segments = self._parts(before)
        if not segments:
            return self._load([])
        if keys_df.count() > MAX_BROADCAST_KEYS:
            lookup_keys = keys_df.select(*self._key).distinct()
            return lookup_join(
                self.updates(before), lookup_keys, self._key, "left_semi"
            )
        hashes = keys_df.selectExpr(f"{self._key_hash} AS _wanted")
        rows = self._load(self._folders_holding(hashes, segments))
        return rows.join(
            broadcast(hashes), expr(f"{self._key_hash} = _wanted"), "left_semi"
        )

    def superseded(self) -> list[str]:
        """Return the obsolete segment folders left by runs that ended before cleaning them up."""
        current = self._parts()
        retained = (
            {*current, *self._parts(before=current[0].last)} if current else set()
        )
        return [
            self._folder(segment)
            for segment in sorted(self._stored())
            if segment not in retained
        ]

    def _folders_holding(
        self, hashes: DataFrame, segments: Sequence[StateSegment]
    ) -> Iterator[str]:
        """Yield the folders to scan for ``hashes``, pruning buckets where possible.

        A segment is read in full if it has no index or more than half of its buckets match.
        """
        hash_slots = None
        for folder in map(self._folder, segments):
            indexes = self._files.completed(f"{folder}/{_INDEX}/*")
            if not indexes:
                yield folder
                continue
            if hash_slots is None:
                hash_slots = (
                    hashes.selectExpr(f"pmod(_wanted, {_MAX_BUCKETS})")
                    .distinct()
                    .collect()
                )
            bucket_ids = {slot % int(indexes[0]) for (slot,) in hash_slots}
            bucket_paths = (
                f"{folder}/{_INDEX}/{indexes[0]}/bucket={bucket}"
                for bucket in bucket_ids
            )
            is_selective = len(bucket_ids) <= int(indexes[0]) // 2
            yield from (
                filter(self._files.exists, bucket_paths) if is_selective else [folder]
            )

    def _stored(self) -> list[StateSegment]:
        names = self._files.completed(f"{self.path}/batches_*")
        return [StateSegment(*map(int, name.split("_")[1:])) for name in names]

    def _parts(self, before: int | None = None) -> list[StateSegment]:
        """Return the fewest complete segments covering batch ids below ``before``, newest first."""
        covering = []
        for segment in sorted(
            self._stored(), key=lambda segment: (-segment.last, segment.first)
        ):
            if before is None or segment.last < before:
                covering.append(segment)
                before = segment.first
        return covering

    def _compact(self, segments: Sequence[StateSegment]) -> None:
        """Compact the newest segments, skipping older ones far larger than their combined size."""
        sizes = [self._files.size(self._folder(segment)) for segment in segments]
        count = max(2, len(segments) // 2)
        while count < len(segments) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        merged_df = self._merge(self._load(map(self._folder, segments[:count])))
        self._write(
            merged_df, StateSegment(segments[count - 1].first, segments[0].last)
        )

    def _tidy(self, batch_id: int) -> None:
        """Delete segments written in this run that neither this batch nor a later one needs."""
        retained = [*self._parts(before=batch_id), *self._parts()]
        self._files.discard_own(keep=[self._folder(segment) for segment in retained])

    def _write(self, rows: DataFrame, segment: StateSegment) -> None:
        folder = self._folder(segment)
        self._files.write_once(rows, folder)
        full_buckets = self._files.size(folder) // BUCKET_BYTES if self._key else 0
        if full_buckets and not self._files.completed(f"{folder}/{_INDEX}/*"):
            num_buckets = min(2 ** full_buckets.bit_length(), _MAX_BUCKETS)
            bucketed_df = self._load([folder]).selectExpr(
                "*", f"pmod({self._key_hash}, {num_buckets}) bucket"
            )
            index_path = f"{folder}/{_INDEX}/{num_buckets}"
            # The index is deleted with its segment, so this table's FileSystem need not track it.
            fs = FileSystem(self._spark, index_path)
            fs.write_once(bucketed_df.repartition("bucket"), index_path, ["bucket"])

    def _load(self, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.load(list(folders), "parquet", self._schema)

    def _folder(self, segment: StateSegment) -> str:
        return f"{self.path}/batches_{segment.first}_{segment.last}"


def superseded_parts(spark: SparkSession, root: str) -> list[str]:
    """List the ``superseded`` folders of a job's state tables in ``root`` without deleting them."""
    segment_paths = FileSystem(spark, root).glob(
        f"{root}/{{state,output,output/tables}}/*/batches_*"
    )
    table_paths = sorted({path.rpartition("/")[0] for path in segment_paths})
    return [
        folder
        for path in table_paths
        for folder in StateTable(spark, path, "").superseded()
    ]
