"""Base classes for streaming jobs: storage locations and the start, stop and resume lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluiceway.concurrency import cached
from sluiceway.folders import FileSystem
from sluiceway.schemas import RECORD_SCHEMA
from sluiceway.session import SHUFFLE_PARTITIONS, temporary_settings
from sluiceway.sources.batches import BatchTable

# Matches a BatchFolder's batch directories and a StateTable's parts, excluding its seed.
_BATCH_OUTPUT_GLOB = "{batch_id=*,batches_*_[0-9]*}"


@dataclass(frozen=True)
class Locations:
    """A job's output, state and checkpoint (``progress``) paths, which must be used as a set."""

    output: str
    state: str
    progress: str

    @classmethod
    def under(cls, root: str) -> "Locations":
        """Return locations with all three paths as subdirectories of ``root``."""
        return cls(f"{root}/output", f"{root}/state", f"{root}/progress")


class StreamingJob(ABC):
    """A job that can be stopped at any time and restarted from the same locations."""

    def __init__(self, spark: SparkSession, locations: Locations):
        self.spark = spark
        self.locations = locations

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(*streams).option(
            "checkpointLocation", self.locations.progress
        )
        # A query keeps the session settings it was started with.
        with temporary_settings(self.spark, self._settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def batch_partitions(self) -> int:
        """Return the number of shuffle partitions used for a batch."""
        return int(self.spark.conf.get(SHUFFLE_PARTITIONS))

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def _settings(self) -> dict[str, str]:
        """Return the session settings that the query requires."""


class MicroBatchJob(StreamingJob):
    """A job that applies batch operators to each micro-batch of one stream.

    Spark commits a batch only after ``process`` returns, and retries a failed batch with the same
    id and rows. Batch folders and state tables make these retries idempotent.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations once, regardless of how many outputs a batch has."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the output and state updates for one prepared micro-batch."""

    def handle(self, df: DataFrame, batch_id: int) -> None:
        """Process a static DataFrame as micro-batch ``batch_id``, outside a streaming query."""
        self._process_cached(self.prepare(df), batch_id)

    def _process_cached(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.process(batch, batch_id)

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        self._check_progress()
        return self.prepare(*streams).writeStream.foreachBatch(self._process_cached)

    def _check_progress(self) -> None:
        """Raise if batches have been written but the checkpoint is missing.

        Batch ids would otherwise restart at 0, and new batches would be skipped as already done.
        """
        checkpoint_dir = self.locations.progress
        if FileSystem(self.spark, checkpoint_dir).exists(f"{checkpoint_dir}/offsets"):
            return
        for folder in (self.locations.output, self.locations.state):
            if FileSystem(self.spark, folder).glob(f"{folder}/*/{_BATCH_OUTPUT_GLOB}"):
                raise ValueError(
                    f"{folder} holds batches whose progress is not in {checkpoint_dir}"
                )

    def _settings(self) -> dict[str, str]:
        # Let Spark coalesce the partitions of a small cached result, so it writes fewer files.
        return {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

    def _output(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> BatchTable:
        path = f"{self.locations.output}/{name}"
        return BatchTable(self.spark, path, schema, partition_by, file_format)

    def _quarantine(self) -> BatchTable:
        return self._output("quarantine", f"{RECORD_SCHEMA}, reason STRING")
