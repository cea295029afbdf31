"""Micro-batch jobs backed by Spark's built-in state store.

Each job's query unions the input rows with the stateful operator's output and passes both to
``process``. Only keys are stored and shuffled, and the batch can still be joined with the
operator's results.
"""

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import DataStreamWriter

from sluiceway.concurrency import cached
from sluiceway.folders import FileSystem
from sluiceway.functions.times import DAY, MICROS
from sluiceway.session import SHUFFLE_PARTITIONS, estimate_shuffle_partitions
from sluiceway.streaming.job import Locations, MicroBatchJob

# True if a row's ``time`` can advance a watermark; any timestamp before the year 148,000 can.
HAS_VALID_TIME = f"(unix_micros(time) < {2**62}) IS TRUE"

# Spark's initial watermark is 1970, so event times are shifted about 14,000 years forward. The
# number of weeks is divisible by 1 through 16, which keeps all common window sizes aligned.
_TIME_SHIFT_MICROS = 720_720 * 7 * DAY * MICROS
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_watermark(df: DataFrame, lateness_seconds: int) -> DataFrame:
    """Filter on ``HAS_VALID_TIME``, shift ``time`` forward for windowing and set a watermark."""
    shifted_time = expr(f"timestamp_micros(unix_micros(time) + {_TIME_SHIFT_MICROS})")
    shifted_df = df.filter(HAS_VALID_TIME).withColumn("time", shifted_time)
    return shifted_df.withWatermark("time", f"{lateness_seconds} seconds")


def to_event_time(window_time: str) -> str:
    """Return SQL that converts a shifted window timestamp back to event time."""
    return f"timestamp_micros(unix_micros({window_time}) - {_TIME_SHIFT_MICROS})"


def union_as_structs(**streams: DataFrame) -> DataFrame:
    """Union streams of any schema, wrapping each row in a struct column named after its stream."""
    struct_dfs = (df.select(struct("*").alias(name)) for name, df in streams.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )


def max_state_partitions(spark: SparkSession) -> int:
    """Return the cluster's core count, capped at the session's shuffle partition count.

    Every task that computes or reads a stateful batch reports a metric for every state partition,
    so that traffic grows quadratically with the partition count.
    """
    return min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


def estimate_state_partitions(df: DataFrame) -> int:
    """Return ``max_state_partitions``, or fewer if ``df`` would leave them nearly empty."""
    return min(estimate_shuffle_partitions(df), max_state_partitions(df.sparkSession))


class StatefulJob(MicroBatchJob):
    """A job whose ``prepare`` uses a stateful operator and therefore requires streaming input.

    ``state_partitions`` sets the number of state partitions. It defaults to
    ``max_state_partitions`` and is fixed on the first run.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, locations)
        self._state_partitions = state_partitions

    def handle(self, df: DataFrame, batch_id: int) -> None:
        raise TypeError(
            "a job with state in Spark's store takes its rows only as a stream"
        )

    def batch_partitions(self) -> int:
        return self._state_partitions or max_state_partitions(self.spark)

    def _store_settings(self) -> dict[str, str]:
        """Return the state store config; by default, on-disk RocksDB with changelog checkpoints."""
        return _ROCKSDB_SETTINGS

    def _settings(self) -> dict[str, str]:
        num_partitions = self.batch_partitions()
        return (
            super()._settings()
            | self._store_settings()
            | {SHUFFLE_PARTITIONS: str(num_partitions)}
        )

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return super()._writer(*streams).outputMode(self.output_mode)

    def _process_cached(self, batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        query_settings = {
            name: conf.get(name) for name in (_AQE_ENABLED_KEY, SHUFFLE_PARTITIONS)
        }
        with cached(batch):
            # Materialize the batch so state is updated once, before concurrent actions read it.
            batch.count()
            # For stateful queries, Spark disables AQE and pins shuffle partitions to the state
            # partition count, but the batch's joins need the session's settings.
            for name in query_settings:
                conf.set(name, self.spark.conf.get(name))
            try:
                self.process(batch, batch_id)
            finally:
                for name, value in query_settings.items():
                    conf.set(name, value)

    @staticmethod
    def _part(batch: DataFrame, name: str) -> DataFrame:
        """Extract the named stream's rows from a batch built with ``union_as_structs``."""
        return batch.filter(f"{name} IS NOT NULL").select(f"{name}.*")

    def _has_passed(self, deadline_fn: Callable[[str], str], batch_id: int) -> str:
        """Return a SQL predicate that is true if the watermark has reached a row's deadline.

        ``deadline_fn`` builds the deadline expression from the row's ``time`` in microseconds.
        Spark detects late rows using the previous batch's watermark, stored in its offset log.
        """
        watermark_ms = 0
        if batch_id:
            offsets_path = f"{self.locations.progress}/offsets/{batch_id - 1}"
            _, metadata, *_ = (
                FileSystem(self.spark, offsets_path)
                .read_text(offsets_path)
                .splitlines()
            )
            watermark_ms = json.loads(metadata)["batchWatermarkMs"]
        return f"{deadline_fn(f'(unix_micros(time) + {_TIME_SHIFT_MICROS})')} <= {watermark_ms * 1000}"

    def _stored_state(self, operator_id: int = 0) -> DataFrame | None:
        """Read an operator's state as ``key`` and ``value``, or None if no batch has committed."""
        checkpoint_dir = self.locations.progress
        if not FileSystem(self.spark, checkpoint_dir).glob(
            f"{checkpoint_dir}/commits/[0-9]*"
        ):
            return None
        return self.spark.read.load(
            checkpoint_dir, "statestore", operatorId=operator_id
        )
