"""Windowed jobs on Spark's state store, which emit and evict windows as the watermark advances."""

import uuid
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sluiceway.concurrency import run_concurrently
from sluiceway.functions.sql import literal
from sluiceway.functions.times import utc_time
from sluiceway.streaming.job import Locations
from sluiceway.streaming.stateful import (
    HAS_VALID_TIME,
    StatefulJob,
    union_as_structs,
    apply_watermark,
)


@dataclass(frozen=True)
class WindowConfig:
    """Allowed lateness and state partition count for a windowed job.

    The partition count defaults to ``max_state_partitions`` and is fixed on the first run.
    """

    lateness_seconds: int = 10
    partitions: int | None = None


def duration_micros(duration: str) -> str:
    """Return SQL that converts a duration such as ``5 minutes`` to microseconds."""
    return f"unix_micros(timestamp_micros(0) + INTERVAL {literal(duration)})"


class WindowedJob(StatefulJob):
    """Appends each closed window to ``output/windows`` and keeps only open windows in state.

    Spark silently drops rows that arrive for a closed window. These rows are copied to ``late``
    and still count in any overlapping windows that remain open.

    The watermark advances with incoming rows, so an idle stream closes no windows; use
    ``advance_clock`` to advance it without data.
    """

    # Schemas of ``timed_rows`` (excluding ``time``) and ``report``, respectively.
    row_schema: str
    output_schema: str
    # Operator ID of ``aggregate``. Spark numbers stateful operators starting from the sink.
    aggregate_operator = 0
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, locations: Locations, windowing: WindowConfig | None
    ):
        windowing = windowing or WindowConfig()
        super().__init__(spark, locations, windowing.partitions)
        self._lateness_seconds = windowing.lateness_seconds
        self._clock = f"{locations.state}/clock"
        self._windows = self._output("windows", self.output_schema)
        self.late = self._output("late", f"{self.row_schema}, time TIMESTAMP")

    @abstractmethod
    def timed_rows(self, *streams: DataFrame) -> Sequence[DataFrame]:
        """Select the rows and columns to aggregate from each stream, with their event ``time``."""

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Apply the stateful window aggregation. Heartbeat rows are null except for ``time``."""

    @abstractmethod
    def first_end(self, micros: str) -> str:
        """Return SQL for the end of the earliest window that a row at ``micros`` would open."""

    @abstractmethod
    def held(self, state: DataFrame) -> DataFrame:
        """Rebuild the rows of ``aggregate`` from its state's ``key`` and ``value`` columns."""

    @abstractmethod
    def report(self, aggregated: DataFrame) -> DataFrame:
        """Convert the windows from ``aggregate`` to output rows."""

    def advance_clock(self, time: str) -> None:
        """Write a heartbeat that advances the streams' event time to the UTC ``time``."""
        heartbeat = self.spark.sql(f"SELECT {utc_time(time)} AS time")
        heartbeat.write.parquet(f"{self._clock}/tick-{uuid.uuid4().hex}")

    def results(self) -> DataFrame:
        """Return the output rows of all closed windows."""
        return self._windows.read().drop("batch_id")

    def results_so_far(self) -> DataFrame:
        """Return ``results`` plus a snapshot of the stopped job's open windows, which stay open."""
        state = self._stored_state(self.aggregate_operator)
        closed = self.results()
        return (
            closed
            if state is None
            else closed.unionByName(self.report(self.held(state)))
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        heartbeats = self.spark.readStream.schema("time TIMESTAMP").parquet(
            f"{self._clock}/tick-*"
        )
        inputs = self.timed_rows(*streams)
        with_heartbeats = (
            df.unionByName(heartbeats, allowMissingColumns=True) for df in inputs
        )
        watermarked = (
            apply_watermark(df, self._lateness_seconds) for df in with_heartbeats
        )
        windows = self.report(self.aggregate(reduce(DataFrame.union, watermarked)))
        return union_as_structs(closed=windows, arrived=reduce(DataFrame.union, inputs))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_window_closed = self._has_passed(self.first_end, batch_id)
        late_df = self._part(batch, "arrived").filter(
            f"NOT {HAS_VALID_TIME} OR {is_window_closed}"
        )
        run_concurrently(
            self.spark,
            lambda: self._windows.write(self._part(batch, "closed"), batch_id),
            lambda: self.late.write(late_df, batch_id),
        )

    def _store_settings(self) -> dict[str, str]:
        # Without this, session windows shuffle every row of a hot key to a single task.
        return {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }
