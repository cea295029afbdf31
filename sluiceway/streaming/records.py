"""Streaming jobs on raw records and application events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from sluiceway.concurrency import run_concurrently
from sluiceway.functions.layouts import RECORD_ENTRY
from sluiceway.functions.sql import struct_of
from sluiceway.functions.times import MICROS, MINUTE, floor_time, micros_between
from sluiceway.operators import codec
from sluiceway.operators.records import filter_topics
from sluiceway.payloads import EVENT, EVENT_TOPIC
from sluiceway.schemas import (
    RECORD_ID_COLUMNS,
    LOG_ORDER,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from sluiceway.sources.state import StateTable
from sluiceway.streaming.job import Locations, MicroBatchJob
from sluiceway.streaming.stateful import (
    HAS_VALID_TIME,
    StatefulJob,
    union_as_structs,
    apply_watermark,
)


class RecordPrinter(MicroBatchJob):
    """Writes the given topics' records, undecoded, to ``text`` files and the ``entries`` table."""

    def __init__(
        self, spark: SparkSession, locations: Locations, topics: Sequence[str]
    ):
        super().__init__(spark, locations)
        self._topics = topics
        self.entries = self._output(
            "entries", "topic STRING, partition_no INT, log_offset BIGINT, entry STRING"
        )
        self.text = self._output("text", "entry STRING", file_format="text")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream, self._topics).selectExpr(
            *RECORD_ID_COLUMNS, f"{RECORD_ENTRY} AS entry"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        text_df = batch.sortWithinPartitions(*RECORD_ID_COLUMNS).select("entry")
        run_concurrently(
            self.spark,
            lambda: self.entries.write(batch, batch_id),
            lambda: self.text.write(text_df, batch_id),
        )


class RedeliveryFilter(StatefulJob):
    """Deduplicates records appended within the horizon of an earlier copy, kept or dropped.

    Time is split into buckets as long as the horizon. Only the first copy in a bucket can be kept,
    and only the last copy in the previous bucket can suppress it. Spark's state store holds those
    two per record SHA-256 and evicts them once the bucket has closed. Each batch therefore writes
    state only for its own records, regardless of the horizon.

    The stream must arrive in log order; a record older than an earlier batch's end is always kept.
    ``dropDuplicatesWithinWatermark`` is unsuitable: it measures from the first copy, and its
    output depends on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        horizon_seconds: int = MINUTE,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, locations, state_partitions)
        if horizon_seconds < 1:
            raise ValueError("the horizon must be at least a second")
        self._seconds = horizon_seconds
        self.kept = self._output("records", RECORD_SCHEMA)

    def remembered(self) -> int:
        """Count the distinct record fingerprints in the stopped job's state store."""
        state = self._stored_state()
        return (
            0 if state is None else state.select("key.fingerprint").distinct().count()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Length prefixes distinguish null from empty and make field boundaries unambiguous.
        hash_input = """concat(
            binary(concat(coalesce(length(record_key), -1), ' ',
                          coalesce(length(record_value), -1), ' ', topic)),
            coalesce(record_key, X''), coalesce(record_value, X''))"""
        records = stream.selectExpr(*RECORD_COLUMNS, "appended_at AS time")
        sliding_window = window(
            "time", f"{2 * self._seconds} seconds", f"{self._seconds} seconds"
        )
        horizon_micros = self._seconds * MICROS
        in_second_bucket = (
            f"{micros_between('window.start', 'time')} >= {horizon_micros}"
        )
        first_occurrences = (
            apply_watermark(records, lateness_seconds=0)
            .withColumn("fingerprint", expr(f"unhex(sha2({hash_input}, 256))"))
            .withColumn("window", sliding_window)
            .groupBy("window", "fingerprint")
            .agg(
                expr(
                    f"min(if({in_second_bucket}, {struct_of(LOG_ORDER)}, NULL)) AS first"
                ),
                expr(f"max(if({in_second_bucket}, NULL, appended_at)) AS before"),
            )
        )
        is_duplicate = (
            f"{micros_between('before', 'first.appended_at')} <= {horizon_micros}"
        )
        deduplicated = first_occurrences.filter(
            f"first IS NOT NULL AND ({is_duplicate}) IS NOT TRUE"
        ).select("first.*")
        return union_as_structs(record=records, fresh=deduplicated)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_late = f"NOT {HAS_VALID_TIME} OR {self._has_passed(lambda micros: f'{micros} + 1', batch_id)}"
        deduplicated_ids = self._part(batch, "fresh").selectExpr(
            *RECORD_ID_COLUMNS, "true AS is_fresh"
        )
        flagged = self._part(batch, "record").join(
            deduplicated_ids, list(RECORD_ID_COLUMNS), "left"
        )
        self.kept.write(
            flagged.filter(f"is_fresh OR {is_late}").select(*RECORD_COLUMNS), batch_id
        )


class EventCounter(MicroBatchJob):
    """Maintains ``counts`` per producer and event-time minute, and copies late records to ``late``.

    Lateness is based on each record's append time rather than a watermark. It is therefore
    independent of batch boundaries, and one producer's clock skew cannot close other producers'
    windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        topic: str = EVENT_TOPIC,
        grace_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, locations)
        self._topic = topic
        self._grace = grace_seconds * MICROS
        self.late = self._output("late", RECORD_SCHEMA)
        self.counts = StateTable(
            spark,
            f"{locations.state}/counts",
            """source STRING, minute_start TIMESTAMP, on_time BIGINT, late BIGINT,
            content_bytes BIGINT""",
            self._add_up,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = codec.filter_valid(codec.decode_topic(stream, self._topic, EVENT))
        return events.filter("event_time IS NOT NULL").selectExpr(
            *RECORD_COLUMNS,
            "source",
            f"{floor_time('event_time', MINUTE)} AS minute_start",
            f"bigint({micros_between('event_time', 'appended_at')} > {self._grace}) AS late",
            "1 - late AS on_time",
            "on_time * octet_length(content) AS content_bytes",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.counts.update(batch, batch_id),
            lambda: self.late.write(
                batch.filter("late = 1").selectExpr(*RECORD_COLUMNS), batch_id
            ),
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sums = [
            expr(f"sum({name}) AS {name}")
            for name in ("on_time", "late", "content_bytes")
        ]
        return df.groupBy("source", "minute_start").agg(*sums)
