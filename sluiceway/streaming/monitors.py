"""Streaming monitors for message floods, conversations, missed deadlines and task failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, session_window

from sluiceway.concurrency import cached, run_concurrently
from sluiceway.functions.sql import literal
from sluiceway.operators.connector_tasks import (
    TASK_KEY,
    TASK_METRICS,
    TaskMetrics,
    select_status_samples,
)
from sluiceway.operators.keyed import last_by_key
from sluiceway.operators.moderation import filter_addressed_messages
from sluiceway.operators.ordered import (
    Ordering,
    previous_value,
    with_window_aggregates,
    time_bucket,
)
from sluiceway.operators.records import filter_topics
from sluiceway.payloads import EVENT_TOPIC
from sluiceway.sources.state import StateTable
from sluiceway.streaming.job import Locations, MicroBatchJob
from sluiceway.streaming.stateful import to_event_time
from sluiceway.streaming.windowed import WindowedJob, WindowConfig, duration_micros


class FloodMonitor(WindowedJob):
    """Reports each sliding window in which a sender messaged at least ``min_recipients`` users.

    Counting per recipient first distributes a high-volume sender's recipients across the state
    store. Collecting them into a set would grow a single state row instead.
    """

    row_schema = "sender STRING, recipient STRING"
    output_schema = (
        "sender STRING, window_start TIMESTAMP, recipients BIGINT, messages BIGINT"
    )
    aggregate_operator = 1

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        min_recipients: int = 10,
        length: str = "5 minutes",
        slide: str = "1 minute",
        windowing: WindowConfig | None = None,
    ):
        super().__init__(spark, locations, windowing)
        self._recipients = min_recipients
        self._length = length
        self._slide = slide

    def timed_rows(self, messages: DataFrame) -> list[DataFrame]:
        return [
            filter_addressed_messages(messages).selectExpr(
                "sender", "recipient", "appended_at AS time"
            )
        ]

    def aggregate(self, rows: DataFrame) -> DataFrame:
        window = F.window("time", self._length, self._slide)
        return rows.groupBy(window, "sender", "recipient").count()

    def first_end(self, micros: str) -> str:
        length = duration_micros(self._length)
        slide = duration_micros(self._slide)
        return f"{micros} + {slide} - pmod({micros} - {length}, {slide})"

    def held(self, state: DataFrame) -> DataFrame:
        return state.select("key.*", "value.*").toDF(
            "window", "sender", "recipient", "count"
        )

    def report(self, aggregated: DataFrame) -> DataFrame:
        window_start = f"{to_event_time('window.start')} AS window_start"
        return (
            aggregated.groupBy("window", "sender")
            .agg(expr("count(recipient) AS recipients"), expr("sum(count) AS messages"))
            .filter(f"recipients >= {self._recipients}")
            .selectExpr("sender", window_start, "recipients", "messages")
        )


class ConversationTracker(WindowedJob):
    """Reports each conversation between two users after ``session_gap`` of inactivity."""

    row_schema = "user_a STRING, user_b STRING, is_from_a BOOLEAN"
    output_schema = """user_a STRING, user_b STRING, started_at TIMESTAMP, ended_at TIMESTAMP,
        from_a BIGINT, from_b BIGINT"""

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        session_gap: str = "30 minutes",
        windowing: WindowConfig | None = None,
    ):
        super().__init__(spark, locations, windowing)
        self._silence = session_gap

    def timed_rows(self, messages: DataFrame) -> list[DataFrame]:
        pair_messages = (
            filter_addressed_messages(messages)
            .filter("sender != recipient")
            .selectExpr(
                "least(sender, recipient) AS user_a",
                "greatest(sender, recipient) AS user_b",
                "sender < recipient AS is_from_a",
                "appended_at AS time",
            )
        )
        return [pair_messages]

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(
            session_window("time", self._silence), "user_a", "user_b"
        ).agg(
            expr("min(time) AS first_at"),
            expr("max(time) AS last_at"),
            expr("sum(int(is_from_a)) AS from_a"),
            expr("count(is_from_a) AS messages"),
        )

    def first_end(self, micros: str) -> str:
        return f"{micros} + {duration_micros(self._silence)}"

    def held(self, state: DataFrame) -> DataFrame:
        columns = (
            "session_window",
            "user_a",
            "user_b",
            "first_at",
            "last_at",
            "from_a",
            "messages",
        )
        return state.select("value.*").toDF(*columns)

    def report(self, aggregated: DataFrame) -> DataFrame:
        return aggregated.filter("messages > 0").selectExpr(
            "user_a",
            "user_b",
            f"{to_event_time('first_at')} AS started_at",
            f"{to_event_time('last_at')} AS ended_at",
            "from_a",
            "messages - from_a AS from_b",
        )


class DeadlineMonitor(WindowedJob):
    """Reports records with no receipt from ``reader`` within ``deadline`` before or after them.

    A record and its receipts are grouped into session windows with the deadline as the gap, so a
    record is overdue if its session has no receipt. Unlike a stream-stream join, this keeps one
    state row regardless of how many duplicate receipts arrive.
    """

    row_schema = "partition_no INT, log_offset BIGINT, is_receipt BOOLEAN"
    output_schema = "partition_no INT, log_offset BIGINT, appended_at TIMESTAMP"

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        reader: str,
        topic: str = EVENT_TOPIC,
        deadline: str = "60 seconds",
        windowing: WindowConfig | None = None,
    ):
        super().__init__(spark, locations, windowing)
        self._reader = reader
        self._topic = topic
        self._deadline = deadline

    def timed_rows(self, records: DataFrame, receipts: DataFrame) -> list[DataFrame]:
        record_events = filter_topics(records, [self._topic]).selectExpr(
            "partition_no", "log_offset", "false AS is_receipt", "appended_at AS time"
        )
        receipt_events = (
            filter_topics(receipts, [self._topic])
            .filter(f"reader = {literal(self._reader)}")
            .selectExpr(
                "partition_no", "log_offset", "true AS is_receipt", "handled_at AS time"
            )
        )
        return [record_events, receipt_events]

    def aggregate(self, rows: DataFrame) -> DataFrame:
        session = session_window("time", self._deadline)
        return rows.groupBy(session, "partition_no", "log_offset").agg(
            expr("min(time) AS first_at"), expr("max(is_receipt) AS has_receipt")
        )

    def first_end(self, micros: str) -> str:
        return f"{micros} + {duration_micros(self._deadline)}"

    def held(self, state: DataFrame) -> DataFrame:
        columns = (
            "session_window",
            "partition_no",
            "log_offset",
            "first_at",
            "has_receipt",
        )
        return state.select("value.*").toDF(*columns)

    def report(self, aggregated: DataFrame) -> DataFrame:
        return aggregated.filter("NOT has_receipt").selectExpr(
            "partition_no", "log_offset", f"{to_event_time('first_at')} AS appended_at"
        )


class TaskStatusMonitor(MicroBatchJob):
    """Appends each connector task status change to ``alerts``. Samples must arrive in time order.

    The state holds one row per task: the first sample of its current status.
    """

    _BY_TASK = Ordering(TASK_KEY, ["ts", "instance"], time_bucket("ts"))
    _SAMPLE_SCHEMA = "connector STRING, task STRING, ts TIMESTAMP, instance STRING"

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        metric_names: TaskMetrics = TASK_METRICS,
    ):
        super().__init__(spark, locations)
        self._names = metric_names
        self.alerts = self._output(
            "alerts",
            f"{self._SAMPLE_SCHEMA}, old_status STRING, new_status STRING, old_since TIMESTAMP",
        )
        self.statuses = StateTable(
            spark,
            f"{locations.state}/statuses",
            f"{self._SAMPLE_SCHEMA}, status STRING",
            lambda rows: last_by_key(rows, TASK_KEY, self._BY_TASK.order),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_status_samples(stream, self._names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        samples = batch.distinct().unionByName(self.statuses.read(batch_id))
        with_previous = with_window_aggregates(
            samples, self._BY_TASK, before=previous_value("status")
        )
        with cached(
            with_previous.filter("status IS DISTINCT FROM before").drop("before")
        ) as status_starts:
            transitions = with_window_aggregates(
                status_starts, self._BY_TASK, old=previous_value("struct(status, ts)")
            )
            alerts = transitions.filter("old IS NOT NULL").selectExpr(
                "* EXCEPT (status, old)",
                "old.status AS old_status",
                "status AS new_status",
                "old.ts AS old_since",
            )
            run_concurrently(
                self.spark,
                lambda: self.alerts.write(alerts, batch_id),
                lambda: self.statuses.update(status_starts, batch_id),
            )
