"""Streaming jobs for events, receipts and metrics, backfilled from the archive."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.connector_tasks import TASK_METRICS, TaskMetrics
from sluiceway.operators.records import filter_topics
from sluiceway.payloads import EVENT_TOPIC
from sluiceway.schemas import RECORD_ID_COLUMNS
from sluiceway.sources.tables import read_table
from sluiceway.streaming.backfill import BY_APPEND_TIME, BY_OFFSET, Backfill
from sluiceway.streaming.monitors import DeadlineMonitor, TaskStatusMonitor
from sluiceway.streaming.readers import (
    EventApplication,
    EventReader,
    GroupedEventReader,
)
from sluiceway.streaming.records import EventCounter, RedeliveryFilter
from sluiceway.streaming.stateful import estimate_state_partitions
from sluiceway.streaming.windowed import WindowConfig


def event_reader_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = EVENT_TOPIC,
) -> DataFrame:
    """Decode and log every application event, quarantining invalid records."""
    backfill = Backfill(spark, output_dir, "event-reader")
    reader = EventReader(spark, backfill.locations, topic)
    backfill.run(reader, _topic(spark, data_dir, topic))
    return reader.events.read().drop("batch_id")


def event_batch_reader_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = EVENT_TOPIC,
    size: int = 10,
) -> DataFrame:
    """Read application events in batches of exactly ``size``, and return one row per commit."""
    backfill = Backfill(spark, output_dir, "event-batch-reader")
    reader = GroupedEventReader(spark, backfill.locations, topic, size)
    backfill.run(reader, _topic(spark, data_dir, topic), BY_OFFSET)
    return reader.commits.read().drop("batch_id")


def event_fan_out_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = EVENT_TOPIC,
    size: int = 10,
) -> DataFrame:
    """Run the single and batch readers concurrently on one topic, and report their progress."""
    backfill = Backfill(spark, output_dir, "event-fan-out")
    records = _topic(spark, data_dir, topic)
    replay = backfill.replay(records, BY_OFFSET)
    with EventApplication(replay.stream, backfill.folder, topic, size) as application:
        application.start()
        application.wait_until_idle()
        for chunk in replay.held():
            replay.release(chunk)
            application.wait_until_idle()
    return application.report(records)


def event_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = EVENT_TOPIC,
) -> DataFrame:
    """Count on-time and late application events per producer and one-minute event-time window."""
    backfill = Backfill(spark, output_dir, "event-windows")
    counter = EventCounter(spark, backfill.locations, topic)
    backfill.run(counter, _topic(spark, data_dir, topic))
    return counter.counts.read()


def drop_redeliveries_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_seconds: int = 60,
) -> DataFrame:
    """Deduplicate producer retries in all topics, with state bounded by ``horizon_seconds``."""
    backfill = Backfill(spark, output_dir, "drop-redeliveries")
    records = read_table(spark, data_dir, "topic_records")
    partitions = estimate_state_partitions(records)
    job = RedeliveryFilter(spark, backfill.locations, horizon_seconds, partitions)
    backfill.run(job, records)
    return job.kept.read().selectExpr(*RECORD_ID_COLUMNS, "appended_at")


def delivery_deadline_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reader: str = "single-reader",
    topic: str = EVENT_TOPIC,
) -> DataFrame:
    """Match records to receipts, and report those ``reader`` did not process by the deadline."""
    backfill = Backfill(spark, output_dir, "delivery-deadline")
    records = _topic(spark, data_dir, topic).select(*RECORD_ID_COLUMNS, "appended_at")
    receipts = read_table(spark, data_dir, "consumer_receipts")
    window_config = WindowConfig(partitions=estimate_state_partitions(records))
    monitor = DeadlineMonitor(
        spark, backfill.locations, reader, topic, windowing=window_config
    )
    boundaries = backfill.cuts_for(monitor, records, BY_APPEND_TIME)
    replays = [
        backfill.replay(records, BY_APPEND_TIME, boundaries, "records"),
        backfill.replay(receipts, "unix_micros(handled_at)", boundaries, "receipts"),
    ]
    backfill.feed(monitor, replays)
    return monitor.results_so_far()


def task_status_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: TaskMetrics = TASK_METRICS,
) -> DataFrame:
    """Report each connector task status change, with the start time of the previous status."""
    backfill = Backfill(spark, output_dir, "task-status-alerts")
    monitor = TaskStatusMonitor(spark, backfill.locations, names)
    samples = read_table(spark, data_dir, "metric_samples")
    backfill.run(
        monitor, samples.filter(samples.attribute == names.status), "unix_micros(ts)"
    )
    return monitor.alerts.read().drop("batch_id")


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return filter_topics(read_table(spark, data_dir, "topic_records"), [topic])
