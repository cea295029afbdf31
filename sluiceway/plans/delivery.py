"""Jobs that reconcile readers and producers against the topic log."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators import codec, delivery
from sluiceway.operators.reader_comparison import compare_readers
from sluiceway.payloads import EVENT, EVENT_TOPIC
from sluiceway.plans.inputs import read_raw_records
from sluiceway.sources.tables import read_table


def consumer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reader's offset and consumer lag per partition."""
    return delivery.reader_positions(*_read_records_and_receipts(spark, data_dir))


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reader's skipped, unread and reprocessed records, and any missing from the log."""
    return delivery.find_delivery_anomalies(
        *_read_records_and_receipts(spark, data_dir)
    )


def reader_comparison(
    spark: SparkSession,
    data_dir: str,
    left: str = "single-reader",
    right: str = "batch-reader",
) -> DataFrame:
    """List records whose receipt counts differ between two readers, without reading the log."""
    return compare_readers(
        read_table(spark, data_dir, "consumer_receipts"), left, right
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly consumer lag per reader and partition."""
    return delivery.compute_hourly_lag(*_read_records_and_receipts(spark, data_dir))


def reader_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pause duration and reprocessed offsets for each reader restart or rebalance."""
    return delivery.find_partition_handovers(
        read_table(spark, data_dir, "consumer_receipts")
    )


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from append to processing, per reader and hour."""
    return delivery.compute_latency_quantiles(
        *_read_records_and_receipts(spark, data_dir)
    )


def producer_runs(
    spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC
) -> DataFrame:
    """Detect producer restarts from event IDs, and count lost and resent events."""
    decoded = codec.decode_topic(read_raw_records(spark, data_dir), topic, EVENT)
    return delivery.producer_runs(codec.filter_valid(decoded))


def _read_records_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "consumer_receipts"),
    )
