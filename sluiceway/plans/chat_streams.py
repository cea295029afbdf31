"""Chat streaming jobs, backfilled from the archive. Each returns the job's persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluiceway.functions.text import as_text
from sluiceway.functions.times import HOUR, floor_time, utc_time
from sluiceway.operators import codec
from sluiceway.operators.records import SOURCE_HEADERS, filter_topics
from sluiceway.payloads import CHAT_TOPICS, MESSAGE, ChatTopics
from sluiceway.plans.inputs import read_blocks, read_chat_records, read_words
from sluiceway.schemas import RECORD_ID_COLUMNS
from sluiceway.sources.replay import Replay, compute_chunk_boundaries
from sluiceway.sources.tables import read_table
from sluiceway.sources.topics import FileTopics
from sluiceway.streaming.backfill import BY_APPEND_TIME, Backfill
from sluiceway.streaming.job import Locations
from sluiceway.streaming.lists import BLOCKS, WORDS, ListKind, ListManager
from sluiceway.streaming.moderation import (
    DeliveryReader,
    FixedRulesModerator,
    ModerationService,
    UnorderedModerationService,
)
from sluiceway.streaming.monitors import ConversationTracker, FloodMonitor
from sluiceway.streaming.stateful import estimate_state_partitions
from sluiceway.streaming.windowed import WindowConfig

_SINCE = "if(active, sent_at, NULL) AS since"


def moderation_service_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: ChatTopics = CHAT_TOPICS,
    state_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Run the full moderation service over the raw topics and decode its output topic.

    Block lists and the banned-word dictionary are stored in ``state_dir``, and the checkpoint in
    ``progress_dir``. Both default to subdirectories of ``output_dir``.
    """
    backfill = Backfill(
        spark, output_dir, "moderation-service", state_dir, progress_dir
    )
    service = ModerationService(spark, backfill.locations, topics)
    backfill.run(service, _read_raw_records(spark, data_dir, *topics.inputs))
    return _read_deliveries(service, topics)


def chat_delivery_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: ChatTopics = CHAT_TOPICS,
    topics_dir: str | None = None,
    state_dir: str | None = None,
    progress_dir: str | None = None,
    partitions: int = 3,
) -> DataFrame:
    """Run the chat pipeline end to end: publish the archives, moderate, and consume deliveries.

    The archives are published in chunks while the service is stopped. It resumes after each chunk
    and writes to the output topic on the same broker. Returns the messages consumed from that
    topic, each with its source partition and offset in the archive.
    """
    backfill = Backfill(spark, output_dir, "chat-delivery", state_dir, progress_dir)
    broker = FileTopics(
        spark, topics_dir or f"{backfill.folder}/topics", SOURCE_HEADERS
    )
    service = ModerationService(
        spark, backfill.locations, topics, partitions, broker.append
    )
    boundaries = compute_chunk_boundaries(
        read_table(spark, data_dir, "chat_messages"), BY_APPEND_TIME
    )
    archive = read_chat_records(spark, data_dir, topics, partitions)
    replay = backfill.replay(archive, BY_APPEND_TIME, boundaries)
    # Identify records by their archive partition and offset so the service propagates those.
    input_stream = broker.stream(list(topics.inputs)).selectExpr(
        "* EXCEPT (partition_no, log_offset, source_partition, source_offset)",
        "source_partition AS partition_no",
        "source_offset AS log_offset",
    )
    for chunk in replay.held():
        broker.append(replay.rows(chunk), f"archive-{chunk}")
        service.catch_up(input_stream)
        replay.release(chunk)

    reader = DeliveryReader(
        spark, Locations.under(f"{backfill.folder}/reader"), topics.delivered
    )
    reader.catch_up(broker.stream([topics.delivered]))
    return reader.messages.read().selectExpr(
        *SOURCE_HEADERS,
        f"{as_text('record_key')} AS record_key",
        *("id", "sender", "content", "sent_at", "partition_no", "log_offset"),
    )


def moderation_unordered_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: ChatTopics = CHAT_TOPICS,
    state_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Moderate topics consumed at different rates, without buffering or retracting messages.

    Arrival times come from ``record_reads``; unread records arrive together at the end. A command
    applies to messages that arrive at the same time or later, even if it was appended after them.
    Returns the decoded output topic.
    """
    arrived_at = expr(f"coalesce(read_at, {utc_time('9999-12-31 23:59:59.999999')})")
    records = _load_records_with_read_times(spark, data_dir, topics).withColumn(
        "read_at", arrived_at
    )
    backfill = Backfill(
        spark, output_dir, "moderation-unordered", state_dir, progress_dir
    )
    service = ModerationService(spark, backfill.locations, topics, clock="read_at")
    backfill.run(service, records, "unix_micros(read_at)")
    return _read_deliveries(service, topics)


def moderation_by_append_time_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: ChatTopics = CHAT_TOPICS,
    batch_seconds: int = 12 * HOUR,
) -> DataFrame:
    """Moderate topics consumed at different rates, applying no command before its append time.

    Records are batched by read time into ``batch_seconds`` intervals; unread records form the final
    batch. Commands are compacted once every message partition has advanced past them.
    Returns each message's verdict and the batch that produced it.
    """
    records = _load_records_with_read_times(spark, data_dir, topics)
    batch_expr = (
        f"coalesce(unix_seconds({floor_time('read_at', batch_seconds)}), {2**62})"
    )
    partitions, lateness = _measure_out_of_order_delay(
        filter_topics(records, [topics.messages]), batch_expr
    )
    backfill = Backfill(spark, output_dir, "moderation-by-append-time")
    service = UnorderedModerationService(
        spark,
        backfill.locations,
        topics,
        message_partitions=partitions,
        lateness_seconds=lateness,
    )
    backfill.feed(service, [Replay(records, f"{backfill.folder}/input", batch_expr)])
    return service.verdicts.read().selectExpr(
        "partition_no",
        "log_offset",
        "batch_id",
        "id",
        "sender",
        "recipient",
        "outcome",
        "masked AS content",
    )


def block_manager_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = CHAT_TOPICS.blocks,
) -> DataFrame:
    """Maintain each user's block list from the raw command topic."""
    members = _run_list_manager(spark, data_dir, output_dir, BLOCKS, topic)
    return members.selectExpr("owner", "blocked_id", "active", _SINCE)


def word_manager_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = CHAT_TOPICS.words,
) -> DataFrame:
    """Maintain the banned-word dictionaries from the raw command topic."""
    members = _run_list_manager(spark, data_dir, output_dir, WORDS, topic)
    return members.selectExpr(
        "list_key", "word_key", "active", "if(active, word, NULL) AS word", _SINCE
    )


def moderate_fixed_rules_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Moderate a message stream against static block lists and a static banned-word dictionary."""
    backfill = Backfill(spark, output_dir, "moderate-fixed-rules")
    moderator = FixedRulesModerator(
        spark,
        backfill.locations,
        read_blocks(spark, data_dir),
        read_words(spark, data_dir),
    )
    messages = read_table(spark, data_dir, "chat_messages", spread_by="log_offset")
    backfill.run(moderator, messages, newest_first=True)
    return moderator.delivered.read().selectExpr(
        "partition_no", "log_offset", "record_key", "id", "sender", "content"
    )


def sender_flood_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipients: int = 10,
) -> DataFrame:
    """Raise an alert when a sender messages many distinct recipients within five minutes."""
    backfill = Backfill(spark, output_dir, "sender-flood")
    messages = _read_message_metadata(spark, data_dir)
    window_config = WindowConfig(partitions=estimate_state_partitions(messages))
    monitor = FloodMonitor(
        spark, backfill.locations, recipients, windowing=window_config
    )
    backfill.run(monitor, messages)
    return monitor.results_so_far()


def conversation_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    silence: str = "30 minutes",
) -> DataFrame:
    """Sessionize messages per user pair, using ``silence`` as the inactivity gap."""
    backfill = Backfill(spark, output_dir, "conversation-sessions")
    messages = _read_message_metadata(spark, data_dir)
    window_config = WindowConfig(partitions=estimate_state_partitions(messages))
    tracker = ConversationTracker(spark, backfill.locations, silence, window_config)
    backfill.run(tracker, messages)
    return tracker.results_so_far()


def _read_raw_records(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return filter_topics(read_table(spark, data_dir, "topic_records"), topics)


def _load_records_with_read_times(
    spark: SparkSession, data_dir: str, topics: ChatTopics
) -> DataFrame:
    read_times = read_table(spark, data_dir, "record_reads")
    return _read_raw_records(spark, data_dir, *topics.inputs).join(
        read_times, list(RECORD_ID_COLUMNS), "left"
    )


def _measure_out_of_order_delay(records: DataFrame, batch: str) -> tuple[int, int]:
    """Return a topic's partition count and maximum lateness in seconds.

    Lateness is measured against the latest append time in earlier batches of the same partition.
    """
    batch_bounds = records.groupBy("partition_no", expr(f"{batch} AS batch")).agg(
        expr("unix_seconds(min(appended_at)) AS first"),
        expr("unix_seconds(max(appended_at)) + 1 AS last"),
    )
    previous_max_time = """max(last) OVER (PARTITION BY partition_no ORDER BY batch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    lateness = batch_bounds.selectExpr(
        "partition_no", f"{previous_max_time} - first AS seconds"
    )
    return lateness.selectExpr(
        "count(DISTINCT partition_no)", "greatest(max(seconds), 0)"
    ).first()


def _read_deliveries(service: ModerationService, topics: ChatTopics) -> DataFrame:
    delivered = codec.decode_topic(service.delivered.read(), topics.delivered, MESSAGE)
    return codec.filter_valid(delivered).selectExpr(
        "source_partition AS partition_no",
        "source_offset AS log_offset",
        f"{as_text('record_key')} AS record_key",
        *(field.column for field in MESSAGE),
    )


def _read_message_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each message's sender, recipient and append time, without its content."""
    return read_table(spark, data_dir, "chat_messages").select(
        "sender", "recipient", "appended_at"
    )


def _run_list_manager(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kind: ListKind,
    topic: str,
) -> DataFrame:
    backfill = Backfill(spark, output_dir, f"{kind.name}-manager")
    manager = ListManager(spark, backfill.locations, kind, topic)
    backfill.run(manager, _read_raw_records(spark, data_dir, topic), newest_first=True)
    return manager.members.read()
