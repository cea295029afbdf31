"""Jobs that publish, decode and inspect keyed records."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.concurrency import run_concurrently
from sluiceway.folders import (
    materialize,
    resolve_output_folder,
    save_table,
    write_table,
)
from sluiceway.functions.layouts import MESSAGE_ENTRY
from sluiceway.functions.text import as_text
from sluiceway.functions.times import wall_time_to_timestamp
from sluiceway.operators import codec, records
from sluiceway.operators.records import HEX_COLUMNS, PARTITION
from sluiceway.payloads import (
    CHAT_TOPICS,
    EVENT,
    EVENT_TOPIC,
    KNOWN_TOPICS,
    MESSAGE,
    ChatTopics,
)
from sluiceway.plans.inputs import read_chat_records, read_raw_records
from sluiceway.schemas import RECORD_ID_COLUMNS
from sluiceway.sources.tables import read_table
from sluiceway.sources.text_files import read_line_files, write_text

_KEY_AS_TEXT = f"{as_text('record_key')} AS record_key"


def chat_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: ChatTopics = CHAT_TOPICS,
    partitions: int = 3,
    word_partitions: int = 1,
) -> DataFrame:
    """Publish the stored messages and commands to ``topics`` as keyed JSON, and read them back.

    Messages are keyed by sender, block commands by blocker, and word commands go to the global
    dictionary. Record order is preserved per key.
    """
    records_df = read_chat_records(spark, data_dir, topics, partitions, word_partitions)
    folder = resolve_output_folder(spark, output_dir, "chat-publish")
    return save_table(records_df, f"{folder}/topics", PARTITION).selectExpr(
        "topic",
        "source_partition",
        "source_offset",
        _KEY_AS_TEXT,
        f"{as_text('record_value')} AS record_value",
        "partition_no",
    )


def event_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = EVENT_TOPIC,
    partitions: int = 3,
) -> DataFrame:
    """Publish the ``events`` table to ``topics`` as JSON, and return the decoded output."""
    events_df = read_table(spark, data_dir, "events", spread_by="event_id").selectExpr(
        "event_id AS id",
        "props AS content",
        f"{wall_time_to_timestamp('ts')} AS event_time",
        "'producer' AS source",
    )
    encoded_df = codec.encode(events_df, topic, "concat('key-', id)", EVENT)
    records_df = records.assign_offsets_unordered(encoded_df, {topic: partitions})
    folder = resolve_output_folder(spark, output_dir, "event-publish")
    saved_df = save_table(records_df, f"{folder}/topics", PARTITION)
    return codec.filter_valid(codec.decode_topic(saved_df, topic, EVENT)).selectExpr(
        _KEY_AS_TEXT, "id", "content", "event_time", "source"
    )


def console_lines_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    separator: str = ":",
    text_files: bool = False,
) -> DataFrame:
    """Load ``key:json`` console input as keyed records, and quarantine malformed lines.

    With ``text_files``, ``data_dir`` holds one folder of text files per topic. Writes ``records``,
    partitioned by topic, and ``quarantine``.
    """
    if text_files:
        lines_df = read_line_files(spark, data_dir)
    else:
        lines_df = read_table(spark, data_dir, "console_lines")
    parsed_df = records.split_keyed_lines(lines_df, separator)
    loaded_df = parsed_df.filter("status = 'loaded'").selectExpr(
        "topic",
        "binary(record_key) AS record_key",
        "binary(record_value) AS record_value",
        "file_id",
        "line_no",
    )
    rejected_df = parsed_df.filter("status = 'rejected'").select(*lines_df.columns)
    folder = resolve_output_folder(spark, output_dir, "console-lines-load")
    run_concurrently(
        spark,
        lambda: write_table(loaded_df, f"{folder}/records", ["topic"]),
        lambda: write_table(rejected_df, f"{folder}/quarantine"),
    )
    return codec.validate_records(parsed_df, KNOWN_TOPICS).selectExpr(
        "file_id",
        "line_no",
        "topic",
        "status",
        "record_key",
        "record_value",
        "problem IS NULL AS decodes",
    )


def message_feed_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = CHAT_TOPICS.messages,
) -> DataFrame:
    """Write a topic of chat messages as text to ``feed``, and invalid records to ``quarantine``."""
    decoded_df = materialize(
        codec.decode_topic(read_raw_records(spark, data_dir), topic, MESSAGE),
        "decoded-messages",
    )
    entries_df = codec.filter_valid(decoded_df).selectExpr(
        "partition_no", "log_offset", f"{MESSAGE_ENTRY} AS entry"
    )
    folder = resolve_output_folder(spark, output_dir, "message-feed-export")
    run_concurrently(
        spark,
        lambda: write_text(
            entries_df, f"{folder}/feed", "entry", ["partition_no"], ["log_offset"]
        ),
        lambda: write_table(codec.filter_rejected(decoded_df), f"{folder}/quarantine"),
    )
    return entries_df


def decode_chat_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: ChatTopics = CHAT_TOPICS,
) -> DataFrame:
    """Decode the chat topics into the tables ``messages``, ``block_actions`` and ``word_actions``.

    Returns the union of the three tables.
    """
    raw_df = read_raw_records(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "decode-chat-records")

    def decode_and_save(topic: str, table: str) -> DataFrame:
        payload = topics.inputs[topic]
        decoded_df = codec.filter_valid(
            codec.decode_topic(raw_df, topic, payload)
        ).selectExpr(
            *RECORD_ID_COLUMNS,
            "appended_at",
            _KEY_AS_TEXT,
            *(field.column for field in payload),
        )
        return save_table(decoded_df, f"{folder}/{table}")

    messages_df, blocks_df, words_df = run_concurrently(
        spark,
        lambda: decode_and_save(topics.messages, "messages"),
        lambda: decode_and_save(topics.blocks, "block_actions"),
        lambda: decode_and_save(topics.words, "word_actions"),
    )
    return (
        messages_df.unionByName(blocks_df, allowMissingColumns=True)
        .unionByName(words_df, allowMissingColumns=True)
        .selectExpr("* EXCEPT (appended_at, action, sent_at)", "action", "sent_at")
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write undecodable records to ``quarantine`` by topic, with raw bytes and rejection reason."""
    validated_df = codec.validate_records(
        read_raw_records(spark, data_dir), KNOWN_TOPICS
    )
    folder = resolve_output_folder(spark, output_dir, "quarantine-records")
    saved_df = save_table(
        codec.filter_rejected(validated_df), f"{folder}/quarantine", ["topic"]
    )
    return saved_df.selectExpr(*RECORD_ID_COLUMNS, "reason", *HEX_COLUMNS)


def partition_replay(
    spark: SparkSession,
    data_dir: str,
    topic: str = CHAT_TOPICS.messages,
    partition_no: int = 0,
    start_offset: int | None = None,
) -> DataFrame:
    """Replay one partition, by default from its earliest offset, without committing offsets."""
    records_df = read_table(spark, data_dir, "topic_records")
    replayed_df = records.replay_partition(
        records_df, topic, partition_no, start_offset
    )
    return replayed_df.selectExpr(
        "log_offset", "replay_no", "appended_at", *HEX_COLUMNS
    )


def topic_head(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` records of each topic."""
    head_df = records.heads(read_table(spark, data_dir, "topic_records"), count)
    return head_df.selectExpr(
        "topic", "head_no", "partition_no", "log_offset", *HEX_COLUMNS
    )


def count_batches(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Assign each record to a fixed-size batch in its partition, flagging a partial last batch."""
    record_ids_df = read_table(spark, data_dir, "topic_records").select(
        *RECORD_ID_COLUMNS
    )
    return records.batch_by_count(record_ids_df, size)


def key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each key maps to one partition per topic, as per-key aggregation assumes."""
    return records.summarize_key_distribution(
        read_table(spark, data_dir, "topic_records")
    )


def drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate producer retries, writing the first occurrence of each record to ``records``."""
    deduplicated_df = records.deduplicate_records(
        read_table(spark, data_dir, "topic_records")
    )
    folder = resolve_output_folder(spark, output_dir, "drop-redeliveries")
    saved_df = save_table(deduplicated_df, f"{folder}/records")
    return saved_df.selectExpr(
        *RECORD_ID_COLUMNS, "appended_at", "copies", "last_appended_at"
    )
