"""Shared readers that load and prepare the archive tables for jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.sql import literal
from sluiceway.operators import codec
from sluiceway.operators.changes import ORDERS, USERS, CapturedTable
from sluiceway.operators.commands import GLOBAL_LIST, block_commands, word_commands
from sluiceway.operators.masking import Dictionary
from sluiceway.operators.moderation import clean_messages, moderate
from sluiceway.operators.records import (
    SOURCE_COORDINATES,
    assign_offsets_in_source_order,
)
from sluiceway.payloads import ChatTopics
from sluiceway.sources.tables import read_table

# Maps each CDC table name to its definition and the archive table with its initial snapshot.
SNAPSHOTS = {
    "public.users": (USERS, "shop_users"),
    "public.orders": (ORDERS, "shop_orders"),
}


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived chat messages, replacing nulls with defaults."""
    return clean_messages(read_table(spark, data_dir, "chat_messages"))


def read_messages_for_text_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_messages``, but partitioned for jobs that process text before any shuffle."""
    return clean_messages(
        read_table(spark, data_dir, "chat_messages", spread_by="log_offset")
    )


def read_raw_records(
    spark: SparkSession, data_dir: str, table: str = "topic_records"
) -> DataFrame:
    """Read a table of raw records, partitioned for parallel decoding."""
    return read_table(spark, data_dir, table, spread_by="log_offset")


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived block commands."""
    return block_commands(read_table(spark, data_dir, "block_actions"))


def read_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived word commands for all dictionaries."""
    return word_commands(read_table(spark, data_dir, "word_actions"))


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived message with its verdict under the rules in effect on arrival."""
    dictionary = Dictionary(read_words(spark, data_dir))
    return moderate(
        read_messages_for_text_processing(spark, data_dir),
        read_blocks(spark, data_dir),
        dictionary,
    )


def read_snapshot(
    spark: SparkSession, data_dir: str, table: CapturedTable
) -> DataFrame:
    """Read the initial snapshot of ``table``, taken before its first change event."""
    return read_table(spark, data_dir, SNAPSHOTS[table.qualified_name][1])


def read_snapshots(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> list[tuple[CapturedTable, DataFrame]]:
    """Return the table definition and initial snapshot for each ``<schema>.<table>`` name."""
    unknown_tables = sorted(set(table_names) - set(SNAPSHOTS))
    if unknown_tables:
        raise ValueError(
            f"the archive holds no snapshot of {', '.join(unknown_tables)}"
        )
    tables = [SNAPSHOTS[name][0] for name in table_names]
    return [(table, read_snapshot(spark, data_dir, table)) for table in tables]


def read_chat_records(
    spark: SparkSession,
    data_dir: str,
    topics: ChatTopics,
    num_partitions: int,
    num_word_partitions: int = 1,
) -> DataFrame:
    """Read the archived messages and commands and encode them as publishable topic records."""

    def encode_table(table: str, topic: str, key_expr: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return codec.encode(
            df, topic, key_expr, topics.inputs[topic], SOURCE_COORDINATES
        )

    records_df = (
        encode_table("chat_messages", topics.messages, "sender")
        .union(encode_table("block_actions", topics.blocks, "blocker_id"))
        .union(encode_table("word_actions", topics.words, literal(GLOBAL_LIST)))
    )
    partition_counts = {
        topics.messages: num_partitions,
        topics.blocks: num_partitions,
        topics.words: num_word_partitions,
    }
    return assign_offsets_in_source_order(records_df, partition_counts)
