"""Jobs that build block lists and banned-word dictionaries from the command archive."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.folders import resolve_output_folder, save_table
from sluiceway.functions.sql import literal
from sluiceway.operators import commands
from sluiceway.operators.list_documents import (
    BLOCK_LIST,
    PAGE_MEMBERS,
    WORD_LIST,
    decode_lists,
    decode_pages,
    encode_lists,
    encode_pages,
)
from sluiceway.plans.inputs import read_blocks, read_messages, read_words
from sluiceway.sources.tables import read_table


def command_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate commands, marking unknown actions as invalid and flagging unexpected keys.

    Writes the full command records to ``commands/valid=true`` and ``commands/valid=false``.
    """
    validated_df = commands.validate_actions(
        read_table(spark, data_dir, "block_actions"),
        read_table(spark, data_dir, "word_actions"),
    )
    folder = resolve_output_folder(spark, output_dir, "command-validation")
    saved_df = save_table(validated_df, f"{folder}/commands", ["valid"])
    return saved_df.selectExpr(
        "kind", "partition_no", "log_offset", "action", "valid", "finding"
    )


def block_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active blocks, each with the client timestamp of its latest command."""
    blocks_df = commands.get_active_blocks(read_blocks(spark, data_dir))
    return blocks_df.selectExpr("owner", "blocked_id", "sent_at AS since")


def word_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currently banned word with the spelling and timestamp of its latest command."""
    words_df = commands.get_banned_words(read_words(spark, data_dir))
    return words_df.selectExpr("word_key", "word", "sent_at AS since")


def block_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each owner's block list to ``lists`` as one JSON record and read the lists back."""
    members_df = _block_members(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "block-lists")
    saved_df = save_table(encode_lists(members_df, BLOCK_LIST), f"{folder}/lists")
    return decode_lists(saved_df, BLOCK_LIST).withColumnRenamed("list_key", "owner")


def word_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the global dictionary to ``lists`` as one JSON record and read it back.

    The record is written even if there are no commands yet, so that clients always find one.
    """
    record_df = encode_lists(_word_members(spark, data_dir), WORD_LIST)
    folder = resolve_output_folder(spark, output_dir, "word-list")
    return decode_lists(save_table(record_df, f"{folder}/lists"), WORD_LIST)


def block_list_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_members: int = PAGE_MEMBERS,
) -> DataFrame:
    """Write the block lists to ``pages`` as paginated JSON records and read them back."""
    pages_df = encode_pages(_block_members(spark, data_dir), BLOCK_LIST, page_members)
    folder = resolve_output_folder(spark, output_dir, "block-list-pages")
    return decode_pages(save_table(pages_df, f"{folder}/pages"), BLOCK_LIST)


def word_list_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_members: int = PAGE_MEMBERS,
) -> DataFrame:
    """Write the global dictionary to ``pages`` as paginated JSON records and read them back."""
    pages_df = encode_pages(_word_members(spark, data_dir), WORD_LIST, page_members)
    folder = resolve_output_folder(spark, output_dir, "word-list-pages")
    return decode_pages(save_table(pages_df, f"{folder}/pages"), WORD_LIST)


def blocked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs each known user currently blocks, with zero for users without a list."""
    chat_users_df = read_messages(spark, data_dir).selectExpr(
        "explode(array(sender, recipient)) AS user_id"
    )
    command_users_df = read_table(spark, data_dir, "block_actions").selectExpr(
        "coalesce(record_key, '') AS user_id"
    )
    return commands.count_blocked_users(
        chat_users_df.union(command_users_df), read_blocks(spark, data_dir)
    )


def list_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the affected block list or dictionary after each valid command."""
    return commands.compute_list_sizes(
        read_blocks(spark, data_dir), read_words(spark, data_dir)
    )


def late_command_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose state differs between client timestamp order and arrival order."""
    return commands.find_clock_conflicts(read_blocks(spark, data_dir))


def _block_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return commands.deciding_blocks(read_blocks(spark, data_dir)).selectExpr(
        "owner AS list_key",
        "blocked_id AS member",
        "blocked_id AS label",
        "sent_at",
        "active",
    )


def _word_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banned words plus a null-member placeholder row for the dictionary itself."""
    members_df = commands.get_banned_words(read_words(spark, data_dir)).selectExpr(
        "list_key", "word_key AS member", "word AS label", "sent_at", "active"
    )
    placeholder_df = spark.sql(f"SELECT {literal(commands.GLOBAL_LIST)} AS list_key")
    return members_df.unionByName(placeholder_df, allowMissingColumns=True)
