"""Jobs that moderate archived messages and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.concurrency import cached, run_concurrently
from sluiceway.folders import resolve_output_folder, save_table, write_table
from sluiceway.operators import codec, commands, moderation
from sluiceway.operators import moderation_reports as reports
from sluiceway.operators.masking import Dictionary
from sluiceway.operators.records import PARTITION, filter_topics
from sluiceway.payloads import CHAT_TOPICS, ChatTopics
from sluiceway.plans.inputs import (
    read_blocks,
    read_raw_records,
    read_messages_for_text_processing,
    read_messages,
    read_verdicts,
    read_words,
)

_MASKED_TEXT = ("partition_no", "log_offset", "masked AS content", "hits")


def moderate_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the archived messages delivered to each user, with banned words masked.

    Each message is evaluated against the blocks and banned words in effect when it arrived.
    Writes the ``delivered`` table.
    """
    delivered_df = moderation.select_deliveries(read_verdicts(spark, data_dir)).drop(
        "appended_at"
    )
    folder = resolve_output_folder(spark, output_dir, "moderate-history")
    return save_table(delivered_df, f"{folder}/delivered")


def moderation_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: ChatTopics = CHAT_TOPICS,
    partitions: int = 3,
    rules_dir: str | None = None,
) -> DataFrame:
    """Restore the rules from the command archive, then moderate the backlog of newer raw records.

    Writes ``verdicts``, the delivered records to ``topics``, undecodable ones to ``quarantine``,
    and the updated rules to ``blocks`` and ``words``. To process a later backlog, pass this
    run's ``output_dir`` as ``rules_dir``; the rules are then restored from there.
    """
    folder = resolve_output_folder(spark, output_dir, "moderation-catch-up")
    if rules_dir is None:
        initial_blocks_df = read_blocks(spark, data_dir)
        initial_words_df = read_words(spark, data_dir)
    elif rules_dir.rstrip("/") == folder.rstrip("/"):
        raise ValueError("a run cannot write over the rules that it starts from")
    else:
        initial_blocks_df = spark.read.schema(commands.BLOCK_COMMAND_SCHEMA).parquet(
            f"{rules_dir}/blocks"
        )
        initial_words_df = spark.read.schema(commands.WORD_COMMAND_SCHEMA).parquet(
            f"{rules_dir}/words"
        )
    backlog_df = filter_topics(read_raw_records(spark, data_dir), list(topics.inputs))
    with cached(codec.decode(backlog_df, topics.inputs)) as decoded_df:
        blocks_df = commands.as_initial_commands(initial_blocks_df).unionByName(
            commands.block_commands(codec.filter_valid(decoded_df, topics.blocks))
        )
        words_df = commands.as_initial_commands(initial_words_df).unionByName(
            commands.word_commands(codec.filter_valid(decoded_df, topics.words))
        )
        messages_df = moderation.clean_messages(
            codec.filter_valid(decoded_df, topics.messages)
        )
        moderated_df = moderation.moderate(messages_df, blocks_df, Dictionary(words_df))

        def write_verdicts_and_deliveries() -> DataFrame:
            saved_df = save_table(
                moderated_df.drop("content", "hit_words"), f"{folder}/verdicts"
            )
            records_df = moderation.encode_deliveries(
                saved_df, topics.delivered, partitions
            )
            write_table(records_df, f"{folder}/topics", PARTITION)
            return saved_df

        verdicts_df, *_ = run_concurrently(
            spark,
            write_verdicts_and_deliveries,
            lambda: write_table(
                codec.filter_rejected(decoded_df), f"{folder}/quarantine", ["topic"]
            ),
            lambda: write_table(
                commands.deciding_blocks(blocks_df), f"{folder}/blocks"
            ),
            lambda: write_table(commands.deciding_words(words_df), f"{folder}/words"),
        )
    return verdicts_df.selectExpr(
        "partition_no",
        "log_offset",
        "sender",
        "recipient",
        "outcome",
        "masked AS content",
    )


def drop_blocked_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived messages whose recipient does not currently block the sender."""
    blocked_pairs_df = moderation.get_blocked_pairs(read_blocks(spark, data_dir))
    return moderation.drop_blocked(
        read_messages(spark, data_dir), blocked_pairs_df
    ).drop("appended_at")


def drop_blocked_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages whose recipient blocked the sender as of arrival; return the rest unmasked."""
    flagged_df = moderation.with_dropped(
        read_messages(spark, data_dir), read_blocks(spark, data_dir)
    )
    return flagged_df.filter("NOT dropped").drop("appended_at", "dropped")


def blocked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived messages hidden by the current block lists, with each block's time."""
    blocked_pairs_df = moderation.get_blocked_pairs(read_blocks(spark, data_dir))
    return moderation.select_blocked(
        read_messages(spark, data_dir), blocked_pairs_df
    ).selectExpr(
        "partition_no",
        "log_offset",
        "id",
        "sender",
        "recipient",
        "blocked_at",
        "appended_at < blocked_at AS before_block",
    )


def mask_words_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the currently banned words in every archived message."""
    dictionary = Dictionary(
        commands.as_initial_commands(
            commands.get_banned_words(read_words(spark, data_dir))
        )
    )
    return dictionary.mask(
        read_messages_for_text_processing(spark, data_dir)
    ).selectExpr(*_MASKED_TEXT)


def mask_words_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the words banned as of each message's arrival, including in blocked messages."""
    dictionary = Dictionary(read_words(spark, data_dir))
    return dictionary.mask(
        read_messages_for_text_processing(spark, data_dir)
    ).selectExpr(*_MASKED_TEXT)


def masking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original text, masked text and matched words of each message delivered masked."""
    dictionary = Dictionary(read_words(spark, data_dir))
    messages_df = read_messages_for_text_processing(spark, data_dir)
    return reports.find_masked_messages(
        messages_df, read_blocks(spark, data_dir), dictionary
    )


def moderation_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, masked and clean messages and their senders per day."""
    return reports.compute_daily_totals(read_verdicts(spark, data_dir))


def remoderation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages moderated differently by the current rules and those in effect on arrival."""
    return reports.find_remoderation_differences(
        read_messages_for_text_processing(spark, data_dir),
        read_blocks(spark, data_dir),
        read_words(spark, data_dir),
    )


def block_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive block intervals from the commands and count the messages dropped in each."""
    return reports.compute_block_periods(
        read_blocks(spark, data_dir), read_messages(spark, data_dir)
    )


def banned_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per banned word to identify entries that never match or match too often."""
    return reports.count_word_hits(
        read_verdicts(spark, data_dir), read_words(spark, data_dir)
    )


def sender_abuse_ranking(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Rank the senders blocked by the most users, with their dropped and masked message counts."""
    verdicts_df = read_verdicts(spark, data_dir)
    return reports.rank_most_blocked_senders(
        verdicts_df, read_blocks(spark, data_dir), count
    )


def inbox_latest(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest ``count`` delivered messages for each user, deduplicating retries."""
    dictionary = Dictionary(read_words(spark, data_dir))
    messages_df = read_messages(spark, data_dir)
    return reports.build_inboxes(
        messages_df, read_blocks(spark, data_dir), dictionary, count
    )


def mask_evasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that evade masking, such as a banned word in brackets or split by dots."""
    return reports.find_masking_evasions(
        read_messages_for_text_processing(spark, data_dir), read_words(spark, data_dir)
    )


def banned_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unbanned words by how often a sender is blocked within a day of using them."""
    messages_df = read_messages(spark, data_dir)
    flagged_df = reports.with_flagged(messages_df, read_blocks(spark, data_dir))
    return reports.suggest_banned_words(flagged_df, read_words(spark, data_dir))
