"""Reports on moderation outcomes and gaps in rule coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.arrays import occurrence_counts
from sluiceway.functions.sql import once
from sluiceway.functions.text import keep_alphanumeric, normalized_tokens
from sluiceway.functions.times import DAY, MICROS, micros_between, utc_day
from sluiceway.operators.commands import (
    get_banned_words,
    command_ordering,
    filter_global_word_commands,
    as_initial_commands,
    with_delta,
)
from sluiceway.operators.keyed import (
    first_by_key,
    last_by_key,
    lookup_join,
    top_n,
    top_n_by_key,
)
from sluiceway.operators.masking import Dictionary
from sluiceway.operators.moderation import (
    PAIR_KEY,
    PAIR_BUCKET_SECONDS,
    get_blocked_pairs,
    key_blocks_by_pair,
    join_commands_as_of,
    with_dropped,
)
from sluiceway.operators.ordered import (
    Ordering,
    as_of_join,
    following,
    running_count,
    with_window_aggregates,
)
from sluiceway.schemas import TOPIC_ORDER


def find_masked_messages(
    messages: DataFrame, blocks: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return delivered messages whose content was changed by masking, with the matched words.

    Only changed messages are joined against the blocks.
    """
    outcome = once("struct(masked, hit_words)")
    masked = dictionary.mask(messages).selectExpr(
        *messages.columns, f"{outcome} AS outcome"
    )
    changed = masked.filter("outcome.masked != content").selectExpr(
        *messages.columns, "outcome.*"
    )
    moderated = with_dropped(materialize(changed, "changed-messages"), blocks)
    return moderated.filter("NOT dropped").selectExpr(
        "partition_no",
        "log_offset",
        "id",
        "content AS content_before",
        "masked AS content_after",
        "array_join(sort_array(array_distinct(hit_words)), ' ') AS words",
    )


def compute_daily_totals(verdicts: DataFrame) -> DataFrame:
    """Count messages by outcome, masked tokens and distinct senders per UTC day."""
    per_sender = verdicts.groupBy(
        expr(f"{utc_day('appended_at')} AS report_day"), "sender"
    ).agg(
        expr("count(*) AS messages"),
        expr("count_if(outcome = 'dropped') AS dropped"),
        expr("count_if(outcome = 'masked') AS masked"),
        expr("count_if(outcome = 'clean') AS clean"),
        expr("sum(hits) AS masked_tokens"),
    )
    count_columns = ("messages", "dropped", "masked", "clean", "masked_tokens")
    return per_sender.groupBy("report_day").agg(
        *(expr(f"sum({name}) AS {name}") for name in count_columns),
        expr("count(*) AS senders"),
        expr("count_if(clean < messages) AS flagged_senders"),
    )


def find_remoderation_differences(
    messages: DataFrame, blocks: DataFrame, word_commands: DataFrame
) -> DataFrame:
    """Find messages whose delivered text differs between the rules at arrival and current rules."""
    historically_masked = (
        Dictionary(word_commands)
        .mask(messages)
        .selectExpr(*messages.columns, "masked AS masked_then")
    )
    remasked = (
        Dictionary(as_initial_commands(word_commands))
        .mask(historically_masked)
        .selectExpr(
            *PAIR_KEY,
            *TOPIC_ORDER,
            "masked_then",
            "nullif(masked, masked_then) AS masked_otherwise",
        )
    )
    # Attach the current block to each of its pair's commands, and to a synthetic command that sorts
    # before every message, so one shuffle of the messages yields both historical and current state.
    current_blocks = get_blocked_pairs(blocks).selectExpr(*PAIR_KEY, "true AS today")
    block_states = (
        lookup_join(key_blocks_by_pair(blocks), current_blocks, PAIR_KEY, "left")
        .unionByName(current_blocks, allowMissingColumns=True)
        .selectExpr("*", "struct(active AS earlier, today) AS blocked")
    )
    compared = join_commands_as_of(remasked, block_states, "blocked").selectExpr(
        "*",
        "if(blocked.earlier, NULL, masked_then) AS content_then",
        "if(blocked.today, NULL, coalesce(masked_otherwise, masked_then)) AS content_now",
    )
    return compared.filter("content_then IS DISTINCT FROM content_now").selectExpr(
        "partition_no",
        "log_offset",
        """CASE WHEN content_now IS NULL THEN 'now_dropped'
           WHEN content_then IS NULL THEN 'now_delivered' ELSE 'text_changed' END AS difference""",
        "content_then",
        "content_now",
    )


def compute_block_periods(blocks: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each pair's block periods and the number of messages dropped during each."""
    transitions = with_window_aggregates(
        with_delta(key_blocks_by_pair(blocks), *PAIR_KEY).filter("delta != 0"),
        command_ordering(*PAIR_KEY),
        period_no=running_count("active"),
        ended_at=following("appended_at"),
    )
    transitions = materialize(transitions, "block-switches")
    period_states = transitions.withColumn(
        "period_no", expr("if(active, period_no, 0)")
    )
    dropped_counts = (
        join_commands_as_of(messages, period_states, "period_no")
        .filter("period_no > 0")
        .groupBy(*PAIR_KEY, "period_no")
        .count()
    )
    periods = transitions.filter("active").join(
        dropped_counts, [*PAIR_KEY, "period_no"], "left"
    )
    return periods.selectExpr(
        "recipient AS owner",
        "sender AS blocked_id",
        "period_no",
        "appended_at AS started_at",
        "ended_at",
        "coalesce(count, 0) AS stopped",
    )


def count_word_hits(verdicts: DataFrame, word_commands: DataFrame) -> DataFrame:
    """Count masking hits for every word that was ever banned, including words with no hits."""
    word_states = last_by_key(
        filter_global_word_commands(word_commands),
        ["word_key"],
        TOPIC_ORDER,
        "any(active) AS added",
    )
    usage = _aggregate_usage(verdicts, "hit_words").withColumnRenamed(
        "item", "word_key"
    )
    return (
        word_states.filter("added")
        .join(usage, "word_key", "left")
        .selectExpr(
            "word_key",
            "active",
            "coalesce(uses, 0) AS hits",
            "coalesce(messages, 0) AS messages",
            "coalesce(senders, 0) AS senders",
            "last_used_at AS last_hit_at",
        )
    )


def find_masking_evasions(messages: DataFrame, word_commands: DataFrame) -> DataFrame:
    """Find spellings that evade masking but match a banned word once symbols are stripped."""
    has_symbols = f"form -> form != {keep_alphanumeric('form')}"
    candidate_tokens = once(f"filter({normalized_tokens('content')}, {has_symbols})")
    usage = _aggregate_usage(
        messages.selectExpr("*", f"{candidate_tokens} AS suspects"), "suspects"
    ).selectExpr(
        "item AS spelling",
        f"{keep_alphanumeric('item')} AS word_key",
        "uses",
        "messages",
        "senders",
    )
    banned = get_banned_words(word_commands).select("word_key")
    matched = lookup_join(
        usage.filter("word_key != ''"), banned, ["word_key"], "left_semi"
    )
    return lookup_join(matched, banned.toDF("spelling"), ["spelling"], "left_anti")


def _aggregate_usage(messages: DataFrame, array_column: str) -> DataFrame:
    """Aggregate occurrences, messages, distinct senders and last use per ``array_column`` item."""
    per_sender = (
        messages.selectExpr(
            "sender", "appended_at", f"inline({occurrence_counts(array_column)})"
        )
        .groupBy("item", "sender")
        .agg(
            expr("sum(uses) AS uses"),
            expr("sum(holders) AS messages"),
            expr("max(appended_at) AS last_used_at"),
        )
    )
    return per_sender.groupBy("item").agg(
        expr("sum(uses) AS uses"),
        expr("sum(messages) AS messages"),
        expr("count(*) AS senders"),
        expr("max(last_used_at) AS last_used_at"),
    )


def rank_most_blocked_senders(
    verdicts: DataFrame, blocks: DataFrame, limit: int
) -> DataFrame:
    """Rank the top ``limit`` senders by active blocks, then by dropped and masked messages."""
    message_counts = (
        verdicts.filter("sender != ''")
        .groupBy("sender")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(outcome = 'dropped') AS dropped"),
            expr("count_if(outcome = 'masked') AS masked"),
        )
    )
    block_counts = (
        get_blocked_pairs(blocks).groupBy("sender").agg(expr("count(*) AS blocked_by"))
    )
    sender_stats = message_counts.join(block_counts, "sender", "left").fillna(0)
    ranked = top_n(
        sender_stats, ["-blocked_by", "-dropped", "-masked", "sender"], limit, "place"
    )
    return ranked.selectExpr(
        "sender", "place", "blocked_by", "messages", "dropped", "masked"
    )


def build_inboxes(
    messages: DataFrame, blocks: DataFrame, dictionary: Dictionary, limit: int
) -> DataFrame:
    """Return each recipient's latest ``limit`` deduplicated deliveries, masking only those rows."""
    delivered = with_dropped(messages, blocks).filter("NOT dropped")
    deduplicated = first_by_key(
        delivered, [*PAIR_KEY, "id", "sent_at", "content"], TOPIC_ORDER
    )
    descending_order = [f"{name} DESC" for name in TOPIC_ORDER]
    latest = top_n_by_key(deduplicated, ["recipient"], descending_order, limit, "place")
    return dictionary.mask(latest).selectExpr(
        "recipient", "place", "id", "sender", "masked AS content", "appended_at"
    )


def with_flagged(
    messages: DataFrame, blocks: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Add ``flagged``: whether the recipient blocked the sender in the next ``window_seconds``."""
    # Negate the timestamps so that the backward as-of join finds the next block.
    negated_time = "-unix_micros(appended_at) AS countdown"
    block_events = key_blocks_by_pair(blocks.filter("active")).selectExpr(
        "*", negated_time, "appended_at AS blocked_at"
    )
    ordering = Ordering(
        PAIR_KEY, ["countdown"], f"countdown div {PAIR_BUCKET_SECONDS * MICROS}"
    )
    message_events = messages.selectExpr("*", negated_time)
    joined = as_of_join(
        message_events, block_events, ordering, "blocked_at", salt="log_offset"
    )
    delay_micros = micros_between("appended_at", "blocked_at")
    return joined.selectExpr(
        *messages.columns,
        f"({delay_micros} <= {window_seconds * MICROS}) IS TRUE AS flagged",
    )


def suggest_banned_words(
    flagged_messages: DataFrame,
    word_commands: DataFrame,
    min_messages: int = 5,
    prior_weight: int = 20,
) -> DataFrame:
    """Compute each non-banned word's lift: its messages' flag rate relative to the overall rate.

    Each word's rate is smoothed towards the overall rate with a pseudocount of ``prior_weight``
    messages, so that rare words do not rank highest by chance.
    """
    # Append an empty sentinel token to every message to get the overall totals in the same pass.
    tokens = f"array_distinct(array_append({normalized_tokens('content')}, ''))"
    token_counts = (
        flagged_messages.selectExpr(
            "flagged AS is_flagged", f"explode({tokens}) AS token"
        )
        .groupBy("token")
        .agg(
            expr("count_if(is_flagged) AS flagged"),
            expr("count_if(NOT is_flagged) AS unflagged"),
        )
        .filter(f"token = '' OR flagged + unflagged >= {min_messages}")
    )
    token_counts = materialize(token_counts, "token-counts")
    overall_rate = token_counts.filter("token = ''").selectExpr(
        "(flagged + 1) / (flagged + unflagged + 2)"
    )
    banned = get_banned_words(word_commands).selectExpr("word_key AS token")
    candidates = token_counts.filter("token != ''").join(banned, "token", "left_anti")
    smoothed_rate = (
        f"(flagged + {prior_weight} * usual) / (flagged + unflagged + {prior_weight})"
    )
    return candidates.withColumn("usual", overall_rate.scalar()).selectExpr(
        "* EXCEPT (usual)", f"{smoothed_rate} / usual AS lift"
    )
