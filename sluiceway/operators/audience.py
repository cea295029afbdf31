"""User interaction graphs and sketch-based activity and token metrics for chat messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sluiceway.functions.text import normalized_tokens
from sluiceway.functions.times import utc_day
from sluiceway.operators.moderation import (
    PAIR_KEY,
    filter_addressed_messages,
    get_blocked_pairs,
)

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Map-side sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def users(messages: DataFrame) -> DataFrame:
    """Return the distinct non-empty senders and recipients as ``node``."""
    nodes = messages.selectExpr("explode(array(sender, recipient)) AS node")
    return nodes.filter("node != ''").distinct()


def build_endorsement_edges(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return (source, target) edges where source has messaged and is not now blocking target."""
    message_pairs = (
        filter_addressed_messages(messages)
        .filter("sender != recipient")
        .select(*PAIR_KEY)
        .distinct()
    )
    blocking_pairs = get_blocked_pairs(blocks).selectExpr(
        "recipient AS sender", "sender AS recipient"
    )
    return message_pairs.join(blocking_pairs, list(PAIR_KEY), "left_anti").selectExpr(
        "sender AS source", "recipient AS target"
    )


def find_mutual_edges(edges: DataFrame) -> DataFrame:
    """Return (a, b) for each pair of users with an endorsement edge in both directions."""
    pairs = edges.selectExpr(
        "least(source, target) AS a", "greatest(source, target) AS b"
    )
    return pairs.groupBy("a", "b").count().filter("count = 2").drop("count")


def daily_sketches(messages: DataFrame) -> DataFrame:
    """Compute daily message counts and mergeable HLL sketches of senders and ordered pairs."""
    day_col = expr(f"{utc_day('appended_at')} AS report_day")
    return (
        filter_addressed_messages(messages)
        .groupBy(day_col)
        .agg(
            expr("count(*) AS messages"),
            expr(f"hll_sketch_agg(sender, {_SKETCH_BITS}) AS sender_sketch"),
            expr(
                f"hll_sketch_agg(xxhash64(sender, recipient), {_SKETCH_BITS}) AS pair_sketch"
            ),
        )
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily distinct senders and pairs, and trailing 7-day senders, from the sketches."""
    weekly_counts = (
        sketches.selectExpr(
            "explode(sequence(report_day, date_add(report_day, 6))) AS report_day",
            "sender_sketch",
        )
        .groupBy("report_day")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sender_sketch)) AS senders_7d"))
    )
    daily_counts = sketches.selectExpr(
        "report_day",
        "messages",
        "hll_sketch_estimate(sender_sketch) AS senders",
        "hll_sketch_estimate(pair_sketch) AS pairs",
    )
    return daily_counts.join(weekly_counts, "report_day")


def find_frequent_tokens(messages: DataFrame, min_support: float) -> DataFrame:
    """Find normalized tokens with a relative frequency of at least ``min_support``.

    Uses a bounded-memory frequent-items sketch with ``10 / min_support`` counters, which
    overestimates by less than ``0.27 * min_support``. A cutoff of ``0.8 * min_support`` therefore
    gives no false negatives, and no false positives below ``0.5 * min_support``.
    """
    num_counters = int(10 / min_support)
    tokens = messages.selectExpr(
        f"explode({normalized_tokens('content')}) AS token"
    ).filter("token != ''")
    grouped_tokens = tokens.selectExpr(
        "token", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    )
    sketches = grouped_tokens.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(token, {num_counters}) AS sketch"),
        expr("count(*) AS tokens"),
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged_sketch = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(tokens) AS total_tokens"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {int(2 / min_support)})) AS (token, uses)",
        "total_tokens",
    )
    return estimates.filter(f"uses >= {0.8 * min_support}D * total_tokens")
