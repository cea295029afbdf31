"""User analytics jobs for chat moderators."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.folders import resolve_output_folder, save_table
from sluiceway.operators import audience, block_risk, graphs
from sluiceway.plans.inputs import (
    read_blocks,
    read_messages_for_text_processing,
    read_words,
)
from sluiceway.sources.tables import read_table


def active_users_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing-week distinct counts of senders and conversations.

    Writes ``daily_sketches``, which can be merged to estimate counts for any other date range.
    """
    sketches = audience.daily_sketches(read_table(spark, data_dir, "chat_messages"))
    folder = resolve_output_folder(spark, output_dir, "active-users")
    return audience.active_users(save_table(sketches, f"{folder}/daily_sketches"))


def frequent_tokens_approx(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequent tokens, which would cause excessive masking if banned."""
    return audience.find_frequent_tokens(
        read_messages_for_text_processing(spark, data_dir), share
    )


def chat_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users who message each other, excluding blocked pairs."""
    messages = read_table(spark, data_dir, "chat_messages")
    edges = audience.find_mutual_edges(
        audience.build_endorsement_edges(messages, read_blocks(spark, data_dir))
    )
    components = graphs.connected_components(audience.users(messages), edges)
    return components.selectExpr(
        "node AS user_id", "component AS circle_id", "size AS circle_size"
    )


def sender_reputation(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the message graph to distinguish established users from one-way senders."""
    messages = read_table(spark, data_dir, "chat_messages")
    edges = audience.build_endorsement_edges(messages, read_blocks(spark, data_dir))
    scores = graphs.page_rank(audience.users(messages), edges, iterations, damping)
    return scores.selectExpr("node AS user_id", "score", "in_degree AS endorsers")


def block_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-03-22",
) -> DataFrame:
    """Train on activity before ``cutoff`` (UTC) to predict which senders are blocked after it.

    Saves the fitted model to ``model`` and returns each sender's risk score and actual outcome.
    """
    model, scores = block_risk.train_and_score(
        read_messages_for_text_processing(spark, data_dir),
        read_blocks(spark, data_dir),
        read_words(spark, data_dir),
        cutoff,
    )
    model.write().overwrite().save(
        f"{resolve_output_folder(spark, output_dir, 'block-risk')}/model"
    )
    return scores
