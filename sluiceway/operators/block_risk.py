"""Predict which senders will be blocked next.

The model is trained on the last week before the cutoff. Features are each sender's counts as of the
start of that week, and the label is whether anyone blocked them during it. Senders are then scored
using their features as of the cutoff.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.times import utc_time
from sluiceway.operators.masking import Dictionary
from sluiceway.operators.moderation import key_blocks_by_pair

FEATURES = ("blocks", "messages", "offences", "recipients")

_LABEL_PERIOD = "INTERVAL 168 HOURS"
_REGULARIZATION = 0.1
# Partial sums reach the optimiser in nondeterministic order, causing floating-point noise well
# below this precision.
_RISK_DIGITS = 6


def train_and_score(
    messages: DataFrame, blocks: DataFrame, banned_words: DataFrame, cutoff: str
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Return the fitted model and (sender, prior_blocks, blocked_later, risk) as of ``cutoff``.

    The model's input is log(1 + count) for each of ``FEATURES``. An offence is a message that
    contains a word that was banned at the time.
    """
    sender_counts = materialize(
        _aggregate_sender_counts(messages, blocks, banned_words, cutoff),
        "sender-counts",
    )
    examples = sender_counts.filter("early_messages > 0").selectExpr(
        f"{_features_expr('early')} AS features",
        "double(prior_blocks > early_blocks) AS label",
    )
    # One low-weight pseudo-example per class keeps the fit well-defined when a class is missing.
    pseudo_examples = sender_counts.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(FEATURES)}) AS features",
        "double(id) AS label",
        "0.01D AS weight",
    )
    training_data = examples.selectExpr("*", "1D AS weight").union(pseudo_examples)
    model = LogisticRegression(regParam=_REGULARIZATION, weightCol="weight").fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    # Score with a SQL expression built from the coefficients to avoid the UDF in model.transform().
    terms = [
        f"{float(weight)!r}D * log1p(prior_{name})"
        for weight, name in zip(model.coefficients.toArray(), FEATURES)
    ]
    margin_expr = " + ".join([f"{model.intercept!r}D", *terms])
    risk_expr = f"round(1 / (1 + exp(-({margin_expr}))), {_RISK_DIGITS}) AS risk"
    return model, sender_counts.selectExpr(
        "sender", "prior_blocks", "blocked_later", risk_expr
    )


def _features_expr(period: str) -> str:
    return f"array({', '.join(f'log1p({period}_{name})' for name in FEATURES)})"


def _aggregate_sender_counts(
    messages: DataFrame, blocks: DataFrame, banned_words: DataFrame, cutoff: str
) -> DataFrame:
    """Count sender activity before the label week (``early_*``) and the cutoff (``prior_*``)."""
    before_cutoff = f"appended_at < {utc_time(cutoff)}"
    period_predicates = {
        "early": f"{before_cutoff} - {_LABEL_PERIOD}",
        "prior": before_cutoff,
    }

    def build_period_aggregates(*templates: str) -> list:
        return [
            expr(template.format(period=period, within=predicate))
            for period, predicate in period_predicates.items()
            for template in templates
        ]

    message_counts = (
        Dictionary(banned_words.filter(before_cutoff))
        .mask(messages.filter(f"sender != '' AND {before_cutoff}"))
        .groupBy("sender", "recipient")
        .agg(
            *build_period_aggregates(
                "count_if({within}) AS {period}_messages",
                "count_if({within} AND hits > 0) AS {period}_offences",
            )
        )
        .groupBy("sender")
        .agg(
            *build_period_aggregates(
                "count_if({period}_messages > 0) AS {period}_recipients",
                "sum({period}_messages) AS {period}_messages",
                "sum({period}_offences) AS {period}_offences",
            )
        )
    )
    block_counts = (
        key_blocks_by_pair(blocks.filter("active"))
        .groupBy("sender")
        .agg(
            *build_period_aggregates("count_if({within}) AS {period}_blocks"),
            expr(f"any(NOT {before_cutoff}) AS blocked_later"),
        )
    )
    return message_counts.join(block_counts, "sender", "left").fillna(0).fillna(False)
