"""Toxicity scoring on deobfuscated text.

The classifier uses cues as features: words and word prefixes that are far more likely in toxic
documents. Cue weights are non-negative, so benign words cannot cancel out an insult. A log-length
penalty can only lower the score, and accounts for long texts containing some cues by chance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from sluiceway.folders import materialize
from sluiceway.llm import words as W
from sluiceway.llm.char_model import CharModel, train_char_model
from sluiceway.llm.corpus import join_by_id, apply_text_kernel, slice_by_bytes
from sluiceway.llm.deobfuscation import Deobfuscator

THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6)
_MIN_ODDS_RATIO = 3
_CUE_L2_PENALTY = 1.0
_COMMON_L2_PENALTY = 0.02
# Divisor that puts the log word count on the same scale as the other features.
_LENGTH_SCALE = 5
# Keeps a text without any cue below the threshold, however short it is.
_MAX_BIAS = -1.0
_TRAINING_STEPS = 400
_COUNTING_SLICE_BYTES = 2 * 2**20
_FEATURES_SCHEMA = "cues ARRAY<INT>, strengths ARRAY<DOUBLE>, length DOUBLE"


@dataclass(frozen=True)
class ToxicityModel:
    """A character model and the logistic regression ``weights`` for the hashed ``cues``."""

    characters: CharModel
    cues: np.ndarray
    weights: np.ndarray
    length_discount: float
    bias: float

    def restored(self, text: Column | str = "text") -> Column:
        """Return the lowercased, deobfuscated text used for scoring. Nulls become empty strings."""
        return apply_text_kernel(Deobfuscator(self.characters).restore, "STRING", text)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic. Null or empty text is never rejected."""
        return apply_text_kernel(
            partial(self._score, Deobfuscator(self.characters)), "DOUBLE", text
        )

    def _score(self, deobfuscator: Deobfuscator, texts: pa.Array) -> pa.Array:
        features = _vectorize_texts(self.cues, deobfuscator.restore(texts))
        return pa.array(
            _predict_probabilities(
                features, self.weights, self.length_discount, self.bias
            )
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Train a character model on all ``docs`` and a classifier on ``labels`` (doc_id, toxic).

    The classifier is fitted on at most ``max_examples`` labelled documents, sampled by ID hash,
    and has a weight for every cue selected from that sample. Null labels are ignored, a document
    with multiple labels is toxic if any label is, and identical texts are deduplicated. Without
    toxic examples, no text reaches ``THRESHOLD``.
    """
    texts = docs.select("doc_id", "text")
    char_model = train_char_model(texts)
    sampled_labels = (
        labels.filter("toxic IS NOT NULL")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    deduplicated = (
        join_by_id(texts, sampled_labels, "inner")
        .groupBy("text")
        .agg(expr("max(toxic) AS toxic"))
    )
    deobfuscated_col = apply_text_kernel(
        Deobfuscator(char_model).restore, "STRING", "text"
    ).alias("text")
    examples = materialize(
        deduplicated.select(deobfuscated_col, "toxic"), "toxicity-examples"
    )

    cues = _select_features(examples)
    features_col = apply_text_kernel(
        partial(_vectorize_texts, cues), _FEATURES_SCHEMA, "text"
    ).alias("inputs")
    vectorized = examples.select(features_col, "toxic", xxhash64("text").alias("draw"))
    training_table = vectorized.orderBy("draw", "toxic").limit(max_examples).toArrow()
    return ToxicityModel(
        char_model, cues, *_fit_logistic_regression(training_table, len(cues))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and toxicity ``score``, which depends only on its text."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``. Rows are scored independently."""
    return docs.filter(model.score() < threshold)


def _extract_features(words: W.TokenizedTexts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, feature hashes) for whole words and for each prefix length."""
    features = [(np.arange(len(words)), words.hashes())]
    for prefix_length in _STEM_BYTES:
        eligible_indices = np.flatnonzero(words.ends - words.starts >= prefix_length)
        features.append(
            (eligible_indices, words.heads(prefix_length)[eligible_indices])
        )
    return [(word_indices, hashes.view(np.int64)) for word_indices, hashes in features]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count feature occurrences in toxic and clean documents, deduplicating words per document."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _COUNTING_SLICE_BYTES):
            words = W.split_normalized_words(batch["text"][row_slice])
            text_indices = words.owners()
            _, first_indices = np.unique(
                W.combine_hashes(words.hashes(), text_indices.view(np.uint64)), True
            )
            unique_words = W.TokenizedTexts(
                words.data,
                words.starts[first_indices],
                words.ends[first_indices],
                words.bounds,
            )
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                text_indices[first_indices]
            ]
            for feature_type, (word_indices, hashes) in enumerate(
                _extract_features(unique_words)
            ):
                features, feature_indices = np.unique(hashes, return_inverse=True)
                yield pa.record_batch(
                    {
                        "feature": features,
                        "whole": np.full(len(features), feature_type == 0),
                        "toxic": np.bincount(
                            feature_indices[is_toxic[word_indices]],
                            minlength=len(features),
                        ),
                        "clean": np.bincount(
                            feature_indices[~is_toxic[word_indices]],
                            minlength=len(features),
                        ),
                    }
                )


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select features by the lower confidence bound (two standard errors) of the log odds ratio."""
    partial_counts = examples.mapInArrow(
        _count_features, "feature BIGINT, whole BOOLEAN, toxic BIGINT, clean BIGINT"
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("toxic", "clean")
    ]
    counts = materialize(
        partial_counts.groupBy("feature", "whole").agg(*sum_exprs), "feature-counts"
    )
    totals = counts.filter("whole").agg(*sum_exprs).first()
    prior_log_odds = math.log((totals.toxic + 0.5) / (totals.clean + 0.5))
    lower_bound_expr = f"""ln((toxic + 0.5D) / (clean + 0.5D)) - ({prior_log_odds}D)
        - 2 * sqrt(1 / (toxic + 0.5D) + 1 / (clean + 0.5D))"""
    selected = counts.filter(
        f"toxic > 1 AND {lower_bound_expr} > ln({_MIN_ODDS_RATIO})"
    )
    return np.unique(selected.select("feature").toArrow()["feature"].to_numpy())


def _vectorize_texts(cues: np.ndarray, texts: pa.Array) -> pa.Array:
    """Encode each text as sparse indices into ``cues``, log counts and a scaled log length."""
    words = W.split_normalized_words(texts)
    text_indices, packed_pairs = words.owners(), []
    for word_indices, hashes in _extract_features(words):
        cue_indices = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
        packed_pairs.append(
            text_indices[word_indices[cue_indices >= 0]] << 32
            | cue_indices[cue_indices >= 0]
        )
    unique_pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    offsets = np.searchsorted(unique_pairs >> 32, np.arange(len(texts) + 1))
    return W.to_struct_array(
        cues=W.to_list_array(unique_pairs.astype(np.int32), offsets),
        strengths=W.to_list_array(np.log1p(counts), offsets),
        length=np.log1p(words.counts()) / _LENGTH_SCALE,
    )


def _flatten_sparse_features(
    features: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten ``features`` to COO format: (text indices, cue indices, values)."""
    cues = features.field("cues")
    values = features.field("strengths")
    coo_arrays = cues.value_parent_indices(), cues.flatten(), values.flatten()
    return tuple(array.to_numpy() for array in coo_arrays)


def _predict_probabilities(
    features: pa.Array, weights: np.ndarray, length_discount: float, bias: float
) -> np.ndarray:
    text_indices, cues, values = _flatten_sparse_features(features)
    weighted_sums = np.bincount(text_indices, weights[cues] * values, len(features))
    return 1 / (
        1
        + np.exp(
            length_discount * features.field("length").to_numpy() - bias - weighted_sums
        )
    )


def _fit_logistic_regression(
    examples: pa.Table, cue_count: int
) -> tuple[np.ndarray, float, float]:
    """Fit a logistic regression with projected AdaGrad and return (weights, length discount, bias).

    Each weight is the sum of a shared term and a regularized per-cue term, so rare cues shrink
    toward the shared weight learned from common ones.
    """
    features = examples["inputs"].combine_chunks()
    labels = examples["toxic"].to_numpy().astype(float)
    (text_indices, cues, values), lengths = (
        _flatten_sparse_features(features),
        features.field("length").to_numpy(),
    )
    parameters = np.zeros(cue_count + 3)
    squared_grad_sums = np.full(cue_count + 3, 1e-9)
    l2_penalties = np.r_[
        np.full(cue_count, _CUE_L2_PENALTY), _COMMON_L2_PENALTY, _COMMON_L2_PENALTY, 0
    ]
    for _ in range(_TRAINING_STEPS):
        cue_weights, (shared_weight, length_discount, bias) = (
            parameters[:-3],
            parameters[-3:],
        )
        errors = (
            _predict_probabilities(
                features, cue_weights + shared_weight, length_discount, bias
            )
            - labels
        )
        cue_grads = np.bincount(cues, errors[text_indices] * values, cue_count)
        # An empty, non-toxic pseudo-example gives the bias a gradient even without labels.
        bias_grad = errors.sum() + 1 / (1 + math.exp(-bias))
        grads = (
            np.r_[cue_grads, cue_grads.sum(), -errors @ lengths, bias_grad]
            + l2_penalties * parameters
        )
        squared_grad_sums += grads**2
        parameters = parameters - grads / np.sqrt(squared_grad_sums)
        parameters = np.r_[
            np.maximum(parameters[:-1], 0), min(parameters[-1], _MAX_BIAS)
        ]
    return cue_weights + shared_weight, float(length_discount), float(bias)
