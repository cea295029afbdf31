"""Document quality scoring with a factorisation machine trained on labelled documents.

The features are hashed words, structural text statistics and optional metadata. Pairwise feature
interactions let the model learn, for example, that many digits are fine in a table but bad in prose.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from sluiceway.folders import materialize
from sluiceway.llm import words as W
from sluiceway.llm.corpus import join_by_id, apply_text_kernel
from sluiceway.llm.factorisation import (
    FEATURES,
    FactorisationMachine,
    as_features,
    train_factorisation_machine,
)
from sluiceway.llm.sparse import SparseRows

THRESHOLD = 0.5

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, byte_class in enumerate(_BYTE_CLASSES, 1)
            if byte in byte_class
        ),
        0,
    )
    for byte in range(256)
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
# Each statistic in [0, 1] is encoded as this many ramp features to allow a piecewise-linear effect.
_RAMPS_PER_STATISTIC = 8

# Feature index layout: bias, ramps, hashed metadata, hashed words.
_METADATA_FEATURE_OFFSET = 1 + _NUM_STATISTICS * _RAMPS_PER_STATISTIC
_METADATA_BUCKETS = 2**10
_WORD_FEATURE_OFFSET = _METADATA_FEATURE_OFFSET + _METADATA_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation ``machine`` and the SQL expressions for its ``metadata`` features."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    def score(self) -> Column:
        """Return the probability that a document is good, or 0 if its text is null or has no words."""
        return apply_text_kernel(
            self._score, "DOUBLE", "text", _hash_metadata(self.metadata)
        )

    def _score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        word_slots = self.machine.parameters.shape[1] - _WORD_FEATURE_OFFSET
        features = extract_document_features(word_slots, texts, metadata)
        return pa.array(
            self.machine.chances(features)
            * features.sums(features.columns >= _WORD_FEATURE_OFFSET)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    word_slots: int = 2**14,
    max_examples: int = 24_000,
) -> QualityModel:
    """Train a model on the ``docs`` that have ``labels`` (doc_id, quality), where 1 means good.

    Each value of each ``metadata`` expression, including null, is a feature. Words are hashed into
    ``word_slots`` buckets, and every feature has ``rank`` latent factors.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. Null labels and
    ids are ignored. A document with multiple labels is positive only if all of them are, and rows
    are deduplicated by id. With no training examples, every text containing a word scores 0.5.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(boolean(quality)) AS label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = materialize(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples), "quality-labels"
    )
    inputs = docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
    features = apply_text_kernel(
        partial(_extract_arrow_features, word_slots), FEATURES, "text", "metadata"
    )
    examples = (
        join_by_id(inputs, sampled_labels, "inner")
        .select("doc_id", "label", features.alias("features"))
        .groupBy(xxhash64("doc_id").alias("draw"), "label")
        .agg(F.expr("min(features) AS features"))
    )
    machine = train_factorisation_machine(
        examples, sampled_labels.count(), _WORD_FEATURE_OFFSET + word_slots, rank
    )
    return QualityModel(machine, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, which depends only on its text and metadata."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``threshold``. Rows are scored independently."""
    return docs.filter(model.score() >= threshold)


def extract_document_features(
    word_slots: int, texts: pa.Array, metadata: pa.Array
) -> SparseRows:
    """Build one sparse feature row per text. Word counts are log-scaled and L2-normalised."""
    words = W.split_words(texts, W.ASCII_LOWER)
    n_texts = len(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    word_counts = SparseRows.counted(
        text_indices, (hashes % word_slots).astype(np.int64), n_texts
    )
    word_weights = np.log1p(word_counts.values)
    word_weights /= np.sqrt(word_counts.sums(word_weights**2))[word_counts.owners()]

    statistics = np.vstack(
        [
            _compute_byte_class_features(texts),
            _compute_word_statistics(texts, words, text_indices, hashes),
        ]
    )
    ramps = (
        np.clip(
            _RAMPS_PER_STATISTIC * statistics.T[:, :, None]
            - np.arange(_RAMPS_PER_STATISTIC),
            0,
            1,
        )
        - 0.5
    )
    metadata_buckets = (
        metadata.flatten().to_numpy().reshape(n_texts, -1 if n_texts else 0)
    )
    fixed_columns = [
        np.tile(np.arange(_METADATA_FEATURE_OFFSET), (n_texts, 1)),
        _METADATA_FEATURE_OFFSET + metadata_buckets,
    ]
    ramps = ramps.reshape(n_texts, _NUM_STATISTICS * _RAMPS_PER_STATISTIC)
    fixed_values = np.hstack(
        [np.ones((n_texts, 1)), ramps, np.ones(metadata_buckets.shape)]
    )

    insert_positions = np.repeat(word_counts.bounds[:-1], fixed_values.shape[1])
    return SparseRows(
        word_counts.bounds + fixed_values.shape[1] * np.arange(n_texts + 1),
        np.insert(
            _WORD_FEATURE_OFFSET + word_counts.columns,
            insert_positions,
            np.hstack(fixed_columns).ravel(),
        ),
        np.insert(word_weights, insert_positions, fixed_values.ravel()),
    )


def _extract_arrow_features(
    word_slots: int, texts: pa.Array, metadata: pa.Array
) -> pa.Array:
    return as_features(extract_document_features(word_slots, texts, metadata))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    bucket_exprs = [
        f"pmod(xxhash64({index}, string({expr})), {_METADATA_BUCKETS})"
        for index, expr in enumerate(metadata)
    ]
    return F.expr(f"CAST(array({', '.join(bucket_exprs)}) AS ARRAY<INT>)")


def _compute_byte_class_features(texts: pa.Array) -> np.ndarray:
    """Compute each byte class's fraction of each text, square-rooted to spread out small values."""
    data, offsets = W.get_text_buffers(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    text_lengths = np.diff(offsets)
    positions = np.flatnonzero(class_ids > 0)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    flat_indices = (class_ids[positions].astype(np.int64) - 1) * len(
        texts
    ) + text_indices
    counts = np.bincount(flat_indices, minlength=len(_BYTE_CLASSES) * len(texts))
    return np.sqrt(
        counts.reshape(len(_BYTE_CLASSES), len(texts)) / np.maximum(text_lengths, 1)
    )


def _compute_word_statistics(
    texts: pa.Array,
    words: W.TokenizedTexts,
    text_indices: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Compute three length and four repetition statistics, each scaled to roughly [0, 1]."""
    line_counts = _count_line_occurrences(texts)
    n_texts = len(texts)
    n_words = np.maximum(words.counts(), 1)
    n_lines = np.maximum(line_counts.sums(line_counts.values), 1)

    def count_hashes(row_indices: np.ndarray, item_hashes: np.ndarray) -> SparseRows:
        return SparseRows.counted(
            row_indices, (item_hashes >> 33).astype(np.int64), n_texts
        )

    def count_duplicates(counts: SparseRows) -> np.ndarray:
        return counts.sums(counts.values - 1)

    word_counts = count_hashes(text_indices, hashes)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, word_counts.owners(), word_counts.values)
    in_same_text = text_indices[:-3] == text_indices[3:]
    ngram_counts = count_hashes(
        text_indices[3:][in_same_text], W.hash_ngrams(hashes, 4)[in_same_text]
    )
    return np.vstack(
        [
            np.log2(n_words) / 12,
            np.log2(1 + n_words / n_lines) / 10,
            W.sum_segments(words.ends - words.starts, words.bounds) / n_words / 16,
            count_duplicates(word_counts) / n_words,
            np.sqrt(top_word_counts / n_words),
            count_duplicates(ngram_counts) / n_words,
            count_duplicates(line_counts) / n_lines,
        ]
    )


def _count_line_occurrences(texts: pa.Array) -> SparseRows:
    """Count the occurrences of each distinct non-empty line in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_nonempty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_ids = pc.dictionary_encode(lines.flatten()).indices.to_numpy()
    text_indices = lines.value_parent_indices().to_numpy()
    return SparseRows.counted(
        text_indices[is_nonempty], line_ids[is_nonempty], len(texts)
    )
