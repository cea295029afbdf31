"""A character n-gram language model of the words in a corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.llm import words as W
from sluiceway.llm.corpus import slice_by_bytes, sanitize_text

ORDER = 5
BOUNDARY = " "

# N-grams are counted in a fixed-size hash table, which bounds the model size for any corpus.
_HASH_BUCKETS = 2_097_143
_HASH_BASE = 1_000_003
_ALPHABET_SIZE = 100
_PRIOR_WEIGHT = 3.0
_COUNTING_SLICE_BYTES = 4 * 2**20
_WORD_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class CharModel:
    """Hashed ``counts`` of character n-grams up to length ``ORDER`` in boundary-padded words."""

    counts: np.ndarray

    def cost(self, context: str, char: str) -> float:
        """Return the negative log probability, in nats, of ``char`` given ``context``.

        Each context length uses the estimate from the next shorter one as its prior.
        """
        prob = 1 / _ALPHABET_SIZE
        for start in range(len(context), -1, -1):
            bucket = _hash_ngram(context[start:])
            context_count = float(self.counts[bucket])
            ngram_count = min(
                float(self.counts[(bucket * _HASH_BASE + ord(char)) % _HASH_BUCKETS]),
                context_count,
            )
            prob = (ngram_count + _PRIOR_WEIGHT * prob) / (
                context_count + _PRIOR_WEIGHT
            )
        return -math.log(prob)

    def word_costs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's total and maximum character cost, including its end boundary."""
        starts = range(0, max(len(words), 1), _WORD_BATCH_SIZE)
        results = (
            self._word_costs(words[start : start + _WORD_BATCH_SIZE])
            for start in starts
        )
        return tuple(map(np.concatenate, zip(*results)))

    def _word_costs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, lengths = _encode_with_boundaries(words)
        starts = W.counts_to_offsets(lengths)[:-1]
        positions = W.concat_ranges(np.zeros_like(lengths), lengths)
        buckets = np.full(len(codes), _hash_ngram(""))
        probs = np.full(len(codes), 1 / _ALPHABET_SIZE)
        context_counts = self.counts[buckets]
        for n in range(ORDER):
            buckets = buckets * _HASH_BASE + codes
            # In NumPy, division by a constant is several times faster than modulo.
            buckets -= buckets // _HASH_BUCKETS * _HASH_BUCKETS
            ngram_counts = self.counts.take(buckets)
            smoothed = np.minimum(ngram_counts, context_counts) + _PRIOR_WEIGHT * probs
            np.copyto(
                probs, smoothed / (context_counts + _PRIOR_WEIGHT), where=positions >= n
            )
            buckets = np.roll(buckets, 1)
            context_counts = np.roll(ngram_counts, 1)
        costs = -np.log(probs)
        costs[starts] = 0
        return np.add.reduceat(costs, starts), np.maximum.reduceat(costs, starts)


def train_char_model(docs_df: DataFrame) -> CharModel:
    """Train a model on the lowercased words in ``docs_df``. With no words, the model is uniform."""
    partial_df = docs_df.select(sanitize_text().alias("text")).mapInArrow(
        _count, "slot BIGINT, n DOUBLE"
    )
    totals = partial_df.groupBy("slot").agg(expr("float(sum(n)) AS n")).toArrow()
    counts = np.zeros(_HASH_BUCKETS, np.float32)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return CharModel(counts)


def _hash_ngram(ngram: str) -> int:
    bucket = 1
    for char in ngram:
        bucket = (bucket * _HASH_BASE + ord(char)) % _HASH_BUCKETS
    return bucket


def _encode_with_boundaries(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with boundaries and return the concatenated code points and padded lengths."""
    padded = pc.binary_join_element_wise(BOUNDARY, words, BOUNDARY, "")
    codes = np.frombuffer(
        W.get_text_buffers(padded)[0].decode().encode("utf-32-le"), np.uint32
    )
    return codes, pc.utf8_length(padded).to_numpy()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams from each slice's distinct words, weighted by frequency."""
    counts = np.zeros(_HASH_BUCKETS)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _COUNTING_SLICE_BYTES):
            words, freqs = pc.value_counts(
                W.split_normalized_words(batch["text"][chunk]).strings()
            ).flatten()
            codes, lengths = _encode_with_boundaries(words)
            weights = np.repeat(freqs.to_numpy().astype(float), lengths)
            remaining = W.concat_ranges(lengths, lengths, step=-1)
            # Nothing follows a word's end boundary, so no n-gram starts there.
            weights[remaining == 1] = 0

            counts[_hash_ngram("")] += weights.sum()
            buckets = np.full(len(codes), _hash_ngram(""))
            for n in range(1, min(ORDER, len(codes)) + 1):
                buckets = (
                    buckets[: len(codes) - n + 1] * _HASH_BASE + codes[n - 1 :]
                ) % _HASH_BUCKETS
                np.add.at(counts, buckets, (weights * (remaining >= n))[: len(buckets)])
    used_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_buckets, "n": counts[used_buckets]})
