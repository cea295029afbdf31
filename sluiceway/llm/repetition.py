"""Quality rules for repetition within a document, based on a word-level suffix array.

Suffixes with a common prefix are adjacent in a suffix array, so the deepest longest-common-prefix
(LCP) interval around a suffix gives the longest repeat starting there. Repeats that cannot be
extended to the left are maximal, and the union of their spans is the repeated part of the document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sluiceway.llm import words as W
from sluiceway.llm.corpus import apply_text_kernel

# Characters that are common in markup and spam, and rare in prose.
_SYMBOLS = "[#*$%&|<>]"
_METRICS_SCHEMA = f"""n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
    n_repeat_words BIGINT, repeat_chars BIGINT, longest_repeat BIGINT, repeats {W.SPANS_SCHEMA}"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition allowed in a document.

    A repeat is a sequence of at least ``min_words`` words that occurs more than once, possibly
    overlapping. Repeats may cover at most a ``max_covered`` fraction of the characters in words,
    and no repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 8
    max_covered: float = 0.3
    max_repeat_words: int = 200


def measure_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return each row's ``doc_id``, repetition metrics and ``within_limits`` flag.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their code points.
    - ``n_symbols``: number of markup characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``repeats``: merged spans of all occurrences, including the first, as 0-based word offsets.
    - ``n_repeat_words``, ``repeat_chars``: number of words in those spans and their code points.
    - ``covered``: ``repeat_chars`` as a fraction of ``word_chars``.
    - ``longest_repeat``: length of the longest repeat in words, or 0 if there is none.

    A null or blank text has all-zero metrics and is within the limits. Rows are evaluated
    independently, regardless of ``doc_id``.
    """
    metrics = apply_text_kernel(
        partial(_compute_metrics, limits.min_words), _METRICS_SCHEMA, "text"
    )
    within_limits_expr = f"covered <= {limits.max_covered}D AND longest_repeat <= {limits.max_repeat_words}"
    return (
        docs.select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .selectExpr("*", "repeat_chars / greatest(word_chars, 1) AS covered")
        .selectExpr("*", f"{within_limits_expr} AS within_limits")
    )


def compute_suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank all suffixes by their first 1, 2, 4, ... symbols until the ranks are distinct.

    The last symbol must be unique. Each prefix-doubling step sorts only the suffixes that are still
    tied (Larsson and Sadakane, 2007), so text with little repetition costs about one sort.
    """
    levels = []
    ranks = np.zeros(len(symbols), np.int32)
    tied_suffixes = np.arange(len(symbols))
    sorted_positions = np.arange(len(symbols))
    keys = symbols
    while True:
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        is_run_start = W.mark_run_starts(keys[order])
        ranks = ranks.copy()
        ranks[tied_suffixes] = np.maximum.accumulate(
            np.where(is_run_start, sorted_positions, 0)
        )
        levels.append(ranks)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied_suffixes = tied_suffixes[is_tied]
        sorted_positions = sorted_positions[is_tied]
        if not len(tied_suffixes):
            return levels
        keys = (
            ranks[tied_suffixes].astype(np.int64) << 32
            | ranks[tied_suffixes + (1 << len(levels) - 1)]
        )


def find_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    *levels, final_ranks = compute_suffix_ranks(symbols)
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[final_ranks] = np.arange(len(symbols))
    # Compute the LCP of adjacent suffixes by binary lifting over the rank levels.
    lcp = np.zeros(max(len(symbols) - 1, 0), np.int64)
    for power, ranks in reversed(list(enumerate(levels))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << power
    return np.maximum(np.r_[0, lcp], np.r_[lcp, 0])[final_ranks]


def _compute_repeat_lengths(
    words: W.TokenizedTexts, word_strings: pa.Array
) -> np.ndarray:
    """Run ``find_longest_repeats`` within each text by giving each its own alphabet and sentinel."""
    word_text_indices = words.owners()
    text_indices = np.arange(len(words.bounds) - 1)
    positions = np.arange(len(words)) + word_text_indices
    symbols = np.repeat(text_indices << 32, words.counts() + 1)
    symbols[positions] += pc.dictionary_encode(word_strings).indices.to_numpy() + 1
    return find_longest_repeats(symbols)[positions]


def _compute_metrics(min_words: int, texts: pa.Array) -> pa.Array:
    words = W.split_words(texts)
    word_strings = words.strings()
    repeat_lengths = _compute_repeat_lengths(words, word_strings)
    maximal_starts = np.flatnonzero(
        (repeat_lengths >= min_words) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    repeat_mask = W.ranges_to_mask(
        len(words), maximal_starts, maximal_starts + repeat_lengths[maximal_starts]
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, words.owners()[maximal_starts], repeat_lengths[maximal_starts]
    )
    word_lengths = pc.utf8_length(word_strings).to_numpy()
    return W.to_struct_array(
        n_words=words.counts(),
        word_chars=W.sum_segments(word_lengths, words.bounds),
        n_symbols=pc.count_substring_regex(texts, _SYMBOLS).cast(pa.int64()),
        n_dup_lines=np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), int
        ),
        n_repeat_words=W.sum_segments(repeat_mask, words.bounds),
        repeat_chars=W.sum_segments(word_lengths * repeat_mask, words.bounds),
        longest_repeat=longest_repeat,
        repeats=W.spans(repeat_mask, words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
