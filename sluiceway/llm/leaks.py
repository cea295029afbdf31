"""Benchmark leak criteria: passage extraction and exact edit-distance verification."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sluiceway.llm import words as W

# Sorting by these fields puts an item's best match first. Longer passages have a lower rank.
OCCURRENCE_FIELDS = ("rank", "edits", "start", "stop")
# Maximum length ratio between the longest and shortest pieces that share a window width.
WIDTH_RATIO = 1.25
MAX_PIECE_WORDS = 80


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for leaks. Words are lowercased runs of letters and digits.

    A document leaks a passage if it contains it with at most ``edit_rate`` word edits per word.
    Passages are items with at least ``min_item_words`` words, plus their lines with at least
    ``min_line_words``, such as a question without its answer. Exact copies are always detected;
    copies at the maximum edit distance are detected with probability ``recall``.

    Shorter items also occur in clean text, so they are searched for but reported separately.
    """

    edit_rate: float = 0.15
    recall: float = 0.99
    min_item_words: int = 5
    min_line_words: int = 13

    def passages(self, item: str) -> Iterator[np.ndarray]:
        """Yield the word hashes of the full item and of each line that meets the minimum length."""
        words = W.split_normalized_words(pa.array([item, *item.split("\n")]))
        hashes = words.hashes()
        for index, (start, stop) in enumerate(pairwise(words.bounds)):
            if stop - start >= (max(self.min_line_words, 1) if index else 1):
                yield hashes[start:stop]

    def pieces(self, passage: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Split a passage evenly into pieces for indexing, each with its share of the edit budget.

        CGK walks diverge too much on long passages. In any leak, at least one piece stays within
        its budget.
        """
        parts = np.array_split(passage, math.ceil(len(passage) / MAX_PIECE_WORDS))
        return [(part, self._edits(passage) // len(parts)) for part in parts]

    def occurrence(
        self, passage: np.ndarray, region: np.ndarray, offset: int
    ) -> tuple | None:
        """Return the ``OCCURRENCE_FIELDS`` of a leak in ``region``, or None if there is none.

        ``offset`` is the position of the region's first word in the document.
        """
        pattern, text = passage.tolist(), region.tolist()
        edits, stop = find_best_match(pattern, text)
        if edits > self._edits(passage):
            return None
        _, length = find_best_match(pattern[::-1], text[:stop][::-1])
        return -len(pattern), edits, offset + stop - length, offset + stop

    def _edits(self, passage: np.ndarray) -> int:
        return int(len(passage) * self.edit_rate + 1e-9)


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Ties go to the earliest end. Uses the bit-vector algorithm of Myers (1999), with one bit per
    pattern symbol.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    v_pos, v_neg, edits = mask, 0, len(pattern)
    best = edits, 0
    for stop, symbol in enumerate(text, 1):
        matches = symbol_masks.get(symbol, 0)
        d_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(d_zero | v_pos)
        h_neg = d_zero & v_pos
        edits += (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        v_pos = (h_neg << 1 | ~(d_zero | h_pos << 1)) & mask
        v_neg = d_zero & h_pos << 1 & mask
        best = min(best, (edits, stop))
    return best
