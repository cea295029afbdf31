"""An edit-distance index of word sequences, based on the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from the step and the word decides whether to
advance. Two walks misaligned by an edit quickly realign, so a small edit distance becomes a small
Hamming distance. A key hashes a few sampled positions of the embedding, and independent
repetitions of the walk and sampling increase recall (as in EmbedJoin: Zhang and Zhang, 2017).
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from sluiceway.llm import words as W

_SAMPLED_POSITIONS = 4
_REPETITION_BATCH_SIZE = 16
_WINDOW_BATCH_SIZE = 4_096
_CALIBRATION_TRIALS = 2_000


class CgkEmbedding:
    """Computes LSH keys for windows of ``width`` word hashes, to match them to ``sequences``.

    Repetitions are added until the target ``recall`` is reached on a calibration set of edited
    copies. Each copy has the maximum number of random edits that ``edits`` allows for its sequence,
    so closer copies have higher recall and exact copies always match.
    """

    def __init__(
        self,
        sequences: Sequence[np.ndarray],
        edits: Sequence[int],
        width: int,
        recall: float,
    ):
        if not 0 < recall < 1:
            raise ValueError("the recall must lie between 0 and 1")
        self.width = width
        self._coins = np.zeros((0, 2 * width), np.uint64)
        self._samples = np.zeros((0, _SAMPLED_POSITIONS), int)
        rng = np.random.default_rng(width)
        prefixes = np.stack([sequence[:width] for sequence in sequences])

        source_ids = rng.integers(len(sequences), size=_CALIBRATION_TRIALS)
        copies = np.stack(
            [
                _apply_random_edits(sequences[i], edits[i], width, rng)
                for i in source_ids
            ]
        )
        max_misses = (1 - recall) * _CALIBRATION_TRIALS
        while len(source_ids) > max(max_misses - 2 * math.sqrt(max_misses), 0):
            added = self._add_repetitions(rng)
            missed = (
                self._keys(copies, added) != self._keys(prefixes[source_ids], added)
            ).all(axis=0)
            source_ids, copies = source_ids[missed], copies[missed]

    @property
    def repetitions(self) -> int:
        """The number of keys per window."""
        return len(self._coins)

    def sequence_keys(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the keys of each sequence's first ``width`` words, one row per repetition."""
        return self._keys(
            np.stack([words[: self.width] for words in sequences]), slice(None)
        )

    def window_keys(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of start offsets and keys for windows of ``words``, in batches.

        Each window begins at one of ``starts`` and is zero-padded from its entry in ``stops`` on.
        """
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            indices = starts[batch, None] + np.arange(self.width)
            windows = np.where(
                indices < stops[batch, None], words.take(indices, mode="clip"), 0
            )
            yield np.tile(starts[batch], self.repetitions), self._keys(
                windows, slice(None)
            ).ravel()

    def _add_repetitions(self, rng: np.random.Generator) -> slice:
        """Add a batch of repetitions and return the slice that selects them.

        Each gets new random bit masks and one sampled step from each equal segment of the walk.
        """
        count = _REPETITION_BATCH_SIZE
        steps = 2 * self.width
        offsets = np.arange(_SAMPLED_POSITIONS) + rng.random(
            (count, _SAMPLED_POSITIONS)
        )
        self._samples = np.r_[
            self._samples, (offsets * steps / _SAMPLED_POSITIONS).astype(int)
        ]
        self._coins = np.r_[
            self._coins, rng.integers(2**64, size=(count, steps), dtype="u8")
        ]
        return slice(-count, None)

    def _keys(self, windows: np.ndarray, repetitions: slice) -> np.ndarray:
        """Compute the key of each window, one row per repetition."""
        random_masks = self._coins[repetitions]
        sampled_steps = self._samples[repetitions]
        words = windows.ravel()
        last_positions = np.arange(1, len(windows) + 1) * self.width - 1
        positions = np.tile(last_positions - (self.width - 1), (len(random_masks), 1))
        keys = np.repeat(random_masks[:, :1], len(windows), axis=1)
        for step in range(sampled_steps.max() + 1):
            emitted = words[positions]
            is_sampled = (sampled_steps == step).any(axis=1)
            keys[is_sampled] = W.combine_hashes(keys[is_sampled], emitted[is_sampled])
            positions += np.bitwise_count(emitted & random_masks[:, step, None]) & 1
            np.minimum(positions, last_positions, out=positions)
        return keys


class CgkIndex:
    """Finds the ``sequences`` of word hashes whose first ``width`` words resemble a window."""

    def __init__(
        self,
        sequences: Sequence[np.ndarray],
        edits: Sequence[int],
        width: int,
        recall: float,
    ):
        self.width = width
        self._embedding = CgkEmbedding(sequences, edits, width, recall)
        keys = self._embedding.sequence_keys(sequences).ravel()
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._owners = (order % len(sequences)).astype(np.int32)

    def probe(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return (start, sequence index) rows for windows that share a key with a sequence."""
        matches = [np.zeros((0, 2), int)]
        for key_starts, keys in self._embedding.window_keys(words, starts, stops):
            left = np.searchsorted(self._sorted_keys, keys)
            hits = np.flatnonzero(self._sorted_keys.take(left, mode="clip") == keys)
            counts = (
                np.searchsorted(self._sorted_keys, keys[hits], "right") - left[hits]
            )
            window_starts = np.repeat(key_starts[hits], counts)
            pairs = np.unique(
                window_starts << 32 | self._owners[W.concat_ranges(left[hits], counts)]
            )
            matches.append(np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF]))
        return np.concatenate(matches)


def _apply_random_edits(
    words: np.ndarray, edits: int, width: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a ``width``-word window after random substitutions, insertions and deletions."""
    random_words = rng.integers(2**64, size=edits, dtype=np.uint64).tolist()
    edited = words.tolist()
    for random_word in random_words:
        position = rng.integers(len(edited))
        num_deleted, num_inserted = [(1, 1), (0, 1), (1, 0)][rng.integers(3)]
        edited[position : position + num_deleted] = [random_word] * num_inserted
    return np.array((edited + random_words)[:width], np.uint64)
