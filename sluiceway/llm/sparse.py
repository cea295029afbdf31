"""Sparse vectors in compressed sparse row (CSR) format, backed by NumPy arrays."""

from typing import NamedTuple, Self

import numpy as np

from sluiceway.llm import words as W


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> Self:
        """Build a count matrix from (row, column) index pairs."""
        packed_pairs, counts = np.unique(rows << 32 | columns, return_counts=True)
        bounds = np.searchsorted(packed_pairs, np.arange(n_rows + 1) << 32)
        return cls(bounds, packed_pairs.astype(np.int32), counts)

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(self.height), np.diff(self.bounds))

    def take(self, rows: np.ndarray) -> Self:
        """Select ``rows`` by index, in the given order."""
        row_lengths = self.bounds[rows + 1] - self.bounds[rows]
        positions = W.concat_ranges(self.bounds[rows], row_lengths)
        return self._make(
            [
                W.counts_to_offsets(row_lengths),
                self.columns[positions],
                self.values[positions],
            ]
        )

    def keep(self, mask: np.ndarray) -> Self:
        """Filter the stored values by ``mask``, preserving the number of rows."""
        bounds = W.counts_to_offsets(W.sum_segments(mask, self.bounds))
        return self._make([bounds, self.columns[mask], self.values[mask]])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. The last axis of ``terms`` must align with ``values``."""
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros((*terms.shape[:-1], self.height), terms.dtype)
        sums[..., nonempty_rows] = np.add.reduceat(
            terms, self.bounds[nonempty_rows], axis=-1
        )
        return sums

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense ``vector``."""
        return self.sums(self.values * vector[self.columns])
