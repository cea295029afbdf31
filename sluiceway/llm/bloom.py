"""A Bloom filter built with Spark from a column of hashes and queried from NumPy kernels."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_BYTES = 64 * 2**20

_BITS_PER_HASH = 5


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes, with false positives but no false negatives.

    A hash's high bits select one of the ``cells``, and its low bits select bits within that cell.
    """

    cells: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``hashes`` that may be in the filter."""
        cells = self.cells[(hashes >> 65 - len(self.cells).bit_length()).view(np.int64)]
        all_bits_set = np.ones(hashes.shape, np.uint64)
        for i in range(_BITS_PER_HASH):
            all_bits_set &= cells >> (hashes >> 6 * i & 63)
        return all_bits_set.astype(bool)


def build_bloom_filter(hashes_df: DataFrame, count: int) -> BloomFilter:
    """Build a filter from a single-column DataFrame of about ``count`` well-mixed hashes.

    The size is capped at ``MAX_BYTES``. Exceeding one hash per cell only raises the false
    positive rate.
    """
    index_bits = min(count.bit_length() + 1, (MAX_BYTES // 8).bit_length() - 1)
    bit_positions = (
        f"int(shiftright(hash, {6 * i}) & 63)" for i in range(_BITS_PER_HASH)
    )
    mask_expr = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    populated_cells = (
        hashes_df.toDF("hash")
        .groupBy(expr(f"int(shiftrightunsigned(hash, {64 - index_bits})) AS cell"))
        .agg(expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(1 << index_bits, np.int64)
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return BloomFilter(cells.view(np.uint64))
