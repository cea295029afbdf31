"""Exact maximum inner product search using a ball tree (Ram and Gray, 2012).

Every vector ``x`` under a node lies within radius ``r`` of the node's centre ``c``, so for a query
``q`` the product ``q.x`` is at most ``q.c + |q| r``. Those vectors are zero wherever the centre is
zero, so ``|q|`` is computed only over the centre's nonzero dimensions.

Entries are positive integers. Centres are rounded before radii are computed, and square roots are
rounded up, so the upper bounds are integers that never underestimate a true inner product.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from sluiceway.llm import words as W
from sluiceway.llm.sparse import SparseRows

LEAF_SIZE = 32

_CLOSED = -1


@dataclass(frozen=True)
class TopKResults:
    """The running top-k ``scores`` and ``ids`` for each query, with ties broken by lowest id.

    Unfilled slots have a score of 0.
    """

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, num_queries: int, k: int) -> Self:
        """Create results with ``k`` unfilled slots per query."""
        return cls(*np.zeros((2, num_queries, k), np.int64))

    def needed(self) -> np.ndarray:
        """Return the minimum score that could still enter each query's top k."""
        return np.maximum(self.scores[:, -1], 1)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one row of candidate ``scores`` and ``ids`` into each given query's top k."""
        can_improve = scores.max(axis=1) >= self.needed()[query_indices]
        query_indices = query_indices[can_improve]
        scores = np.hstack([self.scores[query_indices], scores[can_improve]])
        ids = np.hstack([self.ids[query_indices], ids[can_improve]])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)


class _BallNode(NamedTuple):
    """A tree node. ``rows`` holds the ``members`` vectors, with columns indexing ``support``."""

    members: np.ndarray
    rows: SparseRows
    support: np.ndarray
    centre: np.ndarray
    squared_distances: np.ndarray

    @classmethod
    def around(cls, members: np.ndarray, rows: SparseRows, columns: np.ndarray) -> Self:
        column_sums = np.bincount(rows.columns, rows.values, len(columns)).astype(
            np.int64
        )
        nonzero = column_sums > 0
        rows = rows._replace(columns=(np.cumsum(nonzero) - 1)[rows.columns])
        centre = -(-column_sums[nonzero] // max(len(members), 1))
        partial_distances = rows.sums(
            rows.values * (rows.values - 2 * centre[rows.columns])
        )
        return cls(
            members, rows, columns[nonzero], centre, partial_distances + centre @ centre
        )

    def halves(self) -> list[Self]:
        """Split the node at the median projection onto an axis seeded by its farthest member."""
        far_indices, mid = (
            np.argsort(self.squared_distances)[-1:],
            len(self.members) // 2,
        )
        for _ in range(2):
            far_rows = self.rows.take(far_indices)
            pivot = np.bincount(
                far_rows.columns, far_rows.values, len(self.centre)
            ) / max(len(far_indices), 1)
            order = np.argsort(self.rows.dot(pivot - self.centre), kind="stable")
            far_indices = order[mid:]
        return [
            self.around(self.members[indices], self.rows.take(indices), self.support)
            for indices in (order[:mid], far_indices)
        ]


class BallTree:
    """A balanced ball tree over ``rows`` with ``width`` columns. Searches report the row ``ids``.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``. Squared distances and upper bounds
    must fit in 63 bits.
    """

    def __init__(
        self, rows: SparseRows, ids: np.ndarray, width: int, leaf_size: int = LEAF_SIZE
    ):
        self._width = width
        supports, centres, squared_radii = [], [], []
        level = [_BallNode.around(np.arange(rows.height), rows, np.arange(width))]
        while True:
            for node in level:
                supports.append(len(supports) * width + node.support)
                centres.append(node.centre)
                squared_radii.append(node.squared_distances.max(initial=0))
            if len(level[-1].members) <= leaf_size:
                break
            level = [child for node in level for child in node.halves()]

        # One cell per nonzero (node, column) centre entry. Lookup misses map to a final empty cell.
        self._cells = np.concatenate([*supports, [len(supports) * width]])
        self._centres = np.concatenate([*centres, [0]])
        self._radii = _sqrt_upper_bound(np.array(squared_radii))
        self._first_leaf = len(level) - 1
        self._index_leaves(level, ids)

    def _index_leaves(self, leaves: list[_BallNode], ids: np.ndarray) -> None:
        """Assign each leaf member a slot and build an inverted index of their values by cell."""
        self._seated = np.zeros((len(leaves), len(leaves[-1].members)), np.int64)
        cells, slots = [], []
        for i, leaf in enumerate(leaves):
            self._seated[i, : len(leaf.members)] = ids[leaf.members]
            first_cell = np.searchsorted(
                self._cells, (self._first_leaf + i) * self._width
            )
            cells.append(first_cell + leaf.rows.columns)
            slots.append(leaf.rows.owners())
        cells = np.concatenate(cells)
        slots = np.concatenate(slots)
        values = np.concatenate([leaf.rows.values for leaf in leaves])
        order = np.argsort(cells)
        offsets = W.counts_to_offsets(np.bincount(cells, minlength=len(self._cells)))
        self._by_cell = SparseRows(offsets, slots[order], values[order])

    def search(self, queries: SparseRows, top_k: TopKResults) -> int:
        """Update ``top_k`` with the best matches and return the number of leaves visited.

        The search is best-first: each query expands the node with the highest upper bound until no
        bound reaches its top-k threshold. Each step is vectorized across all active queries.
        """
        active = np.arange(queries.height)
        leaves_visited = 0
        frontier = np.full((queries.height, len(self._radii)), _CLOSED)
        frontier[:, 0] = self.bounds(queries, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] >= top_k.needed()[active]
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = _CLOSED

            is_internal = nodes < self._first_leaf
            if is_internal.any():
                child_queries = np.repeat(active[is_internal], 2)
                children = (2 * nodes[is_internal, None] + [1, 2]).ravel()
                frontier[child_queries, children] = self.bounds(
                    queries.take(child_queries), children
                )
            if not is_internal.all():
                leaf_queries = active[~is_internal]
                leaves = nodes[~is_internal]
                scores = self._scores(queries.take(leaf_queries), leaves)
                top_k.offer(
                    leaf_queries, scores, self._seated[leaves - self._first_leaf]
                )
                leaves_visited += len(leaves)
        return leaves_visited

    def bounds(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any vector under its node."""
        centres = self._centres[self._cells_of(queries, nodes)]
        norms = _sqrt_upper_bound(queries.sums(queries.values**2 * (centres > 0)))
        return queries.sums(queries.values * centres) + norms * self._radii[nodes]

    def _scores(self, queries: SparseRows, leaves: np.ndarray) -> np.ndarray:
        """Return each query's exact inner product with the vector in every slot of its leaf."""
        postings = self._by_cell.take(self._cells_of(queries, leaves))
        sizes = np.diff(postings.bounds)
        num_slots = self._seated.shape[1]
        scores = np.zeros(len(leaves) * num_slots, np.int64)
        flat_indices = np.repeat(queries.owners() * num_slots, sizes) + postings.columns
        np.add.at(
            scores, flat_indices, np.repeat(queries.values, sizes) * postings.values
        )
        return scores.reshape(-1, num_slots)

    def _cells_of(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        cell_keys = (
            np.repeat(nodes * self._width, np.diff(queries.bounds)) + queries.columns
        )
        indices = np.searchsorted(self._cells, cell_keys)
        return np.where(
            self._cells[indices] == cell_keys, indices, len(self._cells) - 1
        )


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    """Return integer upper bounds on the square roots of ``squares``."""
    roots = np.ceil(np.sqrt(squares)).astype(np.int64)
    return roots + (roots * roots < squares)
