"""PCA whitening: transform embeddings to have uncorrelated components with unit variance.

The centred vectors form the rows of a distributed block matrix X. The scatter matrix X^T X is
d x d for vectors of length d, and its eigendecomposition runs on the driver. Multiplying X by the
scaled eigenvectors gives the whitened vectors.

A vector is *valid* unless it is null or empty, or has a null, infinite or NaN element. If lengths
differ, only vectors of the most common length are valid, with ties going to the longer length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, size

from sluiceway.functions.sql import identifier, identifiers, struct_of
from sluiceway.llm.row_blocks import BlockGroup, build_centred_block_groups

# A scatter matrix with this many dimensions takes 128 MB.
MAX_DIMENSIONS = 4_096

# A variance below this fraction of the largest is rounding noise, and is not scaled up to 1.
_LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """The ``fitted`` moments and unit-norm ``components`` (columns) by descending ``variances``."""

    fitted: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to all input dimensions."""
        return self.variances / np.trace(self.fitted.covariance)


def filter_valid_vectors(
    rows: DataFrame, column: str = "embedding", length: int | None = None
) -> DataFrame:
    """Keep the ``rows`` with a valid vector of the given ``length`` (default: the most common)."""
    vector_col = identifier(column)
    finite_rows = _filter_finite_vectors(rows, column)
    if length is None:
        length_counts = finite_rows.groupBy(size(vector_col).alias("length")).count()
        length = length_counts.selectExpr(
            "coalesce(max(struct(count, length)).length, 0)"
        ).first()[0]
    return finite_rows.filter(f"size({vector_col}) = {length}")


def compute_moments(rows: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors, including duplicates; empty if there are none."""
    return _compute_moments_and_blocks(
        _select_vectors(_filter_finite_vectors(rows, column), column, "true")
    )[0]


def fit_whitening(
    rows: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of the valid vectors (default: all).

    Zero-variance directions are dropped, so too few or identical vectors yield fewer components or
    none. Signs are normalized so each component's largest-magnitude element is positive. Components
    with equal variance form an arbitrary basis of their eigenspace.
    """
    return _fit_from_moments(compute_moments(rows, column), n_components)


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Whiten valid vectors of the model's length, returning a ``row`` struct and ``whitened``.

    Duplicate rows are preserved, and no other column is inspected. If the model has no components,
    ``whitened`` is empty.
    """
    vectors = _select_vectors(
        filter_valid_vectors(rows, column, len(model.fitted.mean)), column, "struct(*)"
    )
    block_groups = (
        build_centred_block_groups(vectors, model.fitted.mean)
        if model.variances.size
        else []
    )
    return _project_vectors(vectors, block_groups, model)


def fit_and_whiten(
    rows: DataFrame,
    passthrough_columns: Sequence[str],
    column: str = "embedding",
    n_components: int | None = None,
) -> tuple[WhiteningModel, DataFrame]:
    """Combine ``fit_whitening`` and ``whiten`` on ``rows``, building the block matrix only once.

    The ``row`` struct contains only the ``passthrough_columns``.
    """
    vectors = _select_vectors(
        _filter_finite_vectors(rows, column),
        column,
        struct_of(identifiers(passthrough_columns)),
    )
    moments, block_groups = _compute_moments_and_blocks(vectors)
    model = _fit_from_moments(moments, n_components)
    return model, _project_vectors(
        vectors.filter(f"size(vector) = {len(moments.mean)}"), block_groups, model
    )


def _filter_finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    vector_col = identifier(column)
    # array_contains never returns false for an array with a null, so those are filtered out too.
    return rows.filter(
        f"""NOT array_contains({vector_col}, float('nan'))
        AND array_min({vector_col}) > double('-inf') AND array_max({vector_col}) < double('inf')"""
    )


def _select_vectors(rows: DataFrame, column: str, row_expr: str) -> DataFrame:
    return rows.selectExpr(
        f"{row_expr} AS row", f"CAST({identifier(column)} AS ARRAY<DOUBLE>) vector"
    )


def _compute_moments_and_blocks(vectors: DataFrame) -> tuple[Moments, list[BlockGroup]]:
    """Compute moments and centred block groups for the ``vectors`` of the most common length."""
    dimension_stats = (
        vectors.selectExpr("size(vector) AS length", "vector")
        .selectExpr("length", "posexplode(vector) AS (dimension, entry)")
        .groupBy("length", "dimension")
        .agg(expr("avg(entry) AS mean"), expr("count(*) AS vectors"))
    )
    sorted_stats = dimension_stats.orderBy(desc("vectors"), desc("length"), "dimension")
    stats_rows = sorted_stats.take(MAX_DIMENSIONS)
    if not stats_rows:
        return Moments(0, np.zeros(0), np.zeros((0, 0))), []
    count = stats_rows[0].vectors
    length = stats_rows[0].length
    if length > MAX_DIMENSIONS:
        raise ValueError(
            f"cannot whiten vectors of more than {MAX_DIMENSIONS} dimensions"
        )
    mean = np.array([row.mean for row in stats_rows[:length]])
    block_groups = build_centred_block_groups(
        vectors.filter(f"size(vector) = {length}"), mean
    )
    return (
        Moments(count, mean, sum(group.scatter() for group in block_groups) / count),
        block_groups,
    )


def _fit_from_moments(moments: Moments, n_components: int | None) -> WhiteningModel:
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    # Centring introduces floating-point error proportional to the magnitude of the mean.
    tolerance = _LEAST_VARIANCE * eigenvalues.max(initial=0) + np.sum(
        (_LEAST_VARIANCE * moments.mean) ** 2
    )
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:n_components]
    signs = [np.sign(max(eigenvectors[:, index], key=abs)) for index in top_indices]
    return WhiteningModel(
        moments, eigenvectors[:, top_indices] * signs, eigenvalues[top_indices]
    )


def _project_vectors(
    vectors: DataFrame, block_groups: list[BlockGroup], model: WhiteningModel
) -> DataFrame:
    empty_projection = vectors.selectExpr(
        "row", "CAST(array() AS ARRAY<DOUBLE>) AS whitened"
    )
    if not model.variances.size:
        return empty_projection
    whitening_matrix = model.components / np.sqrt(model.variances)
    return reduce(
        DataFrame.union,
        (group.times(whitening_matrix) for group in block_groups),
        empty_projection.limit(0),
    )
