"""Test whitening against a single-machine NumPy reference. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from sluiceway.llm import jobs, row_blocks, whitening
from sluiceway.llm.whitening import fit_whitening, compute_moments, whiten
from tests.llm.corpora import write_corpus
from tests.rows import make_df, values
from tests.test_recovery import simulate_executor_loss

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    *([1.0] * 5 + [invalid] for invalid in (None, math.nan, math.inf, -math.inf)),
]


def make_correlated_vectors(count: int, dimensions: int = 6) -> np.ndarray:
    rng = np.random.default_rng(count)
    return rng.normal(size=(count, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def reference_whitening(
    training: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened ``vectors`` and component variances, using an SVD of ``training``."""
    _, singular_values, components = np.linalg.svd(
        training - training.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(training)
    return (vectors - training.mean(axis=0)) @ components.T / np.sqrt(
        variances
    ), variances


def assert_close_up_to_sign(
    actual: np.ndarray, expected: np.ndarray, tolerance: float
) -> None:
    signs = np.sign((actual * expected).sum(axis=0))
    assert np.abs(actual - expected * signs).max() < tolerance


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    vectors = make_correlated_vectors(60).tolist()
    rows = list(
        enumerate(
            [*vectors, *[vectors[0]] * 30, [-0.0] * 6, [0.0] * 6, *INVALID_VECTORS]
        )
    )
    return write_corpus(tmp_path_factory.mktemp("odd-vectors"), embeddings=rows)


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_job_matches_numpy_reference(request, spark, corpus):
    data_dir = request.getfixturevalue(corpus)
    table = (
        pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    valid_vectors = {
        vec_id: np.floor(256 * np.array(vector)).astype(int)
        for vec_id, vector in zip(table["vec_id"], table["embedding"])
        if len(vector or []) > 1 and np.isfinite(np.array(vector, float)).all()
    }
    quantized = np.array(list(valid_vectors.values()))
    training = np.unique(quantized, axis=0)
    expected, variances = reference_whitening(training, quantized)

    result = (
        jobs.whitened_embeddings(spark, data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == list(valid_vectors)
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(training)
    ).all()
    deviations = ((len(training) * quantized - training.sum(axis=0)) ** 2).sum(axis=1)
    assert (actual["deviation"] == deviations[:, None]).all()
    assert_close_up_to_sign(actual["whitened"], expected[:, :4], 1e-9)
    assert np.allclose(
        actual["explained"], variances[:4] / variances.sum(), rtol=1e-12, atol=0
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_multi_block_whitening_with_large_mean_survives_executor_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(row_blocks, "BLOCK_VALUES", 60)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_TASK", 4)
    monkeypatch.setattr(row_blocks, "TASKS_PER_SLAB", 2)
    vectors = make_correlated_vectors(503) + 1e7
    df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist()))).repartition(
        3, "vec_id"
    )
    result_df = whiten(df, fit_whitening(df))
    assert result_df.toArrow().num_rows == 503
    simulate_executor_loss(spark)
    actual = [row.whitened for row in sorted(result_df.collect())]
    assert_close_up_to_sign(
        np.array(actual), reference_whitening(vectors, vectors)[0], 1e-5
    )


def test_preserves_duplicate_rows_null_ids_and_conflicting_column_names(spark):
    unit_vectors = [
        (None, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
    ]
    conflicting_columns = (
        f"'x' AS {name}"
        for name in ("row", "rows", "vector", "whitened", "slab", "`a.b`")
    )
    df = make_df(spark, VECTOR_SCHEMA, unit_vectors * 2).selectExpr(
        "*", *conflicting_columns
    )
    model = fit_whitening(df)
    assert model.variances.tolist() == [0.5, 0.5]
    result_df = whiten(df, model)
    assert values(result_df, "row.*") == values(df)
    assert (
        values(result_df, "round(hypot(whitened[0], whitened[1]), 3)") == [(1.414,)] * 8
    )


def test_drops_zero_variance_components(spark):
    collinear_df = make_df(
        spark, VECTOR_SCHEMA, [(n, [0.1 * n, 0.3 * n, 7.0]) for n in range(5)]
    )
    assert fit_whitening(collinear_df).explained == pytest.approx([1])
    constant_df = make_df(spark, VECTOR_SCHEMA, [(n, [0.1, 0.7]) for n in range(3)])
    assert (
        values(whiten(constant_df, fit_whitening(constant_df)), "whitened")
        == [([],)] * 3
    )


def test_job_output_is_empty_with_fewer_than_two_distinct_vectors(spark, tmp_path):
    for rows in ([], [(1, None), (2, [math.nan])], [(1, [0.5, 0.5])]):
        assert jobs.whitened_embeddings(
            spark, write_corpus(tmp_path, embeddings=rows)
        ).isEmpty()


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, embeddings=[(1, [1e12]), (2, [0.0]), (3, [-1e12])]
    )
    actual = values(jobs.whitened_embeddings(spark, data_dir), "vec_id", "deviation")
    assert actual == [(1, None), (2, 0), (3, None)]


def test_rejects_vectors_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="more than 2 dimensions"):
        compute_moments(make_df(spark, VECTOR_SCHEMA, [(1, [1.0, 2.0, 3.0])]))
