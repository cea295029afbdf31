"""Test sketches, iterative scores and the trained model against exact results and held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from sluiceway.operators import block_risk, graphs
from sluiceway.operators.audience import find_frequent_tokens
from sluiceway.plans import audience, delivery
from tests.chat_model import form, tokens
from tests.comparing import run_duckdb_query
from tests.rows import at, make_df, values, write_archive

ARCHIVES = ["sample_dir", "odd_dir"]


@pytest.mark.parametrize("archive", ARCHIVES)
def test_active_user_estimates_are_within_five_percent(request, spark, archive):
    data_dir = request.getfixturevalue(archive)
    reference_sql = """WITH sent AS (
            SELECT appended_at::DATE AS day, * FROM chat_messages
            WHERE sender != '' AND recipient != '')
        SELECT day, count(*), count(DISTINCT sender), count(DISTINCT (sender, recipient)),
            (SELECT count(DISTINCT sender) FROM sent w WHERE w.day BETWEEN s.day - 6 AND s.day)
        FROM sent s GROUP BY day ORDER BY day"""
    expected_rows = [
        tuple(row.values())
        for row in run_duckdb_query(data_dir, reference_sql).to_pylist()
    ]
    estimates = values(audience.active_users_approx(spark, data_dir))
    for estimate, expected in zip(estimates, expected_rows, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_frequent_token_estimates(estimates: list, counts: Counter) -> None:
    total = counts.total()
    assert {row.total_tokens for row in estimates} == {total}
    assert {row.token for row in estimates} >= {
        t for t, n in counts.items() if n >= total / 1_000
    }
    for row in estimates:
        assert counts[row.token] >= total / 2_000
        assert abs(row.uses - counts[row.token]) <= total / 2_000


@pytest.mark.parametrize("archive", ARCHIVES)
def test_frequent_tokens_agree_with_exact_counts(request, spark, archive):
    data_dir = request.getfixturevalue(archive)
    texts = run_duckdb_query(data_dir, "SELECT content FROM chat_messages")[
        "content"
    ].to_pylist()
    counts = Counter(
        filter(None, (form(token) for text in texts for token in tokens(text)))
    )
    assert_frequent_token_estimates(
        audience.frequent_tokens_approx(spark, data_dir).collect(), counts
    )


def test_frequent_tokens_stay_within_error_bounds_when_sketch_overflows(spark):
    counts = Counter({f"common{count}": count for count in range(100, 500, 5)})
    counts.update(f"rare{i}" for i in range(300_000))
    words = list(counts.elements())
    random.Random(1).shuffle(words)
    messages = make_df(
        spark, "content STRING", [(word,) for word in words]
    ).repartition(4)
    assert_frequent_token_estimates(
        find_frequent_tokens(messages, 0.001).collect(), counts
    )


@pytest.mark.parametrize("archive", ARCHIVES)
def test_latency_quantiles_are_within_rank_error_bounds(request, spark, archive):
    data_dir = request.getfixturevalue(archive)
    reference_sql = """SELECT list(latency ORDER BY latency) AS latencies
        FROM (SELECT reader, appended_at,
                  (epoch_us(min(handled_at)) - epoch_us(appended_at)) / 1000 AS latency
              FROM consumer_receipts JOIN topic_records USING (topic, partition_no, log_offset)
              GROUP BY reader, topic, partition_no, log_offset, appended_at)
        GROUP BY reader, date_trunc('hour', appended_at)
        ORDER BY reader, date_trunc('hour', appended_at)"""
    actual = values(delivery.delivery_latency_quantiles(spark, data_dir))
    for row, latencies in zip(
        actual,
        run_duckdb_query(data_dir, reference_sql)["latencies"].to_pylist(),
        strict=True,
    ):
        _, _, count, *quantiles, max_latency = row
        assert (count, max_latency) == (len(latencies), latencies[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_page_rank_with_sharded_hub_matches_power_iteration(spark):
    num_nodes = 12
    edges = [(0, target) for target in range(1, 11)] + [(1, 0), (2, 0), (2, 3), (3, 4)]
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        adjacency[target, source] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = (
            0.2 / num_nodes + 0.8 * (adjacency / adjacency.sum(axis=0)) @ expected
        )
    scores = graphs.page_rank(
        spark.range(num_nodes).toDF("node"),
        make_df(spark, "source BIGINT, target BIGINT", edges),
        iterations=7,
        damping=0.8,
        edges_per_shard=3,
    )
    assert [score for _, score in values(scores, "node", "score")] == pytest.approx(
        expected, 1e-12
    )


def area_under_curve(scored: list, score_col: str) -> float:
    positives = np.array([row[score_col] for row in scored if row.blocked_later])[
        :, None
    ]
    negatives = np.array([row[score_col] for row in scored if not row.blocked_later])
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def test_risk_model_meets_prior_blocks_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    scored = audience.block_risk_model(
        spark, sample_dir, str(tmp_path / "out")
    ).collect()
    assert area_under_curve(scored, "risk") >= area_under_curve(scored, "prior_blocks")
    model = LogisticRegressionModel.load(str(tmp_path / "out/model"))
    assert model.numFeatures == len(block_risk.FEATURES)

    pre_cutoff_tables = {
        name: pq.read_table(
            f"{sample_dir}/{name}.parquet",
            filters=[("appended_at", "<", at(13 * 86_400))],
        ).to_pylist()
        for name in ("chat_messages", "block_actions", "word_actions")
    }
    pre_cutoff_scores = audience.block_risk_model(
        spark, write_archive(tmp_path / "past", **pre_cutoff_tables)
    )
    assert values(pre_cutoff_scores, "sender", "risk") == sorted(
        (row.sender, row.risk) for row in scored
    )


def test_risk_model_returns_exact_counts_and_labels_with_scores(spark, odd_dir):
    reference_sql = """SELECT sender, count(*) FILTER (appended_at < '2025-03-22'),
            count(*) FILTER (appended_at >= '2025-03-22') > 0
        FROM (SELECT DISTINCT sender FROM chat_messages
              WHERE sender != '' AND appended_at < '2025-03-22')
            LEFT JOIN block_actions ON blocked_id = sender AND action = 'block'
        GROUP BY sender"""
    expected = sorted(
        tuple(row.values())
        for row in run_duckdb_query(odd_dir, reference_sql).to_pylist()
    )
    scored = values(audience.block_risk_model(spark, odd_dir))
    assert [row[:3] for row in scored] == expected
    assert all(0 <= row[3] <= 1 for row in scored)
