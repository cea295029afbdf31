import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import mixing, pfair
from sluiceway.llm.mixing import mix_sources, compute_temperature_weights
from sluiceway.llm.pfair import fair_turns, take_turns, whole_quotas
from sluiceway.session import temporary_settings
from tests.rows import make_df, values
from tests.test_scale import MANY_TASKS_SETTINGS, largest_partition_fraction

SIZES = {"web": 400, "books": 25, None: 4}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    rows = [
        (doc_id, "text", source, doc_id % 7 or None)
        for doc_id, source in enumerate(sources)
    ]
    return make_df(
        spark, "doc_id BIGINT, text STRING, source STRING, n_tokens INT", rows
    )


def assert_proportional_mix(schedule: list, shares: dict) -> None:
    block_counts = Counter()
    for n_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[key] - share * n_slots) < 1 - 1e-9
            for key, share in shares.items()
        )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_every_prefix_is_within_one_block_of_target_shares(quotas):
    schedule = take_turns(quotas, [0] * len(quotas), 2 * sum(quotas))
    shares = {source: quota / sum(quotas) for source, quota in enumerate(quotas)}
    assert_proportional_mix([source for source, _ in schedule], shares)


def test_quotas_are_exact():
    assert whole_quotas([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert whole_quotas([2**0.5, 1, 1e-12]) == [14_142_135_623_730_951, 10**16, 10**4]


def test_every_prefix_of_long_schedule_is_within_one_block_of_target_shares(spark):
    weights = [2**0.5, 3**0.5, 7**0.5]
    schedule = (
        fair_turns(spark, whole_quotas(weights), 2_000_000).toArrow().sort_by("slot")
    )
    assert (schedule["slot"].to_numpy() == np.arange(2_000_000)).all()
    for source, weight in enumerate(weights):
        block_counts = np.cumsum(schedule["source_no"].to_numpy() == source)
        assert (
            np.abs(block_counts - np.arange(1, 2_000_001) * weight / sum(weights)).max()
            < 1
        )


def test_mispredicted_segments_are_recomputed_to_match_sequential_schedule(
    spark, monkeypatch
):
    monkeypatch.setattr(pfair, "STRETCH_SLOTS", 50)
    monkeypatch.setattr(pfair, "RUN_IN_SLOTS", 0)
    quotas = [401, 233, 150, 97, 89, 60, 33, 20, 7, 2]
    shares = [Fraction(q, sum(quotas)) for q in quotas]
    block_counts = [0] * len(quotas)
    expected = []
    mispredictions = 0
    for slot in range(1_500):
        mispredictions += (
            slot % 50 == 0 and pfair._likely_state(quotas, slot) != block_counts
        )
        eligible_sources = [
            i for i, share in enumerate(shares) if block_counts[i] // share <= slot
        ]
        source = min(
            eligible_sources, key=lambda i: math.ceil((block_counts[i] + 1) / shares[i])
        )
        expected.append((slot, source, block_counts[source]))
        block_counts[source] += 1
    assert mispredictions and values(fair_turns(spark, quotas, 1_500)) == expected


def test_default_mix_uses_every_document_at_target_shares(docs):
    assert compute_temperature_weights(docs) == {"web": 20, "books": 5, None: 2}
    mixed_df = mix_sources(docs, compute_temperature_weights(docs), block_size=3)
    rows = mixed_df.orderBy("slot", "place").collect()
    assert [row.slot * 3 + row.place for row in rows] == list(range(len(rows)))
    assert_proportional_mix(
        [row.source for row in rows[::3]],
        {"web": 20 / 27, "books": 5 / 27, None: 2 / 27},
    )
    for source, size in SIZES.items():
        sample_counts = Counter(
            row.document.doc_id for row in rows if row.source == source
        ).values()
        assert (
            len(sample_counts) == size and max(sample_counts) - min(sample_counts) <= 1
        )


def test_splits_token_budget_by_source_weight(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SLOTS", 0)
    weights = {"web": 1, "books": 3, "absent": 5}
    mixed_df = mix_sources(docs, weights, block_size=20, size="n_tokens", slots=40)
    token_counts_df = mixed_df.selectExpr(
        "source", "coalesce(document.n_tokens, 1) AS n_tokens"
    )
    tokens_by_source = dict(token_counts_df.groupBy("source").sum().collect())
    assert tokens_by_source == {
        "web": pytest.approx(200, abs=6),
        "books": pytest.approx(600, abs=6),
    }


def test_order_depends_on_seed_but_not_partitioning(docs):
    def collect_order(df, seed: int) -> list:
        return values(
            mix_sources(df, SIZES, seed=seed), "slot", "place", "document.doc_id"
        )

    assert (
        collect_order(docs, 1)
        == collect_order(docs.repartition(5), 1)
        != collect_order(docs, 2)
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    docs = spark.range(450_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'web' AS source"
    )
    with temporary_settings(spark, MANY_TASKS_SETTINGS):
        mixed_df = mix_sources(docs, {"web": 1}, block_size=1)
        assert largest_partition_fraction(mixed_df) < 0.1
        stats_df = mixed_df.selectExpr(
            "count(DISTINCT slot)", "max(slot)", "count(document.doc_id)"
        )
        assert tuple(stats_df.first()) == (450_000, 449_999, 300_000)
