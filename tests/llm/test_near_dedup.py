import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm import near_dedup
from sluiceway.llm.near_dedup import (
    SimilarityConfig,
    compute_min_max_signatures,
    find_near_duplicate_groups,
    compute_shingle_sets,
)
from tests.llm.corpora import collect_by_doc_id, edited, make_documents_df, words


def components(texts: list[str]) -> list[int]:
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize("block_docs", [500, 4])
def test_matches_brute_force_around_the_threshold(spark, block_docs):
    rng = random.Random(0)
    base, chain = words(rng, 150), [words(rng, 100)]
    for _ in range(30):
        chain.append(edited(rng, chain[-1], 2, words(rng, 9)))
    variants = [
        edited(rng, base, rng.randrange(1, 6), words(rng, 9)) for _ in range(120)
    ]
    texts = [" ".join(doc_words) for doc_words in chain + variants + variants[:9]]
    rng.shuffle(texts)
    expected = components(texts)
    assert 20 < len(set(expected)) < 100
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), block_docs=block_docs
    )
    assert collect_by_doc_id(groups_df, "component_id") == expected


def test_skips_comparing_documents_that_share_only_a_template(spark, monkeypatch):
    rng, tiled_row_counts = random.Random(1), []
    template = words(rng, 120)
    texts = [" ".join(template + words(rng, 20)) for _ in range(150)]
    texts += [f"{text} again" for text in texts[:10]]
    original_outsider_tiles = near_dedup._outsider_tiles

    def spy_outsider_tiles(large_buckets_df, block_docs):
        tiled_row_counts.append(large_buckets_df.count())
        return original_outsider_tiles(large_buckets_df, block_docs)

    monkeypatch.setattr(near_dedup, "_outsider_tiles", spy_outsider_tiles)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), block_docs=10
    )
    assert collect_by_doc_id(groups_df, "component_id") == [*range(150), *range(10)]
    assert tiled_row_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "a b c d", "p q r s", "p q r"]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert collect_by_doc_id(groups_df, "component_id") == [0, 0, 2, 3]


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    hashes, offsets = compute_shingle_sets(pa.array(["a b c", "b c d"]), 1)
    signatures = compute_min_max_signatures(hashes, offsets, 4000, seed=0)
    min_matches, max_matches = (signatures[:, 0] == signatures[:, 1]).reshape(2, -1)
    estimates = np.mean([min_matches, max_matches], axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert estimates.var() < 0.8 * min_matches.reshape(-1, 2).mean(axis=1).var()
