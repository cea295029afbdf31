"""Test ranked search against brute-force scoring of every document. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sluiceway.llm import lexical_search
from sluiceway.llm.ball_tree import BallTree, TopKResults
from sluiceway.llm.lexical_search import Bm25, search
from sluiceway.llm.sparse import SparseRows
from tests.llm.corpora import TEXT_SCHEMA, make_edge_case_texts, random_text
from tests.rows import make_df, values

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def sparse(dense: np.ndarray) -> SparseRows:
    return SparseRows.counted(*np.nonzero(dense), len(dense))._replace(
        values=dense[dense > 0]
    )


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_hits(docs, items, top_k=10, k1_tenths=8, b_percent=90) -> Counter:
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    total_terms = sum(counts.total() for _, counts in doc_terms)
    query_terms = defaultdict(set)
    hits = Counter()
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))

    def score(counts: Counter, terms: set[bytes]) -> int:
        length_norm = (
            100 - b_percent + b_percent * counts.total() * len(doc_terms) // total_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        ranked = sorted(
            (-score(counts, terms), doc_id)
            for doc_id, counts in doc_terms
            if doc_id is not None
        )
        top_hits = enumerate(ranked[:top_k], 1)
        hits.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_hits
            if neg_score
        )
    return hits


def assert_finds_top_k(tree: BallTree, vectors, ids, queries, top_k: int) -> int:
    results = TopKResults.empty(len(queries), top_k)
    leaves_visited = tree.search(sparse(queries), results)
    for scores, actual_scores, actual_ids in zip(
        queries @ vectors.T, results.scores, results.ids
    ):
        expected = [pair for pair in sorted(zip(-scores, ids))[:top_k] if pair[0]]
        assert [pair for pair in zip(-actual_scores, actual_ids) if pair[0]] == expected
    return leaves_visited


@pytest.mark.parametrize(("count", "highest"), [(1, 9), (5, 2), (300, 2), (700, 10**6)])
@pytest.mark.parametrize("leaf_size", [1, 7])
def test_ball_tree_finds_top_inner_products_and_breaks_ties_by_id(
    count, highest, leaf_size
):
    rng = np.random.default_rng(count)
    vectors = rng.integers(1, highest, (count, 40)) * (rng.random((count, 40)) < 0.1)
    vectors[rng.random(count) < 0.3] = vectors[0]
    queries = rng.integers(1, min(highest, 20_000), (30, 40)) * (
        rng.random((30, 40)) < 0.1
    )
    ids = rng.permutation(count) - 3
    assert_finds_top_k(
        BallTree(sparse(vectors), ids, 40, leaf_size), vectors, ids, queries, 6
    )


def test_upper_bound_holds_for_boundary_vectors_despite_rounding():
    rng = np.random.default_rng(0)
    for _ in range(300):
        query = rng.integers(1, 20_000, (1, 3))
        centre = rng.integers(500_000, 600_000, 3)
        vectors = centre + query * rng.integers(1, 20) * np.array([[1], [-1]])
        bound = BallTree(sparse(vectors), np.arange(2), 3).bounds(
            sparse(query), np.array([0])
        )[0]
        assert 0 <= bound - vectors[0] @ query[0] < bound / 1000


def test_bounds_prune_most_leaves_for_clustered_vectors_with_shared_terms():
    rng = np.random.default_rng(1)
    topics = rng.integers(1, 10**6, (32, 24))
    vectors = topics[np.arange(4096) % 32] + rng.integers(0, 9999, (4096, 24))
    ids = np.arange(4096)
    tree = BallTree(sparse(vectors), ids, 24)
    queries = rng.integers(1, 9999, (20, 24))
    assert assert_finds_top_k(tree, vectors, ids, queries, 10) < 0.15 * 20 * 128


def test_handles_edge_case_documents_and_queries(spark):
    texts = make_edge_case_texts(3)
    docs = [*enumerate(texts), (None, "one One"), (900, "one two"), (900, "one two")]
    items = [
        *enumerate(texts),
        (None, "one"),
        (None, "É"),
        (0, "two"),
        (800, "unheardof"),
    ]
    conflicting_cols = [
        lit("x").alias(name) for name in "term terms score rank count counted".split()
    ]
    hits_df = search(
        make_df(spark, TEXT_SCHEMA, docs).select(
            "*", *conflicting_cols, lit(5).alias("item_id")
        ),
        make_df(spark, ITEM_SCHEMA, items).select(
            "*", *conflicting_cols, lit(5).alias("doc_id")
        ),
    )
    assert Counter(values(hits_df)) == reference_bm25_hits(docs, items)


def test_matches_reference_across_trees_and_passes_with_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", 100)
    monkeypatch.setattr(lexical_search, "TREE_COUNTS", 900)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 15)
    monkeypatch.setattr(lexical_search, "_SIEVE_SLOTS", 512)
    rng = random.Random(4)
    texts = [f"all {random_text(rng, rng.randrange(60))}" for _ in range(1_000)]
    docs = list(zip(rng.sample(range(9_999), 1_500), texts + texts[:1] * 500))
    items = list(
        enumerate(["all", texts[0], *(random_text(rng, 8) for _ in range(40))])
    )
    corpus_df = make_df(spark, TEXT_SCHEMA, docs).repartition(3)
    hits_df = search(corpus_df, make_df(spark, ITEM_SCHEMA, items), 25, Bm25(12, 75))
    assert Counter(values(hits_df)) == reference_bm25_hits(docs, items, 25, 12, 75)


def test_returns_no_hits_without_documents_or_queries(spark):
    docs = make_df(spark, TEXT_SCHEMA, [(1, "word")])
    items = make_df(spark, ITEM_SCHEMA, [(1, "word")])
    assert (
        values(search(docs, items.limit(0)))
        == values(search(docs.limit(0), items))
        == []
    )
