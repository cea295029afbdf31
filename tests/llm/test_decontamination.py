import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import bloom, corpus, decontamination
from sluiceway.llm.decontamination import drop_contaminated, find_leaks
from sluiceway.llm.leaks import find_best_match
from tests.llm.corpora import (
    collect_by_doc_id,
    distance,
    edited,
    make_documents_df,
    random_text,
    words,
)
from tests.rows import make_df, values

ITEM_SCHEMA = "item_id BIGINT, text STRING"


@pytest.fixture(params=["shipped", "joined"])
def either_index(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(decontamination, "MAX_SHIPPED_BYTES", -1)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.lists(st.integers(0, 2))
)
def test_best_match_agrees_with_reference_edit_distance(pattern, text):
    edits, stop = find_best_match(pattern, text)
    assert (
        edits == distance(pattern, text, True) == distance(pattern, text[:stop], True)
    )


def test_recall_and_precision_against_brute_force(spark, either_index):
    rng = random.Random(0)
    items = [words(rng, size) for size in range(5, 85, 2)]
    item_ids = [rng.randrange(len(items)) for _ in range(600)]
    documents = []
    for item_id in item_ids:
        edits = len(items[item_id]) * 15 // 100 + rng.choice([0, 0, 0, 3])
        variant = edited(rng, items[item_id], edits, words(rng, 9))
        documents.append(
            words(rng, rng.choice([0, 20])) + variant + words(rng, rng.choice([0, 20]))
        )
    benchmark = make_df(
        spark, ITEM_SCHEMA, [(i, " ".join(item)) for i, item in enumerate(items)]
    )
    docs = make_documents_df(spark, [" ".join(document) for document in documents])
    leaks_by_doc = collect_by_doc_id(find_leaks(docs, benchmark), "leaks")

    expected = set()
    for doc_id, (item_id, document) in enumerate(zip(item_ids, documents)):
        edits = distance(items[item_id], document, anywhere=True)
        if edits <= len(items[item_id]) * 15 // 100:
            expected.add((doc_id, item_id, edits))
    reported = {
        (i, leak.item_id, leak.edits)
        for i, leaks in enumerate(leaks_by_doc)
        for leak in leaks
    }
    assert reported <= expected
    assert 400 < 0.98 * len(expected) <= len(reported) < len(documents)


def test_ignores_formatting_and_matches_long_lines_individually(spark, either_index):
    rng = random.Random(1)
    question = random_text(rng, 20)
    answer = random_text(rng, 10)
    benchmark = make_df(
        spark, ITEM_SCHEMA, [(7, f"{question}?\n{answer}"), (8, "ba be")]
    )
    texts = [
        f"{random_text(rng, 30_000)} “{question.upper().replace(' ', ',\n')}” — {answer}",
        f"ba be {question}",
        f"ba be {answer}",
    ]
    assert collect_by_doc_id(
        find_leaks(make_documents_df(spark, texts), benchmark), "leaks"
    ) == [
        [(7, 30_000, 30_030, 0)],
        [(7, 2, 22, 0)],
        [],
    ]


def test_short_items_are_matched_exactly_and_reported_separately(spark, either_index):
    benchmark = make_df(
        spark, ITEM_SCHEMA, [(1, "ba be bi bo"), (2, "Ku?"), (3, "da de di do du")]
    )
    docs = make_documents_df(
        spark, ["Ba be, bi bo", "ba be bi bu", "la ku", "ku da de di do du", ""]
    )
    matches = collect_by_doc_id(
        find_leaks(docs, benchmark), "(leaks.item_id, short_matches.item_id)"
    )
    assert matches == [([], [1]), ([], []), ([], [2]), ([3], [2]), ([], [])]
    assert collect_by_doc_id(drop_contaminated(docs, benchmark), "doc_id") == [
        0,
        1,
        2,
        4,
    ]


def test_very_long_item_is_matched_as_a_whole(spark, either_index):
    rng = random.Random(2)
    item = words(rng, 5_000)
    with_replaced_prefix = ["other"] * 750 + item[750:]
    texts = [" ".join(text) for text in (with_replaced_prefix, item[:4_000])]
    result = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, ITEM_SCHEMA, [(1, " ".join(item))]),
    )
    assert collect_by_doc_id(result, "leaks.edits") == [[750], []]


def test_items_with_duplicate_ids_are_reported_as_one_leak(spark, either_index):
    rng = random.Random(3)
    texts = [random_text(rng, 20) for _ in range(39)] + [random_text(rng, 22)]
    benchmark = make_df(
        spark, ITEM_SCHEMA, [*((None, text) for text in texts), (5, texts[0])]
    )
    result = find_leaks(make_documents_df(spark, [" ".join(texts)]), benchmark)
    assert collect_by_doc_id(result, "leaks") == [[(None, 780, 802, 0), (5, 0, 20, 0)]]


def test_large_benchmark_stays_distributed_and_takes_three_corpus_scans(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SHIPPED_BYTES", 1_000)
    monkeypatch.delattr(decontamination, "_Matcher")
    rng = random.Random(4)
    rows_read = spark.sparkContext.accumulator(0)
    texts = [random_text(rng, 30) for _ in range(1_500)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(
        spark, [*texts[:5], *(random_text(rng, 300) for _ in range(5))]
    )
    benchmark = make_df(spark, ITEM_SCHEMA, list(enumerate(texts)))
    result = find_leaks(docs.mapInArrow(count_rows, docs.schema), benchmark).collect()
    leaks_by_doc = {row.doc_id: [leak.item_id for leak in row.leaks] for row in result}
    assert leaks_by_doc == {
        doc_id: [doc_id] if doc_id < 5 else [] for doc_id in range(10)
    }
    assert rows_read.value == 3 * 10


def test_edge_case_rows_are_checked_independently_with_saturated_bloom_filters(
    spark, either_index, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BYTES", 16)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    item, unrelated = (random_text(random.Random(seed), 40) for seed in (5, 6))
    clean = [
        (None, unrelated, "a"),
        (1, unrelated, "b"),
        (2, None, "c"),
        (3, "", "d"),
        (3, "", "d"),
    ]
    contaminated = [(None, item, "e"), (1, item, "f"), (1, item, "f")]
    docs = make_df(
        spark, "doc_id BIGINT, text STRING, row STRING", clean + contaminated
    )
    benchmark = make_df(spark, ITEM_SCHEMA, [(1, item), (2, None), (3, "?")])
    assert values(drop_contaminated(docs, benchmark)) == clean
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
    assert drop_contaminated(docs, benchmark.filter("item_id > 1")).count() == 8


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members = spark.range(20_000).selectExpr("xxhash64(id) AS member")
    bloom_filter = bloom.build_bloom_filter(members, 20_000)
    assert bloom_filter.may_hold(
        members.toArrow()["member"].to_numpy().view(np.uint64)
    ).all()
    non_members = np.random.default_rng(0).integers(2**64, size=10**6, dtype=np.uint64)
    assert bloom_filter.may_hold(non_members).sum() < 100
