"""Test every operator with null IDs, duplicate rows, invalid UTF-8 and conflicting column names."""

import os
import random

import pytest
from pyspark.sql.functions import lit

from sluiceway.llm.decontamination import find_leaks
from sluiceway.llm.licenses import scan_licenses
from sluiceway.llm.line_dedup import remove_repeated_lines
from sluiceway.llm.mixing import mix_sources
from sluiceway.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from sluiceway.llm.repetition import measure_repetition
from sluiceway.llm.substring_dedup import remove_repeated_passages
from sluiceway.llm.token_counts import count_tokens
from sluiceway.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import random_text
from tests.rows import make_df, values

TEXT = f"{random_text(random.Random(0), 58)} MIT License"
ROWS = [(None, TEXT), (1, TEXT), (1, TEXT), (2, TEXT), (3, None), (4, "")]
CONFLICTING_COLUMNS = """spans result lines filled removed document place line_nos words measures signature
    component kept count score leaks start stop draw units slot a.b"""


@pytest.fixture(scope="module")
def docs(spark):
    encoded_rows = [(doc_id, text and text.encode()) for doc_id, text in ROWS] + [
        (5, b"bad \xff\xc3")
    ]
    binary_df = make_df(spark, "doc_id BIGINT, text BINARY", encoded_rows)
    conflicting_cols = (
        lit("extra").alias(name) for name in CONFLICTING_COLUMNS.split()
    )
    return binary_df.selectExpr(
        "doc_id", "string(text) AS text", "'web' AS source"
    ).select("*", *conflicting_cols)


def results(df, column: str) -> list:
    rows = values(df, "doc_id", column)
    assert [doc_id for doc_id, _ in rows] == [None, 1, 1, 2, 3, 4, 5]
    return [value for _, value in rows]


def test_licenses(docs):
    assert results(scan_licenses(docs), "licenses.start") == [[58]] * 4 + [[]] * 3


def test_repetition(docs):
    assert results(measure_repetition(docs), "n_words") == [60] * 4 + [0, 0, 2]


def test_near_duplicates(docs):
    assert results(find_near_duplicate_groups(docs), "component_id") == [
        None,
        1,
        1,
        1,
        3,
        4,
        5,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,), (5,)]


def test_toxicity(spark, docs):
    label_rows = [(None, 1), (1, 0), (1, 0), (2, None), (9, 1)]
    labels_df = make_df(spark, "doc_id BIGINT, toxic INT", label_rows)
    scored_df = score_toxicity(docs, train_toxicity_model(docs, labels_df))
    assert results(scored_df, "score BETWEEN 0 AND 0.1") == [True] * 7


def test_decontamination(spark, docs):
    benchmark_rows = [(7, TEXT), (7, TEXT), (None, TEXT), (8, None)]
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", benchmark_rows)
    assert results(find_leaks(docs, benchmark_df), "size(leaks)") == [2] * 4 + [0] * 3


def test_mixing(docs):
    mixed_df = mix_sources(docs, {"web": 1}, block_size=1).select(
        "document.doc_id", "slot"
    )
    assert sorted(results(mixed_df, "slot")) == list(range(7))


def test_substring_dedup(docs):
    assert results(remove_repeated_passages(docs), "n_removed") == [
        0,
        0,
        0,
        60,
        0,
        0,
        0,
    ]


def test_token_counts(docs):
    token_counts_df = count_tokens(
        docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    assert results(token_counts_df, "n_tokens > 0") == [True] * 4 + [False, False, True]


def test_line_dedup(docs):
    cleaned_df = remove_repeated_lines(docs)
    assert results(cleaned_df, "left(text, 3)") == [TEXT[:3]] * 3 + [
        "",
        None,
        "",
        "bad",
    ]
