"""Validate the jobs against reference SQL, the tokenizer library and held-out labels."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sluiceway import folders
from sluiceway.llm import jobs, jobs_sql
from sluiceway.llm.corpus import read_corpus
from tests.comparing import assert_tables_equal
from tests.llm.corpora import run_duckdb_query, make_edge_case_texts, write_corpus
from tests.rows import values
from tests.side_by_side import selected, started
from tests.test_recovery import simulate_executor_loss

CORPORA = ["sample_dir", "odd_corpus", "empty_corpus"]
SQL_BY_JOB = {
    jobs.license_report: jobs_sql.LICENSE_FAMILIES,
    jobs.quality_report: jobs_sql.BASE_QUALITY,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATES,
    jobs.deduplicated_passages: jobs_sql.DEDUPLICATED_PASSAGES,
    jobs.benchmark_search: jobs_sql.BENCHMARK_SEARCH,
}
WITHOUT_SQL = [
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.benchmark_leaks,
    jobs.source_mix,
    jobs.deduplicated_lines,
    jobs.quality_scores,
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    texts = make_edge_case_texts(seed=1)
    ids = [-(2**63), 2**63 - 1, *range(-5, len(texts))]
    rows = list(zip(ids, texts))
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), documents=rows, benchmark=rows
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="module")
def results(request, spark):
    paths = {corpus: request.getfixturevalue(corpus) for corpus in CORPORA}
    cases = selected(request, "job", "corpus")
    with started(
        lambda job, corpus: job(spark, paths[corpus]).toArrow(), cases
    ) as futures:
        yield futures


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(request, results, job, corpus):
    expected = run_duckdb_query(request.getfixturevalue(corpus), SQL_BY_JOB[job])
    actual = results[job, corpus].result()
    assert_tables_equal(actual.select(range(expected.num_columns)), expected)


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_tokenizer_library(request, spark, corpus, name):
    data_dir = request.getfixturevalue(corpus)
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    texts = [text or "" for text in docs["text"]]
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert values(jobs.token_counts(spark, data_dir, path)) == [
        (doc_id, len(text.encode()), len(tokens), len(tokens) > 2048)
        for doc_id, text, tokens in zip(docs["doc_id"], texts, encoded)
    ]


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.deduplicated_passages, jobs.benchmark_search]
)
def test_job_survives_losing_all_executors_after_each_step(
    spark, odd_corpus, monkeypatch, job
):
    write_table = folders.write_table

    def write_then_lose_executors(*args):
        write_table(*args)
        simulate_executor_loss(spark)

    monkeypatch.setattr(folders, "write_table", write_then_lose_executors)
    assert_tables_equal(
        job(spark, odd_corpus).toArrow(), run_duckdb_query(odd_corpus, SQL_BY_JOB[job])
    )


def test_all_jobs_handle_corpus_of_null_and_empty_texts(spark, tmp_path):
    rows = [(1, None), (2, "")]
    data_dir = write_corpus(
        tmp_path, documents=rows, pages=rows, benchmark=rows, labels=[(1, 0, 1)]
    )
    cases = [(job,) for job in (*SQL_BY_JOB, *WITHOUT_SQL, jobs.token_counts)]
    with started(
        lambda job: {row[0] for row in job(spark, data_dir).collect()}, cases
    ) as futures:
        assert futures.pop((jobs.benchmark_search,)).result() == set()
        assert [future.result() for future in futures.values()] == [{1, 2}] * 11


def test_toxicity_is_accurate_on_held_out_labels(spark, sample_dir):
    scores = jobs.toxicity_scores(spark, sample_dir)
    held_out = scores.filter("held_out").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    accuracy, toxic_rate = held_out.selectExpr(
        "avg(int(predicted = toxic))", "avg(toxic)"
    ).first()
    assert accuracy > max(0.95, 1 - toxic_rate)


@pytest.mark.parametrize("job", WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_corpus(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
