"""Test the operators' physical plan guarantees."""

import re

import pytest

from sluiceway import folders
from sluiceway.llm import corpus, jobs
from tests.llm.corpora import make_documents_df
from tests.rows import values


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.license_report, jobs.deduplicated_lines])
def test_job_uses_no_python_udfs_or_cross_joins(spark, sample_dir, monkeypatch, job):
    plans = []
    original_write_table = folders.write_table

    def spy_write_table(df, *args):
        plans.append(get_executed_plan(df))
        original_write_table(df, *args)

    monkeypatch.setattr(folders, "write_table", spy_write_table)
    plans.append(get_executed_plan(job(spark, sample_dir)))
    assert len(plans) > 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_broadcasts_metadata_only_within_size_limit(spark, monkeypatch):
    docs = make_documents_df(spark, ["a", "b"])
    metadata_df = spark.range(3).toDF("doc_id")
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 96)
    assert "Broadcast" in get_executed_plan(
        corpus.join_by_id(docs, metadata_df, "left")
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 95)
    assert "Broadcast" not in get_executed_plan(
        corpus.join_by_id(docs, metadata_df, "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_sort_merge_join_only_above_hash_join_size_limit(spark, monkeypatch, how):
    docs = make_documents_df(spark, ["a", "b"])
    metadata_df = spark.range(1, 9).toDF("doc_id")
    expected = values(docs.join(metadata_df, "doc_id", how))
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    for limit, join_strategy in [(32, "ShuffledHashJoin"), (31, "SortMergeJoin")]:
        monkeypatch.setattr(corpus, "MAX_HASHED_BYTES", limit)
        joined_df = corpus.join_by_id(docs, metadata_df, how)
        assert join_strategy in get_executed_plan(joined_df)
        assert values(joined_df) == expected
