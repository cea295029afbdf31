"""A larger archive adds micro-batches, not state partitions. All messages are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sluiceway.plans import chat_streams, chat_streams_sql
from sluiceway.session import SHUFFLE_PARTITIONS
from tests.comparing import assert_matches_sql
from tests.rows import with_log_metadata, write_archive

BATCHES = 4


@pytest.fixture
def wide(spark, monkeypatch) -> SparkSession:
    """A session with many more shuffle partitions than cores, targeting one row per partition."""
    monkeypatch.setattr("sluiceway.session._LEAST_ROWS_PER_PARTITION", 1)
    monkeypatch.setattr("sluiceway.sources.replay.ROWS_PER_SHUFFLE_PARTITION", 1)
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "200")
    return session


def assert_one_partition_per_core(
    spark: SparkSession, work_dir: Path, job, sql: str
) -> None:
    num_cores = spark.sparkContext.defaultParallelism
    messages = [
        {"sender": "ann", "recipient": f"u{i % 12}"} for i in range(BATCHES * num_cores)
    ]
    archive = write_archive(
        work_dir / "archive", chat_messages=with_log_metadata(messages)
    )
    assert_matches_sql(job(spark, archive, str(work_dir)), archive, sql)
    assert len(list(work_dir.glob("progress/state/0/[0-9]*"))) == num_cores
    assert len(list(work_dir.glob("input/released-*"))) == BATCHES


def test_sender_flood_stream_uses_one_state_partition_per_core(wide, tmp_path):
    job = chat_streams.sender_flood_stream
    sql = chat_streams_sql.SENDER_FLOOD_STREAM
    assert_one_partition_per_core(wide, tmp_path, job, sql)


def test_conversation_sessions_stream_uses_one_state_partition_per_core(wide, tmp_path):
    job = chat_streams.conversation_sessions_stream
    sql = chat_streams_sql.CONVERSATION_SESSIONS_STREAM
    assert_one_partition_per_core(wide, tmp_path, job, sql)
