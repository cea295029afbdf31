"""Test that order-sensitive jobs match their reference SQL when tied rows span micro-batches."""

import pytest

from sluiceway.operators import codec
from sluiceway.payloads import CHAT_TOPICS, MESSAGE
from sluiceway.plans import chat_streams_sql, event_streams_sql
from sluiceway.schemas import RECORD_ID_COLUMNS, LOG_ORDER, TOPIC_ORDER
from sluiceway.sources.replay import Replay, chunk_index_expr, compute_chunk_boundaries
from sluiceway.sources.tables import read_table
from sluiceway.streaming.backfill import Backfill
from sluiceway.streaming.job import Locations, StreamingJob
from sluiceway.streaming.moderation import ModerationService
from sluiceway.streaming.monitors import (
    ConversationTracker,
    FloodMonitor,
    TaskStatusMonitor,
)
from sluiceway.streaming.records import RedeliveryFilter
from sluiceway.streaming.windowed import WindowConfig
from tests.comparing import assert_matches_sql


@pytest.fixture
def locations(tmp_path) -> Locations:
    return Locations.under(str(tmp_path))


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Return a function that streams an edge-case table to a job in five evenly sized batches."""

    def replay_table(job: StreamingJob, table: str, order_by: tuple[str, ...]) -> None:
        sorted_df = (
            read_table(spark, odd_dir, table)
            .coalesce(1)
            .sortWithinPartitions(*order_by)
        )
        indexed_df = sorted_df.selectExpr("*", "monotonically_increasing_id() AS turn")
        boundaries = [indexed_df.count() * index // 5 for index in range(1, 5)]
        Backfill.feed(
            job,
            [
                Replay(
                    indexed_df,
                    str(tmp_path / "input"),
                    chunk_index_expr("turn", boundaries),
                )
            ],
        )

    return replay_table


def test_moderation_service(spark, odd_dir, locations, feed):
    service = ModerationService(spark, locations)
    feed(service, "topic_records", LOG_ORDER)
    delivered_df = codec.decode_topic(
        service.delivered.read(), CHAT_TOPICS.delivered, MESSAGE
    )
    result_df = delivered_df.selectExpr(
        "source_partition AS partition_no",
        "source_offset AS log_offset",
        "string(record_key) AS record_key",
        *(field.column for field in MESSAGE),
    )
    assert_matches_sql(result_df, odd_dir, chat_streams_sql.MODERATION_SERVICE_STREAM)


def test_redelivery_filter(spark, odd_dir, locations, feed):
    job = RedeliveryFilter(spark, locations)
    feed(job, "topic_records", LOG_ORDER)
    deduplicated_df = job.kept.read().select(*RECORD_ID_COLUMNS, "appended_at")
    assert_matches_sql(
        deduplicated_df, odd_dir, event_streams_sql.DROP_REDELIVERIES_STREAM
    )


def test_task_status_monitor(spark, odd_dir, locations, feed):
    monitor = TaskStatusMonitor(spark, locations)
    feed(monitor, "metric_samples", ("ts", "instance"))
    alerts_df = monitor.alerts.read().drop("batch_id")
    assert_matches_sql(alerts_df, odd_dir, event_streams_sql.TASK_STATUS_ALERTS_STREAM)


@pytest.mark.parametrize(
    ("make", "sql"),
    [
        (FloodMonitor, chat_streams_sql.SENDER_FLOOD_STREAM),
        (ConversationTracker, chat_streams_sql.CONVERSATION_SESSIONS_STREAM),
    ],
    ids=["floods", "conversations"],
)
def test_windowed_monitors(spark, odd_dir, locations, feed, make, sql):
    monitor = make(spark, locations, windowing=WindowConfig(partitions=2))
    feed(monitor, "chat_messages", TOPIC_ORDER)
    assert_matches_sql(monitor.results_so_far(), odd_dir, sql)


def test_larger_archive_is_split_into_more_chunks_of_bounded_size(spark):
    df = spark.range(100_000)
    assert len(compute_chunk_boundaries(df, "id")) == 2
    id_bounds = [
        0,
        *(
            bound**0.5
            for bound in compute_chunk_boundaries(df, "id * id", instalment_rows=5_000)
        ),
        100_000,
    ]
    chunk_sizes = [upper - lower for lower, upper in zip(id_bounds, id_bounds[1:])]
    assert chunk_sizes == pytest.approx([5_000] * 20, rel=0.2)
