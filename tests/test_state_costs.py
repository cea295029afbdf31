"""Streaming state I/O and retention must scale with batch size. All records are synthetic."""

from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from sluiceway.operators import commands
from sluiceway.sources.replay import Replay
from sluiceway.streaming.job import Locations, StreamingJob
from sluiceway.streaming.moderation import ModerationService, UnorderedModerationService
from sluiceway.streaming.monitors import DeadlineMonitor, FloodMonitor
from sluiceway.streaming.records import RedeliveryFilter
from sluiceway.streaming.windowed import WindowConfig
from tests.chat_model import make_word_command, block, message
from tests.rows import at, make_df, with_log_metadata, values
from tests.side_by_side import started


def collect_batch_progress(job: StreamingJob, *replays: Replay) -> list[dict]:
    """Replay all input in one query run and return the progress of each non-empty micro-batch."""
    query = job.start(*(replay.stream for replay in replays))
    for batch_id in replays[0].held():
        for replay in replays:
            replay.release(batch_id)
        query.processAllAvailable()
    query.stop()
    return [progress for progress in query.recentProgress if progress["numInputRows"]]


def to_topic_records(
    df: DataFrame, topic: str, key_expr: str, value_expr: str, seconds_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"'{topic}' AS topic",
        "id AS log_offset",
        "0 AS partition_no",
        f"timestamp_seconds({seconds_expr}) AS appended_at",
        f"binary(string({key_expr})) AS record_key",
        f"binary(to_json({value_expr})) AS record_value",
    )


def test_state_reads_per_batch_are_independent_of_stored_block_count(spark, tmp_path):
    def collect_state_metrics(num_blocks: int) -> dict:
        command_expr = "named_struct('blocked_id', 'bo', 'action', 'block')"
        blocks = to_topic_records(
            spark.range(num_blocks), "blocked_users", "id", command_expr, "0"
        )
        # A third of the messages go to one user, and half of the others to users with a block.
        recipient_expr = "string(if(id % 3 = 0, 7, id % 1000 - 500))"
        message_expr = f"named_struct('from', 'bo', 'to', {recipient_expr})"
        messages = to_topic_records(
            spark.range(100_000), "messages", "'bo'", message_expr, "1 + id div 100"
        )
        root = f"{tmp_path}/{num_blocks}"
        replay = Replay(blocks.union(messages), f"{root}/in", "int(topic = 'messages')")
        service = ModerationService(spark, Locations.under(root))
        replay.release(0)
        service.catch_up(replay.stream)
        # The Parquet copy of the blocks is for other consumers; corrupt it to prove it is not read.
        for path in Path(service.blocks.path).rglob("*.parquet"):
            path.write_bytes(b"unreadable")
        (progress,) = collect_batch_progress(service, replay)
        correct_verdicts = service.verdicts.read().filter(
            "dropped = (int(recipient) >= 0)"
        )
        assert correct_verdicts.count() == 100_000
        assert progress["stateOperators"][0]["numRowsTotal"] == num_blocks
        return progress["stateOperators"][0]["customMetrics"]

    with started(collect_state_metrics, [(1_000,), (10_000,)]) as futures:
        small, large = (future.result() for future in futures.values())
    assert small["rocksdbGetCount"] == large["rocksdbGetCount"] == 1_000
    assert 0 < small["rocksdbTotalBytesRead"] == large["rocksdbTotalBytesRead"]
    assert (
        large["rocksdbTotalBytesReadThroughIterator"] == large["rocksdbPutCount"] == 0
    )


def test_backlog_of_distinct_pairs_avoids_per_pair_state_lookups(spark, tmp_path):
    def make_block_records(owner_ids: range, action: str, second: int) -> DataFrame:
        command_expr = f"named_struct('blocked_id', 'bo', 'action', '{action}')"
        df = spark.range(owner_ids.start, owner_ids.stop, numPartitions=1)
        return to_topic_records(df, "blocked_users", "id", command_expr, str(second))

    message_expr = "named_struct('from', 'bo', 'to', string(id))"
    input_dfs = [
        make_block_records(range(2, 8), "block", 0),
        make_block_records(range(1, 3), "unblock", 1),
        make_block_records(range(3, 4), "unblock", 10),
        make_block_records(range(8, 9), "block", 10),
        to_topic_records(
            spark.range(20_000, numPartitions=2), "messages", "'bo'", message_expr, "11"
        ),
        make_block_records(range(4, 5), "unblock", 12),
        make_block_records(range(9, 10), "block", 12),
        to_topic_records(
            spark.range(12, numPartitions=1), "messages", "'bo'", message_expr, "20"
        ),
    ]
    df = reduce(DataFrame.union, input_dfs)
    replay = Replay(df, f"{tmp_path}/in", "unix_seconds(appended_at) div 10")
    service = ModerationService(spark, Locations.under(str(tmp_path)))
    seed_actions = [
        {"record_key": owner, "blocked_id": "bo", "action": "block"} for owner in "01"
    ]
    service.seed(
        commands.block_commands(
            make_df(spark, "block_actions", with_log_metadata(seed_actions))
        ),
        commands.word_commands(make_df(spark, "word_actions", [])),
    )
    _, backlog_lookups, live_lookups = (
        progress["stateOperators"][0]["customMetrics"]["rocksdbGetCount"]
        for progress in collect_batch_progress(service, replay)
    )
    assert service.verdicts.read().count() == 20_012
    assert values(
        service.verdicts.read().filter("dropped"), "batch_id", "int(recipient)"
    ) == [
        *((1, user) for user in (0, 4, 5, 6, 7, 8)),
        *((2, user) for user in (0, 5, 6, 7, 8, 9)),
    ]
    assert backlog_lookups < 20 and live_lookups == 12


def test_seeded_blocks_apply_immediately_and_any_command_overrides_them(
    spark, tmp_path
):
    service = ModerationService(spark, Locations.under(str(tmp_path)))
    seed_actions = [
        {
            "appended_at": at(9_000),
            "record_key": "ann",
            "blocked_id": user,
            "action": action,
        }
        for user, action in [("bo", "block"), ("cy", "block"), ("di", "unblock")]
    ]
    service.seed(
        commands.block_commands(
            make_df(spark, "block_actions", with_log_metadata(seed_actions))
        ),
        commands.word_commands(make_df(spark, "word_actions", [])),
    )
    messages = [message(user, "ann", "") for user in ("bo", "cy", "di")]
    records = with_log_metadata(
        [messages[0], block("ann", "bo", "unblock"), messages[0], *messages]
    )
    df = make_df(spark, "topic_records", records)
    collect_batch_progress(service, Replay(df, f"{tmp_path}/in", "log_offset div 3"))
    assert values(service.verdicts.read().filter("dropped"), "log_offset") == [
        (0,),
        (4,),
    ]


def test_commands_behind_watermark_are_compacted_without_changing_verdicts(
    spark, tmp_path
):
    """In each batch, one message partition lags commands by 100 seconds and the other by 200."""
    rows = []
    for second in range(0, 600, 10):
        batch_no = second // 100
        rows += [
            (
                batch_no,
                0,
                second,
                block("ann", "bo", "block" if second % 30 else "unblock"),
            ),
            (
                batch_no,
                0,
                second,
                make_word_command("mud", "add" if second % 20 else "remove"),
            ),
            *(
                (batch_no + 1 + n, n, second + 5, message("bo", "ann", "mud"))
                for n in (0, 1)
            ),
        ]
    records = with_log_metadata(
        [row | {"partition_no": n, "appended_at": at(s)} for _, n, s, row in rows]
    )
    locations = Locations.under(str(tmp_path))
    service = UnorderedModerationService(
        spark, locations, message_partitions=2, lateness_seconds=0
    )
    for batch_id in range(6):
        batch = [
            record
            for record, (batch_no, *_) in zip(records, rows)
            if batch_no == batch_id
        ]
        service.handle(make_df(spark, "topic_records", batch), batch_id)

    assert values(service.verdicts.read(), "log_offset", "outcome") == [
        (
            offset,
            (
                "dropped"
                if (second - 5) % 30
                else "masked" if (second - 5) % 20 else "clean"
            ),
        )
        for offset, (batch_no, _, second, row) in enumerate(rows)
        if batch_no < 6 and row["topic"] == "messages"
    ]
    # At the last compaction, the slower partition had passed 30 of the 60 commands of each type.
    assert service.blocks.updates().count() == service.words.updates().count() == 31


def test_deduplication_with_six_hour_window_writes_state_incrementally(spark, tmp_path):
    batch_sizes = [20_000, 100, 100, 100]
    key_exprs = ["id", "id % 1000", "id % 1000 + 50", "id"]
    batch_dfs = [
        to_topic_records(
            spark.range(h * 10**5, h * 10**5 + size), "t", key, "map()", f"{h} * 3600"
        )
        for h, size, key in zip((0, 5, 10, 30), batch_sizes, key_exprs)
    ]
    df = reduce(DataFrame.union, batch_dfs)
    job = RedeliveryFilter(
        spark, Locations.under(str(tmp_path)), 6 * 3600, state_partitions=2
    )
    batch_progress = collect_batch_progress(
        job, Replay(df, f"{tmp_path}/in", "log_offset div 100000")
    )

    deduplicated_counts = job.kept.read().groupBy("appended_at").count()
    assert values(deduplicated_counts, "count") == [(50,), (100,), (20_000,)]
    rows_updated = [
        progress["stateOperators"][0]["numRowsUpdated"] for progress in batch_progress
    ]
    assert rows_updated == [2 * size for size in batch_sizes]
    changelog_bytes = [
        sum(
            path.stat().st_size
            for path in tmp_path.rglob(f"{progress['batchId'] + 1}.changelog")
        )
        for progress in batch_progress
    ]
    assert 0 < changelog_bytes[1] < changelog_bytes[0] / 100
    assert job.remembered() == 100


@pytest.mark.parametrize("kind", ["floods", "deadlines"])
def test_windowed_job_retains_state_only_for_open_windows(spark, tmp_path, kind):
    df = spark.range(4_000).selectExpr(
        *(
            "'app-events' AS topic",
            "0 AS partition_no",
            "id AS log_offset",
            "'r' AS reader",
        ),
        *("'ann' AS sender", "string(id) AS recipient"),
        *(
            "timestamp_seconds(id * 60) AS appended_at",
            "timestamp_seconds(id * 60) AS handled_at",
        ),
    )
    locations = Locations.under(str(tmp_path))
    window_config = WindowConfig(partitions=2)
    replays = [Replay(df, f"{tmp_path}/in", "log_offset div 1000")]
    if kind == "floods":
        job = FloodMonitor(spark, locations, windowing=window_config)
    else:
        job = DeadlineMonitor(spark, locations, "r", windowing=window_config)
        replays *= 2
    assert len(collect_batch_progress(job, *replays)) == 4
    state_df = spark.read.load(
        locations.progress, "statestore", operatorId=job.aggregate_operator
    )
    assert 0 < state_df.count() <= 20
    assert not Path(locations.state).exists() and job.late.read().isEmpty()


def test_rejects_more_partitions_than_watermark_tracks(spark, tmp_path):
    rows = with_log_metadata(
        [message("bo", "ann", "") | {"partition_no": number} for number in (0, 1)]
    )
    locations = Locations.under(str(tmp_path))
    service = UnorderedModerationService(spark, locations, message_partitions=1)
    with pytest.raises(ValueError, match="at least 2"):
        service.handle(make_df(spark, "topic_records", rows), 0)
