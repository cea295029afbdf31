"""Test streaming jobs across batch boundaries, redeliveries and failures, using synthetic data."""

from dataclasses import replace
from functools import partial
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.folders import COMPLETE_MARKER
from sluiceway.operators import codec, commands
from sluiceway.operators.changes import USERS
from sluiceway.operators.masking import Dictionary
from sluiceway.operators.records import SOURCE_COORDINATES, SOURCE_HEADERS
from sluiceway.payloads import CHAT_TOPICS, MESSAGE, ChatTopics
from sluiceway.plans import chat_streams, event_streams
from sluiceway.plans.chat_streams_sql import CHAT_DELIVERIES
from sluiceway.schemas import RECORD_ID_COLUMNS, RECORD_SCHEMA
from sluiceway.session import SHUFFLE_PARTITIONS, temporary_settings
from sluiceway.sources.replay import Replay
from sluiceway.sources.tables import read_table
from sluiceway.streaming.backfill import Backfill
from sluiceway.streaming.job import Locations, MicroBatchJob
from sluiceway.streaming.lists import BLOCKS, ListManager
from sluiceway.streaming.moderation import ModerationService, UnorderedModerationService
from sluiceway.streaming.monitors import ConversationTracker
from sluiceway.streaming.readers import EventReader, GroupedEventReader
from sluiceway.streaming.records import EventCounter, RedeliveryFilter
from tests.change_model import change
from tests.chat_model import make_word_command, block, expected_delivered_text, message
from tests.comparing import assert_matches_sql
from tests.rows import at, make_df, with_log_metadata, record, values, write_archive


@pytest.fixture
def locations(tmp_path) -> Locations:
    return Locations.under(str(tmp_path / "job"))


@pytest.fixture
def feed(spark, locations):
    """Process each batch with a new job instance and return the last instance."""

    def run(job_factory, *batches: list[dict]) -> MicroBatchJob:
        for batch_id, rows in enumerate(batches):
            job = job_factory(spark, locations)
            job.handle(make_df(spark, "topic_records", rows), batch_id)
        return job

    return run


@pytest.fixture
def stream(spark, tmp_path):
    """Stream the batches through a job, stopping it after each batch, and return the job."""

    def run(job: MicroBatchJob, *batches: list[dict]) -> MicroBatchJob:
        rows = [
            row | {"turn": index}
            for index, batch in enumerate(batches)
            for row in batch
        ]
        input_df = make_df(spark, f"{RECORD_SCHEMA}, turn INT", rows)
        Backfill.feed(job, [Replay(input_df, str(tmp_path / "input"), "turn")])
        return job

    return run


def event(event_id: int, timestamp: str = "2025-03-09T00:00:00Z") -> dict:
    return record(
        "app-events",
        f"key-{event_id}",
        {"id": event_id, "content": "é", "timestamp": timestamp},
    )


def test_moderation_retries_failed_batch_idempotently(spark, locations, tmp_path):
    records = [
        *(
            make_word_command("mud"),
            message("bo", "ann", "mud one"),
            block("ann", "bo"),
        ),
        *(
            message("bo", "ann", "two"),
            block("ann", "bo", "unblock"),
            message("bo", "ann", "mud"),
        ),
        *(
            make_word_command("mud", "remove"),
            record("messages", "bo", b"?"),
            message("bo", "ann", "mud four"),
        ),
    ]
    input_df = make_df(spark, "topic_records", with_log_metadata(records))
    replay = Replay(input_df, str(tmp_path / "input"), "int(log_offset > 2)")
    forwarded = []

    def forward(batch_df, delivery_id: str) -> None:
        forwarded.append((delivery_id, values(batch_df, "log_offset", "source_offset")))
        if len(forwarded) == 2:
            raise OSError("the receiver is down")

    service = ModerationService(spark, locations, forward=forward)
    replay.release(0)
    service.catch_up(replay.stream)
    replay.release(1)
    with pytest.raises(StreamingQueryException):
        service.catch_up(replay.stream)
    # The failed batch's commands are already in state; force its output to be recomputed.
    for name in ("verdicts", "topics"):
        Path(locations.output, name, "batch_id=1", COMPLETE_MARKER).unlink()
    service = ModerationService(spark, locations, forward=forward)
    service.catch_up(replay.stream)

    delivered_df = codec.decode_topic(
        service.delivered.read(), CHAT_TOPICS.delivered, MESSAGE
    )
    ordered_contents = [
        content for _, content in values(delivered_df, "log_offset", "content")
    ]
    assert ordered_contents == ["*** one", "***", "mud four"]
    assert forwarded[1] == forwarded[2]
    assert values(service.quarantine.read(), "log_offset", "reason") == [
        (7, "not_json")
    ]


def test_moderation_applies_seeded_rules_with_custom_topic_names(
    spark, locations, stream
):
    service = ModerationService(
        spark, locations, ChatTopics(messages="in", delivered="out")
    )
    future_command = {
        "appended_at": at(9_000),
        "record_key": "global",
        "word": "mud",
        "action": "add",
    }
    service.seed(
        commands.block_commands(make_df(spark, "block_actions", [])),
        commands.word_commands(
            make_df(spark, "word_actions", with_log_metadata([future_command]))
        ),
    )
    records = [
        {**message("bo", "ann", "mud"), "topic": "in"},
        message("bo", "ann", "unread"),
    ]
    stream(service, with_log_metadata(records))
    delivered_df = codec.decode_topic(service.delivered.read(), "out", MESSAGE)
    assert values(delivered_df, "content") == [("***",)]


def test_late_message_is_moderated_with_stored_rules(spark, locations, stream):
    late_message, block_command = with_log_metadata(
        [message("bo", "ann", "hello"), block("ann", "bo")]
    )
    service = stream(
        ModerationService(spark, locations), [block_command], [late_message]
    )
    assert values(service.verdicts.read(), "outcome") == [("dropped",)]


def test_arrival_order_moderation_applies_later_command_that_arrived_first(
    spark, tmp_path
):
    msg = message("bo", "ann", "mud")
    unblock_command = block("ann", "bo", "unblock")
    records = with_log_metadata(
        [msg, msg, unblock_command, block("ann", "bo"), make_word_command("mud"), msg]
    )
    # The block applies before the second message and the unblock. The last two records are unread.
    reads = [
        row | {"read_at": at(second)} for row, second in zip(records, (10, 20, 30, 20))
    ]
    archive = write_archive(tmp_path, topic_records=records, record_reads=reads)
    delivered_df = chat_streams.moderation_unordered_stream(spark, archive)
    assert values(delivered_df, "log_offset", "content") == [(0, "mud"), (5, "***")]


def test_unordered_moderation_applies_only_earlier_commands_already_read(feed):
    block_command, first_msg, second_msg, unblock_command, third_msg = (
        with_log_metadata(
            [
                block("ann", "bo"),
                message("bo", "ann", "read before the block"),
                message("bo", "ann", "read after block and unblock"),
                block("ann", "bo", "unblock"),
                message("bo", "ann", "sent after the unblock"),
            ]
        )
    )
    service = feed(
        UnorderedModerationService,
        [first_msg],
        [block_command, unblock_command],
        [second_msg, third_msg],
    )
    outcomes = values(service.verdicts.read(), "log_offset", "outcome")
    assert outcomes == [(1, "clean"), (2, "dropped"), (4, "clean")]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_unordered_moderation_matches_reference_implementation(
    spark, odd_dir, monkeypatch, partitions
):
    monkeypatch.setattr("sluiceway.sources.replay.ROWS_PER_SHUFFLE_PARTITION", 10)
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: partitions}):
        verdicts_df = chat_streams.moderation_by_append_time_stream(spark, odd_dir)
    decoded_df = codec.decode(
        read_table(spark, odd_dir, "topic_records"), CHAT_TOPICS.inputs
    )
    reads_df = read_table(spark, odd_dir, "record_reads")
    rows = (
        codec.filter_valid(decoded_df)
        .join(reads_df, list(RECORD_ID_COLUMNS), "left")
        .toArrow()
        .to_pylist()
    )

    def get_half_day_bucket(row: dict) -> float:
        return row["read_at"].timestamp() // 43_200 if row["read_at"] else float("inf")

    def get_visible_records(msg: dict) -> list[dict]:
        return [
            row for row in rows if get_half_day_bucket(row) <= get_half_day_bucket(msg)
        ]

    assert values(verdicts_df, "partition_no", "log_offset", "content") == sorted(
        (
            row["partition_no"],
            row["log_offset"],
            expected_delivered_text(row, get_visible_records(row)),
        )
        for row in rows
        if row["topic"] == "messages"
    )


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir"])
def test_chat_pipeline_delivers_messages_exactly_once_in_order(request, spark, archive):
    data_dir = request.getfixturevalue(archive)
    delivered_df = chat_streams.chat_delivery_stream(spark, data_dir)
    assert_matches_sql(
        delivered_df.drop("partition_no", "log_offset"), data_dir, CHAT_DELIVERIES
    )
    source_df = read_table(spark, data_dir, "chat_messages").selectExpr(
        *SOURCE_COORDINATES
    )
    rows = values(
        delivered_df.join(source_df, list(SOURCE_HEADERS)),
        *(
            "record_key",
            "unix_micros(appended_at)",
            *SOURCE_HEADERS,
            "partition_no",
            "log_offset",
        ),
    )
    assert len({row[-2:] for row in rows}) == len(rows)
    for prev, curr in pairwise(rows):
        assert prev[0] != curr[0] or (prev[-2] == curr[-2] and prev[-1] < curr[-1])


def test_unchanged_dictionary_is_not_recompiled(spark, locations, stream, monkeypatch):
    dictionary_spy = Mock(side_effect=Dictionary)
    monkeypatch.setattr("sluiceway.streaming.moderation.Dictionary", dictionary_spy)
    service = ModerationService(spark, locations)
    msg = message("bo", "ann", "mud")
    records = with_log_metadata(
        [make_word_command("mud"), msg, msg, make_word_command("mud", "remove"), msg]
    )
    stream(service, *([row] for row in records))
    delivered = values(service.verdicts.read(), "batch_id", "masked")
    assert delivered == [(1, "***"), (2, "***"), (4, "mud")]
    assert dictionary_spy.call_count == 4


def test_stale_command_does_not_restore_block(feed):
    block_command, unblock_command, mute_command = with_log_metadata(
        [block("ann", "bo"), block("ann", "bo", "unblock"), block("ann", "bo", "mute")]
    )
    manager = feed(
        partial(ListManager, kind=BLOCKS, topic="blocked_users"),
        [unblock_command, mute_command],
        [block_command],
    )
    assert values(manager.members.read(), "owner", "active") == [("ann", False)]
    assert values(manager.quarantine.read(), "reason") == [("unknown_verb",)]


def test_grouped_reader_buffers_partial_group_across_restarts_and_counts_invalid_records(
    feed,
):
    rows = with_log_metadata(
        [
            record("app-events", None, b"{") if n in (1, 6) else event(n)
            for n in range(8)
        ]
    )
    reader = feed(partial(GroupedEventReader, size=3), rows[:2], rows[2:4], rows[4:])
    commits_df = reader.commits.read().drop("batch_id")
    assert values(commits_df) == [(0, 1, 0, 3, 2, 1), (0, 2, 3, 6, 3, 0)]
    assert values(reader.events.read(), "id") == [(0,), (2,), (3,), (4,), (5,)]
    assert values(reader.quarantine.read(), "log_offset") == [(1,)]
    assert values(reader.waiting.read(), "log_offset") == [(6,), (7,)]


def test_event_log_uses_producer_local_time(feed):
    reader = feed(
        EventReader, with_log_metadata([event(4, "2026-02-03T19:00:00.5+05:30")])
    )
    assert values(reader.lines.read(), "line") == [
        (
            "topic=app-events partition=0 offset=0 key=key-4"
            " | ID=4 Content=é Timestamp=2026-02-03 19:00:00 Source=",
        )
    ]


def test_redelivery_filter_drops_chained_retries_and_evicts_expired_state(
    spark, locations, stream
):
    rows = with_log_metadata(
        [
            {**record("t", "k", b"v"), "appended_at": at(second)}
            for second in (0, 60, 120, 180.001)
        ]
        + [{**record("t", key, b""), "appended_at": at(900)} for key in (None, "")]
    )
    job = RedeliveryFilter(spark, locations, state_partitions=2)
    stream(job, rows[:1], rows[1:2], rows[2:])
    assert values(job.kept.read(), "log_offset") == [(0,), (3,), (4,), (5,)]
    assert job.remembered() == 2


def test_redelivery_filter_does_not_drop_late_records_as_retries(
    spark, locations, stream
):
    rows = with_log_metadata(
        [{**record("t", "k", n), "appended_at": at(n)} for n in (0, 899, 900)]
    )
    job = stream(
        RedeliveryFilter(spark, locations, state_partitions=2), rows[2:], rows[:2]
    )
    assert values(job.kept.read(), "log_offset") == [(0,), (1,), (2,)]


def test_late_events_are_counted_separately_and_routed_to_late_output(feed):
    rows = with_log_metadata(
        [{**event(1), "appended_at": at(second)} for second in (600, 600.000001)]
    )
    counter = feed(EventCounter, rows[:1], rows[1:])
    assert values(counter.counts.read(), "on_time", "late", "content_bytes") == [
        (1, 1, 2)
    ]
    assert values(counter.late.read(), "log_offset") == [(1,)]


def test_open_sessions_survive_restart_and_closed_sessions_are_evicted(
    spark, locations, tmp_path
):
    messages = [
        ("ann", "bo", 0),
        ("cy", "bo", 1_800),
        ("bo", "ann", 1_800),
        ("ann", "bo", 3_600.5),
    ]
    rows = with_log_metadata(
        [{"sender": a, "recipient": b, "appended_at": at(s)} for a, b, s in messages]
    )
    replay = Replay(
        make_df(spark, "chat_messages", rows), str(tmp_path / "in"), "log_offset div 2"
    )
    tracker = ConversationTracker(spark, locations)
    for batch_index in (0, 1):
        replay.release(batch_index)
        tracker.catch_up(replay.stream)
    assert values(tracker.results()) == []
    tracker.advance_clock("2025-03-09 01:10:00")
    tracker.catch_up(replay.stream)
    assert values(tracker.results(), "user_a", "from_a", "from_b") == [
        ("ann", 1, 1),
        ("bo", 0, 1),
    ]
    state_df = spark.read.format("statestore").load(locations.progress)
    assert values(state_df.filter("key.user_a IS NOT NULL"), "key.user_a") == [("ann",)]


def test_backfill_rerun_appends_only_new_records(spark, tmp_path):
    for run, count in enumerate([6, 6, 12]):
        records = with_log_metadata([event(event_id) for event_id in range(count)])
        archive = write_archive(tmp_path / f"archive-{run}", topic_records=records)
        events_df = event_streams.event_reader_stream(
            spark, archive, str(tmp_path / "out")
        )
        assert values(events_df, "id") == [(event_id,) for event_id in range(count)]


@pytest.mark.parametrize("reused", ["output", "state"])
def test_rejects_existing_output_or_state_without_checkpoint(
    spark, feed, locations, tmp_path, reused
):
    feed(EventCounter, with_log_metadata([event(1)]))
    mixed_locations = replace(
        Locations.under(str(tmp_path / "new")), **{reused: getattr(locations, reused)}
    )
    replay = Replay(make_df(spark, "topic_records", []), str(tmp_path / "input"), "0")
    with pytest.raises(ValueError, match=f"{reused} holds batches"):
        EventCounter(spark, mixed_locations).start(replay.stream)
