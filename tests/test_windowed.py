"""Test windowed jobs on pre-epoch, late and newly arrived rows, using synthetic data."""

from sluiceway.plans import chat_streams, event_streams
from sluiceway.sources.replay import Replay
from sluiceway.streaming.backfill import Backfill
from sluiceway.streaming.job import Locations
from sluiceway.streaming.monitors import ConversationTracker, FloodMonitor
from sluiceway.streaming.windowed import WindowConfig
from tests.rows import (
    at,
    make_df,
    with_log_metadata,
    record,
    seconds_since_start,
    values,
    write_archive,
)

IN_1969 = -1_750_000_020


def sent(*messages: tuple[str, str, float]) -> list[dict]:
    return with_log_metadata(
        [{"sender": a, "recipient": b, "appended_at": at(s)} for a, b, s in messages]
    )


def test_backfilled_job_resumes_with_new_rows(spark, tmp_path):
    messages = sent(
        ("al", "bo", IN_1969), ("al", "bo", 0), ("bo", "al", 60), ("al", "bo", 9_000)
    )

    def backfill_sessions(count: int) -> list[tuple]:
        archive = write_archive(
            tmp_path / f"archive-{count}", chat_messages=messages[:count]
        )
        sessions_df = chat_streams.conversation_sessions_stream(
            spark, archive, str(tmp_path / "job")
        )
        return values(
            sessions_df, seconds_since_start("started_at"), "from_a", "from_b"
        )

    assert backfill_sessions(2) == [(IN_1969, 1, 0), (0, 1, 0)]
    assert backfill_sessions(4) == [(IN_1969, 1, 0), (0, 1, 1), (9_000, 1, 0)]


def test_reports_pre_epoch_floods_and_missed_deadlines(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        chat_messages=sent(
            *(("ann", f"u{i}", IN_1969) for i in range(10)), ("ann", "bo", 0)
        ),
        topic_records=with_log_metadata(
            [record("app-events", "k", {}) | {"appended_at": at(IN_1969)}]
        ),
    )
    floods_df = chat_streams.sender_flood_stream(spark, archive)
    assert values(floods_df, seconds_since_start("window_start")) == [
        (IN_1969 + 60 * n,) for n in range(-4, 1)
    ]
    overdue_df = event_streams.delivery_deadline_stream(spark, archive)
    assert values(overdue_df, seconds_since_start("appended_at")) == [(IN_1969,)]


def test_running_job_aggregates_each_row_or_routes_it_to_late_output(spark, tmp_path):
    # The watermark is at 8,990 seconds, so a session starting at 7,190 has just closed.
    out_of_order_messages = [("cy", "di", second) for second in (0, 7_190)] + [
        ("ed", "fi", 7_191)
    ]
    rows = sent(
        ("ann", "bo", 9_000),
        ("ann", "bo", 8_991),
        ("ann", "bo", 8_990),
        *out_of_order_messages,
    )
    replay = Replay(
        make_df(spark, "chat_messages", rows), f"{tmp_path}/in", "least(log_offset, 1)"
    )
    tracker = ConversationTracker(
        spark, Locations.under(f"{tmp_path}"), windowing=WindowConfig(10, 2)
    )
    query = tracker.start(replay.stream)
    for batch_index in replay.held():
        replay.release(batch_index)
        query.processAllAvailable()
    query.stop()
    assert values(tracker.late.read(), seconds_since_start("time")) == [(0,), (7_190,)]
    sessions = values(
        tracker.results_so_far(), seconds_since_start("started_at"), "from_a"
    )
    assert sessions == [(7_191, 1), (8_990, 3)]


def test_row_in_any_closed_sliding_window_is_routed_to_late_output_after_restart(
    spark, tmp_path
):
    rows = sent(
        ("ann", "bo", 610), ("cy", "bo", 600), ("di", "bo", 599), ("ed", "bo", 300)
    )
    replay = Replay(
        make_df(spark, "chat_messages", rows), f"{tmp_path}/in", "least(log_offset, 1)"
    )
    monitor = FloodMonitor(
        spark, Locations.under(f"{tmp_path}"), 1, windowing=WindowConfig(10, 2)
    )
    Backfill.feed(monitor, [replay])
    assert values(monitor.late.read(), "sender") == [("di",), ("ed",)]
    window_counts = values(monitor.results_so_far().groupBy("sender").count())
    assert window_counts == [("ann", 5), ("cy", 5), ("di", 4)]
