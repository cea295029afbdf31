"""Test the change feed's chunked snapshots and failure recovery. All data is synthetic."""

from itertools import count, pairwise

import pytest

from sluiceway.folders import FileSystem
from sluiceway.operators.changes import ORDERS, USERS
from sluiceway.operators.key_ranges import KeyOrder
from sluiceway.plans import changes, changes_sql
from sluiceway.sources.change_feed import ChangeFeed
from tests.change_model import change
from tests.comparing import assert_matches_sql
from tests.rows import make_df, with_log_metadata, record, values
from tests.side_by_side import started

RECORDS = with_log_metadata(
    [
        change(USERS, "u", 1, 1, name="replaces its snapshot"),
        record("damaged", "k", b"{"),
        *(
            change(USERS, "d", 3, 20),
            change(USERS, "d", 3, 20),
            change(USERS, "c", 9, 30),
        ),
    ]
)
# Writes per run: the plan, the high-water mark, two snapshot chunks, the quarantine,
# the change chunks, the published changes and the completion marker.
STEPS = 8


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


def publish(spark, output_dir: str, records: list[dict] = RECORDS) -> tuple[list, list]:
    feed = ChangeFeed(spark, output_dir, "shop", partitions=2, chunk_rows=2)
    users_df = make_df(spark, "shop_users", [{"id": user_id} for user_id in range(4)])
    feed.publish([(USERS, users_df)], make_df(spark, "change_records", records))
    return values(feed.topics.read().drop("appended_at")), values(
        feed.quarantine.read()
    )


@pytest.fixture
def stop_when(monkeypatch):
    """Return a function that injects a failure before any write whose path matches a predicate."""

    def install(should_fail) -> None:
        write_text = FileSystem.write_text
        writer_once = FileSystem.writer_once

        def maybe_fail(path: str) -> str:
            if should_fail(path):
                raise InjectedFailure(path)
            return path

        def patched_write_text(fs, path, content):
            write_text(fs, maybe_fail(path), content)

        def patched_writer_once(fs, df, path):
            writer = writer_once(fs, df, path)
            return writer and maybe_fail(path) and writer

        monkeypatch.setattr(FileSystem, "write_text", patched_write_text)
        monkeypatch.setattr(FileSystem, "writer_once", patched_writer_once)

    return install


def test_retry_after_failure_at_any_step_gives_same_output_and_rereads_at_most_one_chunk(
    spark, tmp_path, stop_when, monkeypatch
):
    write_counters = {step: count() for step in range(STEPS + 1)}
    chunks_read = []

    def parse_step(path: str) -> int:
        return int(path.removeprefix(f"{tmp_path}/").partition("/")[0])

    def publish_with_retry(step: int) -> tuple[list, list]:
        if step < STEPS:
            with pytest.raises(InjectedFailure):
                publish(spark, f"{tmp_path}/{step}")
        return publish(spark, f"{tmp_path}/{step}")

    def track_reads(feed, *args, original=ChangeFeed._reads):
        chunks_read.append(parse_step(feed.topics.path))
        return original(feed, *args)

    monkeypatch.setattr(ChangeFeed, "_reads", track_reads)
    stop_when(
        lambda path: str(tmp_path) in path
        and next(write_counters[parse_step(path)]) == parse_step(path)
    )
    with started(publish_with_retry, [(step,) for step in write_counters]) as futures:
        *resumed, baseline = (future.result() for future in futures.values())
    assert [len(rows) for rows in baseline] == [6, 1]
    assert resumed == [baseline] * STEPS
    assert {chunks_read.count(step) for step in write_counters} == {2, 3}


def test_records_arriving_before_retry_are_published_in_separate_run(
    spark, tmp_path, stop_when
):
    pending_failures = [True]
    stop_when(
        lambda path: path.endswith("done")
        and pending_failures
        and pending_failures.pop()
    )
    with pytest.raises(InjectedFailure):
        publish(spark, str(tmp_path), RECORDS[:3])
    with pytest.raises(ValueError, match="public.users must be finished"):
        empty_df = make_df(spark, "change_records", [])
        ChangeFeed(spark, str(tmp_path), "shop").publish([(ORDERS, empty_df)], empty_df)
    _, quarantined = publish(spark, str(tmp_path))
    feed_df = spark.read.parquet(f"{tmp_path}/topics")
    assert values(feed_df, "lsn", "row_id") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (20, 3),
        (30, 9),
    ]
    assert len(quarantined) == 1


def test_multi_chunk_job_matches_reference_sql(spark, sample_dir, tmp_path):
    feed_df = changes.change_capture_publish(
        spark, sample_dir, str(tmp_path), chunk_rows=700
    )
    assert_matches_sql(feed_df, sample_dir, changes_sql.CHANGE_CAPTURE_PUBLISH)
    chunk_counts_df = (
        spark.read.parquet(f"{tmp_path}/topics")
        .filter("lsn = 1")
        .groupBy("batch_id")
        .count()
    )
    assert chunk_counts_df.count() > 2 and max(values(chunk_counts_df, "count")) < (
        1_400,
    )


def test_key_ranges_cover_each_row_once_and_support_predicate_pushdown(
    spark, tmp_path, capsys
):
    keys = ["owner", "item"]
    skewed_nullable_keys = (
        "elt(int(id % 3) + 1, 'hot', NULL, string(id % 50))",
        "nullif(id, 300)",
    )
    spark.range(3_000).selectExpr(*skewed_nullable_keys).toDF(*keys).write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    key_order = KeyOrder.of(df, keys)
    boundaries = key_order.cuts(df, 3_000, 400)
    predicates = [
        key_order.between(*bounds) for bounds in pairwise([None, *boundaries, None])
    ]
    match_exprs = ", ".join(
        f"if({predicate}, {index}, NULL)" for index, predicate in enumerate(predicates)
    )
    ranges_df = df.selectExpr(
        f"{key_order.range_number(boundaries)} n",
        f"array_compact(array({match_exprs})) ns",
    )
    range_counts = values(ranges_df.groupBy("n", "ns").count())
    assert all(
        matches == [index] and size < 800 for index, matches, size in range_counts
    )
    df.filter(predicates[1]).explain("formatted")
    assert "GreaterThan(item" in capsys.readouterr().out.partition("PushedFilters")[2]
