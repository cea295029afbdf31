"""Tests for decoding, publishing and loading records. The malformed values are synthetic."""

import json
from collections import defaultdict

import pytest

from sluiceway.operators import codec, records
from sluiceway.payloads import KNOWN_TOPICS, MESSAGE
from sluiceway.plans import records as jobs
from tests.chat_model import message
from tests.odd_archive import make_edge_case_tables
from tests.rows import make_df, with_log_metadata, record, values, write_archive


def test_validation_reports_first_error_for_each_record(spark):
    cases = {
        b'{"id":1,"content":"a","timestamp":"2026-01-02T03:04:05Z","source":"s"}': None,
        b"{}": None,
        b" null ": None,
        b'{"ID":1,"other":[1.5],"content":null}': None,
        '{"İd":"not the id field"}'.encode(): None,
        None: "empty",
        b"": "empty",
        b" ": "not_json",
        b"{oops}": "not_json",
        b'{"id":1} x': "not_json",
        b'{"content":"\xff"}': "not_json",
        b"[]": "not_object",
        b'"{}"': "not_object",
        b'{"id":"1"}': "bad_field",
        b'{"Id":1.0}': "bad_field",
        b'{"content":5}': "bad_field",
        b'{"timestamp":"2026-01-02"}': "bad_field",
        b'{"timestamp":5}': "bad_field",
    }
    rows = [record("app-events", None, value) for value in cases] + [
        record("other", None, None)
    ]
    validated_df = codec.validate_records(
        make_df(spark, "topic_records", with_log_metadata(rows)), KNOWN_TOPICS
    )
    errors = [error for _, error in values(validated_df, "log_offset", "problem")]
    assert errors == [*cases.values(), "unknown_topic"]


def test_decoding_is_insensitive_to_json_formatting_and_key_case(spark):
    payloads = [
        '{"id":"é","from":"a\\"b","timestamp":-3}',
        ' { "TIMESTAMP" : -3, "to": null, "From": "a\\u0022b", "id": "\\u00e9" }\n',
    ]
    rows = with_log_metadata(
        [record("messages", None, payload.encode()) for payload in payloads]
    )
    decoded_df = codec.decode_topic(
        make_df(spark, "topic_records", rows), "messages", MESSAGE
    )
    actual = values(
        decoded_df, "problem", "id", "sender", "recipient", "content", "sent_at"
    )
    assert actual == [(None, "é", 'a"b', "", "", -3)] * 2


def test_decode_rejects_topics_with_conflicting_column_definitions(spark):
    with pytest.raises(ValueError, match="column id"):
        codec.decode(make_df(spark, "topic_records", []), KNOWN_TOPICS)


def test_chat_publish_preserves_rows_and_per_key_order(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables(seed=1)
    sources = {
        "messages": (tables["chat_messages"], lambda row: row["sender"] or "", 3),
        "blocked_users": (
            tables["block_actions"],
            lambda row: row["blocker_id"] or "",
            3,
        ),
        "censor-actions": (tables["word_actions"], lambda row: "global", 1),
    }
    result = jobs.chat_publish(spark, odd_dir, str(tmp_path)).collect()
    published = {
        (row.topic, row.source_partition, row.source_offset): row for row in result
    }
    assert len(result) == sum(len(rows) for rows, _, _ in sources.values())
    partition_by_key = {}
    for topic, (rows, key_fn, num_partitions) in sources.items():
        for row in rows:
            actual = published[topic, row["partition_no"], row["log_offset"]]
            assert actual.record_key == key_fn(row)
            assert json.loads(actual.record_value) == {
                field.name: row[field.column]
                or (0 if field.column == "sent_at" else "")
                for field in KNOWN_TOPICS[topic]
            }
            key_partition = partition_by_key.setdefault(
                (topic, actual.record_key), actual.partition_no
            )
            assert (
                actual.partition_no == key_partition
                and 0 <= key_partition < num_partitions
            )

    logs_by_partition = defaultdict(list)
    source_order = ("unix_micros(appended_at)", "source_partition", "source_offset")
    output_df = spark.read.parquet(str(tmp_path / "topics"))
    for topic, partition_no, *rest in values(
        output_df, *records.PARTITION, "log_offset", *source_order
    ):
        logs_by_partition[topic, partition_no].append(rest)
    for log in logs_by_partition.values():
        assert [offset for offset, *_ in log] == list(range(len(log)))
        assert log == sorted(log, key=lambda entry: entry[1:])


def test_exported_feed_is_sorted_by_offset(spark, tmp_path):
    rows = [message("ann", "bo", f"note {number}") for number in range(30)]
    archive = write_archive(
        tmp_path,
        topic_records=with_log_metadata([*rows, record("messages", "k", b"[")])[::-1],
    )
    jobs.message_feed_export(spark, archive, str(tmp_path / "out"))
    files = sorted((tmp_path / "out/feed/partition_no=0").glob("part-*"))
    assert "".join(file.read_text(encoding="utf-8") for file in files) == "".join(
        f"📨 [] From: ann → To: bo\n   Content: note {number}\n   Timestamp: 0\n"
        for number in range(30)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert values(quarantine_df, "log_offset", "record_value") == [(30, b"[")]


def test_partition_replay_respects_start_offset(spark, tmp_path):
    rows = [
        {**record("t", "k", b"v"), "log_offset": offset} for offset in (3, 8, 200_000)
    ]
    archive = write_archive(tmp_path, topic_records=with_log_metadata(rows))
    replayed_df = jobs.partition_replay(spark, archive, "t", 0, start_offset=4)
    assert values(replayed_df, "log_offset", "replay_no") == [(8, 1), (200_000, 2)]


def test_rejects_invalid_parameters(spark):
    empty_df = make_df(spark, "topic_records", [])
    with pytest.raises(ValueError):
        records.batch_by_count(empty_df, 0)
    with pytest.raises(ValueError):
        records.assign_offsets_unordered(empty_df, {"t": 0})
    with pytest.raises(ValueError):
        records.split_keyed_lines(empty_df, "")
