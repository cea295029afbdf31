import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from sluiceway.folders import COMPLETE_MARKER, new_shared_folder, write_table
from sluiceway.operators.keyed import last_by_key
from sluiceway.plans import clusters, records
from sluiceway.session import temporary_settings
from sluiceway.sources import state
from sluiceway.sources.batches import BatchTable
from sluiceway.sources.jdbc import Database
from sluiceway.sources.polling import IncrementalCopy
from sluiceway.sources.state import StateTable
from sluiceway.sources.text_files import read_line_files
from sluiceway.sources.topics import FileTopics, KafkaTopics, from_kafka, to_kafka
from tests.rows import at, make_df, with_log_metadata, record, values

STATE_SCHEMA = "key INT, turn INT"


def latest(rows):
    return last_by_key(rows, ["key"], ["turn"])


def mock_session(master: str, shared_folder: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = shared_folder
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert new_shared_folder(mock_session("yarn", "hdfs:///tmp/"), "x").startswith(
        "hdfs:///tmp/s"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            new_shared_folder(mock_session(master, None), "x")


def test_write_table_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "table")
    for num_partitions in (1, 3):
        write_table(spark.range(3, numPartitions=num_partitions), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(1, 4), path)
    assert values(spark.read.parquet(path)) == [(0,), (1,), (2,)]


def test_batch_write_skips_committed_and_rewrites_incomplete_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    assert values(table.read(), "id", "batch_id") == []
    table.write(spark.range(1), 0)
    table.write(spark.range(5), 0)
    table.write(spark.range(7, 9), 1)
    (tmp_path / "batch_id=1" / COMPLETE_MARKER).unlink()
    assert values(table.read()) == [(0, 0)]
    table.write(spark.range(3, 4), 1)
    assert values(table.read()) == [(0, 0), (3, 1)]


def test_state_is_read_as_of_a_batch_and_seeded_only_once(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), STATE_SCHEMA, latest)
    assert values(table.read()) == []
    table.seed(make_df(spark, STATE_SCHEMA, [(1, 0), (2, 0)]))
    table.seed(make_df(spark, STATE_SCHEMA, [(9, 9)]))
    table.update(make_df(spark, STATE_SCHEMA, [(1, 5)]), 0)
    assert values(table.read(before=0)) == [(1, 0), (2, 0)]
    assert values(table.read()) == [(1, 5), (2, 0)]


@pytest.mark.parametrize("broadcast_limit", [state.MAX_BROADCAST_KEYS, 1])
def test_state_lookup_filters_to_batch_keys(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(state, "MAX_BROADCAST_KEYS", broadcast_limit)
    table = StateTable(spark, str(tmp_path), STATE_SCHEMA, latest, key=["key"])
    table.seed(make_df(spark, STATE_SCHEMA, [(1, 0), (2, 0), (None, 0)]))
    keys = make_df(spark, "key INT", [(2,), (2,), (None,), (7,)])
    assert values(table.lookup(keys)) == [(None, 0), (2, 0)]


def test_state_lookup_prunes_buckets_for_small_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "BUCKET_BYTES", 20_000)
    table = StateTable(spark, str(tmp_path), STATE_SCHEMA, latest, key=["key"])
    table.seed(spark.range(300_000).selectExpr("int(id) AS key", "0 AS turn"))
    table.update(make_df(spark, STATE_SCHEMA, [(7, 1)]), 0)
    matched = table.lookup(make_df(spark, "key INT", [(7,), (299_999,), (-1,)]))
    assert values(matched) == [(7, 0), (7, 1), (299_999, 0)]
    assert spark.read.parquet(*matched.inputFiles()).count() < 20_000
    assert table.read().count() == 300_000


def test_compaction_preserves_sums_and_skips_large_seed(spark, tmp_path):
    def sum_by_key(rows):
        return rows.groupBy("key").agg(F.sum("total").alias("total"))

    schema = "key BIGINT, total BIGINT"
    table = StateTable(spark, str(tmp_path), schema, sum_by_key, max_parts=3)
    table.seed(spark.range(50_000).selectExpr("id AS key", "0L AS total"))
    for batch_id in range(7):
        for _ in range(2):
            table.update(make_df(spark, schema, [(1, 10)]), batch_id)
    assert values(table.read().filter("key = 1")) == [(1, 70)]
    assert values(table.read(before=6).filter("key = 1")) == [(1, 60)]
    parts = {path.name for path in tmp_path.iterdir()}
    assert "batches_-1_-1" in parts and len(parts) <= 5


def test_state_never_deletes_files_from_previous_runs(spark, tmp_path):
    StateTable(spark, str(tmp_path), STATE_SCHEMA).replace(
        make_df(spark, STATE_SCHEMA, [(0, 0)]), 0
    )
    reopened_table = StateTable(spark, str(tmp_path), STATE_SCHEMA)
    for batch_id in (1, 2, 3):
        reopened_table.replace(make_df(spark, STATE_SCHEMA, [(batch_id, 0)]), batch_id)
    assert values(reopened_table.read()) == [(3, 0)]
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["0", "2", "3"]
    assert reopened_table.superseded() == [f"{tmp_path}/batches_-1_0"]


@pytest.mark.parametrize("time_type", ["TIMESTAMP", "TIMESTAMP_NTZ"])
def test_polling_handles_timestamp_ties_without_loss_or_duplicates(
    spark, tmp_path, time_type
):
    tied_ts = datetime(2024, 11, 3, 5, 0, 0, 1)
    later_ts = datetime(2024, 11, 3, 5, 0, 0, 2)
    rows = [(5, tied_ts), (7, None), (6, tied_ts), (1, later_ts), (2, tied_ts)]
    schema = f"id INT, changed {time_type}"
    for num_visible in (0, 2, 2, 5):
        source = make_df(spark, schema, rows[:num_visible])
        copy = IncrementalCopy(spark, str(tmp_path), source.schema, ["changed", "id"])
        copy.poll(source)
    assert values(copy.rows(), "poll_no", "id") == [(2, 5), (4, 1), (4, 6)]


def test_poll_recovers_from_failure_before_cursor_commit(spark, tmp_path):
    copy = IncrementalCopy(spark, str(tmp_path), spark.range(0).schema, ["id"])
    copy.poll(spark.range(2))
    (tmp_path / "cursor/batch_id=1" / COMPLETE_MARKER).unlink()
    assert [copy.poll(spark.range(3)) for _ in range(2)] == [1, 2]
    assert values(copy.rows()) == [(0, 1), (1, 1), (2, 2)]


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """An in-memory database using the embedded Derby that ships with Spark."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true")


def test_jdbc_upsert_adds_new_columns_and_is_idempotent(spark, database):
    database.upsert(
        make_df(spark, "id INT, name STRING", [(1, "kept"), (2, "old")]), "t1", ["id"]
    )
    price = Decimal("1.25")
    schema = "id INT, name STRING, price DECIMAL(9, 2)"
    updates = make_df(spark, schema, [(2, None, price), (3, "new")])
    for _ in range(2):
        database.upsert(updates, "t1", ["id"])
        stored = database.read(spark, "t1", '"id"', partitions=1)
        assert values(stored) == [(1, "kept", None), (2, None, price), (3, "new", None)]


def test_jdbc_table_supports_create_append_and_poll(spark, database, tmp_path):
    copy = IncrementalCopy(spark, str(tmp_path / "copy"), spark.range(0).schema, ["id"])
    for df in (spark.range(10), spark.range(10, 12)):
        database.append(df, "items")
        table = database.read(spark, "items", '"id"', partitions=3)
        copy.poll(table)
    assert table.rdd.getNumPartitions() == 3
    assert values(copy.rows()) == [
        (item_id, 1 if item_id < 10 else 2) for item_id in range(12)
    ]


def test_file_topics_round_trip(spark, tmp_path):
    rows = with_log_metadata(
        [record("a", "k", b"\xff"), {**record("a", None, None), "partition_no": 1}]
    )
    topics = FileTopics(spark, str(tmp_path))
    topics.append(make_df(spark, "topic_records", rows))
    topics.append(
        make_df(spark, "topic_records", with_log_metadata([record("b", "k", b"v")]))
    )
    assert values(topics.read(["a"])) == values(make_df(spark, "topic_records", rows))
    assert values(topics.read(["a", "b"], partition_no=0), "topic") == [("a",), ("b",)]


def test_file_topics_stream_can_be_created_on_empty_directory(spark, tmp_path):
    (tmp_path / "topics").mkdir()
    topics = FileTopics(spark, str(tmp_path / "topics"))
    writer = topics.stream(["a"]).writeStream.trigger(availableNow=True)
    df = make_df(spark, "topic_records", with_log_metadata([record("a", "k", b"v")]))
    topics.append(df)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    assert values(spark.read.parquet(str(tmp_path / "out"))) == values(df)


def test_kafka_options_and_columns(spark):
    topics = KafkaTopics(spark, "broker.invalid:9092")
    assert topics.source_options(["a", "b"])["subscribe"] == "a,b"
    assert topics.source_options(["a"], 2) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "startingOffsets": "earliest",
        "assign": '{"a": [2]}',
    }
    schema = """key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
        timestamp TIMESTAMP"""
    rows = [(b"k", b"later", "a", 2, 9, at(0)), (b"k", b"sooner", "a", 2, 8, at(0))]
    kafka_df = to_kafka(from_kafka(make_df(spark, schema, rows)))
    assert kafka_df.columns == ["topic", "partition", "key", "value"]
    assert kafka_df.collect() == [("a", 2, b"k", b"sooner"), ("a", 2, b"k", b"later")]


def write_file(path: Path, content: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    write_file(
        tmp_path / "a b+c/lines.txt",
        "".join(f"{number}\n" for number in range(1, 2_001)),
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = values(
            read_line_files(spark, str(tmp_path)), "line_no", "line", "topic"
        )
    assert lines == [(number, str(number), "a b+c") for number in range(1, 2_001)]


def test_keyed_lines_load_from_text_files_with_custom_separator(spark, tmp_path):
    write_file(
        tmp_path / "in/messages/one.txt",
        'ann=>{"content":"a=>b"}\r\n\nbo=>oops\nplain\n',
    )
    output = str(tmp_path / "out")
    loaded = records.console_lines_load(
        spark, str(tmp_path / "in"), output, "=>", text_files=True
    )
    assert values(loaded, "line_no", "record_key", "record_value", "decodes") == [
        (1, "ann", '{"content":"a=>b"}', True),
        (2, None, None, False),
        (3, "bo", "oops", False),
        (4, None, None, False),
    ]
    assert values(spark.read.parquet(f"{output}/quarantine"), "line_no") == [(2,), (4,)]
    assert values(spark.read.parquet(f"{output}/records"), "record_key") == [
        (b"ann",),
        (b"bo",),
    ]


def test_reassignment_audit_loads_one_report_per_file(spark, tmp_path):
    plan = '{"partitions":[{"topic":"t","partition":0,"replicas":[2,1]}]}'
    reports = {
        "describe-9.txt": "Topic: t Partition: 0 Leader: 1 Replicas: 1,2 Isr: 1,2\n",
        "plan-5.txt": f"Proposed partition reassignment configuration\n{plan}\n",
        "describe-1.txt": "Topic: t Partition: 0 Leader: 1 Replicas: 2,1 Isr: 1,2\n",
    }
    for mtime, (filename, content) in enumerate(reports.items(), 1):
        write_file(tmp_path / "east" / filename, content)
        os.utime(tmp_path / "east" / filename, (mtime, mtime))
    audit = clusters.reassignment_audit(spark, str(tmp_path), text_files=True)
    assert values(audit) == [(5, "east", 9, 1, 1, 1, 1, "completed")]
