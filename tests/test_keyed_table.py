"""Tests for upserts into a table partitioned by key. All rows are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from sluiceway import cli
from sluiceway.folders import FileSystem
from sluiceway.operators.changes import USERS
from sluiceway.plans import changes, changes_sql
from sluiceway.sources.keyed_table import KeyedTable
from sluiceway.streaming.job import Locations
from sluiceway.streaming.upserts import TableUpserter
from tests.change_model import change
from tests.comparing import assert_matches_sql
from tests.rows import make_df, with_log_metadata, values


def file_sizes(directory: Path | str) -> dict[Path, int]:
    return {
        path: path.stat().st_size
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    users_table = KeyedTable(spark, f"{tmp_path}/users", ["id"], partition_rows=10)
    users_table.create(spark.range(30).selectExpr("id", "'old' AS name"))
    return users_table


def make_names_df(spark, *rows: tuple):
    return make_df(spark, "id BIGINT, name STRING", rows)


def test_upsert_reads_and_writes_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], partition_rows=5_000)
    table.create(spark.range(200_000).selectExpr("id", "sha(string(id)) AS name"))
    sizes_before = file_sizes(tmp_path)
    unchanged_df = spark.sql("SELECT 90000, sha('90000'), NULL")
    changed = [(7, None, "gold"), (200_001, "new", None)]
    updates = make_df(spark, "id INT, name STRING, tier STRING", changed).union(
        unchanged_df
    )

    lookup_files = {
        Path(name.removeprefix("file://"))
        for name in table.lookup(updates).inputFiles()
    }
    assert len(lookup_files) == 3
    # Temporarily corrupt all other partitions to verify that the upsert never reads them.
    backups = {
        path: path.read_bytes()
        for path in set(tmp_path.rglob("*.parquet")) - lookup_files
    }
    for path in backups:
        path.write_bytes(b"unreadable")
    table.upsert(updates)
    for path, content in backups.items():
        path.write_bytes(content)

    sizes_after = file_sizes(tmp_path)
    written = {
        path: size for path, size in sizes_after.items() if path not in sizes_before
    }
    assert sum(path.suffix == ".parquet" for path in written) == 2
    assert sum(written.values()) < sum(sizes_before.values()) / 10
    assert table.read().count() == 200_001
    assert (
        values(table.read().filter("id IN (7, 200001) OR tier IS NOT NULL")) == changed
    )
    table.upsert(updates)
    assert file_sizes(tmp_path) == sizes_after


def test_composite_key_upserts_match_reference_dict_across_partition_splits(
    spark, tmp_path
):
    rng, expected = random.Random(0), {}
    texts = [None, "", " ", "A", "a", "é", "it's ${x}", '"\\', "😀"]
    times = [
        None,
        *(datetime(1969, 12, 31, 23, 59, 59, micro) for micro in range(999_990, 10**6)),
    ]
    for batch_id in range(4):
        batch = {
            (rng.choice(texts), rng.choice(times)): batch_id
            for _ in range(15 * batch_id)
        }
        expected |= batch
        table = KeyedTable(spark, str(tmp_path), ["the.text", "at"], partition_rows=4)
        rows = [(*key, batch_id) for key in batch]
        updates = make_df(spark, "`the.text` STRING, at TIMESTAMP_NTZ, turn INT", rows)
        table.upsert(updates.withColumn("at", updates.at.cast("timestamp_ntz")))
    actual = values(table.read())
    assert (
        len(actual) == len(expected) and {row[:2]: row[2] for row in actual} == expected
    )
    partition_sizes = table.read().groupBy("_metadata.file_path").count()
    assert max(values(partition_sizes, "count")) <= (8,)


def test_failed_upsert_leaves_table_unchanged(spark, table, monkeypatch):
    before = values(table.read())
    updates = make_names_df(spark, (1, "new"), (25, "new"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "rename", lambda *_: 1 / 0)
        table.upsert(updates)
    assert values(table.read()) == before
    table.upsert(updates)
    assert values(table.read().filter("name = 'new'")) == values(updates)


def test_run_removes_only_its_own_superseded_partitions(spark, table, tmp_path, capsys):
    for name in ("second", "third"):
        snapshot = table.read()
        table.upsert(make_names_df(spark, (1, name)))
    assert (
        values(snapshot.filter("id = 1")) == [(1, "second")]
        and table.superseded() == []
    )
    KeyedTable(spark, table.path, ["id"]).upsert(make_names_df(spark, (1, "fourth")))
    cli.main(["superseded", str(tmp_path)])
    (superseded_path,) = capsys.readouterr().out.split()
    assert values(spark.read.parquet(superseded_path).filter("id = 1")) == [
        (1, "second")
    ]


def test_deletes_rewrite_only_affected_partitions_and_are_idempotent(spark, table):
    initial_files = set(table.read().inputFiles())
    delete_keys = make_df(spark, "id INT", [(n,) for n in (*range(20), 3, 99, None)])
    table.upsert(make_names_df(spark, (12, "spared")), deletes=delete_keys)
    assert values(table.read()) == [
        (12, "spared"),
        *((n, "old") for n in range(20, 30)),
    ]
    assert [name in initial_files for name in table.read().inputFiles()].count(
        False
    ) == 1
    sizes_before = file_sizes(table.path)
    table.delete(delete_keys.filter("id != 12"))
    assert file_sizes(table.path) == sizes_before


def test_emptied_key_ranges_accept_new_rows(spark, table):
    table.delete(spark.range(30))
    assert values(table.read()) == []
    table.upsert(make_names_df(spark, (None, "none"), (15, "back")))
    assert values(table.lookup(spark.range(30))) == [(15, "back")]


@pytest.mark.parametrize("failing", ["output", "state"])
def test_stream_converges_despite_reordering_and_failure(
    spark, tmp_path, monkeypatch, failing
):
    rng = random.Random(2)
    records = []
    expected = dict.fromkeys(range(12), "old")
    job = TableUpserter(spark, Locations.under(str(tmp_path)), USERS, partition_rows=4)
    job.seed(make_names_df(spark, *expected.items()))
    for lsn in range(1, 60):
        row_id = rng.randrange(2, 20)
        op = rng.choice("cud")
        records.append(change(USERS, op, row_id, lsn, name=str(lsn)))
        expected[row_id] = None if op == "d" else str(lsn)
    shuffled = with_log_metadata(
        [*rng.sample(records, len(records)), change(USERS, "x", 1, 99)]
    )
    first_batch, second_batch = (
        make_df(spark, "change_records", shuffled[i::2]) for i in (0, 1)
    )
    write_text = FileSystem.write_text

    def failing_write_text(fs, path, text):
        if path.startswith(f"{tmp_path}/{failing}"):
            raise OSError("disk full")
        write_text(fs, path, text)

    job.handle(first_batch, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(FileSystem, "write_text", failing_write_text)
        job.handle(second_batch, 1)
    job.handle(second_batch, 1)
    live_rows = sorted(item for item in expected.items() if item[1])
    assert values(job.rows.read(), "id", "name") == live_rows
    assert values(job.quarantine.read(), "reason") == [("unknown_op",)]


def test_widening_column_and_key_types_does_not_rewrite_other_partitions(
    spark, tmp_path
):
    narrow_and_wide = {
        "id": ("int(id)", "id"),
        "count": ("tinyint(id)", "id"),
        "ratio": ("float(id / 4)", "id / 4"),
        "level": ("smallint(id)", "double(id)"),
        "total": ("id", "CAST(id AS DECIMAL(38, 2))"),
        "price": ("CAST(id / 4 AS DECIMAL(5, 2))", "CAST(id / 4 AS DECIMAL(30, 6))"),
        "due": ("DATE'1969-12-31'", "TIMESTAMP_NTZ'1969-12-31 00:00:00'"),
    }
    narrow_exprs, wide_exprs = (
        [f"{exprs[i]} AS {name}" for name, exprs in narrow_and_wide.items()]
        for i in (0, 1)
    )
    existing_df = spark.range(30)
    new_df = spark.range(2**40, 2**40 + 1)
    table = KeyedTable(spark, str(tmp_path), ["id"], partition_rows=10)
    table.create(existing_df.selectExpr(narrow_exprs))
    initial_files = set(table.read().inputFiles())
    table.upsert(new_df.union(spark.range(1)).selectExpr(wide_exprs))

    expected = existing_df.union(new_df).selectExpr(wide_exprs)
    assert table.read().dtypes == expected.dtypes
    assert values(table.read().filter(f"id <= {2**40} AND price >= 0")) == values(
        expected
    )
    assert len(initial_files - set(table.read().inputFiles())) == 1
    sizes_before = file_sizes(tmp_path)
    table.upsert(existing_df.selectExpr(narrow_exprs))
    assert file_sizes(tmp_path) == sizes_before


def test_resync_rewrites_only_out_of_sync_partitions(spark, table):
    initial_files = set(table.read().inputFiles())
    snapshot = make_names_df(spark, (1, "new"), *((n, "old") for n in range(2, 31)))
    diff = table.resync(snapshot, max_deletes=1)
    assert values(diff, "key.id", "difference") == [
        (0, "extra"),
        (1, "changed"),
        (30, "missing"),
    ]
    assert values(table.read()) == values(snapshot)
    assert len(initial_files & set(table.read().inputFiles())) == 1
    sizes_before = file_sizes(table.path)
    assert table.resync(snapshot).isEmpty() and file_sizes(table.path) == sizes_before


def test_resync_with_invalid_snapshot_leaves_table_unchanged(spark, table):
    sizes_before = file_sizes(table.path)
    with pytest.raises(ValueError, match="lacks 29 rows"):
        table.resync(make_names_df(spark, (0, "new")), max_deletes=5)
    with pytest.raises(ValueError, match="share one value of id"):
        table.resync(make_names_df(spark, (0, "old"), (0, "old")))
    assert file_sizes(table.path) == sizes_before


def test_upsert_rejects_duplicate_keys_and_incompatible_types(spark, table):
    with pytest.raises(ValueError, match="several updates share"):
        table.upsert(make_names_df(spark, (1, "one"), (1, "other")))
    with pytest.raises(ValueError, match="id is stored as bigint"):
        table.upsert(make_df(spark, "id DOUBLE", [(1.5,)]))


def test_multi_partition_upsert_job_writes_nothing_on_rerun(
    spark, sample_dir, tmp_path
):
    users = changes.table_upsert(spark, sample_dir, str(tmp_path), partition_rows=50)
    assert len(users.inputFiles()) > 5
    sizes_before = file_sizes(tmp_path)
    rerun_df = changes.table_upsert(spark, sample_dir, str(tmp_path), partition_rows=50)
    assert file_sizes(tmp_path) == sizes_before
    assert_matches_sql(rerun_df, sample_dir, changes_sql.TABLE_UPSERT)
