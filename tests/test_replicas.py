"""Tests for CDC replicas with arbitrary primary keys. All tables and records are synthetic."""

import json
import random
from datetime import datetime

import pytest
from sluiceway.operators import changes
from sluiceway.operators.changes import USERS, CapturedTable, ColumnType
from sluiceway.operators.keyed import last_by_key
from sluiceway.streaming.capture import capture_and_replicate, publish_and_replicate
from sluiceway.streaming.job import Locations
from tests.change_model import change
from tests.rows import make_df, with_log_metadata, record, values

TEXT, INT = ColumnType.TEXT, ColumnType.INT
SHELVES = CapturedTable(
    "depot", "shelves", {"note": TEXT}, {"hall": TEXT, "shelf no.": INT}
)
CODES = CapturedTable("depot", "codes", {"id": TEXT}, {"payload": TEXT})
SHELF_SCHEMA = "hall STRING, `shelf no.` INT, note STRING"


def make_keyed_change(
    table: CapturedTable, op: str, key: object, lsn: int, **row: object
) -> dict:
    """Build a change record whose row is identified only by the record key."""
    source = {"schema": table.schema, "table": table.name, "lsn": lsn}
    record_key = dict(zip(table.key, key)) if isinstance(key, tuple) else key
    return record(
        table.topic(),
        json.dumps(record_key),
        {"after": row, "source": source, "op": op},
    )


def test_primary_key_is_read_only_from_record_key(spark):
    records = [
        make_keyed_change(SHELVES, "c", ("a", 1), 1, hall="ignored", note="bare"),
        make_keyed_change(
            SHELVES, "c", {"schema": {}, "payload": {"shelf no.": 2, "hall": ""}}, 2
        ),
        make_keyed_change(CODES, "c", ("payload",), 3, id="text"),
        change(USERS, "c", 4, 4),
        *(
            make_keyed_change(SHELVES, "d", key, 5)
            for key in [("a", None), ("a",), ("a", 2**40), None, [1]]
        ),
    ]
    tables = [SHELVES, CODES, USERS]
    decoded_df = changes.decode_envelopes(
        make_df(spark, "change_records", with_log_metadata(records)), tables
    )
    assert values(decoded_df, "problem") == [(None,)] * 4 + [("null_key_part",)] * 5
    shelves, codes, users = (
        values(changes.select_typed_events(decoded_df, table)) for table in tables
    )
    assert [row[:3] for row in shelves] == [("", 2, None), ("a", 1, "bare")]
    assert (codes[0][:2], users[0][0]) == (("payload", "text"), 4)


def test_captured_table_rejects_reserved_column_name():
    with pytest.raises(ValueError, match="names that differ"):
        CapturedTable("s", "t", {}, {"Topic": TEXT})


def test_replicates_snapshot_and_changes_with_composite_key(spark, tmp_path):
    snapshot_df = make_df(
        spark, SHELF_SCHEMA, [("a", shelf_no, "old") for shelf_no in (1, 2, 3)]
    )
    records = [
        make_keyed_change(SHELVES, "u", ("a", 1), 1, note="new"),
        make_keyed_change(SHELVES, "d", ("a", 2), 1),
    ]
    sync = capture_and_replicate(
        [(SHELVES, snapshot_df)],
        make_df(spark, "change_records", with_log_metadata(records)),
        f"{tmp_path}/feed",
        Locations.under(str(tmp_path)),
    )
    assert values(sync.replica(SHELVES)) == [
        ("a", 1, "new", 1, "u"),
        ("a", 3, "old", 1, "r"),
    ]


def test_published_deletes_are_key_only_and_null_keys_are_quarantined(spark, tmp_path):
    shifts = CapturedTable("depot", "shifts", {}, {"start": ColumnType.WALL_TIME})
    early_start = datetime(1969, 12, 31, 6)
    late_start = datetime(2025, 3, 9, 2, 30)
    rows = [
        (str(early_start), "u", 1),
        (str(late_start), "u", 2),
        (None, "u", 3),
        (str(early_start), "d", 4),
    ]
    events_df = make_df(spark, "start STRING, op STRING, lsn BIGINT", rows)
    table_changes = [
        (shifts, events_df.withColumn("start", events_df.start.cast("timestamp_ntz")))
    ]
    sync = publish_and_replicate(
        table_changes, f"{tmp_path}/topics", Locations.under(str(tmp_path))
    )
    assert values(sync.replica(shifts)) == [(late_start, 2, "u")]
    assert values(sync.quarantine.read(), "string(record_key)") == [('{"start":null}',)]
    published_df = spark.read.parquet(f"{tmp_path}/topics", recursiveFileLookup=True)
    envelopes = [
        json.loads(text) for (text,) in values(published_df, "string(record_value)")
    ]
    (delete_envelope,) = (envelope for envelope in envelopes if envelope["op"] == "d")
    assert delete_envelope["before"] is delete_envelope["after"] is None
