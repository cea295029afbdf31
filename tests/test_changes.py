"""Tests for change data capture (CDC) and table mirroring. All records are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from sluiceway.operators import changes
from sluiceway.operators.changes import (
    ORDERS,
    PAYMENTS,
    USERS,
    CapturedTable,
    ColumnType,
)
from sluiceway.operators.column_types import find_common_type
from sluiceway.plans import changes as jobs
from sluiceway.streaming.job import Locations
from sluiceway.streaming.mirror import TableMirror
from tests.change_model import change
from tests.rows import make_df, with_log_metadata, record, values, write_archive


def test_decode_envelopes_reports_reason_for_each_malformed_record(spark):
    source = {"schema": "s", "table": "t", "lsn": 1}
    valid = {"after": {"id": 1}, "source": source, "op": "c"}
    cases = [
        (valid, None),
        ({"schema": None, "payload": valid}, None),
        ({"before": [1], **valid, "source": {"txId": "x", **source}}, None),
        ({**valid, "op": "d", "after": None}, None),
        (b"", "empty"),
        (json.dumps(valid).encode() + b" x", "not_json_object"),
        ([valid], "not_json_object"),
        ({**valid, "op": "t"}, "unknown_op"),
        ({"after": {"id": 1}, "source": source, "OP": "c"}, "unknown_op"),
        ({**valid, "source": {**source, "table": 7}}, "no_table"),
        ({**valid, "source": {**source, "lsn": "1"}}, "no_lsn"),
        ({**valid, "source": {**source, "lsn": 2**63}}, "no_lsn"),
        ({**valid, "source": {**source, "lsn": 0}}, "no_lsn"),
        ({**valid, "after": {"id": 1.0}}, "no_row_id"),
    ]
    rows = with_log_metadata(
        [record("any", '{"payload":{"id":4}}', value) for value, _ in cases]
    )
    decoded = changes.decode_envelopes(make_df(spark, "change_records", rows))
    assert [row[1] for row in values(decoded, "log_offset", "problem")] == [
        reason for _, reason in cases
    ]


def test_amounts_are_exact_and_rounded_half_up(spark):
    amounts = [
        "1.005",
        "-1.005",
        "123456789012345678901234.56",
        "1" + "0" * 36,
        "many",
        None,
    ]
    rows = with_log_metadata(
        [change(PAYMENTS, "c", n, 1, amount=text) for n, text in enumerate(amounts)]
    )
    events = changes.decode_table_events(
        make_df(spark, "change_records", rows), PAYMENTS
    )
    expected = [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("123456789012345678901234.56"),
    ]
    assert [amount for _, amount in values(events, "id", "amount")] == [
        *expected,
        None,
        None,
        None,
    ]


def test_same_column_name_can_have_different_types_across_tables(spark):
    int_table = CapturedTable("s", "coded", {"status": ColumnType.INT})
    text_table = CapturedTable("s", "worded", {"status": ColumnType.TEXT})
    rows = with_log_metadata(
        [
            change(int_table, "c", 1, 1, status=3),
            change(text_table, "c", 1, 2, status="open"),
        ]
    )
    decoded = changes.decode_envelopes(
        make_df(spark, "change_records", rows), [int_table, text_table]
    )
    assert values(changes.select_typed_events(decoded, int_table), "status") == [(3,)]
    assert values(changes.select_typed_events(decoded, text_table), "status") == [
        ("open",)
    ]


def test_deduplication_keeps_first_change_even_if_duplicate_differs(spark, tmp_path):
    march_15 = 1_741_996_800_000
    records = [
        change(USERS, "d", 1, 5),
        change(USERS, "u", 1, 5, name="later copy"),
        change(ORDERS, "c", 2, 6),
        change(ORDERS, "c", 2, 6, committed_ms=march_15),
        change(ORDERS, "c", 3, 7, committed_ms=march_15),
    ]
    archive = write_archive(
        tmp_path, shop_users=[{"id": 1}], change_records=with_log_metadata(records)
    )
    assert values(jobs.table_upsert(spark, archive), "name", "outcome") == [
        (None, "kept")
    ]
    assert values(jobs.orders_between_times(spark, archive), "id") == [(3,)]


def test_rerun_publishes_only_new_changes_and_new_tables(spark, tmp_path):
    output = str(tmp_path / "out")
    records = [
        change(USERS, "u", 1, 50),
        change(ORDERS, "d", 3, 60),
        change(USERS, "d", 1, 70),
    ]

    def publish(
        user_ids: list[int], record_count: int, tables: list[str]
    ) -> list[tuple]:
        archive = write_archive(
            tmp_path / f"archive-{record_count}",
            shop_users=[{"id": user_id} for user_id in user_ids],
            shop_orders=[{"id": 3}],
            change_records=with_log_metadata(records[:record_count]),
        )
        jobs.change_capture_publish(spark, archive, output, tables, topic_prefix="shop")
        feed = spark.read.parquet(f"{output}/topics")
        return [
            row[:1] + row[2:]
            for row in values(feed, "topic", "log_offset", "row_id", "lsn")
        ]

    users = [
        ("shop.public.users", 1, 1),
        ("shop.public.users", 2, 1),
        ("shop.public.users", 1, 50),
    ]
    orders = [("shop.public.orders", 3, 1), ("shop.public.orders", 3, 60)]
    assert publish([2, 1], 2, ["public.users"]) == users
    rerun_rows = publish([2, 1, 9], 3, ["public.users", "public.orders"])
    assert rerun_rows == [*orders, *users, ("shop.public.users", 1, 70)]


def test_capture_rejects_table_without_snapshot(spark, empty_dir):
    with pytest.raises(ValueError, match="audit.users"):
        jobs.change_capture_publish(spark, empty_dir, tables=["audit.users"])


def test_mirror_writes_only_changed_rows_until_type_widens(spark, tmp_path):
    bins = CapturedTable("yard", "bins", {})
    date_type, timestamp_type = (
        {"type": "int64", "name": f"x.{kind}"} for kind in ("Date", "Timestamp")
    )
    decimal_type = {"type": "string", "name": "x.Decimal", "parameters": {"scale": "2"}}
    records = [
        change(
            bins, "c", 1, 1, {"due": date_type}, due=-1, size=2**53 + 1, cost=2**53 + 1
        ),
        change(bins, "c", 2, 2, note="added"),
        change(
            bins,
            "u",
            2,
            3,
            {"due": timestamp_type, "cost": decimal_type},
            due=1000,
            size=1.5,
            cost="0.25",
        ),
    ]
    mirror = TableMirror(spark, Locations.under(str(tmp_path)))
    written = []
    for batch_id, row in enumerate(with_log_metadata(records)):
        mirror.handle(make_df(spark, "change_records", [row]), batch_id)
        batch_df = spark.read.parquet(
            f"{tmp_path}/output/tables/yard.bins/batches_*_{batch_id}"
        )
        written.append(
            (values(batch_df, "id"), mirror.tables()["yard", "bins"].count())
        )
    assert written == [([(1,)], 1), ([(2,)], 2), ([(1,), (2,)], 2)]
    assert values(mirror.tables()["yard", "bins"], "cost", "due", "size") == [
        (Decimal("0.25"), datetime(1970, 1, 1, 0, 0, 1), "1.5"),
        (2**53 + 1, datetime(1969, 12, 31), "9007199254740993"),
    ]


def test_timestamps_are_null_only_on_overflow(spark):
    max_millis = 2**63 // 1000
    times = [
        -max_millis - 1,
        -max_millis,
        253_402_300_800_000,
        max_millis,
        max_millis + 1,
    ]
    rows = with_log_metadata(
        [change(ORDERS, "c", 1, 1, None, time, order_date=time) for time in times]
    )
    events = changes.decode_table_events(make_df(spark, "change_records", rows), ORDERS)
    millis_exprs = (
        "unix_millis(committed_at)",
        ColumnType.WALL_TIME.write("order_date"),
    )
    assert values(events, *millis_exprs) == [(None, None)] * 2 + [
        (time, time) for time in times[1:-1]
    ]


def test_types_widen_to_narrowest_common_type():
    assert find_common_type(["BIGINT", "INT"]) == "BIGINT"
    assert (
        find_common_type(["DECIMAL(38,4)", "INT", "DECIMAL(38,2)"]) == "DECIMAL(38,4)"
    )
    assert find_common_type(["BIGINT", "DOUBLE"]) == "STRING"
    assert find_common_type(["BOOLEAN"]) == "BOOLEAN"
    assert find_common_type(["BOOLEAN", "INT"]) == find_common_type([]) == "STRING"
