"""Tests for comparing two readers using offset range digests. All receipts are synthetic."""

import pytest

from sluiceway.operators import reader_comparison
from sluiceway.operators.reader_comparison import (
    compare_readers,
    range_digests,
    filter_mismatch_candidates,
)
from sluiceway.schemas import RECORD_ID_COLUMNS
from tests.rows import make_df, values


@pytest.fixture(scope="module")
def receipts(spark):
    """Return receipts for two readers of a 100,000-record log.

    Reader "b" skips a few records, processes a few twice and misses the last one.
    """
    log_df = spark.range(-100, 99_900).selectExpr(
        "'t' topic", "0 partition_no", "id log_offset"
    )
    reader_a_df = log_df.selectExpr("*", "'a' AS reader", "'m' AS member_id")
    reader_b_df = log_df.filter("log_offset % 30011 != 5 AND log_offset < 99899")
    duplicates_df = log_df.filter("log_offset % 45007 = 6").selectExpr(
        "*", "'b'", "'other'"
    )
    return reader_a_df.union(reader_b_df.selectExpr("*", "'b'", "'m'")).union(
        duplicates_df
    )


@pytest.mark.parametrize("slots", [2**22, 16])
def test_differences_match_except_all_in_both_directions(receipts, monkeypatch, slots):
    monkeypatch.setattr(reader_comparison, "RANGE_SLOTS", slots)
    left_df, right_df = (
        receipts.filter(f"reader = '{name}'").select(*RECORD_ID_COLUMNS)
        for name in "ab"
    )
    diff_df = compare_readers(receipts, "a", "b")
    assert values(
        diff_df.filter("left_receipts > right_receipts"), *RECORD_ID_COLUMNS
    ) == values(left_df.exceptAll(right_df))
    assert values(
        diff_df.filter("left_receipts < right_receipts"), *RECORD_ID_COLUMNS
    ) == values(right_df.exceptAll(left_df))


def test_filters_to_mismatched_ranges_before_shuffling(spark, receipts, capsys):
    digests_df = spark.createDataFrame(range_digests(receipts, "a", "b").toArrow())
    candidates_df = filter_mismatch_candidates(receipts, digests_df)
    mismatched_offsets = [5, 6, 30_016, 45_013, 60_027, 90_020, 90_038, 99_899]
    ranges_df = candidates_df.selectExpr("shiftright(log_offset, 6)").distinct()
    assert values(ranges_df) == sorted(
        {(offset // 64,) for offset in mismatched_offsets}
    )
    candidates_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_classifies_differences_symmetrically(spark):
    receipts_by_reader = {
        "a": [
            (0, 1, "m"),
            (0, 1, "m"),
            (0, 2, "m"),
            (0, 3, None),
            (0, 3, "m"),
            (0, 900, "m"),
        ],
        "b": [(0, 1, "m"), (0, 3, None), (0, 3, None), (1, 0, "m")],
        "B": [(0, 2, "m")],
    }
    rows = [
        ("t", *receipt, reader)
        for reader, entries in receipts_by_reader.items()
        for receipt in entries
    ]
    schema = "topic STRING, partition_no INT, log_offset BIGINT, member_id STRING, reader STRING"
    receipts_df = make_df(spark, schema, rows)
    expected = [
        ("t", 0, 2, 1, 0, "skipped"),
        ("t", 0, 3, 2, 1, "repeated"),
        ("t", 0, 900, 1, 0, "unread"),
        ("t", 1, 0, 0, 1, "unread"),
    ]
    assert values(compare_readers(receipts_df, "a", "b")) == expected
    swapped_columns = (*RECORD_ID_COLUMNS, "right_receipts", "left_receipts", "finding")
    assert values(compare_readers(receipts_df, "b", "a"), *swapped_columns) == expected
    assert compare_readers(receipts_df, "a", "a").isEmpty()
