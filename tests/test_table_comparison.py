"""Test comparison of a table copy against its source, using synthetic data."""

import random
from collections import Counter

import pytest

from sluiceway.operators.table_comparison import (
    compare_tables,
    hash_rows,
    filter_mismatched_buckets,
)
from tests.rows import make_df, values

# These column names deliberately collide with the comparison's internal columns.
SCHEMA = "key STRING, `the.slot` INT, row STRING, digest STRING"
KEYS = ["key", "the.slot"]


def differences(copy_rows: list[tuple], source_rows: list[tuple]) -> dict[tuple, tuple]:
    diffs = {}
    for key in {row[:2] for row in copy_rows + source_rows}:
        old, new = (
            [row for row in rows if row[:2] == key] for rows in (copy_rows, source_rows)
        )
        if Counter(old) == Counter(new):
            continue
        if max(len(old), len(new)) > 1:
            diffs[key] = "repeated", []
        elif old and new:
            column_values = zip(["row", "digest"], old[0][2:], new[0][2:])
            diffs[key] = "changed", [
                name
                for name, old_value, new_value in column_values
                if old_value != new_value
            ]
        else:
            diffs[key] = "extra" if old else "missing", []
    return diffs


@pytest.mark.parametrize("slots", [1, 64])
def test_diff_matches_brute_force_comparison(spark, slots):
    rng, texts = random.Random(slots), [None, "", "a"]
    keys = [(text, number) for text in texts for number in [None, *range(60)]]
    copy_rows, source_rows = (
        [
            (*key, *rng.choices(texts, k=2))
            for key in keys
            for _ in range(rng.choice([0, 1, 1, 2]))
        ]
        for _ in range(2)
    )
    diff_df = compare_tables(
        make_df(spark, SCHEMA, copy_rows),
        make_df(spark, SCHEMA, source_rows),
        KEYS,
        slots,
    )
    rows = diff_df.collect()
    expected = differences(copy_rows, source_rows)
    assert {
        tuple(row.key): (row.difference, row.changed_columns) for row in rows
    } == expected
    assert len(rows) == len(expected) < len(keys)
    assert all(
        row.copy in [None, *copy_rows] and row.source in [None, *source_rows]
        for row in rows
    )


def test_columns_are_matched_by_name_with_type_widening(spark):
    timestamp_template = "timestamp_micros({}) AS at"
    copy_df = spark.range(4).selectExpr(
        "int(id) AS id", timestamp_template.format(0), "float('nan') AS ratio"
    )
    source_df = spark.range(4).selectExpr(
        "double('nan') AS ratio",
        "if(id = 1, map(1, 2), NULL) added",
        timestamp_template.format("id div 3"),
        "id",
    )
    diff_df = compare_tables(copy_df, source_df, ["id"])
    assert values(diff_df, "key.id", "changed_columns") == [(1, ["added"]), (3, ["at"])]


def test_bucket_filter_limits_shuffled_rows_for_sparse_differences(spark):
    copy_df = spark.range(100_000).selectExpr("id", "id AS value")
    source_df = spark.range(0, 100_000, 1, 3).selectExpr(
        "id", "if(id % 20000 = 1, 0, id) AS value"
    )
    assert (
        10
        <= filter_mismatched_buckets(
            hash_rows(copy_df, source_df, ["id"], 4_096)
        ).count()
        < 400
    )
