import random
import statistics

import pytest

from sluiceway.operators import ordered
from sluiceway.operators.medians import compute_weighted_medians
from sluiceway.operators.ordered import (
    Ordering,
    as_of_join,
    magnitude_bucket,
    with_window_aggregates,
)
from tests.rows import make_df, values


def drop_nulls(items: list) -> list:
    return [item for item in items if item is not None]


def reference_window_values(sequence: list, index: int) -> tuple:
    prefix = drop_nulls(sequence[: index + 1])
    suffix = drop_nulls(sequence[index:])
    following = drop_nulls(sequence[index + 1 :])
    return (
        sequence[index - 1] if index else None,
        sequence[index + 1] if index + 1 < len(sequence) else None,
        prefix[-1] if prefix else None,
        following[0] if following else None,
        sum(prefix) if prefix else None,
        sum(suffix) if suffix else None,
        min(suffix, default=None),
        sum(item > 0 for item in prefix),
    )


@pytest.mark.parametrize("span", ["0", "floor(position / 7)", "position"])
def test_window_aggregates_match_reference_regardless_of_bucketing(spark, span):
    rng = random.Random(3)
    rows, expected = [], []
    for key, length in [(None, 9), ("busy", 60), ("lone", 1)]:
        positions = [None, *sorted(rng.sample(range(-90, 90), length - 1))]
        sequence = [rng.choice([None, None, -4, 1, 9]) for _ in positions]
        for index, position in enumerate(positions):
            rows.append((key, position, sequence[index]))
            expected.append(rows[-1] + reference_window_values(sequence, index))
    rng.shuffle(rows)
    result_df = with_window_aggregates(
        make_df(spark, "key STRING, position INT, item INT", rows).repartition(3),
        Ordering(["key"], ["position"], span),
        before=ordered.previous_value("item"),
        after=ordered.following("item"),
        last_seen=ordered.last_non_null("item"),
        next_seen=ordered.next_non_null("item"),
        so_far=ordered.running_sum("item"),
        to_come=ordered.reverse_running_sum("item"),
        least_to_come=ordered.reverse_running_min("item"),
        positives=ordered.running_count("item > 0"),
    )
    assert values(result_df) == expected


@pytest.mark.parametrize("count", [12, 10**9])
def test_as_of_join_matches_latest_version_at_or_before_each_row(spark, count):
    versions_df = make_df(
        spark,
        "key STRING, position INT, turn INT, state STRING",
        [
            ("a", 10, 2, "2nd"),
            ("a", 10, 1, "1st"),
            ("a", 95, 0, "3rd"),
            ("b", None, 0, "old"),
        ],
    )
    left_df = make_df(
        spark,
        "key STRING, position INT",
        [
            ("a", 9),
            ("a", 10),
            ("a", 10),
            ("a", 55),
            ("a", 94),
            ("a", 95),
            ("b", -5),
            ("c", 99),
        ],
    )
    ordering = Ordering(["key"], ["position"], "floor(position / 10)")
    ordering = ordered.use_single_bucket_if_small(ordering, count)
    joined_rows = values(
        as_of_join(
            left_df, versions_df, ordering, "state", salt="position", ties=["turn"]
        )
    )
    assert [row[-1] for row in joined_rows] == [None, *["2nd"] * 4, "3rd", "old", None]


def test_as_of_join_matches_reference_when_skewed_buckets_are_salted(spark):
    versions = [(None, 3, 30), (None, 25, 250), (None, 27, 270), ("b", 21, 210)]
    left_rows = [
        (row_id, (None, None, "b")[row_id % 3], row_id % 40) for row_id in range(600)
    ]
    expected = [
        (
            *row,
            max(
                (v for key, pos, v in versions if key == row[1] and pos <= row[2]),
                default=None,
            ),
        )
        for row in left_rows
    ]
    joined_df = as_of_join(
        make_df(spark, "number INT, key STRING, position INT", left_rows),
        make_df(spark, "key STRING, position INT, state INT", versions),
        Ordering(["key"], ["position"], "floor(position / 10)"),
        "state",
        salt="number",
        piece_rows=7,
    )
    assert values(joined_df) == expected


def test_magnitude_buckets_are_non_decreasing(spark):
    inf = float("inf")
    numbers = [
        -inf,
        -1e308,
        -3.0,
        -1e-300,
        -0.0,
        0.0,
        1e-12,
        0.001,
        0.0011,
        2.0**62,
        1e308,
        inf,
    ]
    df = make_df(spark, "x DOUBLE", [(number,) for number in numbers])
    buckets = [row[0] for row in df.selectExpr(magnitude_bucket("x")).collect()]
    assert buckets == sorted(buckets)


def test_weighted_medians_are_exact(spark):
    rng = random.Random(5)
    rows = [
        (
            key,
            rng.choice([-1e9, -2.5, 0.0, 1.0, 1.00001, rng.random()]),
            rng.randint(1, 3),
        )
        for key in range(40)
        for _ in range(key % 9 + 1)
    ]
    expanded = {key: [] for key, _, _ in rows}
    for key, value, weight in rows:
        expanded[key] += [value] * weight
    medians_df = compute_weighted_medians(
        make_df(spark, "key INT, x DOUBLE, weight BIGINT", rows), ["key"], "x"
    )
    assert values(medians_df) == [
        (key, statistics.median(items), len(items)) for key, items in expanded.items()
    ]
