from sluiceway.operators import keyed
from tests.rows import make_df, values

SCHEMA = "key STRING, turn INT, item STRING"
ROWS = [
    ("a", 1, "old"),
    ("a", 2, None),
    (None, 5, "x"),
    (None, None, "y"),
    ("b", 0, "z"),
]


def test_first_and_last_by_key_return_whole_row_including_nulls(spark):
    df = make_df(spark, SCHEMA, ROWS)
    last = keyed.last_by_key(df, ["key"], ["turn"], "count(*) AS rows")
    assert values(last, "key", "item", "rows") == [
        (None, "x", 2),
        ("a", None, 2),
        ("b", "z", 1),
    ]
    first = keyed.first_by_key(df, ["key"], ["turn"])
    assert values(first, "key", "item") == [(None, "y"), ("a", "old"), ("b", "z")]


def test_top_n_ranks_start_at_one(spark):
    df = make_df(spark, SCHEMA, ROWS).filter("turn IS NOT NULL")
    overall = keyed.top_n(df, ["-turn"], 2, "place")
    assert values(overall, "place", "turn") == [(1, 5), (2, 2)]
    per_key = keyed.top_n_by_key(df, ["key"], ["turn DESC"], 1, "place")
    assert values(per_key, "turn", "place") == [(0, 1), (2, 1), (5, 1)]


def test_upsert_updates_inserts_adds_columns_and_is_idempotent(spark):
    target = make_df(spark, "id INT, name STRING", [(1, "kept"), (2, "old")])
    updates = make_df(
        spark, "id INT, name STRING, tier STRING", [(2, None, "gold"), (3, "new", None)]
    )
    upserted = keyed.upsert(target, updates, ["id"])
    assert values(upserted) == [(1, "kept", None), (2, None, "gold"), (3, "new", None)]
    assert values(keyed.upsert(upserted, updates, ["id"])) == values(upserted)
