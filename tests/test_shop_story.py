"""Synthetic CDC events for a shop's tables, with hand-computed expected results for each job."""

import pytest

from sluiceway import cli
from sluiceway.operators.changes import ORDERS, USERS, CapturedTable
from sluiceway.streaming.job import Locations
from sluiceway.streaming.mirror import TableMirror
from tests.change_model import change
from tests.rows import START, with_log_metadata, values, write_archive

YEAR_10000_MS = 253_402_300_800_000
START_MS = int(START.timestamp()) * 1000
ID_NAME_FIELDS = {"id": {"type": "int64"}, "name": {"type": "string"}}

CHANGES = [
    change(USERS, "u", 1, 10, ID_NAME_FIELDS, START_MS - 500, name="Anne"),
    change(ORDERS, "c", 3, 9, committed_ms=YEAR_10000_MS, user_id=1, quantity=5),
    change(
        USERS,
        "c",
        3,
        20,
        ID_NAME_FIELDS | {"tier": {"type": "string"}},
        START_MS,
        name="Cy",
    ),
    change(ORDERS, "u", 1, 40, user_id=9, quantity=1),
    change(ORDERS, "u", 1, 30, user_id=3, quantity=7),
    change(USERS, "d", 2, 50),
    change(USERS, "d", 2, 50),
    change(ORDERS, "d", 8, 60),
    change(ORDERS, "u", 4, 1, user_id=1, quantity=6),
    change(CapturedTable("audit", "users", {}), "c", 1, 70, note="seen"),
]
EXPECTED_ORDERS = [(1, 9, 1), (2, 2, 3), (3, 1, 5), (4, 1, 6)]
EXPECTED_TOTALS = [(1, 2, 11), (2, 1, 3), (9, 1, 1)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("shop"),
        shop_users=[(1, "Ann"), (2, "Bo")],
        shop_orders=[(1, 1, "tea", 2), (2, 2, "jam", 3), (4, 2, "oil", 4)],
        change_records=with_log_metadata(CHANGES),
    )


@pytest.fixture
def live_topics(spark, archive, tmp_path) -> str:
    spark.read.parquet(f"{archive}/change_records.parquet").write.parquet(
        f"{tmp_path}/topics"
    )
    return f"{tmp_path}/topics"


def follow(service: str, root, topics: str, *options: str) -> Locations:
    cli.main(["follow", service, f"{root}/job", "--files", topics, "--once", *options])
    return Locations.under(f"{root}/job")


def test_streaming_mirror_consumes_all_cdc_topics(spark, tmp_path, live_topics):
    mirror = TableMirror(spark, follow("table-mirror", tmp_path, live_topics))
    assert values(mirror.tables()["audit", "users"]) == [(1, "seen")]
    stored = spark.read.parquet(f"{mirror.locations.output}/tables/audit.users/*")
    assert values(stored, "id", "note") == [(1, "seen")]
