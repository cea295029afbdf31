"""Tests for client-side reads of paginated lists. All users are synthetic."""

import hashlib
import json

import pytest

from sluiceway.operators.list_documents import BLOCK_LIST, decode_pages, encode_pages
from tests.rows import make_df, values

MEMBERS = "list_key STRING, member STRING, label STRING, sent_at BIGINT, active BOOLEAN"


def collect_pages(records) -> dict[tuple[str, int], dict]:
    return {
        tuple(json.loads(key).values()): json.loads(value)
        for key, value in records.collect()
    }


def holds(pages: dict, owner: str, member: str) -> bool:
    page = (
        int.from_bytes(hashlib.md5(member.encode()).digest()[:4])
        % pages[owner, 0]["pages"]
    )
    return member in pages[owner, page]["users"]


def test_membership_lookup_in_large_list_reads_two_small_pages(spark):
    names = ["", "é", '"\\', *(f"user-{i}" for i in range(30_000))]
    rows = [("busy", name, name, i, i % 3 > 0) for i, name in enumerate(names, 1)]
    pages = collect_pages(encode_pages(make_df(spark, MEMBERS, rows), BLOCK_LIST, 200))
    assert [holds(pages, "busy", name) for name in names] == [row[-1] for row in rows]
    sizes = [len(page["users"]) for page in pages.values()]
    assert (len(sizes), sum(sizes)) == (101, 20_002) and max(sizes) < 260


def test_empty_lists_and_empty_pages_are_stored(spark):
    rows = [
        ("", "gone", "gone", 1, False),
        *(("ann", name, name, 2, True) for name in "abcd"),
    ]
    records = encode_pages(make_df(spark, MEMBERS, rows), BLOCK_LIST, 1)
    # a, b, c and d hash to pages 1, 2, 0 and 1 (first four bytes of the MD5 digest, modulo 4).
    assert values(decode_pages(records, BLOCK_LIST)) == [
        ("", 0, 1, 0, ""),
        ("ann", 0, 4, 1, "c=2"),
        ("ann", 1, 4, 2, "a=2,d=2"),
        ("ann", 2, 4, 1, "b=2"),
        ("ann", 3, 4, 0, ""),
    ]
    with pytest.raises(ValueError, match="at least one member"):
        encode_pages(make_df(spark, MEMBERS, rows), BLOCK_LIST, 0)
