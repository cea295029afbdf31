"""Fuzz the event and CDC decoders against Python's JSON parser with corrupted synthetic data."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

from sluiceway.operators import changes, codec
from sluiceway.payloads import EVENT
from tests.rows import make_df, with_log_metadata, record, values

CASES = 20_000
FUZZ_FRAGMENTS = [
    *(bytes([byte]) for byte in b"{}[],:\"\\ \n\t\x00\xff\xc3'-+.019eEnITZ/"),
    *(
        b"null",
        b"true",
        b'"x":1,',
        b"{}",
        b"[]",
        b"\\u0041",
        b"\\n",
        b"9" * 19,
        b'}],"items":[{',
    ),
]
NOT_JSON = object()
RFC_3339 = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"


def corrupt_documents(documents: list[dict], seed: int) -> list[bytes]:
    rng = random.Random(seed)
    results = set()
    while len(results) < CASES:
        document = rng.choice(documents)
        data = json.dumps(document, separators=(",", ":"), ensure_ascii=False).encode()
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randint(0, len(data))
            end = start + rng.choice([0, 0, 1, 1, rng.randrange(30)])
            data = (
                data[:start]
                + rng.choice([b"", rng.choice(FUZZ_FRAGMENTS)])
                + data[end:]
            )
        results.add(data)
    return sorted(results)


def refuse(_: object) -> None:
    raise ValueError


def without_repeats(pairs: list[tuple]) -> dict:
    return dict(pairs) if len(dict(pairs)) == len(pairs) else refuse(pairs)


def parse_strict_json(data: bytes, pairs_hook=dict) -> object:
    try:
        return json.loads(
            data.decode(), parse_constant=refuse, object_pairs_hook=pairs_hook
        )
    except ValueError:
        return NOT_JSON


def integer(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def micros(value: object) -> int | None:
    if not re.fullmatch(RFC_3339, text(value) or ""):
        return None
    try:
        since_epoch = datetime.fromisoformat(value) - datetime.fromtimestamp(0, UTC)
    except ValueError:
        return None
    return since_epoch // timedelta(microseconds=1)


def member(value: object, *path: str) -> object:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def event_by_hand(data: bytes) -> tuple | None:
    document = parse_strict_json(data, without_repeats)
    if document is not None and not isinstance(document, dict):
        return None
    payload = {
        name.lower(): value
        for name, value in (document or {}).items()
        if value is not None
    }
    fields = [("id", integer, 0), ("content", text, ""), ("timestamp", micros, None)]
    fields.append(("source", text, ""))
    if any(
        parse(payload[name]) is None for name, parse, _ in fields if name in payload
    ):
        return None
    return tuple(
        parse(payload[name]) if name in payload else default
        for name, parse, default in fields
    )


def change_by_hand(data: bytes) -> tuple | None:
    document = parse_strict_json(data)
    envelope = (
        document if member(document, "payload", "op") is None else document["payload"]
    )
    op = member(envelope, "op")
    event = (
        text(member(envelope, "source", "schema")),
        text(member(envelope, "source", "table")),
        op if op in ("r", "c", "u", "d") else None,
        integer(member(envelope, "before" if op == "d" else "after", "id")),
        integer(member(envelope, "source", "lsn")),
    )
    return event if None not in event and event[-1] > 0 else None


def assert_matches_reference(
    decoded, columns: list[str], cases: list[bytes], reference_fn
) -> None:
    actual = {
        row[0]: row[1:]
        for row in values(codec.filter_valid(decoded), "log_offset", *columns)
    }
    assert CASES / 20 < len(actual) < CASES / 2
    for offset, data in enumerate(cases):
        assert actual.get(offset) == reference_fn(data), data


def test_event_decoder_matches_reference(spark):
    canonical = {
        "id": 12,
        "content": 'é "a"',
        "timestamp": "2025-12-31T23:10:09.5Z",
        "source": "s",
    }
    noncanonical = {
        "more": [1.5, {}],
        "ID": -3,
        "timestamp": "2024-02-29T01:02:03+05:30",
        "source": None,
    }
    cases = corrupt_documents([canonical, noncanonical], seed=1)
    df = make_df(
        spark,
        "topic_records",
        with_log_metadata([record("t", None, data) for data in cases]),
    )
    columns = ["id", "content", "unix_micros(event_time)", "source"]
    assert_matches_reference(
        codec.decode_topic(df, "t", EVENT), columns, cases, event_by_hand
    )


def test_change_envelope_decoder_matches_reference(spark):
    source = {"schema": "s", "table": "t", "txId": 4, "lsn": 10}
    update = {
        "before": None,
        "after": {"id": 7, "name": "é", "x": "y"},
        "source": source,
        "op": "u",
    }
    delete = {"before": {"id": 7}, "after": None, "source": source, "op": "d"}
    cases = corrupt_documents(
        [update, {"schema": {"fields": [{"a": "b"}]}, "payload": delete}], seed=2
    )
    df = make_df(
        spark,
        "change_records",
        with_log_metadata([record("t", None, data) for data in cases]),
    )
    columns = ["schema_name", "table_name", "op", "row_id", "lsn"]
    decoded = changes.decode_envelopes(df, [changes.USERS])
    assert_matches_reference(decoded, columns, cases, change_by_hand)
