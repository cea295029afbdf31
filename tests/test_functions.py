from datetime import date

import pytest

from sluiceway.functions import json_values, text, times
from sluiceway.functions.arrays import first_per_key, sorted_difference
from sluiceway.functions.sql import identifier, literal
from tests.rows import make_df


def evaluate(spark, expression: str, inputs: list, sql_type: str = "STRING") -> list:
    df = make_df(spark, f"x {sql_type}", [(item,) for item in inputs])
    return [row[0] for row in df.selectExpr(expression).collect()]


EDGE_CASE_STRINGS = [
    "it's",
    "back\\slash",
    "\\n",
    "50\\%",
    "`tick`",
    "line\nbreak",
    "😀",
]


def test_literals_round_trip_special_characters(spark):
    texts = [*EDGE_CASE_STRINGS, "${env:HOME}"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_identifiers_are_preserved_or_rejected(spark):
    aliased_df = spark.range(1).selectExpr(
        *(f"id AS {identifier(name)}" for name in EDGE_CASE_STRINGS)
    )
    assert aliased_df.columns == EDGE_CASE_STRINGS
    with pytest.raises(ValueError):
        identifier("${env:HOME}")


def test_token_delimiters_are_exactly_unicode_whitespace(spark):
    whitespace = {*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)}
    whitespace |= {0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
    texts = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    for expression in (text.tokens("x"), text.normalized_tokens("x")):
        counts = evaluate(spark, f"size({expression})", texts)
        assert {
            code_point for code_point, count in enumerate(counts) if count == 2
        } == whitespace


def test_normalized_tokens_are_trimmed_and_lowercased_per_code_point(spark):
    normalized = evaluate(
        spark, text.normalized_tokens("x"), ['"It\'s," ?! (A) a.b. İ ΟΔΟΣ', " ", None]
    )
    assert normalized == [["it's", "", "(a)", "a.b", "i", "οδοσ"], [], None]


def test_rfc3339_timestamps_are_parsed_strictly(spark):
    cases = {
        "1970-01-01T00:00:01Z": 1_000_000,
        "1970-01-01T00:00:00.1234569999Z": 123_456,
        "1969-12-31T23:59:59.9999999Z": -1,
        "1970-01-01T23:59:00+23:59": 0,
        "1969-12-31T20:30:00-03:30": 0,
        "1970-01-01": None,
        "1970-01-01T00:00:00": None,
        "1970-01-01t00:00:00z": None,
        "1970-01-01T00:00:60Z": None,
        "1970-02-29T00:00:00Z": None,
        "1970-01-01T00:00:00+24:00": None,
        "1970-01-01T00:00:00Z\n": None,
        "": None,
    }
    parsed = evaluate(spark, f"unix_micros({times.parse_rfc3339('x')})", list(cases))
    assert parsed == list(cases.values())


def test_timestamps_use_utc_during_local_dst_gap(spark):
    timestamp = times.utc_time("2025-03-09 02:30:45.000001")
    df = spark.range(1).selectExpr(
        times.format_rfc3339(timestamp),
        times.format_rfc3339(times.floor_time(timestamp, times.HOUR)),
        times.utc_day(timestamp),
        times.utc_day("timestamp_micros(-1)"),
    )
    assert tuple(df.first()) == (
        "2025-03-09T02:30:45.000001Z",
        "2025-03-09T02:00:00Z",
        date(2025, 3, 9),
        date(1969, 12, 31),
    )


@pytest.mark.parametrize(
    "convert", [times.time_from_millis, times.wall_time_from_millis]
)
def test_out_of_range_epoch_milliseconds_are_null(spark, convert):
    actual = evaluate(
        spark, f"{convert('x')} IS NULL", [2**63 - 1, -(2**63), 0], "BIGINT"
    )
    assert actual == [True, True, False]


def test_strict_json_parsers_reject_trailing_content(spark):
    valid = ['{"a":1}', ' {"a":1}\r\n', '{"a":"mistyped"}']
    suffixes = [" x", "]", "}", ",1]", ',"seal":1}', ',"value":{}', ',"other":2', " {}"]
    malformed = ['{"a":1}' + suffix for suffix in suffixes] + [
        "{'a':1}",
        '{"b":NaN}',
        '{"a":1',
        "",
    ]
    for expression in (
        json_values.parse_json_strict("x"),
        json_values.from_json_strict("x", "a BIGINT"),
    ):
        accepted = evaluate(
            spark, f"if({expression} IS NULL, NULL, x)", valid + malformed
        )
        assert [item for item in accepted if item] == valid


def test_integers_have_no_fraction_or_exponent_and_fit_64_bits(spark):
    texts = [
        "-7",
        "9223372036854775807",
        "9223372036854775808",
        "1.0",
        "1e2",
        '"1"',
        "null",
    ]
    actual = evaluate(spark, json_values.integer_at("parse_json(x)"), texts)
    assert actual == [-7, 2**63 - 1, None, None, None, None, None]


def test_array_helpers(spark):
    indexed_expr = "transform(x, (key, place) -> struct(key, place))"
    deduplicated = evaluate(
        spark, first_per_key(indexed_expr, ["key"]), [[2, 1, 2, 1], []], "ARRAY<INT>"
    )
    assert deduplicated == [[(1, 1), (2, 0)], []]
    differences = evaluate(
        spark, sorted_difference("x", "array(3)"), [[10, 3, 2, 10], [3]], "ARRAY<INT>"
    )
    assert differences == ["2,10", ""]
