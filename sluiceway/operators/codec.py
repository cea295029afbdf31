"""Convert between keyed JSON records and typed rows.

A value is valid if it is exactly one UTF-8 JSON object, or ``null``, and every known field is
missing, null or of the expected type. Field names are ASCII case-insensitive and unknown fields are
ignored. A value with exact duplicate field names is rejected as ambiguous.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sluiceway.functions import json_values as json
from sluiceway.functions.arrays import let
from sluiceway.functions.sql import (
    evaluate_all_once,
    identifier,
    identifiers,
    literal,
    literals,
)
from sluiceway.functions.text import ascii_lower_case
from sluiceway.functions.times import format_rfc3339, parse_rfc3339
from sluiceway.payloads import Field, Kind, Payload
from sluiceway.schemas import RECORD_COLUMNS

_DEFAULTS_BY_KIND = {Kind.TEXT: "''", Kind.INTEGER: "0L"}


def decode(records: DataFrame, payloads: Mapping[str, Payload]) -> DataFrame:
    """Add ``problem`` (see ``validate_records``) and the decoded payload columns to every record.

    Columns belonging to other topics are null. Payload values are undefined when ``problem`` is set.
    Timestamp fields also keep their original string in ``<column>_text``.
    """
    kinds_by_column: dict[str, Kind] = {}
    branches_by_column: dict[str, list[str]] = {}
    for reader in _build_field_readers(payloads):
        field = reader.field
        if kinds_by_column.setdefault(field.column, field.kind) is not field.kind:
            raise ValueError(
                f"the topics disagree on the type of column {field.column}"
            )
        for column, value_expr in reader.columns().items():
            branches_by_column.setdefault(column, []).append(
                f"WHEN {literal(reader.topic)} THEN {value_expr}"
            )
    column_exprs = [
        f"CASE topic {' '.join(branches)} END AS {identifier(column)}"
        for column, branches in branches_by_column.items()
    ]
    return _parse_and_validate(records, payloads, column_exprs)


def validate_records(records: DataFrame, payloads: Mapping[str, Payload]) -> DataFrame:
    """Add a ``problem`` column that is null if ``record_value`` is valid for its ``topic``.

    Otherwise it names the first failed check: unknown_topic, empty, not_json, not_object or bad_field.
    """
    return _parse_and_validate(records, payloads, [])


def decode_topic(records: DataFrame, topic: str, payload: Payload) -> DataFrame:
    """Filter the records to one topic and ``decode`` them."""
    return decode(records.filter(f"topic = {literal(topic)}"), {topic: payload})


def filter_valid(decoded: DataFrame, topic: str | None = None) -> DataFrame:
    """Return the valid records, optionally restricted to one topic."""
    valid_records = decoded.filter("problem IS NULL")
    return (
        valid_records
        if topic is None
        else valid_records.filter(f"topic = {literal(topic)}")
    )


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid records with their original bytes and a ``reason``, ready to quarantine."""
    return decoded.filter("problem IS NOT NULL").selectExpr(
        *RECORD_COLUMNS, "problem AS reason"
    )


def encode(
    df: DataFrame,
    topic: str,
    key_expr: str,
    payload: Payload,
    passthrough_exprs: Sequence[str] = (),
) -> DataFrame:
    """Encode ``df`` as JSON records for ``topic``, keyed by ``key_expr``.

    Null strings are written as empty strings and null integers as 0. ``passthrough_exprs`` lists
    extra select expressions to output alongside each record, similar to headers.
    """
    struct_args = ", ".join(
        f"{literal(field.name)}, {_written(field)}" for field in payload
    )
    value_expr = (
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
    )
    return df.selectExpr(
        f"{literal(topic)} AS topic",
        f"CAST(coalesce({key_expr}, '') AS BINARY) AS record_key",
        f"CAST({value_expr} AS BINARY) AS record_value",
        *passthrough_exprs,
    )


def _parse_and_validate(
    records: DataFrame, payloads: Mapping[str, Payload], column_exprs: Sequence[str]
) -> DataFrame:
    """Parse each value, then compute ``problem`` and the given payload columns.

    Most values are in canonical form and take a fast path that parses with ``from_json`` alone.
    Only the rest are parsed as variants and validated field by field.
    """
    readers = _build_field_readers(payloads)
    is_fast_path = " OR ".join(
        f"{_fast_path_column(topic)} IS NOT NULL" for topic in payloads
    )
    parsed = records.selectExpr(
        "*",
        *(
            f"{_fast_path_expr(topic, fields)} AS {_fast_path_column(topic)}"
            for topic, fields in payloads.items()
        ),
        f"if({is_fast_path}, parse_json('null'), {json.parse_json_strict('record_value')}) AS _json",
        f"{json.members('_json')} AS _object",
        f"transform(map_keys(_object), name -> {ascii_lower_case('name')}) AS _names",
        *(step for reader in readers for step in reader.steps()),
    )
    problem_expr = f"""CASE
        WHEN topic NOT IN ({literals(payloads)}) THEN 'unknown_topic'
        WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
        WHEN _json IS NULL THEN 'not_json'
        WHEN _object IS NULL AND NOT is_variant_null(_json) THEN 'not_object'
        WHEN {" OR ".join(reader.is_bad() for reader in readers)} THEN 'bad_field'
    END AS problem"""
    return parsed.selectExpr(
        *identifiers(records.columns), evaluate_all_once([problem_expr, *column_exprs])
    )


def _fast_path_column(topic: str) -> str:
    """Return the name of the intermediate column holding the fast-path result for ``topic``."""
    return f"_plain_{topic.encode().hex()}"


def _fast_path_expr(topic: str, payload: Payload) -> str:
    """Return SQL for the parsed value if it round-trips byte for byte (so is valid), else null."""
    schema = ", ".join(
        f"{identifier(field.name)} {field.wire_type}" for field in payload
    )
    parsed_expr = f"from_json(string(record_value), {literal(schema)})"
    verified_expr = let(
        parsed_expr,
        "fields",
        "if(to_json(fields) = string(record_value), fields, NULL)",
    )
    return f"if(topic = {literal(topic)}, {verified_expr}, NULL)"


class _FieldReader:
    """Builds the SQL to decode one field of a topic; ``number`` suffixes its intermediate columns."""

    def __init__(self, number: int, topic: str, field: Field):
        self.topic = topic
        self.field = field
        self._member = f"_member_{number}"
        self._value = f"_value_{number}"
        self._time = f"_time_{number}"

    def steps(self) -> list[str]:
        """Return SQL for the intermediate columns: variant, typed value and any parsed timestamp."""
        name = self.field.name
        wire_type = self.field.wire_type
        index_expr = f"int(array_position(_names, {literal(name.lower())})) - 1"
        cast_expr = f"try_variant_get({self._member}, '$', '{wire_type}')"
        exprs = [
            f"get(map_values(_object), {index_expr}) AS {self._member}",
            f"coalesce({_fast_path_column(self.topic)}.{identifier(name)}, {cast_expr}) AS {self._value}",
        ]
        if self.field.kind is Kind.TIME:
            exprs.append(f"{parse_rfc3339(self._value)} AS {self._time}")
        return exprs

    def is_bad(self) -> str:
        """Return a SQL predicate that is true when this field fails validation."""
        is_invalid = f"{json.type_of(self._member)} NOT IN ({json.NULL}, '{self.field.wire_type}')"
        if self.field.kind is Kind.TIME:
            is_invalid += f" OR {self._value} IS NOT NULL AND {self._time} IS NULL"
        return f"topic = {literal(self.topic)} AND ({is_invalid})"

    def columns(self) -> dict[str, str]:
        """Return the output expressions by column name."""
        column = self.field.column
        if self.field.kind is Kind.TIME:
            return {column: self._time, f"{column}_text": self._value}
        return {
            column: f"coalesce({self._value}, {_DEFAULTS_BY_KIND[self.field.kind]})"
        }


def _build_field_readers(payloads: Mapping[str, Payload]) -> list[_FieldReader]:
    topic_fields = [
        (topic, field) for topic, payload in payloads.items() for field in payload
    ]
    return [
        _FieldReader(index, topic, field)
        for index, (topic, field) in enumerate(topic_fields)
    ]


def _written(field: Field) -> str:
    column = identifier(field.column)
    if field.kind is Kind.TIME:
        return format_rfc3339(column)
    return f"coalesce({column}, {_DEFAULTS_BY_KIND[field.kind]})"
