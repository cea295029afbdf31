"""Strict JSON parsing.

Spark's parsers ignore trailing content after the first value, and ``from_json`` also accepts any
value for a string field. These expressions detect malformed records instead of partially parsing
them.
"""

from sluiceway.functions.arrays import let
from sluiceway.functions.sql import literal

TEXT = "'STRING'"
INTEGER = "'BIGINT'"
NULL = "'VOID'"


def parse_json_strict(data: str) -> str:
    """Parse a string or bytes as a variant; null unless the input is exactly one UTF-8 JSON value.

    The input is wrapped in an array with its own hash as a trailing sentinel. Finding the sentinel
    in the second position confirms that the parser consumed the entire input. Variants do not
    support duplicate keys, so an object that has them also yields null.
    """
    text = f"CAST({data} AS STRING)"
    sentinel = f"xxhash64({text})"
    parsed = (
        f"try_parse_json(concat('[', try_validate_utf8({text}), ',', {sentinel}, ']'))"
    )
    is_valid = f"pair -> try_variant_get(pair, '$[1]', 'bigint') = {sentinel}"
    return member(f"get(filter(array({parsed}), {is_valid}), 0)", "$[0]")


def from_json_strict(data: str, schema: str) -> str:
    """Parse a string or bytes with ``schema``; null unless it is exactly one UTF-8 JSON object.

    Fields are converted by ``from_json``, which is several times faster than extracting them from
    a variant. It reports type mismatches and syntax errors the same way, so only the records it
    flags as corrupt are reparsed to tell the two apart. The input is wrapped with hash sentinels as
    in ``parse_json_strict``. For duplicate keys, the last value is used.
    """
    text = f"CAST({data} AS STRING)"
    sentinel = f"xxhash64({text})"
    parsed = f"""from_json(
        concat('{{"items":[{{"_seal":', {sentinel}, '}},', try_validate_utf8({text}),
               ',{{"_seal":', {sentinel}, '}}]}}'),
        {literal(f"items ARRAY<STRUCT<{schema}, _seal BIGINT>>, flaw STRING")},
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
            'columnNameOfCorruptRecord', 'flaw'))"""
    is_valid = f"""read.flaw IS NULL AND get(read.items, 0)._seal = {sentinel}
        AND get(read.items, 2)._seal = {sentinel} OR {parse_json_strict(data)} IS NOT NULL"""
    return let(parsed, "read", f"if({is_valid}, get(read.items, 1), NULL)")


def member(value: str, path: str) -> str:
    """Extract the variant at ``path``, or null if the path is missing."""
    return f"try_variant_get({value}, {literal(path)})"


def members(value: str) -> str:
    """Extract a JSON object's fields as a map of variants, or null for any other type."""
    return f"try_variant_get({value}, '$', 'map<string, variant>')"


def elements(value: str, path: str = "$") -> str:
    """Extract the JSON array at ``path`` as an array of variants, or null for any other type."""
    return f"try_variant_get({value}, {literal(path)}, 'array<variant>')"


def type_of(value: str) -> str:
    """Return the variant's type, for comparison with ``TEXT``, ``INTEGER`` and ``NULL``."""
    return f"coalesce(schema_of_variant({value}), {NULL})"


def text_at(value: str, path: str = "$") -> str:
    """Extract the JSON string at ``path``, or null for any other type."""
    return _typed_value_at(value, path, TEXT)


def integer_at(value: str, path: str = "$") -> str:
    """Extract the 64-bit integer (no fraction or exponent) at ``path``, or null otherwise."""
    return _typed_value_at(value, path, INTEGER)


def _typed_value_at(value: str, path: str, expected_type: str) -> str:
    variant = value if path == "$" else member(value, path)
    typed_value = f"try_variant_get({value}, {literal(path)}, {expected_type})"
    return f"CASE WHEN schema_of_variant({variant}) = {expected_type} THEN {typed_value} END"


def to_lossless_json(value: str) -> str:
    """Serialize a struct to JSON with microsecond precision, regardless of session time zone."""
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return f"""to_json({value}, map('timeZone', 'UTC',
        'timestampFormat', {literal(f"{ts_format}XXX")}, 'timestampNTZFormat', {literal(ts_format)}))"""
