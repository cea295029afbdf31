"""Helpers for quoting and composing Spark SQL expressions."""

import json
from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote ``text`` as a string literal, preventing escape processing or variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals, as used in an ``IN`` list."""
    return ", ".join(map(literal, values))


def constant(value: object, sql_type: str) -> str:
    """Encode a nested list or mapping as a single JSON literal that Spark parses once."""
    return f"from_json({literal(json.dumps(value))}, {literal(sql_type)})"


def identifier(name: str) -> str:
    """Quote ``name`` as a column identifier."""
    if "${" in name:
        raise ValueError(
            f"Spark would substitute a variable in the column name {name!r}"
        )
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a column identifier."""
    return [identifier(name) for name in names]


def struct_of(expressions: Iterable[str]) -> str:
    """Build a struct from the expressions. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(expressions)})"


def once(expression: str) -> str:
    """Build a select expression that evaluates an expensive ``expression`` once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It
    never pushes a filter below a generator it depends on, so a single-element generator prevents
    repeated evaluation, while filters on other columns are still pushed down to the scan.
    """
    return f"explode(array({expression}))"


def evaluate_all_once(expressions: Iterable[str]) -> str:
    """Evaluate aliased expressions once per row, as in ``once``, producing a column for each."""
    return f"inline(array({struct_of(expressions)}))"
