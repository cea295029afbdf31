"""Resolve a captured table's column types from its change events."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from sluiceway.functions import json_values as json
from sluiceway.functions.times import DAY, wall_time_from_millis
from sluiceway.operators.changes import SOURCE_TABLE_KEY

# Each type can be widened to any later type in its chain. Types from different chains widen to STRING.
_TYPE_WIDENING_CHAINS = (
    ("INT", "BIGINT", *(f"DECIMAL(38,{scale})" for scale in range(39))),
    ("DATE", "TIMESTAMP_NTZ"),
    ("DOUBLE",),
    ("BOOLEAN",),
)

_DECLARED_TYPE_EXPR = """CASE WHEN endswith(meaning, '.Date') THEN 'DATE'
    WHEN endswith(meaning, '.Timestamp') THEN 'TIMESTAMP_NTZ'
    WHEN endswith(meaning, '.Decimal')
        THEN if(scale BETWEEN 0 AND 38, concat('DECIMAL(38,', scale, ')'), 'STRING')
    WHEN type IN ('int8', 'int16', 'int32') THEN 'INT'
    WHEN type = 'int64' THEN 'BIGINT'
    WHEN type IN ('float', 'double') THEN 'DOUBLE'
    WHEN type = 'boolean' THEN 'BOOLEAN' ELSE 'STRING' END"""
_INFERRED_TYPE_EXPR = """CASE WHEN type IN ('BIGINT', 'BOOLEAN') THEN type
    WHEN type = 'DOUBLE' OR type LIKE 'DECIMAL%' THEN 'DOUBLE' ELSE 'STRING' END"""

# Columns that an event encodes as epoch days; needed to cast them once widened to timestamps.
DATE_COLUMNS_EXPR = (
    "filter(declared_columns, column -> endswith(column.meaning, '.Date')).name"
)


def declarations(events: DataFrame) -> DataFrame:
    """Return the table, name and sql_type of every column in an event's schema or ``after`` variant.

    For columns missing from the schema, the type is inferred from the value; nulls are skipped.
    """
    declared_types = events.selectExpr(
        *SOURCE_TABLE_KEY, "inline(declared_columns)"
    ).selectExpr(*SOURCE_TABLE_KEY, "name", f"{_DECLARED_TYPE_EXPR} AS sql_type")
    explode_expr = f"explode({json.members('after')}) AS (name, value)"
    inferred_types = (
        events.selectExpr(
            *SOURCE_TABLE_KEY, "declared_columns.name AS listed", explode_expr
        )
        .selectExpr("*", f"{json.type_of('value')} AS type")
        .filter(f"type != {json.NULL} AND array_contains(listed, name) IS NOT TRUE")
        .selectExpr(*SOURCE_TABLE_KEY, "name", f"{_INFERRED_TYPE_EXPR} AS sql_type")
    )
    return declared_types.union(inferred_types)


def find_common_type(sql_types: Collection[str]) -> str:
    """Return the narrowest type that can represent all of ``sql_types`` without loss."""
    for chain in _TYPE_WIDENING_CHAINS:
        if sql_types and set(sql_types) <= set(chain):
            return max(sql_types, key=chain.index)
    return "STRING"


def cast_variant(value: str, sql_type: str, is_epoch_days: str) -> str:
    """Return SQL that casts the variant ``value`` to ``sql_type``, yielding null on failure."""
    bigint_expr = f"try_cast({value} AS BIGINT)"
    if sql_type == "DATE":
        return f"date_from_unix_date(try_cast({value} AS INT))"
    if sql_type == "TIMESTAMP_NTZ":
        return wall_time_from_millis(
            f"try_multiply({bigint_expr}, if({is_epoch_days}, {DAY * 1000}, 1))"
        )
    return f"try_cast({value} AS {sql_type})"
