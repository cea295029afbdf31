"""Data quality checks to run on a CDC feed before relying on a replica built from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.sql import struct_of
from sluiceway.functions.times import utc_day
from sluiceway.operators.changes import (
    QUALIFIED_NAME_EXPR,
    SOURCE_TABLE_KEY,
    distinct_changes,
)
from sluiceway.operators.ordered import (
    build_balanced_ordering,
    previous_value,
    reverse_running_min,
    with_window_aggregates,
)
from sluiceway.schemas import LOG_ORDER

_ROW_KEY = (*SOURCE_TABLE_KEY, "row_id")


def find_sequence_anomalies(events: DataFrame, initial_keys: DataFrame) -> DataFrame:
    """Detect missing, duplicate or out-of-order records, returning one row per change and finding.

    ``initial_keys`` holds the (schema_name, table_name, row_id) keys that exist before any change.
    """
    changes = distinct_changes(
        events.selectExpr(*_ROW_KEY, "lsn", "op", *LOG_ORDER), _ROW_KEY
    ).selectExpr(*_ROW_KEY, "lsn", "op", "copies", f"{struct_of(LOG_ORDER)} AS arrival")
    history = materialize(changes, "distinct-changes").unionByName(
        initial_keys.selectExpr(*_ROW_KEY, "0L AS lsn", "'r' AS op"),
        allowMissingColumns=True,
    )
    windowed_history = with_window_aggregates(
        history,
        build_balanced_ordering(history, _ROW_KEY, ["lsn"]),
        existed=previous_value("op != 'd'"),
        first_arrival=reverse_running_min("arrival"),
    )
    findings_expr = """array_compact(array(
        if(op = 'c' AND existed, 'create_over_existing', NULL),
        if(op IN ('u', 'd') AND existed IS NOT TRUE, 'missing_row', NULL),
        if(copies > 1, 'repeated', NULL),
        if(first_arrival < arrival, 'overtaken', NULL)))"""
    return windowed_history.filter("lsn > 0").selectExpr(
        *_ROW_KEY, "lsn", f"explode({findings_expr}) AS finding", "op"
    )


def detect_schema_drift(events: DataFrame) -> DataFrame:
    """Return the ``lsn`` range of each declared column, and whether it was added or removed."""
    columns_expr = "array_distinct(transform(declared_columns, item -> struct(item.name, item.type)))"
    column_stats = (
        events.selectExpr(
            QUALIFIED_NAME_EXPR,
            "lsn",
            f"inline({columns_expr}) AS (column_name, column_type)",
        )
        .groupBy("source_table", "column_name", "column_type")
        .agg(
            expr("count(*) AS records"),
            expr("min(lsn) AS first_lsn"),
            expr("max(lsn) AS last_lsn"),
        )
    )
    return column_stats.selectExpr(
        "*",
        "first_lsn > min(first_lsn) OVER (PARTITION BY source_table) AS added",
        "last_lsn < max(last_lsn) OVER (PARTITION BY source_table) AS removed",
    )


def compute_daily_volume(events: DataFrame) -> DataFrame:
    """Compute change, row and transaction counts and capture latency per table and commit day."""
    projected_events = events.selectExpr(
        *_ROW_KEY, "lsn", "op", "transaction_id", "committed_at", *LOG_ORDER
    )
    changes = (
        distinct_changes(projected_events, _ROW_KEY)
        .filter("committed_at IS NOT NULL")
        .selectExpr(
            "*",
            QUALIFIED_NAME_EXPR,
            f"{utc_day('committed_at')} AS commit_day",
            "double(unix_micros(appended_at) * 1BD - unix_micros(committed_at)) / 1000 AS delay",
        )
    )
    return changes.groupBy("source_table", "commit_day").agg(
        expr("count_if(op = 'r') AS reads"),
        expr("count_if(op = 'c') AS creates"),
        expr("count_if(op = 'u') AS updates"),
        expr("count_if(op = 'd') AS deletes"),
        expr("count(DISTINCT row_id) AS rows_touched"),
        expr("count(DISTINCT transaction_id) AS transactions"),
        expr("avg(delay) AS mean_delay_ms"),
        expr("max(delay) AS max_delay_ms"),
    )
