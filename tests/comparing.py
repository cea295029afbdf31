"""Helpers for comparing a job's output with a reference result from DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sluiceway.schemas import SCHEMAS


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the archive in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _normalize_rows(table: pa.Table) -> list[tuple]:
    """Return rows as tuples with timestamps in microseconds, sorted by the non-float64 columns."""
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    sort_indices = [
        i for i, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    return sorted(zip(*columns), key=lambda row: repr([row[i] for i in sort_indices]))


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(arrow_type: pa.DataType) -> str:
        return "instant" if getattr(arrow_type, "tz", None) else str(arrow_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _layout(found) == _layout(
        expected
    ), f"{_layout(found)} != {_layout(expected)}"
    found_rows = _normalize_rows(found)
    expected_rows = _normalize_rows(expected)
    for left, right in zip(found_rows, expected_rows):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(found_rows) == len(
        expected_rows
    ), f"{len(found_rows)} != {len(expected_rows)} rows"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the output of ``sql`` on the archive in ``data_dir``."""
    assert_tables_equal(result.toArrow(), run_duckdb_query(data_dir, sql))
