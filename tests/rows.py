"""Helpers for building small test tables. All test users, texts and records are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.schemas import SCHEMAS

START = datetime(2025, 3, 9, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def seconds_since_start(column: str) -> str:
    """Return a SQL expression for the whole seconds from ``START`` to a timestamp column."""
    return f"unix_seconds({column}) - {int(START.timestamp())}"


def _to_arrow_table(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing values with null.

    ``schema`` is either a DDL string or the name of an archive table.
    """
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_archive(directory: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Write a Parquet archive to ``directory`` and return its path. Omitted tables are empty."""
    directory.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def with_log_metadata(rows: Sequence[Mapping]) -> list[dict]:
    """Add log metadata where missing: partition 0, sequential offsets, timestamps 1s apart."""
    return [
        {"partition_no": 0, "log_offset": offset, "appended_at": at(offset), **row}
        for offset, row in enumerate(rows)
    ]


def record(topic: str, key: str | None, value: object) -> dict:
    """Build a topic record, serializing ``value`` as JSON unless it is bytes or None."""
    value_bytes = (
        value
        if value is None or isinstance(value, bytes)
        else json.dumps(value).encode()
    )
    key_bytes = None if key is None else key.encode()
    return {"topic": topic, "record_key": key_bytes, "record_value": value_bytes}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = df.selectExpr(*(columns or ["*"])).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(item is not None, item) for item in row]
    )
