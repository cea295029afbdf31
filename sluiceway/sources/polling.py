"""Incremental loading of a growing table by polling for rows past a saved cursor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.functions.sql import identifier, identifiers, literal, struct_of
from sluiceway.sources.batches import BatchTable


class IncrementalCopy:
    """A table copy stored in ``<path>/rows``, with its high watermark in ``<path>/cursor``.

    ``cursor`` names columns whose combined value is unique and increases as rows are added, such as
    a serial id, or a modification time plus the id. Rows with a null in any of them are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, cursor: Sequence[str]
    ):
        self._cursor = {name: schema[name].dataType.simpleString() for name in cursor}
        self._rows = BatchTable(spark, f"{path}/rows", schema)
        self._marks = BatchTable(spark, f"{path}/cursor", "mark ARRAY<STRING>")

    def poll(self, source: DataFrame) -> int:
        """Append the ``source`` rows past the cursor, advance it, and return the poll number.

        If a poll fails after writing its rows, the next call completes it.
        """
        last_completed = self._marks.batch_ids()[-1:]
        poll_no = last_completed[0] + 1 if last_completed else 1
        watermark = (
            self._marks.read(last_completed).first().mark if last_completed else None
        )
        self._rows.write(source.filter(self._beyond(watermark)), poll_no)
        max_cursor_df = self._rows.read([poll_no]).selectExpr(
            f"max({struct_of(identifiers(self._cursor))}) AS greatest"
        )
        text_exprs = [
            _to_text(f"greatest.{identifier(name)}", sql_type)
            for name, sql_type in self._cursor.items()
        ]
        previous_expr = (
            f"array({', '.join(map(literal, watermark))})" if watermark else "NULL"
        )
        watermark_expr = f"if(greatest IS NULL, {previous_expr}, array({', '.join(text_exprs)})) AS mark"
        self._marks.write(max_cursor_df.selectExpr(watermark_expr), poll_no)
        return poll_no

    def rows(self) -> DataFrame:
        """Return the rows of all completed polls, each with its ``poll_no``."""
        loaded_df = self._rows.read(self._marks.batch_ids())
        return loaded_df.selectExpr("* EXCEPT (batch_id)", "int(batch_id) AS poll_no")

    def _beyond(self, watermark: Sequence[str] | None) -> str:
        """Build a predicate for rows past ``watermark``.

        It uses plain comparisons with literals so it can be pushed down to Parquet and JDBC.
        """
        conditions = [f"{identifier(name)} IS NOT NULL" for name in self._cursor]
        if watermark:
            predicate = "false"
            for (name, sql_type), text in reversed(
                list(zip(self._cursor.items(), watermark))
            ):
                column = identifier(name)
                value = _from_text(text, sql_type)
                predicate = (
                    f"({column} > {value} OR {column} = {value} AND {predicate})"
                )
            conditions.append(predicate)
        return " AND ".join(conditions)


def _to_text(value: str, sql_type: str) -> str:
    """Return SQL that serializes ``value`` to a string independent of the session time zone."""
    return (
        f"string(unix_micros({value}))"
        if sql_type == "timestamp"
        else f"string({value})"
    )


def _from_text(text: str, sql_type: str) -> str:
    if sql_type == "timestamp":
        return f"timestamp_micros({int(text)})"
    return f"CAST({literal(text)} AS {sql_type})"
