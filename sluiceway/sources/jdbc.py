"""Parallel reads, appends and upserts for relational database tables over JDBC."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """The database at the JDBC ``url``. ``options`` are Spark's JDBC options, such as the user."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, table: str, key: str, partitions: int
    ) -> DataFrame:
        """Read the whole table over ``partitions`` connections, range-partitioned by integer key.

        ``table`` and ``key`` must use the database's SQL syntax. Filters on the result, such as
        the cursor of an ``IncrementalCopy``, are pushed down to the database.
        """
        bounds_query = (
            f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) bounds"
        )
        min_key, max_key = spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.options)
        ).first()
        return spark.read.jdbc(
            self.url,
            table,
            column=key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=partitions,
            properties=dict(self.options),
        )

    def append(self, df: DataFrame, table: str, max_connections: int = 8) -> None:
        """Insert ``df`` with at-least-once semantics, creating the table if it is missing."""
        options = {"numPartitions": str(max_connections), **self.options}
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert ``df`` (one row per key), creating the table and adding columns as needed.

        The executors load a staging table, and the database applies it with one standard ``MERGE``,
        so the call is idempotent.
        """
        staging_table = f"staging_{uuid.uuid4().hex}"
        for name in (table, staging_table):
            df.limit(0).write.jdbc(
                self.url, name, mode="ignore", properties=dict(self.options)
            )
        with closing(self._connect(df.sparkSession)) as connection:
            statement = connection.createStatement()
            try:
                self.append(df, staging_table)
                target_types, staging_types = (
                    _get_column_types(statement, name)
                    for name in (table, staging_table)
                )
                for name, sql_type in staging_types.items():
                    if name not in target_types:
                        statement.execute(
                            f"ALTER TABLE {table} ADD {_quote_identifier(name)} {sql_type}"
                        )
                statement.execute(_merge(table, staging_table, df.columns, keys))
            finally:
                statement.execute(f"DROP TABLE {staging_table}")

    def _connect(self, spark: SparkSession) -> Any:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _get_column_types(statement: Any, table: str) -> dict[str, str]:
    """Return a mapping of the table's column names to their native SQL types."""
    with closing(
        statement.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
    ) as result_set:
        metadata = result_set.getMetaData()
        column_types = {}
        for index in range(1, metadata.getColumnCount() + 1):
            sql_type = metadata.getColumnTypeName(index)
            if sql_type.upper() in ("DECIMAL", "NUMERIC"):
                sql_type += (
                    f"({metadata.getPrecision(index)}, {metadata.getScale(index)})"
                )
            elif "VARCHAR" in sql_type.upper():
                sql_type += f"({metadata.getPrecision(index)})"
            column_types[metadata.getColumnName(index)] = sql_type
        return column_types


def _merge(
    table: str, staging_table: str, columns: Sequence[str], keys: Sequence[str]
) -> str:
    quoted_columns = [_quote_identifier(name) for name in columns]
    merge_condition = " AND ".join(
        f"t.{name} = s.{name}" for name in map(_quote_identifier, keys)
    )
    assignments = [
        f"{_quote_identifier(name)} = s.{_quote_identifier(name)}"
        for name in columns
        if name not in keys
    ]
    update_clause = (
        f"WHEN MATCHED THEN UPDATE SET {', '.join(assignments)}" if assignments else ""
    )
    return f"""MERGE INTO {table} t USING {staging_table} s ON ({merge_condition}) {update_clause}
        WHEN NOT MATCHED THEN INSERT ({", ".join(quoted_columns)})
        VALUES ({", ".join(f"s.{name}" for name in quoted_columns)})"""
