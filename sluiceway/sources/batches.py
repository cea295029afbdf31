"""Append-only output in numbered batches, each written exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.folders import FileSystem


class BatchTable:
    """A table with one ``batch_id=<n>`` partition folder per batch.

    Rewriting a completed batch is a no-op, and reads skip partially written batches. A job that
    retries after a failure therefore neither loses nor duplicates rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._partition_by = partition_by
        self._format = file_format
        self._files = FileSystem(spark, path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, creating the table if needed."""
        self._files.write_once(
            df, self._folder(batch_id), self._partition_by, self._format
        )

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch after the last completed one."""
        self.write(df, max(self.batch_ids(), default=-1) + 1)

    def batch_ids(self) -> list[int]:
        """Return the IDs of completed batches in ascending order."""
        folder_names = self._files.completed(f"{self.path}/batch_id=*")
        return sorted(int(name.removeprefix("batch_id=")) for name in folder_names)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed ones, with a ``batch_id`` column."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        folders = [self._folder(batch_id) for batch_id in selected_ids]
        options = {"basePath": self.path} if folders else {}
        df = self._spark.read.load(folders, self._format, self._schema, **options)
        if "batch_id" not in df.columns:
            return df.selectExpr("*", "bigint(NULL) AS batch_id")
        return df.selectExpr("* EXCEPT (batch_id)", "bigint(batch_id) AS batch_id")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
