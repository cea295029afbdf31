"""Reader for the archive, a set of Parquet tables stored in one folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sluiceway.folders import FileSystem
from sluiceway.schemas import SCHEMAS

_INPUT_SPLIT_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 64 * 2**10


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread_by: str | None = None,
    schemas: Mapping[str, str] = SCHEMAS,
) -> DataFrame:
    """Read the table ``name`` from ``<data_dir>/<name>.parquet``, which is a file or a folder.

    Jobs with expensive per-row work can pass a ``spread_by`` column. A table that has few files and
    fits in one input split, and so might be read by a single task, is then repartitioned by that
    column across the cores. Larger tables are never repartitioned.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(schemas[name]).parquet(path)
    if spread_by is None:
        return df
    size_bytes = FileSystem(spark, path).size(path)
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if size_bytes > _INPUT_SPLIT_BYTES or num_partitions <= max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions, spread_by)
