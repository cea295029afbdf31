"""Scatter matrices and projections of vectors stored as rows of tall MLlib ``BlockMatrix`` objects.

MLlib collects a matrix's block indices on the driver, and by default computes each output block of
a product in a single task. Rows are therefore split into groups (slabs) with a bounded number of
blocks, and every multiplication is split along its inner dimension.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from sluiceway.folders import new_shared_folder, write_table
from sluiceway.llm import words as W

BLOCK_VALUES = 2**17
BLOCKS_PER_TASK = 16
TASKS_PER_SLAB = 512

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class BlockGroup:
    """A group of ``count`` stored ``blocks`` (number, rows, matrix), each ``height`` by ``width``.

    ``rows`` identifies the rows of ``matrix``; any remaining rows are zero padding. Block numbers
    are less than ``numbers``, and unused numbers represent all-zero blocks.
    """

    blocks: DataFrame
    count: int
    numbers: int
    height: int
    width: int

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix, ``X.T @ X``."""
        matrix = self._in_lanes(1)
        return (
            _multiply(matrix.transpose(), matrix, self._tasks).toLocalMatrix().toArray()
        )

    def times(self, factor: np.ndarray) -> DataFrame:
        """Return each ``row`` with the ``product`` of its vector and ``factor``.

        Blocks are assigned round-robin to several block columns (lanes), and ``factor`` is
        replicated per lane. The product is unchanged, but its inner dimension can now be split.
        """
        n_lanes = math.isqrt(self._tasks) + 1
        n_columns = factor.shape[1]
        factor_block = DenseMatrix(self.width, n_columns, factor.ravel("F"))
        factor_df = self.blocks.sparkSession.createDataFrame(
            [(factor_block,)], ["matrix"]
        ).coalesce(1)
        factor_copies = factor_df.selectExpr(
            f"explode(sequence(0L, {n_lanes - 1}L)) AS lane", "matrix"
        )
        stacked_factor = _to_block_matrix(
            factor_copies, "lane", "0L", (self.width, n_columns), (n_lanes, 1)
        )
        products = _matrix_blocks_to_df(
            _multiply(self._in_lanes(n_lanes), stacked_factor, n_lanes)
        )
        element_lambda = f"column -> product[place + column * {self.height}]"
        vector_expr = f"transform(sequence(0, {n_columns - 1}), {element_lambda})"
        return (
            self.blocks.drop("matrix")
            .join(products.hint("merge"), "number")
            .selectExpr(
                f"inline(transform(rows, (row, place) -> struct(row, {vector_expr})))"
            )
            .toDF("row", "product")
        )

    @property
    def _tasks(self) -> int:
        return math.ceil(self.count / BLOCKS_PER_TASK)

    def _in_lanes(self, n_lanes: int) -> BlockMatrix:
        block_shape = (self.height, self.width)
        grid_shape = (self.numbers, n_lanes)
        return _to_block_matrix(
            self.blocks, "number", f"number % {n_lanes}", block_shape, grid_shape
        )


def build_centred_block_groups(
    vectors: DataFrame, mean: np.ndarray
) -> list[BlockGroup]:
    """Subtract ``mean`` from each ``vector`` and store it in a block with its ``row``, without a shuffle."""
    spark, width = vectors.sparkSession, len(mean)
    height = max(BLOCK_VALUES // width, width)
    schema = StructType().add("rows", ArrayType(vectors.schema["row"].dataType))
    schema = schema.add("matrix", MatrixUDT())
    blocks = vectors.mapInArrow(
        partial(_build_centred_blocks, mean, height), schema
    ).selectExpr(
        "*",
        f"spark_partition_id() % {TASKS_PER_SLAB} AS task",
        f"monotonically_increasing_id() % {2**_ROW_BITS} AS turn",
        f"spark_partition_id() div {TASKS_PER_SLAB} AS slab",
    )
    folder = new_shared_folder(spark, "row-blocks")
    write_table(blocks, folder, ["slab"])
    stored_blocks = spark.read.schema(blocks.schema).parquet(folder)
    group_stats = stored_blocks.groupBy("slab").agg(
        F.count("*"), F.max("task") + 1, F.max("turn") + 1
    )

    def build_group(
        group_id: int, n_blocks: int, n_tasks: int, max_blocks_per_task: int
    ) -> BlockGroup:
        group_blocks = stored_blocks.where(f"slab = {group_id}")
        numbered_blocks = group_blocks.selectExpr(
            f"turn * {n_tasks} + task AS number", "rows", "matrix"
        )
        return BlockGroup(
            numbered_blocks, n_blocks, n_tasks * max_blocks_per_task, height, width
        )

    return [build_group(*stats) for stats in sorted(group_stats.collect())]


def _build_centred_blocks(
    mean: np.ndarray, height: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrix_type = to_arrow_type(MatrixUDT.sqlType())
    for chunk in _rebatch(batches, height):
        vectors = (
            chunk["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(chunk), -1)
        )
        values = np.zeros((height, len(mean)))
        values[: len(chunk)] = vectors - mean
        matrix_fields = {
            "type": 1,
            "numRows": height,
            "numCols": len(mean),
            "isTransposed": True,
        }
        yield pa.record_batch(
            {
                "rows": W.to_list_array(
                    chunk["row"].combine_chunks(), np.array([0, len(chunk)])
                ),
                "matrix": pa.array(
                    [matrix_fields | {"values": values.ravel()}], matrix_type
                ),
            }
        )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables of ``size`` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        remainder_start = len(table) - len(table) % size
        yield from (
            table.slice(start, size) for start in range(0, remainder_start, size)
        )
        pending = (
            table.slice(remainder_start).to_batches()
            if remainder_start < len(table)
            else []
        )
    if pending:
        yield pa.Table.from_batches(pending)


# PySpark's ``BlockMatrix`` constructor and ``blocks`` pass every value through a Python list, and its
# ``multiply`` lacks ``numMidDimSplits``. These three helpers call the JVM directly to avoid both.


def _to_block_matrix(
    blocks: DataFrame,
    row: str,
    column: str,
    block_shape: tuple[int, int],
    grid_shape: tuple[int, int],
) -> BlockMatrix:
    indexed_blocks = blocks.selectExpr(f"struct({row}, {column})", "matrix")
    matrix_shape = (block_shape[0] * grid_shape[0], block_shape[1] * grid_shape[1])
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_blocks, *block_shape, *matrix_shape),
        *block_shape,
    )


def _multiply(left: BlockMatrix, right: BlockMatrix, inner_splits: int) -> BlockMatrix:
    java_right = right._java_matrix_wrapper._java_model
    product = left._java_matrix_wrapper._java_model.multiply(java_right, inner_splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _matrix_blocks_to_df(matrix: BlockMatrix) -> DataFrame:
    """Return each block's row index as ``number`` and its column-major values as ``product``."""
    blocks = callMLlibFunc("getMatrixBlocks", matrix._java_matrix_wrapper._java_model)
    return blocks.select("_1._1", unwrap_udt("_2")["values"]).toDF("number", "product")
