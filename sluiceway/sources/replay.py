"""Replay stored rows to a streaming job in chunks.

This backfills a job's state and output from an archive in bounded steps, using the same code that
later consumes the live topic.
"""

import math
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluiceway.folders import FileSystem
from sluiceway.functions.arrays import count_at_most
from sluiceway.functions.sql import constant
from sluiceway.session import SHUFFLE_PARTITIONS

MIN_CHUNKS = 3
ROWS_PER_SHUFFLE_PARTITION = 500_000
_ROWS_PER_BOUNDARY = 1_000


def rows_per_chunk(spark: SparkSession, num_partitions: int | None = None) -> int:
    """Return the target chunk size for ``num_partitions`` (default: session shuffle partitions)."""
    return (
        num_partitions or int(spark.conf.get(SHUFFLE_PARTITIONS))
    ) * ROWS_PER_SHUFFLE_PARTITION


def compute_chunk_boundaries(
    rows: DataFrame, position: str, instalment_rows: int | None = None
) -> list[int]:
    """Return values of the integer ``position`` that split ``rows`` into chunks of similar size.

    No chunk should exceed ``instalment_rows`` by much. Its default is derived from the session's
    shuffle partition count, which bounds the state that one batch adds to each partition.
    """
    if instalment_rows is None:
        instalment_rows = rows_per_chunk(rows.sparkSession)

    def compute_count_and_boundaries(
        df: DataFrame, num_chunks: int
    ) -> tuple[int, list[int] | None]:
        quantiles = ", ".join(f"{i / num_chunks}D" for i in range(1, num_chunks))
        boundaries_expr = (
            f"approx_percentile({position}, array({quantiles}), {20 * num_chunks})"
        )
        return df.selectExpr("count(*)", boundaries_expr).first()

    count, boundaries = compute_count_and_boundaries(rows, MIN_CHUNKS)
    if count > MIN_CHUNKS * instalment_rows:
        # A single task merges the percentiles, so use a small sample when there are many chunks.
        sample_df = rows.sample(min(_ROWS_PER_BOUNDARY / instalment_rows, 1.0), seed=0)
        _, boundaries = compute_count_and_boundaries(
            sample_df, math.ceil(count / instalment_rows)
        )
    return boundaries or []


def chunk_index_expr(position: str, boundaries: Sequence[int]) -> str:
    """Return SQL for the chunk index: the number of ascending ``boundaries`` below ``position``."""
    starts = [boundary + 1 for boundary in boundaries if boundary < 2**63 - 1]
    return count_at_most(constant(starts, "ARRAY<BIGINT>"), position, len(starts))


class Replay:
    """A stream of ``rows`` in which each chunk becomes visible only once released.

    ``chunk_expr`` is an integer SQL expression for the chunk index. Reopening a replay on the same
    ``folder`` resumes it, and any previously unseen rows are appended as new chunks.
    """

    def __init__(self, rows: DataFrame, folder: str, chunk_expr: str):
        spark = rows.sparkSession
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._load = partial(spark.read.load, format="parquet", schema=rows.schema)
        if self._files.completed(folder):
            existing_df = self._load(
                self._files.glob(f"{folder}/{{instalment=,released-}}*")
            )
            self._add(
                rows.exceptAll(existing_df).selectExpr(
                    "*", f"{chunk_expr} AS instalment"
                )
            )
        else:
            chunked_df = rows.selectExpr("*", f"{chunk_expr} AS instalment")
            self._files.write_once(chunked_df, folder, ["instalment"])
        self.stream = spark.readStream.schema(rows.schema).parquet(
            f"{folder}/released-*"
        )

    def held(self) -> list[int]:
        """Return the indexes of non-empty, unreleased chunks in ascending order."""
        return self._numbers(self._folder, "instalment=")

    def rows(self, chunk_index: int) -> DataFrame:
        """Return the rows of an unreleased chunk."""
        return self._load(f"{self._folder}/instalment={chunk_index}")

    def release(self, chunk_index: int) -> None:
        """Make an entire chunk visible to the stream at once."""
        pending_path = f"{self._folder}/instalment={chunk_index}"
        if self._files.exists(pending_path):
            self._files.rename(pending_path, f"{self._folder}/released-{chunk_index}")

    def _add(self, chunked_df: DataFrame) -> None:
        staging_dir = f"{self._folder}/_added-{uuid.uuid4().hex}"
        self._files.write_once(chunked_df, staging_dir, ["instalment"])
        last_index = max([-1, *self.held(), *self._numbers(self._folder, "released-")])
        for new, old in enumerate(
            self._numbers(staging_dir, "instalment="), last_index + 1
        ):
            self._files.rename(
                f"{staging_dir}/instalment={old}", f"{self._folder}/instalment={new}"
            )

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        paths = self._files.glob(f"{folder}/{prefix}*")
        return sorted(int(path.rpartition(prefix)[2]) for path in paths)
