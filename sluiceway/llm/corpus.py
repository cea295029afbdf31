"""Corpus tables, and helpers for processing their text with Arrow kernels and joins by ID."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from sluiceway.folders import materialize
from sluiceway.functions.sql import identifiers
from sluiceway.session import SHUFFLE_PARTITIONS
from sluiceway.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_HASHED_BYTES = 32 * 2**20
SLICE_BYTES = 2**20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 * 2**20

Kernel = Callable[..., pa.Array]


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    An executor holds several off-heap copies of each batch and does not release that memory.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read corpus table ``name`` from ``data_dir`` and set the session to small Arrow batches."""
    use_small_arrow_batches(spark)
    partition_key = {"documents": "doc_id", "pages": "page_id"}.get(name)
    return read_table(spark, data_dir, name, partition_key, SCHEMAS)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 in ``column`` and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``size`` bytes each, to bound a kernel's memory use."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + size, side="right"))
        yield slice(start, stop)
        start = stop


def apply_text_kernel(
    kernel: Kernel, return_type: str, text: Column | str, *extra_cols: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of sanitized ``text`` and ``extra_cols``."""

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunks = list(slice_by_bytes(texts)) or [slice(0)]
        return pa.concat_arrays(
            [
                kernel(texts[chunk], *(column[chunk] for column in extra_arrays))
                for chunk in chunks
            ]
        )

    return arrow_udf(apply, return_type)(sanitize_text(text), *extra_cols)


def join_by_id(
    docs_df: DataFrame,
    metadata_df: DataFrame,
    how: str,
    row_bytes: str = "32",
    on: str = "doc_id",
) -> DataFrame:
    """Join ``docs_df`` by ``on`` to ``metadata_df``, which has at most one row per document.

    The metadata is far smaller than the text. It is materialized, and its size, estimated with the
    SQL expression ``row_bytes``, determines the join strategy. Up to ``MAX_BROADCAST_BYTES``, a
    broadcast join avoids shuffling the text. Up to ``MAX_HASHED_BYTES`` per shuffle partition, a
    shuffle hash join avoids sorting or spilling it. Anything larger uses a sort-merge join.
    """
    materialized_df = materialize(metadata_df, "facts")
    size = materialized_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    num_partitions = int(docs_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    shuffle_strategy = (
        "shuffle_hash" if size <= num_partitions * MAX_HASHED_BYTES else "merge"
    )
    strategy = "broadcast" if size <= MAX_BROADCAST_BYTES else shuffle_strategy
    return docs_df.join(materialized_df.hint(strategy), on, how)


def with_unique_ids(docs_df: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct, its ``text`` and a ``doc_id`` unique to that text.

    New IDs follow the order of the original IDs, with ties broken by text hash. Duplicate rows
    share an ID, and null IDs stay null. If there are no duplicate IDs, which is checked without
    reading the text column, the original IDs are kept.
    """
    df = docs_df.select(
        "doc_id", "text", struct(*identifiers(docs_df.columns)).alias("document")
    )
    if (
        df.groupBy("doc_id")
        .count()
        .filter("doc_id IS NOT NULL AND count > 1")
        .isEmpty()
    ):
        return df
    keyed_df = df.selectExpr(
        "struct(doc_id AS given, xxhash64(text) AS digest) AS name", "document"
    )
    keys_df = (
        keyed_df.select("name")
        .filter("name.given IS NOT NULL")
        .distinct()
        .orderBy("name")
    )
    ids_df = keys_df.withColumn("doc_id", monotonically_increasing_id())
    materialized_df = materialize(
        join_by_id(keyed_df, ids_df, "left", "64", on="name"), "own-ids"
    )
    return materialized_df.select("doc_id", "document.text", "document")
