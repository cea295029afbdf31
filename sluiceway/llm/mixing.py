"""Weighted interleaving of data sources.

Each source is shuffled and split into blocks, which are ordered by proportionate-fair scheduling.
In any prefix of the schedule, each source is less than one block from its exact share. No global
sort is needed.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from sluiceway.folders import materialize
from sluiceway.functions.sql import constant, identifiers
from sluiceway.llm.pfair import deadline, fair_turns, whole_quotas
from sluiceway.operators.ordered import (
    Ordering,
    build_balanced_ordering,
    running_sum,
    with_window_aggregates,
)

MAX_SOURCES = 100_000
# Schedules with more slots than this use a sort-merge join instead of a broadcast join.
MAX_BROADCAST_SLOTS = 1_000_000

_DOCS_PER_SPAN = 50_000
_LEAST_SPAN_BITS = 10

Weights = Mapping[str | None, float]


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, size: str = "1"
) -> Weights:
    """Return each source's total ``size`` raised to ``exponent`` (1 is proportional, 0 is uniform)."""
    return {
        source: total**exponent
        for source, (_, total) in _collect_source_sizes(docs, size).items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 8,
    size: str = "1",
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave sources by weight, returning one row per occurrence of a document in the mix.

    The mix order is given by ``slot``, then ``place``. ``size`` is a SQL expression for a
    document's size: the default counts documents, while ``n_tokens`` would mix by tokens. Sizes
    that are null or below 1 count as 1. A block spans ``block_size`` units and contains the
    documents that start in it, each at offset ``place``.

    The mix is ``slots`` blocks long, by default just long enough to use every document. An
    exhausted source starts its next ``epoch``, so its documents' usage counts differ by at most
    one. Rows also include the ``source``, its ``target_share``, the ``block`` index within the
    source, and the input row as the struct ``document``.

    A null source is treated as a regular source with the key None. Sources without a positive
    weight are excluded, and weights without documents are ignored. Duplicate rows count as separate
    documents. Null ``doc_id`` and text values are allowed.
    """
    source_sizes = _collect_source_sizes(docs, size)
    sources = sorted(
        (source for source in source_sizes if weights.get(source, 0) > 0), key=repr
    )
    quotas = whole_quotas([weights[source] for source in sources])
    total_quota = sum(quotas)
    last_blocks = [(source_sizes[source][1] - 1) // block_size for source in sources]
    max_deadline = max(
        (
            deadline(block, quota, total_quota)
            for block, quota in zip(last_blocks, quotas)
        ),
        default=0,
    )

    spark = docs.sparkSession
    schedule = fair_turns(
        spark, quotas, max_deadline if slots is None or not sources else slots
    )
    if slots is None:
        is_last_block = f"block = {constant(last_blocks, 'ARRAY<BIGINT>')}[source_no]"
        (slots,) = (
            schedule.filter(is_last_block)
            .selectExpr("coalesce(max(slot) + 1, 0)")
            .first()
        )
    schedule = schedule.filter(f"slot < {slots}")
    block_counts = dict(schedule.groupBy("source_no").count().collect())
    source_indices = range(len(sources))
    plan = pa.table(
        {
            "planned": pa.array(sources, pa.string()),
            "source_no": pa.array(source_indices, pa.int32()),
            "total": pa.array(
                [source_sizes[source][1] for source in sources], pa.int64()
            ),
            "wanted": pa.array(
                [block_counts.get(i, 0) * block_size for i in source_indices],
                pa.int64(),
            ),
            "target_share": pa.array(
                [quota / total_quota for quota in quotas], pa.float64()
            ),
        }
    )

    shuffled = _shuffle_within_sources(
        docs, size, seed, sum(count for count, _ in source_sizes.values())
    )
    docs_with_plan = shuffled.join(
        broadcast(spark.createDataFrame(plan)), expr("source <=> planned")
    )
    join_strategy = "broadcast" if slots <= MAX_BROADCAST_SLOTS else "merge"
    return (
        docs_with_plan.filter("start < wanted")
        .selectExpr(
            "*", "explode(sequence(0L, (wanted - start - 1) div total)) AS epoch"
        )
        .selectExpr("*", f"(epoch * total + start) div {block_size} AS block")
        .join(schedule.hint(join_strategy), ["source_no", "block"])
        .selectExpr(
            "slot",
            f"(epoch * total + start) % {block_size} AS place",
            *("source", "target_share", "block", "epoch", "document"),
        )
    )


def _size_expr(size: str) -> str:
    return f"greatest(bigint({size}), 1L)"


def _collect_source_sizes(
    docs: DataFrame, size: str
) -> dict[str | None, tuple[int, int]]:
    """Return each source's document count and total size. Raise if ``MAX_SOURCES`` is exceeded."""
    source_stats = docs.groupBy("source").agg(
        F.count("*"), expr(f"sum({_size_expr(size)})")
    )
    rows = source_stats.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot schedule more than {MAX_SOURCES} sources; group them first"
        )
    return {source: (count, total) for source, count, total in rows}


def _shuffle_within_sources(
    docs: DataFrame, size: str, seed: int, count: int
) -> DataFrame:
    """Return each ``document`` with its ``start`` offset in a seeded random ordering of its source.

    Rows are range-partitioned into spans by the leading bits of their hash, so no task sorts a
    whole source. Duplicate rows have the same hash. If they skew a span, rows get materialized
    unique IDs to split on, which does not change the result.
    """
    hash_columns = [name for name in ("doc_id", "text") if name in docs.columns]
    rows = docs.selectExpr(
        "source",
        f"xxhash64({seed}, {', '.join(hash_columns)}) AS draw",
        f"{_size_expr(size)} AS units",
        f"struct({', '.join(identifiers(docs.columns))}) AS document",
    )
    span_bits = max((count // _DOCS_PER_SPAN).bit_length(), _LEAST_SPAN_BITS)
    ordering = Ordering(
        ["source"], ["draw", "units"], f"shiftright(draw, {64 - span_bits})"
    )
    span_counts = rows.groupBy("source", expr(ordering.span)).count()
    if not span_counts.filter(f"count > {2 * _DOCS_PER_SPAN}").isEmpty():
        rows = materialize(
            rows.withColumn("copy", monotonically_increasing_id()), "drawn"
        )
        ordering = build_balanced_ordering(
            rows, ordering.keys, [*ordering.order, "copy"]
        )
    return with_window_aggregates(rows, ordering, stop=running_sum("units")).selectExpr(
        "source", "document", "stop - units AS start"
    )
