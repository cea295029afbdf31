"""Skew-tolerant deduplication, ranking, joins and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.sql import identifiers, struct_of


def last_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the last row per key by the ``order_by`` expressions, plus any aliased aggregates.

    With partial aggregation, each map task shuffles only one row per key.
    """
    return _deduplicate_by_key(df, keys, "max_by", order_by, aggregates)


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the first row per key; see ``last_by_key``."""
    return _deduplicate_by_key(df, keys, "min_by", order_by, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_function: str,
    order_by: Sequence[str],
    aggregates: Sequence[str],
) -> DataFrame:
    value_columns = identifiers(name for name in df.columns if name not in keys)
    row_expr = (
        f"{agg_function}({struct_of(value_columns)}, {struct_of(order_by)}) AS _chosen"
    )
    grouped = df.groupBy(*identifiers(keys)).agg(*map(expr, [row_expr, *aggregates]))
    return grouped.selectExpr("* EXCEPT (_chosen)", "_chosen.*")


def top_n_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    ``order_by`` holds SQL sort terms. Spark also applies the limit before the shuffle for ``n`` up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}")
    return ranked.filter(f"{rank_column} <= {n}")


def top_n(
    df: DataFrame, order_by: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, numbered from 1 in ``rank_column``."""
    entries = df.selectExpr(
        f"struct({struct_of(order_by)} AS rank, struct(*) AS row) AS entry"
    )
    top_entries = entries.orderBy("entry").limit(n)
    return top_entries.selectExpr(
        "posexplode(sort_array(collect_list(entry))) AS (position, entry)"
    ).selectExpr("entry.row.*", f"position + 1 AS {rank_column}")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits
    the skewed partitions of ``df``, but only if both sides read directly from a shuffle, which a
    lookup just aggregated by the same keys does not. Joining on null-safe equality forces a
    separate shuffle for the lookup.
    """
    key_aliases = {f"_key_{index}": key for index, key in enumerate(identifiers(keys))}
    value_columns = identifiers(name for name in lookup.columns if name not in keys)
    aliased_lookup = lookup.selectExpr(
        *(f"{key} AS {alias}" for alias, key in key_aliases.items()), *value_columns
    )
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for alias, key in key_aliases.items()
    )
    return df.join(aliased_lookup, expr(join_condition), how).drop(*key_aliases)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` (one row per key) into ``target``, replacing matches and adding new keys.

    Columns missing from either side are filled with nulls.
    """
    unchanged = lookup_join(
        target, updates.select(identifiers(keys)), keys, "left_anti"
    )
    return unchanged.unionByName(updates, allowMissingColumns=True)
