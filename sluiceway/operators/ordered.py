"""Skew-resistant window aggregates and as-of joins.

A window partitioned by key sorts all of a key's rows in a single task, and a log has few partitions
and some hot keys. ``with_window_aggregates`` splits each key into ordered buckets, such as minutes,
and then

1. aggregates each bucket to one summary row, using map-side partial aggregation;
2. combines each key's summaries into one carry row per bucket, holding state from other buckets;
3. runs a regular window over each bucket, with its carry row sorted first.

Full rows are shuffled once. A task sorts one bucket of a key, or one summary per bucket of a key.
If fixed-width buckets would be skewed or sparse, ``build_balanced_ordering`` splits by row count.
The input is read more than once, so it must be deterministic. The summaries read only the columns
they need; materialize the input first if it is expensive to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from sluiceway.functions.arrays import count_at_most, let
from sluiceway.functions.sql import constant, identifiers, struct_of
from sluiceway.functions.times import MINUTE
from sluiceway.session import SHUFFLE_PARTITIONS

ROWS_PER_SALT = 10_000

_SINGLE_BUCKET = "0"
_MAX_SINGLE_BUCKET_ROWS = 25_000
_MIN_BUCKET_ROWS = 2_000
_MAX_SKEWED_BUCKETS = 10_000
_BUCKETS_PER_PARTITION = 8
_SAMPLES_PER_BUCKET = 20


@dataclass(frozen=True)
class Ordering:
    """A window spec that partitions by ``keys`` and sorts by the ``order`` columns, nulls first.

    ``span`` is the bucket expression and must be non-decreasing in that order. It controls how work
    is distributed and does not affect results. As in any window, the order of ties is undefined.
    """

    keys: Sequence[str]
    order: Sequence[str]
    span: str


def time_bucket(column: str, seconds: int = MINUTE) -> str:
    """Bucket a timestamp into intervals of ``seconds``."""
    return f"unix_seconds({column}) div {seconds}"


def offset_bucket(column: str) -> str:
    """Bucket a dense counter, such as an offset or a serial id, into ranges of 65,536 values."""
    return f"shiftright({column}, 16)"


def build_balanced_ordering(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Ordering:
    """Build an ordering on integer or timestamp columns with roughly equal rows per bucket.

    Rows are range-partitioned by key hash and sort order at sampled boundaries, a few per shuffle
    partition. The boundaries are literals in the plan, so a retried task assigns the same buckets.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    row_count = df.count()
    if row_count <= _MAX_SINGLE_BUCKET_ROWS:
        return Ordering(keys, order, _SINGLE_BUCKET)
    num_buckets = min(
        row_count // _MIN_BUCKET_ROWS, num_partitions * _BUCKETS_PER_PARTITION
    )
    dtypes = dict(df.dtypes)
    numeric_order = [
        f"unix_micros({name})" if dtypes[name] == "timestamp" else name
        for name in order
    ]
    position = f"array(xxhash64({', '.join(keys)}), {', '.join(numeric_order)})"
    sample_size = num_buckets * _SAMPLES_PER_BUCKET
    sample = df.selectExpr(f"{position} AS position").sample(
        min(sample_size / row_count, 1.0), seed=0
    )
    sampled_positions = (
        sample.orderBy("position")
        .limit(2 * sample_size)
        .toArrow()["position"]
        .to_pylist()
    )
    boundaries = sampled_positions[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
    bucket_index = count_at_most(
        constant(boundaries, "ARRAY<ARRAY<BIGINT>>"), "_position", len(boundaries)
    )
    return Ordering(keys, order, let(position, "_position", bucket_index))


def use_single_bucket_if_small(ordering: Ordering, max_rows_per_key: int) -> Ordering:
    """Return ``ordering``, switched to a single bucket if ``max_rows_per_key`` is small enough."""
    return (
        replace(ordering, span=_SINGLE_BUCKET)
        if max_rows_per_key <= _MAX_SINGLE_BUCKET_ROWS
        else ordering
    )


def magnitude_bucket(column: str) -> str:
    """Bucket a number of unknown scale logarithmically, with a relative width of about 1/16,000."""
    return f"floor(asinh({column} * 1e9) * 16384)"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over the rows preceding or following each row.

    ``summary`` and ``window_function`` are SQL templates for the per-bucket aggregate and the
    running aggregate. ``inclusive`` sets whether the window frame includes the current row.
    """

    value: str
    summary: str
    window_function: str
    inclusive: bool = True
    backward: bool = False


def previous_value(value: str) -> WindowAggregate:
    """Take ``value`` from the previous row, like ``lag``; null for the first row."""
    return WindowAggregate(
        value, "max_by({value}, {order})", "last({value})", inclusive=False
    )


def following(value: str) -> WindowAggregate:
    """Take ``value`` from the next row, like ``lead``; null for the last row."""
    return WindowAggregate(
        value,
        "min_by({value}, {order})",
        "last({value})",
        inclusive=False,
        backward=True,
    )


def last_non_null(value: str) -> WindowAggregate:
    """Take the last non-null ``value`` at or before the current row (forward fill)."""
    summary = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(value, summary, "last({value}, true)")


def next_non_null(value: str) -> WindowAggregate:
    """Take the first non-null ``value`` after the current row."""
    summary = "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(
        value, summary, "last({value}, true)", inclusive=False, backward=True
    )


def running_sum(value: str) -> WindowAggregate:
    """Sum ``value`` over the current row and all preceding rows."""
    return WindowAggregate(value, "sum({value})", "sum({value})")


def reverse_running_sum(value: str) -> WindowAggregate:
    """Sum ``value`` over the current row and all following rows."""
    return WindowAggregate(value, "sum({value})", "sum({value})", backward=True)


def reverse_running_min(value: str) -> WindowAggregate:
    """Take the minimum ``value`` over the current row and all following rows."""
    return WindowAggregate(value, "min({value})", "min({value})", backward=True)


def running_count(condition: str = "true") -> WindowAggregate:
    """Count the rows matching ``condition`` up to and including the current row."""
    return running_sum(f"if({condition}, 1L, 0L)")


def with_window_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per window aggregate, named after its keyword argument."""
    return _aggregate_within_buckets(
        _with_carry_rows(df, ordering, aggregates), ["_span"], ordering, aggregates
    )


def _with_carry_rows(
    df: DataFrame, ordering: Ordering, aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    value_exprs = [
        f"{aggregate.value} AS {name}" for name, aggregate in aggregates.items()
    ]
    bucketed = df.selectExpr(
        "*", f"{ordering.span} AS _span", "false AS _seed", *value_exprs
    )
    if ordering.span == _SINGLE_BUCKET:
        return bucketed
    return bucketed.unionByName(
        _build_carry_rows(bucketed, ordering, aggregates), allowMissingColumns=True
    )


def _aggregate_within_buckets(
    df: DataFrame,
    bucket_columns: Sequence[str],
    ordering: Ordering,
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    """Evaluate the window aggregates per key and ``bucket_columns``, then drop the carry rows."""
    window_exprs = [
        _window_expr(
            name,
            aggregate,
            partition=[*ordering.keys, *bucket_columns],
            order=["_seed DESC", *_sort_exprs(ordering.order, aggregate)],
            inclusive=aggregate.inclusive,
        )
        for name, aggregate in aggregates.items()
    ]
    aggregated = df.selectExpr(f"* EXCEPT ({', '.join(aggregates)})", *window_exprs)
    return aggregated.filter("NOT _seed").drop("_seed", *bucket_columns)


def _build_carry_rows(
    bucketed: DataFrame, ordering: Ordering, aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """Build a carry row for each bucket that receives state from other buckets of the same key."""
    sort_key = struct_of(ordering.order)
    summaries = bucketed.groupBy(*ordering.keys, "_span").agg(
        *(
            expr(f"{aggregate.summary.format(value=name, order=sort_key)} AS {name}")
            for name, aggregate in aggregates.items()
        )
    )
    carry_exprs = [
        _window_expr(
            name,
            aggregate,
            ordering.keys,
            _sort_exprs(["_span"], aggregate),
            inclusive=False,
        )
        for name, aggregate in aggregates.items()
    ]
    carry_rows = summaries.selectExpr(
        *ordering.keys, "_span", "true AS _seed", *carry_exprs
    )
    return carry_rows.filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))


def _sort_exprs(columns: Sequence[str], aggregate: WindowAggregate) -> list[str]:
    return [f"{column} DESC" if aggregate.backward else column for column in columns]


def _window_expr(
    name: str,
    aggregate: WindowAggregate,
    partition: Sequence[str],
    order: Sequence[str],
    inclusive: bool,
) -> str:
    return f"""{aggregate.window_function.format(value=name)} OVER (
        PARTITION BY {", ".join(partition)} ORDER BY {", ".join(order)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND {"CURRENT ROW" if inclusive else "1 PRECEDING"}
    ) AS {name}"""


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    ordering: Ordering,
    value_column: str,
    *,
    salt: str,
    ties: Sequence[str] = (),
    piece_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add ``value_column`` from the latest version at or before each row of ``df``.

    Both inputs must have the ordering's columns. The ``ties`` columns break ties between versions.
    ``value_column`` must be non-null in ``versions``; the result is null if no version matches.

    The inputs are unioned rather than joined pairwise, so the work is linear in both. Rows of
    ``df`` are independent of each other, so skewed buckets are split further on the ``salt`` column.
    """
    join_columns = [*ordering.keys, *ordering.order]
    version_rows = versions.selectExpr(
        *join_columns,
        "false AS _asks",
        f"{struct_of(ties or ['0'])} AS _tie",
        f"{value_column} AS _value",
    )
    unioned = df.selectExpr("*", "true AS _asks").unionByName(
        version_rows, allowMissingColumns=True
    )
    union_ordering = Ordering(
        ordering.keys, [*ordering.order, "_asks", "_tie"], ordering.span
    )
    aggregates = {value_column: last_non_null("_value")}
    bucketed = _with_carry_rows(unioned, union_ordering, aggregates)
    bucket_columns = ["_span"]
    if ordering.span != _SINGLE_BUCKET:
        skewed_buckets = broadcast(_find_skewed_buckets(unioned, ordering, piece_rows))
        join_condition = expr(f"xxhash64({', '.join(ordering.keys)}, _span) = _burst")
        # Assign each left row one salt value; replicate the carry row and versions to all of them.
        salt_expr = f"""explode(CASE WHEN _pieces IS NULL THEN array(0L)
            WHEN _asks THEN array(pmod(xxhash64({salt}), _pieces))
            ELSE sequence(0L, _pieces - 1) END) AS _piece"""
        bucketed = bucketed.join(skewed_buckets, join_condition, "left").selectExpr(
            "*", salt_expr
        )
        bucket_columns.append("_piece")
    filled = _aggregate_within_buckets(
        bucketed, bucket_columns, union_ordering, aggregates
    )
    return filled.filter("_asks").selectExpr(*identifiers(df.columns), value_column)


def _find_skewed_buckets(
    unioned: DataFrame, ordering: Ordering, piece_rows: int
) -> DataFrame:
    """Return the hashes of the largest buckets and the number of salt values for each.

    Only large buckets matter, so a small sample is enough. A bucket cut off by the limit holds at
    most 1 / ``_MAX_SKEWED_BUCKETS`` of the rows and is not salted. Each salt value gets more left
    rows than versions, so replicating the versions at most doubles the work.
    """
    samples_per_salt = min(piece_rows, _SAMPLES_PER_BUCKET)
    bucket_hash = expr(
        f"xxhash64({', '.join(ordering.keys)}, {ordering.span}) AS _burst"
    )
    sample = unioned.select(bucket_hash, "_asks").sample(
        samples_per_salt / piece_rows, seed=0
    )
    bucket_sizes = sample.groupBy("_burst").agg(
        expr("count_if(_asks) AS _rows"),
        expr(
            f"count_if(_asks) div greatest({samples_per_salt}, count_if(NOT _asks)) AS _pieces"
        ),
    )
    largest_buckets = (
        bucket_sizes.filter("_pieces > 1")
        .orderBy(desc("_rows"), "_burst")
        .limit(_MAX_SKEWED_BUCKETS)
    )
    return largest_buckets.selectExpr(
        "_burst", f"least(_pieces, {_MAX_SKEWED_BUCKETS}) AS _pieces"
    )
