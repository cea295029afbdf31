"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.operators.ordered import (
    Ordering,
    magnitude_bucket,
    reverse_running_sum,
    running_sum,
    with_window_aggregates,
)


def compute_weighted_medians(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the weighted ``median`` of ``value_column`` and the ``total`` of ``weight`` per key.

    For an even total, the median is the mean of the two middle values. Spark's built-in ``median``
    holds all of a key's values in one task's memory; this ranks them bucket by bucket instead.
    """
    ranked = with_window_aggregates(
        histogram.groupBy(*keys, value_column).agg(expr("sum(weight) AS weight")),
        Ordering(keys, [value_column], magnitude_bucket(value_column)),
        up_to=running_sum("weight"),
        onward=reverse_running_sum("weight"),
    ).selectExpr("*", "up_to + onward - weight AS total")
    middle_values = ranked.filter("2 * up_to >= total AND 2 * onward >= total")
    return middle_values.groupBy(*keys).agg(
        expr(f"min({value_column}) / 2 + max({value_column}) / 2 AS median"),
        expr("max(total) AS total"),
    )
