"""Rates, rollups, gaps, outliers and trends of metric time series. Duplicate samples count once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.sql import literal, once
from sluiceway.functions.times import MICROS, MINUTE, floor_time, micros_between
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.medians import compute_weighted_medians
from sluiceway.operators.ordered import (
    Ordering,
    previous_value,
    with_window_aggregates,
    time_bucket,
)

SERIES_KEY = ("instance", "domain", "properties", "attribute")

_NUMBER_PATTERN = literal(r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")


def parse_numeric(value: str) -> str:
    """Return SQL that casts a string to a double, or null unless it is exactly a finite decimal."""
    number = f"try_cast({value} AS DOUBLE)"
    return f"CASE WHEN {value} RLIKE {_NUMBER_PATTERN} AND abs({number}) < double('inf') THEN {number} END"


def select_numeric_samples(samples: DataFrame) -> DataFrame:
    """Return the series key, ``ts`` and parsed ``reading`` of each numeric sample."""
    parsed = samples.selectExpr(
        *SERIES_KEY, "ts", f"{once(parse_numeric('value'))} AS reading"
    )
    return parsed.filter("reading IS NOT NULL")


def aggregate_counters_by_minute(counters: DataFrame) -> DataFrame:
    """Compute ``increase``, ``resets`` and elapsed ``seconds`` per series and sampled minute.

    The delta between two readings is assigned to the minute of the later one, and a decrease is a
    counter reset. Deltas are summed within each minute before the delta from the previous minute is
    added, so the per-series window sorts only one row per minute. ``increase`` is null for a minute
    with no delta.
    """

    def increase_expr(previous: str, current: str) -> str:
        return f"coalesce(if({current} < {previous}, {current}, {current} - {previous}), 0)"

    series_columns = ", ".join(SERIES_KEY)
    lagged_readings = (
        select_numeric_samples(counters)
        .distinct()
        .selectExpr("*", f"{floor_time('ts', MINUTE)} AS minute_start")
        .selectExpr(
            "*",
            f"lag(reading) OVER (PARTITION BY {series_columns}, minute_start ORDER BY ts) AS before",
        )
    )
    per_minute = lagged_readings.groupBy(*SERIES_KEY, "minute_start").agg(
        expr(f"sum({increase_expr('before', 'reading')}) AS increase"),
        expr("count_if(reading < before) AS resets"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        expr("min_by(reading, ts) AS opening"),
        expr("max_by(reading, ts) AS closing"),
    )
    series_window = f"OVER (PARTITION BY {series_columns} ORDER BY minute_start)"
    lagged_minutes = per_minute.selectExpr(
        "*",
        f"lag(closing) {series_window} AS before",
        f"coalesce(lag(last_ts) {series_window}, first_ts) AS since",
    )
    return lagged_minutes.selectExpr(
        *SERIES_KEY,
        "minute_start",
        f"if(since < last_ts, increase + {increase_expr('before', 'opening')}, NULL) AS increase",
        "resets + if(opening < before, 1, 0) AS resets",
        f"{micros_between('since', 'last_ts')} / {MICROS} AS seconds",
    )


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase, resets and per-second rate by minute."""
    counters = samples.filter("attribute = 'Count' OR endswith(attribute, '-total')")
    per_minute = aggregate_counters_by_minute(counters).filter("seconds > 0")
    return per_minute.selectExpr("* EXCEPT (seconds)", "increase / seconds AS rate")


def compute_rollups(metrics: DataFrame, interval_seconds: int) -> DataFrame:
    """Aggregate named metrics by instance, labels and interval of ``interval_seconds``."""
    interval = expr(f"{floor_time('ts', interval_seconds)} AS interval_start")
    return metrics.groupBy("instance", "metric", "labels", interval).agg(
        expr("count(*) AS samples"),
        expr("min(metric_value) AS min_value"),
        expr("max(metric_value) AS max_value"),
        expr("avg(metric_value) AS mean_value"),
        expr("max(struct(ts, metric_value)).metric_value AS latest_value"),
    )


def find_sampling_gaps(samples: DataFrame, period_seconds: int) -> DataFrame:
    """Find gaps longer than 1.5 sampling periods in each instance's samples."""
    period_micros = period_seconds * MICROS
    sample_times = samples.select("instance", "ts").distinct()
    lagged_times = with_window_aggregates(
        sample_times,
        Ordering(["instance"], ["ts"], time_bucket("ts")),
        last_seen=previous_value("ts"),
    )
    gap_micros = micros_between("last_seen", "ts")
    return lagged_times.filter(f"{gap_micros} > {period_micros * 3 // 2}").selectExpr(
        "instance",
        "last_seen",
        "ts AS next_seen",
        f"({gap_micros} + {period_micros // 2}) div {period_micros} - 1 AS missed",
    )


def detect_outliers(
    gauges: DataFrame, threshold: float = 3.5, min_samples: int = 10
) -> DataFrame:
    """Return readings whose absolute modified z-score within their series exceeds ``threshold``.

    The score (Iglewicz and Hoaglin, 1993) scales the distance from the median by the median
    absolute deviation (MAD), so the outliers themselves do not widen the normal range.
    """
    readings = select_numeric_samples(gauges).distinct()
    histogram = materialize(
        readings.groupBy(*SERIES_KEY, "reading").agg(expr("count(*) AS weight")),
        "reading-counts",
    )
    baselines = materialize(
        compute_weighted_medians(histogram, SERIES_KEY, "reading")
        .filter(f"total >= {min_samples}")
        .selectExpr(*SERIES_KEY, "median AS baseline"),
        "baselines",
    )
    deviations = lookup_join(histogram, baselines, SERIES_KEY).selectExpr(
        "*", "abs(reading - baseline) AS distance"
    )
    series_stats = (
        compute_weighted_medians(deviations, [*SERIES_KEY, "baseline"], "distance")
        .filter("median > 0")
        .selectExpr(*SERIES_KEY, "baseline", "median AS spread")
    )
    scored = lookup_join(readings, series_stats, SERIES_KEY).selectExpr(
        "*", "try_divide(0.6745D * (reading - baseline), spread) AS score"
    )
    return scored.filter(f"abs(score) > {threshold}")


def forecast_growth(sizes: DataFrame, horizon_seconds: int) -> DataFrame:
    """Forecast each series by linear regression on its readings since the last decrease."""
    readings = select_numeric_samples(sizes).distinct()
    lagged_readings = with_window_aggregates(
        readings,
        Ordering(SERIES_KEY, ["ts"], time_bucket("ts")),
        before=previous_value("reading"),
    )
    fit_ranges = lagged_readings.groupBy(*SERIES_KEY).agg(
        expr("max(ts) FILTER (WHERE before IS NULL OR reading < before) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )
    # Measure time relative to the last reading to avoid precision loss in the sums of squares.
    relative_seconds = f"{micros_between('last_ts', 'ts')} / {MICROS}"
    regressions = (
        lookup_join(readings, fit_ranges, SERIES_KEY)
        .filter("ts >= first_ts AND first_ts < last_ts")
        .groupBy(*SERIES_KEY, "last_ts")
        .agg(
            expr("count(*) AS samples"),
            expr(f"regr_slope(reading, {relative_seconds}) AS slope"),
            expr(f"regr_intercept(reading, {relative_seconds}) AS level"),
        )
    )
    return regressions.selectExpr(
        "* EXCEPT (level)", f"level + slope * {horizon_seconds} AS forecast"
    )
