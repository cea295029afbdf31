"""Jobs that compute metrics and diagnostics from broker and connector samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.folders import resolve_output_folder, save_table
from sluiceway.functions.sql import constant
from sluiceway.functions.times import HOUR, MINUTE, utc_day
from sluiceway.operators import (
    connector_tasks,
    metric_pages,
    metric_rules,
    metric_series,
)
from sluiceway.operators.connector_tasks import TASK_METRICS, TaskMetrics
from sluiceway.operators.metric_series import SERIES_KEY
from sluiceway.sources.tables import read_table

_DESCRIPTIONS = {"connect": ("gauge", "Worker metric $1")}


def metrics_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_dir: str | None = None,
) -> DataFrame:
    """Drop excluded samples, name the rest by their first matching rule, and write ``metrics``.

    The rule table is read from ``rules_dir``, which defaults to ``data_dir``.
    """
    metrics_df = metric_rules.name_metrics(
        *_read_samples_and_rules(spark, data_dir, rules_dir)
    )
    return save_table(
        metrics_df,
        f"{resolve_output_folder(spark, output_dir, 'metrics-export')}/metrics",
    )


def metrics_exposition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_dir: str | None = None,
    descriptions: Mapping[str, Sequence[str]] = _DESCRIPTIONS,
) -> DataFrame:
    """Write each scrape to ``pages`` in the text exposition format read by monitoring servers.

    ``descriptions`` maps a rule ID or a rule set name to a metric type and a help template.
    Reads the saved pages back and returns the series count and value range per page and metric.
    """
    samples_df, rules_df = _read_samples_and_rules(spark, data_dir, rules_dir)
    description_map = constant(dict(descriptions), "MAP<STRING, ARRAY<STRING>>")
    description_expr = f"coalesce(try_element_at({description_map}, string(rule_id)), try_element_at({description_map}, rule_set))"
    rules_df = rules_df.selectExpr(
        "*", f"{description_expr}[0] AS metric_type", f"{description_expr}[1] AS help"
    )
    pages_df = metric_pages.render_pages(
        metric_rules.name_metrics(samples_df, rules_df, described=True)
    )
    saved_df = save_table(
        pages_df,
        f"{resolve_output_folder(spark, output_dir, 'metrics-exposition')}/pages",
    )
    return metric_pages.parse_pages(saved_df).selectExpr(
        "* EXCEPT (values)",
        "bigint(size(values)) AS series",
        "array_min(values) AS min_value",
        "array_max(values) AS max_value",
    )


def exclude_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop samples whose object name matches an exclusion rule and return the rest unchanged."""
    filtered_df = metric_rules.exclude_samples(
        *_read_samples_and_rules(spark, data_dir)
    )
    return filtered_df.selectExpr(*SERIES_KEY, "ts", "value")


def metric_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per rule and classify each as active, shadowed by earlier rules, or unused."""
    return metric_rules.rule_coverage(*_read_samples_and_rules(spark, data_dir))


def metric_rollups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Downsample named metrics for long-term storage and write ``rollups``, partitioned by day."""
    metrics_df = metric_rules.name_metrics(*_read_samples_and_rules(spark, data_dir))
    rollups_df = metric_series.compute_rollups(metrics_df, seconds).selectExpr(
        "*", f"{utc_day('interval_start')} AS day"
    )
    folder = resolve_output_folder(spark, output_dir, "metric-rollups")
    return save_table(rollups_df, f"{folder}/rollups", ["day"]).drop("day")


def connector_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: TaskMetrics = TASK_METRICS,
) -> DataFrame:
    """Write task status counts and poll/write rates per connector and minute to ``dashboard``."""
    dashboard_df = connector_tasks.aggregate_connectors_by_minute(
        _samples(spark, data_dir), names
    )
    folder = resolve_output_folder(spark, output_dir, "connector-dashboard")
    return save_table(dashboard_df, f"{folder}/dashboard")


def task_status_counts(
    spark: SparkSession, data_dir: str, names: TaskMetrics = TASK_METRICS
) -> DataFrame:
    """Count each connector's tasks by their latest status."""
    return connector_tasks.count_tasks_by_status(_samples(spark, data_dir), names)


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate for each minute, handling resets and gaps."""
    return metric_series.compute_counter_rates(_samples(spark, data_dir))


def scrape_gaps(
    spark: SparkSession, data_dir: str, period_seconds: int = 5
) -> DataFrame:
    """Find the intervals in which a monitored instance reported no samples."""
    return metric_series.find_sampling_gaps(_samples(spark, data_dir), period_seconds)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each latency gauge relative to its baseline and dispersion."""
    gauges_df = _samples(spark, data_dir).filter(
        "attribute LIKE ANY ('%-avg', '%-time-ms', '%thPercentile')"
    )
    return metric_series.detect_outliers(gauges_df)


def log_growth_forecast(
    spark: SparkSession, data_dir: str, horizon_seconds: int = HOUR
) -> DataFrame:
    """Forecast each partition's log size by linear regression on samples since its last cleanup."""
    log_sizes_df = _samples(spark, data_dir).filter(
        """domain = 'mq.log' AND attribute = 'Value'
        AND startswith(properties, 'type=Log, name=Size,')"""
    )
    return metric_series.forecast_growth(log_sizes_df, horizon_seconds).selectExpr(
        "instance",
        "properties",
        "samples",
        "last_ts",
        "slope AS bytes_per_second",
        "forecast AS forecast_bytes",
    )


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _read_samples_and_rules(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "metric_samples", spread_by="ts"),
        read_table(spark, rules_dir or data_dir, "metric_rules"),
    )
