"""Compute connector task status and throughput from metric samples."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.sql import literal
from sluiceway.functions.times import MINUTE, floor_time
from sluiceway.operators.metric_series import aggregate_counters_by_minute

TASK_KEY = ("connector", "task")

_LATEST_STATUS_EXPR = "max_by(status, struct(ts, instance)) AS status"


@dataclass(frozen=True)
class TaskMetrics:
    """Metric names reported by tasks. Sample properties are ``type=T, connector=C, task=N``."""

    domain: str = "mq.connect"
    status_type: str = "task-state-metrics"
    status: str = "status"
    counter_type: str = "task-source-metrics"
    polled: str = "poll-total"
    written: str = "write-total"


TASK_METRICS = TaskMetrics()


def select_status_samples(
    samples: DataFrame, metrics: TaskMetrics = TASK_METRICS
) -> DataFrame:
    """Select each task's non-null ``status`` samples, with ``ts`` and ``instance``."""
    statuses = samples.filter(
        f"attribute = {literal(metrics.status)} AND value IS NOT NULL"
    )
    task_statuses = _with_task_key(
        _filter_task_samples(statuses, metrics.domain, metrics.status_type)
    )
    return task_statuses.selectExpr(*TASK_KEY, "ts", "instance", "value AS status")


def count_tasks_by_status(
    samples: DataFrame, metrics: TaskMetrics = TASK_METRICS
) -> DataFrame:
    """Count each connector's tasks by their latest status."""
    latest_statuses = (
        select_status_samples(samples, metrics)
        .groupBy(*TASK_KEY)
        .agg(expr(_LATEST_STATUS_EXPR))
    )
    return latest_statuses.groupBy("connector", "status").agg(expr("count(*) AS tasks"))


def aggregate_connectors_by_minute(
    samples: DataFrame, metrics: TaskMetrics = TASK_METRICS
) -> DataFrame:
    """Compute task counts by status and poll/write rates (records/s) per connector and minute."""
    statuses = (
        select_status_samples(samples, metrics)
        .groupBy(*TASK_KEY, expr(f"{floor_time('ts', MINUTE)} AS minute_start"))
        .agg(expr(_LATEST_STATUS_EXPR))
    )
    poll_filter, write_filter = (
        f"attribute = {literal(name)}" for name in (metrics.polled, metrics.written)
    )
    counters = _filter_task_samples(
        samples.filter(f"{poll_filter} OR {write_filter}"),
        metrics.domain,
        metrics.counter_type,
    )
    return (
        statuses.unionByName(
            _with_task_key(aggregate_counters_by_minute(counters)),
            allowMissingColumns=True,
        )
        .groupBy("connector", "minute_start")
        .agg(
            expr("count_if(status = 'running') AS running"),
            expr("count_if(status = 'failed') AS failed"),
            expr("count_if(status = 'paused') AS paused"),
            expr(f"sum(increase) FILTER (WHERE {poll_filter}) / {MINUTE} AS poll_rate"),
            expr(
                f"sum(increase) FILTER (WHERE {write_filter}) / {MINUTE} AS write_rate"
            ),
        )
    )


def _filter_task_samples(
    samples: DataFrame, domain: str, metric_type: str
) -> DataFrame:
    """Keep matching samples whose properties are exactly type, connector and task, in that order."""
    return samples.filter(
        f"""domain = {literal(domain)}
        AND startswith(properties, {literal(f"type={metric_type}, connector=")})
        AND regexp_count(properties, ', ') = 2 AND split_part(properties, ', ', 3) LIKE 'task=%'"""
    )


def _with_task_key(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "substr(split_part(properties, ', ', 2), length('connector=') + 1) AS connector",
        "substr(split_part(properties, ', ', 3), length('task=') + 1) AS task",
    )
