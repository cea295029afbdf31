"""Compare reassignment plans with the snapshots before and after them. Replica order matters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.arrays import join_with_commas
from sluiceway.operators.admin_reports import (
    REPORT_COLUMNS,
    disable_broadcast,
    explode_plan_partitions,
    explode_snapshot_partitions,
    snapshots,
)
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.ordered import (
    last_non_null,
    next_non_null,
    with_window_aggregates,
)
from sluiceway.operators.partition_health import report_ordering

_SNAPSHOT_PARTITION_KEY = ["snapshot_report", "topic", "partition_no"]


def with_nearest_snapshots(plans: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add the cluster's previous and next snapshots as ``before_report`` and ``after_report``."""
    timeline = plans.unionByName(
        snapshots(descriptions).selectExpr(
            *REPORT_COLUMNS, "report_id AS snapshot_report"
        ),
        allowMissingColumns=True,
    )
    with_snapshot_ids = with_window_aggregates(
        timeline,
        report_ordering("cluster_name"),
        before_report=last_non_null("snapshot_report"),
        after_report=next_non_null("snapshot_report"),
    )
    return with_snapshot_ids.filter("snapshot_report IS NULL").drop("snapshot_report")


def _get_planned_replicas(plans: DataFrame, snapshot_col: str) -> DataFrame:
    """Return the planned replicas per partition for plans with a non-null ``snapshot_col``."""
    return explode_plan_partitions(
        plans.filter(f"{snapshot_col} IS NOT NULL")
    ).selectExpr(
        "report_id AS plan_report",
        f"{snapshot_col} AS snapshot_report",
        "topic",
        "partition_no",
        "replicas AS planned",
    )


def _get_observed_replicas(
    descriptions: DataFrame,
    report_col: str = "snapshot_report",
    replicas_col: str = "observed",
) -> DataFrame:
    return disable_broadcast(explode_snapshot_partitions(descriptions)).selectExpr(
        f"report_id AS {report_col}",
        "topic",
        "partition_no",
        f"replicas AS {replicas_col}",
    )


def verify_plans(plans: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Check whether each plan was applied. ``plans`` must include the nearest snapshot IDs."""
    joined = plans.selectExpr(
        "report_id",
        "cluster_name",
        "before_report",
        "after_report",
        "inline_outer(partitions)",
    )
    for phase in ("before", "after"):
        observed = _get_observed_replicas(descriptions, f"{phase}_report", phase)
        join_keys = [f"{phase}_report", "topic", "partition_no"]
        joined = lookup_join(joined, observed, join_keys, "left")
    counts = joined.groupBy(
        "report_id", "cluster_name", "before_report", "after_report"
    ).agg(
        expr("nullif(count(topic), 0) AS planned"),
        expr("count_if(after = replicas) AS done"),
        expr("count_if(after != before) AS changed"),
    )
    is_verifiable = "planned IS NOT NULL AND after_report IS NOT NULL"
    return counts.selectExpr(
        "* EXCEPT (done, changed)",
        f"if({is_verifiable}, done, NULL) AS done",
        f"if({is_verifiable} AND before_report IS NOT NULL, changed, NULL) AS changed",
        """CASE WHEN planned IS NULL THEN 'invalid' WHEN after_report IS NULL THEN 'unverified'
           WHEN done = planned THEN 'completed' ELSE 'incomplete' END AS verdict""",
    )


def verify_partition_assignments(
    plans: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Compare planned and observed replicas for every partition of the topics in each plan."""
    plan_topics = plans.selectExpr(
        "report_id AS plan_report",
        "after_report AS snapshot_report",
        "explode(array_distinct(partitions.topic)) AS topic",
    )
    observed = plan_topics.join(
        _get_observed_replicas(descriptions), ["snapshot_report", "topic"]
    )
    joined = _get_planned_replicas(plans, "after_report").join(
        observed, ["plan_report", *_SNAPSHOT_PARTITION_KEY], "full"
    )
    return joined.selectExpr(
        "plan_report",
        "topic",
        "partition_no",
        "snapshot_report",
        f"{join_with_commas('planned')} AS planned",
        f"{join_with_commas('observed')} AS observed",
        """CASE WHEN observed IS NULL THEN 'missing' WHEN planned IS NULL THEN 'unplanned'
           WHEN planned = observed THEN 'done'
           WHEN sort_array(array_distinct(planned)) = sort_array(array_distinct(observed))
           THEN 'reordered' ELSE 'moved' END AS status""",
    )


def compute_broker_impact(plans: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Count replica moves and preferred leaders per plan and broker, against the prior snapshot."""
    joined = lookup_join(
        _get_planned_replicas(plans, "before_report"),
        _get_observed_replicas(descriptions),
        _SNAPSHOT_PARTITION_KEY,
    )
    brokers = joined.selectExpr(
        "*", "explode(array_union(planned, observed)) AS broker"
    )
    return brokers.groupBy("plan_report", "broker", "snapshot_report").agg(
        expr("count_if(NOT array_contains(observed, broker)) AS copies_in"),
        expr("count_if(NOT array_contains(planned, broker)) AS copies_out"),
        expr("count_if(get(observed, 0) = broker) AS preferred_before"),
        expr("count_if(get(planned, 0) = broker) AS preferred_after"),
    )
