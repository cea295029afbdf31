"""Replication and broker health reports built from partition snapshot history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.arrays import sorted_difference
from sluiceway.functions.times import HOUR, MICROS, micros_between
from sluiceway.operators.admin_reports import (
    REPORT_COLUMNS,
    disable_broadcast,
    explode_snapshot_partitions,
    snapshots,
)
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.ordered import (
    Ordering,
    following,
    next_non_null,
    previous_value,
    running_count,
    with_window_aggregates,
    time_bucket,
)

CLUSTER_PARTITION_KEY = ("cluster_name", "topic", "partition_no")

_IS_UNDER_REPLICATED = "size(array_except(replicas, isr)) > 0"


def report_ordering(*keys: str) -> Ordering:
    """Return an ordering that sorts each key's rows by capture time and report id."""
    return Ordering(
        keys, ["captured_at", "report_id"], time_bucket("captured_at", HOUR)
    )


def under_replicated(partitions: DataFrame) -> DataFrame:
    """Return snapshot rows with a replica missing from the in-sync replica set (ISR)."""
    return partitions.filter(_IS_UNDER_REPLICATED).selectExpr(
        "report_id",
        "topic",
        "partition_no",
        "cluster_name",
        "captured_at",
        f"{sorted_difference('replicas', 'isr')} AS out_of_sync",
        "size(array_intersect(replicas, isr)) AS in_sync",
        "leader IS NULL AS offline",
    )


def _aggregate_broker_roles(partitions: DataFrame) -> DataFrame:
    """Count partitions by role for each broker listed in a snapshot's replicas, ISR or leaders."""
    broker_ids = (
        "array_union(replicas, if(leader IS NULL, isr, array_append(isr, leader)))"
    )
    roles = partitions.selectExpr("*", f"explode({broker_ids}) AS broker").selectExpr(
        *REPORT_COLUMNS,
        "broker",
        "array_contains(replicas, broker) AS is_replica",
        "array_contains(isr, broker) AS is_in_sync",
        "replicas[0] = broker AS is_preferred",
        "leader",
    )
    return roles.groupBy(*REPORT_COLUMNS, "broker").agg(
        expr("count_if(is_replica) AS replicas"),
        expr("count_if(is_replica AND is_in_sync) AS in_sync"),
        expr("count_if(leader = broker) AS leaders"),
        expr("count_if(is_preferred) AS preferred"),
        expr("count_if(is_replica AND leader IS NULL) AS leaderless"),
        expr("any(is_in_sync) AS alive"),
    )


def broker_load(partitions: DataFrame) -> DataFrame:
    """Count replicas and leaders per broker in each snapshot."""
    return (
        _aggregate_broker_roles(partitions)
        .filter("replicas > 0 OR leaders > 0")
        .selectExpr(
            "report_id",
            "broker",
            "cluster_name",
            "replicas",
            "in_sync",
            "leaders",
            "preferred",
        )
    )


def partition_changes(partitions: DataFrame) -> DataFrame:
    """Find each partition's leader, replica and ISR changes since the last snapshot listing it."""
    with_previous = with_window_aggregates(
        partitions,
        report_ordering(*CLUSTER_PARTITION_KEY),
        old=previous_value("struct(report_id, leader, replicas, isr)"),
    )
    differences = with_previous.filter("old IS NOT NULL").selectExpr(
        "report_id",
        "topic",
        "partition_no",
        "old.report_id AS previous_report",
        "old.leader AS old_leader",
        "leader AS new_leader",
        "old.replicas != replicas AS replicas_changed",
        f"{sorted_difference('old.isr', 'isr')} AS isr_lost",
        f"{sorted_difference('isr', 'old.isr')} AS isr_gained",
    )
    return differences.filter(
        """old_leader IS DISTINCT FROM new_leader OR replicas_changed
        OR isr_lost != '' OR isr_gained != ''"""
    )


def find_under_replication_episodes(partitions: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots in which a partition is under-replicated.

    Snapshots are grouped into episodes by the partition's next healthy snapshot.
    """
    health = partitions.selectExpr(
        *REPORT_COLUMNS,
        "topic",
        "partition_no",
        f"{_IS_UNDER_REPLICATED} AS lagging",
        "leader IS NULL AS offline",
    )
    with_recovery = with_window_aggregates(
        health,
        report_ordering(*CLUSTER_PARTITION_KEY),
        recovery=next_non_null("if(lagging, NULL, struct(captured_at, report_id))"),
    )
    episodes = (
        with_recovery.filter("lagging")
        .groupBy(*CLUSTER_PARTITION_KEY, "recovery")
        .agg(
            expr("min(struct(captured_at, report_id)) AS start"),
            expr("count(*) AS snapshots"),
            expr("any(offline) AS went_offline"),
        )
    )
    duration_micros = micros_between("start.captured_at", "recovery.captured_at")
    return episodes.selectExpr(
        "start.report_id AS first_report",
        "topic",
        "partition_no",
        "cluster_name",
        "start.captured_at AS started_at",
        "snapshots",
        "went_offline",
        "recovery.captured_at AS recovered_at",
        f"{duration_micros} div {MICROS} AS recovery_seconds",
    )


def find_broker_outages(descriptions: DataFrame) -> DataFrame:
    """Find runs of consecutive cluster snapshots in which a broker has replicas but is in no ISR.

    ``descriptions`` is read several times and should be materialized.
    """
    partitions = explode_snapshot_partitions(descriptions)
    numbered_snapshots = with_window_aggregates(
        snapshots(descriptions).selectExpr(*REPORT_COLUMNS),
        report_ordering("cluster_name"),
        snapshot_no=running_count(),
        previous_report=previous_value("report_id"),
        next_at=following("captured_at"),
    ).drop("cluster_name", "captured_at")
    broker_states = (
        _aggregate_broker_roles(partitions)
        .filter("replicas > 0")
        .join(numbered_snapshots, "report_id")
    )
    with_recovery = with_window_aggregates(
        materialize(broker_states, "broker-sightings"),
        report_ordering("cluster_name", "broker"),
        down_no=running_count("NOT alive"),
        recovered_at=next_non_null("if(in_sync = replicas, captured_at, NULL)"),
    )
    # Gaps and islands: snapshot_no - down_no is constant within an outage, so it identifies one.
    outage_start = """struct(report_id AS first_report, captured_at AS started_at, replicas AS affected,
        leaderless, previous_report, recovered_at)"""
    outages = (
        with_recovery.filter("NOT alive")
        .groupBy("cluster_name", "broker", expr("snapshot_no - down_no"))
        .agg(
            expr(f"min_by({outage_start}, snapshot_no) AS opening"),
            expr("max_by(next_at, snapshot_no) AS ended_at"),
        )
        .selectExpr("cluster_name", "broker", "opening.*", "ended_at")
    )
    return _with_leaders_moved(outages, disable_broadcast(partitions)).selectExpr(
        "cluster_name",
        "broker",
        "first_report",
        "started_at",
        "affected",
        "leaderless",
        "leaders_moved",
        "ended_at",
        "recovered_at",
    )


def _with_leaders_moved(outages: DataFrame, partitions: DataFrame) -> DataFrame:
    """Count the partitions whose leadership failed over to another broker as each outage began."""
    previous_leaders = partitions.selectExpr(
        "report_id AS previous_report", "leader AS broker", "topic", "partition_no"
    )
    new_leaders = partitions.selectExpr(
        "report_id AS first_report", "topic", "partition_no", "leader AS successor"
    )
    leader_transitions = lookup_join(
        outages.join(previous_leaders, ["previous_report", "broker"], "left"),
        new_leaders,
        ["first_report", "topic", "partition_no"],
        "left",
    )
    return leader_transitions.groupBy(*outages.columns).agg(
        expr("count_if(successor != broker) AS leaders_moved")
    )
