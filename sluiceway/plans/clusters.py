"""Jobs that audit clusters from saved admin tool output.

When ``text_files`` is true, ``data_dir`` is a directory with one text file per report; see
``sluiceway.sources.text_files.read_report_files``.
"""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.concurrency import run_concurrently
from sluiceway.folders import (
    materialize,
    resolve_output_folder,
    save_table,
    write_table,
)
from sluiceway.functions.arrays import join_with_commas
from sluiceway.operators import admin_reports, partition_health, reassignments
from sluiceway.sources.tables import read_table
from sluiceway.sources.text_files import read_report_files


def load_partition_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Parse saved topic descriptions into the ``partitions`` table.

    Descriptions without a partition line are listed in ``empty_reports``.
    """
    descriptions = _materialize_descriptions(_read_reports(spark, data_dir, text_files))
    folder = resolve_output_folder(spark, output_dir, "load-partition-snapshots")
    partitions, _ = run_concurrently(
        spark,
        lambda: save_table(
            admin_reports.explode_snapshot_partitions(descriptions),
            f"{folder}/partitions",
        ),
        lambda: _write_empty_reports(descriptions, folder),
    )
    return partitions.selectExpr(
        "report_id",
        "topic",
        "partition_no",
        "cluster_name",
        "captured_at",
        "leader",
        f"{join_with_commas('replicas')} AS replicas",
        f"{join_with_commas('isr')} AS isr",
    )


def load_assignment_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Flatten proposed assignments into the ``plans`` table; write invalid plans to ``errors``."""
    reports = _read_reports(spark, data_dir, text_files)
    plans = materialize(admin_reports.parse_plans(reports), "plans")
    folder = resolve_output_folder(spark, output_dir, "load-assignment-plans")
    partitions, _ = run_concurrently(
        spark,
        lambda: save_table(
            admin_reports.explode_plan_partitions(plans), f"{folder}/plans"
        ),
        lambda: write_table(
            admin_reports.filter_invalid_plans(plans), f"{folder}/errors"
        ),
    )
    return partitions.selectExpr(
        "report_id",
        "topic",
        "partition_no",
        "cluster_name",
        f"{join_with_commas('replicas')} AS replicas",
        f"{join_with_commas('log_dirs')} AS log_dirs",
        "get(replicas, 0) AS preferred_leader",
    )


def reassignment_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Check whether each saved plan was applied, based on the next topic description.

    Writes results to ``audit``, valid plans' JSON to ``proposals`` and invalid plans to ``errors``.
    """
    plans, descriptions = _parse_plans_and_descriptions(
        _read_reports(spark, data_dir, text_files)
    )
    proposals = plans.filter("problem IS NULL").selectExpr(
        "report_id", "parse_json(proposal) AS proposal"
    )
    folder = resolve_output_folder(spark, output_dir, "reassignment-audit")
    audit, *_ = run_concurrently(
        spark,
        lambda: save_table(
            reassignments.verify_plans(plans, descriptions), f"{folder}/audit"
        ),
        lambda: proposals.write.json(f"{folder}/proposals", mode="overwrite"),
        lambda: write_table(
            admin_reports.filter_invalid_plans(plans), f"{folder}/errors"
        ),
    )
    return audit


def verify_assignment(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Compare planned and observed replicas for each partition."""
    reports = _read_reports(spark, data_dir, text_files)
    return reassignments.verify_partition_assignments(
        *_parse_plans_and_descriptions(reports)
    )


def reassignment_impact(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Preview each plan per broker: replicas added and removed, and preferred leader counts."""
    reports = _read_reports(spark, data_dir, text_files)
    return reassignments.compute_broker_impact(*_parse_plans_and_descriptions(reports))


def broker_outage_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Find broker outages, with their effect on leaders and the time of full recovery.

    Writes ``outages``, and lists descriptions without a partition line in ``empty_reports``.
    """
    descriptions = _materialize_descriptions(_read_reports(spark, data_dir, text_files))
    folder = resolve_output_folder(spark, output_dir, "broker-outage-audit")
    outages, _ = run_concurrently(
        spark,
        lambda: save_table(
            partition_health.find_broker_outages(descriptions), f"{folder}/outages"
        ),
        lambda: _write_empty_reports(descriptions, folder),
    )
    return outages


def under_replicated(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Find under-replicated partitions across all snapshots."""
    descriptions = admin_reports.parse_descriptions(
        _read_reports(spark, data_dir, text_files)
    )
    return partition_health.under_replicated(
        admin_reports.explode_snapshot_partitions(descriptions)
    )


def broker_load(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Count leaders and replicas per broker in each snapshot."""
    descriptions = admin_reports.parse_descriptions(
        _read_reports(spark, data_dir, text_files)
    )
    return partition_health.broker_load(
        admin_reports.explode_snapshot_partitions(descriptions)
    )


def partition_changes(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Report changes to each partition's leader, replicas and in-sync replica set (ISR)."""
    descriptions = _materialize_descriptions(_read_reports(spark, data_dir, text_files))
    return partition_health.partition_changes(
        admin_reports.explode_snapshot_partitions(descriptions)
    )


def under_replication_episodes(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Measure how long each partition stayed under-replicated and whether it recovered."""
    descriptions = _materialize_descriptions(_read_reports(spark, data_dir, text_files))
    return partition_health.find_under_replication_episodes(
        admin_reports.explode_snapshot_partitions(descriptions)
    )


def _read_reports(spark: SparkSession, data_dir: str, text_files: bool) -> DataFrame:
    if text_files:
        return read_report_files(spark, data_dir)
    return read_table(spark, data_dir, "admin_reports", spread_by="report_id")


def _materialize_descriptions(reports: DataFrame) -> DataFrame:
    """Parse and materialize topic descriptions for jobs that scan them more than once."""
    return materialize(admin_reports.parse_descriptions(reports), "descriptions")


def _parse_plans_and_descriptions(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    plans, descriptions = run_concurrently(
        reports.sparkSession,
        lambda: materialize(admin_reports.parse_plans(reports), "plans"),
        lambda: _materialize_descriptions(reports),
    )
    return reassignments.with_nearest_snapshots(plans, descriptions), descriptions


def _write_empty_reports(descriptions: DataFrame, folder: str) -> None:
    write_table(
        admin_reports.filter_empty_descriptions(descriptions), f"{folder}/empty_reports"
    )
