"""Parse the saved output of cluster admin tools: topic descriptions and reassignment plans.

Each report is a single row, so parsing it and deduplicating its partitions requires no shuffle.
"""

from pyspark.sql import DataFrame

from sluiceway.functions import json_values as json
from sluiceway.functions.arrays import first_per_key, let
from sluiceway.functions.sql import literal, once

REPORT_COLUMNS = ("report_id", "cluster_name", "captured_at")

# Admin tool output formats: a partition description line (after whitespace normalization) and the
# heading that precedes a proposal.
PARTITION_LINE_PATTERN = (
    r"(?dm)^ ?(Topic: [^ \n]++ Partition: \d++ Leader: (?:none|-1|\d++)"
    r" Replicas: \d++(?:,\d++)*+ Isr:(?: \d++(?:,\d++)*+)?) ?\r?$"
)
PROPOSAL_HEADING = "Proposed partition reassignment configuration"


def parse_descriptions(reports: DataFrame) -> DataFrame:
    """Parse each describe report into a ``partitions`` array, keeping the first line per partition.

    A report with at least one partition is a snapshot; for all others the array is empty.
    """

    def parse_broker_ids(csv_expr: str) -> str:
        return f"coalesce(try_cast(split({csv_expr}, ',') AS ARRAY<INT>), array())"

    partition_expr = let(
        "split(line, ' ')",
        "item",
        f"""struct(
            item[1] AS topic, try_cast(item[3] AS INT) AS partition_no, place,
            if(item[5] = 'none', -1, try_cast(item[5] AS INT)) AS leader,
            {parse_broker_ids("item[7]")} AS replicas, {parse_broker_ids("get(item, 9)")} AS isr)""",
    )
    normalized_body_expr = (
        r"regexp_replace(replace(coalesce(body, ''), '\t', ' '), '  +', ' ')"
    )
    lines_expr = f"regexp_extract_all({normalized_body_expr}, {literal(PARTITION_LINE_PATTERN)}, 1)"
    has_valid_ids = """line -> line.partition_no IS NOT NULL AND line.leader IS NOT NULL
        AND forall(line.replicas, broker -> broker IS NOT NULL)
        AND forall(line.isr, broker -> broker IS NOT NULL)"""
    valid_partitions_expr = f"filter(transform({lines_expr}, (line, place) -> {partition_expr}), {has_valid_ids})"
    return reports.filter("kind = 'describe'").selectExpr(
        *REPORT_COLUMNS,
        f"{once(first_per_key(valid_partitions_expr, ['topic', 'partition_no']))} AS partitions",
    )


def snapshots(descriptions: DataFrame) -> DataFrame:
    """Return the descriptions that list at least one partition."""
    return descriptions.filter("size(partitions) > 0")


def filter_empty_descriptions(descriptions: DataFrame) -> DataFrame:
    """Return describe reports with no partition lines (failed, truncated or missing output)."""
    return descriptions.filter("size(partitions) = 0").selectExpr(*REPORT_COLUMNS)


def explode_snapshot_partitions(descriptions: DataFrame) -> DataFrame:
    """Return ``leader`` (null if none), ``replicas`` and ``isr`` per snapshot and partition."""
    return descriptions.selectExpr(
        "* EXCEPT (partitions)", "inline(partitions)"
    ).selectExpr(
        "* EXCEPT (place, leader, replicas, isr)",
        "nullif(leader, -1) AS leader",
        "replicas",
        "isr",
    )


def disable_broadcast(partitions: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark bases its size estimate on the unexploded reports."""
    return partitions.hint("merge")


def parse_plans(reports: DataFrame) -> DataFrame:
    """Parse each plan report into ``proposal`` text and either ``partitions`` or a ``problem``."""
    heading = literal(PROPOSAL_HEADING)
    json_pattern = literal(r"(?s)\A[^{]*+(\{.*\})")
    proposal_expr = f"""CASE WHEN contains(body, {heading})
        THEN regexp_extract(substring_index(body, {heading}, -1), {json_pattern}, 1) END"""
    parse_entry = f"""(entry, place) -> struct(
        {json.text_at("entry", "$.topic")} AS topic,
        try_cast({json.integer_at("entry", "$.partition")} AS INT) AS partition_no,
        place,
        transform({json.elements("entry", "$.replicas")},
                  broker -> try_cast({json.integer_at("broker")} AS INT)) AS replicas,
        try_variant_get(entry, '$.log_dirs', 'array<string>') AS log_dirs)"""
    is_valid_entry = """entry -> entry.topic IS NOT NULL AND entry.partition_no IS NOT NULL
        AND forall(entry.replicas, broker -> broker IS NOT NULL) IS TRUE"""
    problem_expr = f"""CASE WHEN proposal IS NULL THEN 'no_proposal' WHEN _json IS NULL THEN 'not_json'
        WHEN entries IS NULL OR size(entries) = 0 THEN 'no_partitions'
        WHEN NOT forall(entries, {is_valid_entry}) THEN 'bad_entry' END"""
    deduplicated_expr = first_per_key("entries", ["topic", "partition_no"])
    return (
        reports.filter("kind = 'plan'")
        .selectExpr(*REPORT_COLUMNS, f"{proposal_expr} AS proposal")
        .selectExpr("*", f"{json.parse_json_strict('proposal')} AS _json")
        .selectExpr(
            "*",
            f"transform({json.elements('_json', '$.partitions')}, {parse_entry}) AS entries",
        )
        .selectExpr("*", f"{once(problem_expr)} AS problem")
        .selectExpr(
            *REPORT_COLUMNS,
            "proposal",
            "problem",
            f"{once(f'if(problem IS NULL, {deduplicated_expr}, NULL)')} AS partitions",
        )
    )


def filter_invalid_plans(plans: DataFrame) -> DataFrame:
    """Return the plan reports without a valid proposal, each with its ``problem``."""
    return plans.filter("problem IS NOT NULL").selectExpr(*REPORT_COLUMNS, "problem")


def explode_plan_partitions(plans: DataFrame) -> DataFrame:
    """Return one row per valid plan and partition, with ``replicas`` and ``log_dirs``."""
    return plans.selectExpr(
        "* EXCEPT (proposal, problem, partitions)", "inline(partitions)"
    ).drop("place")
