"""Tests for cluster audits, using synthetic admin reports."""

import json

from sluiceway.operators import admin_reports
from sluiceway.operators.admin_reports import PROPOSAL_HEADING
from sluiceway.plans import clusters
from tests.rows import at, make_df, values, write_archive


def line(partition: int | str, leader: int | str, replicas: str, isr: str) -> str:
    return f"\tTopic: t\tPartition: {partition}\tLeader: {leader}\tReplicas: {replicas}\tIsr: {isr}"


def reports(*kinds_and_bodies: tuple[str, str | None]) -> list[tuple]:
    return [
        (report_id, "east", at(report_id * 5_000), kind, body)
        for report_id, (kind, body) in enumerate(kinds_and_bodies)
    ]


def test_parser_skips_malformed_lines_and_keeps_first_per_partition(spark):
    lines = [
        line(0, 1, "1,2", "2,1"),
        line(0, 2, "9", "9"),
        line(1, "none", "2147483647", ""),
        line(2, 1, "2147483648", "1"),
        line(3, 1, "1,", "1"),
        line(4, -2, "1", "1"),
        line(5, 1, "1", "1 Elr: 2"),
        "# " + line(6, 1, "1", "1"),
    ]
    df = make_df(spark, "admin_reports", reports(("describe", "\r\n".join(lines))))
    partitions = admin_reports.explode_snapshot_partitions(
        admin_reports.parse_descriptions(df)
    )
    assert values(partitions, "partition_no", "leader", "replicas", "isr") == [
        (0, 1, [1, 2], [2, 1]),
        (1, None, [2**31 - 1], []),
    ]


def test_outage_ends_before_broker_fully_recovers(spark, tmp_path):
    phases = [
        [line(0, 1, "1,2", "1,2"), line(1, 1, "1", "1")],
        [line(0, 2, "1,2", "2"), line(1, -1, "1", "")],
        ["the request timed out"],
        [line(0, 2, "1,2", "2"), line(1, -1, "1", "")],
        [line(0, 2, "1,2", "2"), line(1, 1, "1", "1")],
        [line(0, 2, "1,2", "2,1"), line(1, 1, "1", "1")],
    ]
    rows = reports(*(("describe", "\n".join(phase)) for phase in phases))
    archive = write_archive(tmp_path, admin_reports=rows)
    outages = clusters.broker_outage_audit(spark, archive, str(tmp_path / "out"))
    assert [tuple(row.values()) for row in outages.toArrow().to_pylist()] == [
        ("east", 1, 1, at(5_000), 2, 1, 1, at(20_000), at(25_000))
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "out/empty_reports")), "report_id"
    ) == [(2,)]


def test_reassignment_audit_stores_valid_proposals_and_reports_errors(spark, tmp_path):
    proposal = {
        "partitions": [{"topic": "t", "partition": 0, "replicas": [2, 1]}],
        "version": 1,
    }
    payloads = [
        json.dumps(proposal),
        "{",
        '{"partitions":[]}',
        '{"partitions":[{"topic":"t"}]}',
    ]
    rows = reports(
        *(("plan", f"{PROPOSAL_HEADING}\n{payload}") for payload in payloads),
        ("plan", None),
    )
    output = tmp_path / "out"
    clusters.reassignment_audit(
        spark, write_archive(tmp_path, admin_reports=rows), str(output)
    )
    stored = [
        json.loads(row.value)
        for row in spark.read.text(str(output / "proposals")).collect()
    ]
    assert stored == [{"report_id": 0, "proposal": proposal}]
    assert values(
        spark.read.parquet(str(output / "errors")), "report_id", "problem"
    ) == [
        (1, "not_json"),
        (2, "no_partitions"),
        (3, "bad_entry"),
        (4, "no_proposal"),
    ]
