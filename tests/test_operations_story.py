"""Test operations jobs against hand-computed results.

The inputs are synthetic logs, metric samples and admin reports for a small cluster.
"""

import json

import pytest

from sluiceway.catalog import get_jobs
from sluiceway.operators.admin_reports import PROPOSAL_HEADING
from tests.rows import at, record, seconds_since_start, values, write_archive
from tests.side_by_side import selected, started
from tests.test_clusters import line, reports
from tests.test_metrics import make_rule_rows, sample


def event(
    offset: int,
    appended_second: int,
    event_id: int,
    created_second: int,
    partition_no: int = 0,
) -> dict:
    payload = {
        "id": event_id,
        "timestamp": f"2025-03-09T00:00:{created_second:02}Z",
        "source": "till",
    }
    log_metadata = {
        "partition_no": partition_no,
        "log_offset": offset,
        "appended_at": at(appended_second),
    }
    return record("app-events", f"key-{event_id}", payload) | log_metadata


def make_receipt(offset: int, second: int, member_id: str) -> tuple:
    return offset, 0, "app-events", "single-reader", member_id, at(second)


def task(kind: str, task_id: int, attribute: str, value: str, second: int) -> dict:
    properties = f"type=task-{kind}-metrics, connector=pump, task={task_id}"
    return sample(properties, attribute, value, second, "mq.connect")


def make_describe_report(*partitions: tuple) -> tuple[str, str]:
    return "describe", "\n".join(
        line(partition_no, *fields) for partition_no, fields in enumerate(partitions)
    )


# Event 3 is lost, event 2 is resent to another partition, and the producer restarts.
RECORDS = [
    event(0, 0, 1, 0),
    event(1, 1, 2, 1),
    event(5, 2, 4, 2),
    event(6, 3_700, 1, 9),
]
RECORDS += [event(0, 30, 2, 1, partition_no=1)]
RECEIPTS = [
    make_receipt(0, 5, "a"),
    make_receipt(3, 6, "a"),
    make_receipt(5, 7, "a"),
    make_receipt(5, 9, "b"),
]
SAMPLES = [
    task("state", 0, "status", "running", 0),
    task("state", 1, "status", "running", 0),
    task("state", 1, "status", "failed", 5),
    *(
        task("source", 0, "poll-total", n, s)
        for n, s in [("100", 0), ("190", 5), ("30", 20)]
    ),
]
PROPOSAL = {
    "partitions": [
        {"topic": "t", "partition": partition_no, "replicas": replicas}
        for partition_no, replicas in [(0, [2, 1]), (1, [3, 1]), (7, [1])]
    ]
}
# In order: initial state, reassignment plan, after reassignment, broker 1 down, broker 1 back up.
REPORTS = reports(
    make_describe_report((1, "1,2", "1,2"), (2, "2,3", "2,3")),
    ("plan", f"{PROPOSAL_HEADING}\n{json.dumps(PROPOSAL)}"),
    make_describe_report((1, "2,1", "2,1"), (3, "1,3", "1,3")),
    make_describe_report((2, "2,1", "2"), (3, "1,3", "3")),
    make_describe_report((2, "2,1", "1,2"), (3, "1,3", "3")),
)
EXPECTED = {
    "topic_head": (
        ["head_no", "partition_no", "log_offset"],
        [(1, 0, 0), (2, 1, 0), (3, 0, 1), (4, 0, 5), (5, 0, 6)],
    ),
    "drop_redeliveries": (["log_offset", "copies"], [(0, 1), (1, 2), (5, 1), (6, 1)]),
    "key_placement_audit": (["*"], [("app-events", 5, 0, 3, 1, 2, 0.4)]),
    "consumer_positions": (
        ["handled", "next_offset", "end_offset", "backlog"],
        [(3, 6, 7, 1)],
    ),
    "delivery_diff": (
        ["log_offset", "finding"],
        [(0, "unread"), (1, "skipped"), (3, "extra"), (5, "repeated"), (6, "unread")],
    ),
    "consumer_lag_history": (
        [seconds_since_start("hour_start"), "appended", "next_offset", "backlog"],
        [(0, 3, 6, 0), (3_600, 1, 6, 1)],
    ),
    "reader_handovers": (["new_member", "rewound", "pause_ms"], [("b", 1, 2000)]),
    "producer_runs": (
        ["run_no", "first_id", "last_id", "event_count", "lost", "resent"],
        [(1, 1, 4, 3, 1, 1), (2, 1, 1, 1, 0, 0)],
    ),
    "event_fan_out_stream": (
        ["reader", "partition_no", "handled", "pending"],
        [
            ("batch", 0, 0, 4),
            ("batch", 1, 0, 1),
            ("single", 0, 4, 0),
            ("single", 1, 1, 0),
        ],
    ),
    "delivery_deadline_stream": (
        ["partition_no", "log_offset"],
        [(0, 1), (0, 6), (1, 0)],
    ),
    "connector_dashboard": (
        ["* EXCEPT (minute_start)"],
        [("pump", 1, 1, 0, 2.0, None)],
    ),
    "task_status_counts": (["status", "tasks"], [("failed", 1), ("running", 1)]),
    "scrape_gaps": ([seconds_since_start("last_seen"), "missed"], [(5, 2)]),
    "metric_rollups": (
        ["metric", "samples", "max_value", "latest_value"],
        [("polls", 3, 190, 30)],
    ),
    "verify_assignment": (
        ["partition_no", "snapshot_report", "status"],
        [(0, 2, "done"), (1, 2, "reordered"), (7, 2, "missing")],
    ),
    "reassignment_impact": (
        ["broker", "copies_in", "copies_out", "preferred_before", "preferred_after"],
        [(1, 1, 0, 1, 0), (2, 0, 1, 1, 1), (3, 0, 0, 0, 1)],
    ),
    "under_replicated": (
        ["report_id", "partition_no", "out_of_sync"],
        [(3, 0, "1"), (3, 1, "1"), (4, 1, "1")],
    ),
    "broker_load": (
        ["report_id", "broker", "leaders"],
        [
            (report_id, broker, count)
            for report_id, leader_counts in {
                0: (1, 1, 0),
                2: (1, 0, 1),
                3: (0, 1, 1),
                4: (0, 1, 1),
            }.items()
            for broker, count in enumerate(leader_counts, 1)
        ],
    ),
    "partition_changes": (
        [
            "report_id",
            "partition_no",
            "new_leader",
            "replicas_changed",
            "isr_lost",
            "isr_gained",
        ],
        [
            (2, 0, 1, True, "", ""),
            (2, 1, 3, True, "2", "1"),
            (3, 0, 2, False, "1", ""),
            (3, 1, 3, False, "1", ""),
            (4, 0, 2, False, "", "1"),
        ],
    ),
    "under_replication_episodes": (
        ["partition_no", "snapshots", "recovery_seconds"],
        [(0, 1, 5_000), (1, 2, None)],
    ),
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("operations"),
        topic_records=RECORDS,
        consumer_receipts=RECEIPTS,
        metric_samples=SAMPLES,
        metric_rules=make_rule_rows({"pattern": "poll-total", "metric_name": "polls"}),
        admin_reports=REPORTS,
    )


@pytest.fixture(scope="module")
def results(request, spark, archive):
    def run_job(name: str) -> list[tuple]:
        return values(get_jobs()[name](spark, archive), *EXPECTED[name][0])

    with started(run_job, selected(request, "name")) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[(name,)].result() == EXPECTED[name][1]
