"""End-to-end job tests on a short synthetic chat with hand-computed expected results."""

from datetime import date

import pytest

from sluiceway import cli
from sluiceway.catalog import get_jobs
from sluiceway.operators import codec
from sluiceway.payloads import MESSAGE
from sluiceway.sources.topics import FileTopics
from tests.rows import at, seconds_since_start, values, write_archive
from tests.side_by_side import selected, started

# One event per second. An event's index is its offset and append time; its client timestamp is
# the negated index.
SCENARIO = [
    ("word", "add", "Mud"),
    ("word", "add", "slime"),
    ("word", "add", "soot"),
    ("ann", "bo", "good  day"),
    ("bo", "ann", "good (mud) day"),
    ("cy", "bo", "good mud!"),
    ("ann", "bo", "no  slime here"),
    ("di", "ann", "MUD mud"),
    ("bo", "block", "cy"),
    ("cy", "bo", "good mud"),
    ("ann", "block", "di"),
    ("di", "ann", "good"),
    ("bo", "unblock", "cy"),
    ("cy", "bo", "sorry"),
    ("word", "remove", "SLIME"),
    ("ann", "bo", "slime again"),
    ("ann", "mute", "bo"),
]
DELIVERED = [
    (3, "good  day"),
    (4, "good (mud) day"),
    (5, "good ****"),
    (6, "no ***** here"),
    (7, "*** ***"),
    (13, "sorry"),
    (15, "slime again"),
]
EXPECTED = {
    "moderate_history": (["log_offset", "content"], DELIVERED),
    "chat_delivery_stream": (["source_offset", "content"], DELIVERED),
    "drop_blocked_asof": (["log_offset"], [(3,), (4,), (5,), (6,), (7,), (13,), (15,)]),
    "drop_blocked_current": (
        ["log_offset"],
        [(3,), (4,), (5,), (6,), (9,), (13,), (15,)],
    ),
    "blocked_messages": (["log_offset", "before_block"], [(7, True), (11, False)]),
    "mask_words_asof": (["sum(hits)", "count(*)"], [(5, 9)]),
    "mask_words_current": (["sum(hits)", "count(*)"], [(4, 9)]),
    "masking_audit": (["log_offset", "words"], [(5, "mud"), (6, "slime"), (7, "mud")]),
    "moderation_daily_report": (["*"], [(date(2025, 3, 9), 9, 2, 3, 4, 4, 4, 3)]),
    "remoderation_diff": (
        ["log_offset", "difference", "content_now"],
        [
            (6, "text_changed", "no  slime here"),
            (7, "now_dropped", None),
            (9, "now_delivered", "good ***"),
        ],
    ),
    "block_history": (
        [
            "owner",
            seconds_since_start("started_at"),
            seconds_since_start("ended_at"),
            "stopped",
        ],
        [("ann", 10, None, 1), ("bo", 8, 12, 1)],
    ),
    "banned_word_hits": (
        ["* EXCEPT (last_hit_at)", seconds_since_start("last_hit_at")],
        [
            ("mud", True, 3, 2, 2, 7),
            ("slime", False, 1, 1, 1, 6),
            ("soot", True, 0, 0, 0, None),
        ],
    ),
    "sender_abuse_ranking": (
        ["place || sender", "blocked_by", "messages", "dropped", "masked"],
        [
            ("1di", 1, 2, 1, 1),
            ("2cy", 0, 3, 1, 1),
            ("3ann", 0, 3, 0, 1),
            ("4bo", 0, 1, 0, 0),
        ],
    ),
    "inbox_latest": (
        ["recipient || place", "int(id)"],
        [
            ("ann1", 7),
            ("ann2", 4),
            ("bo1", 15),
            ("bo2", 13),
            ("bo3", 6),
            ("bo4", 5),
            ("bo5", 3),
        ],
    ),
    "mask_evasions": (["*"], [("(mud)", "mud", 1, 1, 1)]),
    "banned_word_suggestions": (
        ["*"],
        [("good", 1, 4, pytest.approx((1 + 20 * 3 / 11) / 25 / (3 / 11)))],
    ),
    "command_validation": (["count_if(valid)", "max(finding)"], [(7, "unknown_verb")]),
    "word_state": (["*"], [("mud", "Mud", 0), ("soot", "soot", -2)]),
    "word_list": (["*"], [("global", 2, "Mud=0,soot=-2")]),
    "list_size_history": (
        ["log_offset", "list_size"],
        [(0, 1), (1, 2), (2, 3), (8, 1), (10, 1), (12, 0), (14, 2)],
    ),
    "late_command_conflicts": (["*"], [("bo", "cy", "unblock", -12, "block", -8)]),
    "chat_circles": (
        ["*"],
        [("ann", "ann", 2), ("bo", "ann", 2), ("cy", "cy", 1), ("di", "di", 1)],
    ),
    "conversation_sessions_stream": (
        ["user_a", "user_b", seconds_since_start("ended_at"), "from_a", "from_b"],
        [("ann", "bo", 15, 3, 1), ("ann", "di", 11, 0, 2), ("bo", "cy", 13, 0, 3)],
    ),
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    tables = {"chat_messages": [], "block_actions": [], "word_actions": []}
    for offset, (actor, action_or_recipient, payload) in enumerate(SCENARIO):
        row = {
            "partition_no": 0,
            "log_offset": offset,
            "appended_at": at(offset),
            "sent_at": -offset,
        }
        if actor == "word":
            table = "word_actions"
            fields = {"record_key": "global", "word": payload}
        elif action_or_recipient in ("block", "unblock", "mute"):
            table = "block_actions"
            fields = {"blocker_id": actor, "blocked_id": payload}
        else:
            table = "chat_messages"
            fields = {
                "sender": actor,
                "recipient": action_or_recipient,
                "content": payload,
            }
        tables[table].append(
            row
            | {"id": str(offset), "record_key": actor, "action": action_or_recipient}
            | fields
        )
    return write_archive(tmp_path_factory.mktemp("story"), **tables)


@pytest.fixture(scope="module")
def results(request, spark, archive):
    def run_job(name: str) -> list[tuple]:
        return values(get_jobs()[name](spark, archive), *EXPECTED[name][0])

    with started(run_job, selected(request, "name")) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[(name,)].result() == EXPECTED[name][1]


def test_moderation_service_writes_output_topic_exactly_once(spark, archive, tmp_path):
    topics_dir = str(tmp_path / "topics")
    get_jobs()["chat_publish"](spark, archive, str(tmp_path))
    follow_args = [
        "follow",
        "moderation",
        str(tmp_path / "service"),
        "--files",
        topics_dir,
        "--once",
    ]
    cli.main(follow_args)
    # Delete the checkpoint's commit files so that Spark replays the same micro-batch.
    for commit in (tmp_path / "service/progress/commits").iterdir():
        commit.unlink()
    cli.main(follow_args)
    records = FileTopics(spark, topics_dir).read(["filtered_messages"])
    delivered = codec.decode_topic(records, "filtered_messages", MESSAGE)
    assert values(delivered, "int(id)", "content") == DELIVERED
