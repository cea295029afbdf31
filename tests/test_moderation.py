"""Tests for moderation rules. All chat messages are synthetic."""

import json

import pytest

from sluiceway.operators import commands, masking, moderation
from sluiceway.operators.list_documents import BLOCK_LIST, decode_lists
from sluiceway.operators.masking import Dictionary
from sluiceway.plans import inputs, lists, moderation_sql
from sluiceway.plans import moderation as jobs
from tests.chat_model import make_word_command, block, message
from tests.comparing import assert_matches_sql
from tests.rows import at, make_df, with_log_metadata, record, values, write_archive


def word_action(word, action="add", key="global", **overrides) -> dict:
    return {"record_key": key, "word": word, "action": action, **overrides}


def block_action(owner, blocked_id, action="block", **overrides) -> dict:
    return {
        "record_key": owner,
        "blocked_id": blocked_id,
        "action": action,
        **overrides,
    }


def make_dictionary(spark, actions: list[dict], **limits) -> Dictionary:
    return Dictionary(
        commands.word_commands(
            make_df(spark, "word_actions", with_log_metadata(actions))
        ),
        **limits,
    )


def masked(spark, dictionary: Dictionary, messages: list[dict]) -> list[str]:
    messages_df = moderation.clean_messages(
        make_df(spark, "chat_messages", with_log_metadata(messages))
    )
    return [
        text for _, text in values(dictionary.mask(messages_df), "log_offset", "masked")
    ]


@pytest.mark.parametrize("inline_commands", [masking.INLINE_COMMANDS, 0])
def test_masking_rules(spark, inline_commands):
    entries = ["Mud", "грязь", "dirt!", "wet clay", ""]
    cases = {
        "MUD!": "****",
        '"mud",': "******",
        "(mud) muddy mud's": "(mud) muddy mud's",
        "Грязь": "**********",
        "\tin\t\tmud\nnow\n": "in *** now",
        "\tin\t\tsand\n": "\tin\t\tsand\n",
        "dirt!": "dirt!",
        "wet clay": "wet clay",
        "so ?! yes": "so ** yes",
        "sand": "sand",
        "": "",
    }
    actions = [word_action(entry) for entry in entries]
    actions += [word_action("sand", key="other"), word_action("sand", action="ADD")]
    dictionary = make_dictionary(spark, actions, inline_commands=inline_commands)
    assert dictionary.is_inline == bool(inline_commands)
    messages = [{"content": content, "appended_at": at(99)} for content in cases]
    assert masked(spark, dictionary, messages) == list(cases.values())


def test_masking_applies_word_commands_as_of_message_timestamp(spark):
    actions = [
        word_action("mud", appended_at=at(10)),
        word_action("MUD", "remove", appended_at=at(20)),
        word_action("mud", appended_at=at(30)),
        word_action("mud", "remove", appended_at=at(30)),
    ]
    messages = [
        {"content": "mud", "appended_at": at(second)}
        for second in (9.999999, 10, 19, 20, 30)
    ]
    assert (
        masked(spark, make_dictionary(spark, actions), messages)
        == "mud *** *** mud mud".split()
    )


def test_long_and_frequently_toggled_words_stay_inline_within_byte_limit(
    spark, monkeypatch
):
    toggles = [word_action("mud"), word_action("mud", "remove")] * 300
    actions = [*toggles, word_action("m" * 5_000)]
    messages = [
        {"content": "mud", "appended_at": at(second)} for second in (0, 299, 598, 599)
    ]
    messages.append({"content": "m" * 5_000, "appended_at": at(9_999)})
    for byte_limit, is_inline in [(masking.INLINE_BYTES, True), (5_000, False)]:
        monkeypatch.setattr(masking, "INLINE_BYTES", byte_limit)
        dictionary = make_dictionary(spark, actions)
        assert dictionary.is_inline == is_inline
        assert masked(spark, dictionary, messages) == [
            "***",
            "mud",
            "***",
            "mud",
            "*" * 5_000,
        ]


def test_join_based_dictionary_matches_sql_on_edge_cases(spark, odd_dir):
    moderated_df = moderation.moderate(
        inputs.read_messages(spark, odd_dir),
        inputs.read_blocks(spark, odd_dir),
        Dictionary(inputs.read_words(spark, odd_dir), inline_commands=5),
    )
    delivered_df = moderation.select_deliveries(moderated_df).drop("appended_at")
    assert_matches_sql(delivered_df, odd_dir, moderation_sql.MODERATE_HISTORY)


def test_block_state_uses_last_valid_action_in_arrival_order_per_record_key(
    spark, tmp_path
):
    actions = [
        block_action("ann", "by_arrival", sent_at=200),
        block_action("ann", "by_arrival", "unblock", sent_at=100),
        block_action("ann", "twice", sent_at=100),
        block_action("ann", "twice", sent_at=200),
        block_action("ann", "twice", "UNBLOCK"),
        block_action("bo", "stated", blocker_id="cy"),
        block_action("dee", "nobody", "unblock"),
        block_action("eve", "nobody", "mute"),
    ]
    archive = write_archive(tmp_path, block_actions=with_log_metadata(actions))
    assert values(lists.block_state(spark, archive)) == [
        ("ann", "twice", 200),
        ("bo", "stated", 0),
    ]
    assert values(lists.blocked_counts(spark, archive)) == [
        ("ann", 1, True),
        ("bo", 1, True),
        ("dee", 0, True),
        ("eve", 0, False),
    ]
    lists.block_lists(spark, archive, str(tmp_path / "out"))
    stored_lists = dict(values(spark.read.parquet(str(tmp_path / "out/lists"))))
    assert json.loads(stored_lists[b"ann"]) == {
        "users": {"twice": {"user_id": "twice", "timestamp": 200}}
    }
    assert json.loads(stored_lists[b"dee"]) == {"users": {}}


def test_stored_list_with_missing_map_decodes_as_empty(spark):
    rows = [(b"a", b'{"users":null}'), (b"b", b"{}"), (b"c", None)]
    decoded_df = decode_lists(
        make_df(spark, "record_key BINARY, record_value BINARY", rows), BLOCK_LIST
    )
    assert values(decoded_df) == [("a", 0, ""), ("b", 0, ""), ("c", 0, "")]


def test_block_is_one_way_and_applies_until_unblock(spark, tmp_path):
    def make_message_row(sender, recipient, second) -> dict:
        return {"sender": sender, "recipient": recipient, "appended_at": at(second)}

    archive = write_archive(
        tmp_path,
        block_actions=with_log_metadata(
            [
                block_action("ann", "bo", appended_at=at(100)),
                block_action("ann", "bo", "unblock", appended_at=at(9_000)),
            ]
        ),
        chat_messages=with_log_metadata(
            [
                make_message_row("bo", "ann", second)
                for second in (99, 100, 5_000, 9_000)
            ]
            + [
                make_message_row("ann", "bo", 5_000),
                make_message_row("Bo", "ann", 5_000),
            ]
        ),
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        jobs.moderate_history(spark, archive, output_dir)
        delivered_df = spark.read.parquet(f"{output_dir}/delivered")
        assert values(delivered_df, "log_offset") == [(0,), (3,), (4,), (5,)]


def test_catch_up_orders_raw_commands_after_archived_commands(spark, tmp_path):
    backlog = [
        message("bo", "ann", "one"),
        block("ann", "bo", "unblock"),
        message("bo", "ann", "mud"),
        make_word_command("mud", "remove"),
        message("bo", "ann", "mud"),
        record("messages", "bo", b"{"),
    ]
    archive = write_archive(
        tmp_path,
        block_actions=with_log_metadata(
            [block_action("ann", "bo", appended_at=at(9_000))]
        ),
        word_actions=with_log_metadata([word_action("mud", appended_at=at(9_000))]),
        topic_records=with_log_metadata(backlog),
    )
    output_dir = str(tmp_path / "out")
    moderated_df = jobs.moderation_catch_up(spark, archive, output_dir)
    assert values(moderated_df, "log_offset", "content") == [
        (0, None),
        (2, "***"),
        (4, "mud"),
    ]

    def read_output(name: str, *columns: str) -> list[tuple]:
        return values(spark.read.parquet(f"{output_dir}/{name}"), *columns)

    assert read_output("topics", "log_offset", "record_key") == [
        (0, b"ann"),
        (1, b"ann"),
    ]
    assert read_output("quarantine", "log_offset", "reason") == [(5, "not_json")]
    assert (
        read_output("blocks", "active") == read_output("words", "active") == [(False,)]
    )

    next_archive = write_archive(
        tmp_path / "later",
        block_actions=with_log_metadata([block_action("ann", "bo")]),
        topic_records=with_log_metadata([message("bo", "ann", "mud")]),
    )
    resumed_df = jobs.moderation_catch_up(spark, next_archive, rules_dir=output_dir)
    assert values(resumed_df, "content") == [("mud",)]
