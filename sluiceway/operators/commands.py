"""Build blocklists and banned-word lists from block and word commands.

Each command is normalized to an ``active`` flag: true adds a member to a list and false removes it.
The record key identifies the list. Conflicts are resolved as last-write-wins by arrival order; the
client's ``sent_at`` is stored but does not affect the result. ``effective_at`` is the time from which
a command applies to messages, or null if it applies to all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.sql import literal, literals, struct_of
from sluiceway.functions.text import as_text, lower_case
from sluiceway.operators.keyed import last_by_key
from sluiceway.operators.ordered import (
    Ordering,
    build_balanced_ordering,
    previous_value,
    running_sum,
    with_window_aggregates,
    time_bucket,
)
from sluiceway.schemas import TOPIC_ORDER

# The (add, remove) verbs for each list type, and the key of the word list used for moderation.
BLOCK_VERBS = ("block", "unblock")
WORD_VERBS = ("add", "remove")
GLOBAL_LIST = "global"

BLOCK_KEY = ("owner", "blocked_id")
WORD_KEY = ("list_key", "word_key")
COMMAND_ORDER = ("effective_at", *TOPIC_ORDER)

_COMMON_SCHEMA = """active BOOLEAN, sent_at BIGINT, effective_at TIMESTAMP, appended_at TIMESTAMP,
    partition_no INT, log_offset BIGINT"""
BLOCK_COMMAND_SCHEMA = f"owner STRING, blocked_id STRING, {_COMMON_SCHEMA}"
WORD_COMMAND_SCHEMA = f"list_key STRING, word_key STRING, word STRING, {_COMMON_SCHEMA}"

_RECORD_KEY_EXPR = f"coalesce({as_text('record_key')}, '')"


def block_commands(actions: DataFrame, clock: str = "appended_at") -> DataFrame:
    """Convert block actions with a known verb to commands; ``clock`` is the effective-time column."""
    member_exprs = (
        f"{_RECORD_KEY_EXPR} AS owner",
        "coalesce(blocked_id, '') AS blocked_id",
    )
    return _commands(actions, BLOCK_VERBS, clock, *member_exprs)


def word_commands(actions: DataFrame, clock: str = "appended_at") -> DataFrame:
    """Convert word actions with a known verb to commands. Word keys are lowercased, not trimmed."""
    return _commands(
        actions,
        WORD_VERBS,
        clock,
        f"{_RECORD_KEY_EXPR} AS list_key",
        f"coalesce({lower_case('word')}, '') AS word_key",
        "coalesce(word, '') AS word",
    )


def _commands(
    actions: DataFrame, verbs: tuple[str, str], clock: str, *member_exprs: str
) -> DataFrame:
    return actions.filter(f"action IN ({literals(verbs)})").selectExpr(
        *member_exprs,
        f"action = {literal(verbs[0])} AS active",
        "coalesce(sent_at, 0) AS sent_at",
        f"{clock} AS effective_at",
        *TOPIC_ORDER,
    )


def filter_global_word_commands(commands: DataFrame) -> DataFrame:
    """Return the commands for the global word list used for moderation."""
    return commands.filter(f"list_key = {literal(GLOBAL_LIST)}")


def as_initial_commands(commands: DataFrame) -> DataFrame:
    """Set ``effective_at`` to null so the commands apply to all messages and precede all others."""
    return commands.withColumn("effective_at", expr("CAST(NULL AS TIMESTAMP)"))


def deciding_blocks(commands: DataFrame) -> DataFrame:
    """Return the latest block command per owner and blocked id, including unblocks."""
    return last_by_key(commands, BLOCK_KEY, COMMAND_ORDER)


def deciding_words(commands: DataFrame) -> DataFrame:
    """Return the latest word command per list and word, including removals."""
    return last_by_key(commands, WORD_KEY, COMMAND_ORDER)


def get_active_blocks(commands: DataFrame) -> DataFrame:
    """Return the blocks that are active after applying all commands."""
    return deciding_blocks(commands).filter("active")


def get_banned_words(commands: DataFrame) -> DataFrame:
    """Return the entries in the global word list after applying all commands."""
    return deciding_words(filter_global_word_commands(commands)).filter("active")


def command_ordering(*keys: str) -> Ordering:
    """Return an ordering that partitions commands by ``keys`` and sorts them in log order."""
    return Ordering(keys, TOPIC_ORDER, time_bucket("appended_at"))


def with_delta(commands: DataFrame, *key_columns: str) -> DataFrame:
    """Add ``delta``: 1 for adding an absent member, -1 for removing an existing one, else 0."""
    member_ordering = build_balanced_ordering(commands, key_columns, TOPIC_ORDER)
    with_previous = with_window_aggregates(
        commands, member_ordering, was_active=previous_value("active")
    )
    return with_previous.selectExpr(
        "* EXCEPT (was_active)",
        "int(active) - int(coalesce(was_active, false)) AS delta",
    )


def validate_actions(block_actions: DataFrame, word_actions: DataFrame) -> DataFrame:
    """Union block and word actions, adding their ``kind``, a ``valid`` flag and a ``finding``."""

    def validate(
        actions: DataFrame,
        kind: str,
        verbs: tuple[str, str],
        expected_key: str,
        mismatch_code: str,
    ):
        return actions.fillna("").selectExpr(
            f"'{kind}' AS kind",
            "*",
            f"action IN ({literals(verbs)}) AS valid",
            f"""CASE WHEN NOT valid THEN 'unknown_verb'
                WHEN record_key != {expected_key} THEN '{mismatch_code}' ELSE 'ok' END AS finding""",
        )

    blocks = validate(
        block_actions, "block", BLOCK_VERBS, "blocker_id", "owner_mismatch"
    )
    words = validate(
        word_actions, "word", WORD_VERBS, literal(GLOBAL_LIST), "unread_key"
    )
    return blocks.unionByName(words, allowMissingColumns=True)


def compute_list_sizes(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Compute each command's ``delta`` and the resulting size of its list."""
    common_columns = ("active", *TOPIC_ORDER)
    commands = blocks.selectExpr(
        "'block' AS kind", "owner AS list_key", "blocked_id AS member", *common_columns
    ).unionByName(
        words.selectExpr(
            "'word' AS kind", "list_key", "word_key AS member", *common_columns
        )
    )
    deltas = with_delta(commands, "kind", "list_key", "member")
    list_ordering = build_balanced_ordering(commands, ["kind", "list_key"], TOPIC_ORDER)
    sizes = with_window_aggregates(
        deltas, list_ordering, list_size=running_sum("delta")
    )
    return sizes.selectExpr(
        "kind", "partition_no", "log_offset", "list_key", "delta", "list_size"
    )


def count_blocked_users(users: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count active blocks for each ``user_id`` and list owner. ``users`` may have duplicate ids."""
    latest_blocks = deciding_blocks(blocks).selectExpr("owner AS user_id", "active")
    return (
        users.unionByName(latest_blocks, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            expr("count_if(active) AS blocked_count"),
            expr("count(active) > 0 AS has_list"),
        )
    )


def find_clock_conflicts(blocks: DataFrame) -> DataFrame:
    """Find (owner, blocked_id) pairs whose last action differs by client time and arrival order."""
    block, unblock = map(literal, BLOCK_VERBS)
    action_struct = f"struct(if(active, {block}, {unblock}) AS action, sent_at)"
    latest_actions = blocks.groupBy(*BLOCK_KEY).agg(
        expr(f"max_by({action_struct}, {struct_of(TOPIC_ORDER)}) AS arrival"),
        expr(
            f"max_by({action_struct}, {struct_of(['sent_at', *TOPIC_ORDER])}) AS clock"
        ),
    )
    return latest_actions.filter("arrival.action != clock.action").selectExpr(
        *BLOCK_KEY,
        "arrival.action AS arrival_action",
        "arrival.sent_at AS arrival_sent_at",
        "clock.action AS clock_action",
        "clock.sent_at AS clock_sent_at",
    )
