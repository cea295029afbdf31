"""Message moderation: drop, mask or deliver each message unchanged.

Blocking is one-way and matches ids exactly. Only the message content is ever modified.
"""

from pyspark.sql import DataFrame

from sluiceway.functions.times import MINUTE
from sluiceway.operators import codec
from sluiceway.operators.commands import get_active_blocks
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.masking import Dictionary
from sluiceway.operators.ordered import Ordering, as_of_join, time_bucket
from sluiceway.operators.records import (
    SOURCE_COORDINATES,
    assign_offsets_in_source_order,
)
from sluiceway.payloads import MESSAGE
from sluiceway.schemas import TOPIC_ORDER

PAIR_KEY = ("recipient", "sender")
# Messages between two users arrive in bursts, and a bucket of this length usually covers one.
PAIR_BUCKET_SECONDS = 10 * MINUTE
PAIR_ORDERING = Ordering(
    PAIR_KEY, ["effective_at"], time_bucket("effective_at", PAIR_BUCKET_SECONDS)
)


def clean_messages(messages: DataFrame) -> DataFrame:
    """Select the moderation columns, filling null strings with '' and null ``sent_at`` with 0."""
    text_columns = [
        f"coalesce({name}, '') AS {name}"
        for name in ("id", "sender", "recipient", "content")
    ]
    return messages.selectExpr(
        *TOPIC_ORDER, *text_columns, "coalesce(sent_at, 0) AS sent_at"
    )


def filter_addressed_messages(messages: DataFrame) -> DataFrame:
    """Keep messages that have both a sender and a recipient."""
    return messages.filter("sender != '' AND recipient != ''")


def key_blocks_by_pair(blocks: DataFrame) -> DataFrame:
    """Rename the block command columns to match the (recipient, sender) join key."""
    return blocks.selectExpr(
        "owner AS recipient", "blocked_id AS sender", "* EXCEPT (owner, blocked_id)"
    )


def get_blocked_pairs(blocks: DataFrame) -> DataFrame:
    """Return (recipient, sender, blocked_at) for each block still active after all commands."""
    return key_blocks_by_pair(get_active_blocks(blocks)).selectExpr(
        *PAIR_KEY, "appended_at AS blocked_at"
    )


def drop_blocked(messages: DataFrame, blocked_pairs: DataFrame) -> DataFrame:
    """Drop messages whose (recipient, sender) pair is in ``blocked_pairs``."""
    return lookup_join(messages, blocked_pairs, PAIR_KEY, "left_anti")


def select_blocked(messages: DataFrame, blocked_pairs: DataFrame) -> DataFrame:
    """Return the messages that ``drop_blocked`` removes, each with the block's ``blocked_at``."""
    return lookup_join(messages, blocked_pairs, PAIR_KEY)


def join_commands_as_of(
    messages: DataFrame,
    pair_commands: DataFrame,
    value_column: str,
    ordering: Ordering = PAIR_ORDERING,
) -> DataFrame:
    """Add ``value_column`` from the pair's latest command as of each message's arrival, if any."""
    timestamped = messages.selectExpr("*", "appended_at AS effective_at")
    joined = as_of_join(
        timestamped,
        pair_commands,
        ordering,
        value_column,
        salt="log_offset",
        ties=TOPIC_ORDER,
    )
    return joined.drop("effective_at")


def with_dropped(
    messages: DataFrame, blocks: DataFrame, ordering: Ordering = PAIR_ORDERING
) -> DataFrame:
    """Add ``dropped``: whether the recipient was blocking the sender when the message arrived."""
    joined = join_commands_as_of(
        messages, key_blocks_by_pair(blocks), "active", ordering
    )
    return joined.selectExpr("* EXCEPT (active)", "active IS TRUE AS dropped")


def moderate(
    messages: DataFrame,
    blocks: DataFrame,
    dictionary: Dictionary,
    ordering: Ordering = PAIR_ORDERING,
) -> DataFrame:
    """Moderate each message using the commands effective at or before its arrival.

    Adds ``dropped``, ``masked`` (the delivered text, null if dropped), the matched ``hit_words``,
    their count ``hits``, and ``outcome`` (dropped, masked or clean). Masking runs before the
    shuffle, so no text is shuffled if the caller needs only the counts. The buckets of ``ordering``
    control partitioning and do not affect the result.
    """
    return with_dropped(dictionary.mask(messages), blocks, ordering).selectExpr(
        "* EXCEPT (masked, hit_words, hits)",
        "if(dropped, NULL, masked) AS masked",
        "if(dropped, array(), hit_words) AS hit_words",
        "if(dropped, 0, hits) AS hits",
        "CASE WHEN dropped THEN 'dropped' WHEN hits > 0 THEN 'masked' ELSE 'clean' END AS outcome",
    )


def select_deliveries(verdicts: DataFrame) -> DataFrame:
    """Return the delivered messages with their masked content, keyed by recipient."""
    return verdicts.filter("NOT dropped").selectExpr(
        *TOPIC_ORDER,
        "recipient AS record_key",
        "id",
        "sender",
        "recipient",
        "masked AS content",
        "sent_at",
        "hits",
    )


def encode_deliveries(
    verdicts: DataFrame, topic: str, num_partitions: int, first_offset: int = 0
) -> DataFrame:
    """Encode deliveries as JSON records for ``topic``, preserving arrival order per recipient."""
    records = codec.encode(
        select_deliveries(verdicts), topic, "record_key", MESSAGE, SOURCE_COORDINATES
    )
    return assign_offsets_in_source_order(
        records, {topic: num_partitions}, first_offset
    )
