"""Mask the words that were banned as of each message's arrival time."""

import zlib
from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.arrays import count_at_most
from sluiceway.functions.sql import constant
from sluiceway.functions.text import normalized_tokens, mask_token, tokens
from sluiceway.operators.commands import filter_global_word_commands
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.ordered import Ordering, as_of_join, time_bucket
from sluiceway.schemas import TOPIC_ORDER

# Limits for inlining the history in the query plan: command count and total word size in bytes.
INLINE_COMMANDS = 20_000
INLINE_BYTES = 2_560_000

_FORMS = normalized_tokens("content")
_ALWAYS = -(2**63)
_MESSAGE_KEY = ("partition_no", "log_offset")


class Dictionary:
    """Change history of the global banned-word dictionary, used to mask messages.

    A history within the inline limits is embedded in the query plan as a hash table, making masking
    a shuffle-free projection. A larger history is joined to the message tokens, with the same
    result. The size is checked once at construction, so an instance can be reused across batches.
    """

    def __init__(
        self, word_commands: DataFrame, inline_commands: int = INLINE_COMMANDS
    ):
        self._commands = filter_global_word_commands(word_commands)
        self._switches = _collect_toggle_times(self._commands, inline_commands)

    @property
    def is_inline(self) -> bool:
        """Whether the dictionary is small enough to inline in the query plan."""
        return self._switches is not None

    def mask(self, messages: DataFrame) -> DataFrame:
        """Add ``masked``: ``content`` with words banned as of ``appended_at`` masked by asterisks.

        ``hit_words`` holds the normalized form of each masked token, and ``hits`` their count.
        Content with a match is rejoined with single spaces; other content is unchanged.
        """
        marked = (
            self._mark_inline(messages)
            if self.is_inline
            else self._mark_by_join(messages)
        )
        mask_lambda = f"(token, hit) -> if(hit IS NULL, token, {mask_token('token')})"
        masked_content = (
            f"array_join(zip_with({tokens('content')}, _marks, {mask_lambda}), ' ')"
        )
        return marked.selectExpr(
            "* EXCEPT (_marks)",
            "coalesce(array_compact(_marks), array()) AS hit_words",
            "bigint(size(hit_words)) AS hits",
            f"if(hits = 0, content, {masked_content}) AS masked",
        )

    def _mark_inline(self, messages: DataFrame) -> DataFrame:
        """Add ``_marks``: each token's normalized form if it was banned, otherwise null."""
        bucket_count = 2 ** len(self._switches).bit_length()
        buckets: list[dict[str, list[list[int]]]] = [{} for _ in range(bucket_count)]
        for word, times in self._switches.items():
            buckets[zlib.crc32(word.encode()) & (bucket_count - 1)][word] = [times]
        # Spark map lookups are linear scans, so use many small maps instead of one. A word's
        # timestamps are wrapped in a list so ``transform`` searches them only if the word is found.
        hash_table = constant(buckets, "ARRAY<MAP<STRING, ARRAY<ARRAY<BIGINT>>>>")
        entry = f"try_element_at({hash_table}[int(crc32(binary(form)) & {bucket_count - 1})], form)"
        max_toggles = max(map(len, self._switches.values()), default=0)
        toggle_count = count_at_most("times", "unix_micros(appended_at)", max_toggles)
        mark_lambda = f"form -> if((transform({entry}, times -> {toggle_count})[0] & 1) = 1, form, NULL)"
        return messages.selectExpr("*", f"transform({_FORMS}, {mark_lambda}) AS _marks")

    def _mark_by_join(self, messages: DataFrame) -> DataFrame:
        """Add ``_marks`` like ``_mark_inline``, using joins to support any dictionary size.

        Messages must be unique by (partition_no, log_offset). They are scanned twice: once to
        materialize the tokens that were ever banned, and once for masking.
        """
        message_tokens = messages.selectExpr(
            *_MESSAGE_KEY,
            "appended_at AS effective_at",
            f"explode(array_distinct({_FORMS})) AS word_key",
        )
        vocabulary = self._commands.filter("active").select("word_key").distinct()
        hits = materialize(
            lookup_join(message_tokens, vocabulary, ["word_key"], "left_semi"), "tokens"
        )
        # Skip the as-of join if every command is a ban that has always been in effect.
        if not self._commands.filter(
            "effective_at IS NOT NULL OR NOT active"
        ).isEmpty():
            ordering = Ordering(
                ["word_key"], ["effective_at"], time_bucket("effective_at")
            )
            hits_with_status = as_of_join(
                hits,
                self._commands,
                ordering,
                "active",
                salt="log_offset",
                ties=TOPIC_ORDER,
            )
            hits = materialize(hits_with_status.filter("active"), "banned-tokens")
        banned = hits.groupBy(*_MESSAGE_KEY).agg(
            expr("collect_list(word_key) AS _banned")
        )
        mark_lambda = "form -> if(array_contains(_banned, form), form, NULL)"
        joined = lookup_join(messages, banned, _MESSAGE_KEY, "left")
        return joined.selectExpr(
            "* EXCEPT (_banned)", f"transform({_FORMS}, {mark_lambda}) AS _marks"
        )


def _collect_toggle_times(
    commands: DataFrame, max_commands: int
) -> dict[str, list[int]] | None:
    """Collect each word's alternating ban and unban timestamps, in epoch microseconds.

    Return None if the history exceeds an inline limit. The limits also bound how much data is
    collected to the driver.
    """

    def collect_commands(max_word_bytes: int) -> list[Row]:
        return commands.selectExpr(
            f"coalesce(unix_micros(effective_at), {_ALWAYS}) AS effective",
            "unix_micros(appended_at)",
            "partition_no",
            "log_offset",
            f"if(octet_length(word_key) <= {max_word_bytes}, word_key, NULL) AS word_key",
            "octet_length(word_key) AS size",
            "active",
        ).take(max_commands + 1)

    # Collect long words only after confirming that the total size is within the limit.
    rows = collect_commands(INLINE_BYTES // (max_commands + 1))
    if len(rows) > max_commands or sum(command.size for command in rows) > INLINE_BYTES:
        return None
    if any(command.word_key is None for command in rows):
        rows = collect_commands(INLINE_BYTES)
    toggle_times = defaultdict(list)
    for command in sorted(rows):
        times = toggle_times[command.word_key]
        if command.active != (len(times) % 2 == 1):
            times.append(command.effective)
    return {word: times for word, times in toggle_times.items() if times}
