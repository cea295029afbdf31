"""Streaming jobs that moderate messages as they arrive."""

import zlib
from abc import abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sluiceway.concurrency import run_concurrently
from sluiceway.functions.times import MICROS, utc_time
from sluiceway.operators import codec, commands, moderation
from sluiceway.operators.masking import Dictionary
from sluiceway.operators.ordered import Ordering, use_single_bucket_if_small
from sluiceway.operators.records import (
    FORWARDED_RECORD_SCHEMA,
    OFFSETS_PER_BATCH,
    PARTITION,
    filter_topics,
)
from sluiceway.payloads import CHAT_TOPICS, MESSAGE, ChatTopics
from sluiceway.sources.state import StateTable
from sluiceway.streaming.block_store import (
    is_lookup_complete,
    lookup_blocked_pairs,
    compute_lookup_limit,
)
from sluiceway.streaming.job import Locations, MicroBatchJob
from sluiceway.streaming.lists import BLOCKS, WORDS, ListKind
from sluiceway.streaming.stateful import StatefulJob, union_as_structs

_MESSAGE_SCHEMA = """appended_at TIMESTAMP, partition_no INT, log_offset BIGINT, id STRING,
    sender STRING, recipient STRING, sent_at BIGINT"""
_VERDICT_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, dropped BOOLEAN, masked STRING, hits BIGINT, outcome STRING"
)
_NO_WATERMARK = "CAST(NULL AS TIMESTAMP)"
# Stored commands are compacted whenever parts are merged, so keep a history's part count low.
_HISTORY_PARTS = 4

Forward = Callable[[DataFrame, str], None]


def _select_block_pairs(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("recipient AS owner", "sender AS blocked_id")


class _BaseModerator(MicroBatchJob):
    """Reads messages and commands as one stream, and delivers the messages that pass moderation.

    Every message's outcome goes to ``verdicts``, deliveries to the topic in ``delivered`` and
    undecodable records to ``quarantine``. The rules are stored in ``blocks`` and ``words``.
    The optional ``forward`` callback receives each batch's delivered records at least once, with
    an id that is stable across retries. Any topic backend's ``append`` method can be used.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        topics: ChatTopics,
        partitions: int,
        forward: Forward | None,
        clock: str = "appended_at",
    ):
        super().__init__(spark, locations)
        self._topics = topics
        self._partitions = partitions
        self._forward = forward
        self._clock = clock
        self._stored_dictionary: tuple[int, Dictionary] | None = None
        self.blocks = self._rule_table(BLOCKS)
        self.words = self._rule_table(WORDS)
        self.verdicts = self._output("verdicts", _VERDICT_SCHEMA)
        self.delivered = self._output("topics", FORWARDED_RECORD_SCHEMA, PARTITION)
        self.quarantine = self._quarantine()

    def seed(self, blocks: DataFrame, words: DataFrame) -> None:
        """Seed the rules with existing commands, treated as older than anything in the stream."""
        self.blocks.seed(commands.as_initial_commands(commands.deciding_blocks(blocks)))
        self.words.seed(commands.as_initial_commands(commands.deciding_words(words)))

    @abstractmethod
    def _rule_table(self, kind: ListKind) -> StateTable:
        """Return the state table for commands of the given kind."""

    @abstractmethod
    def _as_stored(self, rules: DataFrame) -> DataFrame:
        """Prepare commands from earlier batches to be applied to this batch's messages."""

    @abstractmethod
    def _timeline(self, messages: DataFrame, new_blocks: DataFrame) -> Ordering:
        """Return the ordering and bucketing for a batch's block lookup."""

    def _decode(self, records: DataFrame, *topics: str) -> DataFrame:
        payloads = {topic: self._topics.inputs[topic] for topic in topics}
        return codec.decode(filter_topics(records, topics), payloads)

    def _messages(self, decoded: DataFrame) -> DataFrame:
        messages = codec.filter_valid(decoded, self._topics.messages)
        return moderation.clean_messages(
            messages.withColumn("appended_at", col(self._clock))
        )

    def _blocks(self, decoded: DataFrame) -> DataFrame:
        return commands.block_commands(
            codec.filter_valid(decoded, self._topics.blocks), self._clock
        )

    def _moderate(
        self,
        decoded: DataFrame,
        messages: DataFrame,
        stored_blocks: DataFrame,
        batch_id: int,
    ) -> None:
        blocks = self._blocks(decoded)
        words = commands.word_commands(
            codec.filter_valid(decoded, self._topics.words), self._clock
        )

        def moderate_and_deliver() -> None:
            dictionary, ordering = run_concurrently(
                self.spark,
                lambda: self._dictionary(words, batch_id),
                lambda: self._timeline(messages, blocks),
            )
            all_blocks = blocks.unionByName(
                self._as_stored(stored_blocks), allowMissingColumns=True
            )
            self._deliver(
                moderation.moderate(messages, all_blocks, dictionary, ordering),
                batch_id,
            )

        run_concurrently(
            self.spark,
            moderate_and_deliver,
            lambda: self.blocks.update(blocks, batch_id),
            lambda: self.words.update(words, batch_id),
            lambda: self.quarantine.write(codec.filter_rejected(decoded), batch_id),
        )

    def _deliver(self, verdicts: DataFrame, batch_id: int) -> None:
        self.verdicts.write(verdicts.drop("content", "hit_words"), batch_id)
        records = moderation.encode_deliveries(
            self.verdicts.read([batch_id]),
            self._topics.delivered,
            self._partitions,
            first_offset=batch_id * OFFSETS_PER_BATCH,
        )
        self.delivered.write(records, batch_id)
        if self._forward:
            service_id = zlib.crc32(self.locations.progress.encode())
            self._forward(
                self.delivered.read([batch_id]), f"moderation-{service_id}-{batch_id}"
            )

    def _dictionary(self, new_words: DataFrame, batch_id: int) -> Dictionary:
        """Return the batch's dictionary, reusing a compiled one until a word command arrives."""
        cache_entry, self._stored_dictionary = self._stored_dictionary, None
        is_unchanged = new_words.isEmpty()
        if is_unchanged and cache_entry and cache_entry[0] == batch_id:
            dictionary = cache_entry[1]
        else:
            stored_words = self._as_stored(self.words.updates(batch_id))
            dictionary = Dictionary(new_words.unionByName(stored_words))
        if is_unchanged and dictionary.is_inline:
            self._stored_dictionary = batch_id + 1, dictionary
        return dictionary


class ModerationService(_BaseModerator, StatefulJob):
    """Moderates a stream that arrives ordered by its timestamp column ``clock``.

    Each message is evaluated against the commands at or before its timestamp, regardless of batch
    boundaries. ``clock`` defaults to the append time; using the read time applies commands in
    arrival order. Blocks are looked up in Spark's state store, so the cost scales with batch size.
    A batch with enough pairs to make a join cheaper, as in a backlog, is joined to ``blocks``.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        topics: ChatTopics = CHAT_TOPICS,
        partitions: int = 3,
        forward: Forward | None = None,
        clock: str = "appended_at",
    ):
        super().__init__(spark, locations, topics, partitions, forward, clock)

    def prepare(self, stream: DataFrame) -> DataFrame:
        pairs = _select_block_pairs(
            self._messages(self._decode(stream, self._topics.messages))
        )
        blocks = self._blocks(self._decode(stream, self._topics.blocks))
        lookup_limit = compute_lookup_limit(self.blocks.size())
        return union_as_structs(
            decoded=self._decode(stream, *self._topics.inputs),
            blocked=lookup_blocked_pairs(
                pairs, blocks, self.blocks.seed_stream(), lookup_limit
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self._part(batch, "decoded")
        pairs = self._part(batch, "blocked")
        if not is_lookup_complete(pairs):
            pairs = (
                self.blocks.read(batch_id).filter("active").select(*commands.BLOCK_KEY)
            )
        stored_blocks = commands.as_initial_commands(
            pairs.withColumn("active", lit(True))
        )
        self._moderate(decoded, self._messages(decoded), stored_blocks, batch_id)

    def _rule_table(self, kind: ListKind) -> StateTable:
        path = f"{self.locations.state}/{kind.name}"
        return StateTable(self.spark, path, kind.schema, kind.deciding)

    def _as_stored(self, rules: DataFrame) -> DataFrame:
        """Backdate stored ``rules`` so they apply to every message but still override seeded ones.

        This has no effect on in-order input. A late message is evaluated against the current rules.
        It would otherwise match none, because the rules as of its timestamp were compacted away.
        """
        backdated_time = f"if(effective_at IS NULL, NULL, {utc_time('0001-01-01')})"
        return rules.withColumn("effective_at", expr(backdated_time))

    def _timeline(self, messages: DataFrame, new_blocks: DataFrame) -> Ordering:
        """Skip bucketing for small batches; the state store adds at most one command per pair."""
        row_count = messages.select().union(new_blocks.select()).count()
        return use_single_bucket_if_small(moderation.PAIR_ORDERING, row_count)


class UnorderedModerationService(_BaseModerator):
    """Moderates by append time, even when topic partitions are consumed at different rates.

    Each message is evaluated immediately against the commands read so far that were appended at or
    before it. A late command affects only later batches and causes no retractions. An early command
    must not overwrite its predecessors, so the state retains the command history.

    History is retained back to a low watermark: the append time that all ``message_partitions``
    have reached, minus the ``lateness_seconds`` by which each may be out of order. Behind the
    watermark, only each member's latest command matters. Messages older than the watermark are
    evaluated as of the watermark. An idle partition stalls the watermark, which grows the state
    but does not change any verdict.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        topics: ChatTopics = CHAT_TOPICS,
        partitions: int = 3,
        forward: Forward | None = None,
        message_partitions: int = 3,
        lateness_seconds: int = 10,
    ):
        super().__init__(spark, locations, topics, partitions, forward)
        self._message_partitions = message_partitions
        self._lateness = lateness_seconds * MICROS
        self._folding_up_to = _NO_WATERMARK
        self._reached = StateTable(
            spark,
            f"{locations.state}/reached",
            "partition_no INT, micros BIGINT",
            lambda rows: rows.groupBy("partition_no").agg(
                expr("max(micros) AS micros")
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._decode(stream, *self._topics.inputs)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = self._messages(batch)
        append_times = new_messages.selectExpr(
            "partition_no", "unix_micros(appended_at) AS micros"
        )
        self._reached.update(append_times, batch_id)
        watermark, self._folding_up_to = run_concurrently(
            self.spark, *(partial(self._watermark, batch_id + step) for step in (0, 1))
        )
        messages = new_messages.withColumn(
            "appended_at", expr(f"greatest(appended_at, {watermark})")
        )
        self._moderate(
            batch,
            messages,
            self.blocks.lookup(_select_block_pairs(messages), batch_id),
            batch_id,
        )

    def _watermark(self, batch_id: int) -> str:
        """Return SQL for the earliest message time expected in ``batch_id`` or any later batch."""
        partitions_seen, min_micros = (
            self._reached.read(batch_id).selectExpr("count(*)", "min(micros)").first()
        )
        if partitions_seen > self._message_partitions:
            raise ValueError(
                f"message_partitions must be at least {partitions_seen} for this topic"
            )
        if partitions_seen < max(self._message_partitions, 1):
            return _NO_WATERMARK
        return f"timestamp_micros({min_micros - self._lateness})"

    def _rule_table(self, kind: ListKind) -> StateTable:
        def compact_history(history: DataFrame) -> DataFrame:
            is_compactable = f"(effective_at IS NULL OR effective_at <= {self._folding_up_to}) IS TRUE"
            return history.filter(f"NOT {is_compactable}").unionByName(
                kind.deciding(history.filter(is_compactable))
            )

        path = f"{self.locations.state}/{kind.name}"
        return StateTable(
            self.spark, path, kind.schema, compact_history, _HISTORY_PARTS, kind.key
        )

    def _as_stored(self, rules: DataFrame) -> DataFrame:
        return rules

    def _timeline(self, messages: DataFrame, new_blocks: DataFrame) -> Ordering:
        return moderation.PAIR_ORDERING


class FixedRulesModerator(MicroBatchJob):
    """Moderates a stream of typed messages using static rules derived from the given commands.

    The rules are persisted on the first run, so they stay the same across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        blocks: DataFrame,
        words: DataFrame,
    ):
        super().__init__(spark, locations)
        self._blocks = BLOCKS.table(spark, locations)
        words_table = WORDS.table(spark, locations)
        run_concurrently(
            spark,
            lambda: self._blocks.seed(commands.get_active_blocks(blocks)),
            lambda: words_table.seed(
                commands.as_initial_commands(commands.get_banned_words(words))
            ),
        )
        self._dictionary = Dictionary(words_table.updates())
        self.delivered = self._output(
            "delivered", f"{_MESSAGE_SCHEMA}, record_key STRING, content STRING"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return moderation.clean_messages(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        blocks = moderation.key_blocks_by_pair(
            self._blocks.lookup(_select_block_pairs(batch))
        )
        allowed_messages = moderation.drop_blocked(
            batch, blocks.select(*moderation.PAIR_KEY)
        )
        deliveries = self._dictionary.mask(allowed_messages).selectExpr(
            "* EXCEPT (content, hit_words, hits, masked)",
            "recipient AS record_key",
            "masked AS content",
        )
        self.delivered.write(deliveries, batch_id)


class DeliveryReader(MicroBatchJob):
    """Reads the service's output topic into ``messages``; bad records go to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        topic: str = CHAT_TOPICS.delivered,
    ):
        super().__init__(spark, locations)
        self._topic = topic
        fields = ", ".join(f"{field.column} {field.wire_type}" for field in MESSAGE)
        self.messages = self._output("messages", f"{FORWARDED_RECORD_SCHEMA}, {fields}")
        self.quarantine = self._quarantine()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return codec.decode_topic(stream, self._topic, MESSAGE)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = codec.filter_valid(batch).drop("record_value", "problem")
        run_concurrently(
            self.spark,
            lambda: self.messages.write(messages, batch_id),
            lambda: self.quarantine.write(codec.filter_rejected(batch), batch_id),
        )
