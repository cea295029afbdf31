"""Maintain block lists and word dictionaries from their command topics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluiceway.concurrency import run_concurrently
from sluiceway.functions.sql import literals
from sluiceway.operators import codec, commands
from sluiceway.payloads import BLOCK_ACTION, WORD_ACTION, Payload
from sluiceway.sources.state import StateTable
from sluiceway.streaming.job import Locations, MicroBatchJob


@dataclass(frozen=True)
class ListKind:
    """Defines how one list type's actions are decoded, converted to commands and compacted."""

    name: str
    payload: Payload
    verbs: tuple[str, str]
    schema: str
    key: Sequence[str]
    to_commands: Callable[[DataFrame], DataFrame]
    deciding: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, locations: Locations) -> StateTable:
        """Return the state table holding the latest command for each list member."""
        path = f"{locations.state}/{self.name}"
        return StateTable(spark, path, self.schema, self.deciding, key=self.key)


BLOCKS = ListKind(
    "blocks",
    BLOCK_ACTION,
    commands.BLOCK_VERBS,
    commands.BLOCK_COMMAND_SCHEMA,
    commands.BLOCK_KEY,
    commands.block_commands,
    commands.deciding_blocks,
)
WORDS = ListKind(
    "words",
    WORD_ACTION,
    commands.WORD_VERBS,
    commands.WORD_COMMAND_SCHEMA,
    commands.WORD_KEY,
    commands.word_commands,
    commands.deciding_words,
)


class ListManager(MicroBatchJob):
    """Merges one command topic into ``members``, regardless of batch arrival order.

    Removals are stored as tombstones, so a late-arriving older command cannot restore a member.
    Undecodable records and unknown verbs go to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, locations: Locations, kind: ListKind, topic: str
    ):
        super().__init__(spark, locations)
        self._kind = kind
        self._topic = topic
        self.members = kind.table(spark, locations)
        self.quarantine = self._quarantine()

    def prepare(self, stream: DataFrame) -> DataFrame:
        verb_error_expr = (
            f"if(action IN ({literals(self._kind.verbs)}), NULL, 'unknown_verb')"
        )
        decoded = codec.decode_topic(stream, self._topic, self._kind.payload)
        return decoded.withColumn(
            "problem", expr(f"coalesce(problem, {verb_error_expr})")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.members.update(
                self._kind.to_commands(codec.filter_valid(batch)), batch_id
            ),
            lambda: self.quarantine.write(codec.filter_rejected(batch), batch_id),
        )
