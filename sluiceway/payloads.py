"""JSON payload schemas for the chat and event topics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum


class Kind(Enum):
    """A field's data type and its default value when missing or null."""

    TEXT = "a JSON string; empty text"
    INTEGER = "a 64-bit integer; 0"
    TIME = "RFC 3339 text; null"


@dataclass(frozen=True)
class Field:
    """A mapping from the JSON field ``name`` to a DataFrame column."""

    name: str
    column: str
    kind: Kind = Kind.TEXT

    @property
    def wire_type(self) -> str:
        """The SQL type of the JSON value."""
        return "BIGINT" if self.kind is Kind.INTEGER else "STRING"


Payload = Sequence[Field]

# The wire formats of the chat and event topics.
MESSAGE = (
    Field("id", "id"),
    Field("from", "sender"),
    Field("to", "recipient"),
    Field("content", "content"),
    Field("timestamp", "sent_at", Kind.INTEGER),
)
BLOCK_ACTION = (
    Field("blocker_id", "blocker_id"),
    Field("blocked_id", "blocked_id"),
    Field("action", "action"),
    Field("timestamp", "sent_at", Kind.INTEGER),
)
WORD_ACTION = (
    Field("word", "word"),
    Field("action", "action"),
    Field("timestamp", "sent_at", Kind.INTEGER),
)
EVENT = (
    Field("id", "id", Kind.INTEGER),
    Field("content", "content"),
    Field("timestamp", "event_time", Kind.TIME),
    Field("source", "source"),
)


@dataclass(frozen=True)
class ChatTopics:
    """The names of the chat service's topics."""

    messages: str = "messages"
    blocks: str = "blocked_users"
    words: str = "censor-actions"
    delivered: str = "filtered_messages"

    @property
    def inputs(self) -> dict[str, Payload]:
        """The payload schema of each topic that the service consumes."""
        return {
            self.messages: MESSAGE,
            self.blocks: BLOCK_ACTION,
            self.words: WORD_ACTION,
        }


CHAT_TOPICS = ChatTopics()
EVENT_TOPIC = "app-events"
KNOWN_TOPICS: Mapping[str, Payload] = {**CHAT_TOPICS.inputs, EVENT_TOPIC: EVENT}
