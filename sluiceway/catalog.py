"""Registry of runnable jobs and streaming services, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from sluiceway.operators.changes import CHANGE_TOPIC_PATTERN, ORDERS, PAYMENTS, USERS
from sluiceway.operators.records import Topics
from sluiceway.payloads import CHAT_TOPICS, EVENT_TOPIC, KNOWN_TOPICS
from sluiceway.plans import (
    audience,
    change_streams,
    changes,
    chat_streams,
    clusters,
    delivery,
    event_streams,
    lists,
    metrics,
    moderation,
    records,
)
from sluiceway.plans.inputs import read_blocks, read_snapshot, read_words
from sluiceway.streaming.job import StreamingJob
from sluiceway.streaming.lists import BLOCKS, WORDS, ListManager
from sluiceway.streaming.mirror import TableMirror
from sluiceway.streaming.moderation import ModerationService, UnorderedModerationService
from sluiceway.streaming.readers import EventReader, GroupedEventReader
from sluiceway.streaming.records import EventCounter, RecordPrinter, RedeliveryFilter
from sluiceway.streaming.replicas import OrderTotals, ReplicaSync, TableAppender
from sluiceway.streaming.upserts import TableUpserter
from sluiceway.streaming.views import JoinedView

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    moderation,
    lists,
    audience,
    chat_streams,
    records,
    delivery,
    event_streams,
    changes,
    change_streams,
    metrics,
    clusters,
)


def get_jobs() -> dict[str, Job]:
    """Return every public function defined in a job module, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@dataclass(frozen=True)
class Service:
    """A streaming job over raw records, and the topics it subscribes to.

    If ``delivers`` is true, the job is created with a ``forward`` callback that writes to its
    output topic. ``seed`` loads a new job's initial state from an archive directory.
    """

    topics: Topics
    make: Callable[..., StreamingJob]
    delivers: bool = False
    seed: Callable[[StreamingJob, str], None] | None = None


def _seed_rules(
    service: ModerationService | UnorderedModerationService, data_dir: str
) -> None:
    service.seed(
        read_blocks(service.spark, data_dir), read_words(service.spark, data_dir)
    )


def _seed_replicas(sync: ReplicaSync, data_dir: str) -> None:
    for table in (USERS, ORDERS):
        sync.seed(table, read_snapshot(sync.spark, data_dir, table))


def _seed_orders(job: OrderTotals | TableUpserter, data_dir: str) -> None:
    job.seed(read_snapshot(job.spark, data_dir, ORDERS))


def _seed_view(view: JoinedView, data_dir: str) -> None:
    view.seed(
        *(read_snapshot(view.spark, data_dir, table) for table in (ORDERS, USERS))
    )


_CHAT_INPUTS = list(CHAT_TOPICS.inputs)
_SHOP_TOPICS = [USERS.topic(), ORDERS.topic()]

SERVICES = {
    "moderation": Service(
        _CHAT_INPUTS, ModerationService, delivers=True, seed=_seed_rules
    ),
    "unordered-moderation": Service(
        _CHAT_INPUTS, UnorderedModerationService, delivers=True, seed=_seed_rules
    ),
    "block-manager": Service(
        [CHAT_TOPICS.blocks],
        partial(ListManager, kind=BLOCKS, topic=CHAT_TOPICS.blocks),
    ),
    "word-manager": Service(
        [CHAT_TOPICS.words], partial(ListManager, kind=WORDS, topic=CHAT_TOPICS.words)
    ),
    "event-reader": Service([EVENT_TOPIC], EventReader),
    "grouped-event-reader": Service([EVENT_TOPIC], GroupedEventReader),
    "event-counter": Service([EVENT_TOPIC], EventCounter),
    "redelivery-filter": Service(list(KNOWN_TOPICS), RedeliveryFilter),
    "change-printer": Service(
        _SHOP_TOPICS, partial(RecordPrinter, topics=_SHOP_TOPICS)
    ),
    "replica-sync": Service(
        _SHOP_TOPICS, partial(ReplicaSync, tables=[USERS, ORDERS]), seed=_seed_replicas
    ),
    "order-totals": Service([ORDERS.topic()], OrderTotals, seed=_seed_orders),
    "order-upserter": Service(
        [ORDERS.topic()], partial(TableUpserter, table=ORDERS), seed=_seed_orders
    ),
    "order-view": Service(
        _SHOP_TOPICS,
        partial(JoinedView, child=ORDERS, parent=USERS, foreign_key=["user_id"]),
        seed=_seed_view,
    ),
    "payment-appender": Service(
        [PAYMENTS.topic()], partial(TableAppender, table=PAYMENTS)
    ),
    "table-mirror": Service(CHANGE_TOPIC_PATTERN, TableMirror),
}
