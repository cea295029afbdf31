"""End-to-end change data capture (CDC): publish any tables to topics and replicate from them."""

from functools import reduce

from pyspark.sql import DataFrame

from sluiceway.operators.changes import (
    TOPIC_PREFIX,
    align_to_event_schema,
    encode_envelopes,
)
from sluiceway.operators.records import place
from sluiceway.sources.change_feed import ChangeFeed, Sources
from sluiceway.sources.replay import Replay, chunk_index_expr, compute_chunk_boundaries
from sluiceway.sources.topics import FileTopics
from sluiceway.streaming.job import Locations
from sluiceway.streaming.replicas import ReplicaSync


def capture_and_replicate(
    sources: Sources,
    records: DataFrame,
    feed_dir: str,
    locations: Locations,
    topic_prefix: str = TOPIC_PREFIX,
) -> ReplicaSync:
    """Publish ``sources`` and their change ``records``, and build replicas from that feed alone.

    Each source pairs a table definition, including its key columns, with its existing rows. The
    feed's topics and quarantine are stored in ``feed_dir``. The replica sync job resumes from
    ``locations`` after the snapshot and after each chunk of changes. Returns the sync job.
    """
    spark = records.sparkSession
    tables = [table for table, _ in sources]
    feed = ChangeFeed(spark, feed_dir, topic_prefix)
    sync = ReplicaSync(spark, locations, tables)
    broker = FileTopics(spark, feed.topics.path)
    topics = [table.topic(topic_prefix) for table in tables]
    feed.publish(sources, records, follow=lambda: sync.catch_up(broker.stream(topics)))
    return sync


def publish_and_replicate(
    table_changes: Sources,
    topics_dir: str,
    locations: Locations,
    topic_prefix: str = TOPIC_PREFIX,
    partitions: int = 1,
) -> ReplicaSync:
    """Publish changed rows as CDC events, and build replicas from the resulting topics alone.

    Each entry pairs a table definition, including its key columns, with its changed rows and their
    ``op`` and ``lsn``. Changes are published to one topic per table in chunks, newest first, so
    active keys are up to date early. The sync job resumes after each chunk. Returns the sync job.
    """
    tables = [table for table, _ in table_changes]
    topics = {table.topic(topic_prefix): partitions for table in tables}
    envelopes = (
        encode_envelopes(align_to_event_schema(df, t), t, topic_prefix)
        for t, df in table_changes
    )
    records = reduce(DataFrame.union, envelopes)
    chunk_index = chunk_index_expr("lsn", compute_chunk_boundaries(records, "lsn"))
    replay = Replay(
        place(records, topics, ["lsn", "row_id"]),
        f"{locations.state}/sent",
        chunk_index,
    )

    broker = FileTopics(records.sparkSession, topics_dir)
    sync = ReplicaSync(records.sparkSession, locations, tables)
    for chunk_id in reversed(replay.held()):
        timestamped = replay.rows(chunk_id).selectExpr(
            "*", "current_timestamp() AS appended_at"
        )
        broker.append(timestamped, f"changes-{chunk_id}")
        sync.catch_up(broker.stream(list(topics)))
        replay.release(chunk_id)
    return sync
