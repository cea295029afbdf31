"""Readers of the application's event topic: one record at a time, or in fixed-size groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from sluiceway.concurrency import cached, run_concurrently
from sluiceway.functions.layouts import EVENT_LINE
from sluiceway.functions.sql import literal, literals
from sluiceway.operators import codec
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.records import batch_by_count, filter_topics
from sluiceway.payloads import EVENT, EVENT_TOPIC
from sluiceway.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from sluiceway.sources.state import StateTable
from sluiceway.streaming.job import Locations, MicroBatchJob

_EVENT_COLUMNS = {
    "partition_no": "INT",
    "log_offset": "BIGINT",
    "id": "BIGINT",
    "content": "STRING",
    "event_time": "TIMESTAMP",
    "source": "STRING",
    "line": "STRING",
}
_COMMIT_SCHEMA = """partition_no INT, batch_no BIGINT, first_offset BIGINT, committed_offset BIGINT,
    decoded BIGINT, rejected BIGINT"""


class EventReader(MicroBatchJob):
    """Decodes each record into ``events`` and log ``lines``; bad records go to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, locations: Locations, topic: str = EVENT_TOPIC
    ):
        super().__init__(spark, locations)
        self._topic = topic
        self.events = self._output(
            "events", ", ".join(map(" ".join, _EVENT_COLUMNS.items()))
        )
        self.lines = self._output("lines", "line STRING", file_format="text")
        self.quarantine = self._quarantine()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return codec.decode_topic(stream, self._topic, EVENT)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = codec.filter_valid(batch).selectExpr("*", f"{EVENT_LINE} AS line")
        run_concurrently(
            self.spark,
            lambda: self.events.write(events.selectExpr(*_EVENT_COLUMNS), batch_id),
            lambda: self.lines.write(events.select("line"), batch_id),
            lambda: self.quarantine.write(codec.filter_rejected(batch), batch_id),
        )


class GroupedEventReader(EventReader):
    """Processes each partition's records only in full groups of ``size``, including bad records.

    Each group gets a row in ``commits`` once its output is written. A partial group is buffered in
    ``waiting`` until later records complete it. Each partition must arrive in offset order.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        topic: str = EVENT_TOPIC,
        size: int = 10,
    ):
        super().__init__(spark, locations, topic)
        self._size = size
        self.commits = self._output("commits", _COMMIT_SCHEMA)
        self.waiting = StateTable(spark, f"{locations.state}/waiting", RECORD_SCHEMA)
        self._groups_done = StateTable(
            spark,
            f"{locations.state}/groups_done",
            "partition_no INT, groups BIGINT",
            lambda rows: rows.groupBy("partition_no").agg(
                expr("sum(groups) AS groups")
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream, [self._topic]).selectExpr(*RECORD_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pending = batch.unionByName(self.waiting.read(batch_id))
        with cached(super().prepare(batch_by_count(pending, self._size))) as grouped:
            full_groups = grouped.filter("complete")
            super().process(full_groups, batch_id)
            partial_groups = grouped.filter("NOT complete").selectExpr(*RECORD_COLUMNS)
            group_counts = full_groups.filter("place = 1").selectExpr(
                "partition_no", "1L AS groups"
            )
            run_concurrently(
                self.spark,
                lambda: self.commits.write(
                    self._commits(full_groups, batch_id), batch_id
                ),
                lambda: self._groups_done.update(group_counts, batch_id),
                lambda: self.waiting.replace(partial_groups, batch_id),
            )

    def _commits(self, full_groups: DataFrame, batch_id: int) -> DataFrame:
        group_stats = full_groups.groupBy("partition_no", "batch_no").agg(
            expr("min(log_offset) AS first_offset"),
            expr("max(log_offset) + 1 AS committed_offset"),
            expr("count_if(problem IS NULL) AS decoded"),
            expr("count(problem) AS rejected"),
        )
        with_prior_counts = lookup_join(
            group_stats, self._groups_done.read(batch_id), ["partition_no"], "left"
        )
        return with_prior_counts.selectExpr(
            "* EXCEPT (batch_no, groups)", "batch_no + coalesce(groups, 0) AS batch_no"
        )


class EventApplication:
    """Runs both readers on one topic, each with its own output and checkpoint under ``root``."""

    def __init__(
        self, stream: DataFrame, root: str, topic: str = EVENT_TOPIC, size: int = 10
    ):
        spark = stream.sparkSession
        self._stream = stream
        self._topic = topic
        self._running: dict[str, StreamingQuery] = {}
        self.readers = {
            "single": EventReader(spark, Locations.under(f"{root}/single"), topic),
            "batch": GroupedEventReader(
                spark, Locations.under(f"{root}/batch"), topic, size
            ),
        }

    def __enter__(self) -> "EventApplication":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def start(self, *names: str) -> None:
        """Start or resume the named readers (all readers by default)."""
        for name in names or self.readers:
            if name not in self._running:
                self._running[name] = self.readers[name].start(self._stream)

    def stop(self, *names: str) -> None:
        """Stop the named readers (all running readers by default)."""
        for name in names or self.readers:
            if name in self._running:
                self._running.pop(name).stop()

    def wait_until_idle(self) -> None:
        """Block until the running readers have processed all available data."""
        for query in self._running.values():
            query.processAllAvailable()

    def report(self, records: DataFrame) -> DataFrame:
        """Count the topic's processed and pending ``records`` per reader and partition."""
        record_counts = (
            filter_topics(records, [self._topic]).groupBy("partition_no").count()
        )
        rows = record_counts.selectExpr(
            f"explode(array({literals(self.readers)})) AS reader", "*"
        )
        for name, reader in self.readers.items():
            position_columns = (
                f"{literal(name)} AS reader",
                "partition_no",
                "log_offset",
            )
            decoded = reader.events.read().selectExpr(
                *position_columns, "false AS is_bad"
            )
            rejected = reader.quarantine.read().selectExpr(
                *position_columns, "true AS is_bad"
            )
            rows = rows.unionByName(decoded.union(rejected), allowMissingColumns=True)
        return rows.groupBy("reader", "partition_no").agg(
            expr("count(log_offset) AS handled"),
            expr("count_if(is_bad) AS rejected"),
            expr("sum(count) - count(log_offset) AS pending"),
            expr("max(log_offset) + 1 AS next_offset"),
        )
