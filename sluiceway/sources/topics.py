"""Topics of keyed records, backed by Parquet or Kafka, with a common read/stream/append API."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sluiceway.folders import FileSystem
from sluiceway.operators.records import PARTITION, Topics, filter_topics
from sluiceway.schemas import RECORD_COLUMNS

# Partition columns come last, as they do for a stream started before any partition folder exists.
_FILE_SCHEMA = """log_offset BIGINT, appended_at TIMESTAMP, record_key BINARY, record_value BINARY,
    topic STRING, partition_no INT"""


class FileTopics:
    """Records in Parquet files under ``path``, flat or in ``topic=/partition_no=`` folders.

    ``headers`` gives the names and types of additional columns stored with each record.
    """

    def __init__(
        self, spark: SparkSession, path: str, headers: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._path = path
        self._columns = [*RECORD_COLUMNS, *(headers or {})]
        self._schema = ", ".join(
            [*map(" ".join, (headers or {}).items()), _FILE_SCHEMA]
        )

    def read(self, topics: Topics, partition_no: int | None = None) -> DataFrame:
        """Read the topics' current records, optionally from only one partition of each."""
        records = filter_topics(
            self._spark.read.schema(self._schema).parquet(self._path), topics
        )
        if partition_no is not None:
            records = records.filter(f"partition_no = {partition_no:d}")
        return records.selectExpr(*self._columns)

    def stream(self, topics: Topics, batch_limit: int | None = None) -> DataFrame:
        """Stream the topics from the start, with at most ``batch_limit`` files per micro-batch."""
        FileSystem(self._spark, self._path).make_folder(self._path)
        reader = self._spark.readStream.schema(self._schema)
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        return filter_topics(reader.parquet(self._path), topics).selectExpr(
            *self._columns
        )

    def append(self, records: DataFrame, delivery_id: str | None = None) -> None:
        """Append records that already have a partition and offset.

        With a ``delivery_id`` the write is exactly-once: records are staged and then moved into
        place file by file. A retry moves only the files that are still staged.
        """
        output_df = records.selectExpr(*self._columns)
        if delivery_id is None:
            output_df.write.parquet(
                self._path, mode="append", partitionBy=list(PARTITION)
            )
            return
        fs = FileSystem(self._spark, self._path)
        staging_dir = f"{self._path}/_staged/{delivery_id}"
        fs.write_once(output_df, staging_dir, PARTITION)
        for file in fs.glob(f"{staging_dir}/topic=*/*/part-*"):
            fs.rename(file, "/".join([self._path, *file.split("/")[-3:]]))


class KafkaTopics:
    """Records in the Kafka cluster at ``servers``. Needs the ``spark-sql-kafka-0-10`` package."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self, topics: Topics, partition_no: int | None = None) -> DataFrame:
        """Read the topics' current records, optionally from only one partition of each."""
        options = self.source_options(topics, partition_no)
        return from_kafka(self._spark.read.load(format="kafka", **options))

    def stream(self, topics: Topics, batch_limit: int | None = None) -> DataFrame:
        """Stream the topics from the start, with up to ``batch_limit`` records per micro-batch."""
        options = self.source_options(topics)
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return from_kafka(self._spark.readStream.load(format="kafka", **options))

    def append(self, records: DataFrame, delivery_id: str | None = None) -> None:
        """Send records, acknowledged by all in-sync replicas. Retries are not deduplicated."""
        to_kafka(records).write.save(
            format="kafka", **{"kafka.acks": "all", **self._options}
        )

    def source_options(
        self, topics: Topics, partition_no: int | None = None
    ) -> dict[str, str]:
        """Build the reader options that select what to read, since Kafka has no filter pushdown."""
        if isinstance(topics, re.Pattern):
            subscription = {"subscribePattern": topics.pattern}
        elif partition_no is None:
            subscription = {"subscribe": ",".join(topics)}
        else:
            subscription = {
                "assign": json.dumps({topic: [partition_no] for topic in topics})
            }
        return {"startingOffsets": "earliest", **subscription, **self._options}


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return df.selectExpr(
        "topic",
        "offset AS log_offset",
        "partition AS partition_no",
        "timestamp AS appended_at",
        "key AS record_key",
        "value AS record_value",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to rows for Spark's Kafka sink.

    Kafka orders a partition by arrival, so each key's records are sent by one task, in order.
    """
    sorted_df = records.repartition("topic", "record_key").sortWithinPartitions(
        "log_offset"
    )
    return sorted_df.selectExpr(
        "topic",
        "partition_no AS partition",
        "record_key AS key",
        "record_value AS value",
    )
