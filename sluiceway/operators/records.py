"""Payload-agnostic operations on raw keyed records."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.sql import literal, literals
from sluiceway.operators.keyed import first_by_key, top_n_by_key
from sluiceway.operators.ordered import (
    Ordering,
    build_balanced_ordering,
    offset_bucket,
    reverse_running_sum,
    running_count,
    with_window_aggregates,
)
from sluiceway.schemas import LOG_ORDER, RECORD_SCHEMA

PARTITION = ("topic", "partition_no")
CONTENT_COLUMNS = ("topic", "record_key", "record_value")

# Lineage columns that a derived record carries over from its source record.
SOURCE_COORDINATES = (
    "appended_at",
    "partition_no AS source_partition",
    "log_offset AS source_offset",
)
SOURCE_HEADERS = {"source_partition": "INT", "source_offset": "BIGINT"}
FORWARDED_RECORD_SCHEMA = ", ".join(
    [RECORD_SCHEMA, *map(" ".join, SOURCE_HEADERS.items())]
)

Topics = Sequence[str] | re.Pattern

# Offsets reserved per batch in each topic, so a batch does not need the previous end offset.
OFFSETS_PER_BATCH = 2**37

HEX_COLUMNS = ("hex(record_key) AS key_hex", "hex(record_value) AS value_hex")

_OFFSET_ORDERING = Ordering(PARTITION, ["log_offset"], offset_bucket("log_offset"))


def filter_topics(records: DataFrame, topics: Topics) -> DataFrame:
    """Return the records whose topic is in the given list or fully matches the given pattern."""
    if isinstance(topics, re.Pattern):
        return records.filter(records.topic.rlike(rf"\A(?:{topics.pattern})\z"))
    return records.filter(f"topic IN ({literals(topics)})")


def place(
    records: DataFrame,
    partition_counts: Mapping[str, int],
    order_by: Sequence[str],
    first_offset: int = 0,
) -> DataFrame:
    """Assign a ``partition_no`` by key hash and consecutive offsets in ``order_by`` order.

    ``partition_counts`` maps each topic to its number of partitions. Offset assignment is
    distributed across all tasks, even with few partitions or skewed data.
    """
    partitioned = _assign_partitions(records, partition_counts)
    numbered = with_window_aggregates(
        partitioned,
        build_balanced_ordering(partitioned, PARTITION, order_by),
        record_no=running_count(),
    )
    return numbered.selectExpr(
        "* EXCEPT (record_no)", f"record_no - 1 + {first_offset} AS log_offset"
    )


def assign_offsets_in_source_order(
    records: DataFrame, partition_counts: Mapping[str, int], first_offset: int = 0
) -> DataFrame:
    """Assign partitions and offsets, using ``SOURCE_COORDINATES`` to preserve per-key log order."""
    order_by = ["appended_at", "source_partition", "source_offset"]
    return place(records, partition_counts, order_by, first_offset)


def assign_offsets_unordered(
    records: DataFrame, partition_counts: Mapping[str, int]
) -> DataFrame:
    """Assign partitions and offsets in any order. Avoids a shuffle but leaves offset gaps."""
    return _assign_partitions(records, partition_counts).selectExpr(
        "*",
        "monotonically_increasing_id() AS log_offset",
        "current_timestamp() AS appended_at",
    )


def _assign_partitions(
    records: DataFrame, partition_counts: Mapping[str, int]
) -> DataFrame:
    if min(partition_counts.values()) < 1:
        raise ValueError("a topic needs at least one partition")
    when_clauses = " ".join(
        f"WHEN {literal(topic)} THEN {count}"
        for topic, count in partition_counts.items()
    )
    return records.selectExpr(
        "*",
        f"int(pmod(xxhash64(record_key), CASE topic {when_clauses} END)) AS partition_no",
    )


def replay_partition(
    records: DataFrame, topic: str, partition_no: int, start_offset: int | None = None
) -> DataFrame:
    """Replay a partition from ``start_offset`` (default: earliest), numbered by ``replay_no``."""
    filtered = records.filter(
        f"topic = {literal(topic)} AND partition_no = {partition_no:d}"
    )
    if start_offset is not None:
        filtered = filtered.filter(f"log_offset >= {start_offset:d}")
    return with_window_aggregates(filtered, _OFFSET_ORDERING, replay_no=running_count())


def heads(records: DataFrame, n: int) -> DataFrame:
    """Return each topic's first ``n`` records by offset, then partition, ranked in ``head_no``."""
    return top_n_by_key(
        records, ["topic"], ["log_offset", "partition_no"], n, "head_no"
    )


def batch_by_count(records: DataFrame, size: int) -> DataFrame:
    """Split each partition into batches of ``size`` consecutive records.

    Adds ``batch_no`` and ``place`` (the position within the batch), both 1-based, and a
    ``complete`` flag for full batches. Offset gaps do not count toward the batch size.
    """
    if size < 1:
        raise ValueError("a batch needs at least one record")
    numbered = with_window_aggregates(
        records,
        _OFFSET_ORDERING,
        record_no=running_count(),
        remaining=reverse_running_sum("1L"),
    )
    return numbered.selectExpr(
        "* EXCEPT (record_no, remaining)",
        f"(record_no - 1) div {size} + 1 AS batch_no",
        f"int((record_no - 1) % {size} + 1) AS place",
        f"place - 1 + remaining >= {size} AS complete",
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first record per topic, key and value, with the occurrence count in ``copies``."""
    return first_by_key(
        records,
        CONTENT_COLUMNS,
        LOG_ORDER,
        "count(*) AS copies",
        "max(appended_at) AS last_appended_at",
    )


def summarize_key_distribution(records: DataFrame) -> DataFrame:
    """Summarize how each topic's keys are distributed across its partitions.

    ``scattered_keys`` counts keys that span multiple partitions. Their records have no defined
    order, since ordering is only guaranteed within a partition. ``busiest_key_share`` is the
    hottest key's share of keyed records, a lower bound on the largest partition's share when
    partitioning by key. Records with a null key contribute only to the record counts.
    """
    key_stats = records.groupBy("topic", "record_key").agg(
        expr("count(*) AS uses"),
        expr(
            "min(partition_no) != max(partition_no) AND record_key IS NOT NULL AS scattered"
        ),
    )
    keyed_count = "if(record_key IS NULL, 0, uses)"
    return key_stats.groupBy("topic").agg(
        expr("sum(uses) AS records"),
        expr(f"sum(uses - {keyed_count}) AS unkeyed_records"),
        expr("count(record_key) AS record_keys"),
        expr("count_if(scattered) AS scattered_keys"),
        expr("sum(if(scattered, uses, 0)) AS scattered_records"),
        expr(
            f"try_divide(max({keyed_count}), sum({keyed_count})) AS busiest_key_share"
        ),
    )


def split_keyed_lines(lines: DataFrame, separator: str = ":") -> DataFrame:
    """Split each ``line`` at its first separator into ``record_key`` and ``record_value``.

    Strips one trailing carriage return. Lines without the separator get a null key and value and
    a ``status`` of ``rejected``; all other lines are marked ``loaded``.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    with_separator_pos = lines.selectExpr(
        "*",
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS _text",
        f"nullif(instr(_text, {literal(separator)}), 0) AS _at",
    )
    return with_separator_pos.selectExpr(
        "* EXCEPT (_text, _at)",
        "if(_at IS NULL, 'rejected', 'loaded') AS status",
        "left(_text, _at - 1) AS record_key",
        f"substr(_text, _at + {len(separator)}) AS record_value",
    )
