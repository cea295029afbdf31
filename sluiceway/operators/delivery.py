"""Audit delivery by reconciling topic records with reader receipts and producer sequence ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.times import HOUR, floor_time, micros_between
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.ordered import (
    Ordering,
    offset_bucket,
    previous_value,
    reverse_running_min,
    running_count,
    with_window_aggregates,
    time_bucket,
)
from sluiceway.operators.records import PARTITION
from sluiceway.schemas import RECORD_ID_COLUMNS

READER_PARTITION_KEY = ("reader", *PARTITION)


def reader_positions(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each reader's next offset and backlog per partition."""
    # Count distinct offsets with 64-bit bitmaps, which shrinks the shuffle by up to 64x.
    offset_bitmaps = receipts.groupBy(
        *READER_PARTITION_KEY, expr("shiftright(log_offset, 6)")
    ).agg(
        expr("bit_or(shiftleft(1L, int(log_offset & 63))) AS seen"),
        expr("max(log_offset) AS highest"),
    )
    positions = materialize(
        offset_bitmaps.groupBy(*READER_PARTITION_KEY).agg(
            expr("sum(bit_count(seen)) AS handled"),
            expr("max(highest) + 1 AS next_offset"),
        ),
        "reader-positions",
    )
    backlogs = (
        lookup_join(records.select(*RECORD_ID_COLUMNS), positions, PARTITION)
        .groupBy(*READER_PARTITION_KEY)
        .agg(
            expr("max(log_offset) + 1 AS end_offset"),
            expr("count_if(log_offset >= next_offset) AS backlog"),
        )
    )
    return positions.join(backlogs, list(READER_PARTITION_KEY), "left").fillna(
        0, ["backlog"]
    )


def find_delivery_anomalies(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find offsets that violate exactly-once processing in the topics each reader consumes.

    ``finding`` is extra, repeated, skipped (the reader processed a later offset) or unread.
    """
    max_offsets = materialize(
        receipts.groupBy(*READER_PARTITION_KEY).agg(expr("max(log_offset) AS highest")),
        "reader-reach",
    )
    subscriptions = max_offsets.select("topic", "reader").distinct()
    expected = lookup_join(
        records.selectExpr(*RECORD_ID_COLUMNS, "true AS logged"),
        subscriptions,
        ["topic"],
    )
    processed = receipts.distinct().selectExpr(
        *RECORD_ID_COLUMNS, "false AS logged", "reader"
    )
    anomalies = (
        expected.unionByName(processed)
        .groupBy("reader", *RECORD_ID_COLUMNS)
        .agg(expr("any(logged) AS in_log"), expr("count_if(NOT logged) AS receipts"))
        .filter("NOT in_log OR receipts != 1")
    )
    return lookup_join(anomalies, max_offsets, READER_PARTITION_KEY, "left").selectExpr(
        "reader",
        *RECORD_ID_COLUMNS,
        """CASE WHEN NOT in_log THEN 'extra' WHEN receipts > 1 THEN 'repeated'
           WHEN highest > log_offset THEN 'skipped' ELSE 'unread' END AS finding""",
        "receipts",
    )


def compute_hourly_lag(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute each reader's next offset and backlog at the end of every hour with activity.

    A record enters the backlog in the hour it is appended and leaves in the first hour the reader
    reaches its offset. The backlog is the running sum of these deltas, which avoids joining
    records to hours.
    """
    hourly_max_offsets = materialize(
        receipts.groupBy(
            *READER_PARTITION_KEY,
            expr(f"{floor_time('handled_at', HOUR)} AS hour_start"),
        ).agg(expr("max(log_offset) AS log_offset")),
        "hourly-reach",
    )
    appends = records.selectExpr(
        *RECORD_ID_COLUMNS, f"{floor_time('appended_at', HOUR)} AS hour_start"
    )
    expected = lookup_join(
        appends, hourly_max_offsets.select(*READER_PARTITION_KEY).distinct(), PARTITION
    )
    with_reached_hour = with_window_aggregates(
        expected.selectExpr("*", "false AS is_mark").unionByName(
            hourly_max_offsets.selectExpr("*", "true AS is_mark")
        ),
        Ordering(
            READER_PARTITION_KEY, ["log_offset", "is_mark"], offset_bucket("log_offset")
        ),
        reached_in=reverse_running_min("if(is_mark, hour_start, NULL)"),
    )
    backlog_deltas = with_reached_hour.filter("NOT is_mark").selectExpr(
        *READER_PARTITION_KEY,
        """stack(2,
            hour_start, 1, 1,
            greatest(hour_start, reached_in), 0, if(reached_in IS NULL, 0, -1)
        ) AS (hour_start, appended, growth)""",
    )
    hourly_totals = (
        backlog_deltas.unionByName(hourly_max_offsets, allowMissingColumns=True)
        .groupBy(*READER_PARTITION_KEY, "hour_start")
        .agg(
            expr("coalesce(sum(appended), 0) AS appended"),
            expr("coalesce(sum(growth), 0) AS growth"),
            expr("max(log_offset) AS highest"),
        )
    )
    running_window = (
        "OVER (PARTITION BY reader, topic, partition_no ORDER BY hour_start)"
    )
    return hourly_totals.selectExpr(
        "* EXCEPT (growth, highest)",
        f"max(highest) {running_window} + 1 AS next_offset",
        f"sum(growth) {running_window} AS backlog",
    )


def find_partition_handovers(receipts: DataFrame) -> DataFrame:
    """Find partition reassignments between members of the same reader.

    ``rewound`` is the number of offsets the new member rewound from the previous member's
    position. Receipts without a ``member_id`` are ignored.
    """
    member_receipts = receipts.filter("member_id IS NOT NULL").distinct()
    sort_columns = ["handled_at", "log_offset", "member_id"]
    with_previous = with_window_aggregates(
        member_receipts,
        Ordering(READER_PARTITION_KEY, sort_columns, time_bucket("handled_at")),
        old=previous_value("struct(member_id, handled_at, log_offset)"),
    )
    return with_previous.filter("old.member_id != member_id").selectExpr(
        *READER_PARTITION_KEY,
        "handled_at AS taken_at",
        "old.member_id AS old_member",
        "member_id AS new_member",
        "log_offset AS resumed_offset",
        "greatest(old.log_offset + 1 - log_offset, 0) AS rewound",
        f"{micros_between('old.handled_at', 'handled_at')} / 1000 AS pause_ms",
    )


def compute_latency_quantiles(
    records: DataFrame, receipts: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Compute append-to-first-receipt latency quantiles per reader and hour.

    Quantiles are approximate, with a relative rank error of at most 1/``accuracy``.
    """
    first_receipts = receipts.groupBy("reader", *RECORD_ID_COLUMNS).agg(
        expr("min(handled_at) AS handled_at")
    )
    latencies = first_receipts.join(records, list(RECORD_ID_COLUMNS)).selectExpr(
        "reader",
        f"{floor_time('appended_at', HOUR)} AS hour_start",
        f"{micros_between('appended_at', 'handled_at')} / 1000 AS latency",
    )
    latency_stats = latencies.groupBy("reader", "hour_start").agg(
        expr("count(*) AS records"),
        expr(
            f"approx_percentile(latency, array(0.5, 0.95, 0.99), {accuracy}) AS quantiles"
        ),
        expr("max(latency) AS max_ms"),
    )
    return latency_stats.selectExpr(
        "reader",
        "hour_start",
        "records",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p95_ms",
        "quantiles[2] AS p99_ms",
        "max_ms",
    )


def producer_runs(events: DataFrame) -> DataFrame:
    """Split each producer's events into runs of increasing ids and count lost and resent events."""
    distinct_events = (
        events.filter("id > 0 AND event_time IS NOT NULL")
        .groupBy("source", "event_time", "id")
        .agg(expr("count(*) AS records"))
    )
    time_ordering = Ordering(
        ["source"], ["event_time", "id"], time_bucket("event_time")
    )
    with_previous = with_window_aggregates(
        materialize(distinct_events, "distinct-events"),
        time_ordering,
        last_id=previous_value("id"),
    )
    with_run_no = with_window_aggregates(
        with_previous,
        time_ordering,
        run_no=running_count("last_id IS NULL OR id <= last_id"),
    )
    return with_run_no.groupBy("source", "run_no").agg(
        expr("min(event_time) AS started_at"),
        expr("max(event_time) AS ended_at"),
        expr("min(id) AS first_id"),
        expr("max(id) AS last_id"),
        expr("count(*) AS event_count"),
        expr("max(id) - min(id) + 1 - count(*) AS lost"),
        expr("sum(records) - count(*) AS resent"),
    )
