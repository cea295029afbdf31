"""DuckDB reference queries for the delivery jobs that produce exact results."""

from sluiceway.plans.inputs_sql import DECODED_TOPICS

_PARTITION_JOIN_CONDITION = "r.topic = p.topic AND r.partition_no = p.partition_no"

CONSUMER_POSITIONS = f"""
    SELECT *,
        (SELECT max(log_offset) + 1 FROM topic_records r WHERE {_PARTITION_JOIN_CONDITION}) AS end_offset,
        (SELECT count(*) FROM topic_records r
         WHERE {_PARTITION_JOIN_CONDITION} AND log_offset >= next_offset) AS backlog
    FROM (SELECT reader, topic, partition_no, count(DISTINCT log_offset) AS handled,
              max(log_offset) + 1 AS next_offset
          FROM consumer_receipts GROUP BY ALL) p"""

DELIVERY_DIFF = f"""WITH
    counted AS (
        SELECT reader, topic, partition_no, log_offset, count(*) AS n
        FROM (SELECT DISTINCT * FROM consumer_receipts) GROUP BY ALL),
    owed AS (
        FROM topic_records JOIN (SELECT DISTINCT reader, topic FROM counted) USING (topic)),
    compared AS (FROM owed FULL JOIN counted USING (reader, topic, partition_no, log_offset))
    SELECT reader, topic, partition_no, log_offset,
        CASE WHEN appended_at IS NULL THEN 'extra' WHEN n > 1 THEN 'repeated'
            WHEN EXISTS (FROM counted r WHERE r.reader = p.reader AND {_PARTITION_JOIN_CONDITION}
                             AND r.log_offset > p.log_offset) THEN 'skipped'
            ELSE 'unread' END AS finding,
        coalesce(n, 0) AS receipts
    FROM compared p WHERE appended_at IS NULL OR n IS DISTINCT FROM 1"""

CONSUMER_LAG_HISTORY = f"""WITH
    hours AS (
        SELECT reader, topic, partition_no, date_trunc('hour', handled_at) AS hour_start
        FROM consumer_receipts
        UNION
        SELECT reader, topic, partition_no, date_trunc('hour', appended_at)
        FROM topic_records JOIN (SELECT DISTINCT reader, topic, partition_no FROM consumer_receipts)
            USING (topic, partition_no)),
    positions AS (
        SELECT *,
            (SELECT count(*) FROM topic_records r
             WHERE {_PARTITION_JOIN_CONDITION} AND date_trunc('hour', appended_at) = hour_start) AS appended,
            (SELECT max(log_offset) + 1 FROM consumer_receipts r
             WHERE r.reader = p.reader AND {_PARTITION_JOIN_CONDITION}
                 AND handled_at < hour_start + INTERVAL 1 HOUR) AS next_offset
        FROM hours p)
    SELECT *, (SELECT count(*) FROM topic_records r
               WHERE {_PARTITION_JOIN_CONDITION} AND appended_at < hour_start + INTERVAL 1 HOUR
                   AND (next_offset IS NULL OR log_offset >= next_offset)) AS backlog
    FROM positions p"""

READER_HANDOVERS = """
    SELECT reader, topic, partition_no, handled_at AS taken_at,
        lag(member_id) OVER along AS old_member, member_id AS new_member,
        log_offset AS resumed_offset,
        greatest(lag(log_offset) OVER along + 1 - log_offset, 0) AS rewound,
        (epoch_us(handled_at) - epoch_us(lag(handled_at) OVER along)) / 1000 AS pause_ms
    FROM consumer_receipts WHERE member_id NOT NULL
    WINDOW along AS (
        PARTITION BY reader, topic, partition_no ORDER BY handled_at, log_offset, member_id)
    QUALIFY old_member != new_member"""

PRODUCER_RUNS = f"""WITH {DECODED_TOPICS},
    starts AS (
        SELECT source, event_time, id, count(*) AS records,
            coalesce(id <= lag(id) OVER (PARTITION BY source ORDER BY event_time, id), true)
                AS fresh
        FROM raw_events WHERE id > 0 AND event_time NOT NULL GROUP BY source, event_time, id),
    numbered AS (
        SELECT *,
            count(*) FILTER (fresh) OVER (PARTITION BY source ORDER BY event_time, id) AS run_no
        FROM starts)
    SELECT source, run_no, min(event_time) AS started_at, max(event_time) AS ended_at,
        first(id ORDER BY event_time, id) AS first_id, last(id ORDER BY event_time, id) AS last_id,
        count(*) AS event_count, last_id - first_id + 1 - event_count AS lost,
        (sum(records) - event_count)::BIGINT AS resent
    FROM numbered GROUP BY source, run_no"""

READER_COMPARISON = """WITH
    counts AS (
        SELECT topic, partition_no, log_offset,
            count(*) FILTER (reader = 'single-reader') AS left_receipts,
            count(*) FILTER (reader = 'batch-reader') AS right_receipts
        FROM (SELECT DISTINCT * FROM consumer_receipts) GROUP BY ALL)
    SELECT *, CASE WHEN left_receipts > 0 AND right_receipts > 0 THEN 'repeated'
        WHEN log_offset < if(left_receipts = 0,
                             max(log_offset) FILTER (left_receipts > 0) OVER same_partition,
                             max(log_offset) FILTER (right_receipts > 0) OVER same_partition)
        THEN 'skipped' ELSE 'unread' END AS finding
    FROM counts WINDOW same_partition AS (PARTITION BY topic, partition_no)
    QUALIFY left_receipts != right_receipts"""
