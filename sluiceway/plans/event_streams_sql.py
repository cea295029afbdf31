"""DuckDB reference queries for the final results of event, receipt and metric streaming jobs."""

from sluiceway.plans.inputs_sql import DECODED_TOPICS, SAMPLES

_EVENT_BATCH_CTES = f"""{DECODED_TOPICS},
    tens AS (
        SELECT *, (row_number() OVER (same ORDER BY log_offset) + 9) // 10 AS batch_no,
            batch_no * 10 <= count(*) OVER same AS complete
        FROM checked WHERE topic = 'app-events' WINDOW same AS (PARTITION BY partition_no))"""

EVENT_READER_STREAM = f"""WITH {DECODED_TOPICS}
    SELECT partition_no, log_offset, id, content, event_time, source,
        printf('topic=%s partition=%d offset=%d key=%s | ID=%d Content=%s Timestamp=%s Source=%s',
               topic, partition_no, log_offset, coalesce(record_key, ''), id, content,
               coalesce(time_text[:10] || ' ' || time_text[12:19], '0001-01-01 00:00:00'), source)
            AS line
    FROM raw_events"""

EVENT_BATCH_READER_STREAM = f"""WITH {_EVENT_BATCH_CTES}
    SELECT partition_no, batch_no, min(log_offset) AS first_offset,
        max(log_offset) + 1 AS committed_offset, 10 - count(reason) AS decoded,
        count(reason) AS rejected
    FROM tens WHERE complete GROUP BY ALL"""

EVENT_FAN_OUT_STREAM = f"""WITH {_EVENT_BATCH_CTES}
    SELECT reader, partition_no, count(*) FILTER (taken) AS handled,
        count(reason) FILTER (taken) AS rejected, count(*) FILTER (NOT taken) AS pending,
        max(log_offset) FILTER (taken) + 1 AS next_offset
    FROM (SELECT *, unnest(['single', 'batch']) AS reader, unnest([true, complete]) AS taken
          FROM tens)
    GROUP BY ALL"""

EVENT_WINDOWS_STREAM = f"""WITH {DECODED_TOPICS}
    SELECT source, date_trunc('minute', event_time) AS minute_start,
        count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
        sum(if(is_late, 0, strlen(content)))::BIGINT AS content_bytes
    FROM (SELECT *, appended_at > event_time + INTERVAL 10 MINUTES AS is_late FROM raw_events)
    WHERE event_time NOT NULL GROUP BY ALL"""

DROP_REDELIVERIES_STREAM = """
    SELECT topic, partition_no, log_offset, appended_at FROM topic_records
    QUALIFY coalesce(appended_at - INTERVAL 60 SECONDS > lag(appended_at) OVER (
        PARTITION BY topic, record_key, record_value
        ORDER BY appended_at, partition_no, log_offset), true)"""

DELIVERY_DEADLINE_STREAM = """
    SELECT partition_no, log_offset, appended_at FROM topic_records r
    WHERE topic = 'app-events' AND NOT EXISTS (
        FROM consumer_receipts c
        WHERE reader = 'single-reader' AND c.topic = r.topic AND c.partition_no = r.partition_no
            AND c.log_offset = r.log_offset
            AND abs(epoch_us(handled_at) - epoch_us(appended_at)) <= 60e6)"""

TASK_STATUS_ALERTS_STREAM = f"""WITH {SAMPLES},
    starts AS (
        FROM statuses QUALIFY value IS DISTINCT FROM
            lag(value) OVER (PARTITION BY connector, task ORDER BY ts, instance))
    SELECT connector, task, ts, instance, lag(value) OVER along AS old_status, value AS new_status,
        lag(ts) OVER along AS old_since
    FROM starts WINDOW along AS (PARTITION BY connector, task ORDER BY ts, instance)
    QUALIFY old_status NOT NULL"""
