"""DuckDB SQL reference queries for the record jobs."""

from sluiceway.plans.inputs_sql import DECODED_TOPICS, validated_records_cte

_HEX_COLUMNS = "hex(record_key) AS key_hex, hex(record_value) AS value_hex"

EVENT_PUBLISH = """
    SELECT 'key-' || event_id AS record_key, event_id AS id, coalesce(props, '') AS content,
        ts AT TIME ZONE 'UTC' AS event_time, 'producer' AS source
    FROM events"""

CONSOLE_LINES_LOAD = rf"""WITH
    halves AS (
        SELECT *, if(contains(line, ':'), split_part(line, ':', 1), NULL) AS record_key,
            if(contains(line, ':'), encode(regexp_extract(line, '(?s):(.*?)\r?$', 1)), NULL)
                AS record_value
        FROM console_lines),
    {validated_records_cte("halves")}
    SELECT file_id, line_no, topic, if(record_key IS NULL, 'rejected', 'loaded') AS status,
        record_key, value_text AS record_value, reason IS NULL AS decodes
    FROM checked"""

MESSAGE_FEED_EXPORT = rf"""WITH {DECODED_TOPICS}
    SELECT partition_no, log_offset,
        format(e'📨 [{{}}] From: {{}} → To: {{}}\n   Content: {{}}\n   Timestamp: {{}}',
               id, sender, recipient, content, sent_at) AS entry
    FROM raw_messages"""

DECODE_CHAT_RECORDS = f"""WITH {DECODED_TOPICS}
    SELECT topic, partition_no, log_offset, record_key, id, sender, recipient, content, blocker_id,
        blocked_id, word, action, sent_at
    FROM (FROM raw_messages UNION ALL BY NAME FROM raw_blocks UNION ALL BY NAME FROM raw_words)"""

QUARANTINE_RECORDS = f"""WITH {DECODED_TOPICS}
    SELECT topic, partition_no, log_offset, reason, {_HEX_COLUMNS} FROM checked WHERE reason NOT NULL"""

PARTITION_REPLAY = f"""
    SELECT log_offset, row_number() OVER (ORDER BY log_offset) AS replay_no, appended_at, {_HEX_COLUMNS}
    FROM topic_records WHERE topic = 'messages' AND partition_no = 0"""

TOPIC_HEAD = f"""
    SELECT topic,
        (row_number() OVER (PARTITION BY topic ORDER BY log_offset, partition_no))::INT AS head_no,
        partition_no, log_offset, {_HEX_COLUMNS}
    FROM topic_records QUALIFY head_no <= 10"""

COUNT_BATCHES = """
    SELECT topic, partition_no, log_offset, n // 10 + 1 AS batch_no, (n % 10 + 1)::INT AS place,
        count(*) OVER (PARTITION BY topic, partition_no, n // 10) = 10 AS complete
    FROM (SELECT *,
              row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset) - 1 AS n
          FROM topic_records)"""

KEY_PLACEMENT_AUDIT = """
    SELECT topic, count(*) AS records, count(*) - count(record_key) AS unkeyed_records,
        count(DISTINCT record_key) AS record_keys,
        count(DISTINCT record_key) FILTER (places > 1) AS scattered_keys,
        count(record_key) FILTER (places > 1) AS scattered_records,
        max(uses) / nullif(count(record_key), 0) AS busiest_key_share
    FROM (SELECT *, count(DISTINCT partition_no) OVER same AS places,
              count(record_key) OVER same AS uses
          FROM topic_records WINDOW same AS (PARTITION BY topic, record_key))
    GROUP BY topic"""

DROP_REDELIVERIES = """
    SELECT topic, partition_no, log_offset, appended_at, count(*) OVER same AS copies,
        max(appended_at) OVER same AS last_appended_at
    FROM topic_records WINDOW same AS (PARTITION BY topic, record_key, record_value)
    QUALIFY row_number() OVER (same ORDER BY appended_at, partition_no, log_offset) = 1"""
