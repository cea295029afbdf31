"""DuckDB reference queries for the final results of the chat streaming jobs."""

from sluiceway.plans.inputs_sql import DECODED_TOPICS, RAW_CHAT, STORED_CHAT, chat

_DELIVERIES_QUERY = """
    SELECT partition_no, log_offset, recipient AS record_key, id, sender, recipient,
        masked AS content, sent_at
    FROM verdicts WHERE NOT dropped"""

MODERATION_SERVICE_STREAM = f"WITH {RAW_CHAT} {_DELIVERIES_QUERY}"


def _with_read_time_sql(decoded_table: str, topic: str, *replacements: str) -> str:
    """Build a query that replaces a decoded topic's append times with its read times."""
    columns = ", ".join(["coalesce(read_at, 'infinity') AS appended_at", *replacements])
    return f"""SELECT d.* REPLACE ({columns}) FROM {decoded_table} d
        LEFT JOIN (FROM record_reads WHERE topic = '{topic}') r
            ON (r.partition_no, r.log_offset) = (d.partition_no, d.log_offset)"""


# Preserve log order for commands with the same read time.
_LOG_ORDER_COLUMNS = (
    "0 AS partition_no",
    "row_number() OVER (ORDER BY d.appended_at, d.partition_no, d.log_offset) AS log_offset",
)

MODERATION_UNORDERED_STREAM = f"""WITH {DECODED_TOPICS},
    read_messages AS ({_with_read_time_sql("raw_messages", "messages")}),
    read_blocks AS ({_with_read_time_sql("raw_blocks", "blocked_users", *_LOG_ORDER_COLUMNS)}),
    read_words AS ({_with_read_time_sql("raw_words", "censor-actions", *_LOG_ORDER_COLUMNS)}),
    {chat("read_messages", "read_blocks", "read_words")} {_DELIVERIES_QUERY}"""

BLOCK_MANAGER_STREAM = f"""WITH {RAW_CHAT}
    SELECT owner, blocked_id, action = 'block' AS active, if(active, sent_at, NULL) AS since
    FROM last_blocks"""

WORD_MANAGER_STREAM = f"""WITH {RAW_CHAT}
    SELECT list_key, word_key, action = 'add' AS active, if(active, word, NULL) AS word,
        if(active, sent_at, NULL) AS since
    FROM last_words"""

MODERATE_FIXED_RULES_STREAM = f"""WITH {STORED_CHAT}
    SELECT partition_no, log_offset, recipient AS record_key, id, sender, masked_now AS content
    FROM verdicts WHERE NOT dropped_now"""

SENDER_FLOOD_STREAM = """
    SELECT sender, date_trunc('minute', appended_at) - to_minutes(back) AS window_start,
        count(DISTINCT recipient) AS recipients, count(*) AS messages
    FROM (SELECT *, unnest(range(5)) AS back FROM chat_messages)
    WHERE sender != '' AND recipient != '' GROUP BY ALL HAVING recipients >= 10"""

CONVERSATION_SESSIONS_STREAM = """WITH
    openings AS (
        SELECT least(sender, recipient) AS user_a, greatest(sender, recipient) AS user_b, sender,
            appended_at,
            appended_at - lag(appended_at) OVER (PARTITION BY user_a, user_b ORDER BY appended_at)
                > INTERVAL 30 MINUTES AS fresh
        FROM chat_messages WHERE sender != '' AND recipient != '' AND sender != recipient),
    numbered AS (
        SELECT *,
            count(*) FILTER (fresh) OVER (PARTITION BY user_a, user_b ORDER BY appended_at) AS n
        FROM openings)
    SELECT user_a, user_b, min(appended_at) AS started_at, max(appended_at) AS ended_at,
        count(*) FILTER (sender = user_a) AS from_a, count(*) FILTER (sender = user_b) AS from_b
    FROM numbered GROUP BY user_a, user_b, n"""

# Omits each delivery's partition and offset in the output topic, which the job assigns.
CHAT_DELIVERIES = f"""WITH
    sent_blocks AS (SELECT * REPLACE (blocker_id AS record_key) FROM block_actions),
    sent_words AS (SELECT * REPLACE ('global' AS record_key) FROM word_actions),
    {chat("chat_messages", "sent_blocks", "sent_words")}
    SELECT partition_no AS source_partition, log_offset AS source_offset, recipient AS record_key,
        id, sender, masked AS content, sent_at
    FROM verdicts WHERE NOT dropped"""
