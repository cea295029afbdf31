"""Shared DuckDB SQL expressions and CTEs that clean and decode the archive tables."""


def tokens(text: str) -> str:
    """Return SQL that splits ``text`` into whitespace-delimited tokens."""
    return rf"regexp_extract_all({text}, '[^\t\n\v\f\r\x{{85}}\p{{Z}}]+')"


def normalize_token(token: str) -> str:
    """Return SQL that trims punctuation from ``token`` and lowercases it for lookup."""
    return f"lower(trim({token}, '.,!?;:\"'''))"


def strict_json(text: str) -> str:
    """Return SQL that parses ``text`` as strict JSON, yielding null if it is invalid.

    The extra check is needed because DuckDB's parser accepts trailing commas, NaN and Inf.
    """
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({text})
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')
        THEN try_cast({text} AS JSON) END"""


def json_string_at(document: str, path: str) -> str:
    """Return SQL that extracts the JSON string at ``path``, or null if there is none."""
    return f"if(json_type({document}, '{path}') = 'VARCHAR', ({document} ->> '{path}'), NULL)"


def json_integer_at(document: str, path: str) -> str:
    """Return SQL that extracts the 64-bit JSON integer at ``path``, or null if there is none."""
    return f"""if(json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT'),
        try_cast(({document} ->> '{path}') AS BIGINT), NULL)"""


def validated_records_cte(records_table: str) -> str:
    """Build the ``checked`` CTE, which adds parsed JSON ``fields`` and a rejection ``reason``."""
    timestamp_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
    return f"""
    wire_fields(topic, name, kind) AS (VALUES
        ('messages', 'id', 'text'), ('messages', 'from', 'text'), ('messages', 'to', 'text'),
        ('messages', 'content', 'text'), ('messages', 'timestamp', 'integer'),
        ('blocked_users', 'blocker_id', 'text'), ('blocked_users', 'blocked_id', 'text'),
        ('blocked_users', 'action', 'text'), ('blocked_users', 'timestamp', 'integer'),
        ('censor-actions', 'word', 'text'), ('censor-actions', 'action', 'text'),
        ('censor-actions', 'timestamp', 'integer'),
        ('app-events', 'id', 'integer'), ('app-events', 'content', 'text'),
        ('app-events', 'timestamp', 'time'), ('app-events', 'source', 'text')),
    documents AS MATERIALIZED (
        SELECT *, row_number() OVER () AS record_no, {strict_json("value_text")} AS document
        FROM (SELECT *, try(decode(record_value)) AS value_text FROM {records_table})),
    known_members AS (
        SELECT record_no, map(list(name), list(member.value ->> '$')) AS fields,
            bool_and(CASE kind
                WHEN 'text' THEN member.type = 'VARCHAR'
                WHEN 'integer' THEN {json_integer_at("member.value", "$")} IS NOT NULL
                ELSE regexp_full_match(member.value ->> '$', '{timestamp_pattern}')
                    AND try_cast(member.value ->> '$' AS TIMESTAMPTZ) IS NOT NULL END) AS fit
        FROM documents, json_each(document) AS member, wire_fields
        WHERE wire_fields.topic = documents.topic AND name = lower(member.key)
            AND strlen(member.key) = length(member.key) AND member.type != 'NULL'
        GROUP BY record_no),
    checked AS MATERIALIZED (
        SELECT *, CASE
            WHEN topic NOT IN (SELECT topic FROM wire_fields) THEN 'unknown_topic'
            WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) NOT IN ('OBJECT', 'NULL') THEN 'not_object'
            WHEN NOT fit THEN 'bad_field' END AS reason
        FROM documents LEFT JOIN known_members USING (record_no))"""


_LOG_COLUMNS = (
    "topic, partition_no, log_offset, appended_at, decode(record_key) AS record_key"
)
_SENT_AT = "coalesce(try_cast(fields['timestamp'] AS BIGINT), 0) AS sent_at"

DECODED_TOPICS = f"""{validated_records_cte("topic_records")},
    raw_messages AS (
        SELECT {_LOG_COLUMNS}, coalesce(fields['id'], '') AS id, coalesce(fields['from'], '') AS sender,
            coalesce(fields['to'], '') AS recipient, coalesce(fields['content'], '') AS content,
            {_SENT_AT}
        FROM checked WHERE topic = 'messages' AND reason IS NULL),
    raw_blocks AS (
        SELECT {_LOG_COLUMNS}, coalesce(fields['blocker_id'], '') AS blocker_id,
            coalesce(fields['blocked_id'], '') AS blocked_id,
            coalesce(fields['action'], '') AS action, {_SENT_AT}
        FROM checked WHERE topic = 'blocked_users' AND reason IS NULL),
    raw_words AS (
        SELECT {_LOG_COLUMNS}, coalesce(fields['word'], '') AS word,
            coalesce(fields['action'], '') AS action, {_SENT_AT}
        FROM checked WHERE topic = 'censor-actions' AND reason IS NULL),
    raw_events AS (
        SELECT {_LOG_COLUMNS}, coalesce(try_cast(fields['id'] AS BIGINT), 0) AS id,
            coalesce(fields['content'], '') AS content, fields['timestamp'] AS time_text,
            try_cast(fields['timestamp'] AS TIMESTAMPTZ) AS event_time,
            coalesce(fields['source'], '') AS source
        FROM checked WHERE topic = 'app-events' AND reason IS NULL)"""


def chat(messages_table: str, blocks_table: str, words_table: str) -> str:
    """Build the CTEs for chat messages, commands, current lists and moderation verdicts."""
    return f"""
    messages AS (
        SELECT partition_no, log_offset, appended_at, coalesce(id, '') AS id,
            coalesce(sender, '') AS sender, coalesce(recipient, '') AS recipient,
            coalesce(content, '') AS content, coalesce(sent_at, 0) AS sent_at
        FROM {messages_table}),
    blocks AS (
        SELECT partition_no, log_offset, appended_at, coalesce(record_key, '') AS owner,
            coalesce(blocked_id, '') AS blocked_id, action, coalesce(sent_at, 0) AS sent_at,
            row_number() OVER (ORDER BY appended_at, partition_no, log_offset) AS turn
        FROM {blocks_table} WHERE action IN ('block', 'unblock')),
    all_words AS (
        SELECT partition_no, log_offset, appended_at, coalesce(record_key, '') AS list_key,
            lower(coalesce(word, '')) AS word_key, coalesce(word, '') AS word, action,
            coalesce(sent_at, 0) AS sent_at,
            row_number() OVER (ORDER BY appended_at, partition_no, log_offset) AS turn
        FROM {words_table} WHERE action IN ('add', 'remove')),
    words AS (FROM all_words WHERE list_key = 'global'),
    last_blocks AS (FROM blocks QUALIFY turn = max(turn) OVER (PARTITION BY owner, blocked_id)),
    last_words AS (FROM all_words QUALIFY turn = max(turn) OVER (PARTITION BY list_key, word_key)),
    blocks_now AS (FROM last_blocks WHERE action = 'block'),
    words_now AS (FROM last_words WHERE action = 'add' AND list_key = 'global'),
    tokens AS (
        SELECT *, {normalize_token("token")} AS form
        FROM (SELECT partition_no, log_offset, appended_at, sender, unnest(parts) AS token,
                  generate_subscripts(parts, 1) AS place
              FROM (SELECT *, {tokens("content")} AS parts FROM messages))),
    block_spells AS (
        SELECT *, lead(appended_at) OVER (PARTITION BY owner, blocked_id ORDER BY turn) AS until
        FROM blocks),
    word_spells AS (
        SELECT *, lead(appended_at) OVER (PARTITION BY word_key ORDER BY turn) AS until FROM words),
    judged_tokens AS (
        SELECT *, form IN (SELECT word_key FROM words_now) AS hit_now, EXISTS (
            FROM word_spells w WHERE word_key = form AND action = 'add'
                AND w.appended_at <= t.appended_at AND (until IS NULL OR t.appended_at < until)
        ) AS hit
        FROM tokens t),
    texts AS (
        SELECT partition_no, log_offset,
            count(*) FILTER (hit) AS found, count(*) FILTER (hit_now) AS found_now,
            string_agg(if(hit, repeat('*', strlen(token)), token), ' ' ORDER BY place) AS starred,
            string_agg(if(hit_now, repeat('*', strlen(token)), token), ' ' ORDER BY place)
                AS starred_now
        FROM judged_tokens GROUP BY ALL),
    screened AS (
        SELECT *, EXISTS (
            FROM block_spells b WHERE owner = recipient AND blocked_id = sender AND action = 'block'
                AND b.appended_at <= m.appended_at AND (until IS NULL OR m.appended_at < until)
        ) AS dropped,
        EXISTS (FROM blocks_now WHERE owner = recipient AND blocked_id = sender) AS dropped_now
        FROM messages m),
    verdicts AS (
        SELECT screened.*, if(dropped, 0, coalesce(found, 0)) AS hits,
            coalesce(found_now, 0) AS hits_now,
            CASE WHEN dropped THEN NULL WHEN found > 0 THEN starred ELSE content END AS masked,
            if(found_now > 0, starred_now, content) AS masked_now,
            CASE WHEN dropped THEN 'dropped' WHEN found > 0 THEN 'masked'
                ELSE 'clean' END AS outcome
        FROM screened LEFT JOIN texts USING (partition_no, log_offset))"""


STORED_CHAT = chat("chat_messages", "block_actions", "word_actions")
RAW_CHAT = f"{DECODED_TOPICS}, {chat('raw_messages', 'raw_blocks', 'raw_words')}"

CHANGES = f"""
    envelopes AS MATERIALIZED (
        SELECT *, coalesce(document -> '$.payload', document) AS e,
            coalesce(key_document -> '$.payload', key_document) AS k
        FROM (SELECT *, {strict_json("value_text")} AS document,
                  {strict_json("key_text")} AS key_document
              FROM (SELECT *, try(decode(record_value)) AS value_text,
                        try(decode(record_key)) AS key_text,
                        row_number() OVER (ORDER BY appended_at, topic, partition_no, log_offset)
                            AS arrival
                    FROM change_records))),
    headers AS (
        SELECT topic, partition_no, log_offset, appended_at, arrival, document,
            {json_string_at("e", "$.source.schema")} || '.' || {json_string_at("e", "$.source.table")}
                AS source_table,
            {json_string_at("e", "$.op")} AS op, {json_integer_at("e", "$.source.lsn")} AS lsn,
            {json_integer_at("e", "$.source.txId")} AS transaction_id,
            epoch_ms({json_integer_at("e", "$.source.ts_ms")}) AT TIME ZONE 'UTC' AS committed_at,
            if(op = 'd', coalesce({json_integer_at("e", "$.before.id")}, {json_integer_at("k", "$.id")}),
               {json_integer_at("e", "$.after.id")}) AS row_id,
            if(op = 'd', NULL, json_extract(e, '$.after')) AS r
        FROM envelopes),
    change_events AS MATERIALIZED (
        SELECT *, {json_string_at("r", "$.name")} AS name, {json_string_at("r", "$.email")} AS email,
            {json_string_at("r", "$.tier")} AS tier, {json_integer_at("r", "$.user_id")} AS user_id,
            {json_string_at("r", "$.product_name")} AS product_name,
            try_cast({json_integer_at("r", "$.quantity")} AS INT) AS quantity,
            {json_integer_at("r", "$.order_id")} AS order_id,
            try_cast({json_string_at("r", "$.amount")} AS DECIMAL(38, 2)) AS amount,
            epoch_ms(coalesce({json_integer_at("r", "$.created_at")}, {json_integer_at("r", "$.order_date")}))
                AS row_time
        FROM headers
        WHERE op IN ('r', 'c', 'u', 'd') AND source_table IS NOT NULL AND lsn > 0
            AND row_id IS NOT NULL),
    changes AS (
        SELECT *, count(*) OVER change AS copies FROM change_events
        WINDOW change AS (PARTITION BY source_table, row_id, lsn)
        QUALIFY arrival = min(arrival) OVER change),
    histories AS (
        FROM changes
        UNION ALL BY NAME
        SELECT 'public.users' AS source_table, id AS row_id, 0 AS lsn, 'r' AS op, name, email,
            created_at AS row_time FROM shop_users
        UNION ALL BY NAME
        SELECT 'public.orders' AS source_table, id AS row_id, 0 AS lsn, 'r' AS op, user_id,
            product_name, quantity, order_date AS row_time FROM shop_orders),
    winners AS (FROM histories QUALIFY lsn = max(lsn) OVER (PARTITION BY source_table, row_id)),
    orders_now AS (FROM winners WHERE source_table = 'public.orders' AND op != 'd')"""

SAMPLES = r"""
    samples AS (
        SELECT DISTINCT *, (instance, domain, properties, attribute) AS series,
            date_trunc('minute', ts) AS minute_start,
            if(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS reading
        FROM metric_samples),
    steps AS (
        SELECT *, lag(reading) OVER along AS old_reading, lag(ts) OVER along AS old_ts,
            if(reading < old_reading, reading, reading - old_reading) AS increase
        FROM samples WHERE reading IS NOT NULL WINDOW along AS (PARTITION BY series ORDER BY ts)),
    tasks AS (
        SELECT DISTINCT domain, properties, parts[1] AS kind, parts[2][11:] AS connector,
            parts[3][6:] AS task
        FROM (SELECT *, string_split(properties, ', ') AS parts FROM metric_samples)
        WHERE domain = 'mq.connect' AND len(parts) = 3 AND parts[2] LIKE 'connector=%'
            AND parts[3] LIKE 'task=%'),
    statuses AS (
        FROM samples JOIN tasks USING (domain, properties)
        WHERE kind = 'type=task-state-metrics' AND attribute = 'status' AND value IS NOT NULL)"""
