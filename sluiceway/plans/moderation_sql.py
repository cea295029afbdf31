"""DuckDB SQL reference queries for the moderation jobs."""

from sluiceway.plans.inputs_sql import DECODED_TOPICS, STORED_CHAT, chat

MODERATE_HISTORY = f"""WITH {STORED_CHAT}
    SELECT partition_no, log_offset, recipient AS record_key, id, sender, recipient,
        masked AS content, sent_at, hits
    FROM verdicts WHERE NOT dropped"""

_BACKDATED_COLUMNS = "* REPLACE (appended_at - INTERVAL 1000 YEARS AS appended_at)"

MODERATION_CATCH_UP = f"""WITH {DECODED_TOPICS},
    every_block AS (SELECT {_BACKDATED_COLUMNS} FROM block_actions UNION ALL BY NAME FROM raw_blocks),
    every_word AS (SELECT {_BACKDATED_COLUMNS} FROM word_actions UNION ALL BY NAME FROM raw_words),
    {chat("raw_messages", "every_block", "every_word")}
    SELECT partition_no, log_offset, sender, recipient, outcome, masked AS content FROM verdicts"""

DROP_BLOCKED_CURRENT = f"""WITH {STORED_CHAT}
    SELECT partition_no, log_offset, id, sender, recipient, content, sent_at
    FROM screened WHERE NOT dropped_now"""

DROP_BLOCKED_ASOF = f"""WITH {STORED_CHAT}
    SELECT partition_no, log_offset, id, sender, recipient, content, sent_at
    FROM screened WHERE NOT dropped"""

BLOCKED_MESSAGES = f"""WITH {STORED_CHAT}
    SELECT m.partition_no, m.log_offset, id, sender, recipient, b.appended_at AS blocked_at,
        m.appended_at < b.appended_at AS before_block
    FROM messages m JOIN blocks_now b ON owner = recipient AND blocked_id = sender"""

MASK_WORDS_CURRENT = f"""WITH {STORED_CHAT}
    SELECT partition_no, log_offset, masked_now AS content, hits_now AS hits FROM verdicts"""

MASK_WORDS_ASOF = f"""WITH {STORED_CHAT}
    SELECT partition_no, log_offset, if(found > 0, starred, content) AS content,
        coalesce(found, 0) AS hits
    FROM messages LEFT JOIN texts USING (partition_no, log_offset)"""

MASKING_AUDIT = f"""WITH {STORED_CHAT},
    causes AS (
        SELECT partition_no, log_offset, string_agg(DISTINCT form, ' ' ORDER BY form) AS words
        FROM judged_tokens WHERE hit GROUP BY ALL)
    SELECT partition_no, log_offset, id, content AS content_before, masked AS content_after, words
    FROM verdicts JOIN causes USING (partition_no, log_offset) WHERE masked != content"""

MODERATION_DAILY_REPORT = f"""WITH {STORED_CHAT}
    SELECT (appended_at AT TIME ZONE 'UTC')::DATE AS report_day, count(*) AS messages,
        count(*) FILTER (outcome = 'dropped') AS dropped,
        count(*) FILTER (outcome = 'masked') AS masked,
        count(*) FILTER (outcome = 'clean') AS clean,
        sum(hits)::BIGINT AS masked_tokens, count(DISTINCT sender) AS senders,
        count(DISTINCT sender) FILTER (outcome != 'clean') AS flagged_senders
    FROM verdicts GROUP BY report_day"""

REMODERATION_DIFF = f"""WITH {STORED_CHAT}
    SELECT partition_no, log_offset,
        CASE WHEN dropped_now THEN 'now_dropped' WHEN dropped THEN 'now_delivered'
            ELSE 'text_changed' END AS difference,
        masked AS content_then, if(dropped_now, NULL, masked_now) AS content_now
    FROM verdicts WHERE content_then IS DISTINCT FROM content_now"""

BLOCK_HISTORY = f"""WITH {STORED_CHAT},
    switches AS (
        FROM blocks QUALIFY action != lag(action, 1, 'unblock')
            OVER (PARTITION BY owner, blocked_id ORDER BY turn)),
    periods AS (
        SELECT owner, blocked_id, (row_number() OVER pair + 1) // 2 AS period_no,
            appended_at AS started_at, lead(appended_at) OVER pair AS ended_at
        FROM switches WINDOW pair AS (PARTITION BY owner, blocked_id ORDER BY turn)
        QUALIFY action = 'block')
    SELECT *, (SELECT count(*) FROM messages
               WHERE recipient = owner AND sender = blocked_id AND appended_at >= started_at
                   AND (ended_at IS NULL OR appended_at < ended_at)) AS stopped
    FROM periods"""

BANNED_WORD_HITS = f"""WITH {STORED_CHAT},
    fired AS (
        SELECT form, sender, appended_at, (partition_no, log_offset) AS record
        FROM judged_tokens SEMI JOIN (FROM screened WHERE NOT dropped)
            USING (partition_no, log_offset)
        WHERE hit)
    SELECT word_key, word_key IN (SELECT word_key FROM words_now) AS active, count(form) AS hits,
        count(DISTINCT record) AS messages, count(DISTINCT sender) AS senders,
        max(appended_at) AS last_hit_at
    FROM (SELECT DISTINCT word_key FROM words WHERE action = 'add')
        LEFT JOIN fired ON form = word_key
    GROUP BY word_key"""

SENDER_ABUSE_RANKING = f"""WITH {STORED_CHAT},
    senders AS (
        SELECT sender, (SELECT count(*) FROM blocks_now WHERE blocked_id = sender) AS blocked_by,
            count(*) AS messages, count(*) FILTER (outcome = 'dropped') AS dropped,
            count(*) FILTER (outcome = 'masked') AS masked
        FROM verdicts WHERE sender != '' GROUP BY sender)
    SELECT sender,
        (row_number() OVER (ORDER BY blocked_by DESC, dropped DESC, masked DESC, sender))::INT
            AS place,
        blocked_by, messages, dropped, masked
    FROM senders QUALIFY place <= 100"""

INBOX_LATEST = f"""WITH {STORED_CHAT},
    originals AS (
        FROM verdicts WHERE NOT dropped QUALIFY row_number() OVER (
            PARTITION BY id, sender, recipient, content, sent_at
            ORDER BY appended_at, partition_no, log_offset) = 1)
    SELECT recipient,
        (row_number() OVER (PARTITION BY recipient
            ORDER BY appended_at DESC, partition_no DESC, log_offset DESC))::INT AS place,
        id, sender, masked AS content, appended_at
    FROM originals QUALIFY place <= 10"""

MASK_EVASIONS = rf"""WITH {STORED_CHAT}
    SELECT form AS spelling, word_key, count(*) AS uses,
        count(DISTINCT (t.partition_no, t.log_offset)) AS messages,
        count(DISTINCT sender) AS senders
    FROM tokens t JOIN words_now ON word_key = regexp_replace(form, '[^\pL\pN]', '', 'g')
    WHERE word_key != '' AND form NOT IN (SELECT word_key FROM words_now) GROUP BY ALL"""

BANNED_WORD_SUGGESTIONS = f"""WITH {STORED_CHAT},
    labelled AS (
        SELECT partition_no, log_offset, EXISTS (
            FROM blocks b WHERE action = 'block' AND owner = recipient AND blocked_id = sender
                AND b.appended_at BETWEEN m.appended_at AND m.appended_at + INTERVAL 24 HOURS
        ) AS bad
        FROM messages m),
    usual AS (SELECT (count(*) FILTER (bad) + 1) / (count(*) + 2) AS p FROM labelled)
    SELECT form AS token, count(*) FILTER (bad) AS flagged, count(*) FILTER (NOT bad) AS unflagged,
        (flagged + 20 * (FROM usual)) / (count(*) + 20) / (FROM usual) AS lift
    FROM (SELECT DISTINCT partition_no, log_offset, form FROM tokens)
        JOIN labelled USING (partition_no, log_offset)
    WHERE form != '' AND form NOT IN (SELECT word_key FROM words_now)
    GROUP BY form HAVING count(*) >= 5"""
