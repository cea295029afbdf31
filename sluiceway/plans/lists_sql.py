"""DuckDB SQL equivalents of the list jobs."""

from sluiceway.plans.inputs_sql import STORED_CHAT

COMMAND_VALIDATION = """
    SELECT 'block' AS kind, partition_no, log_offset, coalesce(action, '') AS action,
        coalesce(action IN ('block', 'unblock'), false) AS valid,
        CASE WHEN NOT valid THEN 'unknown_verb'
            WHEN coalesce(blocker_id, '') != coalesce(record_key, '') THEN 'owner_mismatch'
            ELSE 'ok' END AS finding
    FROM block_actions
    UNION ALL
    SELECT 'word', partition_no, log_offset, coalesce(action, ''),
        coalesce(action IN ('add', 'remove'), false) AS valid,
        CASE WHEN NOT valid THEN 'unknown_verb' WHEN record_key = 'global' THEN 'ok'
            ELSE 'unread_key' END
    FROM word_actions"""

BLOCK_STATE = (
    f"WITH {STORED_CHAT} SELECT owner, blocked_id, sent_at AS since FROM blocks_now"
)

WORD_STATE = (
    f"WITH {STORED_CHAT} SELECT word_key, word, sent_at AS since FROM words_now"
)

BLOCK_LISTS = f"""WITH {STORED_CHAT}
    SELECT owner, count(*) FILTER (action = 'block') AS list_size,
        coalesce(string_agg(blocked_id || '=' || sent_at, ',' ORDER BY blocked_id)
                 FILTER (action = 'block'), '') AS entries
    FROM last_blocks GROUP BY owner"""

WORD_LIST = f"""WITH {STORED_CHAT}
    SELECT 'global' AS list_key, count(*) AS list_size,
        coalesce(string_agg(word || '=' || sent_at, ',' ORDER BY word_key), '') AS entries
    FROM words_now"""

# Requires the CTEs ``lists`` (list_key) and ``members`` (list_key, member, label, sent_at).
_PAGINATION_SQL = """counts AS (
        SELECT list_key, greatest(ceil(count(member) / 500), 1)::BIGINT AS pages
        FROM lists LEFT JOIN members USING (list_key) GROUP BY list_key),
    blank AS (SELECT list_key, unnest(range(pages)) AS page, pages FROM counts),
    placed AS (
        SELECT members.*, ('0x' || md5(member)[:8])::BIGINT % pages AS page
        FROM members JOIN counts USING (list_key))
    SELECT list_key, page, pages, count(member) AS page_size,
        coalesce(string_agg(label || '=' || sent_at, ',' ORDER BY member), '') AS entries
    FROM blank LEFT JOIN placed USING (list_key, page) GROUP BY list_key, page, pages"""

BLOCK_LIST_PAGES = f"""WITH {STORED_CHAT},
    lists(list_key) AS (SELECT DISTINCT owner FROM last_blocks),
    members(list_key, member, label, sent_at) AS (
        SELECT owner, blocked_id, blocked_id, sent_at FROM blocks_now),
    {_PAGINATION_SQL}"""

WORD_LIST_PAGES = f"""WITH {STORED_CHAT},
    lists(list_key) AS (SELECT 'global'),
    members(list_key, member, label, sent_at) AS (
        SELECT 'global', word_key, word, sent_at FROM words_now),
    {_PAGINATION_SQL}"""

BLOCKED_COUNTS = f"""WITH {STORED_CHAT},
    known(user_id) AS (
        SELECT sender FROM messages UNION SELECT recipient FROM messages
        UNION SELECT coalesce(record_key, '') FROM block_actions)
    SELECT user_id, (SELECT count(*) FROM blocks_now WHERE owner = user_id) AS blocked_count,
        user_id IN (SELECT owner FROM blocks) AS has_list
    FROM known"""

LIST_SIZE_HISTORY = f"""WITH {STORED_CHAT},
    moves AS (
        SELECT 'block' AS kind, partition_no, log_offset, owner AS list_key, blocked_id AS member,
            (action = 'block')::INT AS present, turn FROM blocks
        UNION ALL
        SELECT 'word', partition_no, log_offset, list_key, word_key, (action = 'add')::INT, turn
        FROM all_words),
    deltas AS (
        SELECT *, present - lag(present, 1, 0)
            OVER (PARTITION BY kind, list_key, member ORDER BY turn) AS delta
        FROM moves)
    SELECT kind, partition_no, log_offset, list_key, delta,
        (sum(delta) OVER (PARTITION BY kind, list_key ORDER BY turn))::BIGINT AS list_size
    FROM deltas"""

LATE_COMMAND_CONFLICTS = f"""WITH {STORED_CHAT},
    by_clock AS (
        FROM blocks QUALIFY row_number()
            OVER (PARTITION BY owner, blocked_id ORDER BY sent_at DESC, turn DESC) = 1)
    SELECT owner, blocked_id, a.action AS arrival_action, a.sent_at AS arrival_sent_at,
        c.action AS clock_action, c.sent_at AS clock_sent_at
    FROM last_blocks a JOIN by_clock c USING (owner, blocked_id) WHERE a.action != c.action"""
