"""DuckDB reference queries for the CDC batch jobs."""

from sluiceway.plans.inputs_sql import CHANGES, json_string_at

CHANGE_CAPTURE_PUBLISH = f"""WITH {CHANGES}
    SELECT 'postgres-cdc.' || source_table AS topic, row_id, greatest(h.lsn, 1) AS lsn, op, name,
        email, user_id, product_name, quantity,
        floor(epoch_us(row_time) / 1000)::BIGINT AS row_time_ms
    FROM histories h WHERE source_table IN ('public.users', 'public.orders')
    QUALIFY h.lsn = max(h.lsn) OVER (PARTITION BY source_table, row_id, greatest(h.lsn, 1))"""

DECODE_CHANGES = f"""WITH {CHANGES}
    SELECT topic, partition_no, log_offset, source_table, op, lsn, row_id, committed_at, name,
        email, tier, user_id, product_name, quantity, order_id, amount, row_time
    FROM change_events"""

APPLY_CHANGES = f"""WITH {CHANGES}
    SELECT row_id AS id, user_id, product_name, quantity, row_time AS order_date, lsn
    FROM orders_now"""

POLL_TABLE = "SELECT *, 1 AS poll_no FROM shop_users WHERE created_at NOT NULL"

TABLE_UPSERT = f"""WITH {CHANGES}
    SELECT row_id AS id, name, email, row_time AS created_at, tier,
        CASE WHEN lsn = 0 THEN 'kept' WHEN min(lsn) OVER same = 0 THEN 'updated'
            ELSE 'inserted' END AS outcome
    FROM histories WHERE source_table = 'public.users' AND op != 'd'
    WINDOW same AS (PARTITION BY row_id) QUALIFY lsn = max(lsn) OVER same"""

TABLE_RESYNC = f"""WITH {CHANGES}
    SELECT coalesce(c.id, s.row_id) AS id,
        CASE WHEN c.id IS NULL THEN 'missing' WHEN s.row_id IS NULL THEN 'extra'
            ELSE 'changed' END AS difference,
        if(difference != 'changed', '', concat_ws(',',
            if(c.user_id IS DISTINCT FROM s.user_id, 'user_id', NULL),
            if(c.product_name IS DISTINCT FROM s.product_name, 'product_name', NULL),
            if(c.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
            if(c.order_date IS DISTINCT FROM s.row_time, 'order_date', NULL))) AS changed_columns,
        s.user_id, s.product_name, s.quantity, s.row_time AS order_date
    FROM shop_orders c FULL JOIN orders_now s ON c.id = s.row_id
    WHERE difference != 'changed' OR changed_columns != ''
    """

ORPHAN_ORDERS = f"""WITH {CHANGES}
    SELECT o.row_id AS order_id, o.user_id, if(u.op = 'd', 'deleted', 'never_seen') AS cause,
        u.lsn AS deleted_lsn
    FROM orders_now o
        LEFT JOIN winners u ON u.source_table = 'public.users' AND u.row_id = o.user_id
    WHERE o.user_id NOT NULL AND coalesce(u.op, 'd') = 'd'"""

USER_HISTORY = f"""WITH {CHANGES},
    turns AS (
        FROM histories WHERE source_table = 'public.users'
        WINDOW along AS (PARTITION BY row_id ORDER BY lsn)
        QUALIFY op = 'd' OR lag(op, 1, 'd') OVER along = 'd'
            OR lag([name, email, tier]) OVER along IS DISTINCT FROM [name, email, tier])
    SELECT row_id AS id, count(*) FILTER (op != 'd') OVER along AS version_no, name, email, tier,
        lsn AS from_lsn, lead(lsn) OVER along AS to_lsn, committed_at AS valid_from,
        lead(committed_at) OVER along AS valid_to
    FROM turns WINDOW along AS (PARTITION BY row_id ORDER BY lsn) QUALIFY op != 'd'"""

_ORDERS_AS_OF_TEMPLATE = """(
    FROM histories
    WHERE source_table = 'public.orders' AND (lsn = 0 OR committed_at <= '{} 00:00:00+00')
    QUALIFY lsn = max(lsn) OVER (PARTITION BY row_id) AND op != 'd')"""

ORDERS_BETWEEN_TIMES = f"""WITH {CHANGES}
    SELECT row_id AS id,
        CASE WHEN a.op IS NULL THEN 'inserted' WHEN b.op IS NULL THEN 'deleted'
            ELSE 'updated' END AS net_change,
        a.user_id AS old_user_id, b.user_id AS new_user_id,
        a.product_name AS old_product_name, b.product_name AS new_product_name,
        a.quantity AS old_quantity, b.quantity AS new_quantity
    FROM {_ORDERS_AS_OF_TEMPLATE.format("2025-03-10")} a
        FULL JOIN {_ORDERS_AS_OF_TEMPLATE.format("2025-03-24")} b USING (row_id)
    WHERE net_change != 'updated' OR (a.user_id, a.product_name, a.quantity)
        IS DISTINCT FROM (b.user_id, b.product_name, b.quantity)"""

ORDERS_WITH_USER_ASOF = f"""WITH {CHANGES}
    SELECT o.row_id AS order_id, o.lsn, o.user_id, o.quantity,
        coalesce(u.op != 'd', false) AS user_found, u.name, u.email
    FROM (FROM changes WHERE source_table = 'public.orders' AND op = 'c') o
        ASOF LEFT JOIN (FROM histories WHERE source_table = 'public.users') u
        ON u.row_id = o.user_id AND u.lsn <= o.lsn"""

CHANGE_SEQUENCE_AUDIT = f"""WITH {CHANGES},
    examined AS (
        SELECT *,
            lag(op, 1, 'd') OVER (PARTITION BY source_table, row_id ORDER BY lsn) != 'd' AS existed,
            EXISTS (FROM changes c WHERE c.source_table = h.source_table AND c.row_id = h.row_id
                        AND c.lsn > h.lsn AND c.arrival < h.arrival) AS overtaken
        FROM histories h WHERE source_table IN ('public.users', 'public.orders'))
    FROM (SELECT source_table[8:] AS table_name, row_id, lsn,
              unnest([if(op = 'c' AND existed, 'create_over_existing', NULL),
                      if(op IN ('u', 'd') AND NOT existed, 'missing_row', NULL),
                      if(copies > 1, 'repeated', NULL),
                      if(overtaken, 'overtaken', NULL)]) AS finding, op
          FROM examined WHERE lsn > 0)
    WHERE finding NOT NULL"""

CHANGE_SCHEMA_DRIFT = f"""WITH {CHANGES},
    parts AS (
        SELECT source_table, lsn, arrival,
            unnest(json_extract(document, '$.schema.fields[*]')) AS part
        FROM change_events),
    entries AS (
        SELECT *, unnest(json_extract(part, '$.fields[*]')) AS entry
        FROM parts WHERE (part ->> '$.field') = 'after'),
    declared AS (
        SELECT source_table, {json_string_at("entry", "$.field")} AS column_name,
            {json_string_at("entry", "$.type")} AS column_type, count(DISTINCT arrival) AS records,
            min(lsn) AS first_lsn, max(lsn) AS last_lsn
        FROM entries WHERE column_name NOT NULL AND column_type NOT NULL GROUP BY ALL)
    SELECT *, first_lsn > min(first_lsn) OVER same AS added,
        last_lsn < max(last_lsn) OVER same AS removed
    FROM declared WINDOW same AS (PARTITION BY source_table)"""

CHANGE_FEED_REPORT = f"""WITH {CHANGES}
    SELECT source_table, (committed_at AT TIME ZONE 'UTC')::DATE AS commit_day,
        count(*) FILTER (op = 'r') AS reads, count(*) FILTER (op = 'c') AS creates,
        count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
        count(DISTINCT row_id) AS rows_touched, count(DISTINCT transaction_id) AS transactions,
        avg(epoch_us(appended_at) - epoch_us(committed_at)) / 1000 AS mean_delay_ms,
        max(epoch_us(appended_at) - epoch_us(committed_at)) / 1000 AS max_delay_ms
    FROM changes WHERE committed_at NOT NULL GROUP BY ALL"""
