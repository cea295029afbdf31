"""DuckDB reference queries for the final results of the CDC streaming jobs."""

from sluiceway.plans.inputs_sql import CHANGES

# Matches one complete or truncated hex-encoded UTF-8 character, falling back to any single byte.
_UTF8_HEX_PATTERN = (
    "(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|.."
)


def _shown(column: str) -> str:
    decoded_chars = f"""list_transform(regexp_extract_all(hex({column}), '{_UTF8_HEX_PATTERN}'), lambda part:
        if(hex(encode(decode(unhex(part), 'replace'))) = part, decode(unhex(part), 'replace'),
           chr(65533)))"""
    return f"coalesce(try(decode({column})), array_to_string({decoded_chars}, ''), '')"


CHANGE_FEED_STREAM = rf"""
    SELECT topic, partition_no, log_offset,
        concat('Topic: ', topic, ' | Partition: ', partition_no, ' | Offset: ', log_offset,
               e'\nKey: ', {_shown("record_key")}, e'\nValue: ', {_shown("record_value")}) AS entry
    FROM change_records
    WHERE topic IN ('postgres-cdc.public.users', 'postgres-cdc.public.orders')"""

REPLICA_SYNC_STREAM = f"""WITH {CHANGES}
    SELECT source_table[8:] AS table_name, row_id AS id, name, email, tier, user_id, product_name,
        quantity, row_time
    FROM winners WHERE source_table IN ('public.users', 'public.orders') AND op != 'd'"""

CAPTURE_TO_REPLICA_STREAM = f"""WITH {CHANGES}
    SELECT source_table[8:] AS table_name, row_id AS id, greatest(lsn, 1) AS lsn, op, name, email,
        tier, user_id, product_name, quantity,
        row_time - to_microseconds(microsecond(row_time) % 1000) AS row_time
    FROM winners WHERE source_table IN ('public.users', 'public.orders') AND op != 'd'"""

TABLE_APPEND_STREAM = f"""WITH {CHANGES}
    SELECT topic, partition_no, log_offset, row_id AS id, order_id, amount, row_time AS created_at
    FROM change_events WHERE source_table = 'public.payments' AND op != 'd'"""

TABLE_UPSERT_STREAM = f"""WITH {CHANGES}
    SELECT row_id AS id, user_id, product_name, quantity, row_time AS order_date, lsn
    FROM orders_now"""

USER_ORDER_TOTALS_STREAM = f"""WITH {CHANGES}
    SELECT user_id, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM orders_now WHERE user_id NOT NULL GROUP BY user_id"""

ORDER_VIEW_STREAM = f"""WITH {CHANGES}
    SELECT o.row_id AS order_id, o.user_id, o.product_name, o.quantity, o.row_time AS order_date,
        o.lsn AS order_lsn, u.name, u.email, u.tier, u.lsn AS user_lsn
    FROM orders_now o
    LEFT JOIN (FROM winners WHERE source_table = 'public.users' AND op != 'd') u
        ON u.row_id = o.user_id"""
