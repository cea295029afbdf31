"""Schema definitions for log records and the archive tables."""

from pyspark.sql import DataFrame, SparkSession

_LOG_FIELDS_DDL = "log_offset BIGINT, partition_no INT, appended_at TIMESTAMP"

RECORD_SCHEMA = (
    f"topic STRING, {_LOG_FIELDS_DDL}, record_key BINARY, record_value BINARY"
)
RECORD_COLUMNS = (
    "topic",
    "log_offset",
    "partition_no",
    "appended_at",
    "record_key",
    "record_value",
)

# Topic, partition and offset uniquely identify a record. LOG_ORDER sorts records across topics.
RECORD_ID_COLUMNS = ("topic", "partition_no", "log_offset")
LOG_ORDER = ("appended_at", *RECORD_ID_COLUMNS)
TOPIC_ORDER = ("appended_at", "partition_no", "log_offset")

SCHEMAS = {
    "chat_messages": f"""{_LOG_FIELDS_DDL}, record_key STRING, id STRING, sender STRING, recipient STRING,
        content STRING, sent_at BIGINT""",
    "block_actions": f"""{_LOG_FIELDS_DDL}, record_key STRING, blocker_id STRING, blocked_id STRING,
        action STRING, sent_at BIGINT""",
    "word_actions": f"{_LOG_FIELDS_DDL}, record_key STRING, word STRING, action STRING, sent_at BIGINT",
    "topic_records": RECORD_SCHEMA,
    "change_records": RECORD_SCHEMA,
    "depot_changes": RECORD_SCHEMA,
    "record_reads": "log_offset BIGINT, partition_no INT, topic STRING, read_at TIMESTAMP",
    "consumer_receipts": """log_offset BIGINT, partition_no INT, topic STRING, reader STRING,
        member_id STRING, handled_at TIMESTAMP""",
    "console_lines": "file_id BIGINT, line_no BIGINT, topic STRING, line STRING",
    "events": """event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING,
        value DOUBLE, props STRING""",
    "shop_users": "id BIGINT, name STRING, email STRING, created_at TIMESTAMP_NTZ",
    "shop_orders": """id BIGINT, user_id BIGINT, product_name STRING, quantity INT,
        order_date TIMESTAMP_NTZ""",
    "metric_samples": """instance STRING, rule_set STRING, ts TIMESTAMP, domain STRING,
        properties STRING, attribute STRING, value STRING""",
    "metric_rules": """rule_id BIGINT, rule_set STRING, kind STRING, pattern STRING,
        metric_name STRING, labels ARRAY<STRUCT<name: STRING, value: STRING>>,
        fixed_value DOUBLE, value_factor DOUBLE, lower_labels BOOLEAN""",
    "admin_reports": """report_id BIGINT, cluster_name STRING, captured_at TIMESTAMP,
        kind STRING, body STRING""",
}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema``, which the optimiser prunes from any union."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
