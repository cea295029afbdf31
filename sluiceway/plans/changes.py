"""Change data capture (CDC) jobs that publish changes, rebuild tables and audit the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.concurrency import run_concurrently
from sluiceway.folders import materialize, resolve_output_folder, save_table
from sluiceway.functions.sql import literal
from sluiceway.functions.times import utc_time, wall_time_from_millis
from sluiceway.operators import change_audits, changes, codec, replicas
from sluiceway.operators.changes import (
    ORDERS,
    PAYMENTS,
    TOPIC_PREFIX,
    USERS,
    CapturedTable,
)
from sluiceway.plans.inputs import (
    SNAPSHOTS,
    read_raw_records,
    read_snapshot,
    read_snapshots,
)
from sluiceway.schemas import RECORD_ID_COLUMNS
from sluiceway.sources.change_feed import ChangeFeed
from sluiceway.sources.keyed_table import PARTITION_ROWS, KeyedTable
from sluiceway.sources.polling import IncrementalCopy
from sluiceway.sources.tables import read_table

_TABLES = (USERS, ORDERS, PAYMENTS)
_COLUMN_TYPES = {
    name: column_type
    for table in _TABLES
    for name, column_type in table.columns.items()
}
_ROW_MILLIS = "coalesce(after.created_at, after.order_date)"


def change_capture_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(SNAPSHOTS),
    topic_prefix: str = TOPIC_PREFIX,
    partitions: int = 1,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Publish each table's snapshot followed by its changes, and return the decoded feed.

    Writes one topic per table to ``topics`` and malformed records to ``quarantine``. The snapshot
    is published as read events at LSN 1, in key ranges of ``chunk_rows`` rows. A rerun resumes an
    interrupted snapshot from the range where it stopped and publishes only new records.
    """
    snapshots = read_snapshots(spark, data_dir, tables)
    folder = resolve_output_folder(spark, output_dir, "change-capture-publish")
    feed = ChangeFeed(spark, folder, topic_prefix, partitions, chunk_rows)
    feed.publish(snapshots, _read_change_records(spark, data_dir))
    published = changes.decode_envelopes(feed.records(), _TABLES)
    return codec.filter_valid(published).selectExpr(
        "topic",
        "row_id",
        "lsn",
        "op",
        *_typed_column_exprs("name", "email", "user_id", "product_name", "quantity"),
        f"{_ROW_MILLIS} AS row_time_ms",
    )


def decode_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the change records of all tables into typed rows, restoring timestamps and decimals.

    A single pass writes valid rows to ``records/status=decoded`` and records without a change event
    to ``records/status=quarantined``, along with their raw bytes and the failure reason.
    """
    typed = changes.decode_envelopes(
        _read_change_records(spark, data_dir), _TABLES
    ).selectExpr(
        *RECORD_ID_COLUMNS,
        changes.QUALIFIED_NAME_EXPR,
        "op",
        "lsn",
        "row_id",
        "committed_at",
        *_typed_column_exprs("name", "email", "tier"),
        *_typed_column_exprs("user_id", "product_name", "quantity"),
        *_typed_column_exprs("order_id", "amount"),
        f"{_ROW_MILLIS} AS row_millis",
        f"{wall_time_from_millis('row_millis')} AS row_time",
        "if(problem IS NULL, NULL, struct(problem AS reason, record_key, record_value)) AS damage",
        "if(problem IS NULL, 'decoded', 'quarantined') AS status",
    )
    folder = resolve_output_folder(spark, output_dir, "decode-changes")
    stored = save_table(typed.drop("row_millis"), f"{folder}/records", ["status"])
    return stored.filter("status = 'decoded'").drop("damage", "status")


def apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the current ``orders`` table from its snapshot and stored changes."""
    orders = replicas.surviving(_load_latest_events(spark, data_dir, ORDERS))
    folder = resolve_output_folder(spark, output_dir, "apply-changes")
    return save_table(
        orders.selectExpr("id", *ORDERS.columns, "lsn"), f"{folder}/orders"
    )


def poll_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "shop_users",
    cursor: Sequence[str] = ("created_at", "id"),
) -> DataFrame:
    """Incrementally load rows past the saved cursor into a replica, and return the replica.

    Each run on the same ``output_dir`` is one poll.
    """
    source = read_table(spark, data_dir, table)
    folder = resolve_output_folder(spark, output_dir, "poll-table")
    replica = IncrementalCopy(spark, f"{folder}/{table}", source.schema, cursor)
    replica.poll(source)
    return replica.rows()


def table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 1,
    partition_rows: int = PARTITION_ROWS,
) -> DataFrame:
    """Upsert the latest user rows into a replica whose schema lacks the newest column.

    The ``users`` replica is range-partitioned by key, with about ``partition_rows`` rows per
    partition. Only partitions with changed rows are rewritten. Delivery is at-least-once and the
    upsert is idempotent, so repeated ``deliveries`` and reruns write nothing.
    """
    folder = resolve_output_folder(spark, output_dir, "table-upsert")
    users = KeyedTable(spark, f"{folder}/users", ["id"], partition_rows)
    snapshot = read_snapshot(spark, data_dir, USERS).selectExpr(
        "*", "'kept' AS outcome"
    )
    events = changes.decode_table_events(_read_change_records(spark, data_dir), USERS)
    upsert_events = changes.distinct_changes(events).filter("op != 'd'")
    latest = changes.get_latest_changes(upsert_events).selectExpr("id", *USERS.columns)
    _, updates = run_concurrently(
        spark,
        lambda: users.create(snapshot),
        lambda: materialize(latest, "user-updates"),
    )
    for _ in range(deliveries):
        users.upsert(replicas.with_outcome(updates, users.lookup(updates), ["id"]))
    return users.read().selectExpr("id", *USERS.columns, "outcome")


def table_resync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition_rows: int = PARTITION_ROWS,
    max_deletes: int | None = None,
) -> DataFrame:
    """Reconcile the orders replica with the current source table, and return the differences.

    The ``orders`` replica is initialized from the snapshot. Each missing, extra or changed order is
    returned with its stored values after the resync. Only the affected key ranges are rewritten,
    and none are if more than ``max_deletes`` rows would be deleted. A rerun finds no differences
    and writes nothing.
    """
    folder = resolve_output_folder(spark, output_dir, "table-resync")
    orders = KeyedTable(spark, f"{folder}/orders", ["id"], partition_rows)
    current_orders = replicas.surviving(
        _load_latest_events(spark, data_dir, ORDERS)
    ).select("id", *ORDERS.columns)
    _, source = run_concurrently(
        spark,
        lambda: orders.create(read_snapshot(spark, data_dir, ORDERS)),
        lambda: materialize(current_orders, "present-orders"),
    )
    differences = orders.resync(source, max_deletes).selectExpr(
        "key.id", "difference", "array_join(changed_columns, ',') AS changed_columns"
    )
    return differences.join(orders.lookup(differences), "id", "left")


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rebuilt orders that violate the source database's foreign key to users."""
    orders = replicas.surviving(
        _load_latest_events(spark, data_dir, ORDERS.only("user_id"))
    )
    users = _load_latest_events(spark, data_dir, USERS.only())
    return replicas.orphans(orders, users, "user_id").withColumnRenamed(
        "id", "order_id"
    )


def user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's versions and validity intervals (SCD Type 2) to ``user_history``."""
    history = replicas.versions(
        _load_history(spark, data_dir, USERS), ["name", "email", "tier"]
    )
    folder = resolve_output_folder(spark, output_dir, "user-history")
    return save_table(history, f"{folder}/user_history")


def orders_between_times(
    spark: SparkSession,
    data_dir: str,
    earlier: str = "2025-03-10",
    later: str = "2025-03-24",
) -> DataFrame:
    """Return the net changes to the orders table between two UTC timestamps."""
    return replicas.net_changes(
        _load_history(spark, data_dir, ORDERS),
        ["user_id", "product_name", "quantity"],
        utc_time(earlier),
        utc_time(later),
    )


def orders_with_user_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new order to its user's name and email as of the order's creation."""
    events = changes.decode_table_events(
        _read_change_records(spark, data_dir), ORDERS.only("user_id", "quantity")
    )
    new_orders = (
        changes.distinct_changes(events)
        .filter("op = 'c'")
        .selectExpr("id AS order_id", "lsn", "user_id", "quantity")
    )
    users = _load_history(spark, data_dir, USERS.only("name", "email"))
    join_inputs = run_concurrently(
        spark,
        lambda: materialize(new_orders, "new-orders"),
        lambda: materialize(users, "user-events"),
    )
    return replicas.with_parent_as_of(
        *join_inputs, "user_id", ["name", "email"]
    ).selectExpr(*new_orders.columns, "parent IS NOT NULL AS user_found", "parent.*")


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signs of missing, duplicate and out-of-order change events for users and orders."""
    users, orders = (
        read_snapshot(spark, data_dir, table).selectExpr(
            f"{literal(table.schema)} AS schema_name",
            f"{literal(table.name)} AS table_name",
            "id AS row_id",
        )
        for table in (USERS, ORDERS)
    )
    events = changes.change_events(
        _read_change_records(spark, data_dir), [USERS, ORDERS]
    )
    return change_audits.find_sequence_anomalies(events, users.union(orders)).drop(
        "schema_name"
    )


def change_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table's columns were added or removed, using the embedded record schemas."""
    decoded = changes.decode_envelopes(
        _read_change_records(spark, data_dir), with_declared_columns=True
    )
    return change_audits.detect_schema_drift(codec.filter_valid(decoded))


def change_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily change volume, transactions and capture delay for each captured table."""
    decoded = changes.decode_envelopes(_read_change_records(spark, data_dir))
    return change_audits.compute_daily_volume(codec.filter_valid(decoded))


def _read_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_records(spark, data_dir, "change_records")


def _load_history(
    spark: SparkSession, data_dir: str, table: CapturedTable
) -> DataFrame:
    snapshot = read_snapshot(spark, data_dir, table)
    return changes.build_table_history(
        snapshot, _read_change_records(spark, data_dir), table
    )


def _load_latest_events(
    spark: SparkSession, data_dir: str, table: CapturedTable
) -> DataFrame:
    snapshot = read_snapshot(spark, data_dir, table)
    return changes.get_latest_table_events(
        snapshot, _read_change_records(spark, data_dir), table
    )


def _typed_column_exprs(*names: str) -> list[str]:
    return [f"{_COLUMN_TYPES[name].read(name)} AS {name}" for name in names]
