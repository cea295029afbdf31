"""Builders for synthetic change records."""

from collections.abc import Mapping

from sluiceway.operators.changes import CapturedTable
from tests.rows import record


def change(
    table: CapturedTable,
    op: str,
    row_id: int,
    lsn: int,
    column_schemas: Mapping[str, Mapping] | None = None,
    committed_ms: int | None = None,
    **row: object,
) -> dict:
    """Build a change record, wrapped in a schema envelope if ``column_schemas`` is given."""
    value = {
        "before": None,
        "after": None if op == "d" else {"id": row_id, **row},
        "source": {
            "schema": table.schema,
            "table": table.name,
            "lsn": lsn,
            "ts_ms": committed_ms,
        },
        "op": op,
    }
    if column_schemas:
        columns = [{"field": name, **schema} for name, schema in column_schemas.items()]
        value = {
            "schema": {"fields": [{"field": "after", "fields": columns}]},
            "payload": value,
        }
    return record(table.topic(), f'{{"id":{row_id}}}', value)
