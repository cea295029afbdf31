"""Encode and decode lists as keyed JSON documents, for clients that fetch a list by key.

Each document is a single record, so lists that may exceed the record size limit are paginated.
Moderation uses neither format: it operates on one row per member.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.text import as_text
from sluiceway.operators.keyed import lookup_join

PAGE_MEMBERS = 500


@dataclass(frozen=True)
class ListFormat:
    """Field names for ``{<container>: {<member>: {<label>: text, timestamp: integer}}}``."""

    container: str
    label: str


BLOCK_LIST = ListFormat("users", "user_id")
WORD_LIST = ListFormat("words", "word")


def encode_lists(members: DataFrame, list_format: ListFormat) -> DataFrame:
    """Encode member rows (member, label, sent_at, active) as one record per ``list_key``.

    Inactive members are omitted, so a list with no active members is stored with an empty map.
    """
    lists = _aggregate_members(members, list_format, "list_key")
    document = f"to_json(struct({list_format.container}))"
    return lists.selectExpr(
        "binary(list_key) AS record_key", f"binary({document}) AS record_value"
    )


def encode_pages(
    members: DataFrame, list_format: ListFormat, members_per_page: int = PAGE_MEMBERS
) -> DataFrame:
    """Encode lists like ``encode_lists``, in pages averaging at most ``members_per_page`` members.

    Each page is keyed by ``{"list": ..., "page": ...}``, and its document includes the page count,
    ``pages``. A member's page is the first four bytes of its MD5 hash modulo that count. Empty
    pages are also written, so a client can find any member by reading page 0 and at most one more.
    No task collects more than one page at a time, regardless of list size.
    """
    if members_per_page < 1:
        raise ValueError("a page needs room for at least one member")
    page_counts = members.groupBy("list_key").agg(
        expr(f"greatest(ceil(count_if(active) / {members_per_page}), 1) AS pages")
    )
    paged_members = lookup_join(
        members.filter("active"), page_counts, ["list_key"]
    ).selectExpr("*", "bigint(conv(left(md5(member), 8), 16, 10)) % pages AS page")
    placeholders = page_counts.selectExpr(
        "*", "explode(sequence(0, pages - 1)) AS page"
    )
    page_rows = paged_members.unionByName(placeholders, allowMissingColumns=True)
    return _aggregate_members(
        page_rows, list_format, "list_key", "pages", "page"
    ).selectExpr(
        "binary(to_json(struct(list_key AS list, page))) AS record_key",
        f"binary(to_json(struct(pages, {list_format.container}))) AS record_value",
    )


def _aggregate_members(
    members: DataFrame, list_format: ListFormat, *keys: str
) -> DataFrame:
    entry = (
        f"struct(member, struct(label AS {list_format.label}, sent_at AS timestamp))"
    )
    entries = f"sort_array(collect_list({entry}) FILTER (WHERE active))"
    return members.groupBy(*keys).agg(
        expr(f"map_from_entries({entries}) AS {list_format.container}")
    )


def decode_lists(records: DataFrame, list_format: ListFormat) -> DataFrame:
    """Decode each list's key, size and ``label=timestamp`` entries, treating null maps as empty."""
    return _decode_documents(
        records, list_format, f"{as_text('record_key')} AS list_key"
    )


def decode_pages(records: DataFrame, list_format: ListFormat) -> DataFrame:
    """Decode each page into ``list_key``, ``page``, ``pages``, ``page_size`` and ``entries``."""
    key = "from_json(string(record_key), 'list STRING, page BIGINT')"
    page_count = "from_json(string(record_value), 'pages BIGINT').pages AS pages"
    decoded = _decode_documents(
        records,
        list_format,
        f"{key}.list AS list_key",
        f"{key}.page AS page",
        page_count,
    )
    return decoded.withColumnRenamed("list_size", "page_size")


def _decode_documents(
    records: DataFrame, list_format: ListFormat, *metadata_exprs: str
) -> DataFrame:
    schema = f"{list_format.container} MAP<STRING, STRUCT<{list_format.label}: STRING, timestamp: BIGINT>>"
    member_map = (
        f"from_json(CAST(record_value AS STRING), '{schema}').{list_format.container}"
    )
    format_entry = f"""entry -> concat(
        coalesce(entry.value.{list_format.label}, ''), '=', coalesce(entry.value.timestamp, 0))"""
    return records.selectExpr(
        *metadata_exprs,
        f"sort_array(coalesce(map_entries({member_map}), array())) AS members",
    ).selectExpr(
        "* EXCEPT (members)",
        "bigint(size(members)) AS list_size",
        f"array_join(transform(members, {format_entry}), ',') AS entries",
    )
