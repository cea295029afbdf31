"""Reconcile two readers of a log using only their receipts.

Healthy readers match on nearly every record, so receipts are first aggregated map-side into one
digest per range of 64 offsets. Only receipts in ranges that may contain a mismatch are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sluiceway.folders import materialize
from sluiceway.functions.sql import literal, literals
from sluiceway.operators.keyed import lookup_join
from sluiceway.operators.records import PARTITION
from sluiceway.schemas import RECORD_ID_COLUMNS

# Candidate ranges are hashed into this many buckets to bound the broadcast size.
# A hash collision only causes an extra range to be compared and does not affect the result.
RANGE_SLOTS = 2**22

_RANGE = "shiftright(log_offset, 6)"
_SIDES = ("left", "right")


def compare_readers(
    receipts: DataFrame, left_reader: str, right_reader: str
) -> DataFrame:
    """Return the records whose distinct receipt counts differ between two readers.

    ``finding`` is ``repeated`` if both readers have a receipt, ``skipped`` if the reader without
    one has read a higher offset in the partition, and ``unread`` otherwise.
    """
    readers = dict(zip(_SIDES, (left_reader, right_reader)))
    reader_receipts = receipts.filter(
        f"reader IN ({literals([left_reader, right_reader])})"
    )
    digests = materialize(
        range_digests(reader_receipts, left_reader, right_reader), "range-digests"
    )
    count_exprs = [
        expr(f"count_if(reader = {literal(reader)}) AS {side}_receipts")
        for side, reader in readers.items()
    ]
    mismatches = (
        filter_mismatch_candidates(reader_receipts, digests)
        .distinct()
        .groupBy(*RECORD_ID_COLUMNS)
        .agg(*count_exprs)
        .filter("left_receipts != right_receipts")
    )
    max_offset_exprs = (
        expr(f"max({side}_highest) AS {side}_highest") for side in _SIDES
    )
    max_offsets = digests.groupBy(*PARTITION).agg(*max_offset_exprs)
    return lookup_join(mismatches, max_offsets, PARTITION).selectExpr(
        *mismatches.columns,
        """CASE WHEN least(left_receipts, right_receipts) > 0 THEN 'repeated'
           WHEN if(left_receipts = 0, left_highest, right_highest) > log_offset THEN 'skipped'
           ELSE 'unread' END AS finding""",
    )


def range_digests(
    receipts: DataFrame, left_reader: str, right_reader: str
) -> DataFrame:
    """Compute each reader's offset bitmap, receipt count and maximum offset per offset range."""
    aggregates = {
        "seen": "bit_or(shiftleft(1L, int(log_offset & 63)))",
        "rows": "count(*)",
        "highest": "max(log_offset)",
    }
    return receipts.groupBy(*PARTITION, expr(f"{_RANGE} AS range_no")).agg(
        *(
            expr(
                f"{aggregate} FILTER (WHERE reader = {literal(reader)}) AS {side}_{name}"
            )
            for side, reader in zip(_SIDES, (left_reader, right_reader))
            for name, aggregate in aggregates.items()
        )
    )


def filter_mismatch_candidates(receipts: DataFrame, digests: DataFrame) -> DataFrame:
    """Prune receipts in ranges where both readers read the same offsets exactly once."""
    digests_match = (
        "left_seen = right_seen AND left_rows + right_rows = 2 * bit_count(left_seen)"
    )
    candidate_buckets = digests.filter(f"({digests_match}) IS NOT TRUE").selectExpr(
        f"{_hash_bucket_expr('range_no')} AS _slot"
    )
    join_condition = expr(f"{_hash_bucket_expr(_RANGE)} = _slot")
    return receipts.join(
        broadcast(candidate_buckets.distinct()), join_condition, "left_semi"
    )


def _hash_bucket_expr(range_no: str) -> str:
    return f"pmod(xxhash64({', '.join(PARTITION)}, {range_no}), {RANGE_SLOTS})"
