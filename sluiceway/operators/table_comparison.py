"""Compare a replica of a keyed table with its source using bucketed checksums to limit shuffling.

A healthy replica matches on nearly every row, so each task first sums its row hashes into a fixed
number of buckets by key, with replica hashes subtracted from source hashes. Only rows in buckets
with a non-zero checksum difference are shuffled. The tables do not need to be co-partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sluiceway.folders import materialize
from sluiceway.functions.json_values import to_lossless_json
from sluiceway.functions.sql import identifier, identifiers, literal, struct_of

DEFAULT_NUM_BUCKETS = 2**16
# Mismatched bucket IDs are broadcast, so this limit bounds the broadcast size.
MAX_NUM_BUCKETS = 2**22

_CHECKSUM_DIFF_EXPR = "sum(digest * if(in_source, 1BD, -1BD)) AS balance"


def compare_tables(
    replica: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Return each mismatched ``key`` with its replica row (``copy``) and its ``source`` row.

    All three columns are structs, and a side with no row is null. ``difference`` is ``repeated`` if
    the key is duplicated on either side, in which case only one of the rows is returned. Otherwise
    it is ``missing`` (source only), ``extra`` (replica only) or ``changed``. For changed rows,
    ``changed_columns`` lists the columns that differ.

    Columns are matched by name and widened to a common type, and missing columns are treated as
    null. Comparison is null-safe, including for keys, and uses 64-bit row hashes. Each difference
    adds about ``1 / num_buckets`` of all rows to the shuffle. Both inputs are read twice and must
    not change between reads.
    """
    if not 0 < num_buckets <= MAX_NUM_BUCKETS:
        raise ValueError(f"slots must be between 1 and {MAX_NUM_BUCKETS}")
    hashed = hash_rows(replica, source, keys, num_buckets)
    paired = (
        filter_mismatched_buckets(hashed)
        .groupBy("key")
        .agg(
            expr(_CHECKSUM_DIFF_EXPR),
            expr("greatest(count_if(in_source), count_if(NOT in_source)) AS most_rows"),
            expr("max_by(row, digest) FILTER (WHERE NOT in_source) AS copy"),
            expr("max_by(row, digest) FILTER (WHERE in_source) AS source"),
        )
    )
    diff_exprs = ", ".join(map(_name_if_changed, hashed.schema["row"].dataType.names))
    return paired.filter("balance != 0").selectExpr(
        "key",
        """CASE WHEN most_rows > 1 THEN 'repeated' WHEN copy IS NULL THEN 'missing'
           WHEN source IS NULL THEN 'extra' ELSE 'changed' END AS difference""",
        f"if(difference = 'changed', array_compact(array({diff_exprs})), array()) AS changed_columns",
        "copy",
        "source",
    )


def hash_rows(
    replica: DataFrame, source: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Union both tables as ``row``, ``key``, ``in_source``, ``slot`` (bucket ID) and ``digest``."""
    schema_template = replica.unionByName(source, allowMissingColumns=True).limit(0)

    def align_and_tag(df: DataFrame, in_source: bool) -> DataFrame:
        return schema_template.unionByName(df, allowMissingColumns=True).selectExpr(
            "struct(*) AS row",
            f"{struct_of(identifiers(keys))} AS key",
            f"{in_source} AS in_source",
        )

    return (
        align_and_tag(replica, False)
        .union(align_and_tag(source, True))
        .selectExpr(
            "*",
            f"pmod(xxhash64(key), {num_buckets}) AS slot",
            f"xxhash64({to_lossless_json('row')}) AS digest",
        )
    )


def filter_mismatched_buckets(hashed: DataFrame) -> DataFrame:
    """Filter the output of ``hash_rows`` to buckets whose replica and source checksums differ."""
    checksum_diffs = hashed.groupBy("slot").agg(expr(_CHECKSUM_DIFF_EXPR))
    mismatched_buckets = materialize(
        checksum_diffs.filter("balance != 0").select("slot"), "slots-in-doubt"
    )
    return hashed.join(broadcast(mismatched_buckets), "slot", "left_semi")


def _name_if_changed(column: str) -> str:
    old, new = (
        to_lossless_json(f"struct({side}.{identifier(column)})")
        for side in ("copy", "source")
    )
    return f"if({old} != {new}, {literal(column)}, NULL)"
