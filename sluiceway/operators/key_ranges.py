"""Split a table's key space into ranges with similar row counts.

Keys of any type are compared column by column, nulls first. A *cut* is a range's inclusive lower
bound, serialized as JSON so it can be persisted. The first range has no lower bound.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.arrays import count_at_most
from sluiceway.functions.json_values import to_lossless_json
from sluiceway.functions.sql import identifiers, literal, struct_of

# Approximate cap on the number of ranges. The requested range size is increased to respect it.
MAX_RANGES = 50_000

_SAMPLES_PER_RANGE = 16
_GREATER_THAN_TEMPLATE = "{name} > {value} OR {name} IS NOT NULL AND {value} IS NULL"
_LESS_THAN_TEMPLATE = "{name} < {value} OR {name} IS NULL AND {value} IS NOT NULL"


@dataclass(frozen=True)
class KeyOrder:
    """Sort order over the quoted key ``columns``, whose combined SQL type is ``struct``."""

    columns: Sequence[str]
    struct: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Build the sort order for the ``keys`` columns of ``df``."""
        columns = identifiers(keys)
        fields = (
            f"{name} {dtype}"
            for name, (_, dtype) in zip(columns, df.select(columns).dtypes)
        )
        return cls(columns, f"STRUCT<{', '.join(fields)}>")

    def cuts(self, df: DataFrame, row_count: int, rows_per_range: int) -> list[str]:
        """Return ascending boundaries that split ``df`` into ranges of about ``rows_per_range``.

        ``row_count`` is the total number of rows in ``df``. Sampling is hash-based, so the same
        keys always produce the same boundaries.
        """
        if row_count <= rows_per_range:
            return []
        rows_per_range = max(rows_per_range, row_count // MAX_RANGES)
        sample_modulus = max(rows_per_range // _SAMPLES_PER_RANGE, 1)
        sample = (
            df.filter(
                f"pmod(xxhash64({', '.join(self.columns)}), {sample_modulus}) = 0"
            )
            .select(*self.columns)
            .distinct()
            .orderBy(*self.columns)
            .limit(2 * row_count // sample_modulus)
            .selectExpr(f"{to_lossless_json('struct(*)')} AS cut")
        )
        step = rows_per_range // sample_modulus
        return sample.toArrow()["cut"].to_pylist()[step::step]

    def sorted(self, spark: SparkSession, boundaries: Sequence[str]) -> list[str]:
        """Deduplicate ``boundaries`` and sort them in ascending key order."""
        sorted_keys = f"sort_array(array_distinct({self._keys(boundaries)}))"
        serialized = f"transform({sorted_keys}, cut -> {to_lossless_json('cut')})"
        return spark.sql(f"SELECT {serialized}").first()[0]

    def range_number(self, boundaries: Sequence[str]) -> str:
        """Return SQL for a row's zero-based range index, given ascending ``boundaries``."""
        return count_at_most(
            self._keys(boundaries), struct_of(self.columns), len(boundaries)
        )

    def between(self, lower_bound: str | None, upper_bound: str | None) -> str:
        """Return a SQL predicate for ``lower_bound <= key < upper_bound``; None means unbounded.

        Individual columns are compared with constants to allow predicate pushdown.
        """
        predicates = ["true"]
        if lower_bound:
            predicates.append(self._beyond(lower_bound, _GREATER_THAN_TEMPLATE, "true"))
        if upper_bound:
            predicates.append(self._beyond(upper_bound, _LESS_THAN_TEMPLATE, "false"))
        return " AND ".join(predicates)

    def _beyond(self, boundary: str, comparison_template: str, if_equal: str) -> str:
        predicate = if_equal
        for name in reversed(self.columns):
            value = f"from_json({literal(boundary)}, {literal(self.struct)}).{name}"
            comparison = comparison_template.format(name=name, value=value)
            predicate = f"({comparison} OR {name} <=> {value} AND {predicate})"
        return predicate

    def _keys(self, boundaries: Sequence[str]) -> str:
        json_array = f"[{','.join(boundaries)}]"
        return f"from_json({literal(json_array)}, {literal(f'ARRAY<{self.struct}>')})"
