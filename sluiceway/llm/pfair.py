"""Distributed proportionate-fair (Pfair) scheduling of weighted sources (Baruah et al., 1996).

For a source with share ``w``, block ``j`` is released at slot ``floor(j / w)`` and has deadline
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. In any
prefix of the schedule, each source is less than one block from its share.

Each slot depends on the previous ones, but schedules from different starting states converge
quickly. Each task therefore estimates the state shortly before its chunk of slots and warms up
from there. A chunk whose initial state differs from the previous chunk's final state is recomputed
from that final state, which makes the result exact.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.folders import materialize

STRETCH_SLOTS = 2**17
RUN_IN_SLOTS = 2**14

# ``opening`` and ``closing`` are each source's scheduled block count before and after a chunk.
_STRETCH = """first_slot BIGINT, opening ARRAY<BIGINT>, closing ARRAY<BIGINT>,
    turns ARRAY<STRUCT<source_no INT, block BIGINT>>"""


def whole_quotas(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers exactly proportional to ``weights``. Their size is unbounded."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    quotas = [int(weight * scale) for weight in exact_weights]
    divisor = math.gcd(*quotas)
    return [quota // divisor for quota in quotas]


def deadline(block: int, quota: int, total: int) -> int:
    """Return the exclusive deadline slot of ``block`` for a source with share ``quota / total``."""
    return -(-(block + 1) * total // quota)


def take_turns(
    quotas: Sequence[int], block_counts: list[int], stop: int
) -> list[tuple[int, int]]:
    """Return the (source, block) assigned to each remaining slot before ``stop``.

    Updates ``block_counts`` in place. Deadline ties are broken by the lowest source index.
    """
    total, schedule, ready = sum(quotas), [], []
    waiting = sorted(
        (count * total // quotas[source], source)
        for source, count in enumerate(block_counts)
    )
    for slot in range(sum(block_counts), stop):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            heapq.heappush(
                ready, (deadline(block_counts[source], quotas[source], total), source)
            )
        _, source = heapq.heappop(ready)
        schedule.append((source, block_counts[source]))
        block_counts[source] += 1
        heapq.heappush(
            waiting, (block_counts[source] * total // quotas[source], source)
        )
    return schedule


def fair_turns(spark: SparkSession, quotas: Sequence[int], slots: int) -> DataFrame:
    """Return the ``source_no`` and ``block`` scheduled for each ``slot`` in ``range(slots)``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_STRETCH))
    schedule_chunks = partial(_stretches, quotas, slots, arrow_schema)
    chunk_starts = spark.range(0, slots, STRETCH_SLOTS).selectExpr(
        "id", "CAST(NULL AS ARRAY<BIGINT>)"
    )
    chunks = materialize(
        chunk_starts.mapInArrow(schedule_chunks, _STRETCH), "stretches"
    )
    while True:
        next_start = f"first_slot + {STRETCH_SLOTS} AS first_slot"
        expected_states = chunks.selectExpr(next_start, "closing AS state")
        mismatched = expected_states.join(chunks, "first_slot").where(
            "opening != state"
        )
        if mismatched.isEmpty():
            exploded = chunks.selectExpr(
                "first_slot", "posexplode(turns) AS (place, turn)"
            )
            return exploded.selectExpr("first_slot + place AS slot", "turn.*")
        recomputed = mismatched.select("first_slot", "state").mapInArrow(
            schedule_chunks, _STRETCH
        )
        unchanged = chunks.join(
            mismatched.select("first_slot"), "first_slot", "left_anti"
        )
        chunks = materialize(unchanged.union(recomputed), "stretches")


def _stretches(
    quotas: Sequence[int],
    slots: int,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_slot, start_state in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            start_state = start_state or _likely_state(quotas, first_slot)
            end_state = list(start_state)
            schedule = take_turns(
                quotas, end_state, min(first_slot + STRETCH_SLOTS, slots)
            )
            yield pa.record_batch(
                [[first_slot], [start_state], [end_state], [schedule]], schema=layout
            )


def _likely_state(quotas: Sequence[int], slot: int) -> list[int]:
    """Estimate each source's block count at ``slot`` by running a warm-up period.

    Assumes that the sources with the earliest deadlines start the warm-up ahead of their share.
    """
    total = sum(quotas)
    warmup_start = max(slot - RUN_IN_SLOTS, 0)
    block_counts = [warmup_start * quota // total for quota in quotas]
    fractional_sources = [
        source for source, quota in enumerate(quotas) if warmup_start * quota % total
    ]
    fractional_sources.sort(
        key=lambda source: deadline(block_counts[source], quotas[source], total)
    )
    for source in fractional_sources[: warmup_start - sum(block_counts)]:
        block_counts[source] += 1
    take_turns(quotas, block_counts, slot)
    return block_counts
