"""Track user blocks in Spark's state store, with one entry per user pair.

A micro-batch accesses only the entries for its own pairs, so its cost does not grow with the
number of blocks. Messages never pass through the store: each task sends one lookup and only the
latest command per pair, so a hot key costs no more than any other.

Each lookup requires a Python call, which costs hundreds of times as much as joining a row. A task
with too many pairs therefore skips its lookups and signals that the batch must fall back to a join
against the blocks.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluiceway.functions.sql import literal

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Events are strings prefixed with their kind: lookup, seeded command or regular command. Commands
# also encode their position followed by their action, so the lexicographic maximum takes precedence.
_QUESTION, _SEEDED, _COMMAND = "0", "1", "2"
_BLOCKS, _UNBLOCKS = "+", "-"
# Sentinel that replaces all pairs of a task over the lookup limit. It parses as a pair of nulls.
_OVERFLOW_KEY = "{}"

BASE_LOOKUP_LIMIT = 2_000
_JOIN_BYTES_PER_LOOKUP = 64 * 2**10


def compute_lookup_limit(stored_bytes: int) -> int:
    """Return the maximum lookups per task before falling back to a join on ``stored_bytes`` of blocks."""
    return max(BASE_LOOKUP_LIMIT, stored_bytes // _JOIN_BYTES_PER_LOOKUP)


def is_lookup_complete(lookup_results: DataFrame) -> bool:
    """Return whether a ``lookup_blocked_pairs`` output batch covers all of its input pairs."""
    return not lookup_results.where("owner IS NULL").count()


def lookup_blocked_pairs(
    pairs: DataFrame,
    commands: DataFrame,
    seed_commands: DataFrame,
    max_lookups: int = sys.maxsize,
) -> DataFrame:
    """Return the ``pairs`` in each micro-batch that were blocked at the start of that batch.

    All three inputs are streams with ``owner`` and ``blocked_id`` columns. Block ``commands`` take
    effect from the next batch. ``seed_commands`` take effect immediately and are ordered before all
    other commands. A task with more than ``max_lookups`` distinct pairs skips its lookups; use
    ``is_lookup_complete`` to detect this.
    """
    pair_expr = "to_json(struct(owner, blocked_id)) AS pair"
    lookup_events = (
        pairs.selectExpr(pair_expr)
        .mapInArrow(
            partial(_deduplicate_pairs_within_limit, max_lookups), "pair STRING"
        )
        .selectExpr("pair", f"{literal(_QUESTION)} AS event")
    )
    command_events = (
        commands.selectExpr(pair_expr, _encode_event(_COMMAND, "effective_at"))
        .union(
            seed_commands.selectExpr(pair_expr, _encode_event(_SEEDED, "appended_at"))
        )
        .mapInArrow(_max_event_per_kind, "pair STRING, event STRING")
    )
    lookup_results = (
        lookup_events.union(command_events)
        .groupBy("pair")
        .applyInPandasWithState(
            _process_pair_events,
            "pair STRING",
            "deciding STRING",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return lookup_results.selectExpr(
        "inline(array(from_json(pair, 'owner STRING, blocked_id STRING')))"
    )


def _encode_event(kind: str, time_col: str) -> str:
    sort_keys = (
        f"unix_micros({time_col})",
        "unix_micros(appended_at)",
        "partition_no",
        "log_offset",
    )
    # Flip the sign bit so the hex strings sort in the same order as the signed values.
    hex_exprs = [
        f"lpad(hex({sort_key} ^ shiftleft(1L, 63)), 16, '0')" for sort_key in sort_keys
    ]
    action_expr = f"if(active, '{_BLOCKS}', '{_UNBLOCKS}')"
    return f"concat('{kind}', {', '.join(hex_exprs)}, {action_expr}) AS event"


def _deduplicate_pairs_within_limit(
    most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs: set[str] = set()
    for batch in batches:
        pairs.update(batch["pair"].unique().to_pylist())
        if len(pairs) > most:
            pairs = {_OVERFLOW_KEY}
            break
    if pairs:
        yield from pa.table({"pair": list(pairs)}).to_batches()


def _max_event_per_kind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = pc.utf8_slice_codeunits(batch["event"], 0, 1)
        grouped = (
            pa.table(batch)
            .append_column("kind", kinds)
            .group_by(["pair", "kind"], False)
        )
        max_events = grouped.aggregate([("event", "max")]).select(["pair", "event_max"])
        yield from max_events.rename_columns(["pair", "event"]).to_batches()


def _process_pair_events(
    key: tuple[str], frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    max_by_kind = dict.fromkeys([_QUESTION, _SEEDED, _COMMAND], "")
    for frame in frames:
        for event in frame["event"].to_numpy():
            max_by_kind[event[0]] = max(max_by_kind[event[0]], event)
    stored_state = state.get[0] if state.exists else ""
    pre_batch_state = max(stored_state, max_by_kind[_SEEDED])
    post_batch_state = max(pre_batch_state, max_by_kind[_COMMAND])
    if post_batch_state != stored_state:
        state.update((post_batch_state,))
    if key[0] == _OVERFLOW_KEY or (
        max_by_kind[_QUESTION] and pre_batch_state.endswith(_BLOCKS)
    ):
        yield pd.DataFrame({"pair": [key[0]]})
