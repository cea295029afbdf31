"""Per-document counts of private shingles: those that occur only in the document's own component."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm import words as W
from sluiceway.llm.packets import (
    Batches,
    PacketKind,
    PostingStream,
    Postings,
    buffer_postings,
    shuffle_postings,
    gather_postings,
)
from sluiceway.session import SHUFFLE_PARTITIONS

_SHINGLES_PER_SHARD = 2**21
_FREQUENT_SHINGLE_THRESHOLD = 16


def count_private_shingles(docs: DataFrame, max_shingles: float) -> DataFrame:
    """Count each document's ``total`` shingles and those ``private`` to its component (``part``).

    ``private`` is a lower bound, exact except in large components. ``max_shingles`` is an upper
    bound on the overall shingle count, used to size the shuffle. The postings' position field is
    reused to hold the component hash in the first shuffle and the private flag in the second.
    """
    shuffle_partitions = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    min_shards = math.ceil(max_shingles / _SHINGLES_PER_SHARD)
    num_shards = max(min_shards, min(16 * min_shards, shuffle_partitions))
    rows = docs.sortWithinPartitions("doc_id").withColumn("part", F.hash("part"))
    flagged = shuffle_postings(
        shuffle_postings(rows, _emit_shingle_postings, num_shards, key_bits=64),
        _flag_private_shingles,
        num_shards,
        key_bits=0,
    )
    return flagged.mapInArrow(_add_up, "doc_id BIGINT, total BIGINT, private BIGINT")


def _emit_shingle_postings(batches: Batches) -> PostingStream:
    """Emit postings, indexing only two per locally frequent shingle and marking the rest as shared."""
    for postings in buffer_postings(map(_to_postings, batches)):
        _, key_indices, key_counts = np.unique(
            postings.keys, return_inverse=True, return_counts=True
        )
        should_index = (
            key_counts[key_indices] < _FREQUENT_SHINGLE_THRESHOLD
        ) | _compare_parts(postings)[1]
        yield PacketKind.INDEXED, postings.take(should_index)
        yield PacketKind.SETTLED, postings._replace(
            positions=np.zeros_like(postings.positions)
        ).take(~should_index)


def _to_postings(batch: pa.RecordBatch) -> Postings:
    row_indices = batch["shingles"].value_parent_indices().to_numpy()
    hashes = batch["shingles"].flatten().to_numpy().view(np.uint64)
    return Postings(
        hashes,
        batch["doc_id"].to_numpy()[row_indices],
        batch["part"].to_numpy()[row_indices],
    )


def _flag_private_shingles(packets: Batches) -> PostingStream:
    for kind, postings in gather_postings(packets):
        is_private = (
            postings.positions
            if kind == PacketKind.SETTLED
            else _compare_parts(postings)[0]
        )
        yield PacketKind.SETTLED, postings._replace(positions=is_private)


def _compare_parts(postings: Postings) -> tuple[np.ndarray, np.ndarray]:
    """Return the masks ``(is_private, is_boundary)`` for ``postings``.

    A posting is private if its hash occurs in only one component. It is a boundary if it is the
    first or last posting of its hash when sorted by component.
    """
    order = np.lexsort([postings.positions, postings.keys])
    is_first = W.mark_run_starts(postings.keys[order])
    components = postings.positions[order]
    is_last = np.roll(is_first, -1)
    is_private, is_boundary = np.empty((2, len(order)), bool)
    is_private[order], is_boundary[order] = (
        components[is_first] == components[is_last]
    )[np.cumsum(is_first) - 1], is_first | is_last
    return is_private, is_boundary


def _add_up(packets: Batches) -> Batches:
    for _, postings in gather_postings(packets):
        doc_ids, doc_indices, total_counts = np.unique(
            postings.docs, return_inverse=True, return_counts=True
        )
        private_counts = np.bincount(
            doc_indices[postings.positions > 0], minlength=len(doc_ids)
        )
        yield pa.record_batch(
            {"doc_id": doc_ids, "total": total_counts, "private": private_counts}
        )
