"""Postings (hashed word positions) batched into compressed packets for the shuffle.

One Spark row per word would take several times the size of the corpus. Within a packet, document
IDs are delta-encoded and values are split into byte planes before compression, so the hashes make
up most of the payload. When there are so many shards that packets would be nearly empty, the
shuffle runs in two stages.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sluiceway.llm import words as W

BUFFER_PLACES = 2**19
MAX_FAN_OUT = 2_048

_PACKETS = "shard INT, kind INT, size INT, payload BINARY"
_LAYOUT = pa.schema(
    dict.fromkeys(["shard", "kind", "size"], pa.int32()) | {"payload": pa.binary()}
)
_PLACE_BYTES = 24

Batches = Iterator[pa.RecordBatch]


class PacketKind(IntEnum):
    """The role of a packet's postings, listed in the order a shard reads them.

    ``INDEXED`` and ``PROBING`` postings are partitioned by hash. ``SETTLED`` postings no longer
    need their hash and are partitioned by document.
    """

    INDEXED = 0
    PROBING = 1
    SETTLED = 2


class Postings(NamedTuple):
    """Parallel arrays of hashes, their document IDs and their starting word positions."""

    keys: np.ndarray
    docs: np.ndarray
    positions: np.ndarray

    @classmethod
    def concat(cls, chunks: Iterable[Self]) -> Self:
        """Concatenate ``chunks`` into a single instance."""
        empty = (np.zeros(0, dtype) for dtype in (np.uint64, np.int64, np.int32))
        return cls(*map(np.concatenate, zip(empty, *chunks)))

    def take(self, indexer: np.ndarray) -> Self:
        """Select postings by boolean mask or index array."""
        return self._make(column[indexer] for column in self)


PostingStream = Iterator[tuple[PacketKind, Postings]]


def shuffle_postings(
    rows: DataFrame,
    emit_postings: Callable[[Batches], PostingStream],
    num_shards: int,
    key_bits: int,
) -> DataFrame:
    """Apply ``emit_postings`` to ``rows`` and shuffle the result as packets, one partition per shard.

    The high bits of a hash select its shard, and only its low ``key_bits`` are delivered. A retried
    task must emit the same postings, though their order may differ.
    """

    def pack_by_shard(stream: PostingStream) -> Batches:
        for kind, postings in stream:
            yield from pack(
                kind, postings, _assign_shards(kind, postings, num_shards), key_bits
            )

    if num_shards <= MAX_FAN_OUT:
        packets = rows.mapInArrow(
            lambda batches: pack_by_shard(emit_postings(batches)), _PACKETS
        )
        return packets.repartitionById(num_shards, "shard").sortWithinPartitions("kind")

    # Group the shards. Any task in a group can receive the group's postings and repack them by shard.
    group_size = math.isqrt(num_shards)

    def pack_by_group(batches: Batches) -> Batches:
        relay_offset = TaskContext.get().partitionId() % group_size
        for kind, postings in emit_postings(batches):
            group_ids = _assign_shards(kind, postings, num_shards) // group_size
            yield from pack(
                kind,
                postings,
                np.minimum(group_ids * group_size + relay_offset, num_shards - 1),
                64,
            )

    def repack(packets: Batches) -> Batches:
        return pack_by_shard(
            (kind, postings)
            for kind, chunks in unpack(packets)
            for postings in buffer_postings(chunks)
        )

    group_packets = rows.mapInArrow(pack_by_group, _PACKETS).repartitionById(
        num_shards, "shard"
    )
    shard_packets = group_packets.sortWithinPartitions("kind").mapInArrow(
        repack, _PACKETS
    )
    return shard_packets.repartitionById(num_shards, "shard").sortWithinPartitions(
        "kind"
    )


def buffer_postings(chunks: Iterable[Postings]) -> Iterator[Postings]:
    """Combine ``chunks`` into non-empty batches of about ``BUFFER_PLACES`` postings."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk.keys)
        if size >= BUFFER_PLACES:
            batch = Postings.concat(buffer)
            buffer = []
            size = 0
            yield batch
    if size:
        yield Postings.concat(buffer)


def pack(
    kind: PacketKind, postings: Postings, shard_ids: np.ndarray, key_bits: int
) -> Batches:
    """Encode ``postings`` as one packet per distinct target shard in ``shard_ids``."""
    if not len(shard_ids):
        return
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    (keys, docs, positions), shard_ids = postings.take(order), shard_ids[order]
    key_mask = 0 if kind == PacketKind.SETTLED else (1 << key_bits) - 1
    table = np.column_stack([(keys & key_mask).view(np.int64), docs, positions])

    rows = []
    for start, stop in pairwise(
        [*np.flatnonzero(W.mark_run_starts(shard_ids)), len(shard_ids)]
    ):
        values = table[start:stop]
        values[1:, 1] = np.diff(values[:, 1])
        payload = pa.compress(values.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
        rows.append((int(shard_ids[start]), int(kind), len(values), payload))
    yield pa.record_batch(list(zip(*rows)), schema=_LAYOUT)


def unpack(packets: Batches) -> Iterator[tuple[PacketKind, Iterator[Postings]]]:
    """Group consecutive packets by kind, yielding each kind with an iterator of decoded packets."""
    rows = (row for batch in packets for row in batch.to_pylist())
    for kind, group in groupby(rows, itemgetter("kind")):
        yield PacketKind(kind), (
            _decode_payload(row["payload"], row["size"]) for row in group
        )


def gather_postings(packets: Batches) -> PostingStream:
    """Decode a shard's packets and concatenate the postings of each kind."""
    return ((kind, Postings.concat(chunks)) for kind, chunks in unpack(packets))


def _assign_shards(kind: PacketKind, postings: Postings, num_shards: int) -> np.ndarray:
    hashes = (
        W.mix_hashes(postings.docs.view(np.uint64))
        if kind == PacketKind.SETTLED
        else postings.keys
    )
    return (hashes >> 32) * num_shards >> 32


def _decode_payload(payload: bytes, size: int) -> Postings:
    byte_planes = np.frombuffer(
        pa.decompress(payload, size * _PLACE_BYTES, "zstd"), np.uint8
    )
    keys, doc_deltas, positions = (
        byte_planes.reshape(_PLACE_BYTES, size).T.copy().view(np.int64).T
    )
    return Postings(
        keys.astype(np.uint64), np.cumsum(doc_deltas), positions.astype(np.int32)
    )
