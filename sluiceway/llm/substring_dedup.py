"""Substring deduplication: remove long passages seen in an earlier document, using block anchors.

1. **Anchor.** Split each document into blocks of half the minimum repeat length, so every repeat
   contains a full block of its source. Index the blocks, then probe the index with every sliding
   window of that size.
2. **Extend.** Expand each matching probe and block into the full-length windows around them. A
   window is a confirmed duplicate if an earlier document emits the same one. This extends a match
   against all its sources at once, so even a passage in a million documents generates no pairs.
3. **Remove.** Merge overlapping confirmed windows into maximal repeats and remove them.

There is one probe per word, so probes are shuffled in compressed packets at a few bytes per probe.
A hash that occurs several times within a task is resolved locally and emitted only once, which
avoids hot keys. Each reduce task holds its shard of the index and streams the probes against it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sluiceway.llm import words as W
from sluiceway.llm.corpus import (
    join_by_id,
    apply_text_kernel,
    slice_by_bytes,
    sanitize_text,
    with_unique_ids,
)
from sluiceway.llm.packets import (
    Batches,
    PacketKind,
    PostingStream,
    Postings,
    buffer_postings,
    shuffle_postings,
    gather_postings,
    unpack,
)
from sluiceway.session import SHUFFLE_PARTITIONS

TEXT_BYTES_PER_SHARD = 16 * 2**20

_SPAN_BYTES = "48 + 32 * size(spans)"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` spans and remaining ``text``.

    Words are split on ASCII whitespace and compared without normalisation, using 64-bit window
    hashes. A word is removed if it is part of ``min_words`` consecutive words that also occur in a
    document with a smaller ``doc_id``, so repeats within one document are kept. ``text`` is the
    remaining words joined by single spaces, and spans are 0-based word offsets.

    A null text has no words. Nothing is removed from a row with a null ``doc_id``. Identical rows
    are not deduplicated against each other. Different texts with the same ``doc_id`` are treated
    as separate documents, ordered by hash.
    """
    keyed_docs = with_unique_ids(docs.select("doc_id", sanitize_text().alias("text")))
    texts = keyed_docs.selectExpr("doc_id", "text", "document.doc_id AS given_id")
    eligible_docs = texts.drop("given_id").filter("doc_id IS NOT NULL")
    total_bytes = eligible_docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0)"
    ).first()[0]
    n_partitions = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_shards = max(math.ceil(total_bytes / TEXT_BYTES_PER_SHARD), n_partitions)
    block = (min_words + 1) // 2

    def sort_and_shuffle(
        df: DataFrame, emit_postings: Callable[[Batches], PostingStream], key_bits: int
    ) -> DataFrame:
        # Sort to keep retries deterministic: what a task resolves locally depends on row order.
        return shuffle_postings(
            df.sortWithinPartitions("doc_id"), emit_postings, n_shards, key_bits
        )

    anchors = sort_and_shuffle(
        eligible_docs, partial(_emit_anchors, block), key_bits=32
    )
    # Start positions of the windows whose first full block could be the matched block.
    candidate_starts = _build_merged_spans(
        anchors, _probe_blocks, n_shards, before=block - 1, after=1
    )
    candidate_docs = join_by_id(eligible_docs, candidate_starts, "inner", _SPAN_BYTES)
    windows = sort_and_shuffle(
        candidate_docs, partial(_emit_windows, min_words), key_bits=64
    )
    duplicate_spans = _build_merged_spans(
        windows, _confirm_duplicates, n_shards, before=0, after=min_words
    )

    result_schema = (
        f"n_words BIGINT, n_removed BIGINT, removed {W.SPANS_SCHEMA}, text STRING"
    )
    result = apply_text_kernel(_remove_spans, result_schema, "text", "spans").alias(
        "result"
    )
    texts_with_spans = join_by_id(texts, duplicate_spans, "left", _SPAN_BYTES)
    return texts_with_spans.select("given_id", result).selectExpr(
        "given_id AS doc_id", "result.*"
    )


def _windows(batches: Batches, width: int) -> Iterator[Postings]:
    """Yield postings for all ``width``-word windows, or only those starting in ``spans`` if present."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words = W.split_words(batch["text"][row_slice])
            text_indices = words.owners()
            is_window_start = (
                np.arange(len(words)) + width <= words.bounds[text_indices + 1]
            )
            if "spans" in batch.column_names:
                is_window_start &= _build_span_mask(batch["spans"][row_slice], words)
            starts = np.flatnonzero(is_window_start)
            text_indices = text_indices[starts]
            yield Postings(
                W.hash_ngrams(words.hashes(), width)[starts],
                batch["doc_id"][row_slice].to_numpy().astype(np.int64)[text_indices],
                (starts - words.bounds[text_indices]).astype(np.int32),
            )


def _emit_anchors(block: int, batches: Batches) -> PostingStream:
    """Emit blocks and probes. A truncated hash is enough, as extension rejects false positives."""
    for postings in buffer_postings(_windows(batches, block)):
        order = np.argsort(postings.keys)
        is_run_start = W.mark_run_starts(postings.keys[order])
        is_aligned = postings.positions % block == 0
        is_duplicate, is_representative = np.zeros((2, len(order)), bool)
        is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
        # Pick one representative posting per hash, preferring a block-aligned one.
        priorities = order + is_aligned[order] * len(order)
        is_representative[
            np.maximum.reduceat(priorities, np.flatnonzero(is_run_start)) % len(order)
        ] = True

        yield PacketKind.INDEXED, postings.take(is_representative & is_aligned)
        yield PacketKind.PROBING, postings.take(is_representative & ~is_aligned)
        yield PacketKind.SETTLED, postings.take(is_duplicate)


def _probe_blocks(packets: Batches) -> Iterator[Postings]:
    """Yield probes that match a block, and blocks matched by a probe or another block."""
    blocks = Postings.concat([])
    keys = blocks.keys
    block_key_indices = np.zeros(0, int)
    is_matched = np.zeros(0, bool)
    for kind, chunks in unpack(packets):
        if kind == PacketKind.INDEXED:
            blocks = Postings.concat(chunks)
            keys, block_key_indices = np.unique(blocks.keys, return_inverse=True)
            is_matched = np.bincount(block_key_indices) > 1
        elif kind == PacketKind.PROBING:
            for probes in buffer_postings(chunks):
                probe_key_indices = (
                    pc.index_in(probes.keys, pa.array(keys)).fill_null(-1).to_numpy()
                )
                is_matched[probe_key_indices[probe_key_indices >= 0]] = True
                yield probes.take(probe_key_indices >= 0)
        else:
            yield from chunks
    yield blocks.take(is_matched[block_key_indices])


def _emit_windows(width: int, batches: Batches) -> PostingStream:
    for postings in buffer_postings(_windows(batches, width)):
        is_duplicate = _seen_in_earlier_document(postings)
        yield PacketKind.INDEXED, postings.take(~is_duplicate)
        yield PacketKind.SETTLED, postings.take(is_duplicate)


def _confirm_duplicates(packets: Batches) -> Iterator[Postings]:
    for kind, postings in gather_postings(packets):
        yield (
            postings
            if kind == PacketKind.SETTLED
            else postings.take(_seen_in_earlier_document(postings))
        )


def _seen_in_earlier_document(postings: Postings) -> np.ndarray:
    """Return a mask of the postings whose hash also occurs in a document with a smaller id."""
    order = np.argsort(postings.keys)
    is_run_start = W.mark_run_starts(postings.keys[order])
    doc_ids = postings.docs[order]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = min_doc_ids[np.cumsum(is_run_start) - 1] < doc_ids
    return is_duplicate


def _build_merged_spans(
    packets: DataFrame,
    find_matches: Callable[[Batches], Iterator[Postings]],
    n_shards: int,
    before: int,
    after: int,
) -> DataFrame:
    """Run ``find_matches`` on each shard, then pad and merge the matches into per-document ``spans``."""

    def emit_matches(batches: Batches) -> PostingStream:
        return (
            (PacketKind.SETTLED, postings)
            for postings in buffer_postings(find_matches(batches))
        )

    def merge_spans(batches: Batches) -> Batches:
        for _, postings in gather_postings(batches):
            _, doc_ids, positions = postings.take(
                np.lexsort([postings.positions, postings.docs])
            )
            is_span_start = W.mark_run_starts(doc_ids) | (
                np.diff(positions, prepend=0) > before + after
            )
            first_positions, last_positions = (
                positions[mask].astype(np.int64)
                for mask in (is_span_start, np.roll(is_span_start, -1))
            )
            spans = W.to_struct_array(
                start=first_positions - before, stop=last_positions + after
            )
            doc_offsets = np.flatnonzero(W.mark_run_starts(doc_ids[is_span_start]))
            doc_spans = W.to_list_array(spans, np.r_[doc_offsets, len(spans)])
            yield pa.record_batch(
                {"doc_id": doc_ids[is_span_start][doc_offsets], "spans": doc_spans}
            )

    matches_by_doc = shuffle_postings(packets, emit_matches, n_shards, key_bits=0)
    return matches_by_doc.mapInArrow(
        merge_spans, f"doc_id BIGINT, spans {W.SPANS_SCHEMA}"
    )


def _build_span_mask(spans: pa.Array, words: W.TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by their text's ``spans``, clipped to the text's bounds."""
    text_indices = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    starts, stops = (
        words.bounds[text_indices]
        + np.clip(
            flat_spans.field(field_name).to_numpy(), 0, words.counts()[text_indices]
        )
        for field_name in ("start", "stop")
    )
    return W.ranges_to_mask(len(words), starts, stops)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = W.split_words(texts)
    is_removed = _build_span_mask(spans, words)
    n_removed = W.sum_segments(is_removed, words.bounds)
    remaining_words = W.to_list_array(
        words.strings().filter(~is_removed),
        W.counts_to_offsets(words.counts() - n_removed),
    )
    return W.to_struct_array(
        n_words=words.counts(),
        n_removed=n_removed,
        removed=W.spans(is_removed, words),
        text=pc.binary_join(remaining_words, " "),
    )
