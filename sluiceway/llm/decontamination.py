"""Detect benchmark items in documents, including lightly edited copies.

An item-sized window at every word of a document is looked up in a CGK index of the benchmark, and
each candidate is verified by exact edit distance. A small benchmark's index is sent to the
executors to avoid a shuffle. A larger one's index is joined as a table; see ``leak_join``.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sort_array

from sluiceway.llm import words as W
from sluiceway.llm.cgk import CgkIndex
from sluiceway.llm.corpus import apply_text_kernel, sanitize_text
from sluiceway.llm.leak_join import join_leaks
from sluiceway.llm.leaks import OCCURRENCE_FIELDS, WIDTH_RATIO, LeakRule

MAX_SHIPPED_BYTES = 2**20

_LEAK_FIELDS = ("item_id", *OCCURRENCE_FIELDS)
_LEAKS = f"ARRAY<STRUCT<{', '.join(f'{field}: BIGINT' for field in _LEAK_FIELDS)}>>"
_LEAK = pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64()))
_SLOTS_PER_PAIR = 16


def find_leaks(
    docs_df: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaks`` and ``short_matches`` against ``benchmark``.

    ``benchmark`` has the columns (item_id, text). A leak holds an ``item_id`` and the ``start``,
    ``stop`` and ``edits`` of the best match of its longest matching passage, with zero-based word
    offsets. Null texts have no leaks, and items without words never match. Items that share an
    ``item_id``, including null, count as one. Each row is checked independently, regardless of its
    ``doc_id``.
    """
    fields = ", ".join(
        f"leak.{name} AS {name}" for name in ("item_id", "start", "stop", "edits")
    )
    rank_operators = {"leaks": "<=", "short_matches": ">"}
    return _with_leaks(docs_df.select("doc_id", "text"), benchmark, rule).selectExpr(
        "row.doc_id",
        *(
            f"""transform(filter(leaks, leak -> leak.rank {operator} -{rule.min_item_words}),
                leak -> struct({fields})) AS {name}"""
            for name, operator in rank_operators.items()
        ),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs_df`` that have no leaks; see ``find_leaks``."""
    max_length = "-coalesce(array_min(leaks.rank), 0)"
    annotated_df = _with_leaks(docs_df, benchmark, rule)
    return annotated_df.filter(f"{max_length} < {max(rule.min_item_words, 1)}").select(
        "row.*"
    )


def _with_leaks(docs_df: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each ``row`` with its ``leaks``: the best match per item, sorted by ``item_id``."""
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    size_bytes = items_df.selectExpr(
        "coalesce(sum(octet_length(text) + 8), 0)"
    ).first()[0]
    rows_df = docs_df.selectExpr("struct(*) AS row")
    if size_bytes > MAX_SHIPPED_BYTES:
        return join_leaks(rows_df, items_df, rule)
    leaks = apply_text_kernel(
        _Matcher(items_df.toArrow().to_pylist(), rule).find, _LEAKS, "row.text"
    )
    return rows_df.withColumn("leaks", sort_array(leaks))


class _PassageChunk(NamedTuple):
    words: np.ndarray
    edits: int
    passage: int


def _group_by_length(chunks: list[_PassageChunk]) -> list[list[_PassageChunk]]:
    """Group chunks so that none exceeds ``WIDTH_RATIO`` times the shortest length in its group."""
    groups = []
    for chunk in sorted(chunks, key=lambda chunk: len(chunk.words)):
        if not groups or len(chunk.words) > len(groups[-1][0].words) * WIDTH_RATIO:
            groups.append([])
        groups[-1].append(chunk)
    return groups


class _Matcher:
    """An in-memory matcher for a small benchmark.

    Chunks of similar length share an index and a window width.
    """

    def __init__(self, items: list[dict], rule: LeakRule):
        self._rule = rule
        item_ids_by_passage = defaultdict(set)
        for item in items:
            for passage in rule.passages(item["text"]):
                item_ids_by_passage[passage.tobytes()].add(item["item_id"])
        sorted_passages = sorted(
            item_ids_by_passage, key=lambda passage: (len(passage), passage)
        )
        self._passages = [
            np.frombuffer(passage, np.uint64) for passage in sorted_passages
        ]
        self._items = [item_ids_by_passage[passage] for passage in sorted_passages]

        chunks = [
            _PassageChunk(words, edits, passage_id)
            for passage_id, passage in enumerate(self._passages)
            for words, edits in rule.pieces(passage)
        ]
        self._slot_bits = (
            sum(map(len, self._passages)) * _SLOTS_PER_PAIR + 1
        ).bit_length()
        self._known_pairs = np.zeros(1 << self._slot_bits, np.uint8)
        self._indexes = []
        for group_id, group in enumerate(_group_by_length(chunks)):
            sequences, edits, passage_ids = zip(*group)
            index = CgkIndex(sequences, edits, len(sequences[0]), rule.recall)
            self._indexes.append((index, max(edits), np.array(passage_ids)))
            # Each index flags its word bigrams with one of a slot's eight bits.
            for sequence in sequences:
                self._known_pairs[self._pair_slots(sequence)] |= 1 << group_id % 8

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the best match per benchmark item for each text."""
        words = W.split_normalized_words(texts)
        hashes = words.hashes()
        best = [{} for _ in range(len(texts))]
        for text_id, passage_id, low, high in self._regions(words, hashes):
            offset = low - int(words.bounds[text_id])
            match = self._rule.occurrence(
                self._passages[passage_id], hashes[low:high], offset
            )
            if not match:
                continue
            for item_id in self._items[passage_id]:
                best[text_id][item_id] = min(best[text_id].get(item_id, match), match)
        rows = [
            [(item_id, *match) for item_id, match in matches.items()]
            for matches in best
        ]
        return pa.array(rows, pa.list_(_LEAK))

    def _candidates(self, words: W.TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Return (start, passage ID) rows for the windows that match an index.

        An edit changes at most two word bigrams. A window with too many bigrams absent from an
        index cannot match its passages, so it is pruned before embedding with no loss of recall.
        """
        stops = words.bounds[words.owners() + 1]
        bigram_flags = self._known_pairs[self._pair_slots(hashes)]
        candidates = [np.zeros((0, 2), int)]
        for group_id, (index, max_edits, passage_ids) in enumerate(self._indexes):
            hit_cumsum = W.counts_to_offsets(bigram_flags >> group_id % 8 & 1)
            last = np.minimum(np.arange(len(words)) + index.width, stops) - 1
            min_hits = index.width - 1 - 2 * max_edits
            starts = np.flatnonzero(
                hit_cumsum[last] - hit_cumsum[: len(words)] >= min_hits
            )
            starts, chunk_ids = index.probe(hashes, starts, stops[starts]).T
            candidates.append(np.column_stack([starts, passage_ids[chunk_ids]]))
        return np.concatenate(candidates)

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (W.hash_ngrams(hashes, 2) >> 64 - self._slot_bits).view(np.int64)

    def _regions(
        self, words: W.TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield each candidate's text ID, passage ID and word range, merging overlapping ranges."""
        starts, passage_ids = self._candidates(words, hashes).T
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        region = None
        for passage_id, start, text_id in sorted(
            zip(passage_ids.tolist(), starts.tolist(), text_ids.tolist())
        ):
            # A misaligned window can still match, so the passage may start well before or after it.
            length = len(self._passages[passage_id])
            low = max(start - length, int(words.bounds[text_id]))
            high = min(start + 2 * length, int(words.bounds[text_id + 1]))
            if region and region[:2] == [text_id, passage_id] and low <= region[3]:
                region[3] = high
                continue
            if region:
                yield region
            region = [text_id, passage_id, low, high]
        if region:
            yield region
