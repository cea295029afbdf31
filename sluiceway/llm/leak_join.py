"""Detect leaks of an arbitrarily large benchmark in three passes over the corpus.

1. **Probe.** Compute the CGK keys of the benchmark and of the document windows on the executors,
   then join them. Two Bloom filters skip the CGK walks for most windows and drop most keys before
   the shuffle, without introducing false negatives.
2. **Verify.** Split documents that have a candidate into word chunks. Each candidate is joined to
   only the few surrounding chunks, so a long document is never duplicated per candidate.
3. **Report.** Materialize only the ids and leaks, and join them back to the input rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    expr,
    inline,
    inline_outer,
    posexplode_outer,
    row_number,
    xxhash64,
)

from sluiceway.folders import materialize
from sluiceway.llm import words as W
from sluiceway.llm.bloom import BloomFilter, build_bloom_filter
from sluiceway.llm.cgk import CgkEmbedding
from sluiceway.llm.corpus import join_by_id, apply_text_kernel
from sluiceway.llm.leaks import OCCURRENCE_FIELDS, WIDTH_RATIO, LeakRule
from sluiceway.operators.keyed import lookup_join
from sluiceway.session import SHUFFLE_PARTITIONS

# Pieces sampled per width to calibrate repetitions on simulated copies. All pieces are indexed.
CALIBRATION_SAMPLE_SIZE = 1_000

_GRAM_WORDS = 3
_CHUNK_WORDS = 64
_OCCURRENCE_TYPE = pa.struct(dict.fromkeys(OCCURRENCE_FIELDS, pa.int64()))


@dataclass(frozen=True)
class _WidthGroup:
    """The embedding and maximum edit budget of the pieces that share a window width."""

    embedding: CgkEmbedding
    most_edits: int

    def grams(self, hashes: np.ndarray) -> np.ndarray:
        """Hash each word n-gram, salted with the window width."""
        return W.mix_hashes(
            W.hash_ngrams(hashes, self._gram_words) + self.embedding.width
        )

    def hopeful_starts(self, known_grams: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the starts of windows whose unmatched n-grams could be due to allowed edits."""
        prefix_sums = W.counts_to_offsets(
            np.r_[known_grams, np.zeros(self._gram_words, bool)]
        )
        starts = np.arange(len(stops))
        width = self.embedding.width
        ends = np.maximum(
            np.minimum(starts + width, stops) - self._gram_words + 1, starts
        )
        min_matches = width + 1 - self._gram_words * (self.most_edits + 1)
        return np.flatnonzero(
            prefix_sums[ends] - prefix_sums[: len(stops)] >= min_matches
        )

    @property
    def _gram_words(self) -> int:
        return min(_GRAM_WORDS, self.embedding.width)


def join_leaks(rows: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each ``row`` struct with ``leaks``, the best match in its text per leaked item."""
    n_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    item_passages = materialize(
        _extract_item_passages(items.repartition(n_partitions), rule),
        "benchmark-passages",
    )
    passages = item_passages.drop("item_id").dropDuplicates(["passage"])
    pieces = materialize(
        _pieces(passages.repartition(n_partitions), rule), "benchmark-pieces"
    )

    # Composite join key: the id distinguishes duplicate texts, and the text hash duplicate ids.
    doc_id = "row.doc_id" if "doc_id" in rows.select("row.*").columns else "0"
    keyed = rows.selectExpr(
        "row", f"struct({doc_id} AS id, xxhash64(row.text) AS text) AS row_key"
    )
    texts = keyed.select("row_key", "row.text")
    candidates = materialize(
        _candidates(texts, pieces.repartition(n_partitions), rule), "leak-candidates"
    )
    occurrences = _verify_candidates(_regions(texts, candidates), passages, rule)
    leaks = (
        occurrences.join(item_passages.select("passage", "item_id"), "passage")
        .groupBy("row_key", "item_id")
        .agg(F.min("found").alias("found"))
        .groupBy("row_key")
        .agg(expr("sort_array(collect_list(struct(item_id, found.*))) AS leaks"))
    )
    joined = join_by_id(keyed, leaks, "left", "64 + 56 * size(leaks)", on="row_key")
    return joined.selectExpr("row", "coalesce(leaks, array()) AS leaks")


def _extract_item_passages(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return one row per item and ``passage``, with word hashes packed as bytes in ``words``."""

    def extract_passages(texts: pa.Array) -> pa.Array:
        packed = (
            {words.tobytes() for words in rule.passages(text)}
            for text in texts.to_pylist()
        )
        return pa.array(map(sorted, packed), pa.list_(pa.binary()))

    words = explode(apply_text_kernel(extract_passages, "ARRAY<BINARY>", "text")).alias(
        "words"
    )
    return items.select("item_id", words).selectExpr("*", "xxhash64(words) AS passage")


def _pieces(passages: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each piece's ``words``, ``edits`` and ``width``, plus its passage's id and length."""

    def split(words: pa.Array) -> pa.Array:
        rows = [
            [
                (part.tobytes(), edits, _select_window_width(len(part)))
                for part, edits in rule.pieces(passage)
            ]
            for passage in _unpack_word_hashes(words)
        ]
        piece_type = pa.struct(
            {"words": pa.binary(), "edits": pa.int32(), "width": pa.int32()}
        )
        return pa.array(rows, pa.list_(piece_type))

    pieces = arrow_udf(split, "ARRAY<STRUCT<words: BINARY, edits: INT, width: INT>>")(
        "words"
    )
    return passages.select(
        "passage", expr("length(words) div 8 AS length"), inline(pieces)
    )


def _select_window_width(length: int) -> int:
    """Round a piece's ``length`` down to a fixed, roughly geometric series of window widths."""
    width = 1
    while length > width * WIDTH_RATIO:
        width = int(width * WIDTH_RATIO) + 1
    return width


def _calibrate_embeddings(
    pieces: DataFrame, max_edits: dict[int, int], recall: float
) -> dict[int, _WidthGroup]:
    rank = row_number().over(
        Window.partitionBy("width").orderBy(xxhash64("passage", "words"))
    )
    sample_df = pieces.withColumn("draw", rank).filter(
        f"draw <= {CALIBRATION_SAMPLE_SIZE}"
    )
    sample = sample_df.toArrow().sort_by("draw")
    widths = {}
    for width, edits in max_edits.items():
        subset = sample.filter(sample["width"].to_numpy() == width)
        embedding = CgkEmbedding(
            _unpack_word_hashes(subset["words"]),
            subset["edits"].to_pylist(),
            width,
            recall,
        )
        widths[width] = _WidthGroup(embedding, edits)
    return widths


def _candidates(texts: DataFrame, pieces: DataFrame, rule: LeakRule) -> DataFrame:
    """Find each ``length``-word segment (``stretch``) where a window matches a passage's key."""
    stats = pieces.groupBy("width").agg(F.max("edits"), F.count("*")).collect()
    widths = _calibrate_embeddings(
        pieces, {width: edits for width, edits, _ in stats}, rule.recall
    )
    entries = pieces.select(
        "passage", "length", _build_index_entries(widths).alias("own")
    )
    index = materialize(entries, "benchmark-keys")
    keys = index.selectExpr("explode(own.keys) AS key", "passage", "length")

    n_grams = sum(count * width for width, _, count in stats)
    n_keys = sum(
        count * widths[width].embedding.repetitions for width, _, count in stats
    )
    known_grams = build_bloom_filter(index.selectExpr("explode(own.grams)"), n_grams)
    kernel = partial(
        _build_probes,
        widths,
        known_grams,
        build_bloom_filter(keys.select("key"), n_keys),
    )
    probes = apply_text_kernel(
        kernel, "ARRAY<STRUCT<key: BIGINT, start: BIGINT>>", "text"
    )
    hits = texts.select("row_key", inline_outer(probes)).join(keys.hint("merge"), "key")
    return hits.selectExpr(
        "row_key", "passage", "length", "start div length AS stretch"
    ).distinct()


def _build_index_entries(widths: dict[int, _WidthGroup]) -> Column:
    """Build a struct column of each piece's CGK ``keys`` and n-gram hashes (``grams``)."""

    def encode(words: pa.Array, piece_widths: pa.Array) -> pa.Array:
        pieces = _unpack_word_hashes(words)
        entries = [None] * len(words)
        for width, group in widths.items():
            indices = np.flatnonzero(piece_widths.to_numpy() == width)
            if len(indices):
                keys = group.embedding.sequence_keys([pieces[i] for i in indices])
                for i, piece_keys in zip(indices, keys.view(np.int64).T.copy()):
                    entries[i] = piece_keys, group.grams(pieces[i]).view(np.int64)
        return pa.array(
            entries, pa.struct(dict.fromkeys(["keys", "grams"], pa.list_(pa.int64())))
        )

    return arrow_udf(encode, "keys ARRAY<BIGINT>, grams ARRAY<BIGINT>")(
        "words", "width"
    )


def _build_probes(
    widths: dict[int, _WidthGroup],
    known_grams: BloomFilter,
    known_keys: BloomFilter,
    texts: pa.Array,
) -> pa.Array:
    """Return each text's window keys that pass the Bloom filters, with their start offsets."""
    words = W.split_normalized_words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    stops = words.bounds[text_indices + 1]
    probe_batches = [np.zeros((0, 2), np.int64)]
    for group in widths.values():
        candidates = group.hopeful_starts(
            known_grams.may_hold(group.grams(hashes)), stops
        )
        for starts, keys in group.embedding.window_keys(
            hashes, candidates, stops[candidates]
        ):
            mask = known_keys.may_hold(keys)
            probe_batches.append(
                np.column_stack([starts[mask], keys[mask].view(np.int64)])
            )
    probes = np.concatenate(probe_batches)
    starts, keys = probes[np.argsort(probes[:, 0])].T.copy()
    probe_structs = W.to_struct_array(
        key=keys, start=starts - words.bounds[text_indices[starts]]
    )
    return W.to_list_array(probe_structs, np.searchsorted(starts, words.bounds))


def _regions(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate with its surrounding ``region``, starting at word offset ``first``."""
    candidate_texts = join_by_id(
        texts, candidates.select("row_key").distinct(), "inner", on="row_key"
    )
    chunk_cols = posexplode_outer(
        apply_text_kernel(_chunks, "ARRAY<BINARY>", "text")
    ).alias("chunk", "words")
    chunks = candidate_texts.select("row_key", chunk_cols)
    # A misaligned window can still match, so the passage may start well before or after it.
    low = "greatest(stretch - 1, 0) * length"
    high = "(stretch + 3) * length"
    required_chunks = candidates.selectExpr(
        "*",
        f"explode(sequence({low} div {_CHUNK_WORDS}, {high} div {_CHUNK_WORDS})) AS chunk",
    )
    region = (
        "aggregate(parts.words, binary(''), (joined, part) -> concat(joined, part))"
    )
    return (
        required_chunks.join(
            chunks.dropDuplicates(["row_key", "chunk"]), ["row_key", "chunk"]
        )
        .groupBy("row_key", "passage", "stretch")
        .agg(expr("sort_array(collect_list(struct(chunk, words))) AS parts"))
        .selectExpr(
            "row_key",
            "passage",
            f"parts[0].chunk * {_CHUNK_WORDS} AS first",
            f"{region} AS region",
        )
    )


def _chunks(texts: pa.Array) -> pa.Array:
    """Split each text's word hashes into binary chunks of up to ``_CHUNK_WORDS`` words."""
    words = W.split_normalized_words(texts)
    counts = -(-words.counts() // _CHUNK_WORDS)
    offsets = np.r_[
        W.concat_ranges(words.bounds[:-1], counts, _CHUNK_WORDS), len(words)
    ]
    chunks = W.cut(words.hashes().tobytes(), 8 * offsets).view(pa.binary())
    return W.to_list_array(chunks, W.counts_to_offsets(counts))


def _verify_candidates(
    regions: DataFrame, passages: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the best verified occurrence (``found``) per row and passage, dropping non-matches."""

    def verify(words: pa.Array, region_words: pa.Array, offsets: pa.Array) -> pa.Array:
        matches = map(
            rule.occurrence,
            _unpack_word_hashes(words),
            _unpack_word_hashes(region_words),
            offsets.to_pylist(),
        )
        return pa.array(matches, _OCCURRENCE_TYPE)

    schema = ", ".join(f"{field} BIGINT" for field in OCCURRENCE_FIELDS)
    return (
        lookup_join(regions, passages, ["passage"])
        .withColumn("found", arrow_udf(verify, schema)("words", "region", "first"))
        .groupBy("row_key", "passage")
        .agg(F.min("found").alias("found"))
        .filter("found IS NOT NULL")
    )


def _unpack_word_hashes(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in words.to_pylist()]
