"""Near-duplicate document detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each
matches between two documents with probability equal to their Jaccard similarity, so a signature
needs half as many permutations as standard MinHash and has slightly lower variance.

Signatures are banded into LSH buckets. Buckets with the same minimum ``doc_id`` (the leader) form a
candidate group, so a document is shuffled once per leader rather than once per band. Each task
verifies matches on the full shingle sets of a bounded tile of a group and returns a spanning forest.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from sluiceway.folders import materialize
from sluiceway.functions.sql import identifiers
from sluiceway.llm import words as W
from sluiceway.llm.corpus import join_by_id, apply_text_kernel
from sluiceway.llm.private_shingles import count_private_shingles
from sluiceway.operators.graphs import connected_components
from sluiceway.operators.keyed import first_by_key, lookup_join

BLOCK_DOCS = 500

_SHINGLES_PER_DOC = 2_000
_MATRIX_CELLS = 2**22
_SIGNATURE = (
    "n_shingles BIGINT, digest BIGINT, second_digest BIGINT, bands ARRAY<BIGINT>"
)
_SET_KEY = ["n_shingles", "digest", "second_digest"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and recall settings for near-duplicate detection.

    A document is represented by its set of shingles of ``shingle_words`` consecutive words, split
    on ASCII whitespace and with A-Z lowercased. A shorter document is a single shingle. Two sets
    match at a Jaccard similarity of at least ``threshold``. Enough bands of ``band_rows`` values
    are used to keep the false negative rate at the threshold below ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    @property
    def permutations(self) -> int:
        """The number of permutations needed to fill the bands, at two values per permutation."""
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return self.band_rows * math.ceil(math.log(self.miss_rate, band_miss_rate) / 2)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is
    kept. Texts without words match nothing. Rows with a null ``doc_id`` are kept and have no
    component. Rows that share a ``doc_id`` form one node with the edges of all their texts.
    """
    texts = docs.select("doc_id", "text")
    signature_col = apply_text_kernel(
        partial(_compute_signatures, similarity), _SIGNATURE, "text"
    ).alias("signature")
    signatures = materialize(
        texts.select("doc_id", signature_col).select("doc_id", "signature.*"),
        "signatures",
    )
    comparable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    originals = comparable.groupBy(*_SET_KEY).agg(expr("min(doc_id) AS original"))
    with_original = lookup_join(comparable, originals, _SET_KEY)
    exact_edges = with_original.filter("doc_id != original").selectExpr(
        "doc_id AS a", "original AS b"
    )

    members = materialize(
        _build_candidate_groups(with_original.filter("doc_id = original")),
        "neighbourhoods",
    )
    candidate_texts = join_by_id(
        texts, members.select("doc_id").distinct(), "left_semi"
    )
    shingles_col = apply_text_kernel(
        partial(_compute_shingle_lists, similarity), "ARRAY<BIGINT>", "text"
    )
    shingle_sets = materialize(
        candidate_texts.distinct().select("doc_id", shingles_col.alias("shingles")),
        "sets",
    )
    similarity_edges = _find_similarity_edges(
        members, shingle_sets, similarity.threshold, block_docs
    )

    return signatures.join(
        _find_connected_components(similarity_edges.union(exact_edges)),
        "doc_id",
        "left",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    versions: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row for the minimum ``doc_id`` of each group.

    ``versions`` (doc_id, text) supplies a second text for some documents, whose matches also count.
    """
    texts = docs.select("doc_id", "text")
    block_docs = BLOCK_DOCS
    if versions is not None:
        # Both texts of a document land in the same tile, so halve the block size.
        texts = texts.union(versions.select("doc_id", "text"))
        block_docs = BLOCK_DOCS // 2
    groups = find_near_duplicate_groups(texts, similarity, block_docs)
    dropped = groups.filter("NOT kept").select("doc_id", "kept")
    id_counts = (
        docs.filter("doc_id IS NOT NULL").select("doc_id").groupBy("doc_id").count()
    )
    keep_flags = dropped.union(
        id_counts.filter("count > 1").selectExpr("doc_id", "true")
    )
    affected = materialize(
        keep_flags.groupBy("doc_id").agg(expr("min(kept) AS kept")), "affected"
    )
    columns = identifiers(docs.columns)
    unaffected = join_by_id(docs, affected.select("doc_id"), "left_anti").select(
        *columns
    )
    duplicate_ids = affected.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected
    duplicate_rows = join_by_id(docs, duplicate_ids, "left_semi").select(
        "doc_id", struct(*columns).alias("row")
    )
    return unaffected.union(
        first_by_key(duplicate_rows, ["doc_id"], ["to_json(row)"]).select("row.*")
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = W.split_words(texts, W.ASCII_LOWER)
    word_counts = words.counts()
    # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
    padded_offsets = W.counts_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[W.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = W.hash_ngrams(padded, width)[
        W.concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = W.counts_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = W.mark_run_starts(
        hashes, np.repeat(np.arange(len(texts)), shingle_counts)
    )
    return hashes[is_first], W.counts_to_offsets(W.sum_segments(is_first, offsets))


def compute_min_max_signatures(
    hashes: np.ndarray, offsets: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return one column per set: its minima under ``count`` permutations, followed by its maxima."""
    non_empty = np.flatnonzero(np.diff(offsets))
    multipliers, increments = np.random.default_rng(seed).integers(
        2**32, size=(2, count), dtype=np.uint32
    )
    values = (hashes >> 32).astype(np.uint32)
    signatures = np.zeros((2, count, len(offsets) - 1), np.uint64)
    for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        permuted = values * multiplier
        permuted += increment
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, offsets[non_empty])
    return signatures.reshape(2 * count, len(offsets) - 1)


def _compute_shingle_lists(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    return W.to_list_array(hashes.view(np.int64), offsets)


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    signatures = compute_min_max_signatures(
        hashes, offsets, similarity.permutations, similarity.seed
    )
    num_bands = len(signatures) // similarity.band_rows
    band_keys = np.arange(num_bands, dtype=np.uint64)[:, None]
    for row in range(similarity.band_rows):
        band_keys = W.combine_hashes(band_keys, signatures[row :: similarity.band_rows])
    return W.to_struct_array(
        n_shingles=np.diff(offsets),
        digest=W.sum_segments(hashes, offsets).view(np.int64),
        second_digest=W.sum_segments(W.mix_hashes(hashes), offsets).view(np.int64),
        bands=W.to_list_array(
            band_keys.T.ravel().view(np.int64), np.arange(len(texts) + 1) * num_bands
        ),
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and its ``weight`` with the ``leader`` of every bucket it shares."""
    entries = signatures.selectExpr("explode(bands) AS bucket", "doc_id", "n_shingles")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(expr("min(doc_id) AS leader"), expr("max(doc_id) AS last"))
        .filter("leader < last")
    )
    weight_expr = f"greatest(n_shingles / {_SHINGLES_PER_DOC}, 1) AS weight"
    members = lookup_join(entries, shared_buckets, ["bucket"]).selectExpr(
        "leader", "doc_id", weight_expr
    )
    return members.distinct()


def _find_similarity_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, block_docs: int
) -> DataFrame:
    """Return edges (a, b) that connect the matching documents within each candidate group.

    Large groups are split into blocks, and each block is first compared internally, together with
    the leader. This connects a cluster of near duplicates of any size in linear time. Only
    documents left outside the group's largest component, and with enough shingles in common with
    other components to match, are then compared against the other blocks.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(shingle_sets, "doc_id").groupBy("leader", "tile")
        forests = grouped.applyInArrow(
            lambda tile: _build_spanning_forest(tile, threshold), "a BIGINT, b BIGINT"
        )
        return materialize(forests, "links")

    block_counts = members.groupBy("leader").agg(
        expr(f"ceil(sum(weight) / {block_docs}) AS blocks")
    )
    with_block_counts = lookup_join(members, block_counts, ["leader"])
    own_block = "array(pmod(xxhash64(leader, doc_id), blocks))"
    tile_expr = (
        f"explode(if(doc_id = leader, sequence(0L, blocks - 1), {own_block})) AS tile"
    )
    edges = verify_tiles(with_block_counts.selectExpr("leader", "doc_id", tile_expr))
    if block_counts.filter("blocks > 1").isEmpty():
        return edges
    components = materialize(_find_connected_components(edges), "components")
    oversized_groups = with_block_counts.filter("blocks > 1").join(
        components, "doc_id", "left"
    )
    part_expr = "coalesce(component, doc_id) AS part"
    oversized_groups = materialize(
        oversized_groups.selectExpr("leader", "doc_id", "weight", part_expr), "crowded"
    )
    candidates = _prune_candidates(oversized_groups, shingle_sets, threshold)
    cross_block_edges = verify_tiles(
        _outsider_tiles(materialize(candidates, "linkable"), block_docs)
    )
    return cross_block_edges.union(components.filter("doc_id != component"))


def _prune_candidates(
    crowded: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the members of oversized groups that could still match another component (``part``).

    A shingle private to one component adds to the union of a cross-component pair but never to its
    intersection. This gives an upper bound on the similarity and prunes documents that only share
    a template, however many there are.
    """
    docs = crowded.select("doc_id", "part").distinct().join(shingle_sets, "doc_id")
    max_shingles = crowded.selectExpr("sum(weight)").first()[0] * _SHINGLES_PER_DOC
    shingle_counts = materialize(
        count_private_shingles(docs, max_shingles), "private-shingles"
    )
    with_counts = crowded.join(shingle_counts, "doc_id")
    min_private = with_counts.groupBy("leader").agg(expr("min(private) AS least"))
    # The tolerance prevents rounding errors from dropping a pair exactly at the threshold.
    can_match = f"total - private >= {threshold}D * (total + least) - 1e-6"
    return (
        lookup_join(with_counts, min_private, ["leader"])
        .filter(can_match)
        .select(*crowded.columns)
    )


def _outsider_tiles(crowded: DataFrame, block_docs: int) -> DataFrame:
    """Build tiles that pair each block outside a group's largest ``part`` with all of its blocks."""
    part_weights = crowded.groupBy("leader", "part").agg(
        expr("ceil(sum(weight)) AS weight")
    )
    layout = part_weights.groupBy("leader").agg(
        expr("max(struct(weight, part)).part AS main"),
        expr(f"ceil((sum(weight) - max(weight)) / {block_docs}) AS outside"),
        expr(f"ceil(max(weight) / {block_docs}) AS inside"),
    )
    hash_expr = "xxhash64(leader, doc_id)"
    block_expr = f"if(part = main, outside + pmod({hash_expr}, inside), pmod({hash_expr}, outside)) AS block"
    partner_expr = "explode(sequence(0L, if(part = main, outside, outside + inside) - 1)) AS partner"
    tile_expr = (
        "least(block, partner) * (outside + inside) + greatest(block, partner) AS tile"
    )
    with_layout = lookup_join(
        crowded, materialize(layout.filter("outside > 0"), "layout"), ["leader"]
    )
    return with_layout.selectExpr("*", block_expr, partner_expr).selectExpr(
        "leader", "doc_id", tile_expr
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` that appears in ``edges``."""
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    return connected_components(nodes, edges).selectExpr("node AS doc_id", "component")


def _build_spanning_forest(tile: pa.Table, threshold: float) -> pa.Table:
    """Return an edge from each non-root document in ``tile`` to its component's minimum ``doc_id``."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy().astype(np.int64)
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    intersections = _count_pairwise_intersections(
        shingle_sets.flatten().to_numpy(), sizes
    )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    adjacency = intersections * min_jaccard.denominator >= min_jaccard.numerator * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, False)

    roots = ids.copy()
    unvisited = adjacency.any(axis=0)
    for start_node in np.flatnonzero(unvisited):
        frontier = [start_node] if unvisited[start_node] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start_node], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})


def _count_pairwise_intersections(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets concatenated in ``hashes``."""
    order = np.argsort(hashes)
    is_first = W.mark_run_starts(hashes[order])
    is_shared = ~(is_first & np.r_[is_first[1:], True])
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    num_shared = np.count_nonzero(is_first[is_shared])
    chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, num_shared, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, num_shared - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
