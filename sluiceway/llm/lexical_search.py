"""Exact BM25 ranking of all documents for each query, using integer arithmetic.

A score is the inner product of the query's term weights and the document's term impacts. The corpus
is scanned once to materialize document lengths and query-term frequencies. Each task then indexes
these vectors in ball trees, one batch at a time, and maintains a running top-k per query. Tasks
emit only their top-k results, so frequent terms and duplicate documents do not inflate the shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from sluiceway.folders import materialize, new_shared_folder, save_table
from sluiceway.llm import words as W
from sluiceway.llm.ball_tree import BallTree, TopKResults
from sluiceway.llm.corpus import apply_text_kernel
from sluiceway.llm.sparse import SparseRows
from sluiceway.operators.keyed import lookup_join, top_n_by_key
from sluiceway.sources.batches import BatchTable

# Approximate per-tree limits on documents and term-count entries, whichever is reached first.
TREE_DOCUMENTS = 8_192
TREE_COUNTS = 2**19
# Approximate per-pass limits on query count and size in bytes, whichever is reached first.
QUERIES_PER_PASS = 2_048
QUERY_BYTES_PER_PASS = 2**20

_NOT_IN_TERMS = bytes(code for code in range(128) if not chr(code).isalnum())
_TERMS = bytes.maketrans(
    _NOT_IN_TERMS + string.ascii_uppercase.encode(),
    b" " * len(_NOT_IN_TERMS) + string.ascii_lowercase.encode(),
)
_COUNTED = "length BIGINT, terms ARRAY<STRING>, counts ARRAY<INT>"
_SIEVE_SLOTS = 2**22
_HITS = "item_id BIGINT, doc_id BIGINT, score BIGINT"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, doc_freq: str, documents: int) -> str:
        """Return SQL for the IDF, in thousandths, of a term in ``doc_freq`` of ``documents``."""
        return f"floor(1000 * ln({2 * documents + 2}D / (2 * {doc_freq} + 1)))"

    def damping(self, length: str, documents: int, terms: int) -> str:
        """Return SQL for the term frequency, in thousandths, that gives half the maximum impact."""
        relative_length = f"({self.b_percent * documents}BD * {length}) div {terms}"
        return f"{self.k1_tenths} * ({100 - self.b_percent} + {relative_length})"

    @staticmethod
    def impacts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return each term's contribution to its document's score, in millionths of its weight."""
        return 10**9 * counts // (1000 * counts + damping)


def search(
    docs: DataFrame, queries: DataFrame, count: int = 10, ranking: Bm25 = Bm25()
) -> DataFrame:
    """Return the top hits (``rank``, ``doc_id``, ``score``) for ``queries`` (item_id, text).

    A term is a run of ASCII letters (lowercased), digits and any non-ASCII characters.
    Each query returns its ``count`` highest positive scores, ranked from 1, with ties broken by
    the lower id. Null texts have no terms; a query without terms or hits produces no rows.

    Queries with the same ``item_id``, including null, are merged and their terms deduplicated.
    Every row of ``docs`` with a term counts as a document, so duplicate rows are ranked separately.
    Rows with a null ``doc_id`` contribute to the term weights but are never returned.
    """
    if count < 1:
        raise ValueError("a search needs at least one place for a hit")
    spark = docs.sparkSession
    terms = queries.select(
        "item_id", explode(_term_counts_column().terms).alias("term")
    )
    query_terms = materialize(terms.distinct(), "query-terms")
    term_counts = docs.select(
        "doc_id", _term_counts_column(_build_term_filter(query_terms)).alias("counted")
    )
    vectors = materialize(term_counts.select("doc_id", "counted.*"), "term-counts")
    n_docs, n_terms = vectors.selectExpr("count_if(length > 0)", "sum(length)").first()

    doc_freqs = vectors.selectExpr("explode(terms) AS term").groupBy("term").count()
    weights = lookup_join(query_terms, doc_freqs, ["term"]).selectExpr(
        "item_id", "term", f"{ranking.weight('count', n_docs)} AS weight"
    )
    candidates = vectors.filter("doc_id IS NOT NULL AND size(terms) > 0").selectExpr(
        "* EXCEPT (length)",
        f"{ranking.damping('length', n_docs, n_terms or 1)} AS damping",
    )
    hits = BatchTable(spark, new_shared_folder(spark, "hits"), f"{_HITS}, rank INT")
    for batch_id, block in enumerate(
        _iter_query_blocks(weights.filter("weight > 0"), query_terms)
    ):
        local_hits = candidates.mapInArrow(
            partial(_top_k_per_partition, block, count), _HITS
        )
        hits.write(
            top_n_by_key(
                local_hits, ["item_id"], ["score DESC", "doc_id"], count, "rank"
            ),
            batch_id,
        )
    return hits.read().select("item_id", "rank", "doc_id", "score")


def _term_counts_column(sieve: np.ndarray | None = None) -> Column:
    return apply_text_kernel(partial(_count_terms, sieve), _COUNTED, "text")


def _count_terms(sieve: np.ndarray | None, texts: pa.Array) -> pa.Array:
    """Return each text's total term count and frequencies of terms passing the ``sieve`` bitmap."""
    words = W.split_words(texts, _TERMS)
    encoded = pc.dictionary_encode(words.strings())
    text_indices = words.owners()
    term_ids = encoded.indices.to_numpy()
    if sieve is not None:
        slots = _hash_terms(encoded.dictionary).to_numpy()
        mask = (sieve[slots >> 3] >> (slots & 7) & 1).astype(bool)[term_ids]
        text_indices = text_indices[mask]
        term_ids = term_ids[mask]
    term_counts = SparseRows.counted(text_indices, term_ids, len(texts))
    return W.to_struct_array(
        length=words.counts(),
        terms=W.to_list_array(
            encoded.dictionary.take(term_counts.columns), term_counts.bounds
        ),
        counts=W.to_list_array(term_counts.values.astype(np.int32), term_counts.bounds),
    )


def _hash_terms(terms: pa.Array) -> pa.Array:
    return pa.array((W.split_words(terms).hashes() % _SIEVE_SLOTS).astype(np.int32))


def _build_term_filter(query_terms: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap that matches every query term, with few false positives."""
    slots = query_terms.select(
        apply_text_kernel(_hash_terms, "INT", "term").alias("slot")
    ).distinct()
    bitmap = np.zeros(_SIEVE_SLOTS, bool)
    bitmap[slots.toArrow()["slot"].to_numpy()] = True
    return np.packbits(bitmap, bitorder="little")


def _iter_query_blocks(
    weights: DataFrame, query_terms: DataFrame
) -> Iterator[pa.Table]:
    """Iterate over the term ``weights`` in size-bounded blocks of queries."""
    query_sizes = query_terms.groupBy("item_id").agg(
        expr("sum(octet_length(term) + 8) AS size")
    )
    n_queries, n_bytes = query_sizes.selectExpr(
        "count(*)", "coalesce(sum(size), 1)"
    ).first()
    n_passes = math.ceil(
        max(n_queries / QUERIES_PER_PASS, n_bytes / QUERY_BYTES_PER_PASS)
    )
    bucketed = weights.selectExpr("*", f"pmod(xxhash64(item_id), {n_passes}) AS pass")
    stored = save_table(
        bucketed, new_shared_folder(query_terms.sparkSession, "queries"), ["pass"]
    )
    blocks = (
        stored.filter(f"pass = {pass_id}").toArrow() for pass_id in range(n_passes)
    )
    return filter(len, blocks)


def _top_k_per_partition(
    block: pa.Table, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``count`` documents in one partition for each query in ``block``."""
    block = block.sort_by("item_id")
    items = pc.dictionary_encode(
        block["item_id"].combine_chunks(), null_encoding="encode"
    )
    terms = pc.dictionary_encode(block["term"].combine_chunks())
    offsets = W.counts_to_offsets(np.bincount(items.indices.to_numpy()))
    queries = SparseRows(offsets, terms.indices.to_numpy(), block["weight"].to_numpy())

    top_k = TopKResults.empty(queries.height, count)
    for docs in _rebatch_for_trees(batches):
        impacts = _build_impact_vectors(docs, terms.dictionary)
        BallTree(impacts, docs["doc_id"].to_numpy(), len(terms.dictionary)).search(
            queries, top_k
        )
    query_indices, hit_indices = np.nonzero(top_k.scores)
    yield pa.record_batch(
        {
            "item_id": items.dictionary.take(query_indices),
            "doc_id": top_k.ids[query_indices, hit_indices],
            "score": top_k.scores[query_indices, hit_indices],
        }
    )


def _rebatch_for_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup documents into batches sized for one ball tree each."""
    min_cost = TREE_COUNTS // TREE_DOCUMENTS
    buffer = []
    budget = TREE_COUNTS
    for batch in batches:
        while len(batch):
            cum_costs = np.cumsum(
                np.maximum(pc.list_value_length(batch["counts"]).to_numpy(), min_cost)
            )
            end = min(int(np.searchsorted(cum_costs, budget)) + 1, len(batch))
            buffer = [*buffer, batch[:end]]
            batch = batch[end:]
            budget = budget - cum_costs[end - 1]
            if budget <= 0:
                yield pa.concat_batches(buffer)
                buffer, budget = [], TREE_COUNTS
    if buffer:
        yield pa.concat_batches(buffer)


def _build_impact_vectors(docs: pa.RecordBatch, vocabulary: pa.Array) -> SparseRows:
    """Convert documents to sparse BM25 impact vectors over ``vocabulary``."""
    sizes = pc.list_value_length(docs["counts"]).to_numpy()
    columns = pc.index_in(docs["terms"].flatten(), vocabulary).fill_null(-1).to_numpy()
    counts = docs["counts"].flatten().to_numpy().astype(np.int64)
    impacts = Bm25.impacts(counts, np.repeat(docs["damping"].to_numpy(), sizes))
    return SparseRows(W.counts_to_offsets(sizes), columns, impacts).keep(
        (columns >= 0) & (impacts > 0)
    )
