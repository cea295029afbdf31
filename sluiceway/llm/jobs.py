"""Jobs that run each operator on a full corpus with production settings."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, posexplode, try_sum

from sluiceway.folders import materialize
from sluiceway.functions.sql import constant
from sluiceway.llm import quality
from sluiceway.llm.corpus import read_corpus
from sluiceway.llm.decontamination import find_leaks
from sluiceway.llm.html_text import extract_text
from sluiceway.llm.lexical_search import search
from sluiceway.llm.license_templates import FAMILY_NAMES, TEMPLATES
from sluiceway.llm.licenses import scan_licenses
from sluiceway.llm.line_dedup import remove_repeated_lines
from sluiceway.llm.mixing import mix_sources, compute_temperature_weights
from sluiceway.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from sluiceway.llm.repetition import measure_repetition
from sluiceway.llm.substring_dedup import remove_repeated_passages
from sluiceway.llm.token_counts import count_tokens
from sluiceway.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from sluiceway.llm.whitening import (
    fit_and_whiten,
    compute_moments,
    filter_valid_vectors,
)
from sluiceway.operators.keyed import lookup_join

# Predicates for the documents whose labels are held out of training. Null for a null doc_id.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
# Exclude language and source from the features so documents are not penalized for their origin.
QUALITY_METADATA = ("floor(log2(coalesce(n_chars, length(text))))",)
CONTEXT_TOKENS = 2048


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` cover matches on license family names.
    ``labels`` also includes versions and notices. ``score`` is the highest similarity of any match.
    """
    family_ids = ", ".join(str(TEMPLATES.index(name)) for name in FAMILY_NAMES)
    licenses_df = scan_licenses(read_corpus(spark, data_dir))
    return licenses_df.selectExpr(
        "*", f"filter(licenses, found -> found.template IN ({family_ids})) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.similarity), 0D) AS score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(read_corpus(spark, data_dir, "pages"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics and a ``kept`` flag for each document.

    A document fails the base rule if it has fewer than 20 words, or if more than 30 percent of its
    words are in repeated passages.
    """
    metrics_df = measure_repetition(read_corpus(spark, data_dir))
    return metrics_df.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed",
        "NOT base_failed AND within_limits AS kept",
        "covered",
        "longest_repeat",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one per group as ``kept``."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, holding out a fifth of the labels for evaluation."""
    labels_df = read_corpus(spark, data_dir, "labels").filter(
        f"NOT {TOXICITY_HELD_OUT}"
    )
    return train_toxicity_model(read_corpus(spark, data_dir), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` of training."""
    scored_df = score_toxicity(
        read_corpus(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(read_corpus(spark, data_dir)).drop("document")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ``contaminated`` documents, with the matching benchmark items and minimum edit distance.

    Items under five words do not count as contamination, but are listed in ``short_item_ids``.
    """
    leaks_df = find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS ARRAY<STRING>), ',') AS item_ids",
        "array_min(leaks.edits) AS min_edits",
        "array_join(CAST(short_matches.item_id AS ARRAY<STRING>), ',') AS short_item_ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all documents for training, weighting each source by the square root of its size."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "source")
    mixed_df = mix_sources(docs_df, compute_temperature_weights(docs_df))
    return mixed_df.selectExpr("document.doc_id", "* EXCEPT (document)")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and retained text hash."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window.

    ``tokenizer`` is a file path and defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts_df = count_tokens(read_corpus(spark, data_dir), path)
    return counts_df.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4
) -> DataFrame:
    """Return the leading whitened components of each valid embedding, one component per row.

    Embeddings are first quantized to steps of 1/256. Only the ``n`` distinct vectors are fitted and
    projected; duplicates share their results. ``deviation`` is ``n`` squared times a vector's
    squared distance from the mean of the distinct vectors, or null on 64-bit overflow.
    ``identity_error`` is the maximum absolute difference between their whitened covariance and the
    identity matrix.
    """
    quantized_df = filter_valid_vectors(
        read_corpus(spark, data_dir, "embeddings")
    ).selectExpr(
        "vec_id", "transform(embedding, entry -> floor(256 * double(entry))) AS steps"
    )
    distinct_df = materialize(
        quantized_df.select("steps").distinct(), "distinct-vectors"
    )
    digest_expr = "struct(xxhash64(0, steps), xxhash64(1, steps)) AS digest"
    sums_df = distinct_df.select(posexplode("steps")).groupBy("pos").agg(try_sum("col"))
    count = distinct_df.count()
    sums = [total for _, total in sorted(sums_df.collect())]
    vectors_df = distinct_df.select(
        "steps",
        expr(digest_expr),
        _sum_squared_deviations(count, sums).alias("deviation"),
    )

    model, projected_df = fit_and_whiten(
        vectors_df, ["digest", "deviation"], "steps", n_components
    )
    whitened_df = materialize(projected_df.select("row.*", "whitened"), "whitened")
    covariance = compute_moments(whitened_df, "whitened").covariance
    identity_error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)
    joined_df = lookup_join(
        quantized_df.selectExpr("vec_id", digest_expr), whitened_df, ["digest"]
    )
    return joined_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened)"
    ).selectExpr(
        "vec_id",
        "pos + 1 AS component",
        f"{count}L AS n",
        "deviation",
        "col AS whitened",
        f"{constant(model.explained.tolist(), 'ARRAY<DOUBLE>')}[pos] AS explained",
        f"{identity_error}D AS identity_error",
    )


def _sum_squared_deviations(count: int, sums: list[int | None]) -> Column:
    """Sum ``(count * step - sum) ** 2`` exactly over ``steps``, returning null on 64-bit overflow.

    Integer arithmetic wraps around at 2**64, so a floating-point estimate detects overflow.
    """

    def sum_squares(batch: pa.Array) -> pa.Array:
        vectors = batch.flatten().to_numpy().reshape(len(batch), len(sums))
        totals, estimates = (
            np.square(n * vectors - sums).sum(axis=1) for n in (count, float(count))
        )
        return pa.array(totals, mask=(totals < 0) | (estimates > 1.5 * 2**63))

    return (
        expr("bigint(NULL)")
        if None in sums
        else arrow_udf(sum_squares, "BIGINT")("steps")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the labels are ``held_out`` of training."""
    docs_df = read_corpus(spark, data_dir)
    labels_df = read_corpus(spark, data_dir, "labels").filter(f"NOT {QUALITY_HELD_OUT}")
    model = quality.train_quality_model(docs_df, labels_df, QUALITY_METADATA)
    return quality.score_quality(docs_df, model).selectExpr(
        "doc_id",
        f"{QUALITY_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {quality.THRESHOLD}) AS predicted",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by lexical search score."""
    return search(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
