"""Five-stage pipeline that turns a raw corpus into ordered training data.

Each stage is materialized before the next reads it. A stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the directory containing the corpus tables. All stages except the last return only the
columns of ``documents``. Empty input produces empty output, and texts are processed in full
regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.llm.corpus import join_by_id, read_corpus
from sluiceway.llm.decontamination import drop_contaminated
from sluiceway.llm.jobs import toxicity_model
from sluiceway.llm.line_dedup import remove_repeated_lines
from sluiceway.llm.mixing import mix_sources, compute_temperature_weights
from sluiceway.llm.near_dedup import drop_near_duplicates
from sluiceway.llm.toxicity import drop_toxic

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the corpus's toxicity model scores at or above its threshold.

    Null and empty texts are kept. Rows are scored independently, so duplicate rows are either all
    kept or all dropped.
    """
    return drop_toxic(docs.select(COLUMNS), toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that lose all of their lines.

    ``n_chars`` is recomputed when the text changes. Null and blank texts and rows without an id
    pass through unchanged. The first occurrence of each line, by id and position, is kept.
    Duplicate rows are preserved.
    """
    deduped_df = remove_repeated_lines(docs.select(COLUMNS))
    return deduped_df.filter("n_removed = 0 OR n_removed < n_lines").selectExpr(
        "doc_id",
        "text",
        "document.lang",
        "document.source",
        "if(n_removed = 0, document.n_chars, length(text)) AS n_chars",
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row with the lowest id from each cluster of near duplicates.

    Line deduplication removes exactly the lines that a near duplicate shares with its original, so
    shortened documents are also compared using their raw corpus text. Rows without words or an id
    are not clustered.
    """
    docs = docs.select(COLUMNS)
    return drop_near_duplicates(
        docs, versions=_find_untruncated_docs(docs, read_corpus(spark, sf_dir))
    )


def _find_untruncated_docs(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``corpus`` rows that are longer than their ``docs`` row and contain its first line."""
    first_line = r"regexp_extract(text, r'[^\n]+', 0)"
    fingerprints_df = docs.groupBy("doc_id").agg(
        expr(
            f"min(struct(octet_length(text) AS size, xxhash64({first_line}) AS line)) AS now"
        )
    )
    contains_line = (
        r"exists(split(text, '\n'), line -> line != '' AND xxhash64(line) = now.line)"
    )
    return join_by_id(corpus, fingerprints_df, "inner", "48").filter(
        f"octet_length(text) > now.size AND {contains_line}"
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that contain an item from the corpus's benchmark table.

    Null and empty texts are kept. Rows are checked independently, so duplicate rows are either all
    kept or all dropped.
    """
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, even with a null source, one or more positions in the training order.

    Duplicate rows get separate positions. Ties between sources are broken by source name.
    """
    docs = docs.select(COLUMNS)
    mixed_df = mix_sources(docs, compute_temperature_weights(docs))
    return mixed_df.select("document.*", "slot", "place", "epoch", "target_share")


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared folder."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
