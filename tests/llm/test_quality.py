"""Test the quality classifier. All texts, including the low-quality examples, are synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from sluiceway.llm import factorisation, jobs
from sluiceway.llm.corpus import read_corpus
from sluiceway.llm.factorisation import FactorisationMachine
from sluiceway.llm.quality import (
    extract_document_features,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from sluiceway.llm.sparse import SparseRows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_texts,
    random_text,
    words,
)
from tests.rows import make_df, values

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def random_model_and_inputs() -> tuple[FactorisationMachine, np.ndarray, SparseRows]:
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(9, 7)) * (rng.random((9, 7)) < 0.5)
    dense[[0, 4, 8]] = 0
    sparse_rows = SparseRows.counted(*np.nonzero(dense), len(dense))._replace(
        values=dense[dense != 0]
    )
    return FactorisationMachine(rng.normal(size=(4, 7))), dense, sparse_rows


def make_low_quality_text(rng: random.Random) -> str:
    doc_words = words(rng, rng.randrange(30, 200))
    return rng.choice(
        [
            " ".join(doc_words[:3] * 40),
            "#$% ".join(doc_words),
            "!! ".join(doc_words).upper(),
        ]
    )


def make_quality_examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(i % 4 > 0) for i in range(count)]
    return [
        (
            random_text(rng, rng.randrange(30, 200))
            if label
            else make_low_quality_text(rng)
        )
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_quality_examples(0, 200)
    return train_quality_model(
        make_documents_df(spark, texts),
        make_df(spark, LABEL_SCHEMA, [*enumerate(labels)]),
    )


def test_linear_time_score_matches_pairwise_sum():
    fm, dense, sparse_rows = random_model_and_inputs()
    weights = fm.parameters[0]
    factors = fm.parameters[1:].T
    pairs = list(combinations(range(7), 2))
    interactions = [
        sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in pairs) for x in dense
    ]
    assert fm.log_odds(sparse_rows) == pytest.approx(dense @ weights + interactions)


def test_gradients_match_finite_differences():
    (fm, _, sparse_rows), labels = random_model_and_inputs(), np.arange(9) % 2

    def compute_loss(step: np.ndarray) -> float:
        log_odds = FactorisationMachine(fm.parameters + step.reshape(4, 7)).log_odds(
            sparse_rows
        )
        return np.logaddexp(0, (1 - 2 * labels) * log_odds).mean()

    numerical_gradients = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6 for step in np.eye(28) * 1e-6
    ]
    assert fm.slopes(sparse_rows, labels).ravel() == pytest.approx(
        numerical_gradients, abs=1e-5
    )


def test_features_are_independent_of_batching():
    texts = [text or "" for text in make_edge_case_texts(2)]

    def extract_features(batch: list[str]) -> SparseRows:
        return extract_document_features(
            512, pa.array(batch), pa.array([[3]] * len(batch))
        )

    batch_features = extract_features(texts)
    for i, text in enumerate(texts):
        for actual, expected in zip(
            batch_features.take(np.array([i])), extract_features([text])
        ):
            assert actual == pytest.approx(expected)


def test_classifies_unseen_texts(spark, model):
    texts, labels = make_quality_examples(1, 200)
    retained_ids = collect_by_doc_id(
        drop_low_quality(make_documents_df(spark, texts), model), "doc_id"
    )
    assert retained_ids == [doc_id for doc_id, label in enumerate(labels) if label]


def test_sharded_training_learns_nonlinear_feature_interaction(spark, monkeypatch):
    monkeypatch.setattr(factorisation, "SHARD_EXAMPLES", 100)
    rng, rows = random.Random(3), []
    for doc_id in range(600):
        kind = rng.choice(["headline", "story"])
        is_uppercase = rng.random() < 0.5
        text = random_text(rng, 40).upper() if is_uppercase else random_text(rng, 40)
        rows.append((doc_id, text, kind, int(is_uppercase == (kind == "headline"))))
    docs = make_df(spark, f"{TEXT_SCHEMA}, kind STRING, quality INT", rows)
    train_df = docs.filter("doc_id < 400")
    test_df = docs.filter("doc_id >= 400")
    models = [
        train_quality_model(docs.repartition(n_partitions), train_df, ["kind"])
        for n_partitions in (1, 5)
    ]
    assert (models[0].machine.parameters == models[1].machine.parameters).all()
    assert values(drop_low_quality(test_df, models[0])) == values(
        test_df.filter("quality = 1")
    )


def test_scores_every_edge_case_row_by_its_text(spark, model):
    long_text = random_text(random.Random(5), 300_000)
    rows = [(None, "la " * 99), (1, None), (2, ""), (3, long_text), (3, long_text)]
    conflicting_cols = (
        lit("x").alias(name) for name in ("score", "label", "features", "metadata")
    )
    scored_rows = values(
        score_quality(
            make_df(spark, TEXT_SCHEMA, rows).select("*", *conflicting_cols), model
        )
    )
    assert [doc_id for doc_id, _ in scored_rows] == [None, 1, 2, 3, 3]
    scores = [score for _, score in scored_rows]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] < 0.5 and scores[1] == scores[2] == 0 and scores[3] == scores[4]


def test_training_ignores_invalid_labels_and_uses_lowest_on_conflict(spark):
    docs = make_df(spark, TEXT_SCHEMA, [(None, "a"), (1, "b"), (2, "c"), (2, "c")])
    docs = docs.selectExpr("*", "'x' AS label", "'x' AS metadata", "1 AS quality")
    invalid_labels = [(None, 1), (1, None), (9, 1)]
    untrained_model = train_quality_model(
        docs, make_df(spark, LABEL_SCHEMA, invalid_labels)
    )
    assert values(score_quality(docs, untrained_model), "score") == [(0.5,)] * 4
    label_conflict_model = train_quality_model(
        docs, make_df(spark, LABEL_SCHEMA, [*invalid_labels, (2, 1), (2, 0)])
    )
    assert drop_low_quality(docs, label_conflict_model).isEmpty()


def test_job_is_accurate_on_holdout_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = jobs.quality_scores(spark, sample_dir)
    labels_df = read_corpus(spark, sample_dir, "labels")
    holdout_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert holdout_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97

    baseline_rows = values(scores_df)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, *_ in baseline_rows
    )
    flipped_label = expr(f"if({jobs.QUALITY_HELD_OUT}, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    modified_docs = read_corpus(spark, sample_dir).withColumns(
        {"lang": lit("x"), "source": lit("y")}
    )
    modified_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert values(jobs.quality_scores(spark, str(tmp_path))) == baseline_rows
