"""Toxicity scoring and deobfuscation tests. All insults and obfuscations are synthetic."""

import math
import random
import string
from itertools import product

import pyarrow as pa
import pytest

from sluiceway.llm.deobfuscation import Deobfuscator, readings
from sluiceway.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    INSULTS,
    collect_by_doc_id,
    make_labelled_texts,
    make_documents_df,
    random_text,
)
from tests.rows import make_df

OBFUSCATIONS = {
    "N1tw1t": "nitwit",
    "d0l+": "dolt",
    "$imp13t0n!": "simpleton!",
    "b l o c k h e a d": "blockhead",
    "ba d.o.l.t, ba": "ba dolt, ba",
    "block-head": "blockhead",
    "dooooolt": "dolt",
    "n 1 t w ! 7": "nitwit",
    "d000lt": "dolt",
    "ba niitwit": "ba nitwit",
    "d  o  l  t": "dolt",
    "Ba, simp leton. Ba": "ba, simpleton. ba",
    "block  head": "blockhead",
}


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(random.Random(0), 300))
    labels_df = make_df(spark, "doc_id BIGINT, toxic INT", list(enumerate(labels)))
    return train_toxicity_model(
        make_documents_df(spark, texts), labels_df, max_examples=200
    )


def test_character_model_probabilities_sum_to_one(model):
    for context in (" ", " ni", "lock", "zzzz"):
        costs = [
            model.characters.cost(context, char)
            for char in string.ascii_lowercase + "é "
        ]
        assert sum(math.exp(-cost) for cost in costs) == pytest.approx(1, abs=0.02)


def test_vectorized_word_costs_match_per_character_costs(model):
    words = ["dolt", "é", "zzz中", "blockheads"]
    for word, total_cost, max_cost in zip(
        words, *model.characters.word_costs(pa.array(words))
    ):
        indexed_chars = enumerate(f"{word} ", 1)
        costs = [
            model.characters.cost(f" {word}"[:pos][-4:], char)
            for pos, char in indexed_chars
        ]
        assert (total_cost, max_cost) == pytest.approx((sum(costs), max(costs)))


def test_restores_obfuscated_text(spark, model):
    restored_df = make_documents_df(spark, list(OBFUSCATIONS)).withColumn(
        "text", model.restored()
    )
    assert collect_by_doc_id(restored_df, "text") == list(OBFUSCATIONS.values())


def test_plain_text_is_only_lowercased(model):
    texts = ["Bado kima! Pay 1,500 in 2025.", "bado\nkima 中文", ""]
    restored = Deobfuscator(model.characters).restore(pa.array(texts))
    assert restored.to_pylist() == [text.lower() for text in texts]


def test_viterbi_finds_minimum_cost_path(model):
    deobfuscator = Deobfuscator(model.characters)
    rng = random.Random(0)

    def compute_path_cost(path) -> float:
        context, cost = " ", 0.0
        for decoded, channel_cost in [*path, (" ", 0)]:
            context, model_cost = deobfuscator.step(context, decoded)
            cost += channel_cost + model_cost
        return cost

    for _ in range(100):
        span = "".join(rng.choices("dolt01 .!7", k=6))
        costs = {
            path: compute_path_cost(path)
            for path in product(*map(readings, " " + span, span))
        }
        best_paths = [
            path for path, cost in costs.items() if cost < min(costs.values()) + 1e-9
        ]
        assert deobfuscator.decode(span) in [
            "".join(decoded for decoded, _ in path) for path in best_paths
        ]


def test_classifies_unseen_documents(spark, model):
    texts, labels = zip(*make_labelled_texts(random.Random(1), 200))
    assert collect_by_doc_id(
        score_toxicity(make_documents_df(spark, texts), model), "int(score >= 0.5)"
    ) == list(labels)


@pytest.mark.parametrize(
    "disguise",
    [
        "  ".join,
        lambda word: word[:2] + word[1:],
        lambda word: f"{word[:3]} {word[3:]}",
    ],
    ids=["double spaces", "a doubled letter", "a split"],
)
def test_false_negative_rate_on_obfuscated_text_is_at_most_five_percent(
    spark, model, disguise
):
    toxic_docs = [
        text.split()
        for text, label in make_labelled_texts(random.Random(3), 400)
        if label
    ]
    texts = [
        " ".join(disguise(word) if word in INSULTS else word for word in doc)
        for doc in toxic_docs
    ]
    assert drop_toxic(make_documents_df(spark, texts), model).count() <= len(texts) / 20


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model):
    long_text = random_text(random.Random(2), 30_000)
    docs_df = make_documents_df(
        spark, [long_text, f"{long_text} n1tw1t, d o l t", None, ""]
    )
    assert collect_by_doc_id(drop_toxic(docs_df, model), "doc_id") == [0, 2, 3]
