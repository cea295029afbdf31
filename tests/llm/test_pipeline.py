import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sluiceway.llm.corpus import SCHEMAS
from tests.llm.corpora import make_labelled_texts, random_text, write_corpus
from tests.rows import make_df, values

RNG = random.Random(0)
EXAMPLES = make_labelled_texts(RNG, 200)
ITEM, STORY, FOOTER, NOTE = (random_text(RNG, size) for size in (30, 200, 10, 40))
LINES = [random_text(RNG, 30) for _ in range(12)]
INJECTED_DOCS = {
    1000: f"{STORY}\n{FOOTER}",
    1001: f"{STORY}\n{FOOTER}",
    1002: f"{STORY} and so on",
    1003: f"{NOTE}\n{FOOTER}!",
    1004: f"{random_text(RNG, 40)} {ITEM}",
    1005: None,
    1006: "\n".join(LINES),
    # Line dedup leaves only the three edited lines, which no longer form a near-duplicate of 1006.
    1007: "\n".join(
        f"{line} edited" if i % 4 == 1 else line for i, line in enumerate(LINES)
    ),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = dict(enumerate(text for text, _ in EXAMPLES)) | INJECTED_DOCS
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", f"src{doc_id % 3}", len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, toxic) for doc_id, (_, toxic) in enumerate(EXAMPLES)],
        benchmark=[(0, ITEM)],
    )


def test_pipeline_applies_every_stage(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus)
    expected = {
        doc_id: text for doc_id, (text, toxic) in enumerate(EXAMPLES) if not toxic
    }
    expected |= {
        1000: INJECTED_DOCS[1000],
        1003: NOTE,
        1005: None,
        1006: INJECTED_DOCS[1006],
    }
    assert dict(values(result_df, "doc_id", "text")) == expected
    assert result_df.filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, corpus, name, stage):
    rows = [(None,), (1,), (2, ""), (3, NOTE), (3, NOTE), (4, random_text(RNG, 30_000))]
    docs = make_df(spark, SCHEMAS["documents"], rows).withColumns(
        dict.fromkeys(["score", "document", "kept", "slot"], lit("extra"))
    )
    result_df = stage(spark, docs, corpus)
    assert result_df.dtypes[:5] == docs.dtypes[:5]
    assert len(result_df.columns) == 5 or name == "mixing"
    columns = corpus_pipeline.COLUMNS
    output_counts = Counter(values(result_df, *columns))
    input_counts = Counter(values(docs, *columns))
    if name == "mixing":
        assert input_counts <= output_counts <= input_counts + input_counts
    else:
        assert output_counts == (
            Counter(set(input_counts)) if name == "near_dedup" else input_counts
        )
    assert stage(spark, docs.limit(0), corpus).collect() == []
