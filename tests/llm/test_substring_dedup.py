import random

import pytest

from sluiceway.llm import packets
from sluiceway.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import collect_by_doc_id, make_documents_df


def reference_substring_dedup(texts: list[str], width: int) -> list[str]:
    seen, cleaned = set(), []
    for text in texts:
        words = text.split()
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        removed = {start + offset for start in starts for offset in range(width)}
        cleaned.append(
            " ".join(word for pos, word in enumerate(words) if pos not in removed)
        )
        seen.update(ngrams)
    return cleaned


@pytest.mark.parametrize(
    "width, buffer_places, fan_out",
    [(1, 1, 99), (6, 1, 2), (9, 2**20, 99), (12, 1, 99)],
)
def test_matches_brute_force(spark, monkeypatch, width, buffer_places, fan_out):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(packets, "BUFFER_PLACES", buffer_places)
    rng = random.Random(width)
    documents = []
    for _ in range(60):
        doc_words = []
        for _ in range(rng.randrange(4)):
            source = rng.choice(documents or [[]])
            start = rng.randrange(len(source) + 1)
            doc_words += source[start : start + rng.randrange(3 * width)]
            doc_words += [
                str(rng.randrange(10**4)) for _ in range(rng.randrange(2 * width))
            ]
        documents.append(doc_words)
    rng.shuffle(documents)
    texts = [" ".join(document) for document in documents]
    expected = reference_substring_dedup(texts, width)
    assert expected != texts
    assert (
        collect_by_doc_id(
            remove_repeated_passages(make_documents_df(spark, texts, 16), width), "text"
        )
        == expected
    )


def test_matches_extend_within_each_source_document_but_not_across_sources(spark):
    texts = [
        "a b c d e",
        "d e f g h",
        "x a b c d e f g h",
        "c d e f",
        "a b c d a b c d",
    ]
    cleaned_df = remove_repeated_passages(make_documents_df(spark, texts), min_words=5)
    assert collect_by_doc_id(cleaned_df, "removed") == [[], [], [(1, 9)], [], []]
