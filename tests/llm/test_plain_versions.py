"""Test jobs at their default settings against pure Python references. All texts are synthetic."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import pytest

from sluiceway.llm import jobs
from tests.llm.corpora import make_edge_case_texts, write_corpus
from tests.side_by_side import selected, started

TEXTS = make_edge_case_texts(seed=4)
WORDS = [(text or "").encode().split() for text in TEXTS]


def windows(words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def covered(starts: list[int], width: int) -> set[int]:
    return {pos for start in starts for pos in range(start, start + width)}


def repetition() -> list[tuple]:
    rows = []
    for doc_id, (text, words) in enumerate(zip(TEXTS, WORDS)):
        ngram_counts = Counter(windows(words, 8))
        repeated = covered(
            [
                start
                for start, ngram in enumerate(windows(words, 8))
                if ngram_counts[ngram] > 1
            ],
            8,
        )
        lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
        text_stats = (
            len(words),
            len(b"".join(words).decode()),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        rows.append(
            (doc_id, *text_stats, len(lines) - len(set(lines)), len(repeated), failed)
        )
    return rows


def near_duplicates() -> list[tuple]:
    lowercase_docs = ([word.lower() for word in words] for words in WORDS)
    shingles = [
        set(windows(words, min(4, len(words)) or 1)) for words in lowercase_docs
    ]
    groups = list(range(len(shingles)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_group, max_group = sorted([groups[i], groups[j]])
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def passages() -> list[tuple]:
    seen, rows = set(), []
    for doc_id, words in enumerate(WORDS):
        removed = covered(
            [start for start, ngram in enumerate(windows(words, 50)) if ngram in seen],
            50,
        )
        cleaned_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        rows.append(
            (doc_id, len(words), len(removed), hashlib.sha256(cleaned_text).hexdigest())
        )
        seen.update(windows(words, 50))
    return rows


REFERENCE_IMPLEMENTATIONS = {
    jobs.quality_report: repetition,
    jobs.near_duplicates: near_duplicates,
    jobs.deduplicated_passages: passages,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("plain"), documents=list(enumerate(TEXTS))
    )
    with started(
        lambda job: job(spark, corpus_dir).collect(), selected(request, "job")
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(results, job):
    expected = REFERENCE_IMPLEMENTATIONS[job]()
    assert (
        sorted(row[: len(expected[0])] for row in results[(job,)].result()) == expected
    )
