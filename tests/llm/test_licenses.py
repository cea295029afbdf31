import random
import re

import pytest

from sluiceway.llm.license_templates import NOTICES, Template
from sluiceway.llm.licenses import scan_licenses
from tests.llm.corpora import (
    collect_by_doc_id,
    distance,
    edited,
    make_documents_df,
    random_text,
    words,
)

NOTICE = [f"w{i}" for i in range(40)]
LICENSE_MATCHES_EXPR = (
    "transform(licenses, found -> (found.start, found.stop, found.similarity))"
)


def test_detects_and_labels_every_notice(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 9)}\n# {notice.text.upper()}\n{random_text(rng, 9)}"
        for notice in NOTICES
    ]
    for notice, matches in zip(
        NOTICES,
        collect_by_doc_id(scan_licenses(make_documents_df(spark, texts)), "licenses"),
    ):
        longest = max(matches, key=lambda match: match.stop - match.start)
        assert (longest.label, longest.start, longest.similarity) == (
            notice.label,
            9,
            1,
        )


def test_merges_diagonals_across_edits_and_verifies_spans(spark):
    variants = [
        ["x", *NOTICE[:10], "new", "words", *NOTICE[10:25], *NOTICE[26:]],
        [*NOTICE, *NOTICE],
        NOTICE[:30],
        NOTICE[:29],
        [
            word
            for chunk_idx in (1, 0, 3, 2, 5, 4, 7, 6)
            for word in NOTICE[5 * chunk_idx :][:5]
        ],
    ]
    docs = make_documents_df(spark, [" ".join(variant) for variant in variants])
    scanned_df = scan_licenses(docs, [Template("own", " ".join(NOTICE), 0.75)])
    assert collect_by_doc_id(scanned_df, LICENSE_MATCHES_EXPR) == [
        [(1, 42, 0.925)],
        [(0, 40, 1), (40, 80, 1)],
        [(0, 30, 0.75)],
        [],
        [],
    ]


def test_scores_and_spans_match_brute_force_for_every_edit_count(spark):
    rng, cases = random.Random(1), []
    for template_idx, notice in enumerate(NOTICES):
        template_words = re.findall("[a-z0-9]+", notice.text.lower())
        for edits in [
            *range(len(template_words) // 4 + 4),
            *[len(template_words) // 4] * 10,
        ]:
            variant = edited(
                rng, template_words, edits, [*template_words, *words(rng, 99)]
            )
            prefix = words(rng, edits % 3 * 9)
            suffix = words(rng, edits % 2 * 9)
            cases.append((template_idx, template_words, prefix + variant + suffix))
    scanned_df = scan_licenses(
        make_documents_df(spark, [" ".join(doc_words) for *_, doc_words in cases]),
        NOTICES,
    )
    for (template_idx, template_words, doc_words), matches in zip(
        cases, collect_by_doc_id(scanned_df, "licenses")
    ):
        edits = distance(template_words, doc_words, anywhere=True)
        spans = [
            (match.similarity, match.start, match.stop)
            for match in matches
            if match.template == template_idx
        ]
        assert bool(spans) == (edits <= len(template_words) // 4)
        if spans:
            similarity, start, stop = max(spans)
            assert (
                similarity == 1 - edits / len(template_words)
                and distance(template_words, doc_words[start:stop]) == edits
            )


def test_finds_overlapping_exact_matches(spark):
    templates = [Template("a", "Ho, ho"), Template("b", "ho")]
    scanned_df = scan_licenses(make_documents_df(spark, ["ho ho ho"]), templates)
    assert collect_by_doc_id(scanned_df, "licenses.label") == [
        ["b", "a", "b", "a", "b"]
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Template("none", "...")])
