"""Tests for indexing patterns by required substrings. All rules and samples are synthetic."""

import random
import re

import pytest

from sluiceway.functions.pattern_index import (
    candidate_indices,
    extract_required_substrings,
)
from sluiceway.operators import metric_rules
from sluiceway.plans import metrics, metrics_sql
from tests.comparing import assert_matches_sql
from tests.rows import make_df, values
from tests.test_metrics import make_rule_rows, sample


@pytest.mark.parametrize(
    ("pattern", "pieces"),
    [
        (
            r"mq\.(\w+)<type=([^,>]+), id=\d+><>(?:Count|Value)",
            ["mq.", "<type=", ", id=", "><>"],
        ),
        (r"colou?r{0,2}s[|(\]]end", ["colo", "s", "end"]),
        (r"(?!never)(a(b)|c)*always$", ["always"]),
        *(
            (unsupported, [])
            for unsupported in [
                "one|other",
                "(?i)any",
                r"\Qa\E?",
                r"\x41bc",
                "[a[b]c]d",
            ]
        ),
    ],
)
def test_extracts_required_substrings(pattern, pieces):
    assert extract_required_substrings(pattern) == pieces


def test_candidates_include_every_matching_pattern(spark):
    rng = random.Random(0)
    fragments = [
        "ab",
        "ba",
        "é",
        "abab",
        r"\.",
        ".",
        "a?",
        "b*",
        "(ab|b)",
        "(?:baab)?",
        "[ab]",
    ]
    fragments += ["é{0,2}", "|"]
    patterns = [
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(400)
    ]
    texts = [
        "".join(rng.choices(["a", "b", "ab", "é", "."], k=size % 14))
        for size in range(300)
    ]
    required_substrings = [extract_required_substrings(pattern) for pattern in patterns]
    texts_df = make_df(spark, "text STRING", [(text,) for text in texts])
    for text, candidates in values(
        texts_df, "text", candidate_indices(required_substrings, "text")
    ):
        assert candidates == [
            i
            for i, substrings in enumerate(required_substrings)
            if all(s in text for s in substrings)
        ]
        assert {
            i for i, pattern in enumerate(patterns) if re.search(pattern, text)
        } <= set(candidates)


@pytest.mark.parametrize(
    "name",
    ["metrics_export", "metrics_exposition", "exclude_metrics", "metric_rule_coverage"],
)
def test_indexed_rule_evaluation_matches_sql(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(metric_rules, "MAX_UNINDEXED_RULES", 0)
    result_df = getattr(metrics, name)(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, getattr(metrics_sql, name.upper()))


def test_large_rule_set_applies_first_match_in_single_pass(spark, monkeypatch):
    monkeypatch.delattr(metric_rules, "materialize")
    rename_rules = [
        {"pattern": rf"queue={n}><>(\w+)", "metric_name": f"q{n}_$1"}
        for n in range(1_000)
    ]
    rename_rules.insert(600, {"pattern": "(?i)QUEUE=.*[13579]>", "metric_name": "odd"})
    rules = make_rule_rows(
        *rename_rules, {"kind": "exclude", "pattern": "mq.a:queue=8"}
    )
    samples = [
        sample(f"queue={queue_id}", value=str(queue_id)) for queue_id in range(1_100)
    ]
    metrics_df = metric_rules.name_metrics(
        make_df(spark, "metric_samples", samples), make_df(spark, "metric_rules", rules)
    )
    assert values(metrics_df, "metric_value", "metric") == [
        (n, "odd" if n % 2 and n >= 600 else f"q{n}_count")
        for n in range(1_100)
        if n != 8 and (n < 1_000 or n % 2)
    ]
