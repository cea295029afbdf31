import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm.repetition import (
    find_longest_repeats,
    measure_repetition,
    compute_suffix_ranks,
)
from tests.llm.corpora import collect_by_doc_id, make_documents_df


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_and_repeats_match_brute_force(symbols):
    suffixes = [[*symbols[start:], 0] for start in range(len(symbols) + 1)]
    ranks = compute_suffix_ranks(np.array(suffixes[0]))[-1]
    assert ranks.tolist() == list(map(sorted(suffixes).index, suffixes))
    assert find_longest_repeats(np.array(suffixes[0])).tolist() == [
        max(
            [
                0,
                *(
                    len(os.path.commonprefix([suffix, other]))
                    for other in suffixes
                    if other != suffix
                ),
            ]
        )
        for suffix in suffixes
    ]


def test_each_limit_is_enforced_independently(spark):
    rng = random.Random(0)

    def make_text(n_repeated: int, n_unique: int) -> str:
        distinct_words = [
            f"{number:05}" for number in rng.sample(range(10**5), n_repeated + n_unique)
        ]
        return " ".join(distinct_words + distinct_words[:n_repeated])

    texts = [
        make_text(7, 1),
        make_text(15, 70),
        make_text(15, 69),
        make_text(200, 2000),
        make_text(201, 2000),
    ]
    metrics_df = measure_repetition(make_documents_df(spark, texts))
    assert collect_by_doc_id(metrics_df, "(longest_repeat, within_limits)") == [
        (0, True),
        (15, True),
        (15, False),
        (200, True),
        (201, False),
    ]
    assert collect_by_doc_id(metrics_df, "repeats")[:2] == [[], [(0, 15), (85, 100)]]
