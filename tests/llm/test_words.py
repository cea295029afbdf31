import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import words as W
from sluiceway.llm.corpus import slice_by_bytes
from sluiceway.llm.packets import PacketKind, Postings, pack, unpack

TEXTS = st.lists(st.text("ab\0é😀 \t\n\x0b ", max_size=40), max_size=6)
HYPOTHESIS_SETTINGS = settings(database=None, deadline=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_hashes_words_consistently(texts):
    words = W.split_words(pa.array(["skipped", *texts]).slice(1))
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert W.to_list_array(words.strings(), words.bounds).to_pylist() == expected
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 9))
def test_ngram_hashes_match_only_for_equal_ngrams(tokens, ngram_size):
    hashes = W.hash_ngrams(
        W.mix_hashes(np.array(tokens, np.uint64)), ngram_size
    ).tolist()
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_normalized_words_ignore_case_and_punctuation():
    words = W.split_normalized_words(pa.array(["“Él” dijo—it's_OK: 中文 42"]))
    assert words.strings().to_pylist() == [
        "él",
        "dijo",
        "it",
        "s",
        "ok",
        "中",
        "文",
        "42",
    ]


def test_slices_cover_every_text_once():
    texts = pa.array(["", "a" * 50, "b", "", "c" * 9, "d" * 9])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 10)] == [
        (0, 1),
        (1, 5),
        (5, 6),
    ]


def test_packets_round_trip():
    rng = np.random.default_rng(0)
    postings = Postings(
        rng.integers(2**64, size=500, dtype=np.uint64),
        rng.choice([-(2**63), -1, 7, 2**63 - 1], 500),
        rng.integers(2**31, size=500, dtype=np.int32),
    )
    packets = pack(
        PacketKind.PROBING, postings, rng.integers(300, size=500), key_bits=64
    )
    [(kind, unpacked)] = [
        (kind, Postings.concat(parts)) for kind, parts in unpack(packets)
    ]
    assert kind is PacketKind.PROBING
    assert sorted(zip(*unpacked)) == sorted(zip(*postings))
