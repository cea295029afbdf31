import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from sluiceway.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_pretokens,
)
from tests.llm.corpora import collect_by_doc_id, make_documents_df


def small_tokenizer() -> Tokenizer:
    """Build a BPE tokenizer whose "abc" token is unreachable because "bc" is merged first."""
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return tokenizer


def test_unreachable_vocabulary_entry_is_not_counted_as_single_token(spark, tmp_path):
    assert find_single_token_pretokens(small_tokenizer().to_str()) == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }
    small_tokenizer().save(path := str(tmp_path / "small.json"))
    token_counts_df = count_tokens(
        make_documents_df(spark, ["abc", "ab bc", None]), path
    )
    assert collect_by_doc_id(token_counts_df, "n_tokens") == [2, 2, 0]


def test_rejects_tokenizer_that_merges_across_whitespace(spark, tmp_path):
    Tokenizer(small_tokenizer().model).save(path := str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="white space"):
        count_tokens(make_documents_df(spark, []), path)


@pytest.mark.parametrize("normalizer", [None, normalizers.Replace("st", "s t")])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unicode_token_counts_match_tokenizers_library(name, normalizer):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    tokenizer.add_special_tokens(["tt"])
    if normalizer is not None:
        tokenizer.normalizer = normalizer
    rng, texts = random.Random(0), []
    for char in map(chr, range(0x560)):
        parts = [char, char, *"stSéΣİ", *"   \n.,!?'", "'s", "́", "7"]
        texts += [f" {char} s{char}{char}.", "".join(rng.choices(parts, k=60))]
    counter = TokenCounter(
        tokenizer.to_str(), find_single_token_pretokens(tokenizer.to_str())
    )
    expected = map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    assert counter.count(pa.array(texts)).to_pylist() == list(expected)
