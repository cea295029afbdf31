"""Exact token counts for a BPE tokenizer, with a fast path for single-token pre-tokens.

A vocabulary entry does not always encode to one token, since the merges may split it differently.
Each entry is therefore encoded once before the job to find those that do. Tasks count these
pre-tokens directly and run the BPE merges only on the rest.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from sluiceway.llm import words as W
from sluiceway.llm.corpus import apply_text_kernel, sanitize_text

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_CHARS = 64
_PROBE_TEXT = "It's  a\ttrial:\n\n of 12 cuts, \nnaïve   ones.\r\nDone "

# Tokenizer steps that map each letter independently and keep a run of letters in one pre-token.
_CHARWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Latin, Greek and Cyrillic letters, no two of which compose into one character.
_LETTERS = [char for char in map(chr, range(0x530)) if char.isalpha()]

# Byte lookup tables: ASCII whitespace, and UTF-8 lead bytes of characters that cannot be whitespace.
_WHITESPACE_MASK = bytes(byte in b" \t\n\r" for byte in range(256))
_NON_WHITESPACE_MASK = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens`` (both 0 for a null or empty text).

    ``tokenizer_path`` is a ``tokenizers`` JSON file and is read only on the driver. Texts are
    counted without adding special tokens, truncating or padding. A special token's string in a text
    counts as that token. Rows are counted independently, regardless of ``doc_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    single_token_pretokens = find_single_token_pretokens(tokenizer_json)
    TokenCounter(tokenizer_json, single_token_pretokens).require_support()
    return docs.select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        apply_text_kernel(
            TokenCounter(tokenizer_json, single_token_pretokens).count, "BIGINT", "text"
        ).alias("n_tokens"),
    )


def find_single_token_pretokens(tokenizer_json: str) -> frozenset[str]:
    """Return the pre-tokens that the tokenizer's merges encode as exactly one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    candidates = {
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        candidate
        for candidate in candidates
        if len(tokenizer.model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Counts tokens within one task.

    Texts are split before the last whitespace character preceding each word, a boundary that no
    pre-token crosses. Each distinct piece is counted once, and counts for short pieces are cached
    across batches. Most pieces are a space, letters and optional punctuation. When the tokenizer's
    steps allow it, their pre-tokens are built from a translation table instead of running the steps.
    """

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        self._definition = tokenizer_json
        self._whole = whole
        config = json.loads(tokenizer_json)
        self._added = config["added_tokens"]
        self._letterwise = all(
            map(
                _is_charwise_normalizer, (config["normalizer"], config["pre_tokenizer"])
            )
        )
        added_tokens = sorted(
            (token["content"] for token in self._added), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        )
        # Whitespace before an added token ends the preceding segment, so don't split there.
        added_lead_bytes = {token.encode()[0] for token in added_tokens}
        self._solid = bytes(
            _NON_WHITESPACE_MASK[byte] and byte not in added_lead_bytes
            for byte in range(256)
        )
        self._remembered: dict[str, int] = {}
        self._merged: dict[str, int] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each letter, and a word's leading space, to its pre-token form."""
        probe_pre_tokens = self._pre_tokens(" a.")
        if not self._letterwise or len(probe_pre_tokens) != 2:
            return {}
        letter_probes = {
            ord(letter): self._pre_tokens(f"a{letter}a") for letter in _LETTERS
        }
        letter_table = {
            code: pre_tokens[0][1:-1]
            for code, pre_tokens in letter_probes.items()
            if len(pre_tokens) == 1
        }
        return letter_table | {ord(" "): probe_pre_tokens[0][:-1]}

    @cached_property
    def _plain_word(self) -> re.Pattern:
        letters = "".join(map(chr, self._spellings)).strip()
        return re.compile(f"( [{letters}]++)([.,:;!?]*+)" if letters else "(?!)")

    def require_support(self) -> None:
        """Raise ``ValueError`` for a tokenizer whose per-piece counts may not sum to a text's count."""
        context_options = ("single_word", "lstrip", "rstrip", "normalized")
        for token in self._added:
            if any(token[option] for option in context_options) or re.search(
                r"\s", token["content"]
            ):
                raise ValueError(
                    f"the added token {token['content']!r} depends on its context"
                )
        expected = len(self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False))
        has_pre_tokenizer = self._tokenizer.pre_tokenizer is not None
        if (
            not has_pre_tokenizer
            or self.count(pa.array([_PROBE_TEXT]))[0].as_py() != expected
        ):
            raise ValueError("the tokenizer does not split texts at white space")

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        data, offsets = W.get_text_buffers(texts)
        is_whitespace, can_start_word = (
            np.frombuffer(data.translate(table), bool)
            for table in (_WHITESPACE_MASK, self._solid)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_whitespace[:-1] & can_start_word[1:]
        # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = pc.dictionary_encode(W.cut(data, boundaries))
        for cache in (self._remembered, self._merged):
            if len(cache) > _MAX_CACHE_ENTRIES:
                cache.clear()
        get_cached_count = self._remembered.get
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [
                get_cached_count(piece) or self._count_piece(piece)
                for piece in distinct_pieces
            ],
            int,
        )
        return pa.array(
            W.sum_segments(
                counts[pieces.indices.to_numpy()], np.searchsorted(boundaries, offsets)
            )
        )

    def _count_piece(self, piece: str) -> int:
        parts = self._added_pattern.split(piece)
        if len(parts) == 1 and (word_match := self._plain_word.fullmatch(piece)):
            word, punctuation = word_match.groups()
            count = self._count_pre_token(word.translate(self._spellings))
            if punctuation:
                count += self._remembered.get(punctuation) or self._count_piece(
                    punctuation
                )
        else:
            count = len(parts) - 1
            for part in parts:
                count += sum(map(self._count_pre_token, self._pre_tokens(part)))
        if len(piece) <= _MAX_CACHE_KEY_CHARS:
            self._remembered[piece] = count
        return count

    def _count_pre_token(self, pre_token: str) -> int:
        if pre_token in self._whole:
            return 1
        count = self._merged.get(pre_token)
        if count is None:
            count = len(self._tokenizer.model.tokenize(pre_token))
            if len(pre_token) <= _MAX_CACHE_KEY_CHARS:
                self._merged[pre_token] = count
        return count

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized_text = text if normalizer is None else normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized_text)
        ]


def _is_charwise_normalizer(step: dict | None) -> bool:
    if step is None:
        return True
    if step["type"] == "Sequence":
        return all(
            map(
                _is_charwise_normalizer,
                step.get("normalizers", []) + step.get("pretokenizers", []),
            )
        )
    return any(
        known_step.items() <= step.items() for known_step in _CHARWISE_NORMALIZERS
    )
