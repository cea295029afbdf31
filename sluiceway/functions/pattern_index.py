"""An n-gram index that prefilters many regular expressions to those a text could match.

Most patterns require certain literal substrings in order to match. Each pattern is indexed by the
4-byte n-gram of those substrings that the fewest other patterns share, and every 4-byte n-gram of
a text is looked up in the index. Lookup time scales with text length, not the number of patterns.
"""

import re
import zlib
from collections import Counter
from collections.abc import Sequence

from sluiceway.functions.arrays import let
from sluiceway.functions.sql import constant

_GRAM_BYTES = 4
# The supported subset of Java regex syntax. Flags, quoting and nested classes are unsupported.
_TOKEN = re.compile(
    r"""(?P<plain>[^\\\[(){|.^$*+?]|\\[^A-Za-z0-9])
      | (?P<repeat>[*+?]|\{[0-9]+,?[0-9]*\})
      | (?P<open>\((?!\?)|\(\?(?:[:=!>]|<[=!]|<\w+>))
      | (?P<close>\))
      | (?P<choice>\|)
      | (?P<other>[.^$]|\\[AbBdDfhHnrRsStvVwWzZ]|\\[pP]\{\w+\}|\[\^?+(?:[^\\\[\]]|\\[^cQ])+\])
      | (?P<unknown>.)""",
    re.VERBOSE | re.DOTALL,
)


def extract_required_substrings(pattern: str) -> list[str]:
    """Return substrings that every match of the Java ``pattern`` contains; empty if uncertain."""
    substrings, depth = [""], 0
    for token in _TOKEN.finditer(pattern):
        kind = token.lastgroup
        if kind == "unknown" or (kind == "choice" and depth == 0):
            return []
        depth += (kind == "open") - (kind == "close")
        if kind == "plain" and depth == 0:
            substrings[-1] += token[0][-1]
            continue
        if kind == "repeat":
            substrings[-1] = substrings[-1][:-1]
        substrings.append("")
    return [substring for substring in substrings if substring]


def candidate_indices(required: Sequence[Sequence[str]], text: str) -> str:
    """Return sorted indices of ``required`` whose substrings all occur in the non-null ``text``."""
    gram_sets = [
        {gram for s in substrings for gram in _hash_ngrams(s.encode())}
        for substrings in required
    ]
    gram_counts = Counter(gram for grams in gram_sets for gram in grams)
    num_buckets = 2 ** len(required).bit_length()
    buckets: list[list[dict]] = [[] for _ in range(num_buckets)]
    for i, grams in enumerate(gram_sets):
        if grams:
            _, rarest_gram = min((gram_counts[gram], gram) for gram in grams)
            buckets[rarest_gram % num_buckets].append(
                {"gram": rarest_gram, "number": i}
            )

    hash_table = constant(buckets, "ARRAY<ARRAY<STRUCT<gram BIGINT, number INT>>>")
    unindexed = constant(
        [i for i, grams in enumerate(gram_sets) if not grams], "ARRAY<INT>"
    )
    substrings = constant(list(required), "ARRAY<ARRAY<STRING>>")
    text_grams = f"""transform(sequence(1, greatest(length(_bytes) - {_GRAM_BYTES - 1}, 1)),
        _at -> crc32(substr(_bytes, _at, {_GRAM_BYTES})))"""
    index_hits = f"""flatten(transform({text_grams},
        _gram -> filter({hash_table}[int(_gram % {num_buckets})], _entry -> _entry.gram = _gram))).number"""
    contains_all = (
        f"_no -> forall({substrings}[_no], _piece -> contains(string(_bytes), _piece))"
    )
    candidates = (
        f"filter(sort_array(array_union({unindexed}, {index_hits})), {contains_all})"
    )
    return let(f"binary({text})", "_bytes", candidates)


def _hash_ngrams(data: bytes) -> list[int]:
    starts = range(len(data) - _GRAM_BYTES + 1)
    return [zlib.crc32(data[start : start + _GRAM_BYTES]) for start in starts]
