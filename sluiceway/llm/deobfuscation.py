"""Restore obfuscated words with a noisy-channel model.

The channel replaces letters with look-alikes (``1d10t``), spaces them out (``i d i o t``) and
repeats them (``idiooot``). Every character of an obfuscated span thus has a few candidate
decodings, which form a lattice. Viterbi decoding finds the path that minimizes the sum of the
channel cost and the character model cost.

A span is decoded if it matches these patterns, or if the model finds a word unlikely as written and
far likelier with doubled letters collapsed or joined to a neighbour (``idioot``, ``id iot``). All
other text is only lowercased.
"""

import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm import words as W
from sluiceway.llm.char_model import BOUNDARY, ORDER, CharModel
from sluiceway.llm.corpus import slice_by_bytes

# The letters that each symbol can represent in leetspeak.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATORS = ".-_*"

# Channel costs, in nats.
_LOOK_ALIKE_COST = 1.0
_SYMBOL_KEPT_COST = 4.0
_SPACING_COST = 0.5
_REPETITION_COST = 0.7

# A word is unlikely if any character's cost exceeds the first threshold, and suspect if an
# alternative spelling lowers its total cost by more than the second.
_UNLIKELY_COST = 5.0
_MIN_COST_REDUCTION = 5.0

_MARK = "\x01"
_CACHE_SIZE = 2**16
_DETECTION_SLICE_BYTES = 2**19
# Repeats of a character beyond the model's context length add no new decodings.
_LONG_RUN = re.compile(rf"((.)\2{{{2 * ORDER}}})\2++")
_DOUBLED = re.compile(r"(.)(?=\1)")
_NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def _build_obfuscation_pattern() -> str:
    """Build a regex for spaced-out text and words with a symbol, separator or tripled letter."""
    letter = r"[a-z\x{DF}-\x{52F}]"
    symbol = f"[{re.escape(''.join(LOOK_ALIKES))}]"
    separator = f"[{re.escape(SEPARATORS)}]"
    word_char = letter[:-1] + symbol[1:]
    boundary = f"(?:^|$|[^{word_char[1:]})"
    spaced = f"{boundary}{word_char}(?:(?: +|{separator}){word_char}){{2,}}!*{boundary}"
    lowercase_chars = (char for char in map(chr, range(0x460)) if char.islower())
    tripled = "|".join(char * 3 for char in lowercase_chars)
    indicator = (
        f"{letter}{symbol}|{symbol}{letter}|{letter}{separator}{letter}|{tripled}"
    )
    return f"{spaced}|{word_char}*(?:{indicator})(?:{separator}?{word_char})*"


class Deobfuscator:
    """Decodes obfuscated texts within one task, caching decoded spans."""

    def __init__(self, model: CharModel):
        self._model = model
        self._disguised = _build_obfuscation_pattern()

    @cached_property
    def _cost(self):
        return lru_cache(_CACHE_SIZE)(self._model.cost)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase ``texts`` and replace each obfuscated span with its most likely decoding."""
        lowered = pc.replace_substring(pc.utf8_lower(texts), _MARK, BOUNDARY)
        marked = pc.replace_substring_regex(
            lowered, self._disguised, rf"{_MARK}\0{_MARK}"
        )
        first_pass = self._decode_marked(marked)
        chunks = list(slice_by_bytes(first_pass, _DETECTION_SLICE_BYTES)) or [slice(0)]
        flagged = pa.concat_arrays(
            [self._mark_suspects(first_pass[chunk]) for chunk in chunks]
        )
        return self._decode_marked(flagged)

    def _decode_marked(self, marked: pa.Array) -> pa.Array:
        decode = lru_cache(_CACHE_SIZE)(self.decode)
        restored = []
        for text in marked.to_pylist():
            spans = text.split(_MARK)
            spans[1::2] = map(decode, spans[1::2])
            restored.append("".join(spans))
        return pa.array(restored, pa.string())

    def _mark_suspects(self, texts: pa.Array) -> pa.Array:
        """Insert markers around each suspect word, including any neighbours it should join."""
        words = W.split_words(texts, _NON_LETTERS_TO_SPACES)
        data, offsets = W.get_text_buffers(texts)
        # Tokenization appends a space to each text, so shift the offsets to exclude those spaces.
        text_ids = words.owners()
        raw_bytes = np.frombuffer(data, np.uint8)
        starts = words.starts - text_ids
        ends = words.ends - text_ids
        tokens = words.strings()
        encoded = pc.dictionary_encode(tokens)
        totals, max_costs = self._model.word_costs(encoded.dictionary)
        unlikely = np.flatnonzero(max_costs > _UNLIKELY_COST)
        collapsed = [
            _DOUBLED.sub("", word)
            for word in encoded.dictionary.take(unlikely).to_pylist()
        ]
        reduction = (
            totals[unlikely]
            - self._model.word_costs(pa.array(collapsed, pa.string()))[0]
        )
        is_doubled = np.zeros(len(totals), bool)
        is_doubled[unlikely[reduction > _MIN_COST_REDUCTION]] = True
        ids = encoded.indices.to_numpy()
        costs = totals[ids]
        is_unlikely = max_costs[ids] > _UNLIKELY_COST
        is_suspect = is_doubled[ids]

        left = np.flatnonzero(
            (is_unlikely[:-1] | is_unlikely[1:]) & (text_ids[:-1] == text_ids[1:])
        )
        gaps = starts[left + 1] - ends[left]
        is_non_space = raw_bytes[W.concat_ranges(ends[left], gaps)] != ord(BOUNDARY)
        left = left[W.sum_segments(is_non_space, W.counts_to_offsets(gaps)) == 0]
        joined = pc.binary_join_element_wise(
            tokens.take(left), tokens.take(left + 1), ""
        )
        reduction = costs[left] + costs[left + 1] - self._model.word_costs(joined)[0]
        joins_next = np.zeros(len(words), bool)
        joins_next[left[reduction > _MIN_COST_REDUCTION]] = True

        joins_previous = np.roll(joins_next, 1)
        is_suspect |= joins_next | joins_previous
        is_first = is_suspect & ~joins_previous
        is_last = is_suspect & ~joins_next
        marked = np.insert(
            raw_bytes, np.r_[starts[is_first], ends[is_last]], ord(_MARK)
        )
        return W.cut(
            marked.tobytes(),
            offsets + 2 * W.counts_to_offsets(W.sum_segments(is_first, words.bounds)),
        )

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a lowercased ``span`` between two word boundaries."""
        # Each state is a model context. Its best path is a linked list of decoded characters.
        best = {BOUNDARY: (0.0, None)}
        span = _LONG_RUN.sub(r"\1", span)
        for previous, char in zip(BOUNDARY + span, span):
            next_best = {}
            for decoded, channel_cost in readings(previous, char):
                for context, (cost, path) in best.items():
                    next_context, model_cost = self.step(context, decoded)
                    total = cost + channel_cost + model_cost
                    if (
                        next_context not in next_best
                        or total < next_best[next_context][0]
                    ):
                        next_best[next_context] = total, (decoded, path)
            best = next_best

        end_state = min(
            best, key=lambda context: best[context][0] + self.step(context, BOUNDARY)[1]
        )
        reversed_chars, path = [], best[end_state][1]
        while path:
            decoded, path = path
            reversed_chars.append(decoded)
        return "".join(reversed(reversed_chars))

    def step(self, context: str, decoded: str) -> tuple[str, float]:
        """Return the next context and model cost for ``decoded``, a character or empty string."""
        if decoded.isalpha():
            return (context + decoded)[1 - ORDER :], self._cost(context, decoded)
        if not decoded or context == BOUNDARY:
            return context, 0.0
        return BOUNDARY, self._cost(context, BOUNDARY)


def readings(previous: str, char: str) -> list[tuple[str, float]]:
    """Return the candidate decodings of ``char`` after ``previous``, with their channel costs."""
    candidates = [
        (char, _SYMBOL_KEPT_COST if char in LOOK_ALIKES and char != "!" else 0.0)
    ]
    candidates += [(letter, _LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")]
    if char == BOUNDARY or (char in SEPARATORS and previous != BOUNDARY):
        candidates.append(("", _SPACING_COST))
    elif char == previous:
        candidates.append(("", _REPETITION_COST))
    return candidates
