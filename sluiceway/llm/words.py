"""Vectorized word tokenization and hashing for batches of text, using NumPy."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_CONTROL_WHITESPACE = b"\t\n\v\f\r"
_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables that map word delimiters to spaces.
NORMALIZE_WHITESPACE = bytes.maketrans(
    _CONTROL_WHITESPACE, b" " * len(_CONTROL_WHITESPACE)
)
ASCII_LOWER = bytes.maketrans(
    _CONTROL_WHITESPACE + string.ascii_uppercase.encode(),
    b" " * len(_CONTROL_WHITESPACE) + string.ascii_lowercase.encode(),
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))

# Matches a character from a script written without spaces, or non-ASCII punctuation.
_UNICODE_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pM\pN]"
)

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, stored as byte ranges of ``data``.

    Words are indexed across the batch; those of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.r_[0, np.column_stack([self.starts, self.ends]).ravel()]
        return cut(self.data, offsets).take(np.arange(1, 2 * len(self), 2))

    def heads(self, size: int) -> np.ndarray:
        """Pack ``size`` bytes (at most eight) from the start of each word into an integer."""
        return self._load(self.starts, np.int64(size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_offsets = concat_ranges(self.starts, chunk_counts, step=8)
        remaining_bytes = np.repeat(self.ends, chunk_counts) - chunk_offsets
        chunk_hashes = mix_hashes(
            mix_hashes(self._load(chunk_offsets, np.minimum(remaining_bytes, 8)))
            + remaining_bytes.view(np.uint64)
        )
        return sum_segments(chunk_hashes, counts_to_offsets(chunk_counts))

    def _load(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] << (64 - 8 * sizes).view(np.uint64)


def split_words(
    texts: pa.Array, translation_table: bytes = NORMALIZE_WHITESPACE
) -> TokenizedTexts:
    """Apply ``translation_table`` and split on spaces. By default, split on ASCII whitespace."""
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = data.translate(translation_table) + b" " * 8
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase alphanumeric words, or single characters for scripts without spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_BOUNDARY_PATTERN, r" \1 "
    )
    return split_words(normalized, _PUNCTUATION_TO_SPACE)


def get_text_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets."""
    _, offsets, data = texts.cast(pa.string()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def cut(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow string array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix_hashes(left * _GOLDEN + right)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` hashes, indexed by start position."""
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets, starting at zero."""
    return np.r_[0, np.cumsum(counts, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` values beginning at each ``starts[i]``."""
    offsets = counts_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean ``values`` between consecutive ``offsets``."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any range ``starts[i]:ends[i]``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def spans(mask: np.ndarray, words: TokenizedTexts) -> pa.Array:
    """Return runs of words flagged in ``mask`` as ``SPANS_SCHEMA``, indexed within each text."""
    text_indices = words.owners()
    run_offsets = np.r_[np.flatnonzero(mark_run_starts(text_indices, mask)), len(mask)]
    flagged_runs = np.flatnonzero(mask[run_offsets[:-1]])
    starts = run_offsets[flagged_runs]
    stops = run_offsets[flagged_runs + 1]
    text_offsets = words.bounds[text_indices[starts]]
    span_structs = to_struct_array(
        start=starts - text_offsets, stop=stops - text_offsets
    )
    return to_list_array(span_structs, np.searchsorted(starts, words.bounds))
