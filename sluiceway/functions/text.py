"""SQL expressions for tokenizing chat text and normalizing tokens for lookup."""

from sluiceway.functions.sql import literal

# Punctuation stripped from both ends of a token.
EDGE_PUNCTUATION = ".,!?;:\"'"

_TOKEN = literal(r"(?U)\S+")
_TRIMMED_TOKEN = literal(
    rf"(?U)(?=\S)[{EDGE_PUNCTUATION}]*+((?:\S*[^\s{EDGE_PUNCTUATION}])?)\S*"
)
_NOT_ALPHANUMERIC = literal(r"[^\p{L}\p{N}]+")
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def as_text(data: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(CAST({data} AS STRING))"


def lower_case(text: str) -> str:
    """Lowercase each code point independently.

    ``lower`` alone turns İ into two code points and maps Σ differently at the end of a word.
    """
    return f"lower(replace(replace({text}, 'İ', 'i'), 'Σ', 'σ'))"


def ascii_lower_case(text: str) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return f"translate({text}, '{_ALPHABET.upper()}', '{_ALPHABET}')"


def tokens(text: str) -> str:
    """Split ``text`` into tokens on Unicode whitespace."""
    return f"regexp_extract_all({text}, {_TOKEN}, 0)"


def normalized_tokens(text: str) -> str:
    """Return every token in order, lowercased and stripped of leading and trailing punctuation."""
    return f"regexp_extract_all({lower_case(text)}, {_TRIMMED_TOKEN}, 1)"


def mask_token(token: str) -> str:
    """Mask ``token`` with one asterisk per UTF-8 byte."""
    return f"repeat('*', octet_length({token}))"


def keep_alphanumeric(text: str) -> str:
    """Remove all characters outside the Unicode categories L (letters) and N (numbers)."""
    return f"regexp_replace({text}, {_NOT_ALPHANUMERIC}, '')"


def escape_line(text: str) -> str:
    """Escape backslashes and line feeds so that ``text`` fits on a single line."""
    return rf"replace(replace({text}, '\\', '\\\\'), '\n', '\\n')"


def unescape_line(line: str) -> str:
    """Reverse ``escape_line`` to restore the original text."""
    parts = rf"transform(split({line}, r'\\\\'), part -> replace(part, '\\n', '\n'))"
    return rf"array_join({parts}, '\\')"
