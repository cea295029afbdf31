import random
from collections.abc import Sequence

import pytest

from sluiceway.llm import corpus
from sluiceway.llm.edit_distance import edit_distance
from sluiceway.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import collect_by_doc_id, distance, edited, make_documents_df
from tests.rows import make_df

ALPHABET = "ate é😀"


def random_variant(
    rng: random.Random, line: Sequence[str], max_edits_exclusive: int
) -> str:
    return "".join(edited(rng, line, rng.randrange(max_edits_exclusive), ALPHABET))


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_reference(spark, limit):
    rng = random.Random(limit)
    originals = [
        "".join(rng.choices(ALPHABET[: rng.randint(2, 6)], k=n % 90))
        for n in range(900)
    ]
    pairs = [
        (original, random_variant(rng, original, limit + 4)) for original in originals
    ]
    distances_df = make_df(spark, "a STRING, b STRING", pairs).selectExpr(
        "*", edit_distance("a", "b", limit)
    )
    for left, right, actual in distances_df.collect():
        assert actual == min(distance(left, right), limit + 1), (left, right)


def reference_line_dedup(
    texts: list[str], max_edits: int, chars_per_edit: int
) -> list[str]:
    def is_near_duplicate(left: str, right: str) -> bool:
        min_length, max_length = sorted([len(left), len(right)])
        allowed_edits = min(max_edits, min_length // chars_per_edit)
        return (
            max_length - min_length <= allowed_edits
            and distance(left, right) <= allowed_edits
        )

    seen, cleaned = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_near_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            seen.append(line)
        cleaned.append("\n".join(retained_lines))
    return cleaned


@pytest.mark.parametrize(
    "max_edits, per_edit, block_lines",
    [(0, 16, 2000), (1, 32, 2000), (2, 16, 1), (3, 3, 2000)],
)
def test_matches_brute_force(spark, monkeypatch, max_edits, per_edit, block_lines):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(max_edits)
    originals = [
        rng.choices(ALPHABET, k=n) for n in (0, 3, 8, 16, 31, 32, 33, 47, 48, 49, 64)
    ]
    lines = [random_variant(rng, rng.choice(originals), 5) for _ in range(360)]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    cleaned_df = remove_repeated_lines(
        make_documents_df(spark, texts), max_edits, per_edit, block_lines
    )
    assert collect_by_doc_id(cleaned_df, "text") == reference_line_dedup(
        texts, max_edits, per_edit
    )


def test_removes_near_duplicate_footer_with_different_view_count(spark):
    format_footer = "This page has been viewed {} times since March".format
    texts = [
        f"Yes.\n\n{format_footer(17)}",
        f"Yes!\n\n{format_footer(42)}\nYes.",
        format_footer(9000),
    ]
    assert collect_by_doc_id(
        remove_repeated_lines(make_documents_df(spark, texts)),
        "(n_lines, n_removed, text)",
    ) == [
        (2, 0, texts[0]),
        (3, 2, "Yes!\n"),
        (1, 0, texts[2]),
    ]


def test_compares_long_lines_without_truncation(spark):
    line = "".join(random.Random(0).choices(ALPHABET, k=100_000))
    texts = [line, f"x{line[1:-1]}x", f"{line[:40_000]}xxx{line[40_000:]}"]
    assert collect_by_doc_id(
        remove_repeated_lines(make_documents_df(spark, texts)), "n_removed"
    ) == [0, 1, 0]


def test_preserves_blank_lines_and_matches_ascii_lines_to_accented_variants(spark):
    line = "a line that is long enough to allow for two edits"
    blank = " \t\v\f\r"
    texts = [f"{line}\n{blank}\n{blank}\n\tu0B", f"é{line[1:-1]}é\n{blank}\n\tu0B\nown"]
    cleaned_df = remove_repeated_lines(make_documents_df(spark, texts)).orderBy(
        "doc_id"
    )
    actual = cleaned_df.select("n_lines", "n_removed", "text").collect()
    assert actual == [(2, 0, texts[0]), (3, 2, f"{blank}\nown")]
