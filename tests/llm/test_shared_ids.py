"""Test that word and line removals for one text are not applied to others with the same ID."""

from collections import Counter

from sluiceway.llm.corpus import with_unique_ids
from sluiceway.llm.line_dedup import remove_repeated_lines
from sluiceway.llm.substring_dedup import remove_repeated_passages
from tests.rows import make_df

ROWS = [
    (1, "a b c\nd"),
    (2, "a b c\ne"),
    (2, "a b c\ne"),
    (2, "f g h\ni"),
    (2, None),
    (3, "j\nf g h"),
    (None, "a b c"),
]


def documents(spark, rows):
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def counted(df) -> Counter:
    return Counter((row.doc_id, row.text) for row in df.collect())


def test_surrogate_ids_preserve_order_with_skewed_doc_ids(spark):
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, id - 15000) AS doc_id",
        "string(id % 9000) AS text",
        "id AS name",
    )
    rows = with_unique_ids(docs).select("doc_id", "document.doc_id", "text").collect()
    distinct = sorted(set(map(tuple, rows)))
    assert len(rows) == 30_000
    assert (
        len(distinct) == len({row[0] for row in rows}) == len({row[1:] for row in rows})
    )
    assert [original_id for _, original_id, _ in distinct] == sorted(
        original_id for _, original_id, _ in distinct
    )


def test_line_dedup_applies_removals_per_text(spark):
    expected = [ROWS[0], (2, "e"), (2, "e"), ROWS[3], ROWS[4], (3, "j"), ROWS[6]]
    assert counted(remove_repeated_lines(documents(spark, ROWS))) == Counter(expected)


def test_substring_dedup_applies_removals_per_text(spark):
    expected_texts = ["a b c d", "e", "e", "f g h i", "", "j", "a b c"]
    cleaned_df = remove_repeated_passages(documents(spark, ROWS), min_words=3)
    assert counted(cleaned_df) == Counter(
        (row[0], text) for row, text in zip(ROWS, expected_texts)
    )


def test_retains_one_copy_of_content_shared_by_texts_with_same_id(spark):
    docs = documents(spark, [(5, "a b c\nd"), (5, "e\na b c")])
    for cleaned_df in (
        remove_repeated_lines(docs),
        remove_repeated_passages(docs, min_words=3),
    ):
        words = [word for row in cleaned_df.collect() for word in row.text.split()]
        assert sorted(words) == list("abcde")
