"""Small test corpora. All texts, insults and obfuscated spellings here are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.llm.corpus import SCHEMAS
from tests.rows import make_df

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
INSULTS = ["nitwit", "dolt", "blockhead", "simpleton"]

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeioué"]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words; shorter ones repeat more often."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def edited(
    rng: random.Random, items: Sequence, num_edits: int, vocabulary: Sequence
) -> list:
    """Return a copy of ``items`` with random substitutions, insertions and deletions."""
    result = list(items)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(result) + 1), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        result[pos : pos + num_deleted] = rng.choices(vocabulary, k=num_inserted)
    return result


def distance(source: Sequence, target: Sequence, anywhere: bool = False) -> int:
    """Return the edit distance to ``target``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_item in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of documents with IDs 0, 1, 2, ..., repartitioned by ``doc_id``."""
    return make_df(spark, TEXT_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions, "doc_id"
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.orderBy("doc_id").selectExpr(column).collect()]


def make_edge_case_texts(seed: int) -> list[str | None]:
    """Generate blank, huge, repetitive, near-duplicate and oddly spaced texts in random order."""
    rng = random.Random(seed)
    base, passage = words(rng, 300), words(rng, 120)
    texts = [
        *(
            None,
            "",
            " \t\r\n\v\f ",
            "\n\n",
            "one",
            "One",
            "one two three",
            "ONE  two\tthree",
        ),
        *("É", "é", "a b c\u0085d", "\0\x01 \x1c\x7f", "😀 😀😀 中文字 İ K ΑΣ é"),
        *(
            "#*$%&|<> " * 30,
            "la " * 3000,
            "ti ta " * 400,
            "same line\n" * 5 + "same line \n \n \n",
        ),
        "cc by cc-by CC_BY;cc by cc byé GNU general\npublic LICENSE mit license apache",
        "<|endoftext|>It's <|startoftext|> <|ENDOFTEXT|> 12345 don'T a<|endoftext|>b",
        *(
            "x" * 50_000,
            random_text(rng, 25_000),
            " ".join(base),
            " ".join(base),
            "\n".join(base),
        ),
        *(" ".join(edited(rng, base, edits, words(rng, 9))) for edits in range(1, 16)),
    ]
    for length in (49, 50, 51, 74, 75, 120):
        for start in (0, 13):
            excerpt = passage[start : start + length]
            texts.append(
                " ".join(words(rng, rng.randrange(40)) + excerpt + words(rng, start))
            )
    texts += [random_text(rng, rng.randrange(10, 30)) for _ in range(10)]
    rng.shuffle(texts)
    return texts


def make_labelled_texts(rng: random.Random, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs, where label 1 marks texts with injected insults."""
    examples = []
    for i in range(count):
        tokens = words(rng, rng.randrange(20, 200))
        toxic = int(i % 4 == 0)
        for insult in rng.sample(INSULTS, 2 * toxic):
            tokens.insert(rng.randrange(len(tokens)), insult)
        examples.append((" ".join(tokens), toxic))
    return examples


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a corpus to ``output_dir``. Missing values are null and omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the corpus in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))
