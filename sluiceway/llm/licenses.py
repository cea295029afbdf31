"""Detect license names and notices by diagonal voting, in pure Spark SQL.

Document word n-grams are joined to matching template n-grams. An exact copy of a template puts all
its hits on one diagonal (document position minus template offset). Insertions and deletions shift
later hits to neighbouring diagonals, so these are merged into runs. Each run with enough votes is
then searched for the span with the minimum edit distance to the template.
"""

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from sluiceway.folders import materialize
from sluiceway.functions.arrays import let
from sluiceway.functions.sql import literal, literals, once
from sluiceway.functions.text import ascii_lower_case
from sluiceway.llm.corpus import join_by_id
from sluiceway.llm.license_templates import TEMPLATES, Template
from sluiceway.operators.keyed import lookup_join

MAX_TEMPLATE_WORDS = 50_000

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORDS = f"regexp_extract_all({ascii_lower_case('text')}, {literal(_WORD)}, 0)"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matched ``licenses``, in text order.

    Each match has zero-based ``start`` and ``stop`` word offsets, the ``template`` index, its
    ``label`` and a ``similarity`` score. Matching ignores ASCII punctuation and case.
    Exact-match templates are reported at every occurrence, including overlapping ones.

    Null texts have no words or matches. Rows are scanned independently, even with a null or
    duplicate ``doc_id``. Templates are embedded in the query plan and are limited to
    ``MAX_TEMPLATE_WORDS`` words in total.
    """
    catalog = _TemplateCatalog(templates, gram_words)
    # Hash the id and text to get a non-null key for joining matches back to their rows.
    texts = docs.selectExpr("doc_id AS id", "coalesce(text, '') AS text").selectExpr(
        "xxhash64(id, text) AS doc_id", "id", "text"
    )
    template_ngrams = broadcast(catalog.grams(docs.sparkSession))
    hits = _hash_ngrams(texts, catalog.gram_sizes).join(template_ngrams, "gram", "left")
    votes = materialize(
        hits.filter("template IS NOT NULL OR n_words IS NOT NULL"), "votes"
    )

    candidates = _find_candidate_runs(votes.filter("template IS NOT NULL"))
    matches_sql = let(_WORDS, "words", _verify_runs("runs", "words", catalog.as_sql()))
    verified = join_by_id(
        texts, candidates, "inner", "48 + 40 * size(runs)"
    ).selectExpr("doc_id", f"{matches_sql} AS licenses")
    word_counts = votes.filter("n_words IS NOT NULL").select("doc_id", "id", "n_words")
    return lookup_join(word_counts, verified.distinct(), ["doc_id"], "left").selectExpr(
        "id AS doc_id", "n_words", "coalesce(licenses, array()) AS licenses"
    )


class _TemplateCatalog:
    """Tokenized templates, each with its edit budget and n-gram size."""

    def __init__(self, templates: Sequence[Template], gram_words: int):
        lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        self._labels = [template.label for template in templates]
        self._words = [
            re.findall(_WORD, template.text.translate(lower)) for template in templates
        ]
        if (
            not all(self._words)
            or not 0 < sum(map(len, self._words)) <= MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
            )
        self._edits = [
            int(round(len(words) * (1 - template.min_similarity), 9))
            for words, template in zip(self._words, templates)
        ]
        # At least one n-gram of this size stays intact, wherever the edits occur.
        self._sizes = [
            max(min(gram_words, len(words) // (edits + 1)), 1)
            for words, edits in zip(self._words, self._edits)
        ]
        self.gram_sizes = sorted(set(self._sizes))

    def grams(self, spark: SparkSession) -> DataFrame:
        """Return one row per template n-gram, with its hash, offset and match thresholds."""
        templates = zip(self._words, self._edits, self._sizes)
        rows = [
            {
                "template": index,
                "offset": offset,
                "words": words[offset : offset + size],
                "width": size,
                "edits": edits,
                # Each edit invalidates at most ``size`` n-grams.
                "quorum": len(words) - size + 1 - edits * size,
            }
            for index, (words, edits, size) in enumerate(templates)
            for offset in range(len(words) - size + 1)
        ]
        ngrams = spark.createDataFrame(pa.Table.from_pylist(rows))
        return ngrams.selectExpr("xxhash64(words) AS gram", "* EXCEPT (words)")

    def as_sql(self) -> str:
        """Return a SQL array literal of each template's ``label``, ``words`` and max ``edits``."""
        entries = (
            f"({literal(label)} AS label, array({literals(words)}) AS words, {edits} AS edits)"
            for label, words, edits in zip(self._labels, self._words, self._edits)
        )
        return f"array({', '.join(entries)})"


def _hash_ngrams(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the hash (``gram``) and ``position`` of every n-gram of the given ``sizes``.

    Exactly one row per text has a non-null ``n_words``, even if the text has no words.
    """
    tokens = texts.selectExpr("doc_id", "id", f"{once(_WORDS)} AS words").selectExpr(
        "*", "posexplode_outer(words) AS (position, word)"
    )
    next_words = [f"get(words, position + {offset})" for offset in range(1, max(sizes))]
    hashes = (
        f"xxhash64({', '.join(['word', *next_words[: size - 1]])})" for size in sizes
    )
    ngrams = tokens.selectExpr(
        "*", f"posexplode(array({', '.join(hashes)})) AS (size_no, gram)"
    )
    is_first = "coalesce(position, 0) + size_no = 0"
    return ngrams.selectExpr(
        "doc_id",
        "id",
        "position",
        "gram",
        f"if({is_first}, bigint(size(words)), NULL) AS n_words",
    )


def _find_candidate_runs(votes: DataFrame) -> DataFrame:
    """Find each document's ``runs`` of nearby diagonals that meet the template's vote threshold."""
    group_keys = ["doc_id", "template", "edits", "quorum"]
    diagonals = votes.groupBy(
        *group_keys, expr("int(position - offset) AS diagonal")
    ).count()
    window = "OVER (PARTITION BY doc_id, template ORDER BY diagonal)"
    runs = (
        diagonals.repartition("doc_id")
        .selectExpr("*", f"diagonal - lag(diagonal) {window} > edits AS apart")
        .selectExpr("*", f"count_if(apart) {window} AS run")
        .groupBy(*group_keys, "run")
        .agg(
            *map(
                expr,
                [
                    "sum(count) AS votes",
                    "min(diagonal) AS low",
                    "max(diagonal) AS high",
                ],
            )
        )
    )
    by_doc = runs.filter("votes >= quorum").groupBy("doc_id")
    return by_doc.agg(
        expr("collect_list(struct(low, high, int(template) AS template)) AS runs")
    )


def _verify_runs(runs: str, words: str, catalog: str) -> str:
    """Build SQL that finds each run's best-matching span within the template's edit budget.

    Uses the Landau-Vishkin algorithm (1989). Each reachable diagonal tracks the number of template
    words consumed at the current edit distance (``read``) and the span's ``start``. The distance
    increases until a diagonal consumes the whole template. Ties go to the span that ends first.
    """
    diagonal = "(run.low - entry.edits + no)"
    length = "size(entry.words)"
    word_matches = f"get(entry.words, at) = get({words}, {diagonal} + at)"
    scan = f"""aggregate(sequence(best.read, {length}), best.read,
        (read, at) -> if(read = at AND {word_matches}, at + 1, read))"""
    first_matches = (
        f"get(entry.words, best.read) = get({words}, {diagonal} + best.read)"
    )
    extended = f"named_struct('read', if({first_matches}, {scan}, best.read), 'start', best.start)"

    def advance(state: str, step: int) -> str:
        return f"named_struct('read', {state}.read + {step}, 'start', {state}.start)"

    initial_state = let(
        f"named_struct('read', 0, 'start', {diagonal})", "best", extended
    )
    # Each edit is a substitution, a deletion (skip a template word) or an insertion (skip a
    # document word).
    edit_ops = map(
        advance, ["own", "get(now.reach, no + 1)", "get(now.reach, no - 1)"], [1, 1, 0]
    )
    next_state = let(f"greatest({', '.join(edit_ops)})", "best", extended)
    result = f"""if(no < 0, NULL, named_struct(
        'start', bigint(greatest(now.reach[no].start, 0)),
        'stop', bigint(least({diagonal} + {length}, size({words}))),
        'template', run.template, 'label', entry.label, 'similarity', 1 - now.edits / {length}))"""
    best_match = f"""aggregate(
        array_repeat(1, entry.edits),
        named_struct('edits', 0, 'reach',
            transform(sequence(0, run.high - run.low + 2 * entry.edits), no -> {initial_state})),
        (now, one) -> if(array_contains(now.reach.read, {length}), now, named_struct(
            'edits', now.edits + one, 'reach', transform(now.reach, (own, no) -> {next_state}))),
        now -> {let(f"int(array_position(now.reach.read, {length})) - 1", "no", result)})"""
    run_match = let(f"{catalog}[run.template]", "entry", best_match)
    return f"sort_array(array_distinct(array_compact(transform({runs}, run -> {run_match}))))"
