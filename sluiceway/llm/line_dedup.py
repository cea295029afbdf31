"""Exact and near-duplicate line removal in pure Spark SQL.

Exact duplicates are reduced to their first occurrence before any comparison. The distinct lines
then go through a partition-based edit-distance join (Pass-Join: Li, Deng, Wang and Feng, 2011).
Each line is indexed under ``max_edits + 1`` segments, so at least one is unchanged after
``max_edits`` edits, and probes the index with the few substrings that could match such a segment.

One earlier match is enough to remove a line, so all comparisons are semi joins and candidate pairs
are never materialized.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.sql import literal, once
from sluiceway.llm.corpus import join_by_id, with_unique_ids
from sluiceway.llm.edit_distance import edit_distance
from sluiceway.operators.keyed import first_by_key, lookup_join

BLOCK_LINES = 2_000

_LENGTH_CLASS_WIDTH = 16
_ROUND_GROWTH = 16
_WHITE_SPACE = r"' \t\u000B\u000C\r'"
# The most frequent characters in Latin-script text. Their counts give a lower bound on edit distance.
_COUNTED_CHARS = " eatinosrhlduc"


class _EditBudget(NamedTuple):
    most: int
    chars_per_edit: int

    def of(self, length_expr: str) -> str:
        """Return SQL for the number of edits allowed in a line of ``length_expr`` code points."""
        return f"least({self.most}, {length_expr} div {self.chars_per_edit})"


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 16,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return each row's ``text`` without duplicate lines, and the row as the struct ``document``.

    Lines are split on line feeds and ordered by ``doc_id`` and line number. A line is removed if it
    matches an earlier line in any document, even one that is itself removed. Matching lines may
    differ by one edit per ``chars_per_edit`` code points of the shorter line, up to ``max_edits``.
    Blank lines are never removed. ``n_lines`` counts the non-blank lines and ``n_removed`` the
    removed ones.

    Null texts stay null, and rows with a null ``doc_id`` are unchanged. Duplicate rows are not
    matched against each other. Different texts that share a ``doc_id`` are treated as separate
    documents, ordered by hash.
    """
    if chars_per_edit < 1:
        raise ValueError("an edit needs at least one character")
    budget = _EditBudget(max_edits, chars_per_edit)
    rows = with_unique_ids(docs)
    texts = rows.select("doc_id", "text").filter("doc_id IS NOT NULL")
    distinct_lines = materialize(_index_distinct_lines(texts, budget), "distinct-lines")
    near_duplicates = _find_near_duplicate_lines(
        texts, distinct_lines, budget, block_lines
    )
    retained_lines = _group_by_document(
        distinct_lines.select("place").join(near_duplicates, "place", "left_anti")
    )

    split_docs = join_by_id(
        rows.drop("text"), retained_lines, "left", "48 + 4 * size(line_nos)"
    ).selectExpr("*", f"{once(r"split(document.text, '\n')")} AS lines")
    # Retained lines are known to be non-blank, so only the few remaining lines need checking.
    other_line_nos = (
        "array_except(sequence(0, size(lines) - 1), coalesce(line_nos, array()))"
    )
    duplicate_line_nos = f"coalesce(filter({other_line_nos}, no -> {_has_content('lines[no]')}), array())"
    output_line_nos = "array_except(sequence(0, size(lines) - 1), removed)"
    deduped_text = rf"array_join(transform({output_line_nos}, no -> lines[no]), '\n')"
    return (
        split_docs.selectExpr("*", f"{once(duplicate_line_nos)} AS unkept")
        .selectExpr("*", "if(doc_id IS NULL, array(), unkept) AS removed")
        .selectExpr(
            "document.doc_id",
            "bigint(size(unkept) + coalesce(array_size(line_nos), 0)) AS n_lines",
            "bigint(size(removed)) AS n_removed",
            f"if(size(removed) = 0, document.text, {deduped_text}) AS text",
            "document",
        )
    )


def _has_content(line: str) -> str:
    return f"trim(LEADING {_WHITE_SPACE} FROM {line}) != ''"


def _index_distinct_lines(texts: DataFrame, budget: _EditBudget) -> DataFrame:
    """Return each distinct line's first ``place``, index ``segments`` and additional ``probes``.

    Lengths are rounded down to length classes, and segment boundaries depend only on the class. A
    line therefore probes one or two classes instead of every length within its edit budget. Each
    short length is its own class.
    """
    lines = (
        texts.selectExpr("doc_id", r"posexplode(split(text, '\n')) AS (line_no, line)")
        .filter(_has_content("line"))
        .selectExpr("struct(doc_id, line_no) AS place", "line", "length(line) AS chars")
    )
    own_class = _length_class("chars")
    min_length, max_length = (
        f"(chars {sign} int({budget.of('chars')}))" for sign in "-+"
    )
    lengths = f"sequence({min_length}, {max_length})"
    other_classes = f"array_remove(array_distinct(transform({lengths}, n -> {_length_class('n')})), {own_class})"
    keys_by_class = f"transform({other_classes}, other -> {_length_class_keys('other', budget, True, True)})"
    cross_class_keys = f"if({_length_class(min_length)} = {_length_class(max_length)}, array(), flatten({keys_by_class}))"
    keyed_lines = lines.selectExpr(
        "xxhash64(line) AS digest",
        "xxhash64(chars, line) AS second_digest",
        "place",
        f"{_length_class_keys(own_class, budget, True, False)} AS segments",
        f"concat({_length_class_keys(own_class, budget, False, True)}, {cross_class_keys}) AS probes",
    )
    first_occurrences = first_by_key(
        keyed_lines, ["digest", "second_digest"], ["place"]
    )
    return first_occurrences.select("place", "segments", "probes")


def _length_class(length_expr: str) -> str:
    return f"if({length_expr} < {_LENGTH_CLASS_WIDTH}, {length_expr}, {length_expr} - {length_expr} % {_LENGTH_CLASS_WIDTH})"


def _length_class_keys(
    length_class: str,
    budget: _EditBudget,
    include_unshifted: bool,
    include_shifted: bool,
) -> str:
    """Return SQL for a length class's segment keys, using the edit budget of its longest lines."""
    cases = ["WHEN 0 THEN CAST(array() AS ARRAY<BIGINT>)"]
    for edits in range(1, budget.most + 1):
        segment_shifts = [
            (segment, shift)
            for segment in range(edits + 1)
            for shift in range(
                -min(segment, edits - segment), min(segment, edits - segment) + 1
            )
            if (include_shifted if shift else include_unshifted)
        ]
        cases.append(f"WHEN {edits} THEN {_keys(length_class, segment_shifts, edits)}")
    max_length = f"({length_class} + if({length_class} < {_LENGTH_CLASS_WIDTH}, 0, {_LENGTH_CLASS_WIDTH - 1}))"
    return f"CASE {budget.of(max_length)} {' '.join(cases)} END"


def _keys(
    length_class: str, segment_shifts: list[tuple[int, int]], max_edits: int
) -> str:
    """Return SQL that hashes a line's substring for each (segment, shift) in ``segment_shifts``.

    Some segment ``i`` is unchanged, with at most ``i`` edits before it and ``max_edits - i`` after.
    Measured from the nearer end of the line, its shift is at most the smaller of the two.
    """
    segment_length = f"int({length_class} div {max_edits + 1})"
    keys = []
    for segment, shift in segment_shifts:
        start_from_end = f"chars - {max_edits + 1 - segment} * {segment_length}"
        start = (
            f"{segment} * {segment_length}"
            if 2 * segment <= max_edits
            else start_from_end
        )
        substr_args = f"{start} + {shift + 1}, {segment_length}"
        # ASCII fast path: slicing bytes gives the same substring without scanning to the offset.
        substring = f"""if(chars = octet_length(line),
            substr(binary(line), {substr_args}), binary(substr(line, {substr_args})))"""
        keys.append(f"xxhash64({length_class}, {segment}, {substring})")
    return f"CAST(array({', '.join(keys)}) AS ARRAY<BIGINT>)"


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, budget: _EditBudget, block_lines: int
) -> DataFrame:
    """Return the ``place`` of each distinct line within the edit ``budget`` of an earlier line.

    Buckets larger than ``block_lines`` are split by a secondary key, then into blocks if still too
    large. Each line first probes the block it hashes to. Unmatched lines probe a growing number of
    blocks each round, until they match or have tried every block.
    """
    entries = distinct_lines.selectExpr(
        "place",
        "size(segments) AS own",
        "posexplode(concat(segments, probes)) AS (no, key)",
    ).selectExpr("key", "place", "no < own AS indexed")
    hits = materialize(_find_bucket_collisions(entries, block_lines), "segment-hits")
    candidate_positions = hits.selectExpr("explode(array(place, earliest)) AS place")
    lines = materialize(_fetch_lines(texts, candidate_positions), "compared-lines")
    if not hits.filter("blocks > 1").isEmpty():
        refined_hits = _find_bucket_collisions(
            _split_buckets(hits.filter("blocks > 1"), lines, budget.most), block_lines
        )
        hits = hits.filter("blocks = 1").unionByName(
            materialize(refined_hits, "divided-hits")
        )
    members = hits.filter("indexed").selectExpr(
        "key", "pmod(xxhash64(place), blocks) AS block", "place"
    )
    buckets = hits.select("key", "blocks", "earliest").distinct()
    all_blocks = "explode(sequence(0, blocks - 1))"
    members = members.union(buckets.selectExpr("key", all_blocks, "earliest"))

    matches, start, stop = [], 0, 1
    while True:
        block_offsets = f"sequence({start}L, least({stop}L, blocks) - 1)"
        probe_blocks = f"transform({block_offsets}, turn -> (pmod(xxhash64(place), blocks) + turn) % blocks)"
        probes = hits.selectExpr("key", f"explode({probe_blocks}) AS block", "place")
        matches.append(
            materialize(
                _verify_candidates(probes, members, lines, budget), "near-lines"
            )
        )
        hits = hits.filter(f"blocks > {stop}").join(matches[-1], "place", "left_anti")
        if hits.isEmpty():
            return reduce(DataFrame.union, matches)
        start, stop = stop, stop * _ROUND_GROWTH


def _find_bucket_collisions(entries: DataFrame, block_lines: int) -> DataFrame:
    """Return ``entries`` whose bucket has an earlier line, adding its ``earliest`` and ``blocks``."""
    buckets = (
        entries.filter("indexed")
        .groupBy("key")
        .agg(
            expr("min(place) AS earliest"),
            expr(f"ceil(count(*) / {block_lines}) AS blocks"),
        )
    )
    return lookup_join(entries, buckets, ["key"]).filter("earliest < place")


def _split_buckets(hits: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Rekey the buckets in ``hits`` with more selective keys, without losing any matches.

    The alphabet is partitioned into groups, and one edit affects at most two of them. Near
    duplicates are therefore identical when filtered to the characters of some group, while lines
    that only share a template are not.
    """
    num_groups = 2 * max_edits + 1
    group_chars = f"filter(split(line, ''), char -> ascii(char) % {num_groups} = no)"
    group_keys = f"transform(sequence(0, {num_groups - 1}), no -> xxhash64(key, no, {group_chars}))"
    first_entries = hits.selectExpr(
        "key", "earliest AS place", "true AS indexed"
    ).distinct()
    entries = (
        hits.select(*first_entries.columns).union(first_entries).join(lines, "place")
    )
    return materialize(
        entries.selectExpr(f"explode({group_keys}) key", "place", "indexed"), "keys"
    )


def _group_by_document(positions: DataFrame) -> DataFrame:
    """Collect the line numbers in ``positions`` into one ``line_nos`` array per document."""
    return positions.groupBy("place.doc_id").agg(
        expr("collect_set(place.line_no) AS line_nos")
    )


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``line`` at each position, with its length and frequent-character ``counts``."""
    matched_docs = join_by_id(
        texts, _group_by_document(positions), "inner", "48 + 4 * size(line_nos)"
    )
    selected_lines = (
        "transform(line_nos, no -> named_struct('line_no', no, 'line', get(lines, no)))"
    )
    char_counts = ", ".join(
        f"octet_length(line) - octet_length(replace(line, {literal(char)}))"
        for char in _COUNTED_CHARS
    )
    return (
        matched_docs.selectExpr(
            "doc_id", "line_nos", f"{once(r"split(text, '\n')")} AS lines"
        )
        .selectExpr("doc_id", f"inline({selected_lines})")
        .selectExpr(
            "struct(doc_id, line_no) AS place",
            "length(line) AS chars",
            f"array({char_counts}) AS counts",
            "line",
        )
    )


def _verify_candidates(
    probes: DataFrame, members: DataFrame, lines: DataFrame, budget: _EditBudget
) -> DataFrame:
    """Return the ``place`` of each probe within the edit budget of an earlier line in its block.

    Length and character-count filters prune most candidates before the line text is joined in.
    """
    diffs = [f"(counts[{i}] - other_counts[{i}])" for i in range(len(_COUNTED_CHARS))]
    diffs += ["chars - other_chars", f"chars - other_chars - {' - '.join(diffs)}"]
    allowed_edits = budget.of("least(chars, other_chars)")
    # An edit changes up to two of these terms by one: a count and the length, or two counts.
    prefilter = expr(f"""key = other_key AND block = other_block AND other_place < place
        AND {" + ".join(f"abs({diff})" for diff in diffs)} <= 2 * {allowed_edits}""")
    within_budget = expr(
        f"{edit_distance('line', 'other_line', budget.most)} <= {allowed_edits}"
    )

    def prefix_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*(f"other_{name}" for name in df.columns))

    line_stats = lines.drop("line")
    line_texts = lines.select("place", "line")
    probes = probes.join(line_stats, "place")
    members = prefix_columns(members.join(line_stats, "place"))
    candidate_probes = materialize(
        probes.join(members, prefilter, "left_semi"), "plausible-probes"
    )
    probed_blocks = prefix_columns(candidate_probes.select("key", "block").distinct())
    candidate_members = members.join(
        probed_blocks, probed_blocks.columns, "left_semi"
    ).join(prefix_columns(line_texts), "other_place")
    matches = candidate_probes.join(line_texts, "place").join(
        candidate_members, prefilter & within_budget, "left_semi"
    )
    return matches.select("place").distinct()
