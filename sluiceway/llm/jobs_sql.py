"""Brute-force DuckDB reference queries for the corpus job columns that have exact definitions."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{_UPPER}', '{_UPPER.lower()}')"
_NOT_BLANK = r"[^\x20\x09-\x0D]"
_WORD_POSITIONS = """
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split"""


def _words(expr: str, pattern: str = _NOT_BLANK + "+") -> str:
    return f"SELECT doc_id, text, regexp_extract_all({expr}, '{pattern}') AS words FROM documents"


def _windows(window_size: int) -> str:
    """Build a query for each ``window_size``-word n-gram in ``split`` and its start position."""
    return f"""
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
        FROM ({_WORD_POSITIONS})
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {window_size}"""


LICENSE_FAMILIES = f"""
WITH split AS ({_words(_LOWERED, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")}),
found AS (
    SELECT doc_id, place, label
    FROM (({_windows(2)}) UNION ALL ({_windows(4)}))
    JOIN (VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
                 ('cc by', 'cc-by'), ('mit license', 'mit')) AS names(passage, label)
    USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id"""

BASE_QUALITY = f"""
WITH split AS ({_words(_TEXT)}),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered
          FROM (FROM ({_windows(8)}) QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
    GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(string_split({_TEXT}, chr(10)),
                          lambda line: regexp_matches(line, '{_NOT_BLANK}')) AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS ({_words(_LOWERED)}),
shingles AS (
    SELECT doc_id, passage FROM ({_windows(4)})
    UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 3),
sizes AS (
    SELECT doc_id, count(passage) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized AS one JOIN sized AS other USING (passage)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 80 * (one.n + other.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM split
    UNION SELECT doc_id, b FROM reached JOIN links ON member = a)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n"""

DEDUPLICATED_PASSAGES = f"""
WITH split AS ({_words(_TEXT)}),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (FROM ({_windows(50)}) QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM ({_WORD_POSITIONS})
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERMS = f"unnest(regexp_extract_all({_LOWERED}, '{_TERM}'))"

BENCHMARK_SEARCH = f"""WITH
    counts AS (
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL),
    lengths AS (SELECT doc_id, sum(tf) AS length FROM counts GROUP BY ALL),
    corpus AS (SELECT count(*) AS documents, sum(length) AS terms FROM lengths),
    weights AS (
        SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM counts, corpus GROUP BY term, documents),
    asked AS (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)),
    scores AS (
        SELECT item_id, doc_id, sum(weight * (1000000000 * tf
            // (1000 * tf + 8 * (10 + 90 * length * documents // terms))))::BIGINT AS score
        FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id),
            corpus
        GROUP BY ALL)
    SELECT item_id,
        row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
        doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""
