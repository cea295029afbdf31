"""Convert raw samples to named metrics using an ordered rule table.

Small rule tables compile to constant expressions, so each pattern is compiled once per task and
evaluation short-circuits at the first match. Larger tables are embedded in the query plan and
indexed by required substring, so each sample is tested only against candidate rules. To bound plan
size, tables exceeding one page are applied page by page, materializing the samples in between.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.functions.arrays import first_per_key, let
from sluiceway.functions.pattern_index import (
    candidate_indices,
    extract_required_substrings,
)
from sluiceway.functions.sql import constant, literal, once
from sluiceway.functions.text import escape_line
from sluiceway.operators.metric_series import SERIES_KEY, parse_numeric

RULES_PER_PAGE = 5_000
MAX_UNINDEXED_RULES = 100

# The text that rename patterns are matched against; null if the sample has no value.
_SAMPLE_TEXT = "concat(domain, '<', properties, '><>', attribute, ': ', value)"
# The columns that each rule kind's regexes are matched against.
_SEARCHED = {"rename": ["_text"], "exclude": ["domain", "properties"]}
_CAPTURE = re.compile(r"(\$[1-9])")
_ILLEGAL_IN_NAMES = "[^A-Za-z0-9_:]"
# Matches any text within a single property entry; entries are delimited by ", ".
_WITHIN_ENTRY = "[^,]*(?:,(?! )[^,]*)*"

# Default metadata for rules that specify no metric type or help text.
_DEFAULT_TYPE = "untyped"
_DEFAULT_HELP = "concat(domain, ' ', attribute)"
_DESCRIPTION = "STRUCT<quoted_labels STRING, metric_type STRING, help STRING>"
_NO_DESCRIPTION = f"CAST(NULL AS {_DESCRIPTION})"
_RECIPES = """ARRAY<STRUCT<rule_id BIGINT, whole_text STRING, name STRING,
    labels ARRAY<ARRAY<STRING>>, lower_labels BOOLEAN, fixed_value DOUBLE, factor DOUBLE,
    metric_type STRING, help STRING>>"""


@dataclass(frozen=True)
class Rule:
    """A row of the rule table, with methods that compile it to SQL expressions."""

    rule_id: int
    rule_set: str
    kind: str
    pattern: str
    metric_name: str | None
    labels: Sequence[Row | None] | None
    fixed_value: float | None
    value_factor: float | None
    lower_labels: bool | None
    metric_type: str | None = None
    help: str | None = None

    def expressions(self) -> list[str]:
        """Return the regexes a sample must match, one per searched column."""
        return (
            [self.pattern]
            if self.kind == "rename"
            else _object_name_patterns(self.pattern)
        )

    def needs(self) -> list[str]:
        """Return the substrings required in the searched columns of any matching sample."""
        if self.kind == "rename":
            return extract_required_substrings(self.pattern)
        return re.findall("[^*:,=]+", self.pattern)

    def matches(self) -> str:
        """Return a non-nullable SQL predicate for whether the rule matches a sample."""
        return _match_all_predicate(
            self.kind, literal(self.rule_set), map(literal, self.expressions())
        )

    def recipe(self) -> dict:
        """Return the data that ``metric`` compiles as a ``_RECIPES`` entry, labels reversed."""
        labels = [
            (label.name, label.value) for label in reversed(self.labels or []) if label
        ]
        return {
            "rule_id": self.rule_id,
            "whole_text": self._whole_text(),
            "name": _escape_replacement(self.metric_name),
            "labels": [list(map(_escape_replacement, label)) for label in labels],
            "lower_labels": self.lower_labels,
            "fixed_value": self.fixed_value,
            "factor": self.value_factor,
            "metric_type": self.metric_type or _DEFAULT_TYPE,
            "help": None if self.help is None else _escape_replacement(self.help),
        }

    def metric(self, described: bool) -> str:
        """Return SQL for the metric struct that a rename rule produces from a matching sample."""
        description = f"""struct(
            {self._label_text(_quote_label_value)} AS quoted_labels,
            {literal(self.metric_type or _DEFAULT_TYPE)} AS metric_type,
            {_DEFAULT_HELP if self.help is None else self._filled(self.help)} AS help)"""
        return f"""struct(
            {self.rule_id}L AS rule_id,
            {self._filled(self.metric_name)} AS name,
            {self._label_text(str)} AS labels,
            {_double_literal(self.fixed_value)} AS fixed_value,
            {_double_literal(self.value_factor)} AS factor,
            {description if described else _NO_DESCRIPTION} AS description)"""

    def _label_text(self, format_value: Callable[[str], str]) -> str:
        """Return SQL that joins the non-empty ``name=value`` pairs, sorted by name.

        Duplicate names keep the last value.
        """
        labels = [
            label for label in self.labels or [] if label and label.name and label.value
        ]
        if any(_CAPTURE.search(label.name) for label in labels):
            return self._label_text_by_sample(labels, format_value)
        by_name: dict[str, list[str]] = {}
        for label in reversed(labels):
            name = re.sub(_ILLEGAL_IN_NAMES, "_", label.name)
            candidates = by_name.setdefault(
                name.lower() if self.lower_labels else name, []
            )
            candidates.append(f"nullif({self._filled(label.value)}, '')")
        values = {
            name: f"coalesce({', '.join(by_name[name])})" for name in sorted(by_name)
        }
        pairs = [
            f"concat('{name}=', {format_value(value)})"
            for name, value in values.items()
        ]
        return f"concat_ws({', '.join([literal(','), *pairs])})"

    def _label_text_by_sample(
        self, labels: Sequence[Row], format_value: Callable[[str], str]
    ) -> str:
        """Like ``_label_text``, but sort per sample because names depend on capture groups."""
        entries = []
        for index, label in enumerate(reversed(labels)):
            name = _sanitize_name(self._filled(label.name))
            name = f"lower({name})" if self.lower_labels else name
            value = self._filled(label.value)
            entries.append(f"struct({name} AS name, {index} AS age, {value} AS value)")
        return _format_labels(f"array({', '.join(entries)})", format_value)

    def _filled(self, template: str | None) -> str:
        """Return SQL that expands ``$1`` to ``$9`` in ``template`` using the leftmost match."""
        if not _CAPTURE.search(template or ""):
            return literal(template or "")
        full_match_regex = literal(self._whole_text())
        replacement = literal(_escape_replacement(template))
        return f"regexp_replace(_text, {full_match_regex}, {replacement})"

    def _whole_text(self) -> str:
        # Pad with empty groups so $1 to $9 are valid even if the pattern has fewer capture groups.
        return rf"\A(?s:.*?)(?:{self.pattern})(?s:.*){'()' * 9}"


class _SequentialRuleMatcher:
    """Matches samples against rules of one kind by evaluating each rule in order."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules

    def any_matches(self) -> str:
        return " OR ".join(rule.matches() for rule in self._rules) or "false"

    def matching_ids(self) -> str:
        ids = [f"if({rule.matches()}, {rule.rule_id}L, NULL)" for rule in self._rules]
        return f"array_compact(array({', '.join(ids)}))"

    def first_metric(self, described: bool) -> str:
        branches = [
            f"WHEN {rule.matches()} THEN {rule.metric(described)}"
            for rule in self._rules
        ]
        return f"CASE {' '.join(branches)} END" if branches else "NULL"


class _IndexedRuleMatcher:
    """Matches samples against rules of one kind in order, prefiltered by a substring index."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules, kind = rules, rules[0].kind
        text = f"concat_ws(' ', {', '.join(_SEARCHED[kind])})"
        self._candidates = candidate_indices([rule.needs() for rule in rules], text)
        match_criteria = [[rule.rule_set, *rule.expressions()] for rule in rules]
        predicate = _match_all_predicate(kind, "_test[0]", ["_test[1]", "_test[2]"])
        self._matches = let(
            f"{constant(match_criteria, 'ARRAY<ARRAY<STRING>>')}[_no]",
            "_test",
            predicate,
        )

    def any_matches(self) -> str:
        return f"exists({self._candidates}, _no -> {self._matches})"

    def matching_ids(self) -> str:
        ids = constant([rule.rule_id for rule in self._rules], "ARRAY<BIGINT>")
        return f"transform(filter({self._candidates}, _no -> {self._matches}), _no -> {ids}[_no])"

    def first_metric(self, described: bool) -> str:
        def expand_template(replacement: str) -> str:
            return f"regexp_replace(_text, _rule.whole_text, {replacement})"

        normalized_name = "if(_rule.lower_labels, lower(_name), _name)"
        labels = f"""transform(_rule.labels, (_label, _age) -> struct(
            {let(_sanitize_name(expand_template("_label[0]")), "_name", normalized_name)} AS name, _age AS age,
            {expand_template("_label[1]")} AS value))"""
        description = f"""struct(
            {_format_labels(labels, _quote_label_value)} AS quoted_labels, _rule.metric_type,
            coalesce({expand_template("_rule.help")}, {_DEFAULT_HELP}) AS help)"""
        metric = f"""struct(
            _rule.rule_id, {expand_template("_rule.name")} AS name, {_format_labels(labels, str)} AS labels,
            _rule.fixed_value, _rule.factor,
            {description if described else _NO_DESCRIPTION} AS description)"""
        first_match_index = f"""aggregate({self._candidates}, int(NULL),
            (_first, _no) -> coalesce(_first, if({self._matches}, _no, NULL)))"""
        rule_specs = constant([rule.recipe() for rule in self._rules], _RECIPES)
        return let(
            f"{rule_specs}[{first_match_index}]",
            "_rule",
            f"if(_rule IS NULL, NULL, {metric})",
        )


def _match_all_predicate(kind: str, rule_set: str, regexes: Iterable[str]) -> str:
    predicates = (
        f"{column} RLIKE {regex}" for column, regex in zip(_SEARCHED[kind], regexes)
    )
    return f"(rule_set = {rule_set} AND {' AND '.join(predicates)}) IS TRUE"


def _escape_replacement(template: str | None) -> str:
    """Escape literal text in ``template``, including digits that could extend a group reference."""
    parts = _CAPTURE.split(template or "")
    parts[::2] = [re.sub(r"[\\$0-9]", r"\\\g<0>", part) for part in parts[::2]]
    return "".join(parts)


def _format_labels(entries: str, format_value: Callable[[str], str]) -> str:
    """Return SQL that formats (name, age, value) ``entries``, keeping the lowest age per name."""
    non_empty = f"filter({entries}, it -> it.name != '' AND it.value != '')"
    format_pair = f"it -> it.name || '=' || {format_value('it.value')}"
    return f"array_join(transform({first_per_key(non_empty, ['name'])}, {format_pair}), ',')"


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _quote_label_value(value: str) -> str:
    return f"""concat('"', replace({escape_line(value)}, '"', r'\\"'), '"')"""


def _sanitize_name(name: str) -> str:
    return f"regexp_replace({name}, '{_ILLEGAL_IN_NAMES}', '_')"


def _object_name_patterns(pattern: str) -> list[str]:
    """Convert a ``domain:name=value,...`` pattern to a domain regex and a properties regex.

    Properties can appear in any order, so each becomes a lookahead anchored at the start. A bare
    ``*`` entry allows extra properties; without it, a final negative lookahead rejects them.
    """
    domain, _, property_list = pattern.partition(":")
    entries = property_list.split(",") if property_list else []
    properties = [entry.partition("=") for entry in entries if entry != "*"]
    assertions = [
        rf"(?=(?:.*, )?{re.escape(name)}={_wildcard_to_regex(value, _WITHIN_ENTRY)}(?:, |\z))"
        for name, _, value in properties
    ]
    if "*" not in entries:
        allowed_names = "|".join(re.escape(name) + "=" for name, _, _ in properties)
        assertions.append(rf"(?!(?:.*, )?(?!{allowed_names}))" if properties else r"\z")
    return [
        rf"(?s)\A{_wildcard_to_regex(domain, '.*')}\z",
        rf"(?s)\A{''.join(assertions)}",
    ]


def _wildcard_to_regex(text: str, wildcard_regex: str) -> str:
    return wildcard_regex.join(map(re.escape, text.split("*")))


def _fetch_rule_page(
    rules: DataFrame, last_id: int | None, size: int
) -> tuple[list[Rule], bool]:
    """Return the next page of rules by ID, and whether more follow.

    All remaining rename patterns are validated, including those beyond this page.
    """
    remaining = rules if last_id is None else rules.filter(f"rule_id > {last_id}")
    validated = remaining.filter("kind != 'rename' OR regexp_count('', pattern) >= 0")
    try:
        rows = validated.orderBy("rule_id").take(size + 1)
    except SparkRuntimeException as error:
        if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        pattern = error.getMessageParameters()["value"]
        raise ValueError(f"a rename rule has the invalid pattern {pattern}") from error
    return [Rule(**row.asDict()) for row in rows[:size]], len(rows) > size


def _apply_by_page(
    samples: DataFrame,
    rules: DataFrame,
    step: Callable[[DataFrame, list[Rule]], DataFrame],
    page_size: int,
) -> DataFrame:
    page, has_more = _fetch_rule_page(rules, None, page_size)
    while has_more:
        samples = materialize(step(samples, page), "partly-matched-samples")
        page, has_more = _fetch_rule_page(rules, page[-1].rule_id, page_size)
    return step(samples, page)


def _build_matcher(
    page: Sequence[Rule], kind: str
) -> _SequentialRuleMatcher | _IndexedRuleMatcher:
    rules = [rule for rule in page if rule.kind == kind]
    return (
        _IndexedRuleMatcher(rules)
        if len(rules) > MAX_UNINDEXED_RULES
        else _SequentialRuleMatcher(rules)
    )


def _drop_excluded(samples: DataFrame, page: list[Rule]) -> DataFrame:
    return samples.filter(f"NOT ({_build_matcher(page, 'exclude').any_matches()})")


def exclude_samples(
    samples: DataFrame, rules: DataFrame, page_size: int = RULES_PER_PAGE
) -> DataFrame:
    """Return the distinct samples that match no exclude rule in their rule set."""
    exclusions = rules.filter("kind = 'exclude'")
    return _apply_by_page(samples, exclusions, _drop_excluded, page_size).distinct()


def name_metrics(
    samples: DataFrame,
    rules: DataFrame,
    page_size: int = RULES_PER_PAGE,
    described: bool = False,
) -> DataFrame:
    """Derive ``metric``, ``labels`` and ``metric_value`` from each sample's first matching rule.

    Duplicate, excluded and unmatched samples are dropped, as are those with no resulting name or
    numeric value. Raises ``ValueError`` for an invalid pattern before any sample is read.

    If ``described`` is true, also add ``quoted_labels``, plus ``metric_type`` and ``help`` from the
    optional rule columns of the same names. Like metric names, help text is a template.
    """

    def apply_rule_page(df: DataFrame, page: list[Rule]) -> DataFrame:
        first_match = (
            f"coalesce(_won, {_build_matcher(page, 'rename').first_metric(described)})"
        )
        return _drop_excluded(df, page).selectExpr(
            "* EXCEPT (_won)", f"{once(first_match)} AS _won"
        )

    null_metric = f"""CAST(NULL AS STRUCT<rule_id BIGINT, name STRING, labels STRING,
        fixed_value DOUBLE, factor DOUBLE, description {_DESCRIPTION}>)"""
    initial_df = samples.distinct().selectExpr(
        "*", f"{_SAMPLE_TEXT} AS _text", f"{null_metric} AS _won"
    )
    value = f"coalesce(_won.fixed_value, {parse_numeric('value')}) * coalesce(_won.factor, 1)"
    return (
        _apply_by_page(initial_df, rules, apply_rule_page, page_size)
        .filter("_won.name != ''")
        .selectExpr(
            *SERIES_KEY,
            "ts",
            "_won.rule_id",
            f"lower({_sanitize_name('_won.name')}) AS metric",
            "_won.labels",
            f"{once(value)} AS metric_value",
            *["_won.description.*"] * described,
        )
        .filter("metric_value IS NOT NULL")
    )


def rule_coverage(
    samples: DataFrame, rules: DataFrame, page_size: int = RULES_PER_PAGE
) -> DataFrame:
    """Count the samples each rule matches and those for which it is the first match.

    Exclude rules take precedence over rename rules.
    """

    def append_matching_ids(df: DataFrame, page: list[Rule]) -> DataFrame:
        rule_id_exprs = [
            f"concat(_{kind}, {_build_matcher(page, kind).matching_ids()}) AS _{kind}"
            for kind in ("exclude", "rename")
        ]
        return df.selectExpr("* EXCEPT (_exclude, _rename)", *rule_id_exprs)

    empty_ids = "CAST(array() AS ARRAY<BIGINT>)"
    initial_df = samples.distinct().selectExpr(
        "*",
        f"{_SAMPLE_TEXT} AS _text",
        f"{empty_ids} AS _exclude",
        f"{empty_ids} AS _rename",
    )
    match_counts = (
        _apply_by_page(initial_df, rules, append_matching_ids, page_size)
        .selectExpr(
            *SERIES_KEY, "posexplode(concat(_exclude, _rename)) AS (rank, rule_id)"
        )
        .groupBy("rule_id", *SERIES_KEY)
        .agg(expr("count(*) AS matched"), expr("count_if(rank = 0) AS won"))
        .groupBy("rule_id")
        .agg(
            expr("sum(matched) AS matched"),
            expr("sum(won) AS won"),
            expr("count_if(won > 0) AS series_won"),
        )
    )
    return (
        rules.select("rule_id", "kind")
        .join(match_counts, "rule_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN matched = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed'
               ELSE 'active' END AS verdict""",
        )
    )
