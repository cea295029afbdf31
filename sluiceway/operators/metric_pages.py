"""Render and parse scrapes as pages in the Prometheus text exposition format.

A page has one section per metric: a ``# HELP`` line, a ``# TYPE`` line, and one line per series. It
is one process's response to a single scrape, so its size does not grow with the archive.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions.sql import struct_of
from sluiceway.functions.text import escape_line, unescape_line
from sluiceway.operators.keyed import first_by_key

SCRAPE_KEY = ("instance", "ts")

_PAGE_ORDER = ("rule_id", "domain", "properties", "attribute")
_FORMATTED_VALUE_EXPR = """CASE metric_value WHEN double('inf') THEN '+Inf' WHEN double('-inf') THEN '-Inf'
    ELSE string(metric_value) END"""


def render_pages(metrics: DataFrame) -> DataFrame:
    """Render one ``page`` per scrape from the output of ``name_metrics(..., described=True)``.

    Series are ordered by rule and source, then deduplicated by name and labels, keeping the first.
    Each metric takes its type and help text from its first series.
    """
    labels = "if(labels = '', '', concat('{', quoted_labels, '}'))"
    series = metrics.repartition(*SCRAPE_KEY).selectExpr(
        *SCRAPE_KEY,
        "metric",
        "labels",
        f"{struct_of(_PAGE_ORDER)} AS place",
        rf"""concat('# HELP ', metric, ' ', {escape_line("help")},
                    '\n# TYPE ', metric, ' ', metric_type, '\n') AS heading""",
        rf"concat(metric, {labels}, ' ', {_FORMATTED_VALUE_EXPR}, '\n') AS text",
    )
    ordered_text = "array_join(sort_array(collect_list(struct(place, text))).text, '')"
    sections = (
        first_by_key(series, [*SCRAPE_KEY, "metric", "labels"], ["place"])
        .groupBy(*SCRAPE_KEY, "metric")
        .agg(
            expr("min(place) AS place"),
            expr(f"min_by(heading, place) || {ordered_text} AS text"),
        )
    )
    return sections.groupBy(*SCRAPE_KEY).agg(expr(f"{ordered_text} AS page"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page section into ``metric``, ``metric_type``, ``help`` and ``values``."""
    sections = pages.selectExpr(
        *SCRAPE_KEY,
        r"explode(split(left(page, length(page) - 1), '\n(?=# HELP )')) AS section",
    )
    parse_value = "line -> double(substring_index(line, ' ', -1))"
    return sections.selectExpr(
        *SCRAPE_KEY, r"split(section, '\n') AS lines"
    ).selectExpr(
        *SCRAPE_KEY,
        "split(lines[0], ' ', 4)[2] AS metric",
        "split(lines[1], ' ', 4)[3] AS metric_type",
        f"""{unescape_line("split(lines[0], ' ', 4)[3]")} AS help""",
        f"transform(slice(lines, 3, size(lines)), {parse_value}) AS values",
    )
