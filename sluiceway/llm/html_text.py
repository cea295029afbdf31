"""Extract the visible text from web pages, preserving their layout."""

import pyarrow as pa
from pyspark.sql import DataFrame

from sluiceway.llm.corpus import apply_text_kernel
from sluiceway.llm.html_layout import render
from sluiceway.llm.html_tree import parse

_RENDERED_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, and the ``title`` and ``text`` from its ``html``.

    Block elements start a new line. Paragraphs, headings, lists and tables are separated by a blank
    line. List items get markers and indentation, table cells are aligned in columns, and
    preformatted text keeps its whitespace. Scripts, styles and content hidden by an attribute, an
    inline style or an embedded style sheet are dropped. Menus and footers are visible, so are kept.

    Malformed and deeply nested HTML is accepted. Null or empty HTML produces empty text, and a
    missing title is null. Rows are rendered independently, and no other columns are read.
    """
    page_col = apply_text_kernel(
        _render_batch, "title STRING, text STRING", "html"
    ).alias("page")
    return pages_df.select("page_id", "url", page_col).select(
        "page_id", "url", "page.*"
    )


def render_page(source: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single HTML page."""
    source = source.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    page = parse(source.replace("\0", ""))
    return " ".join(page.titles[0].split()) if page.titles else None, render(page)


def _render_batch(sources: pa.Array) -> pa.Array:
    return pa.array(
        [render_page(source) for source in sources.to_pylist()], _RENDERED_PAGE_TYPE
    )
