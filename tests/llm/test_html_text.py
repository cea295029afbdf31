"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import random
import re
import time
from html.parser import HTMLParser

import pytest

from sluiceway.llm.corpus import read_corpus
from sluiceway.llm.html_text import extract_text, render_page
from sluiceway.llm.jobs import page_texts
from tests.rows import make_df, values

CASES = {
    "<h1>A</h1><p>b\n  c<p>d<br>e<div>f</div><div>g</div>": "A\n\nb c\n\nd\ne\n\nf\ng",
    "a<b> b </b> <i>c</i>d &lt;&amp&nbsp;&#65; 1 < 2": "a b cd <& A 1 < 2",
    "a<pre>\n x  y\n\n z</pre>b<br><br>c": "a\n\n x  y\n\n z\n\nb\n\nc",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol></ul>f": (
        "- a\n- b\n  9. c\n     d\n  10. e\n\nf"
    ),
    "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e": "a\n  b\nc\n\n> d\n>\n> e",
    '<script>"</p>x"</script><!-- <p>x --><a title="x>y">a</a><template><p>x</template>': "a",
    "<p hidden>x<p>a<span style='COLOR:red; Display: none'>x</span><dialog>x": "a",
    "a<b style=visibility:hidden>x<i style=visibility:visible>b</i></b>": "a b",
    "<style>.ad,#top{display:none}@media print{p{display:none}}</style>"
    "<p>a<div class='big ad'>x</div><b id=top>x</b><b class=ad style=display:block>b": "a\n\nb",
    "<details><summary>a</summary>x</details><details open><summary>b</summary>c": "a\nb\nc",
    "<select><option>x<option selected>a</select><svg/>b": "ab",
    "<table><caption>T<tr><th>name<th>n<tr><td>a<td>10</table>": "T\nname | n\na    | 10",
    "<table><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>wide one": (
        "a | b | d\n  | c\n  | wide one"
    ),
    "<table><tfoot><td>z<tbody><td>中文<td>1<thead><td>a<td>2": "a    | 2\n中文 | 1\nz",
    "<table>a<td>b<table><td>c<td>d</table><td>e</table>f": "a\n\nb     | e\n\nc | d\n\nf",
    "</div>a</span><td>b</p>c<b": "ab\n\nc",
    "<style>.off{display:none}.on{display:block}</style><p class='on off'>a": "a",
    "<style>div.ad{display:none}.ad{display:block}</style><div class=ad>x</div><b class=ad>a": "a",
    "<style>b{display:none!important}#a{display:block}</style><b id=a style=display:block>x": "",
    "<style>nav a,p>b,[data-off],a:hover,i+i{display:none}</style>"
    "<nav><u><a>x</a></u></nav><p><a>a</a><b>x</b><i><b>b</b></i><i data-off>x": "ab",
    "<style>p{display:block}</style><p hidden>a": "a",
    "<body hidden>x": "",
    "<style>.js .plain{display:none}</style><html class=js><body>a<p class=plain>x": "a",
    "<ol reversed><li>a<li hidden>x<li>b</ol><ol><li>c<li value=7>d<li>e": (
        "2. a\n1. b\n\n1. c\n7. d\n8. e"
    ),
    "<ul><li><ol><li><p>a<p>b</ol><li><li>c": "- 1. a\n\n     b\n- c",
    f"<table><td>{'word ' * 13}<td>a<tr><td>b<td>c": (
        f"{'word ' * 12}| a\nword\nb{' ' * 58} | c"
    ),
}
TAGS = (
    "a b br caption dd div dl h1 li ol p pre span table tbody td th thead tr ul".split()
)


@pytest.mark.parametrize("source", CASES)
def test_layout(source):
    assert render_page(source)[1] == CASES[source]


@pytest.mark.parametrize("opening", ["<font>", "<div>", "<table><td>"])
def test_deep_nesting_preserves_visibility_and_list_numbering(opening):
    inner = "<div style=display:none><b>x</b></div><ol><li>a<li>b</ol>"
    assert render_page(opening * 10_000 + inner)[1] == "1. a\n2. b"


@pytest.mark.parametrize("rows", [150, 0])
def test_rowspan_covers_any_number_of_rows(rows):
    lines = render_page(f"<table><td rowspan={rows}>a{'<td>b<tr>' * 150}")[1].split(
        "\n"
    )
    assert lines == ["a | b"] + ["  | b"] * 149


def test_svg_title_is_not_used_as_page_title():
    assert render_page("<svg><title>icon</title></svg><title>Page</title>")[0] == "Page"


def test_tag_soup_loses_no_text():
    rng = random.Random(0)
    for size in [40] * 500 + [5000] * 5:
        prefixes = rng.choice([[""], ["", "", "/"]])
        source = "".join(
            f"<{rng.choice(prefixes)}{rng.choice(TAGS)}>w{i} " for i in range(size)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", render_page(source)[1]))) == list(
            range(size)
        )


@pytest.mark.parametrize(
    "piece",
    [
        *("<div>w", "<b>w", "<table><td>w", "<ul><li>w", "<a b='", "<!--", "<a "),
        *("&#1", "<style>{", "<b>w</i>", "<blockquote>w", "<table><td>w<td>w<br>"),
    ],
)
def test_pathological_pages_render_in_linear_time(piece):
    start_time = time.process_time()
    assert render_page(piece * 10_000)[1].count("w") == 10_000 * piece.count("w")
    assert time.process_time() - start_time < 10


def test_sample_page_text_matches_reference_parser(spark, sample_dir):
    class ReferenceParser(HTMLParser):
        found, skipping = "", False

        def handle_starttag(self, tag, _):
            self.skipping = tag in ("script", "style", "title")

        def handle_endtag(self, _):
            self.skipping = False

        def handle_data(self, data):
            self.found += "" if self.skipping else data

    pages = page_texts(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "pages"), "page_id"
    )
    for source, text in values(pages, "html", "text"):
        parser = ReferenceParser()
        parser.feed(source)
        assert re.sub(r"[\s-]", "", text) == re.sub(r"[\s-]", "", parser.found)


def test_extract_text_handles_edge_case_rows(spark):
    page = (1, "u", "<title> A\n&amp; B </title>c", "clash")
    rows = [page, page, (None, None, None, None), (2, "u", "", None)]
    pages = make_df(spark, "page_id BIGINT, url STRING, html STRING, text STRING", rows)
    assert values(extract_text(pages)) == [
        (None, None, None, ""),
        *[(1, "u", "A & B", "c")] * 2,
        (2, "u", None, ""),
    ]
