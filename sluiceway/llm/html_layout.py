"""Render the visible text of an HTML element tree as lines of plain text."""

import math
import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from sluiceway.llm.html_styles import Step, StyleSheet
from sluiceway.llm.html_tables import (
    CELL_WIDTH,
    PAGE_WIDTH,
    Cell,
    Grid,
    align_rows,
    wrap_line,
)
from sluiceway.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    ROW_GROUPS,
    Element,
    Page,
    tag_set,
)

# Tags that a browser's default style sheet hides, gives margins or treats as preformatted.
_HIDDEN = tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_LISTS = tag_set("dir menu ol ul")
_PREFORMATTED = tag_set("listing pre textarea xmp")
_SPACED = HEADINGS | _LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
_INDENTS = {"blockquote": "> ", "dd": "  "}

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
# At this table nesting depth the page width is exhausted, so cells are stacked vertically.
_TABLES_SIDE_BY_SIDE = PAGE_WIDTH // CELL_WIDTH

# A generator that lays out one element, yielding subtasks for its children instead of recursing.
_Task = Iterator["_Task"]


def render(page: Page) -> str:
    """Return the visible text of ``page``, using an explicit stack to handle any nesting depth."""
    flow = _TextFlow()
    tasks = [_Layout(page.styles).pour([page.root], _Context(), flow)]
    while tasks:
        if subtask := next(tasks[-1], None):
            tasks.append(subtask)
        else:
            tasks.pop()
    return "\n".join(flow.finish())


class _ListCounter:
    """Numbers the items of an ordered list. An item's ``value`` attribute resets the counter."""

    def __init__(self, start: int, step: int):
        self._step = step
        self._coming = count(start, step)

    def of(self, item: Element) -> int:
        self._coming = count(
            _parse_int_attribute(item, "value", next(self._coming)), self._step
        )
        return next(self._coming)


class _Context(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbers: _ListCounter | None = None
    tables: int = 0
    awaited: frozenset[Step] = frozenset()


class _TextFlow:
    """Buffers output lines. Adjacent block margins collapse into the largest one."""

    def __init__(self, wraps: bool = False):
        self._wraps = wraps
        self._lines: list[str] = []
        self._line: list[str] = []
        self._is_running_text = True
        # The (first-line prefix, continuation prefix) of each open indent level.
        self._indents = [("", "")]
        self._begun = 0
        # Indent depths of pending blank lines, emitted only if more text follows in that indent.
        self._blanks_due: list[int] = []

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._is_running_text = False
                self.end_line()
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)
            self._is_running_text &= not preformatted

    def end_line(self) -> None:
        line = "".join(self._line).rstrip(" ")
        for part in (
            wrap_line(line) if self._wraps and self._is_running_text else [line]
        ):
            self.add(part)
        self._line, self._is_running_text = [], True

    def margin(self, add_blank_line: bool) -> None:
        if self._line:
            self.end_line()
        if add_blank_line and not self._blanks_due:
            self.add("")

    def indent(self, first_prefix: str, rest_prefix: str) -> None:
        outer_first, outer_rest = self._indents[-1]
        base = outer_rest if self._begun == len(self._indents) else outer_first
        self._indents.append(
            (base[:PAGE_WIDTH] + first_prefix, outer_rest[:PAGE_WIDTH] + rest_prefix)
        )

    def end_indent(self) -> None:
        self.margin(False)
        self._indents.pop()
        self._begun = min(self._begun, len(self._indents))
        while self._blanks_due and self._blanks_due[-1] == len(self._indents):
            self._blanks_due.pop()

    def add(self, line: str) -> None:
        is_continuation = self._begun == len(self._indents)
        if line:
            self._lines += [
                self._indents[depth][1].rstrip() for depth in self._blanks_due
            ]
            self._lines.append(self._indents[-1][is_continuation] + line)
            self._begun, self._blanks_due = len(self._indents), []
        elif is_continuation:
            self._blanks_due.append(len(self._indents) - 1)

    def finish(self) -> list[str]:
        self.margin(False)
        return self._lines


class _Layout:
    """Lays out a single page according to its style sheets."""

    def __init__(self, sheets: list[str]):
        self._sheet = StyleSheet(sheets)

    def pour(
        self, nodes: list[Element | str], context: _Context, flow: _TextFlow
    ) -> _Task:
        for node in nodes:
            if type(node) is str:
                flow.write(node if context.visible else " ", context.preformatted)
                continue
            display, child_context = self._enter(node, context)
            if display == "none":
                continue
            if node.tag == "br":
                flow.end_line()
            elif node.tag != "table" and (
                display.startswith("inline") or display == "contents"
            ):
                yield self.pour(_get_visible_children(node), child_context, flow)
            else:
                has_margin = node.tag in _SPACED and not (
                    node.tag in _LISTS and context.in_list
                )
                flow.margin(has_margin)
                yield from self._block(node, child_context, flow)
                flow.margin(has_margin)

    def _enter(self, element: Element, context: _Context) -> tuple[str, _Context]:
        """Return the CSS ``display`` value of ``element`` and the context for its children."""
        tag, attributes = element.tag, element.attributes
        if tag in _HIDDEN:
            return "none", context
        style, pending_steps = self._sheet.apply(element, context.awaited)
        if pending_steps != context.awaited:
            context = context._replace(awaited=pending_steps)
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if "white-space" in style or tag in _PREFORMATTED:
            context = context._replace(
                preformatted=style.get("white-space", "pre")[:3] == "pre"
            )
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            return style.get("display", "none"), context
        return style.get("display", "block" if tag in BLOCKS else "inline"), context

    def _block(self, element: Element, context: _Context, flow: _TextFlow) -> _Task:
        tag = element.tag
        if tag == "table":
            yield from self._table(element, context, flow)
        elif tag == "li" or tag in _INDENTS:
            counter = context.numbers
            marker = _INDENTS.get(tag) or (
                f"{counter.of(element)}. " if counter else "- "
            )
            flow.indent(marker, _INDENTS.get(tag, " " * len(marker)))
            yield self.pour(element.children, context, flow)
            flow.end_indent()
        else:
            if tag in _LISTS:
                context = context._replace(
                    in_list=True, numbers=self._numbers(element, context)
                )
            yield self.pour(_get_visible_children(element), context, flow)

    def _numbers(self, element: Element, context: _Context) -> _ListCounter | None:
        if element.tag != "ol":
            return None
        if "reversed" not in element.attributes:
            return _ListCounter(_parse_int_attribute(element, "start"), 1)
        items = self._shown(element, tag_set("li"), context)
        return _ListCounter(_parse_int_attribute(element, "start", len(items)), -1)

    def _shown(
        self, parent: Element, tags: frozenset[str], context: _Context
    ) -> list[tuple[Element, _Context]]:
        styled = (
            (child, *self._enter(child, context)) for child in parent.elements(tags)
        )
        return [
            (child, child_context)
            for child, display, child_context in styled
            if display != "none"
        ]

    def _table(self, table: Element, context: _Context, flow: _TextFlow) -> _Task:
        for caption, caption_context in self._shown(table, tag_set("caption"), context):
            yield self.pour(caption.children, caption_context, flow)
            flow.margin(False)
        rows: list[list[Cell]] = []
        groups = self._shown(
            table, ROW_GROUPS, context._replace(tables=context.tables + 1)
        )
        for group, group_context in sorted(
            groups, key=lambda g: (g[0].tag != "thead", g[0].tag)
        ):
            grid = Grid()
            for row_index, (row, row_context) in enumerate(
                self._shown(group, tag_set("tr"), group_context)
            ):
                cells = self._shown(row, CELLS, row_context)
                placed_cells = []
                for cell, cell_context in cells:
                    if context.tables >= _TABLES_SIDE_BY_SIDE:
                        yield self.pour(cell.children, cell_context, flow)
                        flow.margin(False)
                        continue
                    cell_flow = _TextFlow(wraps=cell is not cells[-1][0])
                    yield self.pour(cell.children, cell_context, cell_flow)
                    colspan = max(_parse_int_attribute(cell, "colspan"), 1)
                    rowspan = _parse_int_attribute(cell, "rowspan")
                    next_column = placed_cells[-1].stop if placed_cells else 0
                    start = grid.place(
                        row_index, next_column, colspan, rowspan or math.inf
                    )
                    placed_cells.append(
                        Cell(start, start + colspan, cell_flow.finish())
                    )
                rows.append(placed_cells)
        for line in align_rows(rows):
            flow.add(line)


def _get_visible_children(element: Element) -> list[Element | str]:
    """Return the child nodes to render.

    A closed ``<details>`` shows only its summary, and a ``<select>`` only its selected option.
    """
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return element.elements(tag_set("summary"))[:1]
    if element.tag == "select":
        parents = [element, *element.elements(tag_set("optgroup"))]
        options = [
            option
            for parent in parents
            for option in parent.elements(tag_set("option"))
        ]
        return [option for option in options if "selected" in option.attributes][
            -1:
        ] or options[:1]
    if element.tag in _PREFORMATTED and children and type(children[0]) is str:
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _parse_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
