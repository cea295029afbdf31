"""Align table cells in columns of fixed-width text."""

import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

# Cell text wraps at this width, unless it is preformatted or in the last cell of its row.
CELL_WIDTH = 60
# Cap on padding and indentation, so a malicious page cannot produce output quadratic in its size.
# Content beyond this width is appended without padding; no text is dropped.
PAGE_WIDTH = 1_000

_COLUMN_SEPARATOR = " | "


class Cell(NamedTuple):
    """The rendered ``lines`` of a cell spanning columns ``start`` to ``stop`` (exclusive)."""

    start: int
    stop: int
    lines: list[str]


class Grid:
    """Assigns columns to the cells of one row group, accounting for rowspans from earlier rows."""

    def __init__(self):
        self._reaching: dict[int, tuple[int, float]] = {}

    def place(self, row: int, column: int, colspan: int, rowspan: float) -> int:
        """Place a cell in the first free column at or after ``column`` and return its index."""
        for _ in range(PAGE_WIDTH // len(_COLUMN_SEPARATOR)):
            stop_column, stop_row = self._reaching.get(column, (column, row))
            if stop_row <= row:
                break
            column = stop_column
        self._reaching[column] = (column + colspan, row + rowspan)
        return column


def width(line: str) -> int:
    """Return the display width of ``line`` in a fixed-width font."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def wrap_line(line: str) -> Iterator[str]:
    """Wrap ``line`` at spaces to fit ``CELL_WIDTH``. Longer words are not split."""
    words, line_width = [], -1
    for word in line.split(" "):
        if words and line_width + 1 + width(word) > CELL_WIDTH:
            yield " ".join(words)
            words, line_width = [], -1
        words.append(word)
        line_width += 1 + width(word)
    yield " ".join(words)


def align_rows(rows: list[list[Cell]]) -> Iterator[str]:
    """Yield the text lines of ``rows``, padded so that each column is left-aligned."""
    starts = sorted({cell.start for row in rows for cell in row})
    spans_by_end = [[] for _ in range(len(starts) + 1)]
    for row in rows:
        for cell in row:
            cell_width = max(map(width, cell.lines), default=0)
            # The last cell in a row may overflow, since nothing follows it.
            cell_width = min(cell_width, CELL_WIDTH) if cell is row[-1] else cell_width
            spans_by_end[bisect_left(starts, cell.stop)].append(
                (cell.start, cell_width)
            )
    offsets = dict.fromkeys(starts, 0)
    for (prev_start, start), spans in zip(pairwise(starts), spans_by_end[1:]):
        ends = [
            offsets[column] + cell_width
            for column, cell_width in [(prev_start, 0), *spans]
        ]
        offsets[start] = min(max(ends) + len(_COLUMN_SEPARATOR), PAGE_WIDTH)

    aligned_starts = [start for start in starts if offsets[start] < PAGE_WIDTH]
    for row in rows:
        line_index = 0
        while row := [cell for cell in row if len(cell.lines) > line_index]:
            parts = dict.fromkeys(
                aligned_starts[: bisect_left(aligned_starts, row[-1].start)], ""
            )
            parts.update((cell.start, cell.lines[line_index]) for cell in row)
            padded = [
                parts[start]
                + " "
                * (
                    offsets[next_start]
                    - offsets[start]
                    - width(parts[start] + _COLUMN_SEPARATOR)
                )
                for start, next_start in pairwise(parts)
            ]
            yield _COLUMN_SEPARATOR.join([*padded, row[-1].lines[line_index]]).rstrip()
            line_index += 1
