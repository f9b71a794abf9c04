"""Plain-text layout: flowing text with indentation and block spacing, and tables with aligned columns."""

import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass

# Cap padding at these widths to keep it proportional to the text. Wider text is never truncated.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 60
MAX_TABLE_WIDTH = 400

COLUMN_GAP = 2

# Each table copies the lines of its nested tables, so beyond this depth each cell gets its own lines instead.
MAX_ALIGNED_DEPTH = 16

_WHITE_SPACE = re.compile(r"[ \t\n\f\r]+")


def collapse(text: str) -> str:
    """Collapse runs of HTML whitespace to a single space and trim both ends."""
    if "  " in text or not text.isprintable():
        text = _WHITE_SPACE.sub(" ", text)
    return text.strip(" ")


def display_width(text: str) -> int:
    """Return the number of columns `text` occupies in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


class TextFlow:
    """Builder for lines of text. Adjacent block gaps collapse, and leading and trailing gaps are dropped."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._is_verbatim = False
        self._gap = 0
        self._indents = [0]
        self._markers = ""

    def write(self, text: str, verbatim: bool) -> None:
        if not verbatim:
            self._parts.append(text)
            return
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            self._parts.append(line)
            self._is_verbatim = True

    def break_line(self) -> None:
        if not self._end_line():
            self._gap += 1

    def separate(self, gap: int) -> None:
        """Start or end a block, with at least `gap` blank lines before the next text."""
        self._end_line()
        self._gap = max(self._gap, gap)

    def indent(self, marker: str) -> None:
        """Prefix the next line with `marker` and indent subsequent lines by its width."""
        self._markers = self._margin() + marker
        self._indents.append(min(len(self._markers), MAX_INDENT))

    def dedent(self) -> None:
        self._end_line()
        self._indents.pop()
        self._markers = self._margin()

    def add_line(self, text: str) -> None:
        if self.lines:
            self.lines += [""] * self._gap
        self.lines.append(self._markers.ljust(self._indents[-1]) + text)
        self._gap, self._markers = 0, ""

    def _margin(self) -> str:
        return self._markers.ljust(self._indents[-1])[: self._indents[-1]]

    def _end_line(self) -> bool:
        if not self._parts:
            return False
        text = "".join(self._parts)
        text = (
            (text if self._is_verbatim else collapse(text))
            .replace("\xa0", " ")
            .rstrip()
        )
        self._parts, self._is_verbatim = [], False
        if text:
            self.add_line(text)
        return bool(text)


@dataclass
class _Cell:
    column: int
    span: int
    flow: TextFlow


class TableGrid:
    """Builder for a table with aligned columns."""

    def __init__(self) -> None:
        self._rows: list[list[_Cell]] = [[]]
        # Cells that span multiple rows: start column -> (last row number, colspan).
        self._reaching_down: dict[int, tuple[int, int]] = {}

    def add_row(self) -> None:
        self._rows.append([])

    def add_cell(self, columns: int, rows: int) -> TextFlow:
        row = self._rows[-1]
        column = row[-1].column + row[-1].span if row else 0
        while column in self._reaching_down and self._reaching_down[column][0] >= len(
            self._rows
        ):
            column += self._reaching_down[column][1]
        # Non-empty columns further right fall beyond the maximum padded width, so they need no reserved space.
        if rows > 1 and column * COLUMN_GAP < MAX_TABLE_WIDTH:
            self._reaching_down[column] = (len(self._rows) + rows - 1, columns)
        row.append(_Cell(column, columns, TextFlow()))
        return row[-1].flow

    def lines(self) -> list[str]:
        """Render the non-empty rows, aligning each cell to its column offset."""
        offsets, lines = self._edges(), []
        for row in self._rows:
            parts = defaultdict(list)
            widths = defaultdict(int)
            for cell in row:
                for line_index, text in enumerate(filter(None, cell.flow.lines)):
                    padding = max(
                        offsets[cell.column] - widths[line_index],
                        COLUMN_GAP if parts[line_index] else 0,
                    )
                    parts[line_index].append(" " * padding + text)
                    widths[line_index] += padding + display_width(text)
            lines += map("".join, parts.values())
        return lines

    def _edges(self) -> dict[int, int]:
        """Compute each column's start offset, to the right of all cells that end before it."""
        cells_by_end = defaultdict(list)
        for cell in (cell for row in self._rows for cell in row):
            cells_by_end.setdefault(cell.column, [])
            if cell.flow.lines:
                width = min(max(map(display_width, cell.flow.lines)), MAX_COLUMN_WIDTH)
                cells_by_end[cell.column + cell.span].append(
                    (cell.column, width + COLUMN_GAP)
                )
        offsets, offset = {}, 0
        for column in sorted(cells_by_end):
            offset = max(
                [
                    offset,
                    *(offsets[start] + width for start, width in cells_by_end[column]),
                ]
            )
            offsets[column] = min(offset, MAX_TABLE_WIDTH)
        return offsets
