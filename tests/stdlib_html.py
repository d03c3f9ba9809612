"""Independent HTML readers built on the standard library's ``html.parser``.

Tests compare the package's tokenizer-based readers with these on every
landed page: same grids, same links.
"""

from __future__ import annotations

from html.parser import HTMLParser

_CELL_TAGS = ("td", "th")


def _span(attrs: list[tuple[str, str | None]], name: str) -> int:
    for key, value in attrs:
        if key == name:
            try:
                n = int(str(value).strip())
            except (TypeError, ValueError):
                return 1
            return n if n >= 1 else 1
    return 1


class _FirstTableParser(HTMLParser):
    """Collects the rows of the first ``<table>`` of a document.

    Only rows and cells of that table itself count; a table nested inside it
    contributes text to the enclosing cell.  Comments and scripts are skipped
    by ``HTMLParser`` itself.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0          # table nesting depth inside the first table
        self.done = False       # first table closed
        self.seen = False       # first table opened
        self.rows: list[list[tuple[str, int, int, bool]]] = []
        self.row: list[tuple[str, int, int, bool]] | None = None
        self.cell: list[str] | None = None
        self.cell_attrs: tuple[int, int, bool] = (1, 1, False)

    # -- helpers
    def _close_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            colspan, rowspan, is_th = self.cell_attrs
            self.row.append(("".join(self.cell).strip(), colspan, rowspan, is_th))
        self.cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    # -- parser callbacks
    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.seen:
                self.seen = True
                self.depth = 1
                return
            self.depth += 1
            return
        if not self.seen or self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in _CELL_TAGS:
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []
            self.cell_attrs = (_span(attrs, "colspan"), _span(attrs, "rowspan"), tag == "th")

    def handle_endtag(self, tag):
        if self.done or not self.seen:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
        elif tag in _CELL_TAGS:
            self._close_cell()

    def handle_data(self, data):
        if self.seen and not self.done and self.cell is not None:
            self.cell.append(data)


def _layout(rows: list[list[tuple[str, int, int, bool]]]) -> list[list[str | None]]:
    """Place cells on a grid: colspan fills positions, rowspan repeats downwards."""
    grid: list[list[str | None]] = []
    carry: dict[int, tuple[str, int]] = {}   # position -> (text, rows still covered)
    for row in rows:
        placed: dict[int, str] = {}
        spans: dict[int, tuple[str, int]] = {}
        pos = 0
        for text, colspan, rowspan, _ in row:
            while pos in carry:
                placed[pos] = carry[pos][0]
                pos += 1
            for k in range(colspan):
                placed[pos + k] = text
                if rowspan > 1:
                    spans[pos + k] = (text, rowspan - 1)
            pos += colspan
        for p, (text, _) in carry.items():
            placed.setdefault(p, text)
        width = max(placed) + 1 if placed else 0
        grid.append([placed.get(i) for i in range(width)])
        carry = {p: (t, left - 1) for p, (t, left) in carry.items() if left > 1}
        carry.update(spans)
    return grid


def first_table_grid(html: str | None) -> list[list[str | None]]:
    """Grid of trimmed cell texts of the first table, or [] if there is none.

    A first row made only of ``<th>`` cells is treated as a header and dropped.
    Rows shorter than the widest, header included, are padded with ``None``.
    """
    if not html:
        return []
    parser = _FirstTableParser()
    parser.feed(html)
    parser.close()
    parser._close_row()
    rows = parser.rows
    if not rows:
        return []
    grid = _layout(rows)
    width = max(len(r) for r in grid)
    grid = [r + [None] * (width - len(r)) for r in grid]
    return grid[1:] if rows[0] and all(is_th for *_, is_th in rows[0]) else grid


class _LinkParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for key, value in attrs:
            if key == "href":
                self.hrefs.append("" if value is None else value)
                return


def link_hrefs(html: str | None) -> list[str]:
    """``href`` of every ``<a>`` that has one, in document order, entities decoded."""
    if html is None:
        return []
    parser = _LinkParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs
