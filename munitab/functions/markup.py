"""Per-document HTML readers used inside Spark tasks.

Spark's ``xpath`` functions need well-formed XML, which landed web pages are
not (unclosed ``<meta>``, omitted end tags, entities).  These helpers scan a
document with one compiled pattern that stops only where it matters: comments
and whole ``<script>``/``<style>`` elements (skipped), the tags of interest,
and other tags with attribute values, which could hide markup.  Text between
stops has its remaining tags dropped and its entities decoded with the
standard library.  The operators in ``munitab.operators.markup`` run these
over Arrow batches so that Spark partitions and parallelises the work.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5

# What follows a tag's name up to its '>': a quote opens a value only straight after '='.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+|(?=>)))*+"""
_SKIP = (
    r"<!--.*?(?:-->|\Z)"                                                 # comment
    rf"|<(script|style)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"  # raw-text element
)
_VALUED_TAG = rf"|<[a-z][^>=]*+(?==){ATTRIBUTES}>"   # its values may hold '<' or '>'

_TABLE_STOPS = re.compile(
    _SKIP + rf"|<(/?)(table|tr|td|th)(?=[\s/>])({ATTRIBUTES})>" + _VALUED_TAG, re.S | re.I)
_LINK_STOPS = re.compile(_SKIP + rf"|<(/?)(a)(?=[\s/>])({ATTRIBUTES})>" + _VALUED_TAG, re.S | re.I)

_ATTR = re.compile(r"""([^\s=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_INNER_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_SELF_CLOSING = re.compile(r"(?:^|[\s\"'])/\s*$")
_REFERENCE = re.compile(r"&(?:#\d+;?|#x[\da-f]+;?|[a-z][a-z\d]*[;=]?)", re.I)


def _value_text(value: str) -> str:
    """An attribute value with its character references decoded.

    In ``?a=1&region=13`` the start of ``&region`` is no reference: without a
    ';' only a whole name counts that no '=', letter or digit follows.
    """
    return _REFERENCE.sub(
        lambda m: unescape(m[0]) if m[0][1] == "#" or m[0][1:] in html5 else m[0], value)


def _attrs(text: str) -> dict[str, str]:
    """Attributes of a start tag, names lower-cased, first occurrence wins."""
    out: dict[str, str] = {}
    for name, value in _ATTR.findall(text):
        name = name.lower()
        if name in out:
            continue
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        out[name] = _value_text(value)
    return out


def _span(attrs: dict[str, str], name: str) -> int:
    try:
        k = int(attrs.get(name, "1").strip())
    except ValueError:
        return 1
    return k if k >= 1 else 1


def _cell_text(parts: list[str]) -> str:
    text = "".join(parts)
    if "<" in text:
        text = _INNER_TAG.sub("", text)
    if "&" in text:
        text = unescape(text)
    return text.strip()


def _first_table_rows(html: str) -> list[list[tuple[str, int, int, bool]]]:
    """Cells (text, colspan, rowspan, is_th) of each row of the first table.

    Rows and cells of a table nested inside it add text to the enclosing cell.
    """
    rows: list[list[tuple[str, int, int, bool]]] = []
    row: list | None = None
    cell: list[str] | None = None
    colspan = rowspan = 1
    is_th = False
    depth = 0
    last = 0
    for m in _TABLE_STOPS.finditer(html):
        if cell is not None:
            cell.append(html[last:m.start()])
        last = m.end()
        name = m.group(3)
        if name is None:
            continue
        name = name.lower()
        end = bool(m.group(2))
        if name == "table":
            if not end:
                depth += 1
            elif depth:
                depth -= 1
                if depth == 0:
                    break
            continue
        if depth != 1:
            continue
        if cell is not None and (name in ("td", "th") or name == "tr"):
            row.append((_cell_text(cell), colspan, rowspan, is_th))
            cell = None
        if name == "tr":
            if row is not None:
                rows.append(row)
            row = None if end else []
        elif not end:
            if row is None:
                row = []
            cell = []
            attrs = m.group(4)
            if attrs.strip():
                a = _attrs(attrs)
                colspan, rowspan = _span(a, "colspan"), _span(a, "rowspan")
            else:
                colspan = rowspan = 1
            is_th = name == "th"
            if _SELF_CLOSING.search(attrs):
                row.append(("", colspan, rowspan, is_th))
                cell = None
    if cell is not None:
        row.append((_cell_text(cell), colspan, rowspan, is_th))
    if row is not None:
        rows.append(row)
    return rows


def _layout(rows: list[list[tuple[str, int, int, bool]]]) -> list[list[str | None]]:
    """Place cells on a grid: colspan fills positions, rowspan repeats downwards."""
    grid: list[list[str | None]] = []
    carry: dict[int, tuple[str, int]] = {}   # position -> (text, rows still covered)
    for row in rows:
        if not carry and all(c[1] == 1 and c[2] == 1 for c in row):
            grid.append([c[0] for c in row])
            continue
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
    rows = _first_table_rows(html) if html else []
    if not rows:
        return []
    grid = _layout(rows)
    width = max(map(len, grid))
    header = bool(rows[0]) and all(c[3] for c in rows[0])
    return [r + [None] * (width - len(r)) for r in grid[header:]]


def link_hrefs(html: str | None) -> list[str]:
    """``href`` of every ``<a>`` that has one, in document order, entities decoded."""
    if html is None:
        return []
    out = []
    for m in _LINK_STOPS.finditer(html):
        if m.group(3) is not None and not m.group(2):
            attrs = _attrs(m.group(4))
            if "href" in attrs:
                out.append(attrs["href"])
    return out
