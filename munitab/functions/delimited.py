"""Per-file reader for the ';'-separated waste files, used inside Spark tasks.

The downloaded files sit as bytes in a table column, one row per download, and
differ in encoding and column order, so one ``spark.read.csv`` cannot read
them: it applies one encoding and maps one header by position.  Spark decodes
each file's bytes; this helper splits the decoded text into records with the
standard ``csv`` module (quotes doubled inside, ``;`` and line breaks allowed
inside quotes) and keys every field by its own file's header name.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

# Byte-order mark as a decoded character.
BOM = "\ufeff"
# Cell values that mean "no value" in the published files.
NULL_TOKENS = ("", "NA")


def _rows(text: str) -> Iterator[list[str]]:
    """Raw rows of a file; the limit on field length is a setting of each Python process."""
    csv.field_size_limit(min(sys.maxsize, 2**31 - 1))
    return csv.reader(io.StringIO(text.removeprefix(BOM), newline=""), delimiter=";", quotechar='"')


def _clean(value: str) -> str | None:
    value = value.strip()
    return None if value in NULL_TOKENS else value


def split_header(text: str) -> list[str]:
    """Field names of the first line: mark removed, split on unquoted ';', trimmed."""
    for row in _rows(text):
        return [name.strip() for name in row]
    return []


def records_by_name(text: str, names: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """Yield (record_no, values of ``names``) for every non-empty record.

    Each name is looked up once in the file's own header (first column of
    that name wins); a name the header lacks, or a field missing from a short
    record, is null.  Values are trimmed; empty and 'NA' are null.
    """
    positions: list[int | None] | None = None
    n = 0
    for row in _rows(text):
        if positions is None:
            header = [name.strip() for name in row]
            first = {}
            for i, name in enumerate(header):
                first.setdefault(name, i)
            positions = [first.get(name) for name in names]
            continue
        if not row or (len(row) == 1 and row[0].strip() == ""):
            continue
        n += 1
        width = len(row)
        yield n, [None if p is None or p >= width else _clean(row[p]) for p in positions]
