"""Reading text columns inside Arrow tasks in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_CHARS = 2_000_000


def text_slices(batches: Iterator[pa.RecordBatch], id_col: str = "doc_id",
                text_col: str = "text", chars: int = SLICE_CHARS
                ) -> Iterator[tuple[list[int], list[str | None]]]:
    """(ids, texts) lists of about ``chars`` characters each.

    A batch can hold thousands of long documents; the lists built per slice
    (words, shingles, token ids) then stay small whatever the batch size.  One
    document longer than ``chars`` is a slice of its own, never cut.
    """
    ids: list[int] = []
    texts: list[str | None] = []
    size = 0
    for batch in batches:
        for i, t in zip(batch.column(id_col), batch.column(text_col)):
            text = t.as_py()
            n = len(text) if text else 0
            if ids and size + n > chars:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(i.as_py())
            texts.append(text)
            size += n
    if ids:
        yield ids, texts


def by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by it; a group may span batches."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        at = 0
        for i in range(1, len(values) + 1):
            if i == len(values) or values[i] != values[at]:
                if kept and values[at] != last:
                    yield pa.Table.from_batches(kept)
                    kept = []
                kept.append(batch.slice(at, i - at))
                last, at = values[at], i
    if kept:
        yield pa.Table.from_batches(kept)
