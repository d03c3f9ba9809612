"""Reading Arrow batches inside tasks in slices, so that Python objects exist for few rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Web pages whose cells or links a task holds as Python objects.
SLICE_ROWS = 64


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``.

    Spark sends thousands of rows in a batch, and as lists and strings they take
    many times the space they have in it.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
