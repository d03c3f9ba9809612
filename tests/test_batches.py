"""Memory of tasks that read pages and files: few of them exist as Python objects at a time."""

import tracemalloc

import pyarrow as pa

from munitab.operators import delimited, markup
from munitab.operators.batches import SLICE_ROWS


def test_pages_are_read_in_slices():
    n = 3 * SLICE_ROWS + 1
    pages = pa.RecordBatch.from_pydict({"page_id": range(n), "html": [f"<table><tr><td>{i}<a href='{i}'>" for i in range(n)]})
    for read, column, value in ((markup._grid_batches, "grid", lambda i: [[str(i)]]),
                                (markup._link_batches, "hrefs", lambda i: [str(i)])):
        found = list(read(iter([pages])))
        assert max(b.num_rows for b in found) == SLICE_ROWS
        assert pa.Table.from_batches(found).to_pydict() == {"page_id": [*range(n)], column: [value(i) for i in range(n)]}


def test_files_of_a_batch_are_split_one_by_one():
    files = pa.RecordBatch.from_pydict({"file_path": [str(i) for i in range(40)], "text": ["a\n" + " " * 1_000_000] * 40})
    for read in (delimited._record_batches_for(["a"]), delimited._header_batches):
        tracemalloc.start()
        for _ in read(iter([files])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 20_000_000
