"""Operators over downloaded delimited files held as bytes in a table.

Spark decides each file's encoding (valid UTF-8, else Latin-1) and decodes
it; Python's ``csv`` module then splits records inside the task that holds
the file, via ``mapInArrow``.  Output rows carry fields matched by the file's own
header, so files with different column orders stack by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munitab.functions.delimited import records_by_name, split_header

_OUT_BATCH = 8192
OTHER_COLUMNS = "other_columns"


def is_utf8(content: Column | str) -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.is_valid_utf8(c.cast("string"))


def encoding_of(content: Column | str) -> Column:
    """'utf-8' when the bytes are valid UTF-8, else 'latin-1'."""
    return F.when(is_utf8(content), F.lit("utf-8")).otherwise(F.lit("latin-1"))


def has_bom(content: Column | str) -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.substring(c, 1, 3) == F.unhex(F.lit("EFBBBF"))


def decoded_text(content: Column | str) -> Column:
    """The file's text: UTF-8 when valid, otherwise read as Latin-1."""
    c = F.col(content) if isinstance(content, str) else content
    return F.when(is_utf8(c), F.decode(c, "UTF-8")).otherwise(F.decode(c, "ISO-8859-1"))


def _record_batches_for(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list = []
        nos: list[int] = []
        cols: list[list] = [[] for _ in names]
        others: list[list[tuple[str, str]]] = []

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(nos, pa.int64()),
                 *[pa.array(c, pa.string()) for c in cols],
                 pa.array(others, pa.map_(pa.string(), pa.string()))],
                names=["file_path", "record_no", *names, OTHER_COLUMNS])
            keys.clear(), nos.clear(), others.clear()
            for c in cols:
                c.clear()
            return out

        for batch in batches:
            # One file's text at a time: a batch may hold many.
            for path, text in zip(batch.column(0), batch.column(1)):
                path, text = path.as_py(), text.as_py()
                if text is None:
                    continue
                more = [n for n in dict.fromkeys(split_header(text)) if n not in names]
                for no, values in records_by_name(text, [*names, *more]):
                    keys.append(path)
                    nos.append(no)
                    others.append([(n, v) for n, v in zip(more, values[len(names):]) if v is not None])
                    for c, v in zip(cols, values):
                        c.append(v)
                    if len(keys) >= _OUT_BATCH:
                        yield flush()
        if keys:
            yield flush()

    return run


def file_records(files: DataFrame, columns, key_col: str = "file_path",
                 text_col: str = "text") -> DataFrame:
    """(file_path, record_no, one text column per name in ``columns``, other_columns) per record.

    Fields are matched by each file's own header, so files with reordered or
    extra columns stack by name; a column a file lacks is null.  Fields of all
    other columns are in the map ``other_columns``, by header name.  Fields are
    trimmed; empty and 'NA' are null, and left out of the map.  Output batches are bounded, so a large
    file streams out of its task in pieces.
    """
    names = list(columns)
    schema = T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        *[T.StructField(n, T.StringType()) for n in names],
        T.StructField(OTHER_COLUMNS, T.MapType(T.StringType(), T.StringType())),
    ])
    return (files.select(F.col(key_col).cast("string"), F.col(text_col))
            .mapInArrow(_record_batches_for(names), schema))


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers, counts = [], []
        for text in batch.column(1):
            t = text.as_py()
            headers.append(None if t is None else split_header(t))
            counts.append(None if t is None else sum(1 for _ in records_by_name(t, [])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(headers, pa.list_(pa.string())), pa.array(counts, pa.int64())],
            names=[batch.schema.names[0], "header", "n_records"])


def file_headers(files: DataFrame, key_col: str = "file_id", text_col: str = "text") -> DataFrame:
    """(key, header, n_records) per file: its field names and its record count."""
    key = files.select(key_col).schema.fields[0]
    schema = T.StructType([
        key,
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("n_records", T.LongType()),
    ])
    return files.select(F.col(key_col), F.col(text_col)).mapInArrow(_header_batches, schema)
