"""Large ';'-separated files read by several tasks each.

Quoted fields may hold line breaks, so a task that begins in the middle of a
file cannot know whether its first line begins a record.  A first pass finds,
for every part of a file, in which state it ends if it began outside quotes and
if it began inside them.  Chained from part to part this tells how each begins,
and a second pass splits all parts into records at once.  Only records that
cross from one part into another are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munitab.functions.delimited import records_by_name, split_header
from munitab.operators.delimited import OTHER_COLUMNS

# Bytes of complete records that a task parses at a time.
CHUNK = 4_000_000
_SURVEY = pa.schema([("file_path", pa.string()), ("start", pa.int64()), ("open_if_out", pa.bool_()),
                     ("open_if_in", pa.bool_()), ("n_if_out", pa.int64()), ("n_if_in", pa.int64()),
                     ("header", pa.binary())])
_PIECES = pa.schema([("file_path", pa.string()), ("number", pa.int64()), ("start", pa.int64()), ("text", pa.binary()),
                     ("whole", pa.bool_())])
_FIELD_END = re.compile(rb"[;\r]")
_TO_CLOSING_QUOTE = re.compile(rb'[^"]*+(?:""[^"]*+)*+"')


def open_after(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line that began inside one or outside.

    A quote opens a field only at its start; within it, two quotes are one sign.
    """
    if b'"' not in line:
        return inside
    at = 0
    while True:
        if inside or line[at:at + 1] == b'"':
            closing = _TO_CLOSING_QUOTE.match(line, at if inside else at + 1)
            if not closing:
                return True
            at, inside = closing.end(), False
        end = _FIELD_END.search(line, at)
        if not end:
            return False
        at = end.end()


def _parts(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """(keys, lines) of each part of a file, from lines in their order; they must be read before the next part."""
    rows = (row for b in batches for row in zip(b.column("line").to_pylist(), *(b.column(k).to_pylist() for k in keys)))
    ahead = next(rows, None)
    while ahead:
        part = ahead[1:]

        def lines(part=part) -> Iterator[bytes]:
            nonlocal ahead
            while ahead and ahead[1:] == part:
                yield ahead[0]
                ahead = next(rows, None)

        yield part, lines()


def _surveyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part: state at its end and record starts for both states at its beginning, and the header."""
    for (path, start), lines in _parts(batches, "file_path", "start"):
        states, begun, header, done = [False, True], [0, 0], [], start > 0
        for line in lines:
            for i in (0, 1):
                begun[i] += not states[i]
                states[i] = open_after(line, states[i])
            if not done:
                header.append(line)
                done = not states[0]
        yield pa.RecordBatch.from_pylist([{
            "file_path": path, "start": start, "open_if_out": states[0], "open_if_in": states[1],
            "n_if_out": begun[0], "n_if_in": begun[1], "header": b"\n".join(header)}], _SURVEY)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """State and number of records before every part of a file, from its surveyed parts in order."""
    for batch in batches:
        for row in batch.to_pylist():
            inside, number, out = False, 0, []
            for part in row["parts"]:
                out.append({"file_path": row["file_path"], "start": part["start"], "inside": inside, "before": number})
                number += part["n_if_in" if inside else "n_if_out"]
                inside = part["open_if_in" if inside else "open_if_out"]
            yield pa.RecordBatch.from_pylist(out)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file_path, number, start, text, whole): complete records in chunks, and pieces of cut ones.

    A record is cut where a part of the file ends.  ``number`` counts the records
    of the file before the first one in ``text``.
    """
    def row(lines: list[bytes], number: int, whole: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"file_path": path, "number": number, "start": start,
                                            "text": b"\n".join(lines), "whole": whole}], _PIECES)

    for (path, start, inside, begun), lines in _parts(batches, "file_path", "start", "inside", "before"):
        # Lines kept, how many of them end in a complete record, and the number of the first record.
        kept, complete, size, number, cut = [], 0, 0, begun, inside
        for line in lines:
            begun += not inside
            kept.append(line)
            size += len(line)
            inside = open_after(line, inside)
            if inside:
                continue
            complete = len(kept)
            if cut or size >= CHUNK:
                yield row(kept, number - cut, not cut)
                kept, complete, size, number, cut = [], 0, 0, begun, False
        if kept[:complete]:
            yield row(kept[:complete], number, True)
        if kept[complete:]:
            yield row(kept[complete:], begun - 1, False)


def _records(names: list[str]):
    """Parse texts of records under their file's header, as Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                encoding = "utf-8" if row["is_utf8"] else "latin-1"
                header, text = row["header"].decode(encoding), row["text"].decode(encoding)
                more = [n for n in dict.fromkeys(split_header(header)) if n not in names]
                lines = text if row["number"] == 0 else f"{header}\n{text}"
                found = list(records_by_name(lines, [*names, *more]))
                if found:
                    numbers, values = zip(*found)
                    columns = list(zip(*values))
                    others = [[(n, v) for n, v in zip(more, r[len(names):]) if v is not None] for r in values]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["file_path"]] * len(found)),
                         pa.array([max(row["number"] - 1, 0) + n for n in numbers], pa.int64()),
                         *(pa.array(c, pa.string()) for c in columns[:len(names)]),
                         pa.array(others, pa.map_(pa.string(), pa.string()))],
                        ["file_path", "record_no", *names, OTHER_COLUMNS])

    return run


def read_large_files(spark: SparkSession, folder: str, columns, glob: str = "*") -> DataFrame:
    """(file_path, record_no, one text column per name in ``columns``, other_columns) per record.

    The same records as ``munitab.operators.delimited.file_records`` gives for whole
    files, read from the files below ``folder`` whose names match ``glob``: by
    header name, trimmed, '' and 'NA' null, UTF-8 or else Latin-1.  ``record_no``
    rises along a file; blank records may leave gaps.  One record must fit into a
    task, also one whose quote is never closed.  Of each part of a file (128 MB by
    default) every executor holds one short row.
    """
    names = list(columns)
    lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .text(folder).select(F.col("_metadata.file_path").alias("file_path"),
                                  F.col("_metadata.file_block_start").alias("start"), F.col("value")))
    line = F.col("value").cast("binary").alias("line")
    survey = lines.select("file_path", "start", line).mapInArrow(
        _surveyed, "file_path string, start bigint, open_if_out boolean, open_if_in boolean, n_if_out bigint,"
                   " n_if_in bigint, header binary")
    part = F.struct("start", "open_if_out", "open_if_in", "n_if_out", "n_if_in")
    valid = lines.groupBy("file_path").agg(F.min(F.is_valid_utf8("value")).alias("is_utf8"))
    files = (survey.groupBy("file_path").agg(F.array_sort(F.collect_list(part)).alias("parts"),
                                             F.max(F.when(F.col("start") == 0, F.col("header"))).alias("header"))
             .join(valid, "file_path"))
    starts = files.select("file_path", "parts").mapInArrow(
        _chained, "file_path string, start bigint, inside boolean, before bigint")
    # The lines stay where they are read, in their order.
    pieces = (lines.join(F.broadcast(starts), ["file_path", "start"])
              .select("file_path", "start", "inside", "before", line)
              .mapInArrow(_split, "file_path string, number bigint, start bigint, text binary, whole boolean"))
    joined = (pieces.where("not whole").groupBy("file_path", "number")
              .agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("texts"))
              .select("file_path", "number", F.expr("aggregate(slice(texts, 2, size(texts)), texts[0].text,"
                                                    " (all, t) -> concat(all, X'0A', t.text))").alias("text")))
    texts = pieces.where("whole").select("file_path", "number", "text").union(joined)
    schema = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("record_no", T.LongType()),
                           *(T.StructField(n, T.StringType()) for n in names),
                           T.StructField(OTHER_COLUMNS, T.MapType(T.StringType(), T.StringType()))])
    return (texts.join(F.broadcast(files.select("file_path", "header", "is_utf8")), "file_path")
            .mapInArrow(_records(names), schema))
