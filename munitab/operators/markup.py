"""HTML operators: table grids, links, table detection.

Grid and link extraction run the standard-library parser over Arrow batches
with ``mapInArrow``: one pass per partition, no shuffle, and only the key and
the page text cross into Python.  Table detection, needed for every archived
fetch, stays a JVM regular expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munitab.functions.markup import ATTRIBUTES, first_table_grid, link_hrefs
from munitab.operators.batches import row_slices

GRID_TYPE = T.ArrayType(T.ArrayType(T.StringType()))

# Tokens of an HTML document scanned left to right: a comment, a whole script
# or style element, the start of a <table> tag (captured) or any other tag with
# its attribute values.  Scanning tokens in order means '<table' inside a
# comment, a script, a style or an attribute value is never seen as a table.
_TOKENS = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<script(?=[\s/>]){ATTRIBUTES}>.*?(?:</script(?=[\s/>])[^>]*>|\z)"
    rf"|<style(?=[\s/>]){ATTRIBUTES}>.*?(?:</style(?=[\s/>])[^>]*>|\z)"
    r"|<(table)(?=[\s/>])"
    rf"|</?[a-z]{ATTRIBUTES}>"
)


def has_table(html: Column | str) -> Column:
    """True when the document has a ``<table>`` element outside comments,
    scripts, styles and attribute values (tag names case-insensitive)."""
    h = F.col(html) if isinstance(html, str) else html
    found = F.regexp_extract_all(h, F.lit(_TOKENS), 1)
    return F.exists(found, lambda t: t != F.lit(""))


def _grid_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        n = batch.num_columns
        grids = [first_table_grid(h) for h in batch.column(n - 1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[: n - 1], pa.array(grids, pa.list_(pa.list_(pa.string())))],
            names=[*batch.schema.names[: n - 1], "grid"],
        )


def page_grids(pages: DataFrame, keep=("page_id",), html_col: str = "html") -> DataFrame:
    """(keep..., grid): the first table of each page as rows of trimmed cell texts.

    ``keep`` columns pass through unchanged.  Spans are repeated, rows padded
    with nulls, an all-``<th>`` first row dropped.  A page without a table has
    an empty grid.
    """
    kept = pages.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("grid", GRID_TYPE)])
    return pages.select(*keep, F.col(html_col)).mapInArrow(_grid_batches, schema)


def grid_rows(grids: DataFrame) -> DataFrame:
    """(page_id, row_no, cells): one row per grid row, row_no from 1."""
    return (grids.select("page_id", F.posexplode("grid").alias("pos", "cells"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("row_no"), "cells"))


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        n = batch.num_columns
        links = [link_hrefs(h) for h in batch.column(n - 1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[: n - 1], pa.array(links, pa.list_(pa.string()))],
            names=[*batch.schema.names[: n - 1], "hrefs"],
        )


def page_links(pages: DataFrame, keep=("page_id",), html_col: str = "html") -> DataFrame:
    """(keep..., link_no, href): every ``<a href>`` of every page, in document order.

    ``keep`` columns pass through unchanged.  Entities in the attribute are
    decoded; nothing else is changed.  Pages with null html yield nothing.
    """
    schema = T.StructType([*pages.select(*keep).schema.fields,
                           T.StructField("hrefs", T.ArrayType(T.StringType()))])
    hrefs = (pages.where(F.col(html_col).isNotNull()).select(*keep, html_col)
             .mapInArrow(_link_batches, schema))
    return (hrefs.select(*keep, F.posexplode("hrefs").alias("pos", "href"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("link_no"), "href"))
