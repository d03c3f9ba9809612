"""Removing repeated rows of a wide table without moving its wide columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munitab.session import checkpointing

# Rows to leave out that every executor may hold (about 100 MB); a longer list is
# joined as Spark sees fit.
MOST_HELD = 500_000


def without_copies(table: DataFrame, key: str, most_held: int = MOST_HELD) -> DataFrame:
    """The rows of ``table``, a plain Parquet scan, with one row for each value of ``key``.

    Rows equal in ``key`` must be copies.  They are found on the key and each row's
    address alone, which the scan knows: its file and its place there.  The first
    address of a key stays.  Only the addresses of the others are sent to where the
    table is read, so that no other column is shuffled.  Rows without a key all stay.
    """
    checkpointing(table.sparkSession)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    places = table.select(key, place.alias("place"))
    repeated = (places.groupBy(key).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    others = places.join(repeated, key).where("place <> first").select("place.file", "place.row").checkpoint()
    rows = table.select("*", place.alias("_place"))
    left_out = F.broadcast(others) if others.count() <= most_held else others
    return rows.join(left_out, (F.col("_place.file") == F.col("file")) & (F.col("_place.row") == F.col("row")),
                     "left_anti").drop("_place")
