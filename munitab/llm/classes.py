"""Classes of equal rows, one of which may hold a large share of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munitab.session import shuffle_partitions


def in_parts(rows: DataFrame, id_col: str, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with their ``part``, parts): classes of rows equal in ``keys``, cut into parts.

    ``parts`` has ``keys``, ``part``, ``first_id`` (the smallest id of the whole
    class) and ``n_equal`` (its rows).  What belongs to a class is joined to
    ``parts`` by ``first_id`` and then to the rows by ``keys`` and ``part``, so no
    task ever holds a whole class.  Rows with a null key match no part.
    """
    width = shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(width)))
    parts = rows.groupBy(*keys, "part").agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("n_equal"))
    whole = parts.groupBy(*keys).agg(F.min("first_id").alias("first_id"), F.sum("n_equal").alias("n_equal"))
    return rows, parts.select(*keys, "part").join(whole, keys)
