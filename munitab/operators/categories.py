"""Categorical level tables for text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munitab.operators.ranking import global_row_number


def level_tables(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, level, code): sorted distinct levels of each text column.

    Levels are ordered by their UTF-8 bytes (Spark's binary string order) and
    coded from 1 per column; null is no level.  Distinct levels come from a
    map-side combined aggregate; codes come from one distributed global rank
    minus the rank where each column's levels start.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns
    ])).alias("kv")).select("kv.column_name", "kv.level")
    levels = stacked.where(F.col("level").isNotNull()).distinct()
    ranked = global_row_number(levels, [F.col("column_name"), F.col("level")], "_rank")
    starts = ranked.groupBy("column_name").agg(F.min("_rank").alias("_start"))
    return (ranked.join(F.broadcast(starts), "column_name")
            .select("column_name", "level", (F.col("_rank") - F.col("_start") + 1).cast("int").alias("code")))
