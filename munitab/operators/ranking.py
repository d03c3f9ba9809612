"""Exact global ranks without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
partition.  Here the rows are range-partitioned and sorted by Spark, each row
gets its position inside its partition, and a table of per-partition counts
(one row per partition) turns positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munitab.session import checkpointing

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position (bigint) of each row in the total order ``order``.

    ``order`` must be a total order (break ties with a unique column) for the
    result to be deterministic.  The sorted, numbered rows are stored once in
    the shared checkpoint folder; counts and ranks both come from that copy, so
    they agree whatever Spark recomputes.
    """
    spark = df.sparkSession
    checkpointing(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.shiftright("_mid", _LOCAL_BITS)
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint()
                .withColumn("_part", part)
                .withColumn("_local", F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a running sum over them is tiny
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_mid", "_part", "_local", "_offset"))
