"""Equal-width bin edges and histograms of one numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from munitab import catalog
from munitab.session import checkpointing


def _check_bins(bins: int) -> int:
    if not isinstance(bins, int) or not 1 <= bins <= catalog.MAX_BINS:
        raise ValueError(f"bins must be an integer from 1 to {catalog.MAX_BINS}, got {bins!r}")
    return bins


def _finite(df: DataFrame, col: str) -> DataFrame:
    x = F.col(col).cast("double")
    return (df.select(x.alias("x"))
            .where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))))


def _bounds(values: DataFrame):
    """Global (min, max, count) of the finite values: one aggregate row."""
    row = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                     F.count("x").alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def _edges(spark, lo: float, hi: float, bins: int) -> DataFrame:
    width = (hi - lo) / bins
    edge_no = F.col("id").cast("int")
    edge = F.when(edge_no == bins, F.lit(hi)).otherwise(F.lit(lo) + edge_no * F.lit(width))
    return spark.range(0, bins + 1).select(edge_no.alias("edge_no"), edge.cast("double").alias("edge"))


_EDGE_SCHEMA = T.StructType([T.StructField("edge_no", T.IntegerType()),
                             T.StructField("edge", T.DoubleType())])
_HIST_SCHEMA = T.StructType([T.StructField("bin", T.IntegerType()),
                             T.StructField("lower", T.DoubleType()),
                             T.StructField("upper", T.DoubleType()),
                             T.StructField("n", T.LongType())])


def equal_width_breaks(df: DataFrame, col: str, bins: int = catalog.DEFAULT_BINS) -> DataFrame:
    """(edge_no, edge): bins + 1 evenly spaced edges from min to max of ``col``.

    Null, NaN and infinite values are ignored; no values give no rows.
    """
    _check_bins(bins)
    spark = df.sparkSession
    lo, hi, n = _bounds(_finite(df, col))
    if not n:
        return spark.createDataFrame([], _EDGE_SCHEMA)
    return _edges(spark, lo, hi, bins)


def histogram(df: DataFrame, col: str, bins: int = catalog.DEFAULT_BINS,
              checkpoint_input: bool = True) -> DataFrame:
    """(bin, lower, upper, n): counts in right-closed equal-width bins.

    The lowest edge belongs to bin 1 and empty bins are listed with n = 0.
    A value within a relative 1e-7 of a bin's width above an edge stays in
    the lower bin.  When every value is equal there is one bin.  The global
    bounds are one aggregate; the counting is a map-side combined group-by
    with at most ``bins`` groups.
    """
    _check_bins(bins)
    spark = df.sparkSession
    # The bounds and the counts both need the values: unless the input is a
    # plain scan, store them once in the shared checkpoint folder rather than
    # computing the input twice.
    values = _finite(df, col)
    if checkpoint_input:
        checkpointing(spark)
        values = values.checkpoint()
    lo, hi, n = _bounds(values)
    if not n:
        return spark.createDataFrame([], _HIST_SCHEMA)
    if lo == hi:
        return spark.createDataFrame([(1, float(lo), float(hi), int(n))], _HIST_SCHEMA)
    width = (hi - lo) / bins
    raw = F.ceil((F.col("x") - F.lit(lo)) / F.lit(width) - F.lit(catalog.BIN_EDGE_TOLERANCE))
    bin_no = F.greatest(F.lit(1), F.least(F.lit(bins), raw)).cast("int")
    counts = values.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = _edges(spark, lo, hi, bins)
    lower = edges.select((F.col("edge_no") + 1).alias("bin"), F.col("edge").alias("lower"))
    upper = edges.select(F.col("edge_no").alias("bin"), F.col("edge").alias("upper"))
    frame = lower.join(upper, "bin").where(F.col("bin").between(1, bins))
    return (F.broadcast(frame).join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
