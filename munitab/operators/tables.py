"""Generic table operators shared by the pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    where: Column | None = None,
    name: str = "latest",
) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple among rows passing ``where``.

    Written as an aggregate of ``max(struct(order..., carry...))`` so that the
    work is combined map-side before the shuffle: a hot key costs one partial
    row per task instead of all its rows in one task, as a ranking window
    would.  Keys without a qualifying row get a null struct ``name``.
    """
    candidate = F.struct(*[F.col(c) for c in (*order, *carry)])
    if where is not None:
        candidate = F.when(where, candidate)
    return df.groupBy(*keys).agg(F.max(candidate).alias(name))


_KEY = "decimal(38,0)"
_ID_SHIFT = Decimal(2**63)   # maps any bigint id to [0, 2**64)
_ID_SPAN = Decimal(10**20)   # room for the shifted id below the time


def latest_id_per_key(df: DataFrame, keys: Sequence[str], ts_col: str, id_col: str,
                      where: Column | None = None) -> DataFrame:
    """Per key: the greatest (timestamp, id) pair among rows passing ``where``.

    The pair is packed into one ``decimal(38,0)`` (microseconds x 10^20 +
    shifted id), whose order is the pair's order, so ``max`` runs as a hash
    aggregate with map-side partial results; a struct would force a sort-based
    aggregate.  Returns keys, ``ts_col`` and ``id_col`` (null when no row
    qualifies).
    """
    shift, span = F.lit(_ID_SHIFT).cast(_KEY), F.lit(_ID_SPAN).cast(_KEY)
    packed = (F.unix_micros(F.col(ts_col)).cast(_KEY) * span
              + (F.col(id_col).cast(_KEY) + shift)).cast(_KEY)
    if where is not None:
        packed = F.when(where, packed)
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(
        *keys,
        F.timestamp_micros(F.floor(F.col("_best") / span).cast("bigint")).alias(ts_col),
        (F.col("_best") % span - shift).cast("bigint").alias(id_col),
    )


def join_dimension(facts: DataFrame, dim: DataFrame, key: str = "cut_comuna",
                   how: str = "left") -> DataFrame:
    """Equi-join facts to the commune dimension on ``key``.

    Spark chooses the join by the size of the dimension.  A code listed twice in the
    dimension multiplies its facts, as in any relational join.
    """
    return facts.join(dim, on=key, how=how)


def sort_nulls_last(df: DataFrame, *cols: str) -> DataFrame:
    """Global ascending sort, nulls last.  Extra trailing columns of the frame
    serve only to spread a hot leading key over several range partitions."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
