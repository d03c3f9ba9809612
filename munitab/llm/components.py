"""Connected components of a link table that may hold very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munitab.session import checkpointing

# Links that one task handles, about; fewer would make more tasks and files than they are worth.
TASK_LINKS = 50_000


def _to_smallest(pairs: DataFrame, above: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour (or itself).

    ``pairs`` has ``u`` and ``v``; with ``above`` only neighbours greater than
    the node move, else all do.  The smallest neighbour is a map-side combined
    aggregate, so a node with millions of links costs one row per task.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = pairs.join(least, "u")
    if above:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))).where("u <> v"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id): the smallest id reachable over ``links`` of columns ``a`` and ``b``.

    Every linked id appears once.  Self-links, repeated and reversed links are
    fine; rows with a null side are ignored.  Large groups shrink to stars in a
    number of steps that grows with the logarithm of their diameter; each step
    is stored in the shared checkpoint folder, so lineage stays short.  The number
    of tasks and files of a step follows the number of links, not the shuffle width.
    """
    checkpointing(links.sparkSession)
    edges = (links.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    state = mark(edges)
    while state[0]:
        tasks = 1 + state[0] // TASK_LINKS
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearer = _to_smallest(both, above=True).coalesce(tasks).distinct().coalesce(tasks)
        edges = _to_smallest(nearer, above=False).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        before, state = state, mark(edges)
        if before == state:
            break
    # every remaining link points from an id to the smallest of its group
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .union(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()))
