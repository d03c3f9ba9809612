"""Near-duplicate embeddings by p-stable hashing with exact cosine checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab.llm.batches import by_group
from munitab.llm.classes import in_parts
from munitab.llm.components import connected_components
from munitab.session import checkpointing

MIN_COSINE = 0.93
TABLES, PROJECTIONS, WIDTH = 24, 6, 1.5
# Vectors of one bucket or component that a comparison holds on each side.
BLOCK = 1024


def _unit(rows: list[bytes]) -> np.ndarray:
    """Vectors of equal dimension, scaled to length 1 in double precision."""
    table = np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as bytes with one bucket key per hash table."""
    planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        by_size: dict[int, list[tuple]] = {}
        for vec_id, vector, label in zip(*(batch.column(i) for i in range(3))):
            values = vector.values if vector.is_valid else None
            if values is None or not len(values) or values.null_count or not label.is_valid:
                continue
            raw = values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(raw).all() and raw.any():
                by_size.setdefault(len(raw), []).append((vec_id.as_py(), label.as_py(), raw.tobytes()))
        for size, rows in by_size.items():
            if size not in planes:
                random = np.random.default_rng(size)
                planes[size] = (random.normal(size=(size, TABLES * PROJECTIONS)),
                                random.uniform(0, WIDTH, TABLES * PROJECTIONS))
            normals, shifts = planes[size]
            vec_ids, labels, raws = zip(*rows)
            cells = np.floor((_unit(list(raws)) @ normals + shifts) / WIDTH).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(vec_ids, pa.int64()), pa.array(labels, pa.string()),
                 pa.array(raws, pa.binary()),
                 pa.array(list(cells.reshape(len(rows), TABLES, PROJECTIONS).tolist()),
                          pa.list_(pa.list_(pa.int64())))],
                ["vec_id", "label", "vector", "cells"])


def _blocks(batches: Iterator[pa.RecordBatch]
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Per pair of blocks: ids, copies of each, whether it stands in block ``i``, links, one block only."""
    for group in by_group(batches, ["key", "i", "j"]):
        ids, own = group.column("vec_id").to_numpy(), group.column("own").to_numpy()
        unit = _unit(group.column("vector").to_pylist())
        linked = unit @ unit.T >= MIN_COSINE
        np.fill_diagonal(linked, False)
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        yield ids, group.column("n_equal").to_numpy(), own == i, linked, i == j


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector with the smallest id it reaches over links inside one comparison."""
    for ids, _, _, linked, _ in _blocks(batches):
        order = np.argsort(ids)
        ids, linked = ids[order], linked[np.ix_(order, order)]
        np.fill_diagonal(linked, True)
        root = np.arange(len(ids), dtype=np.int32)
        while True:
            least = np.where(linked, root, len(ids)).min(axis=1)
            if (least == root).all():
                break
            root = least
        moved = root != np.arange(len(ids))
        if moved.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[root[moved]]), pa.array(ids[moved])],
                                             ["a", "b"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many vectors of the other block (or its own, if there is one) each links to."""
    for ids, copies, first, linked, alone in _blocks(batches):
        if not alone:
            linked &= first[:, None] != first[None, :]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ copies, pa.int64())],
                                         ["vec_id", "n"])


def _compared(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Members (key, vec_id) of shared keys with their vectors, dealt to pairs of blocks."""
    width = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    return (members.join(shared, "key").join(vectors.select("vec_id", "vector", "n_equal"), "vec_id")
            .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    "own", "vec_id", "vector", "n_equal")
            .repartition(width, "key", "i", "j").sortWithinPartitions("key", "i", "j"))


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for vectors (vec_id, embedding, label).

    Vectors of equal label and dimension are linked at a cosine of 0.93 or more.
    ``n_links`` counts a vector's direct links, ``component_id`` is the smallest
    vec_id reachable and ``kept`` marks that vector.  Null and zero vectors,
    vectors with null or non-finite parts and null labels link with nothing.

    Rows that repeat a vec_id with an equal vector and label count as one vector.

    Equal vectors collapse to the one with the smallest id, so copies are never
    compared.  Unit vectors are projected on random directions and cut into
    cells; vectors in the same cells of one of the hash tables are compared
    exactly.  A pair at the threshold is missed by all tables about once in
    1,500 cases.  Links lie inside components, so they are counted there, block
    against block, and no table of pairs is ever written.
    """
    checkpointing(embeddings.sparkSession)
    found = (embeddings.select("vec_id", "embedding", F.col("label").cast("string"))
             .mapInArrow(_hashed, "vec_id bigint, label string, vector binary,"
                                  " cells array<array<bigint>>")
             .withColumn("print", F.sha2("vector", 256)).checkpoint())
    equal = ["label", "print"]
    rows, parts = in_parts(found.select("vec_id", *equal).distinct(), "vec_id", equal)
    parts = parts.checkpoint()
    first = parts.select(F.col("first_id").alias("vec_id"), *equal, "n_equal").distinct()
    distinct = found.join(first, ["vec_id", *equal]).dropDuplicates(["vec_id", *equal]).checkpoint()
    members = (distinct.select("vec_id", "label", F.octet_length("vector").alias("size"),
                               F.posexplode("cells").alias("table", "cell"))
               .select(F.xxhash64("label", "size", "table", "cell").alias("key"), "vec_id"))
    groups = connected_components(
        _compared(members, distinct).mapInArrow(_joined, "a bigint, b bigint")).checkpoint()
    counts = (_compared(groups.select(F.col("component_id").alias("key"), F.col("id").alias("vec_id")),
                        distinct)
              .mapInArrow(_counted, "vec_id bigint, n bigint")
              .groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n").alias("n")))
    known = (parts.join(counts, "first_id", "left")
             .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select(*equal, "part", (F.coalesce("n", F.lit(0)) + F.col("n_equal") - 1).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    linked = (rows.join(known, [*equal, "part"]).groupBy("vec_id")
              .agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    return (embeddings.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole embeddings table."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
