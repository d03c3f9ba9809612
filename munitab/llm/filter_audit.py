"""How filters interact: what each removes alone, after others, and in every order.

A document that fails some of five filters survives the subsets of filters that
hold none of those.  There are 32 subsets, so one 32-bit word says which of them
a document survives.  Counting how often each bit is set gives the survivors of
every subset, and from these follow the effects of all 120 orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
# Bit s of word f is set where subset s holds no filter of the failed ones, f.
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & f) for f in range(SUBSETS)], np.uint32)
ORDERS = ["".join(order) for order in permutations(FILTERS)]
BLANKS = " \t\n\x0b\f\r"
LABELS = ("kept", "good", "toxic")


def failed_by_text(docs: DataFrame) -> DataFrame:
    """Add ``failed``: the filters A to D that each whole ``text`` fails, as bits 1, 2, 4 and 8.

    A: fewer than 200 words; B: fewer than half of the words are distinct; C: more
    than 2 % of the characters are capitals A-Z; D: any of ``#$%&*|``.
    """
    # Without blanks at its ends a text splits into its words; an empty one gives
    # one empty word, which fails the same filters as none would.
    rows = docs.withColumn("_words", F.split(F.btrim("text", F.lit(BLANKS)), r"[\x20\x09-\x0D]+"))
    n, distinct = F.size("_words"), F.size(F.array_distinct("_words"))
    tests = (n < 200, 100 * distinct < 50 * n,
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"), F.col("text").rlike("[#$%&*|]"))
    return rows.withColumn("failed", sum(F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests))).drop("_words")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, good, toxic, failed, n): the number of documents by part, labels and failed filters.

    Filter E fails a text that a document with a smaller doc_id has too.  Copies
    collapse before they meet: a text costs one row for each part and label it
    occurs with, however many copies there are.
    """
    text = F.coalesce("text", F.lit(""))
    rows = failed_by_text(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    cell = ["print", "part", "good", "toxic", "failed"]
    found = (rows.select("doc_id", "part", "failed", F.unhex(F.md5("text")).alias("print"))
             .join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
             .groupBy("doc_id", *cell).agg(F.count(F.lit(1)).alias("n")))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    cells = found.groupBy(*cell).agg(F.sum("n").alias("n"), first.alias("first"),
                                     F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("print"))
    passing = F.col("unnamed") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("passing").alias("n")),
                              F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("passing")).alias("n"))))
    return (cells.withColumn("passing", passing).select("part", "good", "toxic", split.alias("x"))
            .select("part", "good", "toxic", "x.*").where("n > 0"))


def bit_counts(words: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each of the 32 bits is set, every word taken ``times`` times.

    Carry-save addition: plane k holds words that count 2**k each.  Three words of
    a plane become one there and one carry in the next plane, for all 32 bits at
    once, until at most two are left to be counted bit by bit.
    """
    out = np.zeros(32, np.int64)
    carried: list[np.ndarray] = []
    k = 0
    while carried or (times >> k).any():
        plane = np.concatenate([words[(times >> k) & 1 == 1], *carried])
        carried = []
        while len(plane) > 2:
            a, b, c = (plane[i * (len(plane) // 3):(i + 1) * (len(plane) // 3)] for i in range(3))
            carried.append((a & b) | ((a ^ b) & c))
            plane = np.concatenate([a ^ b ^ c, plane[3 * len(a):]])
        for word in plane:
            out += ((word >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64) << k
        k += 1
    return out


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, place = np.unique(batch.column("part").to_numpy(zero_copy_only=False), return_inverse=True)
        order = np.argsort(place, kind="stable")
        words = SURVIVED[batch.column("failed").to_numpy()[order]]
        times = batch.column("n").to_numpy()[order]
        chosen = {"kept": np.ones(len(order), bool),
                  **{c: batch.column(c).to_numpy(zero_copy_only=False)[order] for c in ("good", "toxic")}}
        ends = np.cumsum(np.bincount(place, minlength=len(parts)))
        counts = {c: [] for c in LABELS}
        for start, end in zip([0, *ends[:-1]], ends):
            for label in LABELS:
                own = chosen[label][start:end]
                counts[label].append(bit_counts(words[start:end][own], times[start:end][own]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(parts, SUBSETS), pa.string()),
             pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), len(parts))),
             *(pa.array(np.concatenate(counts[c])) for c in LABELS)], ["part", "subset", *LABELS])


def subset_survivors(failures: DataFrame) -> DataFrame:
    """(part, subset, kept, good, toxic): documents that survive each of the 32 filter subsets."""
    return (failures.mapInArrow(_survivors, "part string, subset int, kept bigint, good bigint, toxic bigint")
            .groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in LABELS)))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All steps of all orders for parts given with their survivors by subset."""
    letters = np.array([[FILTERS.index(c) for c in order] for order in ORDERS])
    after = np.cumsum(1 << letters, axis=1).ravel()
    letters = letters.ravel()
    own = 1 << letters
    before, full = after - own, SUBSETS - 1
    for batch in batches:
        for row in batch.to_pylist():
            kept, good, toxic = (np.array([s[c] for s in row["survivors"]]) for c in LABELS)
            removed = kept[before] - kept[after]
            columns = {"kept": kept[after], "removed": removed, "redundant": kept[0] - kept[own] - removed,
                       "unique_fails": kept[full - own] - kept[full], "good_lost": good[before] - good[after],
                       "toxic_lost": toxic[before] - toxic[after],
                       "shapley": np.bincount(letters, removed).astype(np.int64)[letters]}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(after), pa.string()),
                 pa.array(np.repeat(ORDERS, len(FILTERS)), pa.string()),
                 pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))),
                 *map(pa.array, columns.values())], ["part", "filter_order", "step", *columns])


def filter_effects(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters does at every step of all 120 orders, per part of the corpus.

    ``docs`` has doc_id, source (the part; null counts as empty) and text (null
    counts as empty), ``labels`` doc_id, quality and toxic (1 or 0).  ``removed``
    fall at this step, ``redundant`` fail its filter but fell before,
    ``unique_fails`` fail no other filter, ``good_lost`` and ``toxic_lost`` are
    removed ones with that label, ``shapley`` sums a filter's removals over all
    orders.  Repeated rows of the first doc_id of a text all pass filter E, and so
    do rows without a doc_id.  An empty table has no parts.
    """
    per_part = (subset_survivors(failure_counts(docs, labels)).groupBy("part")
                .agg(F.array_sort(F.collect_list(F.struct("subset", *LABELS))).alias("survivors")))
    counts = "kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint"
    return per_part.mapInArrow(_steps, f"part string, filter_order string, step int, {counts}, shapley bigint")


def document_filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter effects over the whole documents table."""
    read = spark.read.parquet
    return filter_effects(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/labels.parquet"))
