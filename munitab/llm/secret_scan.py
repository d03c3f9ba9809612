"""Secrets in texts: fixed patterns, and random strings told by two character models.

Everything runs as DataFrame expressions.  Two first-order Markov models, one of
random strings and one of ordinary identifiers, are learnt from the corpus
itself: what the fixed patterns find are samples of the first, all other long
runs of letters, digits and signs are samples of the second.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab.session import checkpointing

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
# Runs that are long enough: 18 characters with the prefix, and 16.
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
# Runs that the models judge, unless ACCESS or HEX already match in them.
RUN = "[A-Za-z0-9+/_-]{16,}={0,2}"
KINDS = ("assign", "access", "hex", "random")
# Odds against a run being random before its characters are seen.
ODDS = 1e6
# Weight of the characters' overall shares beside what was seen after one of them.
PRIOR = 4.0
# Characters of which runs consist; by half, the random model takes them as equally likely,
# for not every kind of key occurs among the samples.
SIGNS = 65
CODES = 128
SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def running_sum(sizes: Column) -> Column:
    """Sums of all values of an array before each of its places, beginning with 0.

    Blocks of about the square root of the length are summed on their own and
    then shifted, so that an array of a million values stays cheap.  ``sizes``
    should be a stored column: it is read in every block.
    """
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("bigint")),
                           lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)))

    width = F.ceil(F.sqrt(F.size(sizes))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(sizes), width), lambda at: sums(F.slice(sizes, at, width)))
    before = F.slice(sums(F.transform(blocks, lambda b: F.element_at(b, -1))), 1,
                     F.ceil(F.size(sizes) / width).cast("int"))
    shifted = F.zip_with(blocks, before, lambda b, shift: F.transform(F.slice(b, 1, F.size(b) - 1),
                                                                      lambda s: s + shift))
    return F.when(F.size(sizes) > 0, F.flatten(shifted)).otherwise(F.array().cast("array<bigint>"))


def with_spans(docs: DataFrame, pattern: str, kind: str) -> DataFrame:
    """Add column ``kind``: the places of all matches of ``pattern`` in ``text``, in code points.

    Matches are taken from left to right without overlap.  The texts between them
    give their places.
    """
    found, between = F.col("_found"), F.col("_between")
    number = F.lit(KINDS.index(kind))
    hit = F.col("text").rlike(pattern)
    return (docs.withColumn("_found", F.when(hit, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
                            .otherwise(F.array().cast("array<string>")))
            .withColumn("_between", F.when(hit, F.transform(F.split("text", pattern, -1), F.length)))
            .withColumn("_steps", F.when(F.size(found) > 0, F.zip_with(
                found, F.slice(between, 2, F.size(found)),
                lambda match, gap: (F.length(match) + gap).cast("bigint"))).otherwise(F.array().cast("array<bigint>")))
            .withColumn("_starts", running_sum(F.col("_steps")))
            .withColumn(kind, F.zip_with(found, "_starts", lambda match, start: F.struct(
                (start + between[0]).alias("start"), number.alias("kind"),
                (start + between[0] + F.length(match)).alias("end"), match.alias("value"))).cast(SPAN))
            .drop("_found", "_between", "_steps", "_starts"))


def _pairs(value: Column) -> Column:
    """For each character but the first: its code, after the code of the one before times ``CODES``."""
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.zip_with(F.slice(codes, 1, F.length(value) - 1), F.slice(codes, 2, F.length(value) - 1),
                      lambda a, b: a * CODES + b)


def learn_ratios(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every character after every other.

    Distinct runs are counted, so copies of a document do not weigh more.  The
    table has ``CODES`` squared entries however large the corpus is.
    """
    text = F.coalesce("text", F.lit(""))
    runs = (docs.select(F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("value")).distinct()
            .withColumn("random", F.col("value").rlike(f"{ACCESS}|{HEX}")))
    counts = (runs.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("pair")
              .agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary")).collect())
    seen = np.zeros((2, CODES, CODES))
    for r in counts:
        seen[:, r["pair"] // CODES, r["pair"] % CODES] = r["random"], r["ordinary"]
    single = seen.sum(axis=1, keepdims=True)
    single = (single + PRIOR / SIGNS) / (single.sum(axis=2, keepdims=True) + PRIOR)
    random, ordinary = (seen + PRIOR * single) / (seen.sum(axis=2, keepdims=True) + PRIOR)
    return np.log((random + 1 / SIGNS) / 2 / ordinary).ravel().tolist()


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """(doc_id, spans) for every whole text: spans of (start, kind, end, value) in order.

    Kinds are numbered as in ``KINDS``; places count code points from 0, the end
    exclusive.  ``assign`` is a value given to a name such as ``password``,
    ``access`` and ``hex`` are fixed forms of keys, ``random`` is any other run
    whose characters are more likely random by ``ODDS``.  Null and empty texts
    have no spans; repeated rows are scanned each.
    """
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in zip(KINDS, (ASSIGNED, ACCESS, HEX, RUN)):
        rows = with_spans(rows, pattern, kind)

    def likely(run: Column) -> Column:
        total = F.aggregate(_pairs(run["value"]), F.lit(0.0), lambda s, pair: s + table[pair])
        return ~run["value"].rlike(f"{ACCESS}|{HEX}") & (total > math.log(ODDS))

    given = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= ASSIGNED_CHARS)
    return rows.select("doc_id", F.array_sort(F.concat(given, "access", "hex", F.filter("random", likely)))
                       .alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by fixed pattern, their digest, and all spans as text."""
    checkpointing(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(docs, learn_ratios(docs))
    spans = F.col("spans")
    counts = [_count(spans, k).alias(f"n_{KINDS[k]}") for k in range(3)]
    base = F.filter(spans, lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))
