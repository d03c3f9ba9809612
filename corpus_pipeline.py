"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept.  ``run`` stores every stage's result in the shared work folder
and reads it back for the next, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab.llm.languages import UNDETERMINED, identify_languages, learn_languages
from munitab.llm.leaks import find_leaks
from munitab.llm.minhash import near_duplicates
from munitab.llm.packing import pack, token_pieces
from munitab.llm.tokens import tokenizer_file
from munitab.llm.toxicity import toxic_scores
from munitab.session import fresh_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not in ``rejected``; null ids stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not read as abusive, learnt from the labels table."""
    scores = toxic_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _without(docs, scores.where("predicted = 1"))


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language the corpus knows: texts without any letters go."""
    found = identify_languages(docs, learn_languages(docs))
    return _without(docs, found.where(found["lang_pred"] == UNDETERMINED))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and one of equal rows with the same id."""
    groups = near_duplicates(docs).checkpoint()
    once = _without(docs, groups.where("not kept"))
    repeated = (groups.where("kept and doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("doc_id").checkpoint())
    if repeated.isEmpty():
        return once
    firsts = once.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return _without(once, repeated).union(firsts)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1,024 tokens."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    root = fresh_path(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
