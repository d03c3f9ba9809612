"""Language identification in two steps: the family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab.llm.batches import text_slices
from munitab.session import checkpointing

# Closely related languages by code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro", "gl"),
    "slavic": ("ru", "uk", "bg", "pl", "cs", "sk", "sr", "hr", "sl"),
}
UNDETERMINED = "und"
# Character sequences of three are counted in this many classes.
CLASSES = 2048
# Training texts per language, about.
SAMPLE = 1000
_TRIPLES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def family_of(lang: str) -> str:
    """The family of a language code."""
    return next((f for f, members in FAMILIES.items() if lang in members), lang)


def character_profiles(texts: list[str | None]) -> np.ndarray:
    """One row per text: dampened shares of its hashed character triples, length 1."""
    out = np.zeros((len(texts), CLASSES), np.float32)
    for row, text in zip(out, texts):
        signs = np.frombuffer(f"  {text or ''} ".lower().encode("utf-32-le"), np.uint32)
        triples = sum(signs[k:len(signs) - 2 + k] * _TRIPLES[k] for k in range(3))
        counts = np.bincount((triples ^ (triples >> np.uint32(15))) % np.uint32(CLASSES),
                             minlength=CLASSES)
        row[:] = np.sqrt(counts)
        row /= np.linalg.norm(row)
    return out


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for langs, texts in text_slices(batches, "lang"):
        rows = character_profiles(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs), pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * CLASSES, pa.array(rows.ravel()))],
            ["lang", "profile"])


class LanguageModel:
    """Weights of the family model and of one linear classifier per pair within a family."""

    def __init__(self, families: list[str], members: dict[str, list[str]]):
        self.families, self.members = families, members
        self.family: tuple[np.ndarray, np.ndarray] | None = None
        self.pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = {}

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """(language, score) per text."""
        rows = character_profiles(texts)
        if not self.families:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        chance = np.ones((len(texts), 1))
        if self.family:
            weights, shift = self.family
            raw = rows @ weights.T + shift
            chance = np.exp(raw - raw.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
        langs, score = np.full(len(texts), UNDETERMINED, object), chance.max(axis=1)
        for at, family in enumerate(self.families):
            own = np.flatnonzero(chance.argmax(axis=1) == at)
            names = self.members[family]
            support = np.zeros((len(own), len(names)))
            for a, b in combinations(range(len(names)), 2):
                weights, shift = self.pairs[names[a], names[b]]
                for_b = 1 / (1 + np.exp(-4 * (rows[own] @ weights + shift)))
                support[:, a] += 1 - for_b
                support[:, b] += for_b
            if len(own):
                langs[own] = np.array(names, object)[support.argmax(axis=1)]
                score[own] *= support.max(axis=1) / max(1, len(names) - 1) if len(names) > 1 else 1
        for i, text in enumerate(texts):
            if not any(map(str.isalpha, text or "")):
                langs[i], score[i] = UNDETERMINED, 0.0
        return langs.tolist(), score


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on texts with a language code (text, lang); rows without either are ignored.

    About ``sample`` distinct texts per language are used, chosen by a hash of the
    text, so that training stays small for any corpus; copies of a text count
    once.  Every language keeps at least the text with its smallest hash.
    """
    checkpointing(labelled.sparkSession)
    labelled = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    number = F.xxhash64("text")
    found = labelled.select("lang", number.alias("x")).distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("least")).collect()
    counts = {r["lang"]: r["n"] for r in found}
    members: dict[str, list[str]] = {}
    for lang in sorted(counts):
        members.setdefault(family_of(lang), []).append(lang)
    model = LanguageModel(sorted(members), members)
    if len(counts) < 2:
        return model

    def choice(names: list[str]) -> Column:
        return F.array_position(F.array(*map(F.lit, names)), F.col("lang")) - 1

    steps = 1 << 20
    share = F.element_at(F.array(*(F.lit(min(steps, steps * sample // counts[c] + 1))
                                   for c in sorted(counts))), (choice(sorted(counts)) + 1).cast("int"))
    rows = (labelled.where((F.pmod(number, F.lit(steps)) < share) | number.isin([r["least"] for r in found]))
            .distinct()
            .mapInArrow(_profiled, "lang string, profile array<float>")
            .select("lang", array_to_vector("profile").alias("features")).checkpoint())
    # Every model passes over these few rows dozens of times: one task per core is enough.
    rows = rows.coalesce(labelled.sparkSession.sparkContext.defaultParallelism)
    if len(members) > 1:
        names = [F.when(F.col("lang").isin(members[f]), F.lit(float(i))) for i, f in enumerate(model.families)]
        fit = LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial", standardization=False).fit(
            rows.withColumn("label", F.coalesce(*names)))
        model.family = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
    for langs in members.values():
        for pair in combinations(langs, 2):
            fit = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(
                rows.where(F.col("lang").isin(*pair)).withColumn("label", choice(list(pair)).cast("double")))
            model.pairs[pair] = fit.coefficients.toArray(), fit.intercept
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every text (doc_id, text).

    The whole text decides.  ``score`` lies between 0 and 1; null texts and texts
    without a letter are ``und`` with score 0.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches):
            langs, score = model.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(langs, pa.string()),
                 pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double")


def held_out() -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"),
                                                  "lang_pred", "score")
