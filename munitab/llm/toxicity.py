"""Toxic texts: disguised words are restored first, then all words are scored.

Writers hide words behind digits and signs (``1d10t``), blanks (``i d i o t``) and
repeated letters.  Each such spelling is a lattice of letters it may stand for;
the most likely path under a character model of the corpus is the word meant.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab.llm.batches import text_slices
from munitab.llm.minhash import (band_keys, least_equal, set_print, shingle_sets, signature, sketch,
                                 verified)
from munitab.session import checkpointing

# Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
# Cost of reading a sign as a letter, and of dropping one of several equal letters.
SWAP_COST, DROP_COST = 0.5, 0.2
# Lengths of the word starts that the score knows besides whole words.
STARTS = (4, 5, 6)
MIN_SCORE = 0.3
# Standard errors by which a word must be worse than chance would make it: of
# hundreds of thousands of rare words some stand in toxic texts only by accident.
CAUTION = 3.0
# Bands of sketch values by which likely copies of a training text are found, and
# values in each: a copy at the limit of similarity shares none once in 2,000 cases.
BANDS, ROWS = 20, 4
# Texts of each label that are learnt from, about; with 16 bytes for each, every
# executor can hold which they are.
TRAINED = 200_000
# Words that one task counts before it passes them on.
HELD = 500_000
# Bits of the table by which clean texts leave out most words that no toxic text has.
SEEN_BITS = 23
# Letters are told apart in this many classes; class 0 is everything else.
SIGNS = 64

_WORD = re.compile(r"[^\W\d_]+")
# Single signs with something between them; letters around digits or signs; a letter thrice.
_SPACED = re.compile(r"(?<!\w)[^\W_](?:[ ._*-][^\W_]){2,}(?!\w)")
_SIGNED = re.compile(r"[0-9@$]*[^\W\d_][\w@$!|+]*[^\W_]")
_THRICE = re.compile(r"[^\W\d_]*?([^\W\d_])\1\1[^\W\d_]*")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_EDGES = ".,;:!?()[]\"'*%&-"
_CODES = np.array([c - 96 if 97 <= c <= 122 else 27 + c % 37 if c > 191 and c not in (215, 247) else 0
                   for c in range(256)], np.int64)


def _codes(text: str) -> np.ndarray:
    return _CODES[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter triples, one row for each that occurs in this task."""
    total = np.zeros(SIGNS ** 3, np.int64)
    for _, texts in text_slices(batches):
        codes = _codes("  ".join(t.lower() for t in texts if t) + "  ")
        total += np.bincount((codes[:-2] * SIGNS + codes[1:-1]) * SIGNS + codes[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])


class Restorer:
    """Finds the letters that a disguised word most likely stands for."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(SIGNS, SIGNS, SIGNS)
        pairs = counts.sum(axis=0)
        second = (pairs + 0.5) / (pairs + 0.5).sum(axis=1, keepdims=True)
        third = (counts + 5 * second[None]) / (counts.sum(axis=2, keepdims=True) + 5)
        self.cost = -np.log(third)
        self.known: dict[str, str] = {}

    def _step(self, before: str, letter: str) -> float:
        a, b, c = _codes(f"  {before}"[-2:] + letter)
        return float(self.cost[a, b, c])

    def restore(self, spelling: str) -> str:
        """The best path through the lattice of ``spelling`` (lower case)."""
        if spelling in self.known:
            return self.known[spelling]
        signs = [s for s in spelling if s not in " ._*-"]
        # The two last letters are all the model looks back on: one best path for each.
        paths: dict[str, tuple[float, str]] = {"": (0.0, "")}
        for sign in signs:
            nexts: dict[str, tuple[float, str]] = {}
            letters = LOOKALIKES.get(sign, sign)
            for cost, word in paths.values():
                options = [(cost + SWAP_COST * (letter != sign) + self._step(word, letter), word + letter)
                           for letter in letters]
                if word and word[-1] in letters:
                    options.append((cost + DROP_COST, word))
                for option in options:
                    key = option[1][-2:]
                    if key not in nexts or option < nexts[key]:
                        nexts[key] = option
            paths = nexts
        best = min((cost + self._step(word, " "), word) for cost, word in paths.values())[1]
        if len(self.known) < 200_000:
            self.known[spelling] = best
        return best

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a text in lower case, disguised ones also as restored."""
        if not text:
            return set()
        lower = text.lower()
        tokens = lower.split()
        distinct = set(tokens)
        plain = " ".join(distinct)
        spellings = set()
        for token in distinct:
            if not token.isalpha() and not (core := token.strip(_EDGES)).isalpha() and core:
                spellings.update(m[0] for m in _SPACED.finditer(core))
                spellings.update(m[0] for m in _SIGNED.finditer(core) if not m[0].isalpha())
        if _TRIPLE.search(plain):
            spellings.update(m[0] for m in _THRICE.finditer(plain))
        if sum(len(t) == 1 for t in tokens) > 2:
            spellings.update(m[0] for m in _SPACED.finditer(lower))
        return set(_WORD.findall(plain)).union(map(self.restore, spellings))


def _marks(word: str) -> tuple[str, ...]:
    """A word and its starts, marked as such."""
    return (word, *(word[:n] + "*" for n in STARTS if len(word) > n))


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each triple of letters occurs in all texts; the table's size is fixed."""
    rows = (docs.select("doc_id", "text").mapInArrow(_triples, "triple bigint, n bigint")
            .groupBy("triple").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(SIGNS ** 3)
    for r in rows:
        counts[r["triple"]] = r["n"]
    return counts


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for labels, texts in text_slices(batches, "label"):
            sets = list(shingle_sets(texts))
            values = [sketch(s, BANDS * ROWS) if len(s) else np.empty(0, np.uint64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x["doc_id"] for x in labels], pa.int64()), pa.array([x["toxic"] for x in labels], pa.int32()),
                 pa.array(map(set_print, sets), pa.binary()),
                 pa.array([band_keys(v, BANDS) if len(v) else [] for v in values], pa.list_(pa.int64())),
                 pa.array(map(signature, values), pa.binary())], ["doc_id", "toxic", "print", "bands", "signature"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures, ``x`` and ``y``, agree as those of near copies do."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
                for c in ("x", "y"))
        keep = np.count_nonzero(x == y, axis=1) >= least_equal(BANDS * ROWS)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def without_copies(labelled: DataFrame) -> DataFrame:
    """Training texts without copies and near copies of the same label.

    A toxic text with hundreds of copies would make each of its words look
    toxic.  A text goes only if its full shingle set equals, or is as similar as
    near duplicates are to, that of a text of its label with a smaller doc_id;
    texts that merely share a passage stay.  Full sets are read only for pairs
    whose short signatures agree well enough.  Training texts are of bounded
    number, so their ids go to where the texts are read, not the other way.
    """
    checkpointing(labelled.sparkSession)
    rows = (labelled.select(F.struct("doc_id", F.col("toxic").cast("int").alias("toxic")).alias("label"), "text")
            .mapInArrow(_banded, "doc_id bigint, toxic int, print binary, bands array<bigint>, signature binary"))
    distinct = (rows.groupBy("toxic", "print").agg(F.min(F.struct("doc_id", "bands", "signature")).alias("first"))
                .select("toxic", "first.*").checkpoint())
    banded = distinct.select("toxic", "doc_id", F.explode("bands").alias("key"))
    shared = (banded.groupBy("toxic", "key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    signs = distinct.select("doc_id", "signature")
    pairs = (banded.join(shared, ["toxic", "key"]).where("a <> doc_id")
             .select("a", F.col("doc_id").alias("b")).distinct()
             .join(signs.toDF("a", "x"), "a").join(signs.toDF("b", "y"), "b")
             .mapInArrow(_alike, "a bigint, b bigint").checkpoint())
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    copies = verified(pairs, labelled.join(F.broadcast(paired), "doc_id", "left_semi")).select(F.col("b").alias("doc_id"))
    kept = distinct.select("doc_id").join(copies, "doc_id", "left_anti").checkpoint()
    return labelled.join(F.broadcast(kept), "doc_id", "left_semi")


def _cautious_share(bad: Column, n: Column) -> Column:
    """Lower confidence bound of a share, ``bad`` of ``n`` seen; it falls as ``n`` grows."""
    share, z = bad / n, CAUTION
    spread = F.sqrt(share * (1 - share) / n + (z / n) * (z / n) / 4)
    return (share + z * z / (2 * n) - z * spread) / (1 + z * z / n)


def _seen_table(marks: DataFrame) -> np.ndarray:
    """One bit per checksum class, set where some mark falls; its size is fixed."""
    slot = F.shiftright(F.crc32("mark"), 32 - SEEN_BITS)
    rows = (marks.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).collect())
    table = np.zeros(1 << (SEEN_BITS - 6), np.int64)
    for r in rows:
        table[r["at"]] = r["bits"]
    return np.unpackbits(table.astype("<i8").view(np.uint8), bitorder="little").view(bool)


def mark_counts(texts: DataFrame, counts: np.ndarray, seen: np.ndarray | None = None) -> DataFrame:
    """(mark, n): the number of texts that contain each word or word start.

    With ``seen``, marks whose bit is not set are left out.
    """
    packed = None if seen is None else np.packbits(seen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, found = Restorer(counts), {}
        wanted = None if packed is None else np.unpackbits(packed).view(bool)

        def rows() -> pa.RecordBatch:
            kept = found if wanted is None else {
                m: n for m, n in found.items() if wanted[zlib.crc32(m.encode()) >> (32 - SEEN_BITS)]}
            return pa.RecordBatch.from_arrays(
                [pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())],
                ["mark", "n"])

        for _, slice_texts in text_slices(batches):
            for text in slice_texts:
                for mark in {m for w in restorer.words(text) for m in _marks(w)}:
                    found[mark] = found.get(mark, 0) + 1
            if len(found) > HELD:
                yield rows()
                found.clear()
        yield rows()

    return (texts.select("doc_id", "text").mapInArrow(count, "mark string, n bigint")
            .groupBy("mark").agg(F.sum("n").alias("n")))


def training_labels(labels: DataFrame, most: int = TRAINED) -> tuple[DataFrame, float]:
    """(labels to learn from, how much rarer clean ones are among them than among all).

    Of each label, about ``most`` are taken by a hash of their doc_id, all if there
    are no more.  Both labels keep their relative weight by the second value.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = {toxic: min(1.0, most / counts.get(toxic, 1)) for toxic in (0, 1)}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return labels.where(place < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])), share[0] / share[1]


def learn_toxicity(labelled: DataFrame, counts: np.ndarray, clean_share: float = 1.0) -> dict[str, float]:
    """Evidence of words and word starts for a toxic text, from (doc_id, text, toxic).

    Evidence is a cautious estimate (a lower confidence bound) of the share of
    toxic texts among those that contain the word.  Every word whose evidence is
    high enough is learnt, however rare it is beside others.  Words that would
    miss the limit even without any clean text are not looked up in clean texts.
    ``clean_share`` tells how much rarer clean texts are here than in the corpus.
    Rows without text or label are ignored.
    """
    labelled = without_copies(labelled.where("text is not null and toxic is not null"))
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    sizes[0] = sizes.get(0, 0) / clean_share
    least = max(2 * sizes.get(1, 0) / max(1, sum(sizes.values())), MIN_SCORE)
    bad = F.col("bad")
    toxic = (mark_counts(labelled.where("toxic = 1"), counts).withColumnRenamed("n", "bad")
             .where(_cautious_share(bad, bad) > least).checkpoint())
    clean = mark_counts(labelled.where("toxic = 0"), counts, _seen_table(toxic))
    rows = (toxic.join(clean, "mark", "left")
            .select("mark", _cautious_share(bad, bad + F.coalesce("n", F.lit(0)) / clean_share).alias("evidence"))
            .where(F.col("evidence") > least).collect())
    return {r["mark"]: r["evidence"] for r in rows}


def score_toxicity(docs: DataFrame, counts: np.ndarray, evidence: dict[str, float]) -> DataFrame:
    """(doc_id, score) for every whole text: the chance that any of its words is meant as abuse.

    Each distinct word counts once with its strongest evidence; empty and null
    texts score 0.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, get = Restorer(counts), evidence.get
        heads = {mark.rstrip("*")[:STARTS[0]] for mark in evidence}
        for doc_ids, texts in text_slices(batches):
            scores = []
            for text in texts:
                clean = 1.0
                for word in restorer.words(text):
                    if word[:STARTS[0]] in heads:
                        clean *= 1 - max(get(m, 0.0) for m in _marks(word))
                scores.append(1 - clean)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def held_out() -> Column:
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxic_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for all documents, learnt from labelled ones."""
    counts = character_counts(docs)
    chosen, clean_share = training_labels(labels.where(~held_out()))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    scored = score_toxicity(docs, counts, learn_toxicity(labelled, counts, clean_share))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document in the documents table."""
    read = spark.read.parquet
    return toxic_scores(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/labels.parquet"))
