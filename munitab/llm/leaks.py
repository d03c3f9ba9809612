"""Benchmark passages in documents, found by spaced-seed hashing and checked word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab.llm.batches import text_slices
from munitab.llm.minhash import mixed, word_hashes

# Word positions that count (1) or may differ (0); wherever WINDOW - MATCHED of WINDOW
# words in line were replaced, one of the masks fits between them.
MASKS = ("110101101", "1011100101", "11001010011", "111010011",
         "11110011", "11100000111", "1101000000111")
# A leak: within WINDOW words in line, at least MATCHED equal.
WINDOW, MATCHED = 16, 12
# Items of this many words up to MATCHED - 1 are found where they stand unchanged;
# shorter ones are phrases that any text may hold.
SHORTEST = 5
# Characters of benchmark text searched for in one pass over the documents.
PART_CHARS = 20_000_000
# Bytes between words: ASCII signs that are neither letters nor digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STEP = np.uint64(0xD1B54A32D192ED03)
_TABLE_BITS = 22


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in lower case of any alphabet, and their number per text."""
    return word_hashes([t.lower() if t else t for t in texts], SIGNS)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the counting positions of ``mask`` at every place it fits."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, len(mask), np.uint64)
    for at, counts in enumerate(mask):
        if counts == "1":
            out = out * _STEP + words[at:at + n]
    return mixed(out)


class _Part:
    """The seeds of some benchmark items, ready to be looked up."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.item_ids = np.array(item_ids, np.int64)
        with np.errstate(over="ignore"):
            self.words, counts = _words(texts)
            ends = np.cumsum(counts)
            self.starts, self.ends = ends - counts, ends
            self.needed = np.minimum(counts, MATCHED)
            self.masks = []
            whole = ["1" * n for n in range(SHORTEST, MATCHED) if (counts == n).any()]
            for mask in (*MASKS, *whole):
                seeds = _seeds(self.words, mask)
                places = np.arange(len(seeds))
                item = np.searchsorted(ends, places, "right")
                inside = item == np.searchsorted(ends, places + len(mask) - 1, "right")
                if mask in whole:
                    inside &= counts[item] == len(mask)
                order = places[inside][np.argsort(seeds[inside])]
                present = np.zeros(1 << _TABLE_BITS, bool)
                present[(seeds[order] >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
                self.masks.append((mask, seeds[order], order, present))

    def find(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[int, dict[int, int]]:
        """Per document (by position) the items it contains, with the words that agree."""
        lines = set()
        for mask, seeds, places, present in self.masks:
            own = _seeds(words, mask)
            maybe = np.flatnonzero(present[(own >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(seeds, own[maybe], side) for side in ("left", "right"))
            for at, a, b in zip(maybe.tolist(), low.tolist(), high.tolist()):
                for place in places[a:b].tolist():
                    lines.add((at - place, int(np.searchsorted(self.ends, place, "right")),
                               int(np.searchsorted(ends, at, "right"))))
        found: dict[int, dict[int, int]] = {}
        for shift, item, doc in lines:
            first = max(self.starts[item], starts[doc] - shift)
            last = min(self.ends[item], ends[doc] - shift)
            needed = self.needed[item]
            if last - first >= needed >= SHORTEST:
                equal = np.cumsum([0, *(self.words[first:last] == words[first + shift:last + shift])])
                wide = min(WINDOW, last - first)
                if (equal[wide:] - equal[:-wide]).max() >= needed:
                    items = found.setdefault(doc, {})
                    number = int(self.item_ids[item])
                    items[number] = max(items.get(number, 0), int(equal[-1]))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_words): benchmark items that documents contain.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  A document
    contains an item when 12 of 16 words in line are equal, letters and digits
    only, so a few replaced words do not hide a passage.  ``n_words`` counts the
    equal words.  Items of 5 to 11 words must stand there whole and unchanged.
    Shorter items, null texts and null item ids find nothing.

    Benchmark texts are small beside the documents: they are held in memory in
    parts of bounded size, and each part is one pass over the documents.
    """
    texts = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // PART_CHARS + 1
    found = None
    for part in range(parts):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        seeds = docs.sparkSession.sparkContext.broadcast(
            ([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            items = _Part(*seeds.value)
            with np.errstate(over="ignore"):
                for doc_ids, texts in text_slices(batches):
                    words, counts = _words(texts)
                    ends = np.cumsum(counts)
                    leaks = [(doc_ids[d], item, n) for d, x in
                             items.find(words, ends - counts, ends).items() for item, n in x.items()]
                    if leaks:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, pa.int64()) for c in zip(*leaks)], ["doc_id", "item_id", "n_words"])

        if rows:
            here = docs.select("doc_id", "text").mapInArrow(
                search, "doc_id bigint, item_id bigint, n_words bigint")
            found = here if found is None else found.union(here)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, n_words bigint")
    return found


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items found in each."""
    read = spark.read.parquet
    leaks = find_leaks(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/benchmark.parquet"))
    return leaks.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                                       F.max("n_words").alias("n_words"))
