"""Near-duplicate documents by fast similarity sketching, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab.llm.batches import by_group, text_slices
from munitab.llm.classes import in_parts
from munitab.llm.components import connected_components
from munitab.session import checkpointing

SHINGLE = 5
MIN_PERCENT = 75
BANDS, ROWS = 40, 5
# Members of a bucket, and of a component, that one comparison holds at a time.
BLOCK, PART = 4096, 512
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1B54A32D192ED03)


def least_equal(size: int) -> int:
    """Equal ones of ``size`` signature bytes from which a pair is verified.

    That is the similarity asked for, less four standard errors of the estimate.
    """
    share = MIN_PERCENT / 100
    return int(size * share - 4 * (size * share * (1 - share)) ** 0.5)


LIKELY = least_equal(BANDS * ROWS)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str | None], gaps: np.ndarray = BLANKS
                ) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words per text) of lower-cased (A-Z) texts.

    Words are runs of bytes that are not marked in ``gaps``, by default blank,
    tab, line feed, vertical tab, form feed and carriage return.
    """
    raw = b" ".join((t or "").encode().lower() for t in texts) + b" "
    data = np.frombuffer(raw, np.uint8)
    gap = gaps[data]
    edge = np.flatnonzero(np.diff(gap.view(np.int8), prepend=1))
    first, last = edge[0::2], edge[1::2]
    # A word's hash is a polynomial of its bytes: sums of byte * power between its
    # ends, brought to the same power for every place in the text.
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=total[1:])
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    hashes = mixed((total[last] - total[first]) * _powers(inverse, len(data) + 1)[first])
    sizes = np.array([len((t or "").encode()) + 1 for t in texts], np.int64)
    ends = np.searchsorted(first, np.cumsum(sizes))
    return hashes, np.diff(ends, prepend=0)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``SHINGLE`` words in a row.

    A text with fewer words has its whole word sequence as the one shingle; a
    null text or one without words has none.
    """
    words, counts = word_hashes(texts)
    full = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        full = full * _STEP + words[k:k + len(full)]
    full = mixed(full)
    start = 0
    for n in counts.tolist():
        if n >= SHINGLE:
            yield np.unique(full[start:start + n - SHINGLE + 1])
        elif n:
            short = np.uint64(n)
            for w in words[start:start + n]:
                short = short * _STEP + w
            yield mixed(np.array([short]))
        else:
            yield np.empty(0, np.uint64)
        start += n


def sketch(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Similarity sketch of a non-empty set: ``size`` values, each filled for sure.

    In every one of the first ``size`` rounds each item is thrown into one bin
    with a fresh hash, and a bin keeps the smallest value of the earliest round
    that reaches it.  In the next ``size`` rounds round i throws all items into
    bin i, so none stays empty.  Two sets agree in a bin with a probability
    equal to their Jaccard similarity, as closely concentrated as with ``size``
    independent hashes, at the cost of few rounds for sets of usual size.
    """
    out = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    for turn in range(size):
        thrown = mixed(items + np.uint64(turn + 1) * _BASE)
        found = np.full(size, top)
        np.minimum.at(found, (thrown % np.uint64(size)).astype(np.int64), thrown)
        take = empty & (found != top)
        out[take] = found[take]
        empty &= ~take
        if not empty.any():
            return out
    for i in np.flatnonzero(empty).tolist():
        out[i] = mixed(items + np.uint64(size + i + 1) * _BASE).min()
    return out


def band_keys(values: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each of ``bands`` equal parts of a sketch, different for every part."""
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in values.reshape(bands, -1).T:
        key = mixed(key * _STEP + column)
    return key.view(np.int64)


def set_print(items: np.ndarray) -> bytes:
    """128 bits that only equal sets share."""
    return np.stack([items.sum(), mixed(items ^ _BASE).sum()]).tobytes()


def signature(values: np.ndarray) -> bytes:
    """One byte per sketch value: enough to estimate a pair's similarity."""
    return mixed(values).astype(np.uint8).tobytes()


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for doc_ids, texts in text_slices(batches):
            sizes, prints, keys, signs = [], [], [], []
            for items in shingle_sets(texts):
                sizes.append(len(items))
                if len(items):
                    prints.append(set_print(items))
                    values = sketch(items)
                    keys.append(band_keys(values))
                    signs.append(signature(values))
                else:
                    for column in (prints, keys, signs):
                        column.append(None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(signs, pa.binary())],
                ["doc_id", "n_shingles", "print", "bands", "signature"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for doc_ids, texts in text_slices(batches):
            sets = [s.tobytes() for s in shingle_sets(texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(sets, pa.binary())], ["doc_id", "items"])


def _linked(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets of sorted distinct values are similar enough."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= MIN_PERCENT * (len(x) + len(y) - common)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [_linked(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair))
                for pair in zip(batch.column("x"), batch.column("y"))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, items): the full shingle sets of some documents, read from their texts."""
    return (docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text")
            .mapInArrow(_with_sets, "doc_id bigint, items binary"))


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(_similar, "a bigint, b bigint"))


def _likely_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, component, slot): members of a bucket and the parts of other components
    in the same bucket that hold something similar enough by its signature."""
    for group in by_group(batches, ["key", "i", "j"]):
        ids, components, slots, sizes = (
            group.column(c).to_numpy() for c in ("doc_id", "component", "slot", "n_shingles"))
        signs = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8)
        signs = signs.reshape(len(ids), -1)
        names, counts = np.unique(components, return_counts=True)
        found = set()
        for x in np.flatnonzero(components != names[counts.argmax()]).tolist():
            small, large = np.minimum(sizes, sizes[x]), np.maximum(sizes, sizes[x])
            near = ((np.count_nonzero(signs == signs[x], axis=1) >= LIKELY)
                    & (components != components[x]) & (100 * small >= MIN_PERCENT * large))
            found.update((ids[x], c, t) for c, t in zip(components[near], slots[near]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                             ["doc_id", "component", "slot"])


def _first_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each tested document one link into its group of members, if there is any.

    Rows come sorted by group, members (``tested`` false) before tested ones.
    Full sets decide; signatures only choose the order and skip the hopeless.
    """
    current, ids, sets, signs = None, [], [], []
    with np.errstate(over="ignore"):
        for batch in batches:
            links = []
            for component, slot, tested, doc, items in zip(*(
                    batch.column(c).to_pylist()
                    for c in ("component", "slot", "tested", "doc_id", "items"))):
                if (component, slot) != current:
                    current, ids, sets, signs = (component, slot), [], [], []
                items = np.frombuffer(items, np.uint64)
                sign = np.frombuffer(signature(sketch(items)), np.uint8)
                if not tested:
                    ids.append(doc)
                    sets.append(items)
                    signs.append(sign)
                    continue
                if isinstance(signs, list):
                    signs = np.array(signs)
                same = np.count_nonzero(signs == sign, axis=1)
                for i in np.argsort(-same).tolist():
                    if same[i] < LIKELY:
                        break
                    if _linked(items, sets[i]):
                        links.append((min(doc, ids[i]), max(doc, ids[i])))
                        break
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])


def _missing_links(members: DataFrame, links: DataFrame, signs: DataFrame, docs: DataFrame
                   ) -> DataFrame:
    """Links between components that ``links`` leaves apart though their members share a bucket.

    One link joins two components, so a document is held against a whole part
    of another component at once and at most one link comes back: the sets of a
    large group travel once, not once per pair.  Buckets and components are
    handled in parts of about ``BLOCK`` and ``PART`` documents, every part with
    all it shares a bucket with, so no task holds an unbounded group.
    """
    width = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = connected_components(links).checkpoint()
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    placed = (signs.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .join(sizes, "component_id", "left")
              .select("doc_id", "n_shingles", "signature",
                      F.coalesce("component_id", "doc_id").alias("component"),
                      F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).alias("slot")))
    known = members.join(placed.select("doc_id", "component"), "doc_id")
    divided = (known.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                        F.count(F.lit(1)).alias("n"))
               .where("lo <> hi").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    rows = (members.join(divided, "key").join(placed, "doc_id").withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .select("key", "i", "j", "doc_id", "component", "slot", "n_shingles", "signature"))
    tests = (rows.repartition(width, "key", "i", "j").sortWithinPartitions("key", "i", "j")
             .mapInArrow(_likely_groups, "doc_id bigint, component bigint, slot bigint")
             .distinct().checkpoint())
    place = ["component", "slot"]
    involved = (placed.join(tests.select(*place).distinct(), place, "left_semi")
                .select("doc_id", *place, F.lit(False).alias("tested"))
                .union(tests.select("doc_id", *place, F.lit(True))))
    return (involved.join(_sets(docs, involved.select("doc_id").distinct()), "doc_id")
            .repartition(width, *place).sortWithinPartitions(*place, "tested")
            .mapInArrow(_first_links, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for documents (doc_id, text).

    Two documents are linked when their sets of distinct 5-word shingles have a
    Jaccard similarity of 0.75 or more; ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks that one document.  Documents with
    fewer words have one shingle, null texts and texts without words have none
    and stay alone.

    Equal sets collapse first, so copies never meet in pairs.  Sketches of the
    distinct sets are cut into bands; sets that share a band are candidates.
    Two passes find the links without writing out all pairs of a bucket: each
    member with the bucket's smallest id, then each member still apart against
    the other components it shares a bucket with.  All links are confirmed on
    full sets.  A pair at the threshold shares no band once in 50,000 cases, and
    its signature estimate falls four standard errors short as rarely.
    """
    spark = docs.sparkSession
    checkpointing(spark)
    docs = docs.select("doc_id", "text")
    sketched = docs.mapInArrow(
        _sketched, "doc_id bigint, n_shingles bigint, print binary, bands array<bigint>,"
                   " signature binary").checkpoint()
    rows, parts = in_parts(sketched.select("doc_id", "n_shingles", "print"), "doc_id", ["print"])
    parts = parts.select("print", "part", "first_id").checkpoint()
    distinct = sketched.join(parts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    signs = distinct.select("doc_id", "n_shingles", "signature")
    banded = distinct.select("doc_id", F.explode("bands").alias("key"))
    shared = (banded.groupBy("key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("key", "a"))
    members = banded.join(shared, "key").checkpoint()
    star = members.where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    members = members.select("key", "doc_id")
    links = verified(star, docs).checkpoint()
    links = links.union(_missing_links(members, links, signs, docs)).checkpoint()
    groups = connected_components(links).withColumnRenamed("id", "first_id")
    return (rows.join(parts.join(groups, "first_id", "left"), ["print", "part"], "left")
            .withColumn("component_id", F.coalesce("component_id", "first_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("component_id") == F.col("doc_id")).alias("kept")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
