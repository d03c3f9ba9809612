"""The filter audit against a plain count of every order, document by document."""

import os
import re
from itertools import permutations

import numpy as np
import pytest

from munitab.llm.filter_audit import bit_counts, filter_effects

DOCS, LABELS = "doc_id bigint, text string, source string, n string", "doc_id bigint, quality int, toxic int"


def plain_effects(docs, labels):
    """Rows (part, order, step, counts...) computed one document at a time."""
    marks = {d: (q == 1, t == 1) for d, q, t in labels}
    first = {}
    for d, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", d), d)
    fails = []
    for d, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < d}
        fails.append((source or "", {f for f in failed if failed[f]}, *marks.get(d, (False, False))))
    out = {}
    for part in {p for p, *_ in fails}:
        own = [f for f in fails if f[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                failing = sum(letter in f[1] for f in own)
                total[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(f[1] == {letter} for f in own),
                    sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return sorted((*k, *v) for k, v in out.items())


def test_bits_are_counted_with_their_multiples():
    rng = np.random.default_rng(3)
    words, times = rng.integers(0, 1 << 32, 1000, dtype=np.uint32), rng.integers(0, 50, 1000)
    times[0] = 1 << 40
    want = [int(times[(words >> np.uint32(b)) & 1 == 1].sum()) for b in range(32)]
    assert bit_counts(words, times).tolist() == want
    assert not bit_counts(words[:0], times[:0]).any()


def test_odd_rows_count_as_in_a_plain_audit(spark):
    long = " ".join(f"w{i}" for i in range(250))
    docs = [(5, long, "a", "x"), (3, long, "b", "x"), (9, long, None, "x"), (4, "A B", "", "x"), (6, None, "a", "x"),
            (7, "", "a", "x"), (8, "w " * 300, "b", "x"), (10, f" {long} $ ", "b", "x"), (11, "a b\x1cc\x85", "a", "x"),
            (3, long, "b", "x"), (12, "É" * 30 + "A", "a", "x")]
    labels = [(5, 1, 0), (9, 1, 1), (8, 0, 1), (4, None, 1), (99, 1, 1)]
    found = filter_effects(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    assert sorted(map(tuple, found.collect())) == plain_effects(docs, labels)
    empty = filter_effects(spark.createDataFrame([], DOCS), spark.createDataFrame(labels, LABELS))
    assert empty.count() == 0
    unnamed = [(None, "x", "a", ""), (None, "x", "a", "")]
    rows = filter_effects(spark.createDataFrame(unnamed, DOCS), spark.createDataFrame([], LABELS)).collect()
    assert {(r.step, r.removed) for r in rows if r.filter_order == "EABCD"} == {(1, 0), (2, 2), (3, 0), (4, 0), (5, 0)}


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_tables_count_as_in_a_plain_audit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text", "source")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality", "toxic")
    assert sorted(map(tuple, filter_effects(docs, labels).collect())) == plain_effects(docs.collect(), labels.collect())
