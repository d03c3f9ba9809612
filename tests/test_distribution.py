"""Histogram, breaks and global ranks against brute-force Python versions."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from munitab.operators.categories import level_tables
from munitab.operators.distribution import equal_width_breaks, histogram
from munitab.operators.ranking import global_row_number


def _brute_histogram(values, bins):
    xs = [x for x in values if x is not None and math.isfinite(x)]
    if not xs:
        return []
    lo, hi = min(xs), max(xs)
    if lo == hi:
        return [(1, lo, hi, len(xs))]
    w = (hi - lo) / bins
    counts = [0] * bins
    for x in xs:
        b = max(1, min(bins, math.ceil((x - lo) / w - 1e-7)))
        counts[b - 1] += 1
    edges = [lo + k * w for k in range(bins)] + [hi]
    return [(k + 1, edges[k], edges[k + 1], counts[k]) for k in range(bins)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_values_on_edges(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 2.5, 5.0, 5.1, 10.0)], "v double")
    assert [r.n for r in histogram(df, "v", 2).orderBy("bin").collect()] == [3, 2]


def test_single_value_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,), (float("nan"),)], "v double")
    assert _rows(histogram(df, "v", 5)) == [(1, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,), (float("inf"),)], "v double")
    assert histogram(empty, "v").count() == 0
    assert equal_width_breaks(empty, "v").count() == 0


def test_bins_out_of_range(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    with pytest.raises(ValueError):
        histogram(df, "v", 0)
    with pytest.raises(ValueError):
        histogram(df, "v", 51)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float),
                          st.floats(-1e6, 1e6, allow_nan=False)), max_size=40),
       st.integers(1, 50))
def test_histogram_matches_brute_force(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    got = _rows(histogram(df, "v", bins))
    want = _brute_histogram(values, bins)
    assert [(b, n) for b, _, _, n in got] == [(b, n) for b, _, _, n in want]
    for (_, lo1, hi1, _), (_, lo2, hi2, _) in zip(got, want):
        assert math.isclose(lo1, lo2, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(hi1, hi2, rel_tol=1e-12, abs_tol=1e-9)
    assert sum(r[3] for r in got) == len([v for v in values if v is not None])


def test_breaks(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (None,)], "v double")
    assert _rows(equal_width_breaks(df, "v", 3)) == [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(max_size=4), max_size=60), st.integers(1, 7))
def test_global_row_number_is_a_dense_total_order(spark, words, parts):
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "w string, i int")
    got = [(r.w, r.i, r.rank) for r in global_row_number(df, [F.col("w"), F.col("i")], "rank",
                                                         partitions=parts).collect()]
    want = [(w, i, k + 1) for k, (w, i) in enumerate(sorted(((w, i) for i, w in enumerate(words)),
                                                             key=lambda t: (t[0].encode("utf-8"), t[1])))]
    assert sorted(got, key=lambda t: t[2]) == want


def test_level_tables_sort_by_bytes(spark):
    df = spark.createDataFrame([("b", "Z"), ("a", None), ("é", "a"), ("b", "Z"), (None, "Á")],
                               "x string, y string")
    got = sorted((r.column_name, r.level, r.code) for r in level_tables(df).collect())
    assert got == [("x", "a", 1), ("x", "b", 2), ("x", "é", 3),
                   ("y", "Z", 1), ("y", "a", 2), ("y", "Á", 3)]
