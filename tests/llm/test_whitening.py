"""Whitening against numpy's own decompositions, on matrices that are hard to separate too."""

import os

import numpy as np
import pytest

from munitab.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def matrices():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 12))
    turn = np.linalg.qr(base)[0]
    yield "plain", base
    yield "graded", base * 10.0 ** -np.arange(12)
    yield "equal", turn
    yield "two equal groups", turn @ np.diag([3.0] * 5 + [2.0] * 7) @ turn.T
    yield "diagonal", np.diag([2.0, 1, 2, 1, 2, 3, 3, 3, 1, 1, 1, 5])
    yield "low rank", base[:, :4] @ base[:4]
    yield "constant column", base * (np.arange(12) != 3)
    yield "zero", base * 0
    yield "wilkinson", np.linalg.cholesky(np.diag(np.abs(np.arange(-10.0, 11)) + 3) + np.eye(21, k=1) + np.eye(21, k=-1)).T
    yield "large", rng.normal(size=(150, 150))


@pytest.mark.parametrize("name, square", list(matrices()), ids=lambda x: x if isinstance(x, str) else "")
def test_directions_are_singular_vectors(name, square):
    values, vectors = whitening.principal_directions(square, 32)
    want = np.linalg.svd(square, compute_uv=False)
    assert np.allclose(np.sqrt(values), want, rtol=1e-12, atol=1e-13 * want[0])
    assert vectors.shape[1] == min(32, np.linalg.matrix_rank(square, 1e-14 * want[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-9)
    kept = values[:vectors.shape[1]]
    assert np.allclose(square.T @ (square @ vectors), vectors * kept, atol=1e-9 * max(want[0] ** 2, 1e-300))


def check(rows, vectors):
    """Compare result rows with a covariance computed at once from {vec_id: vector}."""
    x = np.floor(64 * np.array([vectors[i] for i in sorted(vectors)], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, turn = np.linalg.eigh(covariance)
    values, turn = values[::-1], turn[:, ::-1]
    plain = (x - sums / n) @ turn[:, :32] / np.sqrt(values[:32])
    place = {v: i for i, v in enumerate(sorted(vectors))}
    found = np.zeros_like(plain)
    for r in rows:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int(((n * x[place[r.vec_id]] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9
    assert len(rows) == plain.size
    assert np.allclose(found * np.sign((found * plain).sum(axis=0)), plain, atol=1e-6)


@pytest.mark.parametrize("tables", ["tiny", "odd", "sf001"])
def test_tables_match_an_eigendecomposition(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = whitening.whitened_embeddings(spark, folder).collect()
    given = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    check(rows, {r.vec_id: r.embedding for r in given
                 if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)})


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 5.0]), (2, None), (3, [nan, 1.0, 1.0]), (4, [inf, 1.0, 1.0]), (5, [None, 1.0, 1.0]), (6, []),
            (7, [2.0, 1.0, 5.0]), (8, [3.0, -3.0, 5.0]), (9, [1.0, 2.0]), (7, [2.0, 1.0, 5.0]), (10, [1e30, 0.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = whitening.whiten(frame).collect()
    assert sorted(r.vec_id for r in found) == [1, 7, 7, 8]
    assert all(len(r.whitened) == 2 and r.n == 4 for r in found)  # the third part is constant
    alone = whitening.whiten(frame.where("vec_id = 1")).collect()
    assert [(r.whitened, int(r.deviation)) for r in alone] == [([], 0)]
    assert whitening.whiten(frame.limit(0)).count() == 0


def test_deviation_is_exact_beyond_64_bits():
    table = np.array([[2 ** 40, 5], [7, 1_000_000]])
    n, sums = 10 ** 9, [10 ** 15 + 1, 3]
    want = [sum((n * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in table]
    assert list(map(int, whitening._spread(table, n, sums))) == want
