"""Whitening of embeddings: uncorrelated components of unit variance.

The centred rows are never multiplied with each other.  Every task reduces its
rows to a small triangle by QR steps, the triangles are reduced in turn, and the
singular values of the last one are found on its bidiagonal form.  So small
components keep their accuracy, which a covariance matrix would lose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
# Vectors are read as whole steps of 1/64, shifted to be positive.
STEPS, SHIFT = 64, 1_000_000
# Steps beyond this are held at it.
LIMIT = 2.0 ** 40
BLOCK = 4096
EPS = np.finfo(float).eps


# ------------------------------------------------------------------ small matrices

def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, v): ``square`` is U B vᵀ with diagonal ``a`` and ``b`` above it, by Householder steps."""
    work = np.array(square, float)
    size = len(work)
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection leaves of ``x`` its first entry only, or zeros."""
        out = x.copy()
        out[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(out)
        return out / length if length else out

    for k in range(size):
        u = mirror(work[k:, k])
        work[k:, k:] -= 2 * np.outer(u, u @ work[k:, k:])
        if k < size - 2:
            w = mirror(work[k, k + 1:])
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(work).copy(), np.diag(work, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step, or None if ``shift`` was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        top = d + e[i]
        ratio = q[i + 1] / top if top else 0.0
        new_q.append(top)
        new_e.append(e[i] * ratio)
        d = (d * ratio if top else q[i + 1]) - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by shifted qd steps (dqds).

    Only sums, products and quotients of positive numbers occur besides the
    shifts, so small values come out as accurately as large ones.
    """
    q, e, total, out = (a * a).tolist(), (b * b).tolist(), 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= (EPS * EPS) * (total + q[-1]) or total + q[-1] + e[-1] == total:
            out.append(total + q.pop())
            if e:
                e.pop()
            continue
        # The smaller value of the last two rows lies near the smallest of all.
        half = (q[-2] + e[-1] + q[-1]) / 2
        low = q[-2] * q[-1] / (half + max(0.0, half * half - q[-2] * q[-1]) ** 0.5)
        for shift in (low * (1 - 1e-9), low / 2, low / 16, 0.0):
            step = _qd_step(q, e, shift)
            if step:
                (q, e), total = step, total + shift
                break
    return np.sort(out)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit vectors that solve BᵀB z = value z all but in one row, the best row first.

    BᵀB - value is factorised from the top and from the bottom; the two halves meet
    in the row where least is left over.
    """
    size = len(a)
    tiny = EPS * EPS * max(value, 1e-300)
    squares, links, products = a * a, b * b, a[:-1] * b
    down, up, left, rest = (np.zeros(size) for _ in range(4))
    s = -value
    for i in range(size):
        rest[i] = s
        d = s + squares[i] or tiny
        if i < size - 1:
            down[i] = products[i] / d
            s = links[i] / d * s - value
    p = squares[-1] - value
    left[-1] = p
    for i in range(size - 2, -1, -1):
        d = links[i] + p or tiny
        up[i] = products[i] / d
        p = squares[i] * (p / d if links[i] else 1.0) - value
        left[i] = p
    for k in np.argsort(np.abs(rest + left + value), kind="stable").tolist():
        z = np.zeros(size)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, size - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def principal_directions(square: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(all squared singular values, the right singular vectors of the first ``count``) of a matrix.

    Values that are zero to working precision have no vector.  Vectors of equal or
    nearly equal values are made orthogonal to each other.
    """
    scale = np.abs(square).max(initial=0.0)
    if not scale:
        return np.zeros(len(square)), np.zeros((len(square), 0))
    a, b, v = bidiagonal(square / scale)
    values = squared_values(a, b)
    count = min(count, int((values > values[0] * (EPS * len(values)) ** 2).sum()))
    found = np.zeros((len(square), count))
    for i, value in enumerate(values[:count]):
        near = found[:, :i][:, values[:i] - value <= 1e-3 * value]
        best = None
        for z in _twisted(a, b, value):
            for _ in range(2):
                z = z - near @ (near.T @ z)
            length = np.linalg.norm(z)
            if best is None or length > np.linalg.norm(best):
                best = z
            if length > 0.5:
                break
        found[:, i] = best / np.linalg.norm(best)
    return values * scale ** 2, v @ found


# ------------------------------------------------------------------ all rows

def usable(vector: Column) -> Column:
    """Whether a vector has parts, all of them finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))


def _table(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole steps."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.clip(np.floor(STEPS * values), -LIMIT, LIMIT).astype(np.int64) + SHIFT


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of an array that ``part`` returns for a block; its length must not grow."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_table(batch.column("embedding")))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    sums = (rows.select("embedding").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part"))
            .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    return np.array([r["total"] for r in sums])


def triangle(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The R of a QR decomposition of all centred rows, reduced in blocks, then in groups of tasks."""
    size = len(sums)

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()])], ["r"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(centred(_table(b.column("embedding").slice(at, BLOCK)), n, sums)
                      for b in batches for at in range(0, b.num_rows, BLOCK))

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(np.frombuffer(r.as_py()).reshape(-1, size) for b in batches for r in b.column("r"))

    groups = max(1, round(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) ** 0.5))
    parts = rows.select("embedding").mapInArrow(of_rows, "r binary")
    last = parts.repartition(groups).mapInArrow(of_parts, "r binary").repartition(1).mapInArrow(of_parts, "r binary")
    r = np.frombuffer(last.first()["r"]).reshape(-1, size)
    return np.vstack([r, np.zeros((size - len(r), size))])


def centred(table: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean, subtracted in whole numbers while these fit."""
    mean, rest = np.divmod(sums, n)
    return (table - mean) - rest / n


def _spread(table: np.ndarray, n: int, sums: list[int]) -> list[Decimal]:
    """Per row the sum of squares of n * x - S, exact."""
    largest = int(np.abs(table).max(initial=0)) * n + max(map(abs, sums))
    exact = np.int64 if largest < 2 ** 63 else object
    steps = table.astype(exact) * n - np.array(sums, exact)
    if table.shape[1] * int(np.abs(steps).max(initial=0)) ** 2 >= 2 ** 63:
        steps = steps.astype(object)
    return [Decimal(int(s)) for s in (steps * steps).sum(axis=1)]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for vectors (vec_id, embedding).

    ``whitened`` has the row's first ``components`` principal components, each
    divided by its standard deviation over all rows; ``explained`` their shares of
    the whole variance.  ``deviation`` is the sum of squares of n * x - S, with x the
    row in whole steps and S the sum of all ``n`` rows.  ``identity_error`` is the
    largest entry by which the covariance of all whitened rows, measured on them,
    misses the identity.  Vectors that are null or empty or hold null or non-finite
    parts are left out, and so are those of another length than most (on a tie, the
    shorter).  Components without variance are left out.  Repeated rows count each.
    The driver holds only sums and one triangle, whose size depends on the length
    of the vectors and not on their number.
    """
    spark = embeddings.sparkSession
    schema = ("vec_id bigint, n bigint, deviation decimal(38,0), whitened array<double>,"
              " explained array<double>, identity_error double")
    rows = embeddings.select("vec_id", "embedding").where(usable(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.orderBy(F.desc("n"), "size").first()
    if most is None:
        return spark.createDataFrame([], schema)
    n = most["n"]
    rows = rows.where(F.size("embedding") == most["size"])
    sums = _added(rows, lambda table: table.sum(axis=0), "bigint")
    values, directions = principal_directions(triangle(rows, n, sums), components)
    weights = directions / np.sqrt(values[:directions.shape[1]] / n)
    explained = (values / values.sum()).tolist()[:weights.shape[1]] if weights.size else []

    def moments(table: np.ndarray) -> np.ndarray:
        white = centred(table, n, sums) @ weights
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    error = 0.0
    if weights.size:
        width = weights.shape[1]
        found = _added(rows, moments, "double") / n
        mean = found[width * width:]
        error = float(np.abs(found[:width * width].reshape(width, width) - np.outer(mean, mean) - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                table = _table(part.column("embedding"))
                count = len(table)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array([n] * count, pa.int64()),
                     pa.array(_spread(table, n, sums.tolist()), pa.decimal128(38, 0)),
                     pa.array(list(centred(table, n, sums) @ weights), pa.list_(pa.float64())),
                     pa.array([explained] * count, pa.list_(pa.float64())),
                     pa.array([error] * count, pa.float64())],
                    ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's components, one row each; a deviation beyond 64 bits is null."""
    white = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return (white.withColumn("x", F.explode(F.arrays_zip(
                F.sequence(F.lit(1), F.size("whitened")).alias("component"), "whitened", "explained")))
            .select("vec_id", F.col("x.component").alias("component"), "n",
                    F.col("deviation").try_cast("bigint").alias("deviation"),
                    F.col("x.whitened").alias("whitened"), F.col("x.explained").alias("explained"), "identity_error"))
