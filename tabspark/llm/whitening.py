"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on a grid of integers, so that their sums are exact.  One pass counts and sums them, a
second one sums products of centred entries into the covariance.  Its leading eigenvectors come from a
small dense problem: Householder reflections make the matrix tridiagonal, Sturm counts and bisection
find its largest eigenvalues, and inverse iteration finds their vectors, made orthogonal within each
cluster of close eigenvalues.  The components are broadcast, and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import ship_package, table_path

COMPONENTS = 32
#: An entry c is taken as floor(GRID * c) + SHIFT, held to LARGEST on either side of zero.
GRID, SHIFT, LARGEST = 64, 1_000_000, 1 << 31
#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER_GAP = 1e-3
#: Components with less than this share of the largest eigenvalue have no variance but rounding.
LEAST_SHARE = 1e-12
#: Rows taken into memory at once.
ROWS = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflections (one unit vector a row) of a symmetric matrix made tridiagonal."""
    a, n = np.array(matrix, float), len(matrix)
    reflections = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        if not np.any(v[1:]):
            continue
        v /= np.abs(v).max()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v)
        reflections[k, k + 1:] = v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= v * (v @ p)
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each by bisection on Sturm counts."""
    squares = np.concatenate([[0.0], beside ** 2])
    reach = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = max(np.finfo(float).tiny, np.finfo(float).eps ** 2 * squares.max())
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to and including each wanted one
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return high
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, square in zip(diagonal, squares):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        enough = below >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)


def _solver(diagonal: np.ndarray, beside: np.ndarray, value: float, tiny: float) -> Callable[[np.ndarray], np.ndarray]:
    """Solves (T - value) x = b for a tridiagonal T, by elimination with row exchanges."""
    n = len(diagonal)
    upper = np.zeros((n, 3))  # of each row after elimination: the diagonal and the two entries right of it
    steps: list[tuple[bool, float]] = []
    row = np.array([diagonal[0] - value, beside[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        after = np.array([beside[i], diagonal[i + 1] - value, beside[i + 1] if i + 2 < n else 0.0])
        swapped = abs(after[0]) > abs(row[0])
        if swapped:
            row, after = after, row
        if row[0] == 0:
            row[0] = tiny
        factor = after[0] / row[0]
        upper[i] = row
        steps.append((swapped, factor))
        row = np.array([after[1] - factor * row[1], after[2] - factor * row[2], 0.0])
    upper[-1] = row
    if abs(upper[-1, 0]) < tiny:
        upper[-1, 0] = tiny

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for i, (swapped, factor) in enumerate(steps):
            if swapped:
                x[i], x[i + 1] = x[i + 1], x[i]
            x[i + 1] -= factor * x[i]
        for i in range(n - 1, -1, -1):
            x[i] = (x[i] - sum(upper[i, j] * x[i + j] for j in (1, 2) if i + j < n)) / upper[i, 0]
        return x
    return solve


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    size = np.abs(matrix).max(initial=0.0)
    if size == 0:
        return np.zeros(count), np.eye(n)[:, :count]
    diagonal, beside, reflections = tridiagonal(matrix / size)
    values = leading_eigenvalues(diagonal, beside, count)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0))
    vectors, start, draw = np.zeros((n, count)), 0, np.random.default_rng(0)
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * abs(values[0]):
            start = i
        # Equal eigenvalues are set apart by rounding errors, or each would give the same vector.
        solve, x = _solver(diagonal, beside, value - tiny * (i - start), tiny), draw.standard_normal(n)
        for _ in range(5):
            x = solve(x / np.linalg.norm(x))
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[:, start:i] @ (vectors[:, start:i].T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    for v in reflections[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values * size, vectors


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: grid vectors x become ``((x - center) - offset) @ projection``.

    ``center`` and ``remainder`` hold the sums of the ``n`` fitted vectors exactly, as
    ``n * center + remainder``, so that centring loses nothing to the size of the entries.
    """

    n: int
    center: np.ndarray
    remainder: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    projection: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.center) - self.remainder / self.n


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, has entries, and holds only finite numbers."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)


def _grids(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of rows with their vectors as a matrix of integers."""
    for batch in batches:
        for low in range(0, len(batch), ROWS):
            part = batch.slice(low, ROWS)
            flat = np.asarray(pc.list_flatten(part.column(column)), float)
            cells = np.clip(np.floor(GRID * flat), -LARGEST, LARGEST).astype(np.int64) + SHIFT
            yield part, cells.reshape(len(part), -1)


def _summed(vectors: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the arrays that ``of`` makes of slices of them, added up by Spark place by place."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _grids(batches, column):
            total = of(x) if total is None else total + of(x)
        if total is not None:
            yield pa.record_batch({"place": pa.array(range(total.size), pa.int32()), "part": pa.array(total.ravel())})

    sums = (vectors.select(column).mapInArrow(partial, f"place int, part {kind}")
            .groupBy("place").agg(F.sum(F.col("part").cast("decimal(28,0)") if kind == "long" else F.col("part"))).collect())
    return np.array([value if kind == "double" else int(value) for _, value in sorted(sums)], object if kind == "long" else float)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``vectors``, which must be usable and equally long; None if there are none."""
    ship_package(vectors.sparkSession)
    sums = _summed(vectors, column, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(sums):
        return None
    *totals, n = sums
    center, remainder = (np.array([f(s) for s in totals], np.int64) for f in (lambda s: s // n, lambda s: s % n))
    width, count = len(totals), min(components, len(totals))
    plain = Whitening(n, center, remainder, *[np.zeros(0)] * 3)

    def products(x: np.ndarray) -> np.ndarray:
        centred = plain.centred(x)
        return centred.T @ centred

    covariance = _summed(vectors, column, products, "double").reshape(width, width) / n
    values, found = leading_components((covariance + covariance.T) / 2, count)
    varied = values > LEAST_SHARE * max(values[0], 0)
    trace = np.trace(covariance)
    projection = np.full((width, count), np.nan)
    projection[:, varied] = found[:, varied] / np.sqrt(values[varied])
    explained = np.where(varied, values, 0.0) / trace if trace else np.zeros(count)
    return Whitening(n, center, remainder, values, explained, projection)


def identity_error(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> float | None:
    """How far the covariance of the whitened rows is from the identity, at most, over components with variance."""
    kept = fit.projection[:, ~np.isnan(fit.projection).any(0)]
    k = kept.shape[1]
    if not k:
        return None
    mean = _summed(vectors, column, lambda x: (fit.centred(x) @ kept).sum(0), "double") / fit.n

    def products(x: np.ndarray) -> np.ndarray:
        white = fit.centred(x) @ kept - mean
        return white.T @ white

    covariance = _summed(vectors, column, products, "double").reshape(k, k) / fit.n
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Each vector's leading whitened components, one row for each component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted), ``deviation`` (the
    vector's squared distance from the mean, times n squared, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance of what is returned is
    from the identity).

    Vectors that are null, empty or hold null or non-finite entries are left out.  So are those of another
    length than most have (of equally frequent lengths the longest counts).  A component without variance,
    as where all vectors are equal, has null ``whitened`` and explains nothing.  Rows that repeat are
    fitted and returned each; other columns are ignored.
    """
    rows = _usable(vectors.select(F.col(key).alias("key"), F.col(column).cast("array<double>").alias("vector")), "vector")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    rows = rows.where(F.size("vector") == F.lit(lengths))
    fit = fit_whitening(rows, "vector", components)
    kind = vectors.select(key).schema[0].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(rows, fit, "vector")
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        count = fit.projection.shape[1]
        # Beyond this the squares may not fit 64 bits, and Python's integers take over.
        limit = (2 ** 62 // len(fit.center)) ** 0.5
        for part, x in _grids(batches, "vector"):
            white = (fit.centred(x) @ fit.projection).ravel()
            far = x - fit.center
            if fit.n * (float(np.abs(far).max()) + 1) > limit:
                far = far.astype(object)
            deviation = ((fit.n * far - fit.remainder) ** 2).sum(1)
            yield pa.record_batch({
                "key": part.column("key").take(pa.array(np.repeat(np.arange(len(part)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                "deviation": pa.array(np.repeat([str(d) for d in deviation], count)),
                "whitened": pa.array(white, mask=np.isnan(white)),
                "explained": pa.array(np.tile(fit.explained, len(part)))})

    return rows.mapInArrow(projected, f"key {kind}, component int, deviation string, whitened double, explained double").select(
        F.col("key").alias(key), "component", F.lit(int(fit.n)).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of all corpus embeddings."""
    found = whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
