"""Whitening of embeddings: uncorrelated leading components of equal spread.

Spark sums the vectors and then the products of their distances from the mean, in every task
before the shuffle. The driver gets one matrix of the embeddings' width, whatever their number, and
finds its leading eigenvalues by slicing the spectrum: LDLᵀ factors of the shifted covariance
count the eigenvalues above any point, which isolates each of them; Rayleigh quotient iteration then
converges to it cubically, and counts on both sides certify its number.

NULL vectors and vectors with NULL or non-finite entries are left out, and so are those of another
length than most have. Repeated rows count each time. Directions without variance, such as those of a
constant entry or of a single vector, are no components; an empty table has none. Other columns
are kept, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load_table

#: Below this share of the largest eigenvalue, a direction counts as having no variance.
LEAST_VARIANCE = 1e-10


class Whitening(NamedTuple):
    """What a fit learns: components are the rows of ``vectors``, by falling variance ``values``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(self.n, 1)) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def usable(column: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(F.col(quoted(column)).cast("array<double>"), lambda v: F.coalesce(
        ~F.isnan(v) & (F.abs(v) != F.lit(math.inf)), F.lit(False))), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    return np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)


def totals(vectors: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all vectors; it maps rows of a matrix to one flat array."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(matrix(batch.column(0)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = vectors.select(F.col(quoted(column)).cast("array<double>")).mapInArrow(run, "at long, value double")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return found["value"].to_numpy(float)


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a matrix with the same eigenvalues, by reflections."""
    a = symmetric.copy()
    for k in range(len(a) - 2):
        u = a[k + 1:, k].copy()
        u[0] += math.copysign(np.linalg.norm(u), u[0])
        size = np.linalg.norm(u)
        if size:
            u /= size
            a[k + 1:] -= 2 * np.outer(u, u @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each point: the positive pivots of LDLᵀ of the shifted matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + 1e-300
    found, pivot = np.zeros(len(points), int), np.ones(len(points))
    for k, d in enumerate(diagonal):
        pivot = d - points - (side[k - 1] ** 2 / pivot if k else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot > 0
    return found


def leading_eigenpairs(symmetric: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    size = len(symmetric)
    rank = np.arange(1, min(most, size) + 1)
    if not symmetric.any():
        return np.zeros(len(rank)), np.eye(len(rank), size)
    diagonal, side = tridiagonal(symmetric)
    norm = np.abs(symmetric).sum(axis=1).max()
    near = 64 * np.finfo(float).eps * norm
    low, high = np.full(len(rank), -2 * norm), np.full(len(rank), 2 * norm)

    def halve() -> None:
        middle = (low + high) / 2
        right = count_above(diagonal, side, middle) >= rank
        low[right], high[~right] = middle[right], middle[~right]

    while (high - low).max() > near and (
            (count_above(diagonal, side, low) > rank) | (count_above(diagonal, side, high) < rank - 1)).any():
        halve()
    values, vectors = np.zeros(len(rank)), np.zeros((len(rank), size))
    starts = np.random.default_rng(1).standard_normal((len(rank), size))
    for k in range(len(rank)):
        while True:
            shift, x = (low[k] + high[k]) / 2, starts[k]
            for _ in range(30):
                x = np.linalg.solve(symmetric - (shift + near / 64) * np.eye(size), x)
                for _ in range(2):  # equal eigenvalues: stay clear of the vectors found before
                    x = x / np.linalg.norm(x)
                    x = x - (x @ vectors[:k].T) @ vectors[:k]
                x = x / np.linalg.norm(x)
                shift = x @ symmetric @ x
                if np.linalg.norm(symmetric @ x - shift * x) <= near:
                    break
            if low[k] - near <= shift <= high[k] + near or high[k] - low[k] <= near:
                break
            halve()  # it went to a neighbour: start closer
        values[k], vectors[k] = shift, x * np.sign(x[np.abs(x).argmax()])
    if ((count_above(diagonal, side, values - 2 * near) < rank) | (count_above(diagonal, side, values + 2 * near) >= rank)).any():
        raise ArithmeticError("an eigenvalue does not have the number that the counts give it")
    return values, vectors


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> tuple[DataFrame, Whitening]:
    """The rows with a usable vector, and their whitening with at most ``components`` components."""
    kept = vectors.where(usable(column))
    width = kept.agg(F.mode(F.size(quoted(column)), True)).first()[0] or 0
    kept = kept.where(F.size(quoted(column)) == width)
    if not width:
        return kept, Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    n, *sums = totals(kept, column, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    mean = np.array(sums) / n

    def products(x: np.ndarray) -> np.ndarray:
        return ((x - mean).T @ (x - mean)).ravel()

    covariance = totals(kept, column, products).reshape(width, width) / n
    covariance = (covariance + covariance.T) / 2
    values, found = leading_eigenpairs(covariance, components)
    spread = values > LEAST_VARIANCE * max(values[0], 0)
    return kept, Whitening(int(n), np.array(sums), values[spread], found[spread], float(np.trace(covariance)))


def with_whitened(vectors: DataFrame, column: str, fitted: Whitening, name: str = "whitened") -> DataFrame:
    """Adds the whitened components of every usable vector as an array."""
    def run(found: pa.Array) -> pa.Array:
        out = fitted.apply(matrix(found)) if len(found) else np.zeros((0, 0))
        offsets = np.arange(len(found) + 1, dtype=np.int32) * len(fitted.values)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel(), pa.float64()))

    return vectors.withColumn(name, F.arrow_udf(run, "array<double>")(F.col(quoted(column)).cast("array<double>")))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    def products(x: np.ndarray) -> np.ndarray:
        x = np.hstack([np.ones((len(x), 1)), x])
        return (x.T @ x).ravel()

    sums = totals(whitened, column, products)
    size = math.isqrt(len(sums))
    if size < 2:
        return 0.0
    moments = sums.reshape(size, size) / sums[0]
    return float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(size - 1)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 32 whitened components of every vector of ``embeddings``, one row each.

    The vectors are put on a grid of whole numbers first (64 steps a unit), so that ``deviation``,
    the squared distance from the mean times the number of vectors, is exact. It is NULL where it
    does not fit a long.
    """
    table = load_table(spark, data_dir, "embeddings").where(usable("embedding"))
    grid = table.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    kept, fitted = fit(grid, "x")
    whitened = with_whitened(kept, "x", fitted)
    error = identity_error(whitened)
    n = F.lit(fitted.n).cast("long")
    away = F.zip_with("x", F.lit([int(s) for s in fitted.sums]).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.lit([float(v / fitted.trace) for v in fitted.values]).cast("array<double>")
    rows = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                       F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"))
