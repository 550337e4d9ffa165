"""Whitening of embedding vectors: uncorrelated components of variance one.

Vectors are put on a grid of 1/64, so that all sums over the corpus are sums of whole numbers: they
are exact, whatever the order in which tasks finish.  The scatter matrix sums products of centred
entries; only its d x d numbers reach the driver, never vectors.

There, a pivoted Cholesky factorisation writes the covariance as a triangular factor times its
transpose, and stops where nothing but rounding is left.  One-sided Jacobi rotations make the columns
of that factor orthogonal.  Their squared norms are the eigenvalues and the normalised columns the
components, both to high relative accuracy.

Defined cases: a vector that is NULL, holds a NULL or non-finite entry, or an entry beyond 2**40, is left
out, as is an empty one or one whose length is not the commonest (ties: the longest).  Directions without variance give
no component, so equal vectors give no rows.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 64
OFFSET = 1_000_000  # makes usual grid values positive
LARGEST = float(1 << 40)
EXACT = float(1 << 53)


@dataclass
class Whitening:
    """What a corpus of vectors has in common, and the map that whitens a vector."""

    n: int
    sums: np.ndarray  # of the grid values, for each dimension
    variances: np.ndarray  # of the components, falling
    components: np.ndarray  # one unit column each
    trace: float  # total variance

    def deviations(self, grid: np.ndarray) -> np.ndarray:
        """``n * x - sums`` for the grid values ``x``, as whole numbers where they fit."""
        return grid * self.n - self.sums

    def apply(self, grid: np.ndarray) -> np.ndarray:
        """Whitened vectors, one per row."""
        whole, rest = np.divmod(self.sums, self.n)
        return ((grid - whole) - rest / self.n) @ (self.components / np.sqrt(self.variances))


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``order`` and lower trapezoidal ``factor`` with ``matrix[order][:, order] = factor @ factor.T``.

    The largest remaining diagonal entry comes next; the rank is reached when it is only rounding."""
    left = matrix.astype(float)
    size = len(left)
    order, factor = np.arange(size), np.zeros((size, size))
    least = size * np.finfo(float).eps * max(left.diagonal().max(initial=0), 0)
    for k in range(size):
        p = k + int(np.argmax(left.diagonal()[k:]))
        if not left[p, p] > least:
            return order, factor[:, :k]
        for rows in (order, factor, left, left.T):
            rows[[k, p]] = rows[[p, k]]
        factor[k, k] = np.sqrt(left[k, k])
        factor[k + 1 :, k] = left[k + 1 :, k] / factor[k, k]
        left[k + 1 :, k + 1 :] -= np.outer(factor[k + 1 :, k], factor[k + 1 :, k])
    return order, factor


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal, longest first."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= tolerance * np.sqrt(aa * bb):
                    continue
                turned = True
                ratio = (bb - aa) / (2 * ab)
                tangent = np.copysign(1, ratio) / (abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    return columns[np.argsort(-(columns**2).sum(1), kind="stable")].T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a covariance matrix, up to its rank."""
    order, factor = pivoted_cholesky(covariance)
    rotated = orthogonal_columns(factor)
    norms = np.sqrt((rotated**2).sum(0))
    components = np.empty_like(rotated)
    components[order] = rotated / norms
    return norms**2, components


def grid_values(vector: Column) -> Column:
    """``vector`` on the grid as longs, or NULL if an entry is NULL, not finite or too large."""
    values = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(values, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))  # NaN counts as larger
    return F.when(usable, F.transform(values, lambda c: F.floor(c * GRID) + OFFSET))


def on_grid(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``vectors`` with their ``grid`` values, without those that have none or a length of their own."""
    usable = vectors.withColumn("grid", grid_values(F.col(vector_col))).where("size(grid) > 0")
    common = usable.groupBy(F.size("grid").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size("grid") == (common["size"] if common else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, partial: callable) -> list:
    """The sums over all rows of the arrays that ``partial`` makes of grid matrices, position by position."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + partial(_matrix(batch.column(0)))
        if np.ndim(total):
            exact = total.dtype == object
            values = pa.array([str(v) for v in total.tolist()]) if exact else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), values.cast(pa.string())], ["at", "value"])

    parts = rows.select("grid").mapInArrow(add, "at int, value string")
    # Numbers travel as text: whole numbers stay exact in decimals, and others are few.
    whole = F.sum(F.col("value").try_cast("decimal(38,0)"))
    return parts.groupBy("at").agg(whole.cast("string").alias("whole"), F.sum(F.col("value").cast("double")).alias("real")).orderBy("at").collect()


def _products(centred: np.ndarray) -> np.ndarray:
    """Upper triangle of the sum of outer products, exact: in slices that doubles can add up without rounding."""
    widest = float(np.abs(centred).max(initial=1)) or 1.0
    upper = np.triu_indices(centred.shape[1])
    if widest**2 >= EXACT:
        rows = centred.astype(object)
        return (rows.T @ rows)[upper]
    step = max(1, int(EXACT / widest**2))
    total = np.zeros(len(upper[0]), dtype=object)
    for at in range(0, len(centred), step):
        part = centred[at : at + step].astype(float)
        total += (part.T @ part)[upper].astype(np.int64)
    return total


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Fits the whitening on the ``grid`` column of ``rows``; None if there is nothing that varies."""
    sums = _summed(rows, lambda x: np.r_[len(x), x.sum(0)].astype(object))
    if not sums:
        return None
    n, *sums = (int(r["whole"]) for r in sums)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])  # the mean, to the nearest whole number
    found = _summed(rows, lambda x: _products(x - centre))
    size = len(sums)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    covariance = np.zeros((size, size))
    for r, i, j in zip(found, *np.triu_indices(size), strict=True):
        covariance[i, j] = covariance[j, i] = (n * int(r["whole"]) - rest[i] * rest[j]) / n**2
    variances, vectors = principal_components(covariance)
    if not len(variances):
        return None
    return Whitening(n, np.array(sums), variances[:components], vectors[:, :components], float(np.trace(covariance)))


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(fitted.variances)
    upper = np.triu_indices(size)

    def products(grid: np.ndarray) -> np.ndarray:
        white = fitted.apply(grid)
        return np.r_[white.sum(0), (white.T @ white)[upper]]

    found = np.array([r["real"] for r in _summed(rows, products)]) / fitted.n
    means, covariance = found[:size], found[size:]
    return float(np.abs(covariance - means[upper[0]] * means[upper[1]] - (upper[0] == upper[1])).max())


WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """One row for each usable vector and component: the whitened value, and how much the component explains.

    ``deviation`` is the exact squared distance to the mean, times n squared; NULL beyond 63 bits."""
    rows = on_grid(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector").select("id", "grid")
    fitted = fit_whitening(rows, components)
    names, types = zip(*(column.split() for column in WHITENED.split(", ")), strict=True)
    if fitted is None:
        return rows.where("false").select(F.col("id").alias(id_col), *(F.lit(None).cast(t).alias(n) for n, t in zip(names, types, strict=True)))
    error = identity_error(rows, fitted)
    count = len(fitted.variances)
    explained = fitted.variances / fitted.trace

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _matrix(batch.column(1))
            if not len(grid):
                continue
            far = np.abs(grid - fitted.sums / fitted.n).max() * fitted.n
            if far * far * grid.shape[1] < 2.0**62:
                squared = pa.array((fitted.deviations(grid) ** 2).sum(1))
            else:
                exact = (fitted.deviations(grid.astype(object)) ** 2).sum(1)
                squared = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
            each = np.repeat(np.arange(len(grid)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(grid))),
                pa.array(np.full(len(each), fitted.n)), squared.take(pa.array(each)), pa.array(fitted.apply(grid).ravel()),
                pa.array(np.tile(explained, len(grid))), pa.array(np.full(len(each), error))], [id_col, *names])

    return rows.mapInArrow(score, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, {WHITENED}")
