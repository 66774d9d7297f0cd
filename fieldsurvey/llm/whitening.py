"""Whiten embeddings: uncorrelated components of variance 1.

The covariance of all vectors comes from two passes of sums.  Its eigenvectors
are found without ever forming a product of matrices: pivoted Cholesky turns
the centred scatter into a triangular factor, and one-sided Jacobi rotates the
factor's columns until they are orthogonal.  Their norms then give the
eigenvalues, and the columns divided by their norms are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.runtime import ship_library

#: Vectors that are multiplied at once.
BLOCK = 4096
#: Columns whose cosine is below this count as orthogonal.
ORTHOGONAL = 1e-15


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == scatter``, by Cholesky with diagonal pivoting.

    One column per independent direction; the rows are back in the order of
    ``scatter``, which makes ``L`` triangular up to that order.
    """
    size = len(scatter)
    rest, factor = scatter.astype(np.float64).copy(), np.zeros((size, size))
    least = np.diag(rest).max(initial=0) * size * np.finfo(np.float64).eps
    left = np.ones(size, bool)
    for column in range(size):
        diagonal = np.where(left, np.diag(rest), -np.inf)
        pivot = int(diagonal.argmax())
        if diagonal[pivot] <= least:
            return factor[:, :column]
        factor[:, column] = np.where(left, rest[:, pivot], 0) / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(factor[:, column], factor[:, column])
        left[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal: one-sided Jacobi.

    A tournament plan pairs every column with every other once in a sweep;
    the pairs of one round have no column in common and are rotated together.
    """
    columns = factor.T.copy()
    n = len(columns)
    if n < 2:
        return columns.T
    order = np.arange(n + n % 2)
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            one, two = order[:len(order) // 2], order[len(order) // 2:][::-1]
            real = (one < n) & (two < n)
            one, two = one[real], two[real]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            skew = np.abs(ab) > ORTHOGONAL * n * np.sqrt(aa * bb)
            if skew.any():
                turned = True
                half = (bb[skew] - aa[skew]) / (2 * ab[skew])
                tangent = np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1, half))
                cosine = 1 / np.hypot(1, tangent)
                sine = (cosine * tangent)[:, None]
                cosine = cosine[:, None]
                a, b = a[skew], b[skew]
                columns[one[skew]], columns[two[skew]] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            return columns.T
    raise ArithmeticError(f"columns are not orthogonal after {sweeps} sweeps")


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the scatter, greatest first, and its unit eigenvectors as rows."""
    columns = orthogonal_columns(triangular_factor(scatter)).T
    norms = np.sqrt((columns ** 2).sum(1))
    order = np.argsort(-norms, kind="stable")
    vectors = columns[order] / norms[order, None]
    # A fixed sign: the entry of greatest size is positive.
    signs = np.sign(np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1))
    return norms[order] ** 2, vectors * signs


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK):
            part = batch.slice(low, BLOCK)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``products`` of all blocks of vectors; tasks add up theirs first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _blocks(batches):
            own = products(rows).ravel()
            total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"cell": pa.array(np.arange(len(total), dtype=np.int32)), "total": pa.array(total)})

    cells = vectors.mapInArrow(add, f"cell int, total {kind}").groupBy("cell").agg(F.sum("total").alias("total"))
    table = cells.orderBy("cell").toArrow()
    return table["total"].to_numpy()


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project ``vector`` (array of whole numbers) on its principal components, scaled to variance 1.

    Vectors are fixed-point numbers below 2**31 in size, so sums are exact in
    whatever order tasks end.  One row per vector and component, from 1 by
    falling variance: ``id``, ``component``, ``n`` (vectors in all),
    ``deviation`` (n * n times the squared distance from the mean, exact),
    ``whitened``, ``explained`` (the component's share of the whole variance)
    and ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity, at most).

    Vectors that are null, empty or hold nulls take no part; the others have one
    length.  Null ids and repeated rows count like others.  Directions
    without variance are no components, so equal vectors and a single one give
    no rows, like an empty table.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    usable = vectors.selectExpr("id", "cast(vector as array<long>) vector").where("size(vector) > 0 and forall(vector, c -> c is not null)")

    totals = _summed(usable, lambda rows: np.append(rows.sum(0), len(rows)), "long")
    none = spark.createDataFrame([], "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if not len(totals):
        return none
    sums, n = totals[:-1], int(totals[-1])

    # n * x - sums is exact, so nothing is lost by centring large numbers.
    def centred(rows: np.ndarray) -> np.ndarray:
        return (rows * n - sums) / n

    def scatter(rows: np.ndarray) -> np.ndarray:
        own = centred(rows)
        return own.T @ own

    width = len(sums)
    whole = _summed(usable, scatter, "double").reshape(width, width)
    values, axes = principal_components((whole + whole.T) / 2)
    values, axes = values[:components], axes[:components]
    if not len(values):
        return none
    scaled = axes.T / np.sqrt(values / n)

    def moments(rows: np.ndarray) -> np.ndarray:
        own = centred(rows) @ scaled
        return np.vstack([own.T @ own, own.sum(0)])

    kept = _summed(usable, moments, "double").reshape(-1, len(values)) / n
    error = float(np.abs(kept[:-1] - np.outer(kept[-1], kept[-1]) - np.eye(len(values))).max())
    explained = values / np.trace(whole)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for part, rows in _blocks(batches):
            apart = rows * n - sums
            size = (apart.astype(np.float64) ** 2).sum(1)
            exact = (apart ** 2).sum(1).tolist()
            for row in np.flatnonzero(size > 2.0 ** 62).tolist():
                exact[row] = sum(c * c for c in apart[row].tolist())
            deviation = pa.array([Decimal(number) for number in exact], pa.decimal128(38, 0))
            each = np.repeat(np.arange(part.num_rows), k)
            yield pa.record_batch({
                "id": part.column("id").take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), part.num_rows)),
                "n": pa.array(np.full(len(each), n)), "deviation": deviation.take(pa.array(each)),
                "whitened": pa.array((apart / n @ scaled).ravel()), "explained": pa.array(np.tile(explained, part.num_rows)),
                "identity_error": pa.array(np.full(len(each), error)),
            })

    return usable.selectExpr("cast(id as long) id", "vector").mapInArrow(project, none.schema)
