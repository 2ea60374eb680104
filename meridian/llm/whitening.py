"""Whitening of embedding vectors.

Entries are scaled to whole numbers, so that sums and products over any number
of rows are exact and don't depend on how Spark deals the rows out.  One pass
finds the mean, a second one the scatter around it.  The covariance matrix, which
only grows with the vectors' length, is factored on the driver: a pivoted
Cholesky factor first, then one-sided Jacobi rotations of its columns until they
are at right angles.  The squared column lengths are the eigenvalues, and the
columns at unit length are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
_EXACT = 2.0**53  # whole numbers below this are exact as doubles
_EPS = float(np.finfo(float).eps)


def cholesky_factor(matrix: np.ndarray) -> np.ndarray:
    """Columns L with L L' = ``matrix`` (positive semidefinite), each begun at the largest diagonal entry left.

    Rows keep the order of ``matrix``; in the order of the pivots L is lower triangular.
    """
    left, open_rows = np.diag(matrix).copy(), np.ones(len(matrix), bool)
    factor, least = np.zeros((len(matrix), 0)), _EPS * len(matrix) * np.diag(matrix).max(initial=0.0)
    while (pivot := int(np.where(open_rows, left, 0.0).argmax())) >= 0 and open_rows[pivot] and left[pivot] > least:
        column = np.where(open_rows, matrix[:, pivot] - factor @ factor[pivot], 0.0) / np.sqrt(left[pivot])
        factor, left = np.column_stack((factor, column)), left - column**2
        open_rows[pivot] = False
    return factor


def rotate_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: turn pairs of columns until all are at right angles to double precision.

    A sweep meets every pair once, in rounds of pairs that share no column.
    """
    turned = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    seats = np.arange(turned.shape[1])
    for _ in range(most_sweeps):
        widest = 0.0
        for _ in seats[1:]:
            i, j = np.split(seats, 2)
            a, b = turned[:, i], turned[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            cosine = np.abs(ab) / np.maximum(np.sqrt(aa * bb), np.finfo(float).tiny)
            widest, skew = max(widest, cosine.max()), cosine > _EPS
            ratio = (bb - aa) / np.where(skew, 2 * ab, 1.0)
            tangent = np.where(skew, np.copysign(1.0, ratio) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            length = np.hypot(1.0, tangent)
            turned[:, i], turned[:, j] = (a - tangent * b) / length, (b + tangent * a) / length
            seats = np.concatenate((i[:1], j[:1], i[1:-1], j[1:], i[1:][-1:]))
        if widest <= _EPS * max(8, len(factor)):
            break
    return turned[:, turned.any(0)]


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (one a row) and eigenvalues, largest first; directions without variance are left out."""
    turned = rotate_columns(cholesky_factor(covariance))
    values = (turned**2).sum(0)
    order = np.argsort(-values, kind="stable")[:most]
    return (turned[:, order] / np.sqrt(values[order])).T, values[order]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a' b of whole numbers, as Python numbers: by way of doubles, in blocks whose sums these hold exactly."""
    largest = np.abs(a.astype(float)).max(initial=1.0) * np.abs(b.astype(float)).max(initial=1.0)
    rows = int(_EXACT / largest / 2)
    if not rows:
        return a.astype(object).T @ b.astype(object)
    blocks = [a[k : k + rows].T.astype(float) @ b[k : k + rows].astype(float) for k in range(0, len(a), rows)]
    return sum((x.astype(np.int64).astype(object) for x in blocks), np.zeros((a.shape[1], b.shape[1]), object))


def _scaled(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of a small matrix that ``part`` makes of some; each task adds up its own first."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_scaled(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(map(str, total.ravel()))], ["i", "j", "v"])

    found = (vectors.select("embedding").mapInArrow(sums, "i int, j int, v string")
             .groupBy("i", "j").agg(F.sum(F.col("v").cast(kind)).alias("v")).toArrow())
    i, j = found["i"].to_numpy(), found["j"].to_numpy()
    matrix = np.zeros((i.max() + 1, j.max() + 1), object)
    matrix[i, j] = found["v"].to_pylist()
    return matrix


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: rows fitted, whole centre and what the mean of each entry exceeds it by (times ``n``), components, eigenvalues."""

    n: int
    centre: np.ndarray
    excess: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray

    def deviations(self, scaled: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, exact: as Python numbers where longs might not hold the squares' sum."""
        near = scaled - self.centre
        fits = (np.abs(near.astype(float)).max(initial=0.0) + 1) * self.n * scaled.shape[1] ** 0.5 < 2.0**31
        return near.astype(np.int64 if fits else object) * self.n - self.excess

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(float) @ (self.components.T / np.sqrt(self.eigenvalues))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows whose vector can be scaled and has the commonest length (of equally common ones the longest)."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= _EXACT / SCALE))
    whole = vectors.select("vec_id", "embedding").filter(F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0))
    length = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.filter(F.size("embedding") == (length.length if length else 0))


def fit(vectors: DataFrame, components: int) -> tuple[Whitening, np.ndarray]:
    """The whitening of all ``vectors`` (as from ``usable``, not empty) and each component's share of the variance."""
    whole = "decimal(38,0)"
    *sums, n = (int(v) for v in _summed(vectors, lambda x: exact_product(np.ones((len(x), 1)), np.column_stack((x, np.ones(len(x), np.int64)))), whole)[0])
    centre, excess = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    scatter = _summed(vectors, lambda x: exact_product(x - centre, x - centre), whole)
    # The centre is off the mean by less than one, which whole numbers put right without loss.
    shift = excess.astype(object)
    covariance = np.array([[int(v) for v in row] for row in scatter], object) * n - np.outer(shift, shift)
    covariance = (covariance / n**2).astype(float)
    directions, values = principal_components(covariance, components)
    return Whitening(n, centre, excess, directions, values), values / max(np.trace(covariance), np.finfo(float).tiny)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project every vector on the strongest components of all, each with mean zero and variance one.

    An entry ``c`` counts as floor(64 c); a constant added to all entries would
    change nothing in the result.  Vectors that are null or
    empty, hold null or non-finite entries or ones beyond 2^47, or have another
    length than most are left out.  Repeated rows count each time.  Components
    without variance are left out too, so equal vectors get empty arrays.

    Returns a row for each vector that takes part: ``vec_id``; ``n``, their
    number; ``deviation``, the sum over its entries x of (n x - S)^2 with S the
    entry's sum over all rows (exact; null if a long can't hold it); the arrays
    ``whitened`` and ``explained`` (share of all variance) by component; and
    ``identity_error``, by how much the covariance of the whitened rows differs
    from the identity at most.
    """
    kind, rows = dict(vectors.dtypes)["vec_id"], usable(vectors)
    columns = f"vec_id {kind}, n long, deviation long, whitened array<double>"
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], f"{columns}, explained array<double>, identity_error double")
    model, explained = fit(rows, components)

    def covariance(scaled: np.ndarray) -> np.ndarray:
        white = model.whiten(model.deviations(scaled))
        return white.T @ white

    error = 0.0
    if len(explained):
        error = float(np.abs(_summed(rows, covariance, "double").astype(float) / model.n - np.eye(len(explained))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = model.deviations(_scaled(batch.column(1)))
            squares = [s if s < 2**63 else None for s in (away * away).sum(1).tolist()]
            white = model.whiten(away)
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(white), model.n)), pa.array(squares, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["vec_id", "n", "deviation", "whitened"])

    return (rows.mapInArrow(project, columns)
            .withColumn("explained", F.lit(explained.tolist()) if len(explained) else F.array().cast("array<double>"))
            .withColumn("identity_error", F.lit(error)))
