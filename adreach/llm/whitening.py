"""Whitening of embeddings: their principal components, each scaled to unit variance.

Spark sums up the scatter matrix of the distinct vectors; what is left is a
matrix of dimensions x dimensions. A pivoted Cholesky factorisation turns it
into a triangular factor, and one-sided Jacobi rotations make the columns of
that factor orthogonal: their squared lengths are the eigenvalues, their
directions the components. The scatter is never diagonalised itself, so small
eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adreach.llm.vectors import matrix, summed
from adreach.session import cut_lineage

EPSILON = np.finfo(np.float64).eps


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with factor @ factor.T = scatter, one column for each rank of the matrix.

    Rows keep the order of ``scatter``; taken in pivot order they are lower
    triangular. A dimension counts as used up once rounding could explain what is left of it.
    """
    left = np.diag(scatter).astype(np.float64).copy()
    least = left * len(left) * EPSILON
    factor = np.zeros((len(left), 0))
    while (open_ := left > least).any():
        pivot = int(np.argmax(np.where(open_, left, -1)))
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[~open_] = 0
        factor = np.column_stack([factor, column])
        left = np.where(open_, left - column ** 2, 0)
        left[pivot] = 0
    return factor


def round_robin(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rounds of disjoint pairs of 0 to n - 1 that together hold every pair once."""
    ring = np.arange(n + n % 2)
    for _ in range(len(ring) - 1):
        a, b = ring[:len(ring) // 2], ring[:len(ring) // 2 - 1:-1]
        real = (a < n) & (b < n)
        yield a[real], b[real]
        ring[1:] = np.roll(ring[1:], 1)


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision."""
    columns, turned = factor.copy(), True
    while turned:
        turned = False
        for a, b in round_robin(columns.shape[1]):
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            wide = np.abs(xy) > 4 * len(columns) * EPSILON * np.sqrt(xx * yy)
            if not wide.any():
                continue
            turned = True
            half = (yy - xx) / np.where(wide, 2 * xy, 1)
            tangent = np.where(wide, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
    return columns


@dataclass(frozen=True)
class Whitening:
    """What the fit found. ``middle`` is a whole-number vector near the mean, ``sums`` the sums of distances from it."""

    n: int = 0
    middle: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sums: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.middle) - self.sums / self.n) @ self.weights

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean, times n squared; null where 64 bits can't hold it."""
        away = self.n * (x - self.middle) - self.sums
        fits = (away.astype(np.float64) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
        return [int(d) if ok else None for d, ok in zip((away * away).sum(1), fits)]


def fit_whitening(vectors: DataFrame, vector: str = "x", components: int = 16) -> Whitening:
    """Learn from every distinct vector of whole numbers, each counted once.

    There are fewer components if the vectors span fewer dimensions: none for
    an empty table or a single vector.
    """
    distinct = cut_lineage(vectors.select(vector).distinct())
    head = summed(distinct, vector, lambda x: np.append(len(x), x.sum(0)), "long")
    if not len(head):
        return Whitening()
    n, *totals = head.tolist()
    middle = np.array([t // n for t in totals], np.int64)
    sums = [t % n for t in totals]

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - middle).astype(np.float64)
        return (near.T @ near).ravel()

    # The middle is less than 1 off the mean; whole numbers take out that rest without rounding.
    raw = summed(distinct, vector, products, "double").reshape(len(sums), -1)
    scatter = np.array([[(n * int(p) - a * b) / n ** 2 for p, b in zip(row, sums)] for row, a in zip(raw, sums)])
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    values = (columns ** 2).sum(0)
    largest = np.argsort(-values, kind="stable")[:components]
    # A column over its length is the component; over its length once more, it scales to unit variance.
    found = Whitening(n, middle, np.array(sums, np.int64), columns[:, largest] / values[largest],
                      values[largest] / max(np.trace(scatter), EPSILON))
    if not len(largest):
        return found

    def spread(x: np.ndarray) -> np.ndarray:
        z = found.whitened(x)
        return (z.T @ z).ravel()

    covariance = summed(distinct, vector, spread, "double").reshape(len(largest), -1) / n
    error = float(np.abs(covariance - np.eye(len(largest))).max())
    return Whitening(n, found.middle, found.sums, found.weights, found.explained, error)


def whitened_rows(vectors: DataFrame, model: Whitening, key: str, vector: str = "x") -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling share of the variance."""
    k = len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (batch.num_rows and k):
                continue
            x = matrix(batch, vector)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), model.n)), pa.array(model.deviation(x), pa.int64()).take(pa.array(each)),
                 pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(np.full(len(each), model.identity_error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, vector).mapInArrow(
        run, f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
