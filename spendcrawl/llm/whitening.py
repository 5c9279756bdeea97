"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The covariance is that of the distinct vectors, so hot copies do not bend the components.
Tasks sum products of centred vectors; only one number per pair of dimensions reaches
Spark's driver. There a pivoted Cholesky factorisation writes the covariance as L L', and
one-sided Jacobi rotations make the columns of L orthogonal. Their squared norms are then
the eigenvalues and the columns, scaled to length one, the components. The covariance
itself is never rotated, which keeps small eigenvalues accurate.

Components are counted in whole steps of 1/256, so sums and deviations are exact.

Defined results: vectors that are null, or hold null, NaN or infinite entries, are left out;
missing entries of shorter vectors count as 0; repeated rows give repeated results but count
once in the fit; components without variance are left out, so one distinct vector, or an
empty table, gives no rows; columns other than ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcrawl.llm.common import saved

SCALE = 256
COMPONENTS = 4
PRECISION = 1e-15  # columns count as orthogonal below this cosine


def whole_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: every entry c as floor(scale * c), vectors filled up with 0 to one length."""
    value = F.transform("embedding", lambda c: c.cast("double"))
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(math.inf)))
    rows = table.where(F.col("embedding").isNotNull() & ~odd)
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    vector = F.transform(value, lambda c: F.floor(c * scale).cast("long"))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("embedding"))
    return rows.select("vec_id", F.when(F.size("embedding") == size, vector).otherwise(F.concat(vector, missing)).alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass
class Whitening:
    n: int  # distinct vectors
    sums: np.ndarray  # of each dimension over them
    values: np.ndarray  # variances of the components, falling
    components: np.ndarray  # one unit vector per row
    variance: float  # of all dimensions together
    error: float = 0.0  # largest entry of the whitened covariance minus the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; whole steps are taken off first, so large means cost no precision."""
        whole, rest = np.divmod(self.sums, self.n)
        return (vectors - whole).astype(float) - rest / self.n

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components of each vector."""
        return self.centred(vectors) @ (self.components / np.sqrt(self.values)[:, None]).T

    def deviations(self, vectors: np.ndarray) -> np.ma.MaskedArray:
        """Sum over dimensions of (n x - S)^2, exactly; masked where it exceeds 64 bits."""
        far = float(self.n) ** 2 * (self.centred(vectors) ** 2).sum(1) > 2.0**63 * (1 - 1e-9)
        whole, rest = np.divmod(self.sums, self.n)
        return np.ma.masked_array((((vectors - whole) * self.n - rest) ** 2).sum(1), far)


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L L' = ``matrix``; the dimension with most variance left comes first each time.

    With its rows in the order of those choices L is triangular. Ends at the matrix's rank.
    """
    left = matrix.diagonal().copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0)
    columns = np.zeros((0, len(left)))
    chosen: list[int] = []
    while len(chosen) < len(left) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[pivot] - (columns[:, pivot, None] * columns).sum(0)) / math.sqrt(left[pivot])
        column[chosen] = 0
        columns = np.vstack([columns, column])
        chosen.append(pivot)
        left -= column**2
        left[chosen] = 0
    return columns.T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; every round turns disjoint pairs at once."""
    rows = factor.T.copy()
    if len(rows) % 2:
        rows = np.vstack([rows, np.zeros(rows.shape[1])])
    ring = np.arange(len(rows))
    turned = len(rows) > 0
    while turned:
        turned = False
        for _ in range(len(rows) - 1):
            a, b = ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]
            aa, bb, ab = ((rows[x] * rows[y]).sum(1) for x, y in ((a, a), (b, b), (a, b)))
            turn = np.abs(ab) > PRECISION * np.sqrt(len(rows) * aa * bb)
            if turn.any():
                turned = True
                a, b, slope = a[turn], b[turn], (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)[:, None]
                sine = cosine * tangent[:, None]
                rows[a], rows[b] = cosine * rows[a] - sine * rows[b], sine * rows[a] + cosine * rows[b]
            ring[1:] = np.roll(ring[1:], 1)
    return rows.T


def _products(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the products of each pair of the ``size`` numbers that ``of`` gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = of(_matrix(batch.column(0)))
            total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    parts = vectors.select("vector").mapInArrow(run, "i long, j long, value double")
    matrix = np.zeros((size, size))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        matrix[i, j] = matrix[j, i] = value
    return matrix


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows, and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(len(batch), _matrix(batch.column(0)).sum(0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums)) - 1), pa.array(sums)], ["i", "value"])

    parts = vectors.select("vector").mapInArrow(run, "i long, value long")
    totals = [value for _, value in sorted(parts.groupBy("i").agg(F.sum("value")).collect())]
    return (totals[0] if totals else 0), np.array(totals[1:], np.int64)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the leading components from the distinct vectors of a table of whole vectors."""
    distinct = saved(vectors.select("vector").distinct(), "vectors")
    n, sums = _sums(distinct)
    model = Whitening(n, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0)
    if not len(sums):
        return model
    covariance = _products(distinct, len(sums), model.centred) / n
    columns = orthogonal_columns(cholesky(covariance))
    values = (columns**2).sum(0)
    leading = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > 0]
    model.values, model.variance = values[leading], float(covariance.trace())
    model.components = (columns[:, leading] / np.sqrt(model.values)).T
    whitened = _products(distinct, len(leading), model.project) / n
    model.error = float(np.abs(whitened - np.eye(len(leading))).max(initial=0))
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector and component.

    Columns: ``vec_id``; ``component`` from 1; ``n``, the distinct vectors of the fit;
    ``deviation``, the sum over dimensions of (n x - S)^2, null beyond 64 bits; ``whitened``;
    ``explained``, the component's share of all variance; and ``identity_error``.
    """
    k = len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if k else ():
            rows = _matrix(batch.column(1))
            far = model.deviations(rows)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * k, model.n)),
                pa.array(np.repeat(far.data, k), mask=np.repeat(np.ma.getmaskarray(far), k)),
                pa.array(model.project(rows).ravel()),
                pa.array(np.tile(model.values / model.variance, len(rows))),
                pa.array(np.full(len(rows) * k, model.error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [field.split()[0] for field in schema.split(", ")]
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(run, schema)
