"""Whitening of embeddings: centred, turned onto their principal axes and scaled to variance one.

The axes come from spectral divide and conquer.  The polar factor of the
covariance less a shift is +1 on the directions with more variance than the
shift and -1 on the others.  It so splits the space into two invariant parts,
which are split again until each is one axis.  Polar factors are computed by the
dynamically weighted Halley iteration (QDWH).  Only sums of the size of the
covariance reach the driver, and only the axes are broadcast.

Entries count as whole numbers, floor(256 * entry), so copies are recognised
exactly.  Each distinct vector counts once in the mean and the covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.storage import stored
from chatlens.llm.vectors import cluster_sum, common_length, scaled_rows

SCALE = 256.0
FLAT = 1e-12  # axes with less than this share of the variance have none


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric, non-singular matrix, by QR-based QDWH steps."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = np.finfo(float).eps / n  # no singular value of x that matters is smaller
    for _ in range(12):
        gap = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + gap)
        p = root + 0.5 * np.sqrt(8 - 4 * gap + 8 * (2 - low**2) / (low**2 * root))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0], 2)
        last, x = x, q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if 1 - low < 1e-15 and np.linalg.norm(x - last) < 1e-14 * n:
            break
    return x


def split_space(a: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces of ``a``, the one with the larger eigenvalues first; None if all are equal."""
    n, size = len(a), np.linalg.norm(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * np.finfo(float).eps * size:
        return None
    best = None
    # The mean always lies between two eigenvalues; another shift serves if one of them is too close to it.
    for step in (0.0, 0.1, -0.1, 0.25, -0.25, 0.5, -0.5):
        above = (polar_factor(a - (middle + step * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < n:
            continue
        basis = np.linalg.qr(above @ random.standard_normal((n, rank)))[0]
        basis = np.linalg.qr(above @ basis, mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(lower.T @ a @ upper)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 1e-14 * n * size:
            break
    return best and best[1:]


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns, by splitting invariant subspaces."""
    random = np.random.default_rng(1)
    axes, waiting = [], [np.eye(len(covariance))]
    while waiting:
        basis = waiting.pop()
        halves = split_space(basis.T @ covariance @ basis, random) if basis.shape[1] > 1 else None
        if halves:
            waiting += [basis @ half for half in halves]
        else:
            axes.append(basis)
    axes = np.linalg.qr(np.hstack(axes))[0]
    values = np.einsum("ij,ij->j", axes, covariance @ axes)
    order = np.argsort(-values, kind="stable")
    return values[order], axes[:, order]


@dataclass
class Whitening:
    """A fitted whitening: number of distinct vectors, their sums, and all axes with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    identity_error: float = 0.0

    def projection(self, components: int) -> np.ndarray:
        """Columns that give the first components at variance one; NaN for axes without variance."""
        some = self.variances[:components]
        flat = some <= FLAT * max(self.variances.sum(), np.finfo(float).tiny)
        return self.axes[:, :components] / np.sqrt(np.where(flat, np.nan, some))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, length)


def fit(vectors: DataFrame, column: str, length: int, components: int) -> Whitening:
    """Learn the whitening from the distinct vectors of ``column``; its identity error is that of the first components."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scaled_rows(batch.column(0), length, SCALE)[1]
            yield pa.RecordBatch.from_pydict({"x": pa.array([row.tobytes() for row in values], pa.binary())})

    distinct = stored(vectors.select(column).mapInArrow(scaled, "x binary").distinct(), "distinct-vectors")

    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(len(batch), _matrix(batch.column(0), length).sum(axis=0))

    n, *sums = cluster_sum(distinct, count_and_sum, (length + 1,), np.int64)
    sums = np.array(sums, np.int64)
    if not n:
        return Whitening(0, sums, np.zeros(length), np.eye(length))
    mean = sums / n

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = _matrix(batch.column(0), length) - mean
        return centred.T @ centred

    model = Whitening(int(n), sums, *principal_axes(cluster_sum(distinct, scatter, (length, length), float) / n))
    projection = model.projection(components)
    projection = projection[:, ~np.isnan(projection[0])]

    def white_scatter(batch: pa.RecordBatch) -> np.ndarray:
        white = (_matrix(batch.column(0), length) - mean) @ projection
        return white.T @ white

    size = projection.shape[1]
    if size:
        model.identity_error = float(np.abs(cluster_sum(distinct, white_scatter, (size, size), float) / n - np.eye(size)).max())
    return model


def deviations(values: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n * x - sums)^2 of every row, exact; NULL where it exceeds 64 bits."""
    rough = ((values.astype(float) * n - sums) ** 2).sum(axis=1)
    out = np.zeros(len(values), np.int64)
    fits = rough < 9e18
    out[fits] = ((values[fits] * n - sums) ** 2).sum(axis=1)
    return pa.array(out, mask=~fits)


def whiten(vectors: DataFrame, components: int = 4, column: str = "embedding") -> DataFrame:
    """The first ``components`` whitened components of every vector, one row each.

    Columns: vec_id, component (from 1), n (distinct vectors), deviation (squared
    distance from the mean, times n squared), whitened, explained (the component's
    share of all variance) and identity_error (how far the whitened components'
    covariance is from the identity).

    Vectors that are NULL or hold a NULL or non-finite entry are left out, as are
    those of another length than most.  A component without variance has a NULL
    whitened value.  Repeated rows are returned as often as they occur, a row
    without a vec_id too; extra columns are not carried.  An empty table gives no row.
    """
    length = common_length(vectors, column)
    model = fit(vectors, column, length, components) if length else Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    number = min(components, length)
    projection, total = model.projection(number), model.variances.sum()
    explained = model.variances[:number] / total if total > 0 else np.zeros(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not model.n:
                continue
            rows, values = scaled_rows(batch.column(1), length, SCALE)
            white = ((values - model.sums / model.n) @ projection).ravel()
            again = np.repeat(np.arange(len(rows)), number)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(rows[again])),
                "component": pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(rows))),
                "n": pa.array(np.full(len(again), model.n)),
                "deviation": deviations(values, model.n, model.sums).take(pa.array(again)),
                "whitened": pa.array(white, mask=np.isnan(white)),
                "explained": pa.array(np.tile(explained, len(rows))),
                "identity_error": pa.array(np.full(len(again), model.identity_error))})

    return vectors.select(F.col("vec_id").cast("bigint"), column).mapInArrow(
        run, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
