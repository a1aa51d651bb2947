"""Whitening of embeddings: centred vectors on their strongest components, each with variance one.

Spark sums the vectors and the products of their centred entries, so the driver
holds one square matrix of the vectors' dimension and no vector.  Its
eigenvectors come from contour integration: inertia counts cut the spectrum
into intervals with few eigenvalues, complex shifted solves on a circle around
an interval project onto its eigenvectors, and Rayleigh-Ritz extracts them.  An
interval is done only when it has as many as its inertia count.

Defined results: vectors that are null, empty, of another length than most, or
hold null, non-finite or huge entries (2^40 and more) take no part.  Directions without
variance have no component, so equal vectors alone, or none, give no rows.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HUGE = 2.0 ** 40
STEPS, OFFSET = 64, 1_000_000  # entries are counted in steps of 1/64, from this offset
NODES = 8                      # solves on the upper half of a circle
TOGETHER = 8                   # eigenvalues sought in one interval
NO_VARIANCE = 1e-10            # share of the total variance below which a direction counts as flat
PASSES = 60


@dataclass(frozen=True)
class Whitening:
    """Sums of all fitted vectors, and the components by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float   # largest entry by which the covariance of whitened vectors differs from the identity


def count_below(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues below ``shift``: the negative pivots of the shifted matrix."""
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    for i in range(len(rest)):
        k = i + int(np.abs(np.diag(rest)[i:]).argmax())
        rest[[i, k]] = rest[[k, i]]
        rest[:, [i, k]] = rest[:, [k, i]]
        pivot = rest[i, i] or np.finfo(float).tiny
        negative += pivot < 0
        rest[i + 1:, i + 1:] -= np.outer(rest[i + 1:, i], rest[i, i + 1:] / pivot)
    return negative


def intervals(matrix: np.ndarray, low: float, high: float) -> Iterator[tuple[float, float, int]]:
    """Intervals with their eigenvalue counts, highest first, cut where no eigenvalue is near."""
    found = count_below(matrix, high) - count_below(matrix, low)
    width = high - low
    if found <= TOGETHER or width < 1e-6 * high:
        if found:
            yield low, high, found
        return
    places = ((low + width * share, width * margin) for margin in (1e-2, 1e-3, 1e-5, 0) for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.3, 0.7))
    cut = next(at for at, gap in places if not gap or count_below(matrix, at - gap) == count_below(matrix, at + gap))
    yield from intervals(matrix, cut, high)
    yield from intervals(matrix, low, cut)


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie in an interval."""
    size = len(matrix)
    angles = np.pi * (np.arange(NODES) + 0.5) / NODES
    offsets = (high - low) / 2 * np.exp(1j * angles)
    solvers = [np.linalg.inv(((low + high) / 2 + z) * np.eye(size) - matrix) for z in offsets]
    projector = sum((z * solver).real for z, solver in zip(offsets, solvers)) / NODES
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + TOGETHER)))
    for _ in range(PASSES):
        basis, _ = np.linalg.qr(projector @ basis)
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        exact = np.linalg.norm(matrix @ basis - basis * values, axis=0) < 1e-11 * np.abs(matrix).sum(axis=0).max()
        inside = exact & (values > low) & (values < high)
        if inside.sum() == count:
            return basis[:, inside]
    raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues of a covariance matrix, largest first, and their eigenvectors as columns."""
    total, found = np.trace(matrix), []
    if total > 0:
        for interval in intervals(matrix, NO_VARIANCE * total, 1.1 * total):
            found.append(eigenvectors_between(matrix, *interval))
            if sum(x.shape[1] for x in found) >= most:
                break
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    basis, _ = np.linalg.qr(np.hstack(found))
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:most], (basis @ turn)[:, ::-1][:, :most]


def in_steps(vectors: np.ndarray) -> np.ndarray:
    return np.floor(STEPS * vectors.astype(float)).astype(np.int64) + OFFSET


def summed(vectors: DataFrame, vector: str, size: int, kind: str, part) -> np.ndarray:
    """The sum over all vectors of ``part(matrix of some vectors)``, added up in every task before the shuffle."""
    def sums(batches):
        total = 0
        for batch in batches:
            total = total + part(in_steps(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    cells = vectors.select(vector).mapInArrow(sums, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([x.value for x in cells.orderBy("place").collect()])


def usable(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < HUGE, F.lit(False)))


def fit(vectors: DataFrame, components: int = 32, vector: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """The rows that take part, and the whitening fitted to all of them (None without any)."""
    rows = vectors.where(usable(F.col(vector)))
    lengths = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return rows, None
    size, n = lengths["size"], lengths["count"]
    rows = rows.where(F.size(vector) == size)
    sums = summed(rows, vector, size, "long", lambda x: x.sum(axis=0))
    mean = sums / n
    covariance = summed(rows, vector, size, "double", lambda x: (x - mean).T @ (x - mean)).reshape(size, size) / n
    variances, directions = leading_components((covariance + covariance.T) / 2, components)
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0)
    return rows, Whitening(n, sums, directions, variances, variances / np.trace(covariance), float(error))


def whitened(vector: Column, by: Whitening) -> Column:
    """``(deviation, whitened)`` of a vector column.

    ``deviation`` is the exact sum over the dimensions of (n * x - sum)^2, null where a long can't hold it;
    ``whitened`` has one entry for each component.
    """
    near = by.sums // by.n  # keeps the products below small
    rest = by.sums - by.n * near

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        steps = in_steps(np.stack(column.to_numpy())) if len(column) else np.zeros((0, len(near)), dtype=np.int64)
        apart = by.n * (steps - near) - rest
        fits = np.square(apart.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        deviation = pd.Series(np.square(apart).sum(axis=1), dtype="Int64").where(fits)
        places = (steps - by.sums / by.n) @ by.directions / np.sqrt(by.variances)
        return pd.DataFrame({"deviation": deviation, "whitened": list(places)})

    return project(vector)
