"""Whiten vectors along the principal components of their covariance.

The covariance is added up in one pass over centred vectors.  Its components are
found by spectral divide and conquer: the polar factor of the covariance minus a
shift tells the eigenvalues above the shift from those below, which gives a
projector on either invariant subspace, and each subspace is split again until it
has one component.  The components are then sent to every task, which projects
its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

EPS = np.finfo(float).eps
#: So many rows are multiplied at a time.
BLOCK_ROWS = 4096


def is_complete(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers; never NULL."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def vector_blocks(column: pa.ListArray, rows: int = BLOCK_ROWS) -> Iterator[np.ndarray]:
    """The vectors of an Arrow column, all of one length, as matrices of up to ``rows`` rows."""
    for start in range(0, len(column), rows):
        part = column.slice(start, rows)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    Each step is one QR decomposition.  The weights follow a lower bound of the
    smallest singular value, so that a handful of steps is enough for any matrix
    that is regular in double precision.
    """
    n = len(a)
    x = a / max(np.abs(a).sum(axis=0).max(), np.finfo(float).tiny)
    low = EPS / 2
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        weight_a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        weight_b = (weight_a - 1) ** 2 / 4
        weight_c = weight_a + weight_b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(weight_c) * x, np.eye(n)]))
        new = weight_b / weight_c * x + (weight_a - weight_b / weight_c) / np.sqrt(weight_c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (weight_a + weight_b * square) / (1 + weight_c * square))
        done = np.abs(new - x).max() < 10 * EPS ** (1 / 3) and 1 - low < 10 * EPS
        x = new
        if done:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if ``a`` is a multiple of one."""
    n = len(a)
    diagonal = np.diag(a)
    if np.abs(a - np.eye(n) * diagonal.mean()).max() <= 4 * n * EPS * scale:
        return None
    # The diagonal lies within the eigenvalues, so these shifts leave some on both sides.  One
    # that hits an eigenvalue splits badly, which the part that couples the subspaces tells.
    start = np.random.default_rng(n).standard_normal((n, n))
    best, least = None, np.inf
    for part in (0.5, 0.382, 0.618, 0.25, 0.75, 0.125, 0.875, 0.45, 0.55):
        shift = np.quantile(diagonal, part) if np.ptp(diagonal) > n * EPS * scale else diagonal.mean() + (part - 0.5) * np.abs(a - np.diag(diagonal)).max()
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        size = int(round(np.trace(above)))
        if not 0 < size < n:
            continue
        basis = np.hstack([above @ start[:, :size], start[:, size:] - above @ start[:, size:]])
        for _ in range(2):  # projecting an orthonormal basis once more removes what the first QR amplified
            basis, _ = np.linalg.qr(basis)
            basis = np.hstack([above @ basis[:, :size], basis[:, size:] - above @ basis[:, size:]])
        basis, _ = np.linalg.qr(basis)
        upper, lower = basis[:, :size], basis[:, size:]
        coupling = np.abs(lower.T @ a @ upper).max()
        if coupling < least:
            best, least = (upper, lower), coupling
        if coupling <= 8 * n * EPS * scale:
            break
    return best


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    The entry of largest size in each eigenvector is positive.
    """
    scale = np.abs(a).sum(axis=0).max() if len(a) else 0.0
    found: list[tuple[float, np.ndarray]] = []
    todo = [np.eye(len(a))]  # bases of subspaces still to be split; those of larger eigenvalues last
    while todo and len(found) < count:
        basis = todo.pop()
        inner = basis.T @ a @ basis
        parts = _split((inner + inner.T) / 2, scale) if basis.shape[1] > 1 else None
        if parts is None:
            found += [(float(v @ a @ v), v) for v in basis.T]
        else:
            todo += [basis @ parts[1], basis @ parts[0]]
    found = sorted(found, key=lambda x: -x[0])[:count]
    vectors = np.array([v for _, v in found]).reshape(len(found), len(a))
    signs = np.sign(np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], 1)) if len(found) else 1
    return np.array([e for e, _ in found]), vectors * signs


@dataclass
class Whitening:
    """``n`` vectors with entry sums ``sums``; ``components`` are rows, with variances ``variances`` of ``total``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(self.n, 1)) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _sum_up(moments: Callable[[np.ndarray], np.ndarray], column: str) -> Callable:
    """Adds up what ``moments`` gives for blocks of vectors; one row for each row of that matrix and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            for block in vector_blocks(batch.column(column)):
                new = moments(block)
                total, n = new if total is None else total + new, n + len(block)
        if total is not None:
            yield pa.RecordBatch.from_pydict({
                "i": pa.array(range(len(total)), pa.int32()), "n": pa.array([n] * len(total), pa.int64()), "part": pa.array(total.tolist())})

    return run


def _moments(vectors: DataFrame, column: str, moments: Callable[[np.ndarray], np.ndarray], kind: str) -> tuple[int, np.ndarray]:
    """Number of vectors, and the sum over all of them of the matrix ``moments``."""
    parts = vectors.select(column).mapInArrow(_sum_up(moments, column), f"i int, n bigint, part array<{kind}>")
    table = (
        parts.select("i", "n", F.posexplode("part").alias("j", "value"))
        .groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).orderBy("i", "j").toArrow()
    )
    if not table.num_rows:
        return 0, np.zeros((0, 0))
    return table["n"][0].as_py(), table["value"].to_numpy().reshape(table["i"][-1].as_py() + 1, -1)


def complete_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries and the length that most such vectors have (the shorter of two)."""
    rows = rows.where(is_complete(column) & (F.size(column) > 0))
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    return rows.where(F.size(column) == lengths[0].length) if lengths else rows


def learn_whitening(vectors: DataFrame, column: str, count: int = 8) -> Whitening:
    """Whitening along the ``count`` leading components of all ``vectors``, which are complete and of one length.

    Entries are centred before they are multiplied, and the covariance is divided
    by the number of vectors.  Whole numbers are centred by a whole number near
    their mean, which keeps products exact.  The driver receives one matrix of
    length by length.  Components without variance, such as those beyond the
    number of distinct vectors, are left out; without vectors there are none.
    """
    whole = isinstance(vectors.schema[column].dataType.elementType, IntegralType)
    n, sums = _moments(vectors, column, lambda x: x.sum(axis=0, keepdims=True), "bigint" if whole else "double")
    if not n:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = sums[0] / n
    near = np.round(mean) if whole else mean

    def products(block: np.ndarray) -> np.ndarray:
        centred = (block - near).astype(float)
        return centred.T @ centred

    _, square = _moments(vectors, column, products, "double")
    rest = mean - near
    covariance = square / n - np.outer(rest, rest)
    variances, components = leading_components((covariance + covariance.T) / 2, count)
    some = variances > len(mean) * EPS * max(np.abs(covariance).sum(axis=0).max(), 0)
    return Whitening(n, sums[0], components[some], variances[some], float(np.trace(covariance)))


def whiten(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``rows`` with ``whitened``, one value for each component of ``model``.

    The vectors must be complete and as long as those that were learned from.  A
    column named ``whitened`` is replaced; all others stay as they are.
    """
    others = rows.drop("whitened")
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for block in vector_blocks(batch.column(column)):
                values = sent.value.apply(block)
                ends = pa.array(np.arange(len(block) + 1) * values.shape[1], pa.int32())
                yield batch.slice(start, len(block)).append_column("whitened", pa.ListArray.from_arrays(ends, pa.array(values.ravel(), pa.float64())))
                start += len(block)

    return others.mapInArrow(run, StructType([*others.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest absolute entry of the covariance of whitened vectors minus the identity; 0 without vectors."""
    n, sums = _moments(whitened, column, lambda x: x.sum(axis=0, keepdims=True), "double")
    if not sums.size:
        return 0.0
    mean = sums[0] / n
    _, square = _moments(whitened, column, lambda x: (x - mean).T @ (x - mean), "double")
    return float(np.abs(square / n - np.eye(len(mean))).max())
