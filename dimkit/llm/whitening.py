"""Whitening of embeddings: uncorrelated components of equal spread, from singular values.

The covariance matrix is never formed, which would square the errors. Each task reduces its centred
vectors to a triangle by QR, block by block; triangles are joined the same way until one is left. Its
size depends on the length of a vector alone, so the rest is done at once: Householder reflections make
it bidiagonal, the qd algorithm with shifts finds the singular values, and twisted factorisations
the direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.llm.frames import column, stored

BLOCK = 4096  # vectors reduced at a time
JOINERS = 32  # tasks that join the triangles of all others
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted to."""

    n: int  # different vectors
    sums: list  # of each dimension, exact for whole numbers
    variances: np.ndarray  # of each component, falling
    total_variance: float  # of all dimensions
    directions: np.ndarray  # a column for each component: a unit vector over the component's spread
    identity_error: float  # how far the whitened vectors' covariance is from the identity, at most

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        near = np.array([round(s / self.n) for s in self.sums], float)
        rest = np.array([float(s - self.n * int(a)) / self.n for s, a in zip(self.sums, near)])
        return vectors - near - rest  # two steps keep the digits of small differences between large numbers


def fit_whitening(df: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """Fit to the vectors of ``df``, each different one counted once.

    Null vectors and those with a null, NaN or infinite entry are left out. So are those whose length is
    not the most frequent one (of equals, the greatest). There are at most ``components`` components, and
    no more than the vectors have dimensions of any spread. None if no vector is left.
    """
    vectors = df.select(column(vector_col).alias("v")).where(usable(F.col("v"))).distinct()
    vectors = stored(vectors.withColumn("length", F.size("v")), "vectors")
    sums = vectors.select("length", F.posexplode("v")).groupBy("length", "pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    rows = sums.collect()  # one for each dimension and length
    if not rows:
        return None
    n, length = max((r.n, r.length) for r in rows)
    vectors = vectors.where(F.col("length") == length).select("v")
    plain = Whitening(n, [r["sum"] for r in sorted(rows, key=lambda r: r.pos) if r.length == length], np.zeros(0), 0.0, np.zeros((length, 0)), 0.0)

    def reduce_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(_triangle((plain.centred(block) for block in _blocks(batches, length)), length))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(_triangle(_blocks(batches, length), length))

    triangles = vectors.mapInArrow(reduce_vectors, "v array<double>")
    for tasks in (JOINERS, 1):
        triangles = triangles.repartition(tasks).mapInArrow(join, "v array<double>")
    variances, total, directions = _components(np.array(triangles.head().v).reshape(length, length), n, components)
    fit = Whitening(n, plain.sums, variances, total, directions, 0.0)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((len(variances), len(variances)))
        for block in _blocks(batches, length):
            white = fit.centred(block) @ directions
            own += white.T @ white
        yield _row(own)

    sums = vectors.mapInArrow(products, "v array<double>").select(F.posexplode("v")).groupBy("pos").agg(F.sum("col").alias("sum"))
    covariance = np.array([r["sum"] for r in sums.orderBy("pos").collect()]).reshape(len(variances), -1) / n
    error = float(np.abs(covariance - np.eye(len(variances))).max(initial=0))
    return Whitening(n, plain.sums, variances, total, directions, error)


def usable(vector: Column) -> Column:
    """Whether a vector is not null and has only finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def whitened(vector: Column, fit: Whitening) -> Column:
    """Each vector's components, as ``array<double>``; null for vectors that the fit leaves out."""
    length = len(fit.sums)

    @F.arrow_udf(T.ArrayType(T.DoubleType(), False))
    def project(vectors: pa.Array) -> pa.Array:
        values = vectors.drop_null().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
        white = fit.centred(values) @ fit.directions
        sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), white.shape[1], 0)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(white.ravel()), mask=vectors.is_null())

    fits = usable(vector) & (F.size(vector) == length)
    return F.when(fits, project(F.when(fits, vector)))


def _row(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([matrix.ravel()], pa.list_(pa.float64()))], ["v"])


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        values = batch.column("v").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
        yield from (values[i : i + BLOCK] for i in range(0, len(values), BLOCK))


def _triangle(blocks: Iterator[np.ndarray], length: int) -> np.ndarray:
    """The square triangle R whose R'R is that of all rows."""
    found = np.zeros((length, length))
    for block in blocks:
        found = np.linalg.qr(np.vstack([found, block]), mode="r")
    return found


def _components(triangle: np.ndarray, n: int, components: int) -> tuple[np.ndarray, float, np.ndarray]:
    """The variances of the foremost components, that of all, and the directions over the spread."""
    diagonal, beside, right = _bidiagonal(triangle)
    squares = np.sort(_singular_squares(diagonal**2, beside**2))[::-1]
    squares = squares[: min(components, n)]
    squares = squares[squares > (len(diagonal) * EPS) ** 2 * squares.max(initial=0)]
    vectors = right @ _eigenvectors(diagonal, beside, squares)
    return squares / n, float((triangle**2).sum() / n), vectors / np.sqrt(squares / n)


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector u for which x - 2u(u'x) has only its first entry."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(u)
    return u / size if size else u


def _bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U'AV for orthogonal U and V, and V."""
    a, right = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a)):
        u = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < len(a):
            u = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ u, u)
    return a.diagonal().copy(), a.diagonal(1).copy(), right


def _singular_squares(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, given the squares of its entries.

    Each step of the differential qd algorithm takes a shift off all squares. One that is too large
    shows in a negative number; the step is then done again with a smaller one.
    """
    found, parts = [], [(q.tolist(), [*e.tolist(), 0.0], 0.0)]
    while parts:
        q, e, taken = parts.pop()
        bound = min(q)
        while len(q) > 1:
            cut = next((i for i in range(len(q) - 2, -1, -1) if _apart(q[i], e[i], q[i + 1], taken)), None)
            if cut is not None:
                parts.append((q[: cut + 1], [*e[:cut], 0.0], taken))
                q, e, bound = q[cut + 1 :], e[cut + 1 :], min(q[cut + 1 :])
                continue
            shift = bound
            while (step := _qd_step(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * taken else 0.0
            q, e, bound = step
            taken += shift
        found.append(taken + q[0])
    return np.array(found)


def _apart(left: float, joint: float, right: float, taken: float) -> bool:
    """Whether ``joint`` is too small to alter a digit of the singular values on either side."""
    return joint <= EPS**2 * (taken + min(left, right)) or joint * max(left, joint) <= (EPS * taken) ** 2


def _qd_step(q: list, e: list, shift: float) -> tuple[list, list, float] | None:
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for i in range(len(q) - 1):
        if d < 0:
            return None
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i]
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], [*new_e, 0.0], least)


def _eigenvectors(diagonal: np.ndarray, beside: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """A unit eigenvector of B'B for each of its eigenvalues ``squares``, as columns.

    B'B - s is factorised from the top and from the bottom; both meet in the row where the pivot is
    least, which is where the vector is large. Vectors of nearly equal eigenvalues are kept apart.
    """
    main, side = diagonal**2 + np.concatenate([[0], beside**2]), diagonal[:-1] * beside
    size, random = len(main), np.random.default_rng(0)
    tiny, out = EPS * squares.max(initial=0), np.zeros((len(main), len(squares)))
    for k, square in enumerate(squares):
        top, bottom = main - square, main - square
        for i in range(size):
            top[i] -= side[i - 1] ** 2 / top[i - 1] if i else 0
            top[i] = top[i] if abs(top[i]) > tiny * EPS else tiny * EPS
        for i in reversed(range(size)):
            bottom[i] -= side[i] ** 2 / bottom[i + 1] if i + 1 < size else 0
            bottom[i] = bottom[i] if abs(bottom[i]) > tiny * EPS else tiny * EPS
        pivots = top + bottom - (main - square)
        meet = int(np.abs(pivots).argmin())
        pivot = pivots[meet] if abs(pivots[meet]) > tiny * EPS else tiny * EPS
        alike = out[:, :k][:, squares[:k] - square < 1e-3 * square]
        z = random.standard_normal(size) if alike.size else np.eye(size)[meet]
        for _ in range(3 if alike.size else 1):
            for i in range(meet):  # down to the meeting row, up to it, then back outwards
                z[i + 1] -= side[i] / top[i] * z[i]
            for i in range(size - 1, meet, -1):
                z[i - 1] -= side[i - 1] / bottom[i] * z[i]
            z[:meet], z[meet], z[meet + 1 :] = z[:meet] / top[:meet], z[meet] / pivot, z[meet + 1 :] / bottom[meet + 1 :]
            for i in range(meet - 1, -1, -1):
                z[i] -= side[i] / top[i] * z[i + 1]
            for i in range(meet + 1, size):
                z[i] -= side[i - 1] / bottom[i] * z[i - 1]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= alike @ (alike.T @ z)
            z /= np.linalg.norm(z)
        out[:, k] = z
    return out
