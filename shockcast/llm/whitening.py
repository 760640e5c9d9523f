"""Whitening: vectors along their principal components, each with unit variance.

Components are found by bidiagonalisation. It multiplies the centred rows by a direction, and their
transpose by the result, in turns, and keeps each new direction at right angles to all earlier ones. What
remains is a small matrix with two diagonals, whose singular values and vectors give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shockcast.llm.vector_rows import matrix, summed, whole_vectors

COMPONENTS = 8
#: Keeps whole numbers positive for components above about -97.
OFFSET = 100_000
#: What may be left over of a component, against the largest singular value.
LEFT_OVER = 1e-13
#: Directions that hold less than this share of the largest deviation count as constant.
CONSTANT = 1e-9


def components(rows: DataFrame, n: int, sums: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` principal components of ``rows`` (a column each) and their variances, largest first.

    Directions without variance are left out. Left vectors, which are as long as the table, are never stored: each is
    the centred rows times a short vector, so a lost task can make them again.
    """
    size = len(sums)
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v)
    v = [unit(rng.normal(size=size))]
    short, back = np.zeros((size, 0)), np.zeros((size, 0))  # left vectors are rows @ short; back is rows.T @ left vectors
    across, over = [], []  # the two diagonals

    def products(x: np.ndarray) -> np.ndarray:
        x = centred(x, n, sums)
        left = x @ z
        return np.concatenate([[left @ left], x.T @ left, (x @ short).T @ left])

    def fresh(w: np.ndarray) -> np.ndarray:
        for _ in range(2):
            w = w - np.array(v).T @ (np.array(v) @ w)
        return w

    while True:
        z = v[-1] - (over[-1] * short[:, -1] if over else 0)
        found = summed(rows, 1 + size + short.shape[1], products)
        earlier = found[1 + size:]
        z, w = z - short @ earlier, found[1:1 + size] - back @ earlier
        length = np.sqrt(max(found[0] - earlier @ earlier, 0))
        across.append(length)
        largest = max(across)
        scale = 1 / length if length > CONSTANT * largest else 0
        short, back = np.column_stack([short, z * scale]), np.column_stack([back, w * scale])
        w = fresh(back[:, -1] - length * v[-1])
        rest = np.linalg.norm(w)
        left, values, right = np.linalg.svd(np.diag(across) + np.diag(over, 1))
        if len(v) == size or len(v) >= k and np.all(rest * np.abs(left[-1, :k]) <= LEFT_OVER * values[0]) and rest > CONSTANT * largest:
            break
        ended = rest <= CONSTANT * largest  # nothing new along these directions: go on with another
        over.append(0.0 if ended else rest)
        v.append(unit(fresh(rng.normal(size=size))) if ended else w / rest)
    kept = values[:k] > CONSTANT * max(values[0], 1e-300)
    return (right @ np.array(v))[:k][kept].T, values[:k][kept] ** 2 / n


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean. The difference is exact before it is divided."""
    return (x * n - sums) / n


def whitened(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """vec_id, component (from 1), n, deviation, whitened, explained and identity_error: ``k`` rows for each vector.

    whitened is the vector along the component, with mean 0 and variance 1 over all ``n`` vectors; explained is the
    component's share of all variance. deviation is the exact squared distance from the mean times ``n`` squared, in
    steps of 1/1024; null where that takes more than 63 bits. identity_error tells how far the covariance of the
    result is from the identity. Vectors that are null or hold null or non-finite components have no rows; repeated
    rows each have theirs. Components without variance are left out, so equal vectors give no rows.
    """
    rows, size = whole_vectors(vectors, "vec_id", offset=OFFSET)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], result)
    if not size:
        return nothing
    total = summed(rows, size + 1, lambda x: np.append(x.sum(0), len(x)), "long")
    sums, n = total[:-1], int(total[-1])
    axes, variances = components(rows, n, sums, k)
    if not len(variances):
        return nothing
    turn = axes / np.sqrt(variances)
    trace = summed(rows, 1, lambda x: np.array([(centred(x, n, sums) ** 2).sum()]))[0] / n

    def moments(x: np.ndarray) -> np.ndarray:
        y = centred(x, n, sums) @ turn
        return (y.T @ y).ravel()

    error = float(np.abs(summed(rows, len(variances) ** 2, moments).reshape(len(variances), -1) / n - np.eye(len(variances))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, m = matrix(batch["x"]), len(variances)
                apart = x * n - sums
                fits = (apart.astype(float) ** 2).sum(1) < float(1 << 63)
                deviation = pa.array((apart * apart).sum(1), mask=~fits)
                each = np.repeat(np.arange(len(x)), m)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                     deviation.take(pa.array(each)), pa.array((apart / n @ turn).ravel()), pa.array(np.tile(variances / trace, len(x))),
                     pa.array(np.full(len(each), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.selectExpr("cast(vec_id as long) vec_id", "x").mapInArrow(project, result)
