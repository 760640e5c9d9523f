"""Vectors as whole numbers, so that sums over many rows are exact wherever they are taken."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.staging import stored

#: Steps of a component between two whole numbers.
STEPS = 1024


def whole_vectors(vectors: DataFrame, *columns: str, offset: int = 0, most: int = 1 << 40) -> tuple[DataFrame, int]:
    """``columns`` and x, each component c as ``floor(1024 * c) + offset``; and the number of components.

    Vectors that are null, empty, or hold null or non-finite components are left out, and so are those of another
    length than the vector with the smallest vec_id. Whole numbers beyond ``most`` count as ``most``.
    """
    c = F.col("embedding").cast("array<double>")
    usable = F.forall(c, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    whole = F.transform(c, lambda v: F.floor(F.greatest(F.least(v * STEPS, F.lit(float(most))), F.lit(-float(most)))) + offset)
    rows = stored(vectors.where(usable & (F.size(c) > 0)).select(*columns, whole.cast("array<long>").alias("x")), "whole-vectors")
    size = F.size("x")
    length = rows.agg(F.coalesce(F.min_by(size, "vec_id"), F.max(size))).first()[0] or 0
    return rows.where(size == length), length


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of whole numbers."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all rows of x of ``measure``, which turns some rows into ``size`` numbers.

    Each task adds up its own rows, and Spark adds the tasks' sums.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(matrix(batch["x"])) for batch in batches if len(batch)), np.zeros(size, "f8" if kind == "double" else "i8"))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "total"])

    found = rows.select("x").mapInArrow(partial, f"at long, total {kind}").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(size, found["total"].type.to_pandas_dtype())
    out[found["at"].to_numpy()] = found["total"].to_numpy()
    return out


def tiles(x: np.ndarray, rows: int) -> Iterable[np.ndarray]:
    """``x`` in pieces of ``rows`` rows, which bounds what is compared at once."""
    return (x[i:i + rows] for i in range(0, len(x), rows))
