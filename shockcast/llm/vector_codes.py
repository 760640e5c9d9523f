"""Vectors compressed to a few bytes: each part is replaced by the number of a codebook's nearest entry.

Nearest entries are found by slicing. The coordinates of a codebook's entries are sorted, and before each
place stands a bit mask of the entries up to there. The entries within a radius along one dimension are then
two masks' difference, and those within it along every dimension are the intersection of these. Only they are
compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.vector_rows import matrix, summed, tiles, whole_vectors

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Larger whole numbers count as this one, so that squared distances fit 64 bits.
MOST = 1 << 23
#: Vectors that are compared with a codebook at once.
TILE_ROWS = 512


class Slices:
    """A codebook (one row per entry) that finds the nearest entry to a point."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, size = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        bit = np.zeros((count, -(-count // 64)), np.uint64)
        bit[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count, dtype=np.uint64) % np.uint64(64))
        self.upto = np.zeros((size, count + 1, bit.shape[1]), np.uint64)
        for d in range(size):
            self.upto[d, 1:] = np.bitwise_or.accumulate(bit[order[:, d]], axis=0)
        apart = np.abs(entries[:, None] - entries).max(2)
        np.fill_diagonal(apart, np.iinfo(np.int64).max)
        self.radius = max(int(np.median(apart.min(1))), 1) if count > 1 else 1

    def within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of points and entries that differ by ``radius`` at most in every dimension, in order."""
        masks = np.full((len(x), self.upto.shape[2]), ~np.uint64(0))
        for d, line in enumerate(self.sorted):
            masks &= (self.upto[d, np.searchsorted(line, x[:, d] + radius, side="right")]
                      ^ self.upto[d, np.searchsorted(line, x[:, d] - radius)])
        return np.nonzero(np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little"))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry, the lower of equals, and the squared distance."""
        entry, error = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        left, radius = np.arange(len(x)), np.full(len(x), self.radius)
        while len(left):
            point, near = self.within(x[left], radius)
            far = ((x[left[point]] - self.entries[near]) ** 2).sum(1)
            some, first = np.unique(point, return_index=True)
            best = np.minimum.reduceat(far, first) if len(far) else far
            ties = np.flatnonzero(far == np.repeat(best, np.diff(np.append(first, len(far)))))
            lowest = ties[np.unique(point[ties], return_index=True)[1]]
            entry[left[some]], error[left[some]] = near[lowest], best
            # an entry as near as the best one found lies within that distance along every dimension
            sure = np.zeros(len(left), bool)
            sure[some] = best <= radius[some] ** 2
            radius = radius * 2
            radius[some] = np.sqrt(best).astype(np.int64) + 1
            left, radius = left[~sure], radius[~sure]
        return entry, error


def nearest_entries(x: np.ndarray, books: list[Slices]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances of all parts of some vectors, a column for each part."""
    found = [[book.nearest(tile) for tile in tiles(part, TILE_ROWS)] for part, book in zip(parts_of(x, len(books)), books)]
    return tuple(np.column_stack([np.concatenate([f[i] for f in part]) for part in found]) for i in (0, 1))


def parts_of(x: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """Equal consecutive parts of the rows of ``x``; the last is filled up with zeros."""
    size = -(-x.shape[1] // parts)
    return np.pad(x, ((0, 0), (0, size * parts - x.shape[1]))).reshape(len(x), parts, size).transpose(1, 0, 2)


def learn_codebooks(rows: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part of the vectors ``rows`` (vec_id, x), fitted to all of them.

    Codebooks start as the parts of the vectors with the smallest ids. In each round, entries move to the mean
    of the parts nearest to them, rounded down; entries that are nearest to none stay.
    """
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").toArrow()["x"].combine_chunks()
    books = list(parts_of(matrix(first)))
    count, size = books[0].shape

    def sums(x: np.ndarray) -> np.ndarray:
        chosen, _ = nearest_entries(x, slices)
        out = np.zeros((PARTS, count, size + 1), np.int64)
        for p, part in enumerate(parts_of(x)):
            np.add.at(out[p], chosen[:, p], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        return out.ravel()

    for _ in range(rounds):
        slices = [Slices(book) for book in books]
        total = summed(rows, PARTS * count * (size + 1), sums, "long").reshape(PARTS, count, size + 1)
        used = total[:, :, -1:]
        books = list(np.where(used > 0, total[:, :, :-1] // np.maximum(used, 1), books))
    return books


def encode(rows: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``rows`` with x replaced by code (two hexadecimal digits for each part) and error (the squared distance)."""
    digits = np.array([f"{i:02x}" for i in range(ENTRIES)])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        for batch in batches:
            if len(batch):
                chosen, error = nearest_entries(matrix(batch["x"]), slices)
                code = ["".join(row) for row in digits[chosen].tolist()]
                kept = [c for c in batch.schema.names if c != "x"]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(code), pa.array(error.sum(1))], names=[*kept, "code", "error"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "x"]
    return rows.mapInArrow(coded, ", ".join([*kept, "code string", "error long"]))


def decode(code: str, books: list[np.ndarray]) -> np.ndarray:
    """The vector of whole numbers that a code stands for."""
    return np.concatenate([book[int(code[2 * p:2 * p + 2], 16)] for p, book in enumerate(books)])


def fingerprint(books: list[np.ndarray]) -> str:
    """SHA-256 of all numbers of the codebooks, to tell which ones a table was coded with."""
    return hashlib.sha256(",".join(map(str, np.concatenate([b.ravel() for b in books]).tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of each vector (vec_id, embedding, label).

    error is the squared distance between a vector and what its code stands for, in steps of 1/1024, and label_error
    its sum over all vectors of the same label; null counts as a label. Vectors that are null or hold null or
    non-finite components have no row. Repeated rows each have one. With fewer vectors than a codebook has
    entries, codebooks are smaller. Components beyond 8,192 count as that.
    """
    rows, size = whole_vectors(vectors, F.col("vec_id").cast("long"), "label", most=MOST)
    if not size:
        return vectors.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = learn_codebooks(rows)
    coded = encode(rows, books)
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256")))
