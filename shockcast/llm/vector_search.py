"""Nearest vectors by inner product: an inverted-list index with an adaptive dimension scan.

Each vector lies in the list of its nearest centre, and a query looks into the lists of its
nearest centres. Within a list, vectors are read in blocks of randomly rotated columns. After
each block a hypothesis test on the partial distance tells which candidates can hardly be
among the nearest; these are abandoned. Scores are exact.

A query's closest lists come first. What they hold sets the score that a candidate from the
other lists must reach, so these return few rows however many of them there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockcast.llm.staging import sampled, stored

NEAREST = 20
#: The centres are learned from so many different vectors at most.
SAMPLE_ROWS = 20_000
#: Vectors to a list, on average, and centres at most.
LIST_ROWS, MOST_LISTS = 256, 4096
#: Share of the lists that each query looks into, and the fewest. Vectors without clusters need about half of the
#: lists for nine in ten of the nearest; clustered ones do with far fewer.
PROBED_SHARE, LEAST_PROBES = 0.55, 48
#: Lists that are searched before the others.
FIRST_LISTS = 8
#: A crowded list is searched in parts of about so many vectors, and for so many queries at a time.
PART_ROWS, PART_QUERIES = 2048, 4096
#: Columns of a block, and how far a partial distance may exceed its expected share before its candidate is dropped.
BLOCK_COLUMNS, SLACK = 16, 2.1
#: Queries compared with a part of a list at once, and the share of pairs left from which these are read one by one.
TILE_QUERIES, FEW_LEFT = 128, 1 / 16
#: Rows at most that a task holds at once while it copies queries to their lists.
PLACED_ROWS = 65_536


@dataclass
class Index:
    """What the search learns: centres, a rotation, and the largest squared length of a vector.

    A further column makes all vectors equally long, so the largest inner product is the smallest distance.
    """

    centres: np.ndarray
    rotation: np.ndarray
    longest: float

    @property
    def size(self) -> int:
        return len(self.rotation) - 1

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0))])


def rows_of(column: pa.Array, kind: str = "<f4") -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, vector (its 32-bit floats in a row) and squared length of the vectors that can be searched."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vec_id, values in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                x = np.array(values.as_py() if values.is_valid else [], np.float64)  # a null component becomes NaN
                length = float(x @ x)
                if 0 < length < np.inf:
                    out.append((vec_id, x.astype("<f4").tobytes(), length))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.float64()))],
                                             names=["vec_id", "vector", "length"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where("vec_id is not null")
    return rows.mapInArrow(read, "vec_id long, vector binary, length double")


def learn_index(distinct: DataFrame, n: int, longest: float) -> Index:
    """k-means centres on a bounded sample, and a random rotation."""
    sample = rows_of(pa.array([bytes(r[0]) for r in sampled(distinct.select("vector"), SAMPLE_ROWS, "vector").collect()]))
    rng = np.random.default_rng(17)
    lists = int(np.clip(n // LIST_ROWS, 1, min(MOST_LISTS, len(sample))))
    index = Index(np.zeros(0), np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0], longest * (1 + 1e-9))
    points = index.lifted(sample)
    centres = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(12):
        own = nearest_centres(points, centres, 1)[:, 0]
        counts = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    index.centres = centres
    return index


def nearest_centres(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Numbers of each point's ``k`` nearest centres, nearest first."""
    out = np.empty((len(points), min(k, len(centres))), np.int64)
    for i in range(0, len(points), 1024):
        far = (centres * centres).sum(1) - 2 * points[i:i + 1024] @ centres.T
        out[i:i + 1024] = np.argsort(far, 1)[:, :k] if k > 1 else np.argmin(far, 1)[:, None]
    return out


def placed(batch: pa.RecordBatch, ids: str, index: Index, probes: int) -> Iterator[pa.RecordBatch]:
    """A row for each vector and each of its ``probes`` nearest lists, in batches of about ``PLACED_ROWS``."""
    rows = max(1, PLACED_ROWS // probes)
    for begin in range(0, len(batch), rows):
        part = batch.slice(begin, rows)
        x = rows_of(part["vector"])
        points = np.column_stack([x, np.zeros(len(x))]) if probes > 1 else index.lifted(x)
        near = nearest_centres(points, index.centres, probes)
        at = pa.array(np.repeat(np.arange(len(x)), near.shape[1]))
        place = np.tile(np.arange(near.shape[1], dtype=np.int32), len(x))
        yield pa.RecordBatch.from_arrays([pa.array(near.ravel()), pa.array(place), part[ids].take(at), part["vector"].take(at)],
                                         names=["list", "place", ids, "vector"])


def scan(queries: np.ndarray, vectors: np.ndarray, floors: np.ndarray, index: Index, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of queries and vectors with their scores: each query's ``k`` nearest vectors that reach its floor, and ties.

    Candidates are abandoned early, by their distance in the first columns.
    """
    turned, size = index.lifted(vectors) @ index.rotation, index.size + 1
    asked = np.column_stack([queries, np.zeros(len(queries))]) @ index.rotation
    ends = [*range(BLOCK_COLUMNS, size, BLOCK_COLUMNS), size]
    for begin in range(0, len(queries), TILE_QUERIES):
        whole, tile, floor = (x[begin:begin + TILE_QUERIES] for x in (queries, asked, floors))
        if len(vectors) > k:  # some vectors give a floor to begin with
            known = whole @ vectors[: 2 * k].T
            floor = np.maximum(floor, np.partition(known, -k, 1)[:, -k])
        margin = 1e-9 * index.longest
        limit = index.longest + (whole * whole).sum(1) - 2 * floor + 4 * margin  # squared distance at the floor
        partial, left, done = np.zeros((len(tile), len(vectors))), np.ones((len(tile), len(vectors)), bool), 0
        for end in ends:
            one, two = tile[:, done:end], turned[:, done:end]
            if np.count_nonzero(left) > FEW_LEFT * left.size:
                partial += (one * one).sum(1)[:, None] + (two * two).sum(1) - 2 * one @ two.T
            else:
                i, j = np.nonzero(left)
                partial[i, j] += ((one[i] - two[j]) ** 2).sum(1)
            most = limit * end / size * (1 + SLACK / np.sqrt(end)) ** 2 if end < size else limit
            left &= partial <= most[:, None]
            done = end
        i, j = np.nonzero(left)
        scores = (vectors[j] * whole[i]).sum(1)
        order = np.lexsort((-scores, i))
        i, j, scores = i[order], j[order], scores[order]
        first = np.searchsorted(i, np.arange(len(tile)))
        last = np.minimum(first + k, np.searchsorted(i, np.arange(len(tile)), side="right")) - 1
        best = scores >= np.maximum(scores[last], floor - margin)[i] if len(i) else np.zeros(0, bool)
        yield i[best] + begin, j[best], scores[best]


def nearest_vectors(vectors: DataFrame, every: int, k: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest other rows of each row whose vec_id is divisible by ``every``.

    Nearest is the largest inner product; ties go to the smaller vec_id. A query with fewer than ``k`` others
    in its lists gets those. Vectors that are null, zero, or hold null or non-finite components take no part,
    nor do rows without an id. Equal vectors are searched for once, and of any number of them only the smallest
    ``k + 1`` ids can be among the nearest. All vectors must have one length.
    """
    rows = stored(usable(vectors), "vectors")
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stored(rows.select("vector", "vec_id").distinct().withColumn("n", order).where(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                      .withColumn("class", F.col("ids")[0]), "distinct-vectors")
    count, = distinct.agg(F.count(F.lit(1))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], result)
    index = learn_index(distinct, count, rows.agg(F.max("length")).first()[0])
    asking = rows.where(F.col("vec_id") % every == 0).select("vec_id", "vector").distinct()
    queries = stored(asking.groupBy("vector").agg(F.min("vec_id").alias("query")), "queries")

    def listed(ids: str, probes: int):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from placed(batch, ids, index, probes)
        return assign

    held = stored(distinct.select("class", "vector").mapInArrow(listed("class", 1), "list long, place int, class long, vector binary"), "lists")
    probes = max(LEAST_PROBES, round(PROBED_SHARE * len(index.centres)))
    probing = stored(queries.mapInArrow(listed("query", probes), "list long, place int, query long, vector binary"), "probes")
    # at most MOST_LISTS rows
    parts = F.broadcast(held.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts")))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(candidates) and len(asked):
            found = scan(rows_of(asked["vector"]), rows_of(candidates["vector"]), asked["floor"].to_numpy(), index, k + 1)
            for queries_at, places, scores in found:
                out[0].append(asked["query"].to_numpy()[queries_at])
                out[1].append(candidates["class"].to_numpy()[places])
                out[2].append(scores)
        return pa.table(dict(zip(("query", "class", "score"), map(np.concatenate, out))))

    def searched(asked: DataFrame) -> DataFrame:
        """The best of each list for its queries (list, query, vector, floor): query, class, score."""
        turns = F.broadcast(asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_QUERIES).cast("int").alias("turns")))
        left = (held.join(parts, "list").join(turns, "list").withColumn("part", F.expr("pmod(xxhash64(class), parts)"))
                .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns").cast("long") - 1)))
                .select("list", "part", "turn", "class", "vector"))
        right = (asked.join(parts, "list").join(turns, "list").withColumn("turn", F.expr("pmod(xxhash64(query), turns)"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)))
                 .select("list", "part", "turn", "query", "vector", "floor"))
        key = ["list", "part", "turn"]
        found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query long, class long, score double")
        return stored(found, "found")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    none = F.lit(float("-inf"))
    first = searched(probing.where(F.col("place") < FIRST_LISTS).withColumn("floor", none))
    floors = first.withColumn("n", F.row_number().over(best)).where(F.col("n") == k + 1).select("query", F.col("score").alias("floor"))
    rest = probing.where(F.col("place") >= FIRST_LISTS).join(floors, "query", "left").withColumn("floor", F.coalesce("floor", none))
    found = first.union(searched(rest))
    near = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    near = near.join(distinct.select("class", "ids"), "class").select("query", "score", F.explode("ids").alias("vec_id"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = (near.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near")))
    # each query drops itself from the list that it shares with its copies
    own = F.expr(f"slice(filter(near, x -> x.vec_id <> query_id), 1, {k})")
    return (asking.join(queries, "vector").select(F.col("vec_id").alias("query_id"), "query").join(near, "query")
            .select("query_id", F.posexplode(own).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"))
