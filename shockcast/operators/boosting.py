"""Boosted trees with logistic loss, fitted on rows that stay spread over the cluster.

Features are coded once into at most 64 ranges of about equal size, a byte per value, and every partition keeps
its rows as blocks of arrays in memory. A level of a tree is one short job: each partition adds up its gradients by
node, feature and range, and from these sums alone the splits are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockcast.session import checkpoint_dir

RANGES = 64
# Rows that are worth a task of their own, and the most that one task takes, about.
FEWEST_ROWS, MOST_ROWS = 100_000, 1_000_000
# Rows of a block: few enough for a processor's cache.
BLOCK_ROWS = 32_768
# Each tree's margins are derived from those before; every so many trees they are written, so that little is derived again.
CHECKPOINT_TREES = 25
# Leaf values are drawn towards 0 as if by this much more curvature; no child of a split has less curvature than this.
SHRINKAGE, LEAST_CURVATURE = 1.0, 1.0


@dataclass
class Tree:
    """A full binary tree in level order. Codes above ``cut`` go right; a node that isn't split sends all rows left."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray

    @classmethod
    def unsplit(cls, depth: int) -> "Tree":
        inner = 2 ** depth - 1
        return cls(np.zeros(inner, np.intp), np.full(inner, RANGES, np.uint8), np.zeros(inner), np.zeros(2 ** depth))

    def nodes(self, codes: np.ndarray, level: int) -> np.ndarray:
        """Each row's node on a level, numbered from 0."""
        node, row = np.zeros(codes.shape[1], np.intp), np.arange(codes.shape[1])
        for above in range(level):
            at = node + (2 ** above - 1)
            node = 2 * node + (codes[self.feature[at], row] > self.cut[at])
        return node

    def values(self, codes: np.ndarray) -> np.ndarray:
        return self.leaf[self.nodes(codes, int(np.log2(len(self.leaf))))]

    def split(self, level: int, columns: np.ndarray, sums: np.ndarray, rate: float) -> None:
        """Split a level's nodes where that lowers the loss most. ``sums``: gradient and curvature by column, node and range."""
        left = sums.cumsum(-1)
        whole = left[..., -1:]
        right = whole - left
        score = lambda part: part[0] ** 2 / (part[1] + SHRINKAGE)
        gain = np.where(np.minimum(left[1], right[1]) >= LEAST_CURVATURE, score(left) + score(right) - score(whole), 0.0)
        by_node = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
        best = by_node.argmax(1)
        for node, (column, cut) in enumerate(zip(*np.unravel_index(best, (len(columns), RANGES)))):
            at = 2 ** level - 1 + node
            if by_node[node, best[node]] > 1e-9:
                self.feature[at], self.cut[at], self.gain[at] = columns[column], cut, by_node[node, best[node]]
                sides = left[:, column, node, cut], right[:, column, node, cut]
            else:
                sides = whole[:, 0, node, 0], np.zeros(2)
            if 2 * at + 1 >= len(self.feature):
                self.leaf[2 * node:2 * node + 2] = [-rate * g / (h + SHRINKAGE) for g, h in sides]


@dataclass
class BoostedTrees:
    """A fitted classifier: the upper ends of each feature's ranges, and the trees whose values add up to the log-odds."""

    edges: list[np.ndarray]
    trees: list[Tree]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def first(self, n: int) -> "BoostedTrees":
        """The model made of the first ``n`` trees: what a fit with the same settings and ``n`` trees gives."""
        return BoostedTrees(self.edges, self.trees[:n])

    def importances(self) -> np.ndarray:
        """Each feature's share of the gain of all splits."""
        gains = sum(np.bincount(t.feature, t.gain, len(self.edges)) for t in self.trees)
        return gains / (gains.sum() or 1.0)

    def probability(self, features: Sequence[str]) -> Column:
        """Chance of label 1."""
        edges, trees = self.edges, self.trees

        @F.arrow_udf("double")
        def chance(row: pa.Array) -> pa.Array:
            codes = coded(row.flatten(), edges)
            return pa.array(1 / (1 + np.exp(-sum((t.values(codes) for t in trees), np.zeros(len(row))))))

        return chance(F.struct(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]))


def coded(columns: Sequence[pa.Array], edges: Sequence[np.ndarray]) -> np.ndarray:
    """A line per feature with the number of each value's range; missing values count as the largest."""
    return np.stack([np.searchsorted(e, c.to_numpy(zero_copy_only=False)).astype(np.uint8) for c, e in zip(columns, edges)])


def blocks(rows: DataFrame, features: Sequence[str], label: str) -> tuple[RDD, list[np.ndarray]]:
    """The rows as blocks of codes, labels and margins, and the upper ends of each feature's ranges."""
    shares = [i / (RANGES - 1) for i in range(RANGES - 1)]
    found = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(F.col(c).cast("double"), shares, 1000) for c in features]).first()
    edges = [np.unique(np.array(ends or [], dtype=float)) for ends in found[1:]]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                labels = batch.column(len(edges)).to_numpy().astype(np.uint8)
                yield pa.RecordBatch.from_pydict({"codes": [np.vstack([coded(batch.columns[:-1], edges), labels]).tobytes()]})

    def joined(parts: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # sorted, as parts arrive in any order and sums depend on it in their last digits
        whole = [np.frombuffer(part, np.uint8).reshape(len(edges) + 1, -1) for part in sorted(bytes(p.codes) for p in parts)]
        if whole:
            codes = np.concatenate(whole, 1)
            for at in range(0, codes.shape[1], BLOCK_ROWS):
                block = codes[:, at:at + BLOCK_ROWS].copy()
                yield block[:-1], block[-1], np.zeros(block.shape[1])

    tasks = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, found[0] // FEWEST_ROWS), found[0] // MOST_ROWS)
    numbers = rows.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)], F.col(label).cast("int").alias("y"))
    return numbers.mapInArrow(code, "codes binary").repartition(tasks).rdd.mapPartitions(joined), edges


def fit(rows: DataFrame, features: Sequence[str], label: str, positive_weight: float, trees: int, depth: int, rate: float,
        row_share: float, col_share: float, seed: int) -> BoostedTrees:
    """Fit ``trees`` trees in turn, each on its own share of the rows and columns."""
    checkpoint_dir(rows.sparkSession)
    state, edges = blocks(rows, features, label)
    state, before = state.persist(StorageLevel.MEMORY_AND_DISK), None
    grown: list[Tree] = []
    try:
        for number in range(trees):
            columns = np.sort(np.random.default_rng([seed, number]).permutation(len(features))[:max(1, round(col_share * len(features)))])
            tree = Tree.unsplit(depth)
            for level in range(depth):

                def sums(part: int, held: Iterator, tree=tree, level=level, number=number, columns=columns) -> Iterator[np.ndarray]:
                    random, size = np.random.default_rng([seed, number, part]), 2 ** level * RANGES
                    total = np.zeros((2, len(columns), size))
                    for codes, labels, margins in held:
                        chance = 1 / (1 + np.exp(-margins))
                        weight = np.where(labels == 1, positive_weight, 1.0)
                        if row_share < 1:
                            weight *= random.random(len(labels)) < row_share
                        slopes = weight * (chance - labels), weight * chance * (1 - chance)
                        first = tree.nodes(codes, level) * RANGES
                        for i, c in enumerate(columns):
                            place = first + codes[c]
                            for kind, slope in enumerate(slopes):
                                total[kind, i] += np.bincount(place, slope, size)
                    yield total

                total = sum(state.mapPartitionsWithIndex(sums).collect())
                tree.split(level, columns, total.reshape(2, len(columns), 2 ** level, RANGES), rate)
                if before is not None:
                    before.unpersist()
                    before = None
            grown.append(tree)
            if number + 1 < trees:
                # the next tree's first level brings the new margins into memory
                before, state = state, state.map(lambda b, tree=tree: (b[0], b[1], b[2] + tree.values(b[0]))).persist(StorageLevel.MEMORY_AND_DISK)
                if (number + 1) % CHECKPOINT_TREES == 0:
                    state.checkpoint()
    finally:
        for held in (state, before):
            if held is not None:
                held.unpersist()
    return BoostedTrees(edges, grown)
