"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text (length, repeated words, symbols and so on) has a lookup table
of log-odds by bin, and so have a few pairs of features. Shallow trees fit the tables in
turn, each on what the others leave unexplained. A score is a sum of table entries, so every
prediction can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.staging import sampled
from shockcast.llm.word_hashes import mix, slices, words

#: Labelled documents to learn from, at most; taken by a hash of their id.
FIT_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 48, 8, 8
ROUNDS, PAIR_ROUNDS, RATE, PRIOR = 150, 60, 0.15, 1.0
GOOD_FROM = 0.3

FEATURES = ("words", "word_bytes", "distinct_words", "same_as_last", "same_as_fourth", "capitals", "symbols", "exclaims",
            "bars", "digits", "stops", "commas", "lines")
_BYTES = {"capitals": range(65, 91), "symbols": b"#$%&*^~=<>{}[]\\/_@+", "exclaims": b"!?", "bars": b"|", "digits": range(48, 58),
          "stops": b".", "commas": b",", "lines": b"\n"}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text. An empty or null text has zeros."""
    found = words(texts)
    n = np.diff(found.first)
    text = np.repeat(np.arange(len(n)), n)
    per_text = lambda marks, of: np.bincount(of, marks, len(n))
    several = np.maximum(n, 1)
    keys = np.sort(mix(found.hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24) | text.astype(np.uint64) << np.uint64(40))
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]

    def repeats(back: int) -> np.ndarray:
        same = (found.hashes[back:] == found.hashes[:-back]) & (text[back:] == text[:-back])
        return per_text(same, text[back:]) / several

    columns = {"words": np.log1p(n), "word_bytes": per_text(found.end - found.start, text) / several,
               "distinct_words": per_text(fresh, (keys >> np.uint64(40)).astype(np.int64)) / several,
               "same_as_last": repeats(1), "same_as_fourth": repeats(4)}
    size = np.maximum(np.diff(found.text_start), 1)
    for name, values in _BYTES.items():
        kind = np.zeros(256, np.uint8)
        kind[list(values)] = 1
        upto = np.concatenate([[0], np.cumsum(kind[found.data], dtype=np.int64)])
        columns[name] = np.diff(upto[found.text_start]) / size
    return np.column_stack([columns[name] for name in FEATURES]).astype(np.float64)


@dataclass
class QualityModel:
    """Log-odds: ``base`` plus an entry of each feature's table, and of each pair's."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        odds = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            odds += table[np.searchsorted(self.edges[f], x[:, f])]
        for (f, g), table in self.pairs.items():
            odds += table[np.searchsorted(self.coarse[f], x[:, f]), np.searchsorted(self.coarse[g], x[:, g])]
        return 1 / (1 + np.exp(-odds))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + PRIOR)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain of the best cut of ordered bins, and the bins below it; 0 without one."""
    if len(g) < 2:
        return 0.0, 0
    low_g, low_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(low_g, low_h) + _gain(g.sum() - low_g, h.sum() - low_h) - _gain(g.sum(), h.sum())
    at = int(np.argmax(gains))
    return float(gains[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Values by bin of a tree that cuts ordered bins ``depth`` times on each path."""
    gain, at = _best_cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + PRIOR))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts a grid in rows and then each part in columns."""
    best = (0.0, np.full(g.shape, g.sum() / (h.sum() + PRIOR)))
    for at in range(1, len(g)):
        parts = [(g[:at].sum(0), h[:at].sum(0)), (g[at:].sum(0), h[at:].sum(0))]
        gain = sum(_best_cut(*p)[0] + _gain(p[0].sum(), p[1].sum()) for p in parts) - _gain(g.sum(), h.sum())
        if gain > best[0]:
            rows = [_tree(*p, 1) for p in parts]
            best = gain, np.vstack([np.tile(rows[0], (at, 1)), np.tile(rows[1], (len(g) - at, 1))])
    return best


def fit(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the tables to rows of features and labels 0 or 1. Without both labels, the score is the smoothed share of 1."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = QualityModel(float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model
    odds, n = np.full(len(y), model.base), x.shape[1]
    model.edges, model.coarse = [[_edges(x[:, f], b) for f in range(n)] for b in (BINS, PAIR_BINS)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine, coarse = [[np.searchsorted(e[f], x[:, f]) for f in range(n)] for e in (model.edges, model.coarse)]

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(ROUNDS):
        for f in range(n):
            step = RATE * _tree(*slopes(fine[f], len(model.tables[f])), 2)
            model.tables[f] += step
            odds += step[fine[f]]
    shapes = {(f, g): (len(model.coarse[f]) + 1, len(model.coarse[g]) + 1) for f, g in combinations(range(n), 2)}
    cells = {(f, g): coarse[f] * shape[1] + coarse[g] for (f, g), shape in shapes.items()}
    grid = lambda pair: _pair_tree(*(s.reshape(shapes[pair]) for s in slopes(cells[pair], shapes[pair][0] * shapes[pair][1])))
    gains = {pair: grid(pair)[0] for pair in shapes}
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            step = RATE * grid(pair)[1]
            table += step
            odds += step.ravel()[cells[pair]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Learn from at most ``rows`` documents with a label: ``labels`` (doc_id, quality), 1 for good.

    Labels that are null or of unknown documents are left out. Only the text is looked at.
    """
    usable = (labels.where("quality in (0, 1) and doc_id is not null")
              .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("y")))
    picked = sampled(usable, rows, "labelled", "y")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                x = text_features(batch["text"][a:b])
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch["y"][a:b]], names=["x", "y"])

    # ``picked`` has at most ``rows`` rows
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
              .select("text", "y").mapInArrow(measure, "x array<double>, y double").collect())
    order = sorted((row.y, row.x) for row in sample)
    return fit(np.array([x for _, x in order]).reshape(-1, len(FEATURES)), np.array([y for y, _ in order]))


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.scores(text_features(texts[a:b])) for a, b in slices(texts))])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher for better texts) and predicted (1 from :data:`GOOD_FROM`).

    Empty and null texts are scored as texts without words. Repeated rows each give a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _scores(model, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array((p >= GOOD_FROM).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model predicts to be good, with all their columns."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch["text"]) >= GOOD_FROM))

    return docs.mapInArrow(good, docs.schema)
