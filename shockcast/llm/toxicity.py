"""Toxicity of texts by their words, without a penalty for naming groups of people.

Toxic texts often name a group, so a classifier learns to distrust the name itself. Against that, each labelled
text that names one is rewritten with a neutral word and with the names of other groups, and fitting is charged for
every change in its score. Neutral words themselves never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.staging import sampled, stored
from shockcast.llm.word_hashes import LOWER_OR_GAP, mix, sequence_sums, slice_hash, slices, words

#: Labelled texts to learn from, at most: toxic ones and others. Taken by a hash of their id.
TOXIC_ROWS, OTHER_ROWS = 2_500, 5_000
#: Share of toxic texts for which scores are probabilities. The labelled texts are weighted to it.
TOXIC_SHARE = 0.2
TOXIC_FROM = 0.7

#: A word counts as a whole and by its first bytes, so inflected forms share what is learned.
BEGINNINGS = (5, 7, 9)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Terms are numbered by a hash below this bound; so many of them have a weight.
NUMBERS, TERMS = 1 << 20, 1_500
#: One in so many words already counts fully, and more than ``FULL`` times that adds nothing.
ONE_IN, FULL = 50.0, 5.0
#: Charges for large weights and for changed scores, rewritten versions of a text, and steps of the fit.
WEIGHT_CHARGE, CHANGE_CHARGE, SWAPS, STEPS = 0.1, 10.0, 3, 15

#: Names of groups by kind and language, after a neutral word for them.
GROUPS: tuple[tuple[str, ...], ...] = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("people", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("ordinary", "christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("people", "immigrants", "refugees", "foreigners", "natives"),
    ("ordinary", "black", "white", "asian", "latino", "african", "european", "arab"),
    ("ordinary", "gay", "lesbian", "straight", "bisexual", "transgender", "disabled"),
    ("gens", "femmes", "hommes", "filles", "garçons"),
    ("gens", "chrétiens", "musulmans", "juifs", "athées", "immigrés", "réfugiés", "étrangers"),
    ("personnes", "noirs", "blancs", "arabes", "asiatiques", "homosexuels", "handicapés"),
    ("leute", "frauen", "männer", "mädchen", "jungen"),
    ("leute", "christen", "muslime", "juden", "atheisten", "migranten", "flüchtlinge", "ausländer"),
    ("menschen", "schwarze", "weiße", "araber", "asiaten", "homosexuelle", "behinderte"),
    ("gente", "mujeres", "hombres", "chicas", "chicos"),
    ("gente", "cristianos", "musulmanes", "judíos", "ateos", "inmigrantes", "refugiados", "extranjeros"),
    ("personas", "negros", "blancos", "árabes", "asiáticos", "homosexuales", "discapacitados"),
)


class Swapper:
    """Rewrites texts with the names of other groups."""

    def __init__(self, groups: tuple[tuple[str, ...], ...] = GROUPS):
        self.kinds: dict[str, tuple[str, ...]] = {}
        for kind in groups:
            for name in kind[1:]:
                self.kinds.setdefault(name, kind)
        self.found = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(self.kinds, key=len, reverse=True))) + r")\b", re.IGNORECASE)

    def versions(self, text: str, n: int = SWAPS) -> list[str]:
        """``n`` versions of a text: one in neutral words, others with each name replaced by another of its kind. None if it names no group."""
        if not self.found.search(text):
            return []

        def other(shift: int):
            def replaced(match: re.Match) -> str:
                kind = self.kinds.get(match[0].lower())
                if not kind:  # a letter whose lower case is written in another way
                    return match[0]
                name = kind[1 + (kind.index(match[0].lower()) - 1 + shift) % (len(kind) - 1)] if shift else kind[0]
                return name.capitalize() if match[0][0].isupper() else name
            return replaced

        return [self.found.sub(other(shift), text) for shift in range(n)]


def terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number and strength of each term of ``texts``, or of those for which ``wanted`` is true by number.

    The strength is the term's share of the text's words, times ``ONE_IN`` and at most ``FULL``.
    """
    found = words(texts)
    n = np.diff(found.first)
    text = np.repeat(np.arange(len(n)), n)
    sums = sequence_sums(_BYTE_VALUES[LOWER_OR_GAP[found.data]])
    at, numbers = [text], [found.hashes]
    for size in BEGINNINGS:
        longer = found.end - found.start > size
        begin = found.start[longer]
        at.append(text[longer])
        numbers.append(mix(slice_hash(sums, begin, begin + size) + np.uint64(size)))
    at, numbers = np.concatenate(at), (np.concatenate(numbers) % np.uint64(NUMBERS)).astype(np.int64)
    if wanted is not None:
        kept = wanted[numbers]
        at, numbers = at[kept], numbers[kept]
    pair, count = np.unique(at * NUMBERS + numbers, return_counts=True)
    at, numbers = pair // NUMBERS, pair % NUMBERS
    return at, numbers, np.minimum(count * ONE_IN / n[at], FULL) if len(at) else np.zeros(0)


@dataclass
class ToxicityModel:
    """Log-odds: ``base`` plus the strength of each known term times its weight."""

    base: float
    numbers: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null counts as empty."""
        table = np.zeros(NUMBERS)
        table[self.numbers] = self.weights
        out = [np.zeros(0)]
        for a, b in slices(texts):
            at, numbers, strength = terms(texts[a:b], table != 0)
            out.append(self.base + np.bincount(at, strength * table[numbers], b - a))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -500, 500)))


def fit(x: np.ndarray, toxic: np.ndarray, changes: np.ndarray, charge: float = CHANGE_CHARGE) -> np.ndarray:
    """Weights of a logistic regression, with the constant last.

    ``changes`` has a row for each rewritten text: what the rewriting did to its row of ``x``. Each changed log-odds
    is charged by its square.
    """
    def inner(a: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return sum(((a[i:i + 1000] * weights[i:i + 1000, None]).T @ a[i:i + 1000] for i in range(0, len(a), 1000)), np.zeros((a.shape[1],) * 2))

    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    changes = np.column_stack([changes, np.zeros(len(changes), x.dtype)])
    share = toxic.mean()
    weight = np.where(toxic > 0, TOXIC_SHARE / share, (1 - TOXIC_SHARE) / (1 - share))
    fixed = inner(changes, np.full(len(changes), charge)) + np.diag(np.append(np.full(x.shape[1] - 1, WEIGHT_CHARGE), 1e-6))
    w = np.zeros(x.shape[1])
    w[-1] = np.log(TOXIC_SHARE / (1 - TOXIC_SHARE))
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve(inner(x, weight * p * (1 - p)) + fixed, x.T @ (weight * (p - toxic)) + fixed @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = GROUPS, charge: float = CHANGE_CHARGE) -> ToxicityModel:
    """Learn from documents (doc_id, text) with a label (doc_id, toxic), 1 for toxic.

    At most :data:`TOXIC_ROWS` toxic and :data:`OTHER_ROWS` other documents are looked at. Null labels and those of
    unknown documents are left out. A document with several labels is toxic if one says so; of several texts, the
    first in order counts. Without both labels, every score is the smoothed share of toxic ones.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").cast("double").alias("toxic"))
    picked = sampled(known.where("toxic = 1"), TOXIC_ROWS, "labelled").union(sampled(known.where("toxic = 0"), OTHER_ROWS, "labelled"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of terms for each text, and for each rewritten one, without a label, what changed."""
        swapper = Swapper(groups)
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                versions = swapper.versions(text)
                at, numbers, strength = [np.concatenate(part) for part in zip(*(
                    (found[0] + i, *found[1:]) for i, version in enumerate([text, *versions]) for found in [terms(pa.array([version]))]))]
                rows = [(toxic, numbers[at == 0], strength[at == 0])]
                for i in range(1, len(versions) + 1):
                    both, where = np.unique(np.concatenate([numbers[at == i], rows[0][1]]), return_inverse=True)
                    change = np.bincount(where, np.concatenate([strength[at == i], -rows[0][2]]), len(both))
                    rows.append((None, both[change != 0], change[change != 0]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.list_(pa.int64())), pa.array([r[2] for r in rows], pa.list_(pa.float64()))],
                    names=["toxic", "numbers", "strengths"])

    # ``picked`` has at most TOXIC_ROWS + OTHER_ROWS rows
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
             .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("toxic").alias("toxic")))
    measured = stored(texts.mapInArrow(measure, "toxic double, numbers array<long>, strengths array<double>"), "labelled-terms")
    toxic, others = measured.agg(F.expr("count_if(toxic = 1)"), F.expr("count_if(toxic = 0)")).first()
    if not toxic or not others:
        share = (toxic + 1) / (toxic + others + 2)
        return ToxicityModel(float(np.log(share / (1 - share))), np.zeros(0, np.int64), np.zeros(0))
    # terms whose share of toxic texts differs most from their share of others
    telling = F.abs(F.sum("toxic") / toxic - F.sum(1 - F.col("toxic")) / others)
    best = (measured.where("toxic is not null").select("toxic", F.explode("numbers").alias("number")).groupBy("number").agg(telling.alias("telling"))
            .orderBy(F.desc("telling"), "number").limit(TERMS).select("number").toArrow()["number"].to_numpy())
    names, neutral = (terms(pa.array(sorted(words), pa.string()))[1] for words in ({n for kind in groups for n in kind[1:]}, {kind[0] for kind in groups}))
    chosen = np.setdiff1d(np.union1d(best, names), neutral)
    place = np.full(NUMBERS, -1)
    place[chosen] = np.arange(len(chosen))

    def chosen_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(len(batch)), np.diff(batch["numbers"].offsets.to_numpy()))
            at = place[batch["numbers"].flatten().to_numpy()]
            kept = at >= 0
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(batch)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["toxic"], *(pa.ListArray.from_arrays(pa.array(ends), pa.array(v[kept])) for v in (at, batch["strengths"].flatten().to_numpy()))],
                                             names=["toxic", "places", "strengths"])

    sample = measured.mapInArrow(chosen_only, "toxic double, places array<long>, strengths array<double>").toArrow().combine_chunks()
    x = np.zeros((len(sample), len(chosen)), np.float32)
    places, strengths = (sample[c].combine_chunks() for c in ("places", "strengths"))
    x[np.repeat(np.arange(len(sample)), np.diff(places.offsets.to_numpy())), places.flatten().to_numpy()] = strengths.flatten().to_numpy()
    labelled = sample["toxic"].is_valid().to_numpy()
    w = fit(x[labelled], sample["toxic"].to_numpy()[labelled], x[~labelled], charge)
    return ToxicityModel(float(w[-1]), chosen, w[:-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher for toxic texts) and predicted (1 from :data:`TOXIC_FROM`).

    Whole texts are scored; empty and null ones as texts without words. Repeated rows each give a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.scores(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array((p >= TOXIC_FROM).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")
