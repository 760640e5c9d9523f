"""Documents that share most of their five-word runs, by MinHash with Bayesian pruning.

Texts with the same words are one class from the start, so copies are never compared.
Bands of MinHash values lead to candidates. These are compared a few values at a time: a
pair is dropped once it is all but certain that its similarity is below the threshold. The
rest is verified on the runs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.components import connected_components
from shockcast.llm.staging import stored
from shockcast.llm.word_hashes import mix, sequence_sums, shingles, slice_hash, slices, words

SIMILARITY = 0.8
#: 25 bands of 5 values miss a pair at the threshold once in 20,000 times.
BANDS, BAND_VALUES, VALUES = 25, 5, 128
#: Values compared before each decision, and the chance of a similar pair below which a pair is dropped.
STEPS, TOLERANCE = (16, 32, 64, 128), 1e-5
#: A group of candidates is compared in blocks of at most about so many texts and words.
BLOCK_TEXTS, BLOCK_WORDS = 2048, 1 << 20
#: Bits of the filter that keeps texts without candidates out of the shuffle (8 MB), and bits per row of it.
FILTER_BITS, FILTER_ROW_BITS = 1 << 26, 1 << 15

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of :data:`VALUES` for each text that has runs."""
    begin = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begin), VALUES), np.uint32)
    if len(begin):
        for i, factor in enumerate(_FACTORS):
            out[:, i] = np.minimum.reduceat((runs * factor) >> np.uint64(32), begin)
    return out


def fewest_matches(threshold: float) -> dict[int, int]:
    """For each step, the matching values below which a similarity of ``threshold`` is ruled out.

    With a uniform prior, the similarity after m of n matches has a Beta(m + 1, n - m + 1) distribution.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in STEPS:
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(logs - logs.max(1, keepdims=True))
        above = weight[:, grid >= threshold].sum(1) / weight.sum(1)
        out[n] = int(np.argmax(above >= TOLERANCE))
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, a hash of all words in order, their number and MinHash values; texts without words are left out."""
    for batch in batches:
        for a, b in slices(batch["text"]):
            found = words(batch["text"][a:b])
            some = np.diff(found.first) > 0
            whole = mix(slice_hash(sequence_sums(found.hashes), found.first[:-1], found.first[1:]))[some]
            values = minhash(*shingles(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][a:b].filter(pa.array(some)), pa.array(whole.view(np.int64)), pa.array(np.diff(found.first)[some]),
                 pa.array([row.tobytes() for row in values], pa.binary())], names=["doc_id", "copy", "n_words", "minhash"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each band of each text."""
    factors = _FACTORS[:BAND_VALUES]
    for batch in batches:
        if not len(batch):
            continue
        values = np.frombuffer(b"".join(batch["minhash"].to_pylist()), np.uint32).reshape(-1, VALUES)
        values = values[:, : BANDS * BAND_VALUES].reshape(-1, BANDS, BAND_VALUES)
        keys = mix((mix(values.astype(np.uint64) * factors)).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch["text_id"].to_numpy(), BANDS))],
                                         names=["band", "text_id"])


def compare(ids: np.ndarray, weights: np.ndarray, side: np.ndarray, across: bool, values: np.ndarray, sets: list[np.ndarray],
            threshold: float, fewest: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each text its links, counting each partner's ``weights``, and the smallest id it is linked to directly
    or through others. ``ids`` ascend. Texts are compared ``across`` side 0 and 1, or else all with each other."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(codes.max(initial=-1) + 1, bool)
    links, root = np.zeros(n, np.int64), np.arange(n)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    twos = np.flatnonzero(side == 1)
    for i in np.flatnonzero(side == 0) if across else range(n):
        others = twos if across else np.arange(i + 1, n)
        others = others[(sizes[others] >= threshold * sizes[i]) & (sizes[others] * threshold <= sizes[i])]
        matches, done = np.zeros(len(others), np.int64), 0
        for step in STEPS:
            matches += (values[others, done:step] == values[i, done:step]).sum(1)
            keep = matches >= fewest[step]
            others, matches, done = others[keep], matches[keep], step
        if not len(others):
            continue
        mark[codes[at[i]:at[i + 1]]] = True
        lengths = sizes[others]
        begin = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        places = np.arange(lengths.sum()) + np.repeat(at[others] - begin, lengths)
        shared = np.add.reduceat(mark[codes[places]].astype(np.int64), begin)
        mark[codes[at[i]:at[i + 1]]] = False
        others = others[shared >= threshold * (sizes[i] + lengths - shared) - 1e-9]
        links[i] += weights[others].sum()
        links[others] += weights[i]
        for j in others[root[others] != top(i)].tolist():
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    return links, ids[[top(i) for i in range(n)]]


def probably_in(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is a text_id of ``members``, and a few others.

    The ids set bits of a bitmap of fixed size, which every task can hold however many ids there are.
    """
    def row_and_bit(column: str) -> tuple[F.Column, F.Column]:
        at = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
        return F.floor(at / FILTER_ROW_BITS), at % FILTER_ROW_BITS

    row, bit = row_and_bit("text_id")
    bitmap = members.select(row.alias("row"), bit.alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    row, bit = row_and_bit("doc_id")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return docs.join(F.broadcast(bitmap), (F.col("row") == row) & is_set, "left_semi")


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    Two documents are linked if their sets of five-word runs have a Jaccard similarity of ``threshold``
    or more (a text of fewer words has one run). ``n_links`` counts a document's links, copies included;
    ``class_id`` is the smallest doc_id that links lead to. Case and punctuation don't matter. A null or
    empty text, or one without words, has no links and is its own class. Rows without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    signed = stored(docs.mapInArrow(_sign, "doc_id long, copy long, n_words long, minhash binary"), "signatures")
    texts = stored(signed.groupBy("copy", "n_words")
                   .agg(F.min(F.struct("doc_id", "minhash")).alias("one"), F.count(F.lit(1)).alias("copies"))
                   .select("copy", "n_words", F.col("one.doc_id").alias("text_id"), "copies", F.col("one.minhash").alias("minhash")), "texts")

    bands = texts.select("text_id", "minhash").mapInArrow(_bands, "band long, text_id long")
    shared = bands.groupBy("band").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).where("first < last")
    candidates = connected_components(bands.join(shared.select("band", "first"), "band").where("text_id <> first")
                                      .select(F.col("text_id").alias("a"), F.col("first").alias("b")))
    members = stored(texts.select("text_id", "n_words", "copies").join(candidates, F.col("text_id") == F.col("node"))
                     .select("text_id", "copies", "component", "n_words"), "members")
    sizes = (members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("n_words"))
             .select("component", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("n_words") / BLOCK_WORDS)).cast("int").alias("blocks")))
    members = stored(members.join(sizes, "component").select(
        "text_id", "copies", "component", "blocks", F.expr("cast(pmod(xxhash64(text_id), blocks) as int)").alias("block")), "blocks")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                found, first = shingles(words(part["text"]))
                sets = [np.unique(found[first[i]:first[i + 1]]).tobytes() for i in range(b - a)]
                columns = {c: part[c] for c in part.schema.names if c not in ("text", "doc_id")}
                yield pa.RecordBatch.from_arrays(
                    [*columns.values(), pa.array([row.tobytes() for row in minhash(found, first)], pa.binary()), pa.array(sets, pa.binary())],
                    names=[*columns, "minhash", "runs"])

    # a copy's text would do as well, so one row of an id is enough
    kept = (probably_in(docs.where("text is not null"), members).join(members, F.col("doc_id") == F.col("text_id"))
            .mapInArrow(runs, "text_id long, copies long, component long, blocks int, block int, minhash binary, runs binary"))
    pairs = (kept.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other"))
    fewest = fewest_matches(threshold)

    def verify(group: pa.Table) -> pa.Table:
        across = group["low"][0].as_py() != group["high"][0].as_py()
        ids, first = np.unique(group["text_id"].to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        links, root = compare(
            ids, group["copies"].to_numpy(), (group["block"].to_numpy() != group["low"].to_numpy()).astype(int), across,
            np.frombuffer(b"".join(group["minhash"].to_pylist()), np.uint32).reshape(-1, VALUES),
            [np.frombuffer(r, np.uint64) for r in group["runs"].to_pylist()], threshold, fewest)
        some = links > 0
        return pa.table({"text_id": ids[some], "root": root[some], "links": links[some]})

    linked = stored(pairs.groupBy("component", "low", "high").applyInArrow(verify, "text_id long, root long, links long"), "links")
    classes = connected_components(linked.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("text_id").agg(F.sum("links").alias("links"))
    by_text = stored(texts.select("copy", "n_words", "text_id", "copies").join(links, "text_id", "left")
                     .join(classes, F.col("text_id") == F.col("node"), "left")
                     .select("copy", "n_words", F.coalesce("component", "text_id").alias("class_id"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    found = signed.select("doc_id", "copy", "n_words").join(by_text, ["copy", "n_words"]).select("doc_id", "class_id", "n_links")
    wordless = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"))
    return found.union(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that are the first of their class, with all their columns. Rows without an id stay."""
    later = near_duplicates(docs, threshold).where("doc_id <> class_id").select(F.col("doc_id").alias("__later_id")).distinct()
    return docs.join(later, docs["doc_id"] == F.col("__later_id"), "left_anti")
