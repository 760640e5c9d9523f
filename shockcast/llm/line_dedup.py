"""Lines that repeat an earlier line of the corpus, word for word or with one word changed.

One edit turns two lines into the same words once a word is left out of either, so lines are
joined on hashes of their words without one: the deletion neighbourhood. A change leaves the
first or the last half of a line as it was; only lines that share such a half with another
line go through the neighbourhood at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.staging import stored
from shockcast.llm.word_hashes import BASE, LOWER_OR_GAP, Words, mix, powers, sequence_sums, slice_hash, slices, words

#: From so many words on, one word may differ.
NEAR_WORDS = 10
#: Columns that tell the repeated lines of a document, for a while.
REPEATED, REPEATED_IN = "__repeated_lines", "__repeated_in"


def line_bounds(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line with words: its text, its number in it, and its first and last (exclusive) word."""
    newlines = np.flatnonzero(found.data == 10) + 1
    begin = np.union1d(newlines, found.text_start[:-1])
    # a newline at the very end of a text begins an empty line, where the next text may begin too
    first = np.searchsorted(found.start, begin)
    last = np.append(first[1:], len(found.start))
    text = np.searchsorted(found.text_start, begin, side="right") - 1
    text = np.minimum(text, max(len(found.text_start) - 2, 0))
    number = np.searchsorted(newlines, begin, side="right") - np.searchsorted(newlines, found.text_start[text], side="right")
    some = last > first
    return text[some], number[some], first[some], last[some]


def _keyed(x: np.ndarray, *marks: np.ndarray | int) -> np.ndarray:
    for m in marks:
        x = mix(x + np.asarray(m).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    return x


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with words: its document, number, hash, and keys of its halves."""
    for batch in batches:
        for a, b in slices(batch["text"]):
            found = words(batch["text"][a:b])
            text, number, first, last = line_bounds(found)
            sums, n = sequence_sums(found.hashes), last - first
            whole = _keyed(slice_hash(sums, first, last), n)
            halves = []
            for half in ((n - 1) // 2, np.maximum(n - 2, 0) // 2):  # for partners of the same length and more, and for shorter ones
                halves += [_keyed(slice_hash(sums, first, first + half), half, 0), _keyed(slice_hash(sums, last - half, last), half, 1)]
            keys = np.column_stack(halves).view(np.int64)
            doc_ids = batch["doc_id"][a:b].take(pa.array(text))
            fresh = np.zeros(len(whole), bool)  # a line's halves count once however often it is repeated
            fresh[np.unique(whole, return_index=True)[1]] = True
            kept = np.where(fresh & (n >= NEAR_WORDS - 1), np.where(n % 2 == 1, 4, 2), 0)
            flat = keys[np.arange(4) < kept[:, None]]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(number.astype(np.int32)), pa.array(whole.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)), pa.array(flat))],
                names=["doc_id", "line", "hash", "halves"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the deletion neighbourhood of the lines listed in ``lines``.

    Lines of the same length differ in one word if they are equal without the word at one place: both have
    that key, with role 0. A longer line has one word more if it equals the shorter one (role 1) without some
    word (role 2).
    """
    for batch in batches:
        for a, b in slices(batch["text"]):
            found = words(batch["text"][a:b])
            text, number, first, last = line_bounds(found)
            wanted = batch["lines"][a:b]
            asked = np.repeat(np.arange(b - a), np.diff(wanted.offsets.to_numpy())) << 32 | wanted.flatten().to_numpy()
            chosen = np.isin(text << 32 | number, asked)
            first, last = first[chosen], last[chosen]
            sums, n = sequence_sums(found.hashes), last - first
            whole = _keyed(slice_hash(sums, first, last), n)
            place = np.arange(n.sum()) - np.repeat(np.concatenate([[0], np.cumsum(n)[:-1]]), n)
            low, high, size, own = (np.repeat(x, n) for x in (first, last, n, whole))
            rest, near = _rest_hash(sums, low, place, high), size >= NEAR_WORDS
            out = [(_keyed(rest, size, place, 3)[near], own[near], 0), (_keyed(rest, size - 1, 4)[near], own[near], 2),
                   (_keyed(_rest_hash(sums, first, n, last), n, 4), whole, 1)]
            for keys, lines, role in out:
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(lines.view(np.int64)),
                                                  pa.array(np.full(len(keys), role, np.int8))], names=["key", "hash", "role"])


def _rest_hash(sums: np.ndarray, first: np.ndarray, place: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a line's words without the one at ``place``; of all words if that is their number."""
    head = slice_hash(sums, first, first + place)
    after = np.minimum(first + place + 1, last)
    return head + slice_hash(sums, after, last) * powers(BASE, int(place.max(initial=0)) + 1)[place]


def one_edit(a: list[str], b: list[str]) -> bool:
    """Whether two different lists of words become equal by one word changed, added or left out."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)):] == long[same + 1:]


def _line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the lines listed in ``lines``, joined by spaces, with their place."""
    for batch in batches:
        for doc_id, text, asked in zip(batch["asked_id"].to_pylist(), batch["text"], batch["lines"].to_pylist()):
            lines = (text.as_py() or "").split("\n")
            asked = [i for i in asked if i < len(lines)]  # of several texts with one doc_id, some have fewer lines
            found = words(pa.array([lines[i] for i in asked], pa.string()))
            lower = LOWER_OR_GAP[found.data].tobytes()
            told = [b" ".join(lower[found.start[w]:found.end[w]] for w in range(found.first[i], found.first[i + 1])) for i in range(len(asked))]
            yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(asked), pa.int64()), pa.array(asked, pa.int32()), pa.array(told, pa.binary())],
                                             names=["doc_id", "line", "words"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["one"].to_pylist(), batch["two"].to_pylist())
        yield pa.RecordBatch.from_arrays([batch["hash"].filter(pa.array([one_edit(a.split(), b.split()) for a, b in pairs], pa.bool_()))], names=["hash"])


#: Where a line stands, as one number that rises with doc_id and then with the line.
LINES = 1 << 31
PLACE = f"cast(doc_id as decimal(20,0)) * {LINES} + line"


def _placed(name: str) -> list[F.Column]:
    """doc_id and line of a place."""
    line = F.pmod(F.col(name), F.lit(LINES).cast("decimal(38,0)"))
    return [((F.col(name) - line) / LINES).cast("long").alias("doc_id"), line.cast("int").alias("line")]


def _asked(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The documents of some places, with their numbers of ``lines``."""
    asked = stored(places.select(*_placed("place")).groupBy(F.col("doc_id").alias("asked_id")).agg(F.collect_set("line").alias("lines")), "lines-to-compare")
    return docs.join(asked, F.col("doc_id") == F.col("asked_id")).select("asked_id", "text", "lines")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line (from 0) of the lines of ``docs`` that repeat an earlier one.

    Earlier is a smaller doc_id, or the same and a smaller line number. A line repeats another if both have
    the same words, or, with :data:`NEAR_WORDS` or more in the longer one, if one word was changed, added or
    left out. Case and punctuation don't matter. Lines without words never count.
    """
    lines = stored(docs.mapInArrow(_lines, "doc_id long, line int, hash long, halves array<long>").withColumn("place", F.expr(PLACE).cast("decimal(38,0)")), "lines")
    firsts = stored(lines.groupBy("hash").agg(F.min("place").alias("first")), "first-lines")

    halves = lines.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("half")
    alike = halves.join(shared, "half", "left_semi").select("hash").distinct()
    asked = _asked(docs, firsts.join(alike, "hash").select(F.col("first").alias("place")))
    variants = stored(asked.select("text", "lines").mapInArrow(_variants, "key long, hash long, role byte"), "variants")
    groups = variants.groupBy("key").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("key")
    placed = stored(variants.join(groups, "key", "left_semi").join(firsts, "hash"), "joined-variants")
    earliest = placed.groupBy("key", "role").agg(F.min("first").alias("earliest")).withColumn(
        "for_role", F.when(F.col("role") == 0, 0).otherwise(3 - F.col("role")))
    near = (placed.alias("p").join(earliest.alias("e"), (F.col("p.key") == F.col("e.key")) & (F.col("p.role") == F.col("e.for_role")))
            .where("e.earliest < p.first").groupBy("p.hash", "p.first").agg(F.min("e.earliest").alias("earliest")))
    pairs = stored(near, "near-lines")
    texts = stored(_asked(docs, pairs.select(F.explode(F.array("first", "earliest")).alias("place")).distinct())
                   .mapInArrow(_line_words, "doc_id long, line int, words binary").select(F.expr(PLACE).cast("decimal(38,0)").alias("place"), "words"), "line-words")
    side = lambda place, name: texts.select(F.col("place").alias(place), F.col("words").alias(name))
    sure = pairs.join(side("first", "one"), "first").join(side("earliest", "two"), "earliest").select("hash", "one", "two").mapInArrow(_confirmed, "hash long").distinct()
    verdicts = stored(firsts.join(sure.withColumn("near", F.lit(True)), "hash", "left"), "line-verdicts")
    return lines.select("doc_id", "line", "hash", "place").join(verdicts, "hash").where("near or place <> first").select("doc_id", "line")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, repeated in zip(batch["text"], batch[REPEATED].to_pylist()):
            text = text.as_py()
            lines = (text or "").split("\n")
            gone = set(repeated or ())
            texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
            counts.append((len(lines), len(gone)))
        columns = {c: batch[c] for c in batch.schema.names if c != REPEATED}
        columns["text"] = pa.array(texts, pa.string())
        columns["n_lines"], columns["n_removed"] = (pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def has_words(column: str) -> F.Column:
    """Whether a text has a letter, digit or non-ASCII character."""
    return F.col(column).rlike("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and other columns) with repeated lines removed from the texts.

    Adds n_lines and n_removed, replacing columns of these names. The rules are those of
    :func:`repeated_lines`. A text keeps its other lines as they are and may end up empty; a null text stays
    null. Rows without a doc_id are left alone. If several rows have one doc_id, a line counts once in all of
    them.
    """
    docs = docs.drop("n_lines", "n_removed")
    repeated = (repeated_lines(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"))
                .groupBy(F.col("doc_id").alias(REPEATED_IN)).agg(F.collect_set("line").alias(REPEATED)))
    joined = docs.join(repeated, F.col("doc_id") == F.col(REPEATED_IN), "left").drop(REPEATED_IN)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(_without_lines, f"{fields}, n_lines long, n_removed long")
