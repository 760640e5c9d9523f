"""Benchmark passages in documents, found by one scan with an Aho-Corasick automaton.

Every run of ten words of the benchmark's texts is a pattern. Document and pattern are
compared as lower-cased words split by one space, so case, punctuation and line breaks
don't hide a passage. Hits are mapped back to places in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockcast.llm.staging import stored
from shockcast.llm.word_hashes import LOWER_OR_GAP

WINDOW_WORDS = 10
#: Text bytes of the benchmark items in one automaton; more items are scanned for in further passes.
PASS_BYTES = 8 << 20

#: Bytes outside words become spaces, and A-Z become a-z.
_TO_WORDS = bytes(b or 32 for b in LOWER_OR_GAP.tolist())
_WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


REPORT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                    ("items_sha256", pa.string()), ("contaminated", pa.bool_()), ("spans", pa.string())])


def normal_words(text: str | None) -> list[str]:
    """Lower-cased words of a text."""
    return [w.decode() for w in (text or "").encode().translate(_TO_WORDS).split()]


def windows(words: list[str], n: int) -> set[str]:
    """Each run of ``n`` words with a space around every word; all words if there are fewer."""
    return {f" {' '.join(words[i:i + n])} " for i in range(max(1, len(words) - n + 1))} if words else set()


def build_automaton(items: list[tuple[int, str | None]], n: int) -> ahocorasick.Automaton:
    patterns: dict[str, set[int]] = {}
    for item_id, text in items:
        for window in windows(normal_words(text), n):
            patterns.setdefault(window, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in patterns.items():
        automaton.add_word(window, (window.count(" ") - 1, tuple(ids)))
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton, text: str | None) -> tuple[set[int], set[int], int]:
    """Indexes of the words inside any pattern, ids of the items hit, and the number of words."""
    words = (text or "").encode().translate(_TO_WORDS).split()
    hit: set[int] = set()
    items: set[int] = set()
    if words and len(automaton):
        line = f" {b' '.join(words).decode()} "
        seen, upto = 0, 0  # spaces before position ``upto``
        for end, (length, ids) in automaton.iter(line):
            seen += line.count(" ", upto, end)
            upto = end
            hit.update(range(seen - length, seen))
            items.update(ids)
    return hit, items, len(words)


def _scan(batches: Iterator[pa.RecordBatch], items: list, n: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    automaton = build_automaton(items, n)
    for batch in batches:
        old_words, old_items = batch["hit_words"].to_pylist(), batch["hit_items"].to_pylist()
        found = [scan_text(automaton, t.as_py()) for t in batch["text"]]
        columns = {name: batch[name] for name in batch.schema.names}
        columns["hit_words"] = [sorted(hit.union(old or ())) for (hit, _, _), old in zip(found, old_words)]
        columns["hit_items"] = [sorted(ids.union(old or ())) for (_, ids, _), old in zip(found, old_items)]
        columns["n_words"] = [count for _, _, count in found]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, schema.field(name).type) for name, c in columns.items()],
            names=list(columns))


def benchmark_passes(benchmark: DataFrame) -> list[list[tuple[int, str | None]]]:
    """The items in groups whose texts fill at most :data:`PASS_BYTES`."""
    passes, held = [[]], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        size = len(row[1].encode())
        if held and held + size > PASS_BYTES:
            passes.append([])
            held = 0
        passes[-1].append((row[0], row[1]))
        held += size
    return passes


def find_leaks(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with hit_words, hit_items and n_words for each row.

    ``hit_words`` holds the indexes of all words inside an occurrence of ``n`` consecutive words
    of an item; an item of fewer words, but not none, must occur whole. A null or empty text has
    no words and no hits. Rows stay as they are, repeated ones too. Items without words or id hit
    nothing. An empty benchmark hits nothing. A benchmark above ``PASS_BYTES`` is searched for in
    several passes, so one automaton never outgrows a task.
    """
    found = docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast("array<int>").alias("hit_words"),
                        F.lit(None).cast("array<long>").alias("hit_items"), F.lit(0).cast("long").alias("n_words"))
    types = {"doc_id": pa.int64(), "text": pa.string(), "hit_words": pa.list_(pa.int32()),
             "hit_items": pa.list_(pa.int64()), "n_words": pa.int64()}
    passes = benchmark_passes(benchmark.where("item_id is not null"))
    for i, items in enumerate(passes):
        if i:
            found = stored(found, "leak-pass")
        found = found.mapInArrow(lambda b, items=items: _scan(b, items, n, pa.schema(types)), found.schema)
    return found


def source_spans(text: str, hit_words: list[int]) -> list[tuple[int, int]]:
    """Start and end characters in the original text of each run of hit words."""
    places = [m.span() for m in _WORD.finditer(text)] if hit_words else []
    runs = np.split(np.array(hit_words, dtype=int), np.flatnonzero(np.diff(hit_words) > 1) + 1) if hit_words else []
    return [(places[r[0]][0], places[r[-1]][1]) for r in runs]


def leak_report(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: word counts, the items it leaks, and where.

    Columns: doc_id, n_words, n_hit (words inside a leaked passage), n_items, items_sha256 (of the
    item ids, sorted as text and joined by commas), contaminated, spans (start:end characters).
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("doc_id", "n_words", "hit_words", "hit_items")))
            out = []
            for i, (doc_id, n_words, hit, items) in enumerate(rows):
                ids = ",".join(sorted(map(str, items)))
                spans = source_spans(batch["text"][i].as_py(), hit) if hit else []
                out.append((doc_id, n_words, len(hit), len(items), hashlib.sha256(ids.encode()).hexdigest(),
                            bool(hit), ",".join(f"{a}:{b}" for a, b in spans)))
            yield pa.RecordBatch.from_pylist([dict(zip(REPORT.names, row)) for row in out], schema=REPORT)

    return find_leaks(docs, benchmark, n).mapInArrow(
        report, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
                "spans string")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark passage, with all their columns.

    Works row by row without a shuffle; the rules are those of :func:`find_leaks`.
    """
    def clean(batches: Iterator[pa.RecordBatch], items: list) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items, n)
        for batch in batches:
            yield batch.filter(pa.array([not scan_text(automaton, t.as_py())[0] for t in batch["text"]], pa.bool_()))

    for i, items in enumerate(benchmark_passes(benchmark.where("item_id is not null"))):
        if i:
            docs = stored(docs, "clean-pass")
        docs = docs.mapInArrow(lambda b, items=items: clean(b, items), docs.schema)
    return docs
