"""Documents packed into token sequences that all hold the same mixture of sources.

Each source is a queue of tokens. Deficit round-robin hands every sequence each queue's
share of its length; what rounding leaves over is a deficit that the queue carries into the
next sequence. As shares are fixed, the tokens that a queue has handed out after any
number of sequences have a closed form, so every document finds its sequences on its own and
all partitions work at once, while the deficits carry across them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockcast.llm.piece_encoder import encoder
from shockcast.llm.staging import stored

SEQUENCE_TOKENS = 4096
#: Sources below this share of all tokens take turns in one queue, which bounds the cuts in a sequence.
SMALLEST_SHARE = 1 / 64

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("source", pa.string())])


@dataclass
class Phase:
    """A stretch of the packed tokens in which the queues' shares don't change: where it starts there,
    where each queue stands then, and running sums of what the queues give (with the end)."""

    start: int
    taken: list[int]
    sums: list[int]


def plan_phases(totals: list[int], weights: list[float] | None = None) -> list[Phase]:
    """Phases that use up queues of ``totals`` tokens.

    Without ``weights``, every queue gives its own share of all tokens, and all end together. With
    weights, they give by these until one is empty; the rest go on by their own.
    """
    left, taken, phases, start = list(totals), [0] * len(totals), [], 0
    while any(left):
        times = [n / weights[q] for q, n in enumerate(left) if n] if weights else []
        give = [min(n, max(1, round(weights[q] * min(times)))) if n else 0 for q, n in enumerate(left)] if weights else left
        sums = [0]
        for n in give:
            sums.append(sums[-1] + n)
        phases.append(Phase(start, list(taken), sums))
        left, taken = [a - n for a, n in zip(left, give)], [a + n for a, n in zip(taken, give)]
        start += sums[-1]
    return phases


def cut(phases: list[Phase], queue: int, begin: int, end: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces of tokens ``begin`` to ``end`` of a queue: begin, end, sequence and offset in it."""
    for phase in phases:
        low, high, total = phase.sums[queue], phase.sums[queue + 1], phase.sums[-1]
        at, stop = max(begin - phase.taken[queue], 0), min(end - phase.taken[queue], high - low)
        if at >= stop:
            continue
        edge = lambda sequence: min(max(sequence * size - phase.start, 0), total)
        given = lambda upto: upto * high // total - upto * low // total
        sequence = (phase.start + at * total // (high - low)) // size
        while given(edge(sequence)) > at:
            sequence -= 1
        while at < stop:
            while given(edge(sequence + 1)) <= at:
                sequence += 1
            here, there = edge(sequence), edge(sequence + 1)
            upto = min(stop, given(there))
            before = there * low // total - here * low // total
            yield (at + phase.taken[queue], upto + phase.taken[queue], sequence,
                   (phase.start + here) % size + before + at - given(here))
            at = upto


def stride(units: int) -> int:
    """Factor that deals ``units`` out so that any run of them is spread evenly, modulo their number.

    It is the inverse of a step near the golden section: neighbours in the new order lie such a step apart in the
    old one, so every stretch of the new order holds each source's share, within a few units.
    """
    def unevenness(step: int) -> int:
        a, b, total = units, step, 0
        while b:
            total, a, b = total + a // b, b, a % b
        return total

    near = round(units * (math.sqrt(5) - 1) / 2)
    steps = (s for s in range(max(1, near - 20), near + 21) if s <= units and math.gcd(s, units) == 1)
    return pow(min(steps, key=unevenness), -1, units)


def cut_shared(phases: list[Phase], queue: int, begin: int, end: int, size: int, total: int, factor: int) -> Iterator[tuple[int, int, int, int]]:
    """Like :func:`cut`, for a queue of ``total`` tokens that several sources share: its units take turns."""
    unit = unit_tokens(size)
    units = total // unit
    while begin < end:
        i, within = divmod(begin, unit)
        stop = min(end, begin - within + unit)
        at = (i * factor % units if i < units else i) * unit + within  # the last, shorter unit stays last
        for a, b, sequence, offset in cut(phases, queue, at, at + stop - begin, size):
            yield a - at + begin, b - at + begin, sequence, offset
        begin = stop


def unit_tokens(size: int) -> int:
    """Tokens that a source hands out at a time where it shares a queue."""
    return max(1, int(size * SMALLEST_SHARE))


def encode_queues(docs: DataFrame, tokenizer: str, end_id: int, spaces: bool) -> DataFrame:
    """Each document's ids, with its place among the tokens of its source in its partition."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, spaces)
        kind = "<u4" if words.tokenizer.get_vocab_size() > 1 << 16 else "<u2"
        end = np.array([end_id], "<u4").tobytes()
        part, upto = TaskContext.get().partitionId(), {}
        for batch in batches:
            places, counts, blobs = [], [], []
            for source, found in zip(batch["source"].to_pylist(), words.encode_all(batch["text"])):
                ids = np.frombuffer(found + end, "<u4")
                places.append(upto.get(source, 0))
                upto[source] = places[-1] + len(ids)
                counts.append(len(ids))
                blobs.append(ids.astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([part] * len(counts), pa.int32()), pa.array(places, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(blobs, pa.binary())],
                names=["doc_id", "source", "part", "place", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    return rows.mapInArrow(encode, "doc_id long, source string, part int, place long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS, spaces: bool = False,
         weights: Mapping[str, float] | None = None) -> DataFrame:
    """Pieces of ``docs`` (doc_id, source, text) that fill sequences of ``size`` tokens.

    Each document is its ids and ``end_id``; each id lies in exactly one piece. All sequences but the
    last are full. By default a sequence holds each source's share of all tokens; ``weights`` by source
    set other proportions for as long as every source lasts (sources without one have the least weight).
    Small sources without a weight take turns in one queue, so their shares hold over several sequences.
    Columns: doc_id, start (ids of the document before the piece), length, ids_crc32, doc_tokens,
    sequence_id, offset (in the sequence) and source. A null or empty text is the end id alone, a null
    source is the source "". Repeated rows are packed as often as they occur. An empty table gives no pieces.
    """
    encoded = stored(encode_queues(docs, tokenizer, end_id, spaces), "queues")
    shares = stored(encoded.groupBy("part", "source").agg(F.sum("n_tokens").alias("n")), "queue-sizes")
    total = shares.agg(F.sum("n")).first()[0] or 0
    own = (F.col("n") >= max(1, total * SMALLEST_SHARE)) | F.col("source").isin(list(weights or ()))
    large = (shares.groupBy("source").agg(F.sum("n").alias("n")).where(own)
             .orderBy(F.desc("n"), "source").collect())  # at most 1 / SMALLEST_SHARE rows, and those with weights
    sizes = [row.n for row in large]
    rest = total - sum(sizes)
    if rest:
        sizes.append(rest)
    factor = stride(max(1, rest // unit_tokens(size)))
    named = {row.source: q for q, row in enumerate(large)}
    by_queue = None
    if weights and sizes:
        least = min(weights.values())
        by_queue = [weights.get(row.source, least) for row in large] + [least] * (len(sizes) - len(large))
        by_queue = [max(w, sum(by_queue) * 2 / size) for w in by_queue]  # two tokens of a sequence at least
    phases = plan_phases(sizes, by_queue)

    queue = F.lit(max(len(sizes) - 1, 0))
    for source, q in named.items():
        queue = F.when(F.col("source") == source, q).otherwise(queue)
    shares = shares.withColumn("queue", queue)
    parts = shares.groupBy("queue", "part").agg(F.sum("n").alias("part_n"))
    parts = parts.withColumn("part_base", F.sum("part_n").over(Window.partitionBy("queue").orderBy("part")) - F.col("part_n"))
    inner = F.sum("n").over(Window.partitionBy("queue", "part").orderBy("source")) - F.col("n")
    bases = stored(shares.withColumn("inner", inner).join(parts, ["queue", "part"])
                   .select("part", "source", "queue", (F.col("part_base") + F.col("inner")).alias("base")), "queue-bases")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, source, q, begin, n, packed in zip(*(batch[c].to_pylist() for c in (
                    "doc_id", "source", "queue", "begin", "n_tokens", "ids"))):
                ids = np.frombuffer(packed, "<u4" if len(packed) == 4 * n else "<u2").astype("<u4").tobytes()
                cuts = (cut(phases, q, begin, begin + n, size) if q < len(large) else
                        cut_shared(phases, q, begin, begin + n, size, rest, factor))
                for a, b, sequence, offset in cuts:
                    a, b = a - begin, b - begin
                    out.append((doc_id, a, b - a, zlib.crc32(ids[4 * a: 4 * b]), n, sequence, offset, source))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECES)], schema=PIECES)

    return (encoded.join(bases, ["part", "source"])
            .select("doc_id", "source", "queue", (F.col("base") + F.col("place")).alias("begin"), "n_tokens", "ids")
            .mapInArrow(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                                "offset long, source string"))
