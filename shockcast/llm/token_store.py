"""Token ids of documents in compact files with direct access to each document.

Documents are compressed one by one, so a single short one can be read without its
neighbours. A zstandard dictionary learned from serialized ids makes up for what small
texts would lose by that. Each shard is a row of a Parquet table: the documents'
ids in one binary value, with an index of doc_ids, token counts and byte offsets, and the
hash of the dictionary that reads it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shockcast.llm.piece_encoder import encoder
from shockcast.llm.staging import sampled

#: A shard ends at either bound.
SHARD_DOCS, SHARD_BYTES = 4096, 4 << 20
#: The dictionary learns from the first characters of so many documents, picked by a hash of their id.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 2000, 4000, 64 << 10

SHARDS = ("part int, seq int, first_doc long, last_doc long, part_start long, dictionary string, doc_ids array<long>, "
          "n_tokens array<int>, offsets array<int>, ids binary")


def pack_ids(ids: bytes, wide: bool) -> bytes:
    """32-bit ids as stored: 16 bits each where the vocabulary allows."""
    return ids if wide else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def unpack_ids(packed: bytes, wide: bool) -> bytes:
    return packed if wide else np.frombuffer(packed, "<u2").astype("<u4").tobytes()


def train_dictionary(docs: DataFrame, tokenizer: str, spaces: bool) -> bytes:
    """A zstandard dictionary for serialized ids, from a bounded sample of ``docs``."""
    sample = sampled(docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text")), SAMPLE_DOCS, "doc_id").collect()
    words = encoder(tokenizer, spaces)
    wide = words.tokenizer.get_vocab_size() > 1 << 16
    texts = pa.array([row.text for row in sample if row.text], pa.string())
    samples = sorted(pack_ids(ids, wide) for ids in words.encode_all(texts))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few texts to learn from: they serve as they are
        return b"".join(samples)[:DICTIONARY_BYTES] or bytes(8)


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, spaces: bool = True) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and write them below ``path``.

    ``end_id`` follows each document. A null or empty text is stored as the end id alone. Rows
    without a doc_id come first, rows with the same id follow each other. An empty table gives
    an empty store.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(docs, tokenizer, spaces)
    key = hashlib.sha256(dictionary).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, spaces)
        wide = words.tokenizer.get_vocab_size() > 1 << 16
        press = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        end = np.array([end_id], "<u4").tobytes()
        part, seq, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, counts, blobs, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            known = [i for i in doc_ids if i is not None]
            row = {"part": part, "seq": seq, "first_doc": known[0] if known else None,
                   "last_doc": known[-1] if known else None, "part_start": start, "dictionary": key, "doc_ids": doc_ids,
                   "n_tokens": counts, "offsets": np.cumsum([0, *map(len, blobs)]).tolist(), "ids": b"".join(blobs)}
            return pa.RecordBatch.from_pylist([row], schema=SHARD_SCHEMA)

        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].to_pylist(), words.encode_all(batch["text"])):
                ids = found + end
                doc_ids.append(doc_id)
                counts.append(len(ids) // 4)
                blobs.append(press.compress(pack_ids(ids, wide)))
                held += len(blobs[-1])
                if held >= SHARD_BYTES or len(blobs) >= SHARD_DOCS:
                    yield shard()
                    seq, start = seq + 1, start + sum(counts)
                    doc_ids, counts, blobs, held = [], [], [], 0
        if blobs:
            yield shard()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARDS).write.parquet(f"{path}/shards")
    wide = encoder(tokenizer, spaces).tokenizer.get_vocab_size() > 1 << 16
    spark.createDataFrame([(key, bytearray(dictionary), wide)], "dictionary string, data binary, wide boolean").write.parquet(f"{path}/dictionary")


SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("part_start", pa.int64()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("ids", pa.binary())])


def _reader(spark: SparkSession, path: str):
    """Function that reads document ``i`` of a shard, and the shards it reads."""
    key, data, wide = spark.read.parquet(f"{path}/dictionary").first()
    data = bytes(data)

    def opened():
        press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
        return lambda ids, offsets, i: unpack_ids(press.decompress(ids[offsets[i]: offsets[i + 1]]), wide)

    return opened, spark.read.schema(SHARDS).parquet(f"{path}/shards").where(F.col("dictionary") == key)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Ids of one document, decompressing nothing else; None if the store has no such document."""
    opened, shards = _reader(spark, path)
    row = shards.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)
                       & F.array_contains("doc_ids", F.lit(doc_id))).first()
    return np.frombuffer(opened()(bytes(row.ids), row.offsets, row.doc_ids.index(doc_id)), "<u4").tolist() if row else None


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, from the files: doc_id, start (ids of all documents before it),
    n_tokens (with the end id) and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    opened, shards = _reader(spark, path)
    tokens = F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)")
    parts = (shards.select("part", "seq", (F.col("part_start") + tokens).alias("total"))
             .groupBy("part").agg(F.max("total").alias("total"))
             .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_base")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document = opened()
        for batch in batches:
            for row in batch.to_pylist():
                start, out = row["start"], []
                for i, (doc_id, n) in enumerate(zip(row["doc_ids"], row["n_tokens"])):
                    out.append((doc_id, start, n, zlib.crc32(document(row["ids"], row["offsets"], i))))
                    start += n
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # one row per writing task
    return (shards.join(F.broadcast(parts), "part")
            .select((F.col("part_base") + F.col("part_start")).alias("start"), "doc_ids", "n_tokens", "offsets", "ids")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
