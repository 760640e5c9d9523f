"""The text corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and returns what goes on. Between
stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.llm.decontaminate import remove_contaminated
from shockcast.llm.jobs import END_ID, learned_quality, table
from shockcast.llm.line_dedup import dedup_lines, has_words
from shockcast.llm.mixture_packing import pack
from shockcast.llm.piece_encoder import tokenizer_path
from shockcast.llm.quality_model import keep_good
from shockcast.llm.shingle_join import keep_one_of_each
from shockcast.llm.staging import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return keep_good(docs, learned_quality(docs, table(spark, sf_dir, "labels")))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occurred before; those left without a word go."""
    kept = dedup_lines(docs).where((F.col("n_removed") == 0) | has_words("text"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("repeated_lines", repeated_lines),
    ("near_copies", near_copies),
    ("benchmark_leaks", benchmark_leaks),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
