"""The operators of this package applied to the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockcast.llm.chat_format import render_conversations
from shockcast.llm.decontaminate import leak_report
from shockcast.llm.line_dedup import dedup_lines
from shockcast.llm.mixture_packing import pack
from shockcast.llm.page_wrappers import extract_articles
from shockcast.llm.pii_scan import scan_documents
from shockcast.llm.piece_encoder import tokenizer_path
from shockcast.llm.quality_model import QualityModel, fit_quality_model, score_documents
from shockcast.llm.shingle_join import near_duplicates
from shockcast.llm.token_store import read_token_index, write_token_store
from shockcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shockcast.llm.vector_codes import compress_vectors
from shockcast.llm.vector_search import nearest_vectors
from shockcast.llm.whitening import whitened
from shockcast.session import scratch_path
from shockcast.sources.tables import table_path

#: Id that ends each document in token files.
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and where."""
    return leak_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, and list them as the files have them."""
    path = scratch_path(spark, "tokens")
    write_token_store(table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), END_ID)
    return read_token_index(spark, path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return scan_documents(table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all conversations, without snapshots of longer ones."""
    return render_conversations(table(spark, data_dir, "conversations"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences with an even mixture of sources."""
    return pack(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_articles(table(spark, data_dir, "pages"))


def held_out(doc_id: str = "doc_id", one_in: int = 5, part: int = 0) -> F.Column:
    """Whether a document is kept out of learning, to test on."""
    return F.crc32(F.col(doc_id).cast("string")) % one_in == part


def learned_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality model, fitted on labelled documents that aren't held out."""
    return fit_quality_model(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, data_dir, "documents")
    scored = score_documents(docs, learned_quality(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, by shared runs of words."""
    return near_duplicates(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose vec_id is divisible by 20."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), every=20)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the error this makes."""
    return compress_vectors(table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents that aren't held out."""
    docs, aside = table(spark, data_dir, "documents"), held_out(one_in=3, part=1)
    model = fit_toxicity_model(docs, table(spark, data_dir, "labels").where(~aside))
    return score_toxicity(docs, model).select("doc_id", aside.alias("held_out"), "score", "predicted")


def white_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the first eight principal components, with unit variance."""
    return whitened(table(spark, data_dir, "embeddings"))
