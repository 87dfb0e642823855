"""Ready-to-run jobs over the corpus tables under a root folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstatus.llm.katz import katz_scores
from feedstatus.llm.line_dedup import repeated_lines
from feedstatus.llm.main_text import extract_main_text
from feedstatus.llm.mixing import mix_sources
from feedstatus.llm.neighbours import nearest_neighbours
from feedstatus.llm.packing import pack_documents
from feedstatus.llm.quality_rules import assess_documents
from feedstatus.llm.repeats import repeated_passages
from feedstatus.llm.simhash import near_duplicate_groups
from feedstatus.llm.toxicity import toxicity_scores
from feedstatus.llm.wordpieces import count_pieces


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in 2,048-token sequences, with a checksum of each piece's ids."""
    return pack_documents(documents(spark, root)).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules per document."""
    return assess_documents(documents(spark, root)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, root), shingle_words=3, max_distance=3)


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the lines that repeat or nearly repeat an earlier line of the corpus."""
    return repeated_lines(documents(spark, root))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The reading list that mixes sources, the smallest read at most one and a half times."""
    return mix_sources(documents(spark, root)).select(
        "document.doc_id", "document.source", "tokens", "pass", "position")


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 or more words that several documents hold, per document."""
    return repeated_passages(documents(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them, chosen by a checksum of the id, is held out of training."""
    return katz_scores(documents(spark, root), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_pieces(documents(spark, root))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic; a fifth of them, chosen by a checksum of the id, is held out of training."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity_scores(documents(spark, root), labels, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
