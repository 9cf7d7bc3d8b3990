"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.decontaminate import find_benchmark_copies
from viewtally.llm.hard_negatives import hard_negatives
from viewtally.llm.html_text import extract_main_text
from viewtally.llm.language_model import score_texts
from viewtally.llm.line_dedup import remove_repeated_lines
from viewtally.llm.near_dedup import near_duplicate_groups
from viewtally.llm.packing import pack_sequences
from viewtally.llm.quality import quality_score, train_quality_model
from viewtally.llm.ranked_search import ranked_matches
from viewtally.llm.search import best_matches
from viewtally.llm.substring_dedup import remove_repeated_passages
from viewtally.llm.suffix_dedup import remove_earlier_passages
from viewtally.llm.token_files import token_index


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def corpus_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files; return each document's place, length and checksum there."""
    return token_index(documents(spark, folder))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_sequences(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, each with the one document to keep."""
    return near_duplicate_groups(documents(spark, folder))


def repeated_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in repeated 35-word passages, and a digest of the rest."""
    kept = remove_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def id_remainder(parts: int):
    """Splits documents by the crc32 of the id's digits, so that a split holds in every job."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def quality_weights(spark: SparkSession, docs: DataFrame, folder: str):
    """Quality weights learned from the labels of four fifths of the documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(id_remainder(5) != 0)
    return train_quality_model(docs, labels)


#: Documents that score less are rejected: low enough to keep nearly all good ones.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and what it predicts."""
    docs = documents(spark, folder)
    score = quality_score(spark, quality_weights(spark, docs, folder))
    return (docs.select("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of the corpus."""
    return score_texts(documents(spark, folder), id_remainder(7) != 2)


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats."""
    return remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, and which."""
    return find_benchmark_copies(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth document, the ten documents that match its whole text best."""
    return best_matches(documents(spark, folder), F.col("doc_id") % 50 == 0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the ten documents that match it best."""
    return ranked_matches(spark.read.parquet(f"{folder}/benchmark.parquet"), documents(spark, folder))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row moves to the next of the ten labels first."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def earlier_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many an earlier 100-byte passage repeats, in how many runs, and a digest of the rest."""
    kept = remove_earlier_passages(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
