"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  Its result is written as Parquet in the shared
checkpoint folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import jobs
from viewtally.llm.decontaminate import find_benchmark_copies
from viewtally.llm.line_dedup import remove_repeated_lines
from viewtally.llm.near_dedup import near_duplicate_groups
from viewtally.llm.packing import pack_sequences
from viewtally.llm.quality import quality_score
from viewtally.llm.tables import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = quality_score(spark, jobs.quality_weights(spark, docs, sf_dir))
    return docs.where(score >= jobs.LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated lines; a document that loses all its lines goes."""
    kept = remove_repeated_lines(docs).where("lines_after > 0 OR lines_before = 0")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.  Of rows with the same id and text, one stays."""
    unique = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()
    # Where ids don't tell documents apart, the text is part of the key.
    key = F.col("doc_id") if unique else F.struct("doc_id", F.xxhash64("text").alias("text"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), "text"), "key")
    dropped = written(groups.where("NOT kept").select("key").distinct(), "near-dropped")
    kept = docs.join(dropped, key == dropped["key"], "left_anti")
    return kept if unique else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    # Rows may lack an id or share one, so each is known by its id and text together.
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("key"), "text")
    copies = find_benchmark_copies(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "key").select("key").distinct()
    return docs.join(copies, key == copies["key"], "left_anti")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out the remaining documents in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
