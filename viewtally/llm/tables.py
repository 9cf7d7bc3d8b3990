"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.session import new_run_folder


def written(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and return it read back: later steps neither repeat its work nor lose it
    with an executor."""
    path = new_run_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each query's shuffle files when it ends, not some time later: for steps that write their results."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def with_every(blocks: DataFrame, asked: DataFrame, each: int) -> DataFrame:
    """Every row of ``blocks`` with every part of ``asked``: about ``each`` rows, as the list column ``asked``.

    Blocks are dealt to lanes, and all parts go to each lane, so neither side passes the driver or has to fit in
    memory.  Rows of ``asked`` have an ``id``.
    """
    lanes = max(1, min(blocks.count(), 4 * blocks.sparkSession.sparkContext.defaultParallelism))
    parts = asked.count() // each + 1
    held = (asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
            .agg(F.collect_list(F.struct(*asked.columns)).alias("asked"))
            .select("asked", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")))
    lane = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(lanes)).cast("int")
    return blocks.withColumn("lane", lane).join(held, "lane").drop("lane")
