"""Batch readers for the page-view tables.

Each reader takes the folder holding the tables and returns a DataFrame; the
caller selects the columns it needs so that Parquet reads only those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Schemas of the stored tables, used for streaming reads (which need them).
PAGE_VIEWS_SCHEMA = ("seq bigint, ts timestamp, ingested_at timestamp, "
                     "platform string, user_id string")
VIEW_WIRE_SCHEMA = ("key binary, value binary, topic string, partition int, "
                    "offset bigint, timestamp timestamp, timestampType int")
LANDED_LINES_SCHEMA = ("file_path string, modified_at timestamp, line_no int, "
                       "line string")
TOPIC_CATALOG_SCHEMA = ("topic string, partitions int, consumer_group string, "
                        "role string, retention_hours int")

# Topic names of the two jobs.
ROLLUP_TOPIC = "web.pageviews"
DEDUP_TOPIC = "web.pageviews.dedup"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """A table's path for file streams, whether the table is one file or a folder of part files.

    A stream takes a plain path for a folder; a pattern may match either.
    """
    return os.path.join(folder, f"{name}.parque[t]")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Typed page views as they landed: seq, ts, ingested_at, platform, user_id."""
    return read_table(spark, folder, "page_views")


def read_view_wire(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Wire records of the message topics; optionally one topic only.

    The topic filter reaches the Parquet scan as a pushed filter.
    """
    df = read_table(spark, folder, "view_wire")
    if topic is not None:
        df = df.where(df["topic"] == topic)
    return df


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """JSON lines of files delivered by the file drop, one row per line."""
    return read_table(spark, folder, "landed_lines")


def read_topic_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_catalog")


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A table stored as a few large row groups scans in a few tasks; CPU-heavy
    steps after it (payload decoding, hashing) would then use few cores.  Large
    inputs already scan in many partitions and are returned unchanged, with no
    extra shuffle.
    """
    try:
        target = minimum or df.sparkSession.sparkContext.defaultParallelism
        scanned = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) cannot tell;
        # leave the scan as it is.
        return df
    if scanned < target:
        return df.repartition(target)
    return df
