"""Streaming sources: message topics, landed views and delivered line files.

``format="kafka"`` reads a real topic (the Kafka connector must be on the
classpath); any other format reads files that landed from the topic with the
same columns, which is how the jobs are exercised without a broker.  Files are
taken in modification-time order, ``max_files`` per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.tables import LANDED_LINES_SCHEMA, PAGE_VIEWS_SCHEMA, VIEW_WIRE_SCHEMA

# Files count as new however late they are delivered.
MAX_FILE_AGE = "36500d"


def _file_stream(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                 glob: str | None = None, max_files: int | None = None,
                 recursive: bool = False) -> DataFrame:
    # By default, a file much older than the newest one seen would be skipped.
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def union_streams(streams: list[DataFrame]) -> DataFrame:
    """One stream reading several sources (for example several landing folders)."""
    out = streams[0]
    for other in streams[1:]:
        out = out.unionByName(other)
    return out


def wire_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                options: dict | None = None, glob: str | None = None,
                max_files: int | None = None, recursive: bool = False) -> DataFrame:
    """Wire records (key, value, topic, partition, offset, timestamp, timestampType)."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "latest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select("key", "value", "topic", "partition", "offset",
                                    "timestamp", "timestampType")
    return _file_stream(spark, path, VIEW_WIRE_SCHEMA, fmt, glob, max_files, recursive)


def page_view_stream(spark: SparkSession, path: str, glob: str | None = None,
                     max_files: int | None = 1, recursive: bool = False) -> DataFrame:
    """Typed page views as they land (one landing file per micro-batch by default)."""
    return _file_stream(spark, path, PAGE_VIEWS_SCHEMA, "parquet", glob, max_files, recursive)


def landed_line_stream(spark: SparkSession, path: str, glob: str | None = None,
                       max_files: int | None = None, recursive: bool = False) -> DataFrame:
    """Landed lines already split into (file_path, modified_at, line_no, line) rows."""
    return _file_stream(spark, path, LANDED_LINES_SCHEMA, "parquet", glob, max_files, recursive)


def landed_file_stream(spark: SparkSession, folder: str, glob: str = "*.jsonl",
                       max_files: int | None = None) -> DataFrame:
    """Delivered JSON-lines files as (file_path, modified_at, line_no, line) rows.

    Each file is read whole (files hold a few thousand lines), split on '\\n'
    and numbered from 1; a final empty piece after the last newline is not a
    line.  The file source records processed files in the checkpoint.
    """
    reader = spark.readStream.format("text").option("wholetext", "true") \
        .option("maxFileAge", MAX_FILE_AGE) \
        .option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value"))
    lines = files.select("file_path", "modified_at",
                         F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
                         F.size(F.split(F.col("value"), "\n")).alias("n"),
                         F.col("value").endswith("\n").alias("ends_nl"))
    lines = lines.where(~(F.col("ends_nl") & (F.col("pos") == F.col("n") - 1)))
    return lines.select("file_path", "modified_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                        "line")
