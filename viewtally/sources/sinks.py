"""Sinks: publishing keyed records, text lines and quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_partition(key: str, partitions: int) -> Column:
    """Partition of a keyed record: a hash of the key bytes, so equal keys share one.

    Records without a key spread by a hash of their value.
    """
    return F.pmod(F.coalesce(F.hash(F.col(key)), F.hash(F.col("value"))),
                  F.lit(partitions)).cast("int")


def publish(records: DataFrame, target: str, topic: str, fmt: str = "parquet",
            partitions: int = 12, options: dict | None = None) -> None:
    """Write keyed records to a topic, or to a folder laid out by topic partition.

    Kafka: producer acknowledgement from all in-sync replicas (``acks=all``);
    the broker's partitioner places equal keys together.  Folder: one
    subfolder per partition, computed from the key; every task writes its own
    rows into the subfolders, so no topic partition funnels through one task.
    """
    if fmt == "kafka":
        writer = (records.select("key", "value").write.format("kafka")
                  .option("topic", topic).option("kafka.acks", "all"))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    laid_out = records.withColumn("partition", topic_partition("key", partitions))
    laid_out.write.mode("append").partitionBy("topic", "partition").parquet(target)


def write_text_lines(lines: DataFrame, target: str, column: str = "line",
                     single_writer: bool = False) -> None:
    """Write one text line per row; one writer only when asked (it serializes the write)."""
    out = lines.select(column)
    if single_writer:
        out = out.coalesce(1)
    out.write.mode("append").text(target)


def write_quarantine(rejects: DataFrame, target: str) -> None:
    """Append rejected records (with their reason) to a quarantine table."""
    rejects.write.mode("append").partitionBy("reason").parquet(target)


def publish_stream(records: DataFrame, target: str, topic: str, checkpoint: str,
                   fmt: str = "parquet", partitions: int = 12, options: dict | None = None,
                   available_now: bool = False):
    """Continuously publish a stream of keyed records; returns the started query.

    Kafka: ``acks=all`` as for batches.  Folder: files partitioned by topic and
    key-hash partition, exactly once through the file sink's log.
    """
    if fmt == "kafka":
        writer = (records.select("key", "value").writeStream.format("kafka")
                  .option("topic", topic).option("kafka.acks", "all"))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
    else:
        laid_out = records.withColumn("partition", topic_partition("key", partitions))
        writer = (laid_out.writeStream.format("parquet").option("path", target)
                  .partitionBy("topic", "partition"))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
