"""Running a streaming query to the end of its available input and reading its sink."""

from __future__ import annotations

import contextlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_settings(spark: SparkSession, state_partitions: int | None = None) -> dict:
    """Settings a streaming query takes at its start.

    State partitions default to one per core of the cluster, and state lives in
    RocksDB (off-heap, incremental checkpoints).  Both are fixed by the query's
    first run and recorded in its checkpoint.
    """
    if not state_partitions:
        try:
            state_partitions = spark.sparkContext.defaultParallelism
        except Exception:
            # Without a local SparkContext (Spark Connect), keep the session's count.
            state_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = state_partitions
    return {"spark.sql.shuffle.partitions": str(n),
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict | None):
    """Apply ``settings`` to the session for the duration of the block, then restore them.

    A streaming query copies the session's settings when it starts, so this
    scopes them to the queries started inside.
    """
    previous = {k: spark.conf.get(k, None) for k in (settings or {})}
    try:
        for k, v in (settings or {}).items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_to_files(df: DataFrame, folder: str, name: str, output_mode: str = "append",
                   partition_by: list[str] | None = None, available_now: bool = True,
                   processing_time: str | None = None,
                   settings: dict | None = None) -> StreamingQuery:
    """Start ``df`` writing Parquet to ``folder/name`` with its checkpoint beside it.

    The file sink's log makes the output exactly-once across restarts.
    ``settings`` (see ``stream_settings``) apply to this query only.
    """
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", os.path.join(folder, name))
              .option("checkpointLocation", os.path.join(folder, f"{name}-checkpoint")))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    with session_settings(df.sparkSession, settings):
        return writer.start()


def run_to_end(df: DataFrame, folder: str, name: str, output_mode: str = "append",
               settings: dict | None = None) -> list[dict]:
    """Process all available input, stop, and return the progress reports."""
    query = start_to_files(df, folder, name, output_mode, settings=settings)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return list(query.recentProgress)


def read_sink(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """What the file sink has committed (read through its log), or no rows."""
    path = os.path.join(folder, name)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rows_dropped_by_watermark(progress: list[dict]) -> list[tuple[int, int]]:
    """(batch id, rows dropped as late) for every micro-batch that dropped rows."""
    out = []
    for p in progress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in p.get("stateOperators", []))
        out.append((p["batchId"], dropped))
    return out
