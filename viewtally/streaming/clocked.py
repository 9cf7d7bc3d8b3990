"""Rollups whose windows close by a clock that moves in steps.

Records arrive in steps: the landings of a table, or the micro-batches of a topic.  Each source (a topic partition, say)
has a clock, the greatest time it has sent.  After a step, the job's clock is the least clock of the sources with
records in that step, so windows wait for slow sources and not for idle ones; it never runs back.  A record is
late if its window had closed by the clock of ``behind`` steps earlier.  Late records are kept in a table of their own.

A micro-batch may hold any number of whole steps.  They are taken in order of their times, so its size changes no
result.  Source clocks, the last steps and the partials of open windows are stored with every batch, and a window is
appended to the result when no later record can count.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtally.functions.payload import ACCEPTED, REJECT_REASONS
from viewtally.functions.windows import duration_micros, window_end, window_start
from viewtally.operators.rollup import combine_salted, merge_partials, salted_partials
from viewtally.streaming.runner import session_settings
from viewtally.streaming.stored import BatchStore

# One row per step is broadcast up to this many, about 24 bytes each.
BROADCAST_STEPS_LIMIT = 1_000_000
SOURCES = "source int, clock bigint"
STEPS = "place int, step timestamp, clock bigint"
OPEN = ("window_start timestamp, window_end timestamp, platform string, salt int, views bigint, "
        "user_ids array<string>")
CLOSED = ("window_start timestamp, window_end timestamp, platform string, closed_in timestamp, "
          "views bigint, user_ids array<string>")
CLOSED_COLUMNS = ["window_start", "window_end", "platform", "closed_in", "views", "user_ids"]
COUNTS = "step timestamp, records bigint, late bigint"


class ClockedRollup(NamedTuple):
    """What a run has written so far."""

    windows: DataFrame
    late: DataFrame
    counts: DataFrame


def source_clocks(views: DataFrame, known: DataFrame) -> DataFrame:
    """Each source's clock after every step of ``views`` in which it has records, and before them (``step`` null)."""
    so_far = Window.partitionBy("source").orderBy(F.asc_nulls_first("step"))
    return (views.groupBy("step", "source").agg(F.max(F.unix_micros("ts")).alias("clock"))
            .unionByName(known.withColumn("step", F.lit(None).cast("timestamp")))
            .withColumn("clock", F.max("clock").over(so_far)))


def step_clocks(sources: DataFrame, earlier: DataFrame, delay="0 seconds", behind: int = 1) -> DataFrame:
    """The clock after each step, with the ones that late records and closing windows are judged by.

    ``earlier`` has the last steps before these.  The window functions without partitions see one row per step.
    """
    least = (sources.where("step IS NOT NULL").groupBy("step")
             .agg((F.min("clock") - duration_micros(delay)).alias("clock")))
    steps = earlier.unionByName(least.withColumn("place", F.lit(None).cast("int")))
    order = Window.orderBy(F.asc_nulls_last("place"), "step")
    placed = steps.select(F.col("place").isNull().alias("fresh"), F.row_number().over(order).alias("place"), "step",
                          F.max("clock").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("clock"))
    by_place = Window.orderBy("place")
    return placed.withColumns({"late_by": F.lag("clock", behind).over(by_place),
                               "closes": F.lag("clock", behind - 1).over(by_place)})


def closed_windows(partials: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per window and platform that the steps close, with the first step that does."""
    merged = merge_partials(partials, disjoint=True)
    # Rows of this window function: one per step and one per different window end.
    ends = merged.select(F.unix_micros("window_end").alias("at")).distinct().withColumn("by", F.lit(None).cast(
        "struct<place:int,step:timestamp>"))
    marks = steps.where("fresh").select(F.col("closes").alias("at"), F.struct("place", "step").alias("by"))
    reached = (ends.withColumn("window_end", F.timestamp_micros("at"))
               .unionByName(marks, allowMissingColumns=True)
               .withColumn("by", F.min("by").over(Window.orderBy(F.desc("at"))))
               .where("window_end IS NOT NULL").select("window_end", F.col("by.step").alias("closed_in")))
    return merged.join(reached, "window_end").select(*CLOSED_COLUMNS)


def _take(store: BatchStore, batch_id: int, views: DataFrame, rejects: DataFrame | None, size, delay,
          behind: int) -> None:
    """Count one micro-batch and store what it changes."""
    sources = source_clocks(views, store.read("sources", SOURCES, batch_id)).persist()
    steps = step_clocks(sources, store.read("steps", STEPS, batch_id), delay, behind).persist()
    judged = steps.where("fresh").select("step", "late_by")
    if judged.count() <= BROADCAST_STEPS_LIMIT:
        judged = F.broadcast(judged)
    end = F.unix_micros(window_end(window_start("ts", size), size))
    marked = views.join(judged, "step").withColumn("is_late", F.coalesce(end <= F.col("late_by"), F.lit(False)))
    partials = combine_salted(store.read("open", OPEN, batch_id)
                              .unionByName(salted_partials(marked.where("NOT is_late"), size))).persist()
    clock = steps.agg(F.max("closes")).first()[0]
    passed = F.coalesce(F.unix_micros("window_end") <= F.lit(clock).cast("bigint"), F.lit(False))
    tables = {
        "sources": sources.groupBy("source").agg(F.max("clock").alias("clock")),
        "steps": steps.orderBy(F.desc("place")).limit(behind).select("place", "step", "clock"),
        "open": partials.where(~passed),
        "windows": closed_windows(partials.where(passed), steps),
        "late": (marked.where("is_late").withColumn("watermark", F.timestamp_micros("late_by"))
                 .drop("is_late", "late_by")),
        "counts": marked.groupBy("step").agg(F.count("*").alias("records"), F.count_if("is_late").alias("late"))}
    store.add(batch_id, tables if rejects is None else tables | {"rejects": rejects}, whole=True)
    for table in (sources, steps, partials):
        table.unpersist()


def clocked_rollup(records: DataFrame, run: str, classify: Callable[[DataFrame], DataFrame] | None = None,
                   reject_columns: tuple[str, ...] = (), size="10 seconds", delay="0 seconds", behind: int = 1,
                   settings: dict | None = None, every: str | None = None) -> ClockedRollup:
    """Count a stream of records with ``step``, ``source`` and ``ts`` per window and platform.

    ``classify`` decodes payloads into ``outcome``, ``platform`` and ``user_id``; rejected ones go to the table
    ``rejects`` with their reason and move no clock.  The stream ends with the available input, or with ``every`` (a trigger
    interval) when it is stopped.  With the same ``run`` folder a later call goes on with the same clocks and open
    windows.  With ``behind`` above 1 the clock may have passed windows that the next step can still add to:
    they are in the returned ``windows``, and in the stored table once they are final.
    """
    spark = records.sparkSession

    def accepted(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("outcome") == ACCEPTED).drop("outcome") if classify else batch

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = (classify(batch) if classify else batch).persist()
        rejects = (decoded.where(F.col("outcome").isin(*REJECT_REASONS)).withColumn("reason", F.col("outcome"))
                   .select(*reject_columns)) if classify else None
        _take(BatchStore(batch.sparkSession, run), batch_id, accepted(decoded), rejects, size, delay, behind)
        decoded.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(spark, settings):
        query = (records.writeStream.foreachBatch(handle).trigger(**trigger)
                 .option("checkpointLocation", os.path.join(run, "clock-checkpoint")).start())
    query.awaitTermination()
    store = BatchStore(spark, run)
    empty = spark.createDataFrame([], records.schema)
    late = StructType([*accepted(classify(empty) if classify else empty).schema.fields]).add("watermark", "timestamp")
    # The newest clock and step: one row.
    last = store.read("steps", STEPS).agg(F.max("clock").alias("clock"), F.max_by("step", "place").alias("closed_in"))
    passed = (store.read("open", OPEN).join(F.broadcast(last), F.unix_micros("window_end") <= F.col("clock")))
    closing = (merge_partials(passed, disjoint=True).crossJoin(F.broadcast(last.select("closed_in")))
               .select(*CLOSED_COLUMNS))
    return ClockedRollup(store.read("windows", CLOSED, all_batches=True).unionByName(closing),
                         store.read("late", late, all_batches=True), store.read("counts", COUNTS, all_batches=True))
