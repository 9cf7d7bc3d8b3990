"""Batch form of the watermarked rollup stream.

A stream that reads one micro-batch per landing (``ingested_at``) with an
event-time watermark drops a row of batch b when its window has closed under
the watermark of two batches earlier: W_b is the greatest event time in
batches 1..b minus the delay, and rows of batch b are filtered with W_(b-2)
(the watermark in force when batch b was planned).  Windows are emitted once
their end is at or before the final watermark.

These functions compute exactly what such a stream writes, over whole tables,
for backfills and for reconciling a stream's output.  The landing table has one
row per landing, so it grows with the time span, not with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.windows import duration_micros, window_end, window_start
from viewtally.operators.rollup import skew_safe_rollup
from viewtally.session import checkpoint_root

LATE_COLUMNS = ["seq", "ts", "ingested_at", "platform", "user_id", "watermark"]

# The landing table (one row per landing, about 24 bytes each) is broadcast up
# to this many rows: over a decade of one landing a minute.
BROADCAST_LANDINGS_LIMIT = 6_000_000


def landing_watermarks(views: DataFrame, delay="0 seconds", batch: str = "ingested_at",
                       ts: str = "ts") -> DataFrame:
    """Per landing: W_b (watermark after it) and W_(b-2) (its late-row threshold).

    A null threshold stands for minus infinity (the first two batches).
    """
    lag = F.lit(duration_micros(delay))
    per_batch = views.groupBy(batch).agg(F.max(ts).alias("_max_ts"))
    # One row per landing: ordering the whole (small) table in one window is fine.
    order = Window.orderBy(batch)
    running = F.max(F.unix_micros("_max_ts")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    marks = per_batch.withColumn("_wm", running - lag)
    return marks.select(batch, F.timestamp_micros("_wm").alias("watermark_after"),
                        F.timestamp_micros(F.lag("_wm", 2).over(order)).alias("late_threshold"))


def _split_late(views: DataFrame, size, delay, batch: str, ts: str) -> DataFrame:
    # Stored once, as its size, its last watermark and the join all read it.
    checkpoint_root(views.sparkSession)
    marks = landing_watermarks(views, delay, batch, ts).checkpoint()
    thresholds = marks.select(batch, "late_threshold")
    # Checked size: the join then streams the views without shuffling them,
    # so a hot landing cannot pile up in one task.
    if thresholds.count() <= BROADCAST_LANDINGS_LIMIT:
        thresholds = F.broadcast(thresholds)
    tagged = views.join(thresholds, batch)
    end = window_end(window_start(ts, size), size)
    late = F.coalesce(end <= F.col("late_threshold"), F.lit(False))
    return tagged.withColumn("_late", late), marks


def watermarked_rollup(views: DataFrame, size="10 seconds", delay="0 seconds",
                       batch: str = "ingested_at", ts: str = "ts") -> DataFrame:
    """Closed windows the append-mode stream emits, with the rows it counted."""
    tagged, marks = _split_late(views, size, delay, batch, ts)
    # One number: the watermark after the last landing closes every earlier window.
    final = marks.agg(F.max("watermark_after")).first()[0]
    rollup = skew_safe_rollup(tagged.where(~F.col("_late")), size, ts=ts)
    if final is None:
        return rollup.limit(0)
    return rollup.where(F.col("window_end") <= F.lit(final))


def late_rows_dropped(views: DataFrame, size="10 seconds", delay="0 seconds",
                      batch: str = "ingested_at", ts: str = "ts") -> DataFrame:
    """Rows the stream drops as too late, with the watermark that dropped them."""
    tagged, _ = _split_late(views, size, delay, batch, ts)
    return (tagged.where(F.col("_late"))
            .select("seq", ts, "ingested_at", "platform", "user_id",
                    F.col("late_threshold").alias("watermark")))


def late_row_recount(views: DataFrame, size="10 seconds", delay="0 seconds",
                     batch: str = "ingested_at", ts: str = "ts") -> DataFrame:
    """Per closed window and platform: views the stream counted and views it dropped late.

    Shows how much each window loses to the watermark, to choose the delay.
    One pass: each row is tagged late or counted and both are counted per group.
    """
    tagged, marks = _split_late(views, size, delay, batch, ts)
    final = marks.agg(F.max("watermark_after")).first()[0]
    counts = (tagged.select(window_start(ts, size).alias("window_start"), "platform", "_late")
              .groupBy("window_start", "platform")
              .agg(F.count_if(~F.col("_late")).alias("streamed_views"),
                   F.count_if(F.col("_late")).alias("late_views")))
    counts = counts.select("window_start", window_end("window_start", size).alias("window_end"),
                           "platform", "streamed_views", "late_views",
                           (F.col("streamed_views") + F.col("late_views")).alias("total_views"))
    if final is None:
        return counts.limit(0)
    return counts.where(F.col("window_end") <= F.lit(final))
