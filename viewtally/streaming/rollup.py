"""Streaming rollups: salted two-stage windows in append mode with a watermark.

The watermark is declared right after the source, before any record is
skipped, so every record (a tombstone included) moves event time forward and
closes windows.  Stage one groups by window, platform and a salt bucket of the
user id; stage two merges the partials per window and platform.  Both stages
keep their state in the checkpoint and emit a window once, when the watermark
passes its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.payload import ACCEPTED
from viewtally.functions.salt import DEFAULT_BUCKETS, hash_salt
from viewtally.functions.windows import duration_micros, interval_text, window_end, window_start
from viewtally.operators.records import classify_landed_lines

# Spark's watermark starts at the epoch, so a window ending at or before
# 1970-01-01 would count as late even in the first micro-batch.  Event time is
# carried shifted forward by whole windows covering at least this much, and
# window bounds are shifted back on output.
EPOCH_SHIFT_MICROS = 86_400_000_000

PARTIAL_COLUMNS = ["window_start", "window_end", "platform", "salt", "views", "user_ids"]
ROLLUP_COLUMNS = ["window_start", "window_end", "platform", "views", "user_ids"]
LATE_COLUMNS = ["seq", "ts", "ingested_at", "platform", "user_id", "watermark"]


def shift_for(size) -> int:
    """Microseconds to shift event time: a whole number of windows, at least a day."""
    step = duration_micros(size)
    return -(-EPOCH_SHIFT_MICROS // step) * step


def shifted_time(ts: str, size) -> Column:
    return F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(shift_for(size)))


def _unshift(c: str, size) -> Column:
    return F.timestamp_micros(F.unix_micros(F.col(c)) - F.lit(shift_for(size)))


def salted_window_rollup(views: DataFrame, ts: str, size="10 seconds",
                         buckets: int = DEFAULT_BUCKETS, merge: bool = True,
                         counted: str | None = None) -> DataFrame:
    """Stage one (and, with ``merge``, stage two) over a watermarked stream of views.

    ``counted`` names a boolean column: rows where it is false pass through the
    watermark and the state but add no view and no user; groups left with no
    views are not written.  Filtering such rows out instead would let the
    optimizer move the filter below the watermark, so skipped records (a
    heartbeat tombstone, say) would no longer advance event time.  Without
    ``merge`` the salted partials are the output.  ``ts`` must be event time
    shifted by ``shift_for(size)`` (see ``shifted_time``); output bounds are not.
    """
    flag = F.lit(True) if counted is None else F.col(counted)
    salted = views.select(ts, "platform", F.when(flag, F.col("user_id")).alias("user_id"),
                          flag.alias("_counted"),
                          hash_salt(F.when(flag, F.col("user_id")), buckets).alias("salt"))
    partials = (salted.groupBy(F.window(ts, interval_text(size)).alias("window"),
                               "platform", "salt")
                .agg(F.count_if("_counted").alias("views"),
                     F.array_sort(F.collect_set("user_id")).alias("user_ids")))
    if not merge:
        return partials.where(F.col("views") > 0).select(
            _unshift("window.start", size).alias("window_start"),
            _unshift("window.end", size).alias("window_end"),
            "platform", "salt", "views", "user_ids")
    merged = (partials.groupBy("window", "platform")
              .agg(F.sum("views").cast("bigint").alias("views"),
                   F.array_sort(F.flatten(F.collect_list("user_ids"))).alias("user_ids")))
    return merged.where(F.col("views") > 0).select(
        _unshift("window.start", size).alias("window_start"),
        _unshift("window.end", size).alias("window_end"),
        "platform", "views", "user_ids")


def landed_file_rollup_stream(lines: DataFrame, size="10 seconds",
                              buckets: int = DEFAULT_BUCKETS, delay="0 seconds") -> DataFrame:
    """Rollup of delivered lines per window of file modification time."""
    marked = (lines.withColumn("_event", shifted_time("modified_at", size))
              .withWatermark("_event", interval_text(delay)))
    views = classify_landed_lines(marked).select(
        F.col("_event").alias("ts"), "platform", "user_id",
        (F.col("outcome") == ACCEPTED).alias("accepted"))
    return salted_window_rollup(views, "ts", size, buckets, counted="accepted")


def watermarked_view_rollup(views: DataFrame, size="10 seconds", delay="0 seconds",
                            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rollup of a stream of typed views by event time ``ts``; late rows are dropped."""
    marked = (views.withColumn("_event", shifted_time("ts", size))
              .withWatermark("_event", interval_text(delay)))
    return salted_window_rollup(marked, "_event", size, buckets)


def late_view_rows(batch: DataFrame, watermark_micros: int | None, size="10 seconds") -> DataFrame:
    """Rows of one micro-batch whose window closed under the watermark in force.

    Used from ``foreachBatch`` beside the rollup to keep the rows the rollup
    drops, with that watermark.
    """
    if watermark_micros is None:
        return batch.limit(0).withColumn("watermark", F.lit(None).cast("timestamp"))
    wm = F.timestamp_micros(F.lit(watermark_micros))
    end = window_end(window_start("ts", size), size)
    return batch.where(end <= wm).withColumn("watermark", wm)
