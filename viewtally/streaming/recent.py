"""De-duplication that forgets: a user's view passes when the user was not seen for some time.

What is stored is each user's last time, for the users of about a day, however long the stream has run.  Micro-batches add
the users that they saw, and every ``MERGE_EVERY``-th one writes all that are not forgotten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.payload import ACCEPTED, REJECT_REASONS
from viewtally.functions.windows import duration_micros, window_start
from viewtally.operators.records import classify_wire
from viewtally.streaming.runner import session_settings
from viewtally.streaming.stored import MERGE_EVERY, BatchStore

SEEN = "user_id string, last timestamp"
PASSED = "partition int, offset bigint, ts timestamp, platform string, user_id string"


def new_after_absence(views: DataFrame, seen: DataFrame, span="24 hours") -> DataFrame:
    """The views whose user has no view in the ``span`` before them, in order of time, partition and offset.

    ``seen`` has the last time of users seen before.  Only the first view of a user in an hour can pass, so even the
    busiest user has one row per hour when hours are compared.
    """
    record = F.struct("ts", "partition", "offset", "platform")
    hours = (views.groupBy("user_id", window_start("ts", "1 hour").alias("hour"))
             .agg(F.min_by(record, F.struct("ts", "partition", "offset")).alias("first"), F.max("ts").alias("last")))
    known = seen.groupBy("user_id").agg(F.max("last").alias("last"))
    # Users seen before stand in front of the hours.  A view older than that is no new one.
    so_far = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("hour")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.unix_micros(F.max("last").over(so_far))
    return (hours.unionByName(known, allowMissingColumns=True).withColumn("before", before)
            .where(F.col("first").isNotNull() & (F.col("before").isNull() | (
                F.unix_micros("first.ts") - F.col("before") > duration_micros(span))))
            .select("first.partition", "first.offset", "first.ts", "first.platform", "user_id"))


def not_forgotten(seen: DataFrame, forget="30 hours") -> DataFrame:
    """The last time of each user, without those not seen for ``forget`` before the newest time."""
    newest = seen.agg(F.max("last").alias("newest"))
    last = seen.groupBy("user_id").agg(F.max("last").alias("last"))
    return (last.join(F.broadcast(newest), F.unix_micros("newest") - F.unix_micros("last") <= duration_micros(forget))
            .select("user_id", "last"))


def pass_recent(wire: DataFrame, run: str, reject_columns: list[str], span="24 hours", forget="30 hours",
                settings: dict | None = None, every: str | None = None) -> DataFrame:
    """Run the de-duplication over a stream of wire records; return all records passed so far."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch.sparkSession, run)
        decoded = classify_wire(batch).persist()
        views = (decoded.where(F.col("outcome") == ACCEPTED)
                 .select("partition", "offset", F.col("timestamp").alias("ts"), "platform", "user_id"))
        seen = store.read("seen", SEEN, batch_id)
        here = views.groupBy("user_id").agg(F.max("ts").alias("last"))
        whole = batch_id % MERGE_EVERY == MERGE_EVERY - 1
        rejects = (decoded.where(F.col("outcome").isin(*REJECT_REASONS)).withColumn("reason", F.col("outcome"))
                   .select(*reject_columns))
        store.add(batch_id, {"passed": new_after_absence(views, seen, span), "rejects": rejects,
                             "seen": not_forgotten(seen.unionByName(here) if whole else here, forget)}, whole)
        decoded.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(wire.sparkSession, settings):
        query = (wire.writeStream.foreachBatch(handle).trigger(**trigger)
                 .option("checkpointLocation", os.path.join(run, "recent-checkpoint")).start())
    query.awaitTermination()
    return BatchStore(wire.sparkSession, run).read("passed", PASSED, all_batches=True)
