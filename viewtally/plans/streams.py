"""Streaming jobs over a folder of tables, each run to the end of its input.

Each job starts a Structured Streaming query with its checkpoint and sinks in
a fresh folder under the session's checkpoint root, processes everything
available, and returns what the sink committed as a batch DataFrame.
"""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.payload import ACCEPTED
from viewtally.functions.windows import duration_micros, window_end, window_start
from viewtally.operators.audience import utc_day
from viewtally.operators.corrections import new_users, total_changes
from viewtally.operators.dedup import bloom_keep, first_per_key
from viewtally.operators.rollup import ROLLUP_COLUMNS, combine_salted, merge_partials, salted_partials
from viewtally.operators.records import classify_landed_lines, classify_wire, publish_records
from viewtally.operators.summaries import SUMMARY_SCHEMA, hourly_summaries, rolling_audience
from viewtally.session import new_run_folder
from viewtally.sources.sinks import publish as publish_records_to
from viewtally.sources.streams import (landed_line_stream, page_view_stream, union_streams,
                                       wire_stream)
from viewtally.sources.tables import (DEDUP_TOPIC, ROLLUP_TOPIC, read_page_views, read_view_wire,
                                      stream_path)
from viewtally.streaming import dedup as sdedup
from viewtally.streaming import rollup as srollup
from viewtally.streaming.clocked import ClockedRollup, clocked_rollup
from viewtally.streaming.recent import pass_recent
from viewtally.streaming.runner import (read_sink, rows_dropped_by_watermark, run_to_end,
                                       session_settings, start_to_files, stream_settings)
from viewtally.streaming.stored import BatchStore, publish, summarize_batches
from viewtally.streaming.wall_clock import wall_clock_partials

DEDUP_COLUMNS = ["partition", "offset", "ts", "platform", "user_id"]
# Landed wire files read per micro-batch: bounds a batch's size and state update.
FILES_PER_BATCH = 64
WIRE_ORDER = ["ts", "partition", "offset"]
WIRE_REJECT_COLUMNS = ["topic", "partition", "offset", "value", "reason"]
CHANGES_SCHEMA = "window_start timestamp, platform string, views_after bigint, users_after bigint"


def _accepted_views(wire: DataFrame, topic: str) -> DataFrame:
    return (classify_wire(wire.where(F.col("topic") == topic))
            .where(F.col("outcome") == ACCEPTED)
            .select("partition", "offset", F.col("timestamp").alias("ts"), "platform", "user_id"))


def topic_options(fmt: str, options: dict | None) -> dict | None:
    """Connector options of a topic: all records it still holds, unless told otherwise."""
    return {"startingOffsets": "earliest"} | (options or {}) if fmt == "kafka" else options


def _wire_source(spark: SparkSession, folder: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return wire_stream(spark, stream_path(folder, "view_wire"), fmt, topic_options(fmt, options),
                       max_files=FILES_PER_BATCH)


def topic_distinct_users(spark: SparkSession, folder: str, topic: str) -> int:
    """Distinct accepted user ids of a topic: the sizing input of its Bloom filters."""
    views = _accepted_views(read_view_wire(spark, folder, topic), topic)
    return views.agg(F.count_distinct("user_id")).first()[0]


def _first_records(wire: DataFrame, topic: str, keep: Callable[[DataFrame], DataFrame], run: str,
                   settings: dict, every: str | None) -> DataFrame:
    """The records of a topic that ``keep`` picks, kept for each batch and picked again from those of all batches."""
    def views(accepted: DataFrame) -> DataFrame:
        return accepted.select("partition", "offset", F.col("timestamp").alias("ts"), "platform", "user_id")

    found = summarize_batches(wire.where(F.col("topic") == topic), classify_wire, WIRE_REJECT_COLUMNS,
                              lambda accepted: keep(views(accepted)), keep, run, settings, every)
    return publish(wire.sparkSession, run, "passed", found)


def exact_dedup_job(spark: SparkSession, folder: str, topic: str = DEDUP_TOPIC, run: str | None = None,
                    fmt: str = "parquet", options: dict | None = None, every: str | None = None,
                    state_partitions: int | None = None) -> DataFrame:
    """First accepted record of every (platform, user id) on the dedup topic, forever.

    First means least in time, partition and offset, in whatever order files arrive: each micro-batch stores its first
    record per key, and the first of these is the result.  It is published as the table ``passed`` in the
    run folder.  ``fmt="kafka"`` with connector ``options`` reads a topic, otherwise the landed wire table is read.
    With ``every`` (a trigger interval) the job runs until it is stopped.
    """
    run = run or new_run_folder(spark, "exact-dedup")
    keep = lambda views: first_per_key(views, ["platform", "user_id"], F.struct(*WIRE_ORDER), DEDUP_COLUMNS)
    return _first_records(_wire_source(spark, folder, fmt, options), topic, keep, run,
                          stream_settings(spark, state_partitions), every)


def bloom_dedup_job(spark: SparkSession, folder: str, topic: str = DEDUP_TOPIC,
                    shards: int = 8, fpp: float = 0.01, expected_items: int | None = None,
                    run: str | None = None, fmt: str = "parquet", options: dict | None = None,
                    every: str | None = None, state_partitions: int | None = None) -> DataFrame:
    """Records of the dedup topic whose user id has not passed before (Bloom filters).

    A filter passes the records that are the first to set one of its bits.  Each micro-batch stores those it would pass
    by itself, at most one per bit, and the first per bit of all these pass: the same records in whatever order files
    arrive.  Sources, trigger and the published table are those of ``exact_dedup_job``; a topic needs
    ``expected_items``, which otherwise is the number of distinct users in the landed table.
    """
    if expected_items is None:
        if fmt == "kafka":
            raise ValueError("expected_items is needed to size the filters of a topic")
        expected_items = max(1, topic_distinct_users(spark, folder, topic))
    run = run or new_run_folder(spark, "bloom-dedup")
    keep = lambda views: bloom_keep(views, expected_items, fpp, shards, order=F.struct(*WIRE_ORDER),
                                    columns=tuple(DEDUP_COLUMNS))
    return _first_records(_wire_source(spark, folder, fmt, options), topic, keep, run,
                          stream_settings(spark, state_partitions), every)


def recent_dedup_job(spark: SparkSession, folder: str, topic: str = DEDUP_TOPIC, span="24 hours", forget="30 hours",
                     run: str | None = None, fmt: str = "parquet", options: dict | None = None,
                     max_files: int | None = None, every: str | None = None,
                     state_partitions: int | None = None) -> DataFrame:
    """Records of a topic whose user was not seen for more than ``span``; users are forgotten after ``forget``.

    Passed records are in the table ``passed`` of the run folder, rejected payloads with a reason in ``rejects``.  Micro-batches
    must come in order of time: by default everything that waits is taken at once, and ``max_files`` is for
    folders whose files are in order.  Topic, trigger and restarts are those of ``exact_dedup_job``.
    """
    run = run or new_run_folder(spark, "recent-dedup")
    wire = wire_stream(spark, stream_path(folder, "view_wire"), fmt, topic_options(fmt, options), max_files=max_files)
    return pass_recent(wire.where(F.col("topic") == topic), run, WIRE_REJECT_COLUMNS, span, forget,
                       stream_settings(spark, state_partitions), every)


def _rollup_by_batch(stream: DataFrame, classify: Callable[[DataFrame], DataFrame], ts: str,
                     reject_columns: list[str], run: str, size, buckets: int, merge: bool,
                     settings: dict, every: str | None) -> DataFrame:
    """Store each micro-batch's salted partials and rejects, then combine and publish all partials."""
    partials = summarize_batches(stream, classify, reject_columns,
                                 lambda accepted: salted_partials(accepted, size, buckets, ts), combine_salted,
                                 run, settings, every)
    if not merge:
        return publish(stream.sparkSession, run, "partials", partials)
    return publish(stream.sparkSession, run, "windows", merge_partials(partials).select(*ROLLUP_COLUMNS))


def skew_safe_rollup_job(spark: SparkSession, sources: list[tuple[str | None, str | None]],
                         topic: str = "web.pageviews", size="10 seconds", buckets: int = 20,
                         merge: bool = True, max_files: int | None = FILES_PER_BATCH,
                         run: str | None = None, fmt: str = "parquet", options: dict | None = None,
                         every: str | None = None, state_partitions: int | None = None) -> DataFrame:
    """Run the salted windowed rollup of a topic; return its output.

    ``sources`` are (path, file-name glob) pairs of landed wire files read as one stream, or one pair
    of anything with ``fmt="kafka"`` and connector ``options``.  Rejected
    payloads go to a ``rejects`` table in the run folder.  No record is too
    late: windows are totalled when the available input has been read, or with ``every`` (a trigger interval) when
    the job is stopped, and published with each window once as the table ``windows``.  With the
    same ``run`` folder, a later call reads only new files and returns the
    totals over all.  Without ``merge`` the salted partials are returned.
    """
    run = run or new_run_folder(spark, "rollup")
    wire = union_streams([wire_stream(spark, path, fmt, topic_options(fmt, options), glob=glob, max_files=max_files)
                          for path, glob in sources])
    return _rollup_by_batch(wire.where(F.col("topic") == topic), classify_wire, "timestamp", WIRE_REJECT_COLUMNS,
                            run, size, buckets, merge, stream_settings(spark, state_partitions), every)


def landed_file_rollup_job(spark: SparkSession, sources: list[tuple[str, str | None]],
                           size="10 seconds", buckets: int = 20,
                           max_files: int | None = FILES_PER_BATCH, run: str | None = None,
                           every: str | None = None, state_partitions: int | None = None) -> DataFrame:
    """Run the rollup of landed lines per window of file modification time."""
    run = run or new_run_folder(spark, "landed-rollup")
    lines = union_streams([landed_line_stream(spark, path, glob=glob, max_files=max_files)
                           for path, glob in sources])
    return _rollup_by_batch(lines, classify_landed_lines, "modified_at",
                            ["file_path", "line_no", "reason", "line"], run, size, buckets, True,
                            stream_settings(spark, state_partitions), every)


def view_dedup_job(spark: SparkSession, views_path: str, run: str | None = None,
                   recursive: bool = True, state_partitions: int | None = None, max_files: int = 1) -> DataFrame:
    """Exact (platform, user_id) de-duplication of landed views, ``max_files`` landing files per batch.

    Files are read in parallel within a batch, so take one per core where no landing is spread over several files.
    Within a micro-batch the least (ingested_at, seq) row of a key passes;
    a key that passed is never passed again.  Rerunning with the same ``run``
    folder resumes from the checkpoint and appends only new keys.
    """
    run = run or new_run_folder(spark, "view-dedup")
    settings = stream_settings(spark, state_partitions)
    views = page_view_stream(spark, views_path, max_files=max_files, recursive=recursive)
    passed = sdedup.exact_dedup_stream(views, ["platform", "user_id"], ["ingested_at", "seq"],
                                       ["seq", "ts", "platform", "user_id"],
                                       int(settings["spark.sql.shuffle.partitions"]))
    run_to_end(passed, run, "passed", settings=settings)
    return read_sink(spark, run, "passed", passed.schema)


def view_bloom_dedup_job(spark: SparkSession, views_path: str, expected_items: int = 100000,
                         fpp: float = 0.01, shards: int = 1, run: str | None = None,
                         recursive: bool = True, state_partitions: int | None = None,
                         max_files: int = 1) -> DataFrame:
    """Bloom de-duplication by user id of landed views with bits in checkpointed state.

    ``max_files`` is that of ``view_dedup_job``.
    """
    run = run or new_run_folder(spark, "view-bloom")
    settings = stream_settings(spark, state_partitions)
    views = page_view_stream(spark, views_path, max_files=max_files, recursive=recursive)
    passed = sdedup.bloom_dedup_stream(views, expected_items, fpp, shards, "user_id",
                                       ["ingested_at", "seq"], ["seq", "ts", "platform", "user_id"],
                                       int(settings["spark.sql.shuffle.partitions"]))
    run_to_end(passed, run, "passed", settings=settings)
    return read_sink(spark, run, "passed", passed.schema)


def watermarked_rollup_job(spark: SparkSession, views_path: str, size="10 seconds",
                           delay="0 seconds", run: str | None = None,
                           recursive: bool = True, state_partitions: int | None = None
                           ) -> DataFrame:
    """Append-mode rollup of landed views by event time; closed windows are written once.

    Rows dropped as late per micro-batch are written to ``dropped_per_batch``
    in the run folder (batch id, rows); the run's progress reports are
    attached to the result as ``progress``.
    """
    run = run or new_run_folder(spark, "watermarked-rollup")
    views = page_view_stream(spark, views_path, recursive=recursive)
    out = srollup.watermarked_view_rollup(views, size, delay)
    progress = run_to_end(out, run, "rollup", settings=stream_settings(spark, state_partitions))
    dropped = rows_dropped_by_watermark(progress)
    if dropped:
        (spark.createDataFrame(dropped, "batch bigint, rows bigint").coalesce(1)
         .write.mode("append").parquet(os.path.join(run, "dropped_per_batch")))
    result = read_sink(spark, run, "rollup", out.schema)
    result.progress = progress
    return result


def late_rows_job(spark: SparkSession, views_path: str, size="10 seconds", delay="0 seconds",
                  run: str | None = None, recursive: bool = True) -> DataFrame:
    """Side output of the watermarked rollup: rows it drops as too late.

    Reads the same landing files one per micro-batch and, in ``foreachBatch``,
    keeps the rows whose window closed under the watermark of two batches
    earlier (the one the rollup filters with).  Each batch's watermark is
    written as a one-row table in the run folder (on the shared file system),
    so a restart continues from them; a re-run batch overwrites its own rows.
    """
    run = run or new_run_folder(spark, "late-rows")
    marks_dir = os.path.join(run, "late-watermarks")
    late_dir = os.path.join(run, "late")
    lag = duration_micros(delay)

    def marks_before(batch_id: int) -> tuple[int | None, int | None]:
        """(W of batch_id - 2, W of batch_id - 1) from the stored watermarks."""
        try:
            stored = spark.read.parquet(marks_dir).where(F.col("batch") < batch_id)
        except AnalysisException:
            return None, None
        rows = {r["batch"]: r["wm"] for r in stored.where(F.col("batch") >= batch_id - 2)
                .collect()}
        return rows.get(batch_id - 2), rows.get(batch_id - 1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        threshold, previous = marks_before(batch_id)
        late = srollup.late_view_rows(batch, threshold, size)
        late.write.mode("overwrite").parquet(os.path.join(late_dir, f"batch={batch_id}"))
        top = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        candidates = [v for v in (previous, None if top is None else top - lag) if v is not None]
        if candidates:
            # The watermark only moves forward; one row per batch.
            spark.createDataFrame([(batch_id, max(candidates))], "batch bigint, wm bigint") \
                .write.mode("overwrite").parquet(os.path.join(marks_dir, f"b={batch_id}"))

    views = page_view_stream(spark, views_path, recursive=recursive)
    query = (views.writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(run, "late-checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = views.schema.add("watermark", "timestamp")
    try:
        found = spark.read.schema(schema).parquet(late_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema).select(*srollup.LATE_COLUMNS)
    return found.select(*srollup.LATE_COLUMNS)


def landing_rollup_job(spark: SparkSession, folder: str, size="10 seconds", delay="0 seconds", run: str | None = None,
                       max_files: int | None = None, every: str | None = None,
                       state_partitions: int | None = None) -> ClockedRollup:
    """Rollup of landed views by event time, with a watermark that every landing moves.

    All views with one ``ingested_at`` are a landing.  The watermark is the greatest event time so far less ``delay``.  A
    view is late if its window had closed by the watermark of two landings earlier; late views are kept.
    Landings must arrive whole and in order: micro-batches of ``max_files`` files are for folders that
    get them so, and by default everything that waits is taken at once and put in order.
    """
    views = page_view_stream(spark, stream_path(folder, "page_views"), max_files=max_files)
    return clocked_rollup(views.withColumns({"step": F.col("ingested_at"), "source": F.lit(0)}),
                          run or new_run_folder(spark, "landing-rollup"), size=size, delay=delay, behind=2,
                          settings=stream_settings(spark, state_partitions), every=every)


def watermarked_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-second windows that the watermark of landed views has passed, each once."""
    return landing_rollup_job(spark, folder).windows.select(*ROLLUP_COLUMNS)


def late_views(spark: SparkSession, folder: str) -> DataFrame:
    """Landed views that came too late for their 10-second window, with the watermark that had closed it."""
    return landing_rollup_job(spark, folder).late.select(*srollup.LATE_COLUMNS)


def partition_clock_rollup_job(spark: SparkSession, folder: str, topic: str = ROLLUP_TOPIC, size="10 seconds",
                               arrived: Column | None = None, run: str | None = None, fmt: str = "parquet",
                               options: dict | None = None, every: str | None = None,
                               state_partitions: int | None = None) -> DataFrame:
    """Rollup of a topic whose partitions run unevenly: windows wait for slow partitions, but not for idle ones.

    A record is late if its window had closed before the step that brought it; late records are in the table ``late`` of
    the run folder, rejected payloads with a reason in ``rejects``.  Each micro-batch is a step, or ``arrived`` gives
    the time of a record's step where records tell it.  ``fmt="kafka"`` with connector ``options`` reads a topic,
    otherwise the landed wire table is read.  With ``every`` (a trigger interval) the job runs until it is stopped.
    """
    wire = wire_stream(spark, stream_path(folder, "view_wire"), fmt, topic_options(fmt, options))
    records = wire.where(F.col("topic") == topic).withColumns({
        "step": F.current_timestamp() if arrived is None else arrived, "source": F.col("partition"),
        "ts": F.col("timestamp")})
    return clocked_rollup(records, run or new_run_folder(spark, "partition-clocks"), classify_wire,
                          tuple(WIRE_REJECT_COLUMNS), size, settings=stream_settings(spark, state_partitions),
                          every=every).windows


def topic_archive_job(spark: SparkSession, folder: str, run: str | None = None, fmt: str = "parquet",
                      options: dict | None = None, every: str | None = None) -> DataFrame:
    """Archive every record of the message topics by topic and UTC day; report what the archive holds.

    ``fmt="kafka"`` with connector ``options`` reads a topic; otherwise the landed wire table is
    read.  With ``every`` (a trigger interval) the stream runs until it is stopped; otherwise it
    ends with the available input.  The file sink's log keeps each record exactly once across
    restarts with the same ``run`` folder.
    """
    run = run or new_run_folder(spark, "topic-archive")
    wire = _wire_source(spark, folder, fmt, options)
    records = wire.withColumn("day", utc_day("timestamp"))
    start_to_files(records, run, "archive", partition_by=["topic", "day"],
                   processing_time=every).awaitTermination()
    return (read_sink(spark, run, "archive", records.schema).groupBy("topic", "partition", "day")
            .agg(F.count("*").alias("records"), F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def rollup_corrections_job(spark: SparkSession, folder: str, size="10 seconds", run: str | None = None,
                           until: str | None = None) -> DataFrame:
    """Keep totals per window and platform right when views land late; list every total that each run changed.

    A run takes the views that landed in one UTC hour.  Totals before and after it, and the users seen so far, are stored
    in the run folder, so a later call with the same folder takes only hours after the last one it holds, and repeating
    a finished run changes nothing.  Call it when an hour is complete; ``until`` (a time) leaves out what landed from
    then on.  Hours that wait together are worked out together.
    """
    store = BatchStore(spark, run or new_run_folder(spark, "corrections"))
    views, done = read_page_views(spark, folder), store.last()
    if done is not None:
        views = views.where(F.col("ingested_at") >= F.timestamp_seconds(F.lit((done + 1) * 3600)))
    if until is not None:
        views = views.where(F.col("ingested_at") < F.lit(until).cast("timestamp"))
    landed = views.select(window_start("ingested_at", "1 hour").alias("run_hour"),
                          window_start("ts", size).alias("window_start"), "platform", "user_id")
    users = new_users(landed, store.read("users", landed.schema, all_batches=True)).persist()  # written and counted
    stored = total_changes(landed, users, spark.createDataFrame([], CHANGES_SCHEMA)).schema
    last = landed.agg(F.max(F.unix_seconds("run_hour"))).first()[0]
    if last is not None:
        earlier = store.read("changes", stored, all_batches=True)
        store.add(last // 3600, {"users": users, "changes": total_changes(landed, users, earlier)})
    users.unpersist()
    return (store.read("changes", stored, all_batches=True).withColumn("window_end", window_end("window_start", size))
            .select("run_hour", "window_start", "window_end", "platform", "views_before", "views_after",
                    "users_before", "users_after"))


def audience_summaries(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Summaries of the users per platform and hour, stored in ``run``, after adding the views landed since the last call.

    Older views aren't read again.  Call it when a UTC hour of landing is complete.
    """
    store = BatchStore(spark, run)
    views, done = read_page_views(spark, folder), store.last()
    if done is not None:
        views = views.where(F.col("ingested_at") >= F.timestamp_seconds(F.lit((done + 1) * 3600)))
    last = views.agg(F.max(F.unix_seconds("ingested_at"))).first()[0]
    if last is not None:
        store.add(last // 3600, {"summaries": hourly_summaries(views)})
    return store.read("summaries", SUMMARY_SCHEMA, all_batches=True)


def rolling_audience_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Estimated users of the last 24 hours per platform and hour, returning ones and those of all platforms."""
    return rolling_audience(audience_summaries(spark, folder, run or new_run_folder(spark, "audience")))


def published_views(spark: SparkSession, run: str) -> DataFrame:
    """The records that ``publish_landed_day`` has put into the topic folder of ``run``."""
    schema = "seq bigint, key binary, value binary, topic string, run_day date, partition int"
    return read_sink(spark, run, "topic", schema).select("run_day", "seq", "key", "value", "topic")


def publish_landed_day(spark: SparkSession, folder: str, run: str, day: date, topic: str = ROLLUP_TOPIC) -> DataFrame:
    """Publish the views that landed on one UTC day so that each is in the topic folder once; report per day.

    Views with equal ``seq`` are one.  A run that broke off is simply repeated: what it had published is looked up and only
    the rest is added, and a finished day is in the ledger and does nothing.  The report has the records ``added`` by
    the run that finished the day, and those ``already_there``.
    """
    ledger = BatchStore(spark, os.path.join(run, "ledger"))
    report = lambda: ledger.read("days", "run_day date, added bigint, already_there bigint", all_batches=True)
    if not report().where(F.col("run_day") == F.lit(day)).isEmpty():
        return report()
    start = F.lit(day).cast("timestamp")
    views = (read_page_views(spark, folder)
             .where((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 1 DAY")))
             .dropDuplicates(["seq"]))
    there = published_views(spark, run).where((F.col("run_day") == F.lit(day)) & (F.col("topic") == topic))
    before = there.count()
    publish_records_to(publish_records(views, topic).withColumn("run_day", F.lit(day)).join(there, "seq", "left_anti"),
                       os.path.join(run, "topic"), topic)
    after = published_views(spark, run).where((F.col("run_day") == F.lit(day)) & (F.col("topic") == topic)).count()
    ledger.add((day - date(1970, 1, 1)).days, {"days": spark.range(1).select(
        F.lit(day).alias("run_day"), F.lit(after - before).cast("bigint").alias("added"),
        F.lit(before).cast("bigint").alias("already_there"))})
    return report()


#: Over the table ``page_views``.
ROLLUP_CORRECTIONS_SQL = """
WITH landed AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS run_hour,
           make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 10000000 + 10000000) % 10000000)) AS window_start,
           platform, user_id
    FROM page_views),
firsts AS (
    SELECT min(run_hour) AS run_hour, window_start, platform, user_id
    FROM landed WHERE user_id IS NOT NULL GROUP BY window_start, platform, user_id),
added AS (
    SELECT run_hour, window_start, platform, sum(views) AS views, sum(users) AS users
    FROM (SELECT run_hour, window_start, platform, 1 AS views, 0 AS users FROM landed
          UNION ALL SELECT run_hour, window_start, platform, 0, 1 FROM firsts)
    GROUP BY ALL)
SELECT run_hour, window_start, window_start + INTERVAL 10 SECOND AS window_end, platform,
       (sum(views) OVER w - views)::BIGINT AS views_before, (sum(views) OVER w)::BIGINT AS views_after,
       (sum(users) OVER w - users)::BIGINT AS users_before, (sum(users) OVER w)::BIGINT AS users_after
FROM added WINDOW w AS (PARTITION BY window_start, platform ORDER BY run_hour)
"""


def wall_clock_rollup_job(spark: SparkSession, folder: str, topic: str = "web.pageviews",
                          size="10 seconds", trigger: str = "1 second",
                          run: str | None = None, timeout_seconds: float | None = None,
                          state_partitions: int | None = None) -> DataFrame:
    """Rollup of a topic by processing-time windows; stops once every window has fired.

    The query runs with a processing-time trigger.  After the available input
    is processed it keeps running, with no further input, until every window's
    timeout has fired and no partial is left in state; then it stops, however long
    that takes unless ``timeout_seconds`` is given.  The result merges the salted partials per window and platform.
    """
    run = run or new_run_folder(spark, "wall-clock")
    wire = _wire_source(spark, folder)
    partials = wall_clock_partials(_accepted_views(wire, topic), size)
    query = start_to_files(partials, run, "partials", available_now=False,
                           processing_time=trigger,
                           settings=stream_settings(spark, state_partitions))
    deadline = math.inf if timeout_seconds is None else time.time() + timeout_seconds
    try:
        while time.time() < deadline:
            time.sleep(0.5)
            if query.exception() is not None:
                raise query.exception()
            last = query.lastProgress
            drained = any(p["numInputRows"] > 0 for p in query.recentProgress)
            if drained and last and last["numInputRows"] == 0:
                held = sum(op.get("numRowsTotal", 0) for op in last["stateOperators"])
                if held == 0:
                    break
        else:
            raise TimeoutError("windows did not fire before the deadline")
    finally:
        # Stop between triggers, so no micro-batch is cut off half-written.
        settle = time.time() + 30
        while query.isActive and query.status.get("isTriggerActive") and time.time() < settle:
            time.sleep(0.1)
        query.stop()
    fired = read_sink(spark, run, "partials", partials.schema)
    return merge_partials(fired, disjoint=True).select(*ROLLUP_COLUMNS)
