"""Batch jobs over the page-view tables in one folder.

Each job reads only the columns it needs and returns a lazy DataFrame.  Where
the result can be stated in plain SQL, the SQL sits beside the job as a
constant named for what it computes; tests run it in DuckDB over the same
tables and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import salt as salting
from viewtally.functions.salt import random_salt
from viewtally.functions import windows
from viewtally.operators import audience, dedup, heat, profile, records, rollup, watermark
from viewtally.session import new_run_folder
from viewtally.sources import tables
from viewtally.sources.sinks import publish, write_quarantine, write_text_lines
from viewtally.sources.tables import DEDUP_TOPIC, ROLLUP_TOPIC, spread


def read_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_page_views(spark, folder)


# Views feeding user sets, per-user groupings and first-row picks: the heavier
# aggregations, worth a spread scan when the table has few row groups.
def read_views_spread(spark: SparkSession, folder: str) -> DataFrame:
    return spread(tables.read_page_views(spark, folder))


# Wire and line reads feed payload decoding, the costliest step per row.
def read_view_wire(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    return spread(tables.read_view_wire(spark, folder, topic))


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(tables.read_landed_lines(spark, folder))

# Window start of a microsecond timestamp in DuckDB, floored also before 1970.
_W = "make_timestamp(epoch_us({ts}) - (((epoch_us({ts}) % {us}) + {us}) % {us}))"


def _win(ts: str, us: int) -> str:
    return _W.format(ts=ts, us=us)


def _users(col: str = "user_id") -> str:
    return f"coalesce(list_sort(list(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL)), [])"


# ---------------------------------------------------------------- rollups


def daily_platform_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct users per platform per UTC day, via the salted two stages."""
    views = read_views_spread(spark, folder).select("ts", "platform", "user_id")
    return rollup.skew_safe_rollup(views, "1 day")


DAILY_PLATFORM_ROLLUP_SQL = f"""
SELECT {_win('ts', 86_400_000_000)} AS window_start,
       {_win('ts', 86_400_000_000)} + INTERVAL 1 DAY AS window_end,
       platform, count(*) AS views, {_users()} AS user_ids
FROM page_views GROUP BY ALL
"""


def window_view_count(spark: SparkSession, folder: str) -> DataFrame:
    """Views per platform per 10-second window, repeats included."""
    return rollup.window_view_count(read_page_views(spark, folder).select("ts", "platform"))


WINDOW_VIEW_COUNT_SQL = f"""
SELECT {_win('ts', 10_000_000)} AS window_start,
       {_win('ts', 10_000_000)} + INTERVAL 10 SECOND AS window_end,
       platform, count(*) AS views
FROM page_views GROUP BY ALL
"""


def window_user_set(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct users per platform per 10-second window."""
    views = read_views_spread(spark, folder).select("ts", "platform", "user_id")
    return rollup.window_user_set(views)


WINDOW_USER_SET_SQL = f"""
SELECT {_win('ts', 10_000_000)} AS window_start,
       {_win('ts', 10_000_000)} + INTERVAL 10 SECOND AS window_end,
       platform, {_users()} AS user_ids
FROM page_views GROUP BY ALL
"""


def salted_window_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one: views and users per platform, salt bucket and 10-second window."""
    views = read_views_spread(spark, folder).select("ts", "platform", "user_id")
    return rollup.salted_partials(views)


def heat_salted_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one with salt only for busy platforms, as many buckets as their share of the hour asks for."""
    return heat.heat_salted_partials(read_views_spread(spark, folder).select("ts", "platform", "user_id"))


def merge_salted_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two over partials salted at random per row, so buckets overlap in users."""
    views = read_views_spread(spark, folder).select("ts", "platform", "user_id")
    partials = rollup.salted_partials(views, salt=random_salt(seed=7))
    return rollup.merge_partials(partials).select(*rollup.ROLLUP_COLUMNS)


MERGE_SALTED_PARTIALS_SQL = f"""
SELECT {_win('ts', 10_000_000)} AS window_start,
       {_win('ts', 10_000_000)} + INTERVAL 10 SECOND AS window_end,
       platform, count(*) AS views, {_users()} AS user_ids
FROM page_views GROUP BY ALL
"""


def window_distinct_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Views and exact distinct users per platform per 10-second window."""
    views = read_views_spread(spark, folder).select("ts", "platform", "user_id")
    return rollup.window_distinct_user_count(views)


WINDOW_DISTINCT_USER_COUNT_SQL = f"""
SELECT {_win('ts', 10_000_000)} AS window_start,
       {_win('ts', 10_000_000)} + INTERVAL 10 SECOND AS window_end,
       platform, count(*) AS views, count(DISTINCT user_id) AS users
FROM page_views GROUP BY ALL
"""


def distinct_users_per_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct users per platform over the whole table."""
    return rollup.distinct_users_per_platform(
        read_views_spread(spark, folder).select("platform", "user_id"))


DISTINCT_USERS_PER_PLATFORM_SQL = """
SELECT platform, count(*) AS views, count(DISTINCT user_id) AS users
FROM page_views GROUP BY platform
"""


def approx_window_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Views and estimated distinct users per platform per hour in fixed memory."""
    views = read_views_spread(spark, folder).select("ts", "platform", "user_id")
    return rollup.approx_window_user_count(views)


def rollup_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """10-second rollup counting each distinct (ts, platform, user) once."""
    views = read_views_spread(spark, folder).select("ts", "platform", "user_id")
    return rollup.rollup_without_repeats(views)


ROLLUP_WITHOUT_REPEATS_SQL = f"""
WITH kept AS (SELECT DISTINCT ts, platform, user_id FROM page_views)
SELECT {_win('ts', 10_000_000)} AS window_start,
       {_win('ts', 10_000_000)} + INTERVAL 10 SECOND AS window_end,
       platform, count(*) AS views, {_users()} AS user_ids
FROM kept GROUP BY ALL
"""


def hot_platform_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: total views, the busiest platform, its views and share."""
    return profile.hot_platform_profile(read_page_views(spark, folder).select("ts", "platform"))


HOT_PLATFORM_PROFILE_SQL = f"""
WITH c AS (
  SELECT {_win('ts', 60_000_000)} AS window_start, platform, count(*) AS n
  FROM page_views GROUP BY ALL),
r AS (
  SELECT *, sum(n) OVER (PARTITION BY window_start) AS total_views,
         row_number() OVER (PARTITION BY window_start
                            ORDER BY n DESC, platform ASC NULLS LAST) AS rk
  FROM c)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       total_views::BIGINT AS total_views, platform AS top_platform, n AS top_views,
       n / total_views AS top_share
FROM r WHERE rk = 1
"""


def new_users_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose first view (least seq) falls in each hour and platform."""
    views = read_views_spread(spark, folder).select("seq", "ts", "platform", "user_id")
    return profile.new_users_per_window(views)


NEW_USERS_PER_WINDOW_SQL = f"""
WITH f AS (
  SELECT user_id, arg_min_null(ts, seq) AS ts, arg_min_null(platform, seq) AS platform
  FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT {_win('ts', 3_600_000_000)} AS window_start,
       {_win('ts', 3_600_000_000)} + INTERVAL 1 HOUR AS window_end,
       platform, count(*) AS new_users
FROM f GROUP BY ALL
"""


def tumbling_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every view with its epoch-aligned 10-second window."""
    return windows.tumbling_window_assign(read_page_views(spark, folder).select("seq", "ts"))

TUMBLING_WINDOW_ASSIGN_SQL = f"""
SELECT seq, ts, {_win('ts', 10_000_000)} AS window_start,
       {_win('ts', 10_000_000)} + INTERVAL 10 SECOND AS window_end
FROM page_views
"""


# ---------------------------------------------------------------- salting


def salt_platform_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every view with its salt bucket (by user id) and salted key 'platform@salt'."""
    return salting.salt_platform_key(read_page_views(spark, folder))


def unsalt_platform_key(spark: SparkSession, folder: str) -> DataFrame:
    """Salted keys turned back into platforms, cutting only the last '@digits'."""
    return salting.unsalt_platform_key(salting.salt_platform_key(read_page_views(spark, folder)))

# ---------------------------------------------------------------- de-duplication


def dedup_exact_records(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival of every distinct (platform, user_id)."""
    return dedup.dedup_exact_records(read_views_spread(spark, folder))


DEDUP_EXACT_RECORDS_SQL = """
SELECT min(seq) AS seq, arg_min_null(ts, seq) AS ts, arg_min_null(ingested_at, seq) AS ingested_at,
       platform, user_id
FROM page_views GROUP BY platform, user_id
"""


def dedup_exact_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first view; null user ids are one key."""
    return dedup.dedup_exact_by_user(
        read_views_spread(spark, folder).select("seq", "ts", "platform", "user_id"))


DEDUP_EXACT_BY_USER_SQL = """
SELECT min(seq) AS seq, arg_min_null(ts, seq) AS ts, arg_min_null(platform, seq) AS platform, user_id
FROM page_views GROUP BY user_id
"""


def bloom_keep_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the views one 10-item Bloom filter on user id keeps, in seq order."""
    views = read_views_spread(spark, folder).select("seq", "ts", "platform", "user_id")
    return dedup.bloom_keep_prediction(views, expected_items=10)


# m = 128 bits and k = 7 hashes for 10 expected items at 1%.
BLOOM_KEEP_PREDICTION_SQL = """
WITH firsts AS (
  SELECT user_id, min(seq) AS seq FROM page_views GROUP BY user_id),
owners AS (
  SELECT DISTINCT min(f.seq) AS seq
  FROM firsts f, range(7) r(i)
  WHERE f.user_id IS NOT NULL
  GROUP BY ('0x' || substr(md5(r.i::VARCHAR || ':' || f.user_id), 1, 15))::BIGINT % 128),
kept AS (
  SELECT seq FROM owners
  UNION ALL SELECT seq FROM firsts WHERE user_id IS NULL)
SELECT DISTINCT p.seq, p.ts, p.platform, p.user_id
FROM page_views p JOIN kept USING (seq)
"""


def dedup_bloom_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Bloom de-duplication by user over 64 filters, each sized for its share of users."""
    views = read_views_spread(spark, folder).select("seq", "ts", "platform", "user_id")
    return dedup.dedup_bloom_sharded(views, shards=64)


def bloom_false_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """New users wrongly dropped by one filter of 10, 1000 and 100000 expected items."""
    views = read_views_spread(spark, folder).select("seq", "ts", "platform", "user_id")
    return dedup.bloom_false_drop_report(views)


# ---------------------------------------------------------------- records


def encode_view_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """seq and JSON payload of every view."""
    return records.encode_view_payloads(read_page_views(spark, folder))


def render_view_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the printed line of every view to a text folder; return seq and line."""
    render_view_lines_job(spark, folder, f"{new_run_folder(spark, 'view-lines')}/lines")
    return records.render_view_lines(read_page_views(spark, folder))


RENDER_VIEW_LINES_SQL = """
SELECT seq, 'PageView{platform=''' || coalesce(platform, 'null') || ''', userId='''
            || coalesce(user_id, 'null') || '''}' AS line
FROM page_views
"""


def publish_page_views(spark: SparkSession, folder: str, topic: str = ROLLUP_TOPIC) -> DataFrame:
    """Publish every view to a folder laid out as the given topic; return the records there."""
    target = f"{new_run_folder(spark, 'published')}/records"
    publish_page_views_job(spark, folder, target, topic)
    return (spark.read.schema("seq bigint, key binary, value binary, topic string, partition int").parquet(target)
            .drop("partition"))


def decode_view_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted wire records as typed views and rejects to a side table; return the views."""
    run = new_run_folder(spark, "decoded-wire")
    decode_view_payloads_job(spark, folder, f"{run}/views", f"{run}/rejects")
    return spark.read.parquet(f"{run}/views")


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected wire record, with its position and reason, to a quarantine table; return it."""
    rejects = records.quarantine_bad_payloads(read_view_wire(spark, folder))
    target = f"{new_run_folder(spark, 'quarantine')}/rejects"
    write_quarantine(rejects, target)
    return spark.read.schema(rejects.schema).parquet(target).select(rejects.columns)


def payload_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and decode outcome with their share of the topic."""
    return records.payload_quality_report(read_view_wire(spark, folder))


def wire_to_canonical(spark: SparkSession, folder: str, topic: str = ROLLUP_TOPIC) -> DataFrame:
    """Canonical views (seq, ts, platform, user_id) of one topic's accepted records."""
    return records.wire_to_canonical(read_view_wire(spark, folder), topic)


def dedup_wire_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries collapsed to their first offset, with the number of copies."""
    return records.dedup_wire_retries(read_view_wire(spark, folder))


DEDUP_WIRE_RETRIES_SQL = """
SELECT topic, "partition", min("offset") AS "offset", count(*) AS copies
FROM view_wire GROUP BY topic, "partition", "key", "value", "timestamp"
"""


def topic_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Records, share, distinct keys and busiest key per topic partition."""
    return records.topic_partition_load(
        tables.read_view_wire(spark, folder).select("topic", "partition", "key"))


TOPIC_PARTITION_LOAD_SQL = """
WITH k AS (SELECT topic, "partition", "key", count(*) AS n FROM view_wire GROUP BY ALL),
p AS (SELECT topic, "partition", sum(n)::BIGINT AS records, count(*) AS keys,
             max(n) AS top_key_records
      FROM k GROUP BY topic, "partition")
SELECT topic, "partition", records, records / sum(records) OVER (PARTITION BY topic) AS share,
       keys, top_key_records
FROM p
"""


def bloom_dedup_shard_report(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Per shard of the dedup topic's Bloom job: users, users passed and users wrongly dropped.

    Uses the job's own settings: filters sized for the topic's distinct users and
    records in (timestamp, partition, offset) order.
    """
    wire = read_view_wire(spark, folder, DEDUP_TOPIC)
    accepted = records.decode_view_payloads(wire, on_error="quarantine")
    users = accepted.agg(F.count_distinct("user_id")).first()[0]
    return dedup.bloom_shard_report(accepted, max(1, users), shards,
                                    F.struct("ts", "partition", "offset"))


def decode_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted landed lines as typed views and rejects to a side table; return the views."""
    run = new_run_folder(spark, "decoded-lines")
    decode_landed_lines_job(spark, folder, f"{run}/views", f"{run}/rejects")
    return spark.read.parquet(f"{run}/views")


# ---------------------------------------------------------------- watermarked rollup


def watermarked_rollup_stream(spark: SparkSession, folder: str, delay: str = "0 seconds"
                              ) -> DataFrame:
    """Closed 10-second windows the landing-by-landing watermarked stream emits."""
    views = read_page_views(spark, folder).select("seq", "ts", "ingested_at", "platform",
                                                  "user_id")
    return watermark.watermarked_rollup(views, "10 seconds", delay)


# W_b per landing and W_(b-2) as each row's late threshold; zero delay.
WATERMARKED_ROLLUP_STREAM_SQL = f"""
WITH b AS (SELECT ingested_at, max(ts) AS mx FROM page_views GROUP BY ingested_at),
w AS (SELECT ingested_at, max(mx) OVER (ORDER BY ingested_at) AS wm FROM b),
l AS (SELECT ingested_at, wm, lag(wm, 2) OVER (ORDER BY ingested_at) AS late FROM w),
rows AS (
  SELECT p.*, {_win('p.ts', 10_000_000)} AS window_start
  FROM page_views p JOIN l USING (ingested_at)
  WHERE l.late IS NULL OR {_win('p.ts', 10_000_000)} + INTERVAL 10 SECOND > l.late::TIMESTAMP)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, platform,
       count(*) AS views, {_users()} AS user_ids
FROM rows GROUP BY ALL
HAVING window_start + INTERVAL 10 SECOND <= (SELECT max(wm) FROM w)::TIMESTAMP
"""


def late_rows_dropped(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Rows the watermarked stream drops as too late, with the watermark used."""
    views = read_page_views(spark, folder).select("seq", "ts", "ingested_at", "platform",
                                                  "user_id")
    return watermark.late_rows_dropped(views, "10 seconds", delay)


# Rows of batch b whose window closed under W_(b-2); zero delay.
LATE_ROWS_DROPPED_SQL = f"""
WITH b AS (SELECT ingested_at, max(ts) AS mx FROM page_views GROUP BY ingested_at),
w AS (SELECT ingested_at, max(mx) OVER (ORDER BY ingested_at) AS wm FROM b),
l AS (SELECT ingested_at, lag(wm, 2) OVER (ORDER BY ingested_at) AS late FROM w)
SELECT p.seq, p.ts, p.ingested_at, p.platform, p.user_id, l.late AS watermark
FROM page_views p JOIN l USING (ingested_at)
WHERE l.late IS NOT NULL
  AND {_win('p.ts', 10_000_000)} + INTERVAL 10 SECOND <= l.late::TIMESTAMP
"""


# ---------------------------------------------------------------- jobs that write sinks


def _topic_partitions(spark: SparkSession, folder: str, topic: str, default: int = 12) -> int:
    """Partition count of a topic from the (three-row) topic catalog."""
    row = (tables.read_topic_catalog(spark, folder).where(F.col("topic") == topic)
           .select("partitions").first())
    return row["partitions"] if row else default


def _stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written once under the checkpoint folder and read back, for jobs with two outputs."""
    path = f"{new_run_folder(table.sparkSession, purpose)}/rows"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def decode_view_payloads_job(spark: SparkSession, folder: str, out: str,
                             quarantine: str | None = None) -> None:
    """Decode every wire record into ``out``.

    Without ``quarantine`` the job fails on the first rejected payload; with it,
    rejects (position, raw bytes, reason) are appended there and the job goes
    on.  The classified records are stored for the two writes, so each payload
    is decoded once.
    """
    wire = read_view_wire(spark, folder)
    if quarantine is None:
        records.decode_view_payloads(wire, on_error="fail").write.mode("append").parquet(out)
        return
    classified = _stored(records.classify_wire(wire), "classified-wire")
    (classified.where(F.col("outcome") == records.ACCEPTED)
     .select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "platform", "user_id")
     .write.mode("append").parquet(out))
    write_quarantine(classified.where(F.col("outcome").isin(*records.REJECT_REASONS))
                     .select("topic", "partition", "offset", "value", F.col("outcome").alias("reason")),
                     quarantine)


def decode_landed_lines_job(spark: SparkSession, folder: str, out: str, quarantine: str) -> None:
    """Decode landed lines into ``out``; rejected lines (path, line, reason) go to ``quarantine``."""
    classified = _stored(records.classify_landed_lines(read_landed_lines(spark, folder)), "classified-lines")
    (classified.where(F.col("outcome") == records.ACCEPTED)
     .select("file_path", "line_no", F.col("modified_at").alias("ts"), "platform", "user_id")
     .write.mode("append").parquet(out))
    write_quarantine(classified.where(F.col("outcome").isin(*records.REJECT_REASONS))
                     .select("file_path", "line_no", F.col("outcome").alias("reason"), "line"), quarantine)


def publish_page_views_job(spark: SparkSession, folder: str, target: str,
                           topic: str = ROLLUP_TOPIC, fmt: str = "parquet",
                           options: dict | None = None) -> None:
    """Publish every view as a keyed record to ``topic`` (Kafka) or a folder laid out
    by topic partition, equal keys always in the same partition."""
    partitions = _topic_partitions(spark, folder, topic)
    publish(records.publish_records(read_page_views(spark, folder), topic), target, topic,
            fmt, partitions, options)


def render_view_lines_job(spark: SparkSession, folder: str, target: str,
                          single_writer: bool = False) -> None:
    """Write the printed line of every view to a text folder (one file only when asked)."""
    write_text_lines(records.render_view_lines(read_page_views(spark, folder)), target,
                     single_writer=single_writer)


def platform_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Platform spellings that collapse to one canonical form, with their views."""
    return profile.platform_spelling_variants(
        read_views_spread(spark, folder).select("platform"))


def _quoted(text: str) -> str:
    return text.replace("'", "''")


# Same folding in DuckDB: invisible characters out, NBSP to blank, full-width to ASCII.
PLATFORM_SPELLING_VARIANTS_SQL = f"""
WITH s AS (
  SELECT platform, count(*) AS views,
         lower(trim(regexp_replace(
           translate(translate(translate(platform, '{profile.INVISIBLE}', ''), '\u00a0', ' '),
                     '{profile.FULL_WIDTH}', '{_quoted(profile.HALF_WIDTH)}'),
           '^[ \\t]+|[ \\t]+$', '', 'g'))) AS canonical
  FROM page_views WHERE platform IS NOT NULL GROUP BY platform),
g AS (SELECT canonical, count(*) AS variants FROM s GROUP BY canonical HAVING count(*) > 1)
SELECT s.canonical, s.platform, s.views, g.variants FROM s JOIN g USING (canonical)
"""


def late_row_recount(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Per closed 10-second window: views the watermarked stream counted and those it dropped."""
    views = read_page_views(spark, folder).select("seq", "ts", "ingested_at", "platform",
                                                  "user_id")
    return watermark.late_row_recount(views, "10 seconds", delay)


LATE_ROW_RECOUNT_SQL = f"""
WITH b AS (SELECT ingested_at, max(ts) AS mx FROM page_views GROUP BY ingested_at),
w AS (SELECT ingested_at, max(mx) OVER (ORDER BY ingested_at) AS wm FROM b),
l AS (SELECT ingested_at, lag(wm, 2) OVER (ORDER BY ingested_at) AS late FROM w),
rows AS (
  SELECT p.platform, {_win('p.ts', 10_000_000)} AS window_start,
         coalesce({_win('p.ts', 10_000_000)} + INTERVAL 10 SECOND <= l.late::TIMESTAMP, false)
           AS is_late
  FROM page_views p JOIN l USING (ingested_at))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, platform,
       count(*) FILTER (WHERE NOT is_late) AS streamed_views,
       count(*) FILTER (WHERE is_late) AS late_views, count(*) AS total_views
FROM rows GROUP BY ALL
HAVING window_start + INTERVAL 10 SECOND <= (SELECT max(wm) FROM w)::TIMESTAMP
"""


# ---------------------------------------------------------------- audiences


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits: views no more than 30 minutes apart, across platforms."""
    return audience.user_visits(read_page_views(spark, folder).select("seq", "ts", "platform", "user_id"))


USER_VISITS_SQL = """
WITH v AS (SELECT DISTINCT seq, ts, platform, user_id FROM page_views WHERE user_id IS NOT NULL),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > INTERVAL 30 MINUTE AS starts FROM v),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS views,
       coalesce(list_sort(list(DISTINCT platform) FILTER (WHERE platform IS NOT NULL)), []) AS platforms
FROM n GROUP BY user_id, visit
"""


def platform_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Users shared by each pair of platforms."""
    return audience.platform_audience_overlap(read_page_views(spark, folder).select("platform", "user_id"))


PLATFORM_AUDIENCE_OVERLAP_SQL = """
WITH u AS (SELECT DISTINCT platform, user_id FROM page_views WHERE platform IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT platform, count(*) AS users FROM u GROUP BY platform),
s AS (SELECT a.platform AS platform_a, b.platform AS platform_b, count(*) AS shared_users
      FROM u a JOIN u b ON a.user_id = b.user_id AND a.platform < b.platform GROUP BY ALL)
SELECT platform_a, platform_b, a.users AS users_a, b.users AS users_b, shared_users,
       shared_users / (a.users + b.users - shared_users) AS overlap
FROM s JOIN n a ON a.platform = platform_a JOIN n b ON b.platform = platform_b
"""


def user_retention_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Users by first day who are seen again on each later day."""
    return audience.user_retention_by_day(read_page_views(spark, folder).select("ts", "user_id"))


USER_RETENTION_BY_DAY_SQL = """
WITH a AS (SELECT DISTINCT user_id, ts::DATE AS day FROM page_views WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id),
c AS (SELECT first_day, count(*) AS everyone FROM f GROUP BY first_day)
SELECT first_day, day, (day - first_day)::INTEGER AS days_after, count(*) AS users,
       count(*) / any_value(everyone) AS retained
FROM a JOIN f USING (user_id) JOIN c USING (first_day) GROUP BY first_day, day
"""


def peak_concurrent_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the most visits under way at one moment, and when."""
    return audience.peak_concurrent_visits(user_visits(spark, folder))


PEAK_CONCURRENT_VISITS_SQL = f"""
WITH visits AS ({USER_VISITS_SQL}),
hours AS (SELECT unnest(generate_series(time_bucket(INTERVAL 1 HOUR, visit_start), time_bucket(INTERVAL 1 HOUR, visit_end),
                                        INTERVAL 1 HOUR)) AS hour_start FROM visits),
touched AS (SELECT hour_start, count(*) AS visits FROM hours GROUP BY hour_start),
moments AS (SELECT hour_start AS moment FROM touched UNION SELECT visit_start FROM visits),
begun AS (SELECT moment, count(visit_start) AS n FROM moments LEFT JOIN visits ON visit_start <= moment GROUP BY moment),
ended AS (SELECT moment, count(visit_end) AS n FROM moments LEFT JOIN visits ON visit_end < moment GROUP BY moment),
busy AS (SELECT moment, begun.n - ended.n AS n FROM begun JOIN ended USING (moment))
SELECT hour_start, any_value(visits) AS visits, max(n) AS peak_visits, arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM busy JOIN touched ON time_bucket(INTERVAL 1 HOUR, moment) = hour_start GROUP BY hour_start
"""


# ---------------------------------------------------------------- file intake


def file_intake_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Take in delivered files, each content once, and report the outcome per file.

    Under the new folder ``run``, ``views`` gets the accepted views of first deliveries and
    ``rejects`` every rejected line with its reason.
    """
    run = run or new_run_folder(spark, "file-intake")
    lines = _stored(records.classify_landed_lines(tables.read_landed_lines(spark, folder)), "classified-lines")
    report = records.file_deliveries(lines)
    report.write.parquet(f"{run}/files")
    report = spark.read.schema(report.schema).parquet(f"{run}/files")
    copies = report.where("duplicate_of IS NOT NULL").select("file_path")
    (lines.where(F.col("outcome") == records.ACCEPTED).join(copies, "file_path", "left_anti")
     .select("file_path", "line_no", F.col("modified_at").alias("ts"), "platform", "user_id")
     .write.parquet(f"{run}/views"))
    (lines.where(F.col("outcome").isin(*records.REJECT_REASONS))
     .select("file_path", "line_no", F.col("outcome").alias("reason"), "line")
     .write.parquet(f"{run}/rejects"))
    return report
