"""How long users stay, which platforms share them, and whether they come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.windows import duration_micros, window_start


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def user_visits(views: DataFrame, idle="30 minutes") -> DataFrame:
    """Each user's views grouped into visits that end after more than ``idle`` without a view.

    Rows with equal ``seq`` count once.  Views in one window of length ``idle`` always belong
    to one visit, so they are combined first: even the busiest user has at most one row per
    window when visits are put together.
    """
    parts = (views.where(F.col("user_id").isNotNull())
             .groupBy("user_id", window_start("ts", idle).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count_distinct("seq").alias("views"),
                  F.collect_set("platform").alias("platforms")))
    order = Window.partitionBy("user_id").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    visit = F.count_if(gap > duration_micros(idle)).over(order)
    return (parts.withColumn("visit", visit).groupBy("user_id", "visit")
            .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
                 F.sum("views").alias("views"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("platforms")))).alias("platforms"))
            .drop("visit"))


def platform_audience_overlap(views: DataFrame) -> DataFrame:
    """Users that each pair of platforms shares, and their part of both audiences together.

    Users with the same set of platforms are counted before pairs are formed, so the pairs grow
    with the number of different sets, not with the users.
    """
    sets = (views.where("platform IS NOT NULL AND user_id IS NOT NULL")
            .groupBy("user_id").agg(F.array_sort(F.collect_set("platform")).alias("platforms"))
            .groupBy("platforms").agg(F.count("*").alias("users")))
    audience = sets.select(F.explode("platforms").alias("platform"), "users").groupBy("platform").agg(
        F.sum("users").alias("users"))
    later = F.slice("platforms", F.col("place") + 2, F.size("platforms"))
    shared = (sets.select("users", "platforms", F.posexplode("platforms").alias("place", "platform_a"))
              .select("users", "platform_a", F.explode(later).alias("platform_b"))
              .groupBy("platform_a", "platform_b").agg(F.sum("users").alias("shared_users")))
    return (shared.join(audience.toDF("platform_a", "users_a"), "platform_a")
            .join(audience.toDF("platform_b", "users_b"), "platform_b")
            .select("platform_a", "platform_b", "users_a", "users_b", "shared_users",
                    (F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users")))
                    .alias("overlap")))


def user_retention_by_day(views: DataFrame) -> DataFrame:
    """Of the users first seen on each UTC day, how many are seen on that and each later day."""
    counts = (views.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.collect_set(utc_day("ts")).alias("days"))
              .select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
              .groupBy("first_day", "day").agg(F.count("*").alias("users")))
    # One row per pair of days; all users of a first day are active on it.
    everyone = F.max(F.when(F.col("day") == F.col("first_day"), F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "day", F.date_diff("day", "first_day").alias("days_after"), "users",
                         (F.col("users") / everyone).alias("retained"))


def peak_concurrent_visits(visits: DataFrame, slot="10 seconds") -> DataFrame:
    """Per UTC hour: visits under way, the most at one moment, and the first moment with that many.

    A visit is under way from ``visit_start`` to ``visit_end``, both included.  Starts and ends are counted per moment and
    added up within slots of time, on top of what earlier slots leave, so no task gets a whole busy hour.
    """
    hour = lambda ts: window_start(ts, "1 hour")
    touched = visits.select(F.explode(F.sequence(hour("visit_start"), hour("visit_end"), F.expr("INTERVAL 1 HOUR")))
                            .alias("hour_start")).groupBy("hour_start").agg(F.count("*").alias("visits"))
    changes = (visits.select(F.inline(F.array(
        F.struct(F.col("visit_start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("visit_end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
        .unionByName(touched.select(F.col("hour_start").alias("at"), F.lit(0).alias("starts"), F.lit(0).alias("ends")))
        .groupBy(window_start("at", slot).alias("slot"), "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    net = F.col("starts") - F.col("ends")
    # One row per slot of time.
    left = (changes.groupBy("slot").agg(F.sum(net).alias("net"))
            .select("slot", (F.sum("net").over(Window.orderBy("slot")) - F.col("net")).alias("left")))
    running = F.sum(net).over(Window.partitionBy("slot").orderBy("at")) + F.col("ends")
    best = F.max(F.struct("here", (-F.unix_micros("at")).alias("early")))
    return (changes.withColumn("running", running).join(left, "slot")
            .select(hour("at").alias("hour_start"), "at", (F.col("running") + F.col("left")).alias("here"))
            .groupBy("hour_start").agg(best.alias("best")).join(touched, "hour_start")
            .select("hour_start", "visits", F.col("best.here").alias("peak_visits"),
                    F.timestamp_micros(-F.col("best.early")).alias("peak_at")))
