"""Windowed rollups of page views: counts, user sets and distinct counts.

The user-set rollup runs in two stages.  Stage one groups by window, platform
and a salt bucket derived from the user id, so a hot platform's rows spread
over ``buckets`` groups and tasks; stage two merges the partials per window and
platform.  Because the salt is a function of the user, the partial sets are
disjoint and the merge is a concatenation.  Counts need no salt: their partial
aggregation already runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.salt import DEFAULT_BUCKETS, hash_salt
from viewtally.functions.windows import window_end, window_start

ROLLUP_COLUMNS = ["window_start", "window_end", "platform", "views", "user_ids"]


def _windowed(views: DataFrame, size, ts: str, key: str, user: str | None) -> DataFrame:
    cols = [window_start(ts, size).alias("window_start"), F.col(key).alias("platform")]
    if user is not None:
        cols.append(F.col(user).alias("user_id"))
    return views.select(*cols)


def _with_end(df: DataFrame, size) -> DataFrame:
    return df.withColumn("window_end", window_end("window_start", size))


def window_view_count(views: DataFrame, size="10 seconds", ts: str = "ts",
                      key: str = "platform") -> DataFrame:
    """Views per key and tumbling window, repeats included."""
    counts = (_windowed(views, size, ts, key, None)
              .groupBy("window_start", "platform").agg(F.count(F.lit(1)).alias("views")))
    return _with_end(counts, size).select("window_start", "window_end", "platform", "views")


def salted_partials(views: DataFrame, size="10 seconds", buckets: int = DEFAULT_BUCKETS,
                    ts: str = "ts", key: str = "platform", user: str = "user_id",
                    salt: Column | None = None) -> DataFrame:
    """Stage one: views and the sorted user set per window, key and salt bucket.

    ``salt`` defaults to a hash of the user id into ``buckets``; any other salt
    column (for example a seeded random one) also works with merge_partials.
    """
    rows = _windowed(views, size, ts, key, user)
    rows = rows.withColumn("salt", hash_salt("user_id", buckets) if salt is None else salt)
    partials = (rows.groupBy("window_start", "platform", "salt")
                .agg(F.count(F.lit(1)).alias("views"),
                     F.array_sort(F.collect_set("user_id")).alias("user_ids")))
    return _with_end(partials, size).select(
        "window_start", "window_end", "platform", "salt", "views", "user_ids")


def combine_salted(partials: DataFrame) -> DataFrame:
    """One partial per window, platform and salt from those of several batches."""
    return (partials.groupBy("window_start", "window_end", "platform", "salt")
            .agg(F.sum("views").alias("views"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("user_ids")))).alias("user_ids")))


def merge_partials(partials: DataFrame, disjoint: bool = False) -> DataFrame:
    """Stage two: one row per window and key with summed views and united user sets.

    With ``disjoint`` (partials salted by user) the union needs no de-duplication.
    """
    users = F.flatten(F.collect_list("user_ids"))
    if not disjoint:
        users = F.array_distinct(users)
    return (partials.groupBy("window_start", "window_end", "platform")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.array_sort(users).alias("user_ids")))


def skew_safe_rollup(views: DataFrame, size="10 seconds", buckets: int = DEFAULT_BUCKETS,
                     ts: str = "ts", key: str = "platform", user: str = "user_id") -> DataFrame:
    """Views and sorted distinct users per key and window through the salted two stages."""
    partials = salted_partials(views, size, buckets, ts, key, user)
    return merge_partials(partials, disjoint=True).select(*ROLLUP_COLUMNS)


def window_user_set(views: DataFrame, size="10 seconds", buckets: int = DEFAULT_BUCKETS,
                    ts: str = "ts", key: str = "platform", user: str = "user_id") -> DataFrame:
    """The exact sorted set of distinct non-null users per key and window."""
    return skew_safe_rollup(views, size, buckets, ts, key, user).select(
        "window_start", "window_end", "platform", "user_ids")


def window_distinct_user_count(views: DataFrame, size="10 seconds", ts: str = "ts",
                               key: str = "platform", user: str = "user_id") -> DataFrame:
    """Views and exact distinct users per key and window, never holding a user set.

    First one row per (window, key, user), then counts of those rows; both
    aggregations combine partially before their shuffle, so a hot key costs
    no more than a cold one.
    """
    per_user = (_windowed(views, size, ts, key, user)
                .groupBy("window_start", "platform", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    totals = (per_user.groupBy("window_start", "platform")
              .agg(F.sum("n").cast("bigint").alias("views"),
                   F.count("user_id").alias("users")))
    return _with_end(totals, size).select("window_start", "window_end", "platform",
                                          "views", "users")


def distinct_users_per_platform(views: DataFrame, key: str = "platform",
                                user: str = "user_id") -> DataFrame:
    """Views and exact distinct non-null users per key over the whole table."""
    per_user = (views.groupBy(F.col(key).alias("platform"), F.col(user).alias("user_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("platform")
            .agg(F.sum("n").cast("bigint").alias("views"), F.count("user_id").alias("users")))


def approx_window_user_count(views: DataFrame, size="1 hour", lg_config_k: int = 14,
                             ts: str = "ts", key: str = "platform",
                             user: str = "user_id") -> DataFrame:
    """Views and a HyperLogLog estimate of distinct users per key and window.

    Uses the DataSketches HLL sketch with 2^``lg_config_k`` buckets: exact
    while a group is small, then a fixed array of at most 2^k 4-bit registers
    (8 KB at k = 14, relative standard error about 0.8%), however many users
    the group has.  Null users are not counted; a group of only null users
    estimates 0.
    """
    # The sketch leaves out empty text, which is a user like any other.
    sketch = F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_config_k)
    est = (_windowed(views, size, ts, key, user)
           .groupBy("window_start", "platform")
           .agg(F.count(F.lit(1)).alias("views"),
                F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")
                .alias("users_estimate")))
    return _with_end(est, size).select("window_start", "window_end", "platform",
                                       "views", "users_estimate")


def rollup_without_repeats(views: DataFrame, size="10 seconds", ts: str = "ts",
                           key: str = "platform", user: str = "user_id") -> DataFrame:
    """Rollup after keeping one row per distinct (ts, key, user): retries count once.

    The window is a function of ts, so a view's repeats share its (window, key,
    user) group; counting distinct ts there removes them.  The per-user rows
    are distinct users, so the final list needs no de-duplication.
    """
    rows = views.select(window_start(ts, size).alias("window_start"),
                        F.col(key).alias("platform"), F.col(user).alias("user_id"),
                        F.col(ts).alias("ts"))
    per_user = (rows.groupBy("window_start", "platform", "user_id")
                .agg(F.count_distinct("ts").alias("n")))
    totals = (per_user.groupBy("window_start", "platform")
              .agg(F.sum("n").cast("bigint").alias("views"),
                   F.array_sort(F.collect_list("user_id")).alias("user_ids")))
    return _with_end(totals, size).select(*ROLLUP_COLUMNS)
