"""Salting only the platforms that need it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.salt import DEFAULT_BUCKETS
from viewtally.functions.windows import window_start
from viewtally.operators.rollup import salted_partials
from viewtally.session import checkpoint_root

# Busy platforms are broadcast up to this many rows: at 19 an hour, over ten years.
BROADCAST_BUSY_LIMIT = 2_000_000


def busy_platforms(views: DataFrame, most: int = DEFAULT_BUCKETS) -> DataFrame:
    """Platforms with more than one part in ``most`` of an hour's views, and the buckets they need.

    Buckets are in proportion to the share, rounded up.  There are fewer than ``most`` such platforms in an hour, however
    many views it has.
    """
    counts = views.groupBy(window_start("ts", "1 hour").alias("hour"), "platform").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("hour"))
    return (counts.withColumn("total", total).selectExpr("hour", "platform", f"int(({most} * n + total - 1) div total) AS buckets")
            .where("buckets > 1"))


def heat_salted_partials(views: DataFrame, size="10 seconds", most: int = DEFAULT_BUCKETS) -> DataFrame:
    """Views and sorted distinct users per window, platform and salt, with one salt for quiet platforms.

    A busy platform's users are spread over as many buckets as its share of the hour asks for, each user always in the
    same one.  ``size`` must divide an hour.
    """
    checkpoint_root(views.sparkSession)
    busy = busy_platforms(views, most).checkpoint()
    marks = F.broadcast(busy) if busy.count() <= BROADCAST_BUSY_LIMIT else busy
    rows = (views.withColumn("hour_of", window_start("ts", "1 hour")).alias("v")
            .join(marks.alias("b"), F.expr("v.hour_of = b.hour AND v.platform <=> b.platform"), "left")
            .select("v.ts", "v.user_id", F.struct("v.platform", F.coalesce("b.buckets", F.lit(1)).alias("buckets")).alias("key")))
    salt = F.pmod(F.xxhash64("user_id"), F.col("platform.buckets")).cast("int")
    return salted_partials(rows, size, key="key", salt=salt).select(
        "window_start", "window_end", "platform.platform", "salt", "platform.buckets", "views", "user_ids")
