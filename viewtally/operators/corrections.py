"""What newly landed views change in totals that were published before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["window_start", "platform"]


def new_users(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Users that no earlier run had seen in a window and platform, with the first run that did.

    ``landed`` has ``run_hour``, ``window_start``, ``platform`` and ``user_id``; ``known`` is what earlier calls
    returned.  Nulls are no users.
    """
    windows = landed.select("window_start").distinct()
    rows = (landed.where("user_id IS NOT NULL").withColumn("known", F.lit(False))
            .unionByName(known.join(windows, "window_start", "left_semi").withColumn("known", F.lit(True))))
    return (rows.groupBy(*GROUP, "user_id").agg(F.min("run_hour").alias("run_hour"), F.max("known").alias("known"))
            .where("NOT known").select("run_hour", *GROUP, "user_id"))


def total_changes(landed: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Views and distinct users per window and platform before and after each run that landed rows there.

    ``users`` are the new ones among ``landed``, and ``changes`` is what earlier calls returned: totals only
    grow, so the greatest ones are the latest.  Any number of runs may land at once.
    """
    windows = landed.select("window_start").distinct()
    before = (changes.join(windows, "window_start", "left_semi").groupBy(*GROUP)
              .agg(F.max("views_after").alias("views"), F.max("users_after").alias("users")))
    added = (landed.groupBy("run_hour", *GROUP).agg(F.count("*").alias("views")).withColumn("users", F.lit(0))
             .unionByName(users.groupBy("run_hour", *GROUP).agg(F.count("*").alias("users")).withColumn("views", F.lit(0)))
             .groupBy("run_hour", *GROUP).agg(F.sum("views").alias("views"), F.sum("users").alias("users")))
    # Totals of earlier calls stand before the first run.
    so_far = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("run_hour"))
    totals = (added.unionByName(before.withColumn("run_hour", F.lit(None).cast("timestamp")))
              .withColumns({f"{name}_after": F.sum(name).over(so_far) for name in ("views", "users")}))
    return totals.where("run_hour IS NOT NULL").select(
        "run_hour", *GROUP, *(column for name in ("views", "users") for column in (
            (F.col(f"{name}_after") - F.col(name)).alias(f"{name}_before"), F.col(f"{name}_after"))))
