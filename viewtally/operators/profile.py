"""Profiles that show where and when a platform is hot, and when users first appear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.windows import window_end, window_start


def hot_platform_profile(views: DataFrame, size="1 minute", ts: str = "ts",
                         key: str = "platform") -> DataFrame:
    """Per window: total views, the busiest key, its views and share.

    Ties go to the smallest key by code point, with null after every text.
    The second aggregation sees one row per (window, key), so it stays small.
    """
    counts = (views.select(window_start(ts, size).alias("window_start"),
                           F.col(key).alias("platform"))
              .groupBy("window_start", "platform").agg(F.count(F.lit(1)).alias("n")))
    # The smallest (-views, is-null, text) struct is the busiest key with the tie rule.
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("platform").isNull().alias("null_key"),
                          F.col("platform").alias("platform")))
    top = counts.groupBy("window_start").agg(F.sum("n").cast("bigint").alias("total_views"),
                                             best.alias("best"))
    return top.select(
        "window_start", window_end("window_start", size).alias("window_end"), "total_views",
        F.col("best.platform").alias("top_platform"),
        (-F.col("best.neg")).alias("top_views"),
        ((-F.col("best.neg")) / F.col("total_views")).alias("top_share"))


def first_views(views: DataFrame, user: str = "user_id", order: str = "seq",
                columns: tuple[str, ...] = ("seq", "ts", "platform")) -> DataFrame:
    """Each non-null user's first row by ``order`` (partial aggregation absorbs hot users)."""
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    return (views.where(F.col(user).isNotNull())
            .groupBy(F.col(user).alias("user_id")).agg(first.alias("first"))
            .select("user_id", *[F.col(f"first.{c}").alias(c) for c in columns]))


def new_users_per_window(views: DataFrame, size="1 hour", ts: str = "ts",
                         key: str = "platform", user: str = "user_id") -> DataFrame:
    """Users whose very first view (least seq) falls in each window and key."""
    firsts = first_views(views.select("seq", ts, key, user).withColumnRenamed(ts, "ts")
                         .withColumnRenamed(key, "platform"), user=user)
    counts = (firsts.select(window_start("ts", size).alias("window_start"), "platform")
              .groupBy("window_start", "platform").agg(F.count(F.lit(1)).alias("new_users")))
    return counts.select("window_start", window_end("window_start", size).alias("window_end"),
                         "platform", "new_users")


# Characters removed before comparing spellings: zero-width space, zero-width
# non-joiner, zero-width joiner, word joiner and byte-order mark.
INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff"
# Full-width forms U+FF01..U+FF5E map onto ASCII U+0021..U+007E (offset 0xFEE0).
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALF_WIDTH = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))


def canonical_spelling(col: str) -> Column:
    """Platform text with invisible characters removed, non-breaking spaces as
    blanks, full-width letters folded to ASCII, blanks trimmed and lower case."""
    text = F.translate(F.col(col), INVISIBLE, "")
    text = F.translate(text, "\u00a0", " ")
    text = F.translate(text, FULL_WIDTH, HALF_WIDTH)
    return F.lower(F.trim(F.regexp_replace(text, r"^[ \t]+|[ \t]+$", "")))


def platform_spelling_variants(views: DataFrame, key: str = "platform") -> DataFrame:
    """Spellings of one platform that differ only in blanks, invisible or
    full-width characters, or case, with the views of each spelling.

    Only groups with two or more spellings are reported; null platforms have no
    spelling.  The per-spelling table has one row per distinct platform value.
    """
    per_spelling = (views.where(F.col(key).isNotNull())
                    .groupBy(F.col(key).alias("platform"))
                    .agg(F.count(F.lit(1)).alias("views"))
                    .withColumn("canonical", canonical_spelling("platform")))
    groups = (per_spelling.groupBy("canonical")
              .agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") > 1))
    return per_spelling.join(groups, "canonical").select("canonical", "platform", "views",
                                                         "variants")
