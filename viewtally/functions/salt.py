"""Salting a key so that a hot value spreads over several groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Salt buckets of the skew-safe rollup.
DEFAULT_BUCKETS = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_salt(by: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket in [0, buckets) that depends only on ``by``; all nulls share one.

    Salting by the user id keeps each user's rows in one bucket, so per-bucket
    distinct counts add up and partial user sets are disjoint.
    """
    return F.pmod(F.xxhash64(_col(by)), F.lit(buckets)).cast("int")


def random_salt(buckets: int = DEFAULT_BUCKETS, seed: int = 0) -> Column:
    """Seeded uniform bucket per row; merged totals are the same as with hash_salt."""
    return F.floor(F.rand(seed) * buckets).cast("int")


def salted_key(key: Column | str, salt: Column | str) -> Column:
    """Text form 'key@salt'; a null key is written as the text null."""
    return F.concat(F.coalesce(_col(key), F.lit("null")), F.lit("@"),
                    _col(salt).cast("string"))


def unsalted_key(salted: Column | str) -> Column:
    """Drop the last '@' and the digits after it, keeping '@' inside the key."""
    return F.regexp_replace(_col(salted), r"@[0-9]+$", "")


def salt_platform_key(views: DataFrame, buckets: int = DEFAULT_BUCKETS,
                      by: str = "user_id") -> DataFrame:
    """seq, platform, user_id, salt and the salted key text of every view."""
    return (views.select("seq", "platform", "user_id")
                 .withColumn("salt", hash_salt(by, buckets))
                 .withColumn("salted_key", salted_key("platform", "salt")))


def unsalt_platform_key(salted: DataFrame) -> DataFrame:
    """Recover the platform text from 'platform@salt' for every salted row."""
    return salted.select("seq", "platform", "salted_key",
                         unsalted_key("salted_key").alias("platform_out"))
