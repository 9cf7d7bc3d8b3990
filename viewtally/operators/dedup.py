"""De-duplication of views: exact (first row per key) and Bloom-filter based.

Exact de-duplication is one aggregation with ``min_by`` over the arrival order,
which combines partially before the shuffle, so a hot key never piles up in one
task (a window with row_number would sort the hot key's rows in one task).

Bloom de-duplication keeps a row when its key is not yet in the filter and then
adds it.  A dropped row's bits are all set already, so the filter after any
prefix of the stream holds exactly the bits of every earlier row.  Hence a row
is kept exactly when it is the first row to touch at least one of its bits --
a group-by over (filter, bit) instead of a sequential loop.  Only a key's first
row can be first at a bit, so the bits are exploded for first rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.bloom import bit_positions, bloom_size, shard_of
from viewtally.session import checkpoint_root

# The owner table of a filter has at most one row per bit.  Up to this many
# rows (about 16 bytes each) it is broadcast; the bound is known from the
# filter size before any data is read.
BROADCAST_BITS_LIMIT = 4_000_000


def first_per_key(rows: DataFrame, keys: list[str], order: str | Column = "seq",
                  columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row least in ``order``.

    ``columns`` are returned as stored; whole-row copies tie and are identical.
    """
    columns = columns or rows.columns
    order = F.col(order) if isinstance(order, str) else order
    pick = F.min_by(F.struct(*[F.col(c) for c in columns]), order)
    return (rows.groupBy(*[F.col(k) for k in keys]).agg(pick.alias("_first"))
            .select(*[F.col(f"_first.{c}").alias(c) for c in columns]))


def dedup_exact_records(views: DataFrame, keys=("platform", "user_id"),
                        columns=("seq", "ts", "ingested_at", "platform", "user_id")) -> DataFrame:
    """First arrival (least seq) of every distinct (platform, user_id)."""
    return first_per_key(views, list(keys), "seq", list(columns))


def dedup_exact_by_user(views: DataFrame,
                        columns=("seq", "ts", "platform", "user_id")) -> DataFrame:
    """Each user's first view; all null user ids form one key."""
    return first_per_key(views, ["user_id"], "seq", list(columns))


def bloom_keep(rows: DataFrame, expected_items: int, fpp: float = 0.01, shards: int = 1,
               key: str = "user_id", order: str | Column = "seq",
               columns: tuple[str, ...] = ("seq", "ts", "platform", "user_id")) -> DataFrame:
    """Exactly the rows a Bloom filter on ``key`` keeps when fed in ``order``.

    Each non-null key meets the filter ``shard_of(key)`` (one filter when
    ``shards`` is 1) sized for ``expected_items``; of the null keys only the
    first row is kept.  ``order`` must be unique per row up to identical copies.
    """
    bits, hashes = bloom_size(expected_items, fpp)
    order = F.col(order) if isinstance(order, str) else order
    others = [c for c in columns if c != key]
    # One aggregation gives each key's first row; both branches below read it,
    # so its shuffle is computed once and reused.
    firsts = (rows.select(*[F.col(c) for c in others], F.col(key).alias("_key"),
                          order.alias("_order"))
              .groupBy("_key")
              .agg(F.min_by(F.struct(F.col("_order"), *[F.col(c) for c in others]),
                            F.col("_order")).alias("_row"))
              .select("_key", "_row.*"))
    shard = shard_of("_key", shards) if shards > 1 else F.lit(0)
    positions = F.when(F.col("_key").isNotNull(), bit_positions("_key", bits, hashes))
    touches = firsts.select(shard.alias("_shard"), "_order",
                            F.explode(F.array_distinct(positions)).alias("_bit"))
    owners = (touches.groupBy("_shard", "_bit").agg(F.min("_order").alias("_order"))
              .select("_order").distinct().withColumn("_owner", F.lit(True)))
    if shards * bits <= BROADCAST_BITS_LIMIT:
        owners = F.broadcast(owners)
    # The null key passes once (its first row); others pass when they own a bit.
    kept = (firsts.join(owners, on="_order", how="left")
            .where(F.col("_key").isNull() | F.col("_owner").isNotNull()))
    out = [F.col("_key").alias(c) if c == key else F.col(c) for c in columns]
    return kept.select(*out)


def bloom_keep_prediction(views: DataFrame, expected_items: int = 10,
                          fpp: float = 0.01) -> DataFrame:
    """The rows one filter of ``expected_items`` keeps when views arrive in seq order."""
    return bloom_keep(views, expected_items, fpp, shards=1)


def dedup_bloom_sharded(views: DataFrame, shards: int = 64, fpp: float = 0.01,
                        expected_items: int | None = None) -> DataFrame:
    """Bloom de-duplication by user over ``shards`` filters of fixed size.

    Without ``expected_items`` each filter is sized for its share of the
    distinct users, counted first (one number reaches the driver).
    """
    if expected_items is None:
        users = views.select(F.count_distinct("user_id").alias("n")).first()["n"]
        expected_items = max(1, math.ceil(users / shards))
    return bloom_keep(views, expected_items, fpp, shards=shards)


def bloom_false_drop_report(views: DataFrame, capacities=(10, 1000, 100000),
                            fpp: float = 0.01) -> DataFrame:
    """Per capacity: filter size, distinct users, users kept and wrongly dropped.

    The first rows per user are computed once and checkpointed, then each
    capacity runs the keep rule over them.
    """
    checkpoint_root(views.sparkSession)
    firsts = first_per_key(views.where(F.col("user_id").isNotNull()), ["user_id"], "seq",
                           ["seq", "ts", "platform", "user_id"]).checkpoint()
    reports = []
    for n in capacities:
        bits, hashes = bloom_size(n, fpp)
        # One union and one aggregation count users and kept users together.
        marks = (firsts.select(F.lit(1).alias("u"), F.lit(0).alias("k"))
                 .unionByName(bloom_keep(firsts, n, fpp).select(F.lit(0).alias("u"),
                                                                F.lit(1).alias("k"))))
        reports.append(marks.agg(
            F.lit(n).cast("bigint").alias("expected_items"), F.lit(bits).cast("bigint").alias("bits"),
            F.lit(hashes).cast("int").alias("hashes"),
            F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("users"),
            F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("kept_users")))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    dropped = F.col("users") - F.col("kept_users")
    return report.select("expected_items", "bits", "hashes", "users", "kept_users",
                         dropped.alias("wrongly_dropped"),
                         F.when(F.col("users") > 0, dropped / F.col("users"))
                         .otherwise(F.lit(0.0)).alias("drop_share"))


def bloom_shard_report(records: DataFrame, expected_items: int, shards: int, order: Column,
                       key: str = "user_id", fpp: float = 0.01,
                       columns: tuple[str, ...] = ("partition", "offset", "ts", "platform",
                                                   "user_id")) -> DataFrame:
    """Per filter shard: distinct keys, keys a Bloom pass keeps and keys wrongly dropped.

    The kept rows are those ``bloom_keep`` predicts, which is exactly what the
    streaming Bloom de-duplication passes for the same shards, size and order.
    One union and one aggregation produce the report; null keys are one key.
    """
    firsts = first_per_key(records, [key], order, list(columns))
    kept = bloom_keep(records, expected_items, fpp, shards, key, order, columns)
    marks = (firsts.select(key, F.lit(0).alias("_kept"))
             .unionByName(kept.select(key, F.lit(1).alias("_kept"))))
    shard = shard_of(key, shards) if shards > 1 else F.lit(0)
    report = marks.groupBy(shard.alias("shard")).agg(F.count_if(F.col("_kept") == 0).alias("users"),
                                                     F.count_if(F.col("_kept") == 1).alias("kept_users"))
    return report.withColumn("wrongly_dropped", F.col("users") - F.col("kept_users"))
