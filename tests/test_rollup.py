"""Rollups on small rows built here: window edges, awkward keys, a hot key, any salt."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import folder, spark_rows
from viewtally.functions import salt as salting
from viewtally.functions.windows import tumbling_window_assign
from viewtally.operators import profile, rollup

T0 = dt.datetime(2024, 1, 1)


def views(spark, rows):
    data = [(seq, T0 + dt.timedelta(seconds=s), p, u) for seq, s, p, u in rows]
    return spark.createDataFrame(data, "seq bigint, ts timestamp, platform string, user_id string")


EDGES = [
    (0, 0.0, "android", "u1"), (1, 1.0, "android", "u1"), (2, 5.0, "ios", "u1"),
    (3, 9.999, "android", "u2"), (4, 10.0, "android", "u1"), (5, 12.0, "a@b", "u3"),
    (6, 13.0, None, "u4"), (7, 14.0, "android", None),
]


def test_edges_rollup(spark):
    got = spark_rows(rollup.skew_safe_rollup(views(spark, EDGES)),
                     ["window_start", "platform", "views", "user_ids"])
    w0, w1 = T0, T0 + dt.timedelta(seconds=10)
    expected = sorted([(w0, "android", 3, ("u1", "u2")), (w0, "ios", 1, ("u1",)),
                       (w1, "android", 2, ("u1",)), (w1, "a@b", 1, ("u3",)),
                       (w1, None, 1, ("u4",))], key=repr)
    assert got == expected


def hot_key(spark):
    return spark.range(10000).select(
        F.col("id").alias("seq"),
        F.timestamp_micros(F.lit(int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6))
                           + F.col("id") * 2000).alias("ts"),
        F.lit("android").alias("platform"), F.col("id").cast("string").alias("user_id"))


def test_hot_key_spreads_and_merges(spark):
    hot = hot_key(spark)
    partials = rollup.salted_partials(hot)
    buckets = partials.groupBy("window_start").agg(F.count_distinct("salt").alias("n")).collect()
    assert [r["n"] for r in buckets] == [20, 20]
    merged = rollup.merge_partials(partials, disjoint=True).collect()
    assert sorted((r["views"], len(r["user_ids"])) for r in merged) == [(5000, 5000), (5000, 5000)]
    # Partial sets are disjoint and their sizes add up to the distinct count.
    sizes = partials.groupBy("window_start").agg(F.sum(F.size("user_ids")).alias("s")).collect()
    assert sorted(r["s"] for r in sizes) == [5000, 5000]


def test_any_salt_gives_same_merge(spark):
    src = views(spark, EDGES).unionByName(hot_key(spark))
    base = spark_rows(rollup.skew_safe_rollup(src))
    for seed in (1, 2):
        parts = rollup.salted_partials(src, salt=salting.random_salt(7, seed))
        assert spark_rows(rollup.merge_partials(parts).select(*rollup.ROLLUP_COLUMNS)) == base


def test_windows_before_epoch(spark):
    df = spark.createDataFrame([(1, -25_000_001), (2, -1000), (3, 0)], "seq bigint, us bigint") \
        .select("seq", F.timestamp_micros("us").alias("ts"))
    got = {r["seq"]: r["window_start"] for r in tumbling_window_assign(df).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert got == {1: epoch - dt.timedelta(seconds=30), 2: epoch - dt.timedelta(seconds=10),
                   3: epoch}


def test_salt_and_unsalt(spark):
    pv = spark.read.parquet(folder("odd") + "/page_views.parquet")
    salted = salting.salt_platform_key(pv)
    assert salted.where((F.col("salt") < 0) | (F.col("salt") > 19)).count() == 0
    assert salted.where(F.col("platform") == "android").select("salt").distinct().count() == 20
    per_user = salted.groupBy("user_id").agg(F.count_distinct("salt").alias("n"))
    assert per_user.where(F.col("n") > 1).count() == 0
    back = salting.unsalt_platform_key(salted)
    bad = back.where(F.col("platform_out") != F.coalesce(F.col("platform"), F.lit("null")))
    assert bad.count() == 0
    examples = spark.createDataFrame([("tv@den@7",), ("a@b@3@12",), ("null@7",)], "k string")
    assert [r[0] for r in examples.select(salting.unsalted_key("k")).collect()] == \
        ["tv@den", "a@b@3", "null"]


def test_approx_count_within_bounds(spark):
    pv = spark.read.parquet(folder("sf0.01") + "/page_views.parquet")
    est = rollup.approx_window_user_count(pv)
    exact = rollup.window_distinct_user_count(pv, "1 hour")
    cond = (est["window_start"] == exact["window_start"]) & \
        est["platform"].eqNullSafe(exact["platform"])
    joined = est.join(exact, cond, "full_outer").select("users_estimate", "users").collect()
    errors = []
    for r in joined:
        assert r["users_estimate"] is not None and r["users"] is not None
        assert abs(r["users_estimate"] - r["users"]) <= max(2, 0.05 * r["users"])
        if r["users"]:
            errors.append(abs(r["users_estimate"] - r["users"]) / r["users"])
    assert sum(errors) / len(errors) < 0.02


def test_hot_profile_ties_and_nulls(spark):
    rows = [(0, 1.0, "b", "x"), (1, 2.0, "a", "y"), (2, 3.0, None, "z"), (3, 4.0, None, "w"),
            (4, 61.0, "b", "x"), (5, 62.0, None, "y")]
    got = spark_rows(profile.hot_platform_profile(views(spark, rows)),
                     ["total_views", "top_platform", "top_views"])
    assert got == sorted([(4, None, 2), (2, "b", 1)], key=repr)


def test_partial_laws_on_given_rows(spark):
    pv = spark.read.parquet(folder("sf0.01") + "/page_views.parquet")
    parts = rollup.salted_partials(pv).collect()
    merged = {(r["window_start"], r["platform"]): r for r in rollup.skew_safe_rollup(pv).collect()}
    groups = {}
    for r in parts:
        groups.setdefault((r["window_start"], r["platform"]), []).append(r)
    assert set(groups) == set(merged)
    for key, rows in groups.items():
        assert len(rows) <= 20
        assert sum(r["views"] for r in rows) == merged[key]["views"]
        users = [u for r in rows for u in r["user_ids"]]
        assert len(users) == len(set(users))
        assert sorted(users) == list(merged[key]["user_ids"])


def test_estimate_counts_the_empty_user_id(spark):
    views = spark.createDataFrame([(dt.datetime(2024, 1, 1), "web", u) for u in ("", "", None)],
                                  "ts timestamp, platform string, user_id string")
    row = rollup.approx_window_user_count(views).first()
    assert (row["views"], row["users_estimate"]) == (3, 1)
