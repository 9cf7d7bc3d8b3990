"""Exact and Bloom de-duplication against brute force on small and given rows."""

import hashlib

from pyspark.sql import functions as F

from tests.conftest import folder
from viewtally.functions.bloom import bloom_size
from viewtally.operators import dedup


def test_bloom_sizes():
    assert bloom_size(10) == (128, 7)
    assert bloom_size(150) == (1472, 7)
    assert bloom_size(10000) == (95872, 7)


def sequential_bloom(rows, n, fpp=0.01):
    """Plain loop: test then set, one row at a time, nulls kept once."""
    m, k = bloom_size(n, fpp)
    bits, kept, null_seen = set(), [], False
    for seq, user in sorted(rows, key=lambda r: r[0]):
        if user is None:
            if not null_seen:
                kept.append(seq)
                null_seen = True
            continue
        pos = {int(hashlib.md5(f"{i}:{user}".encode()).hexdigest()[:15], 16) % m
               for i in range(k)}
        if not pos <= bits:
            kept.append(seq)
        bits |= pos
    return sorted(kept)


def test_bloom_keep_equals_loop(spark):
    pv = spark.read.parquet(folder("odd") + "/page_views.parquet").select(
        "seq", "ts", "platform", "user_id")
    rows = [(r["seq"], r["user_id"]) for r in pv.select("seq", "user_id").collect()]
    for n in (10, 1000):
        got = sorted(r["seq"] for r in dedup.bloom_keep(pv, n).collect())
        assert got == sequential_bloom(rows, n)


def test_bloom_is_subset_of_exact(spark):
    pv = spark.read.parquet(folder("sf0.01") + "/page_views.parquet")
    exact = {tuple(r) for r in dedup.dedup_exact_by_user(pv).collect()}
    kept = {tuple(r) for r in dedup.bloom_keep_prediction(pv, 10).collect()}
    assert kept <= exact
    assert len([r for r in kept if r[3] is not None]) <= 128


def test_sharded_bloom_within_error(spark):
    pv = spark.read.parquet(folder("sf0.01") + "/page_views.parquet")
    exact = {tuple(r) for r in dedup.dedup_exact_by_user(pv).collect()}
    kept = [tuple(r) for r in dedup.dedup_bloom_sharded(pv, shards=64).collect()]
    assert set(kept) <= exact
    assert len({r[3] for r in kept}) == len(kept)
    assert len(exact) - len(kept) <= 0.02 * len(exact)


def test_false_drop_report_laws(spark):
    pv = spark.read.parquet(folder("sf0.001") + "/page_views.parquet")
    report = {r["expected_items"]: r for r in dedup.bloom_false_drop_report(pv).collect()}
    users = pv.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert set(report) == {10, 1000, 100000}
    for n, r in report.items():
        assert r["users"] == users
        assert r["kept_users"] <= r["users"]
        assert r["wrongly_dropped"] == r["users"] - r["kept_users"]
    assert report[10]["bits"] == 128 and report[10]["hashes"] == 7
    assert report[10]["kept_users"] <= 128


def test_exact_dedup_keeps_least_seq_with_null_keys(spark):
    rows = [(3, "a", None), (1, "a", None), (2, None, None), (5, None, None),
            (4, "a", "u"), (6, "A", "u")]
    df = spark.createDataFrame(rows, "seq bigint, platform string, user_id string")
    got = sorted(tuple(r) for r in dedup.first_per_key(df, ["platform", "user_id"]).collect())
    assert got == [(1, "a", None), (2, None, None), (4, "a", "u"), (6, "A", "u")]


def test_false_drop_report_matches_keep_rule(spark):
    pv = spark.read.parquet(folder("sf0.01") + "/page_views.parquet")
    report = {r["expected_items"]: r for r in dedup.bloom_false_drop_report(pv).collect()}
    for n in (10, 1000):
        kept = dedup.bloom_keep(pv, n).where(F.col("user_id").isNotNull()).count()
        assert report[n]["kept_users"] == kept


def test_shard_report_laws_when_saturated(spark):
    from viewtally.operators import records
    wire = spark.read.parquet(folder("sf0.01") + "/view_wire.parquet").where(
        F.col("topic") == "web.pageviews.dedup")
    accepted = records.decode_view_payloads(wire, on_error="quarantine")
    users = accepted.select("user_id").distinct().count()
    order = F.struct("ts", "partition", "offset")
    report = dedup.bloom_shard_report(accepted, 10, 4, order).collect()
    assert sum(r["users"] for r in report) == users
    assert all(r["wrongly_dropped"] == r["users"] - r["kept_users"] >= 0 for r in report)
    kept = dedup.bloom_keep(accepted, 10, shards=4, order=order,
                            columns=("partition", "offset", "ts", "platform", "user_id"))
    assert sum(r["kept_users"] for r in report) == kept.count()
    assert sum(r["wrongly_dropped"] for r in report) > 0
