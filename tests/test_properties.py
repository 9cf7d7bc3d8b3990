"""Property tests on generated rows: codec round trip, salting, windows, Bloom rule."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_dedup import sequential_bloom
from viewtally.functions import salt as salting
from viewtally.functions.windows import tumbling_window_assign
from viewtally.operators import dedup, records

# Text with control characters, quotes, backslashes, '@', digits and non-ASCII,
# but no surrogates (they cannot be stored as UTF-8).
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
SETTINGS = settings(max_examples=8, deadline=None)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)),
                min_size=1, max_size=40))
def test_encode_decode_round_trip(spark, pairs):
    rows = [(i, p, u) for i, (p, u) in enumerate(pairs)]
    views = spark.createDataFrame(rows, "seq bigint, platform string, user_id string")
    wire = records.publish_records(views).select(
        "seq", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("seq").alias("offset"))
    back = {r["seq"]: (r["outcome"], r["platform"], r["user_id"])
            for r in records.classify_wire(wire).collect()}
    assert back == {i: ("accepted", p, u) for i, p, u in rows}


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT, st.from_regex(r"[a-z@]{1,5}@[0-9]{1,3}", fullmatch=True)),
                min_size=1, max_size=40))
def test_unsalt_inverts_salt(spark, platforms):
    rows = [(i, p, str(i % 7)) for i, p in enumerate(platforms)]
    views = spark.createDataFrame(rows, "seq bigint, platform string, user_id string")
    out = salting.unsalt_platform_key(salting.salt_platform_key(views, buckets=20)).collect()
    for r in out:
        assert r["platform_out"] == ("null" if r["platform"] is None else r["platform"])


@SETTINGS
@given(st.lists(st.integers(min_value=-10**13, max_value=10**13), min_size=1, max_size=40),
       st.sampled_from(["10 seconds", "1 minute", "1 hour", "1 day"]))
def test_window_floor(spark, micros, size):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(micros)], "seq bigint, us bigint") \
        .select("seq", F.timestamp_micros("us").alias("ts"))
    step = {"10 seconds": 10, "1 minute": 60, "1 hour": 3600, "1 day": 86400}[size] * 10**6
    epoch = dt.datetime(1970, 1, 1)
    for r in tumbling_window_assign(df, size).collect():
        us = micros[r["seq"]]
        assert r["window_start"] == epoch + dt.timedelta(microseconds=us - us % step)
        assert r["window_end"] - r["window_start"] == dt.timedelta(microseconds=step)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from([f"u{i}" for i in range(60)])),
                min_size=1, max_size=80),
       st.sampled_from([3, 10, 50]))
def test_bloom_rule_equals_loop(spark, users, n):
    rows = [(seq, u) for seq, u in enumerate(users)]
    df = spark.createDataFrame([(s, dt.datetime(2024, 1, 1), "p", u) for s, u in rows],
                               "seq bigint, ts timestamp, platform string, user_id string")
    got = sorted(r["seq"] for r in dedup.bloom_keep(df, n).collect())
    assert got == sequential_bloom(rows, n)
