"""Payload decoding, quarantine, encoding and rendering against a plain-Python reading
of the rules, over the given wire records and lines and edge cases built here."""

import json
import re

from pyspark.sql import functions as F

from tests.conftest import folder
from viewtally.operators import records

BLANK = re.compile(r"[ \t\r\n]*")
NULL = re.compile(r"[ \t\r\n]*null[ \t\r\n]*")


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return repr(v) if isinstance(v, float) else str(v)


def decode_by_rules(raw, is_text=False):
    """(outcome, platform, user_id) of one payload by the written rules."""
    if raw is None:
        return ("tombstone", None, None)
    if is_text:
        s = raw
    else:
        try:
            s = bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return ("invalid_utf8", None, None)
    if BLANK.fullmatch(s):
        return ("empty", None, None)
    if NULL.fullmatch(s):
        return ("null_payload", None, None)

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(s, parse_constant=no_constants)
    except ValueError:
        return ("malformed", None, None)
    if not isinstance(obj, dict):
        return ("not_object", None, None)
    if any(k not in ("platform", "userId") for k in obj):
        return ("unknown_field", None, None)
    if any(isinstance(v, (dict, list)) for v in obj.values()):
        return ("bad_type", None, None)
    return ("accepted", _text(obj.get("platform")), _text(obj.get("userId")))


def test_wire_decoding_matches_rules(spark):
    for where in ("sf0.01", "odd"):
        wire = spark.read.parquet(folder(where) + "/view_wire.parquet")
        got = {(r["topic"], r["partition"], r["offset"]): (r["outcome"], r["platform"], r["user_id"])
               for r in records.classify_wire(wire).collect()}
        raw = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in wire.collect()}
        for key, value in raw.items():
            assert got[key] == decode_by_rules(value), (key, value)


def test_edge_payloads(spark):
    # Made-up payloads covering each outcome.
    cases = [b'{"platform":"a","userId":"1"}', b'{"platform":"a"}', b"{}",
             b'{"platform":"a","userId":7}', b'{"platform":"a","userId":12.50}', None, b"null",
             b" null ", b"", b"  ", b'{"platform":', b"{'platform':'a','userId':'1'}",
             b'[{"platform":"a","userId":"1"}]', b'{"platform":"a","userId":"1","x":1}',
             b'{"Platform":"a","userId":"1"}', b'{"platform":{"a":1},"userId":"1"}',
             b'\xff\xfe{"platform":"a"}', b'{"platform":"a"} trailing', b'"text"',
             b'{"userId":true}', b'{"userId":[1]}', b'{"platform":"a\\u00e9\\n"}']
    df = spark.createDataFrame([(i, "t", 0, i, v) for i, v in enumerate(cases)],
                               "k int, topic string, partition int, offset bigint, value binary")
    got = {r["k"]: (r["outcome"], r["platform"], r["user_id"])
           for r in records.classify_wire(df).collect()}
    for i, v in enumerate(cases):
        assert got[i] == decode_by_rules(v), v


def test_decode_fail_mode_raises(spark):
    df = spark.createDataFrame([("t", 0, 1, b"{")],
                               "topic string, partition int, offset bigint, value binary") \
        .withColumn("timestamp", F.current_timestamp())
    try:
        records.decode_view_payloads(df, on_error="fail").collect()
    except Exception as err:
        assert "rejected payload" in str(err)
    else:
        raise AssertionError("a rejected payload must fail the job")


def test_partition_law(spark):
    wire = spark.read.parquet(folder("sf0.01") + "/view_wire.parquet")
    accepted = records.decode_view_payloads(wire, on_error="quarantine").count()
    rejects = records.quarantine_bad_payloads(wire).count()
    skipped = wire.where(F.col("value").isNull()).count() + \
        wire.where(F.col("value").cast("string").rlike(r"^[ \t\r\n]*null[ \t\r\n]*$")).count()
    assert accepted + rejects + skipped == wire.count()
    report = records.payload_quality_report(wire).groupBy("topic").agg(
        F.sum("share").alias("s"), F.sum("records").alias("n")).collect()
    totals = {r["topic"]: r["c"] for r in wire.groupBy("topic").agg(F.count("*").alias("c")).collect()}
    for r in report:
        assert abs(r["s"] - 1.0) < 1e-9 and r["n"] == totals[r["topic"]]


def line_by_rules(line, line_no):
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if BLANK.fullmatch(line):
        return ("blank", None, None)
    return decode_by_rules(line, is_text=True)


def test_landed_lines_match_rules(spark):
    lines = spark.read.parquet(folder("sf0.01") + "/landed_lines.parquet")
    got = {(r["file_path"], r["line_no"]): (r["outcome"], r["platform"], r["user_id"])
           for r in records.classify_landed_lines(lines).collect()}
    for r in lines.collect():
        assert got[(r["file_path"], r["line_no"])] == line_by_rules(r["line"], r["line_no"])


def test_encode_round_trip_and_escapes(spark):
    pv = spark.read.parquet(folder("odd") + "/page_views.parquet")
    # Made-up values with every escape class.
    extra = spark.createDataFrame(
        [(-1, 'q"b\\s\b\f\n\r\t\x01\x1fé ', None), (-2, None, "x")],
        "seq bigint, platform string, user_id string")
    views = pv.select("seq", "platform", "user_id").unionByName(extra)
    encoded = records.publish_records(views).withColumnRenamed("value", "value") \
        .select("seq", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                F.col("seq").alias("offset"))
    back = {r["seq"]: (r["outcome"], r["platform"], r["user_id"])
            for r in records.classify_wire(encoded).collect()}
    for r in views.collect():
        assert back[r["seq"]] == ("accepted", r["platform"], r["user_id"])
    text = {r["seq"]: r["payload"] for r in records.encode_view_payloads(extra).collect()}
    assert text[-1] == ('{"platform":"q\\"b\\\\s\\b\\f\\n\\r\\t\\u0001\\u001fé ",'
                        '"userId":null}')
    assert text[-2] == '{"platform":null,"userId":"x"}'


def test_render_line(spark):
    df = spark.createDataFrame([(1, "ios", None)], "seq bigint, platform string, user_id string")
    assert records.render_view_lines(df).first()["line"] == "PageView{platform='ios', userId='null'}"


def test_global_rank_equals_single_window(spark):
    from pyspark.sql import Window
    wire = spark.read.parquet(folder("sf0.01") + "/view_wire.parquet").select(
        "topic", "partition", "offset", "timestamp")
    order = ["timestamp", "partition", "offset"]
    got = {(r["topic"], r["partition"], r["offset"]): r["seq"]
           for r in records.global_row_number(wire, order, partitions=7).collect()}
    brute = wire.withColumn("seq", F.row_number().over(Window.orderBy(*order)))
    expected = {(r["topic"], r["partition"], r["offset"]): r["seq"] for r in brute.collect()}
    assert got == expected


def test_wire_to_canonical_ranks_all_records(spark):
    from pyspark.sql import Window
    wire = spark.read.parquet(folder("odd") + "/view_wire.parquet")
    got = records.wire_to_canonical(wire, "web.pageviews")
    topic = wire.where(F.col("topic") == "web.pageviews")
    ranked = topic.withColumn("seq", F.row_number().over(
        Window.orderBy("timestamp", "partition", "offset")))
    accepted = records.classify_wire(ranked).where(F.col("outcome") == "accepted").select(
        "seq", F.col("timestamp").alias("ts"), "platform", "user_id")
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted(map(tuple, accepted.collect()), key=repr)


def test_quality_report_counts_by_rules(spark):
    from collections import Counter
    wire = spark.read.parquet(folder("odd") + "/view_wire.parquet")
    expected = Counter((r["topic"], decode_by_rules(r["value"])[0])
                       for r in wire.select("topic", "value").collect())
    got = {(r["topic"], r["outcome"]): r["records"]
           for r in records.payload_quality_report(wire).collect()}
    assert got == dict(expected)


def test_text_after_the_payload_is_malformed(spark):
    from viewtally.functions.payload import classify_payload_text
    # Made-up corrupt payloads: each closes what a parser may have wrapped around it.
    bad = ['{"platform":"a"}]', '{"platform":"a"}] junk', '{"platform":"a"}],[1', "null]", '{"platform":"a"}}',
           '{"platform":"a"}} junk', '{"platform":"a"}]}', '{"platform":"a"}}]', '{"platform":"a"},"b":{"c":1}']
    good = ['{"platform":"a]"}', '{"platform":"]}"}']
    rows = classify_payload_text(spark.createDataFrame([(t,) for t in bad + good], "t string"), "t").collect()
    assert [r.outcome for r in rows] == ["malformed"] * len(bad) + ["accepted"] * len(good)


def test_numbers_keep_their_digits(spark):
    from decimal import Decimal
    from viewtally.functions.payload import classify_payload_text
    numbers = ["7", "12.50", "100.0", "1e5", "-1E+2", "1.5e-3", "0e0", "1.0e1", "20e-1", "9" * 40, "0." + "12" * 30, "1e300"]
    texts = [(n, f'{{"platform" : {n} , "userId":"\\"platform\\":3e1"}}') for n in numbers]
    rows = classify_payload_text(spark.createDataFrame(texts, "number string, text string"), "text").collect()
    for row in rows:
        plain = f"{Decimal(row.number):f}"
        plain = plain.rstrip("0").rstrip(".") if "." in plain else plain
        assert (row.platform, row.user_id) == (plain or "0", '"platform":3e1')
