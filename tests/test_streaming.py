"""Streams on small replays: each equals its batch form, across restarts."""

import datetime as dt
import glob
import os
import tempfile
import threading
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import folder, spark_rows
from viewtally.operators import dedup, records, watermark
from viewtally.plans import streams
from viewtally.streaming import dedup as sdedup

T0 = dt.datetime(2024, 1, 1)


def write_batches(spark, root, batches, start=1_600_000_000):
    """One Parquet file per batch of (seq, second, platform, user), stamped in order."""
    for i, rows in enumerate(batches):
        data = [(seq, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(minutes=i + start % 7),
                 p, u) for seq, s, p, u in rows]
        df = spark.createDataFrame(
            data, "seq bigint, ts timestamp, ingested_at timestamp, platform string, "
                  "user_id string")
        path = os.path.join(root, f"b{start + i}")
        df.coalesce(1).write.parquet(path)
        for f in glob.glob(os.path.join(path, "*.parquet")):
            os.utime(f, (start + i, start + i))
    return root


def table_of(spark, root):
    return spark.read.option("recursiveFileLookup", "true").parquet(root)


LATE = [[(1, 1, "p", "1"), (9, 9, "p", "9")], [(25, 25, "p", "25")], [(3, 3, "p", "3")],
        [(4, 4, "p", "4"), (21, 21, "p", "21")], [(100, 100, "p", "100")]]


def test_watermarked_stream_equals_batch_form(spark):
    root = tempfile.mkdtemp(prefix="wm-")
    src = write_batches(spark, os.path.join(root, "in"), LATE)
    got = streams.watermarked_rollup_job(spark, src, run=os.path.join(root, "run"))
    rows = spark_rows(got, ["window_start", "views", "user_ids"])
    assert rows == [(T0, 3, ("1", "3", "9")), (T0 + dt.timedelta(seconds=20), 2, ("21", "25"))]
    batch = watermark.watermarked_rollup(table_of(spark, src))
    assert spark_rows(batch) == spark_rows(got)
    dropped = spark.read.parquet(os.path.join(root, "run", "dropped_per_batch"))
    assert dropped.agg(F.sum("rows")).first()[0] >= 1
    late = streams.late_rows_job(spark, src, run=os.path.join(root, "late"))
    assert [r["seq"] for r in late.collect()] == [4]
    expected_late = watermark.late_rows_dropped(table_of(spark, src))
    assert spark_rows(expected_late) == spark_rows(late)


def test_exact_dedup_stream_restart(spark):
    root = tempfile.mkdtemp(prefix="dd-")
    first = [[(5, 1, "a", "u"), (2, 2, "a", "u"), (3, 3, None, None)],
             [(1, 4, "a", "u"), (4, 5, None, None), (6, 6, "b", "u")]]
    second = [[(7, 7, "b", "u"), (9, 8, "c", None), (8, 9, "c", None)]]
    src = os.path.join(root, "in")
    run = os.path.join(root, "run")
    write_batches(spark, src, first, start=1_600_000_000)
    one = {tuple(r) for r in streams.view_dedup_job(spark, src, run=run).collect()}
    write_batches(spark, src, second, start=1_600_000_100)
    both = streams.view_dedup_job(spark, src, run=run)
    got = sorted(((r["seq"], r["platform"], r["user_id"]) for r in both.collect()), key=repr)
    assert got == sorted([(2, "a", "u"), (3, None, None), (6, "b", "u"), (8, "c", None)], key=repr)
    assert len(one) == 3
    expected = dedup.first_per_key(table_of(spark, src), ["platform", "user_id"],
                                   F.struct("ingested_at", "seq"),
                                   ["seq", "ts", "platform", "user_id"])
    assert spark_rows(expected) == spark_rows(both)


def test_bloom_stream_equals_prediction(spark):
    pv = spark.read.parquet(folder("sf0.001") + "/page_views.parquet")
    root = tempfile.mkdtemp(prefix="bl-")
    src = os.path.join(root, "in")
    cut = pv.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    pv.where(F.col("ingested_at") <= cut).coalesce(1).write.parquet(os.path.join(src, "a"))
    pv.where(F.col("ingested_at") > cut).coalesce(1).write.parquet(os.path.join(src, "b"))
    for i, part in enumerate(("a", "b")):
        for f in glob.glob(os.path.join(src, part, "*.parquet")):
            os.utime(f, (1_600_000_000 + i, 1_600_000_000 + i))
    for n in (10, 100000):
        got = streams.view_bloom_dedup_job(spark, src, expected_items=n,
                                           run=os.path.join(root, f"run{n}"))
        expected = dedup.bloom_keep(pv, n, order=F.struct("ingested_at", "seq"))
        assert spark_rows(got) == spark_rows(expected)


def test_a_filter_is_handed_few_rows(spark):
    """Of 20,000 made-up keys only those that touch one of 100 bits first are held, and they set the same bits."""
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"seq": rng.permutation(20_000), "_null": False, "_bit0": rng.integers(0, 100, 20_000),
                         "_bit1": rng.integers(0, 100, 20_000)})
    kept = sdedup.first_touches((rows[i::40] for i in range(40)), ["seq"], 100)
    ordered = rows.sort_values("seq")
    bits = np.zeros(100, bool)
    expected = ordered[sdedup.bloom_keep_batch(bits, ordered[["_bit0", "_bit1"]].to_numpy())]
    assert sorted(kept["seq"]) == sorted(expected["seq"]) and len(kept) <= 100
    assert set(kept[["_bit0", "_bit1"]].to_numpy().ravel()) == set(np.flatnonzero(bits))


def test_tasks_hold_one_row_per_key(monkeypatch, spark):
    """A made-up table of 5 keys, null among them, in 200 batches: rows are reduced as they come."""
    monkeypatch.setattr(sdedup, "HELD_ROWS", 50)
    most, least_rows = [], sdedup._least_rows
    monkeypatch.setattr(sdedup, "_least_rows", lambda t, *a: most.append(len(t)) or least_rows(t, *a))
    rows = [pa.record_batch([pa.array([(i * 7 + j) % 2000 for j in range(10)]), pa.array([None, "a", "b", "c", "d"] * 2)],
                            ["seq", "user_id"]) for i in range(200)]
    found = pa.Table.from_batches(sdedup.reduced_rows(iter(rows), ["user_id"], ["seq"])).to_pylist()
    expected = {}
    for row in (r for batch in rows for r in batch.to_pylist()):
        expected[row["user_id"]] = min(row["seq"], expected.get(row["user_id"], 9999))
    assert {r["user_id"]: r["seq"] for r in found} == expected and len(found) == 5 and max(most) <= 65


def test_wall_clock_windows_fire_without_input(spark):
    from viewtally.operators import records
    from viewtally.sources.tables import read_view_wire
    path = folder("sf0.001")
    got = streams.wall_clock_rollup_job(spark, path)
    accepted = records.decode_view_payloads(read_view_wire(spark, path, "web.pageviews"),
                                            "quarantine")
    rows = got.collect()
    assert sum(r["views"] for r in rows) == accepted.count()
    for r in rows:
        assert (r["window_end"] - r["window_start"]).total_seconds() == 10
    users = {(r["platform"], u) for r in rows for u in r["user_ids"]}
    expected = {(r["platform"], r["user_id"]) for r in accepted.collect() if r["user_id"] is not None}
    assert users == expected


def test_landed_file_stream_reads_lines(spark):
    from viewtally.sources.streams import landed_file_stream
    root = tempfile.mkdtemp(prefix="jl-")
    src = os.path.join(root, "drop")
    os.makedirs(src)
    # Made-up delivered files: a byte-order mark, CRLF endings and a blank line.
    with open(os.path.join(src, "a.jsonl"), "w", encoding="utf-8", newline="") as fh:
        fh.write('\ufeff{"platform":"ios","userId":"1"}\r\n\r\n{"platform":"web"}\r\n')
    with open(os.path.join(src, "b.jsonl"), "w", encoding="utf-8", newline="") as fh:
        fh.write('{"userId":"2"}\nnot json')
    lines = landed_file_stream(spark, src)
    q = (lines.writeStream.format("memory").queryName("landed_probe")
         .option("checkpointLocation", os.path.join(root, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["line"])
                 for r in spark.sql("SELECT * FROM landed_probe").collect())
    assert got == [("a.jsonl", 1, '\ufeff{"platform":"ios","userId":"1"}\r'), ("a.jsonl", 2, "\r"),
                   ("a.jsonl", 3, '{"platform":"web"}\r'), ("b.jsonl", 1, '{"userId":"2"}'),
                   ("b.jsonl", 2, "not json")]
    from viewtally.operators import records
    decoded = records.classify_landed_lines(spark.sql("SELECT * FROM landed_probe"))
    outcomes = sorted((os.path.basename(r["file_path"]), r["line_no"], r["outcome"])
                      for r in decoded.collect())
    assert outcomes == [("a.jsonl", 1, "accepted"), ("a.jsonl", 2, "blank"),
                        ("a.jsonl", 3, "accepted"), ("b.jsonl", 1, "accepted"),
                        ("b.jsonl", 2, "malformed")]


def test_watermarked_stream_resumes(spark):
    root = tempfile.mkdtemp(prefix="wmr-")
    src = os.path.join(root, "in")
    run = os.path.join(root, "run")
    write_batches(spark, src, LATE[:3], start=1_600_000_000)
    streams.watermarked_rollup_job(spark, src, run=run)
    streams.late_rows_job(spark, src, run=os.path.join(root, "late"))
    # Later landings arrive after the stop, with later file times.
    for i, rows in enumerate(LATE[3:]):
        data = [(seq, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(minutes=10 + i), p, u)
                for seq, s, p, u in rows]
        path = os.path.join(src, f"c{i}")
        spark.createDataFrame(data, "seq bigint, ts timestamp, ingested_at timestamp, "
                                    "platform string, user_id string").coalesce(1).write.parquet(path)
        for f in glob.glob(os.path.join(path, "*.parquet")):
            os.utime(f, (1_600_000_100 + i, 1_600_000_100 + i))
    resumed = streams.watermarked_rollup_job(spark, src, run=run)
    rows = spark_rows(resumed, ["window_start", "views", "user_ids"])
    assert rows == [(T0, 3, ("1", "3", "9")), (T0 + dt.timedelta(seconds=20), 2, ("21", "25"))]
    late = streams.late_rows_job(spark, src, run=os.path.join(root, "late"))
    assert [r["seq"] for r in late.collect()] == [4]


def test_stream_settings_leave_session_unchanged(spark):
    from viewtally.streaming.runner import session_settings, stream_settings
    before = spark.conf.get("spark.sql.shuffle.partitions")
    settings = stream_settings(spark, 3)
    with session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_rollup_stream_counts_every_record_of_many_files(spark):
    from viewtally.operators import records, rollup
    from viewtally.sources.tables import read_view_wire
    path = folder("sf0.001")
    wire = read_view_wire(spark, path)
    expected = spark_rows(rollup.skew_safe_rollup(records.decode_view_payloads(
        read_view_wire(spark, path, "web.pageviews"), "quarantine")))
    root = tempfile.mkdtemp(prefix="rr-")
    # Rows in no order of time, over more files than two micro-batches take; half land after the first run.
    wire.where("xxhash64(offset) % 2 = 0").repartition(20, F.xxhash64("offset")).write.parquet(f"{root}/wire")
    job = lambda **more: streams.skew_safe_rollup_job(spark, [(f"{root}/wire", None)], run=f"{root}/run",
                                                      max_files=7, **more)
    first = job().agg(F.sum("views")).first()[0]
    wire.where("xxhash64(offset) % 2 <> 0").repartition(20, F.xxhash64("offset")).write.mode("append").parquet(f"{root}/wire")
    assert 0 < first < sum(r[3] for r in expected)
    assert spark_rows(job()) == expected
    assert spark_rows(job(merge=False).groupBy("platform").agg(F.sum("views"))) == spark_rows(
        job().groupBy("platform").agg(F.sum("views")))


def test_delivered_files_rollup_end_to_end(spark):
    from viewtally.operators import records, rollup
    from viewtally.sources.streams import landed_file_stream
    from viewtally.streaming import rollup as srollup
    from viewtally.streaming.runner import read_sink, run_to_end
    root = tempfile.mkdtemp(prefix="drop-")
    drop = os.path.join(root, "drop")
    os.makedirs(drop)
    # Made-up delivered files; the last one is a heartbeat holding one blank line.
    files = [("a.jsonl", 1_700_000_003, '{"platform":"ios","userId":"1"}\n{"platform":"ios","userId":"2"}\n'),
             ("b.jsonl", 1_700_000_007, '{"userId":"3"}\nbroken\n{"platform":"ios","userId":"1"}\n'),
             ("c.jsonl", 1_700_000_015, '\ufeff{"platform":"web","userId":"4"}\r\n'),
             ("z.jsonl", 4_000_000_000, "\n")]
    for name, mtime, text in files:
        with open(os.path.join(drop, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        os.utime(os.path.join(drop, name), (mtime, mtime))
    lines = landed_file_stream(spark, drop)
    out = srollup.landed_file_rollup_stream(lines)
    run = os.path.join(root, "run")
    run_to_end(out, run, "rollup")
    got = spark_rows(read_sink(spark, run, "rollup", out.schema),
                     ["window_start", "platform", "views", "user_ids"])
    w = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got == sorted([(w, "ios", 3, ("1", "2")), (w, None, 1, ("3",)),
                          (w + dt.timedelta(seconds=10), "web", 1, ("4",))], key=repr)


def test_bloom_job_equals_batch_prediction(spark):
    from viewtally.operators import records
    from viewtally.sources.tables import read_view_wire
    path = folder("sf0.01")
    accepted = records.decode_view_payloads(read_view_wire(spark, path, "web.pageviews.dedup"),
                                            "quarantine")
    n = accepted.agg(F.count_distinct("user_id")).first()[0]
    for shards, items in ((8, n), (4, 10)):
        got = streams.bloom_dedup_job(spark, path, shards=shards, expected_items=items)
        expected = dedup.bloom_keep(accepted, items, shards=shards,
                                    order=F.struct("ts", "partition", "offset"),
                                    columns=("partition", "offset", "ts", "platform", "user_id"))
        assert spark_rows(got) == spark_rows(expected)


def test_exact_stream_dedup_with_a_hot_key(spark):
    from viewtally.sources.streams import page_view_stream
    from viewtally.streaming.dedup import exact_dedup_stream
    from viewtally.streaming.runner import read_sink, run_to_end
    root = tempfile.mkdtemp(prefix="hot-")
    src = os.path.join(root, "in")
    # Made-up batch: one key holds 400 of 1000 rows, spread over four files read together.
    rows = [(seq, "android", "hot" if seq % 5 < 2 else f"u{seq}") for seq in range(1000)]
    rows = sorted(rows, key=lambda r: -r[0])
    for i in range(4):
        part = rows[i::4]
        data = [(seq, T0, T0, p, u) for seq, p, u in part]
        spark.createDataFrame(data, "seq bigint, ts timestamp, ingested_at timestamp, "
                                    "platform string, user_id string") \
            .repartition(3).write.parquet(os.path.join(src, f"f{i}"))
    views = page_view_stream(spark, src, max_files=None, recursive=True)
    passed = exact_dedup_stream(views, ["platform", "user_id"], ["ingested_at", "seq"],
                                ["seq", "platform", "user_id"], partitions=4)
    run_to_end(passed, os.path.join(root, "run"), "out")
    got = {r["user_id"]: r["seq"] for r in read_sink(spark, os.path.join(root, "run"), "out",
                                                     passed.schema).collect()}
    assert got["hot"] == 0
    assert len(got) == 1 + 600


@pytest.mark.parametrize("job", [streams.exact_dedup_job, streams.bloom_dedup_job])
def test_first_records_do_not_depend_on_files(spark, tmp_path, job):
    path = folder("sf0.001")
    wire = spark.read.parquet(f"{path}/view_wire.parquet")
    accepted = records.decode_view_payloads(wire.where("topic = 'web.pageviews.dedup'"), "quarantine")
    users = accepted.agg(F.count_distinct("user_id")).first()[0]
    order, columns = F.struct("ts", "partition", "offset"), ("partition", "offset", "ts", "platform", "user_id")
    if job is streams.exact_dedup_job:
        more, expected = {}, dedup.first_per_key(accepted, ["platform", "user_id"], order, list(columns))
    else:
        more = {"expected_items": users}
        expected = dedup.bloom_keep(accepted, users, shards=8, order=order, columns=columns)
    expected = spark_rows(expected)
    assert spark_rows(job(spark, path, **more)) == expected
    # Files in no order of time, three micro-batches; half of them land after the first run.
    table = str(tmp_path / "view_wire.parquet")
    wire.where("xxhash64(offset) % 2 = 0").repartition(75, F.xxhash64("offset")).write.parquet(table)
    first = job(spark, str(tmp_path), run=str(tmp_path / "run"), **more).count()
    wire.where("xxhash64(offset) % 2 <> 0").repartition(75, F.xxhash64("offset")).write.mode("append").parquet(table)
    assert 0 < first < len(expected)
    assert spark_rows(job(spark, str(tmp_path), run=str(tmp_path / "run"), **more)) == expected


def test_table_streams_alike_as_file_and_as_folder(spark, tmp_path):
    path = folder("sf0.001")
    spark.read.parquet(f"{path}/view_wire.parquet").repartition(70).write.parquet(f"{tmp_path}/view_wire.parquet")
    one, many = streams.exact_dedup_job(spark, path), streams.exact_dedup_job(spark, str(tmp_path))
    assert one.count() > 0 and spark_rows(one) == spark_rows(many)


def test_topic_options():
    assert streams.topic_options("kafka", {"subscribe": "web.pageviews"}) == {
        "startingOffsets": "earliest", "subscribe": "web.pageviews"}
    assert streams.topic_options("kafka", {"startingOffsets": "latest"}) == {"startingOffsets": "latest"}
    assert streams.topic_options("parquet", None) is None
