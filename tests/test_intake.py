"""Files and topic records taken in once each, and visits worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import folder, spark_rows
from viewtally.operators.audience import user_visits
from viewtally.plans import jobs, streams

T0 = dt.datetime(2024, 1, 1)


def test_visit_ends_after_more_than_the_idle_time(spark):
    minutes = [(1, 0, "web"), (2, 30, "ios"), (2, 30, "ios"), (3, 61, None), (4, 62, None)]
    views = spark.createDataFrame([(s, T0 + dt.timedelta(minutes=m), p, "u") for s, m, p in minutes],
                                  "seq long, ts timestamp, platform string, user_id string")
    at = lambda m: T0 + dt.timedelta(minutes=m)
    assert sorted(map(tuple, user_visits(views).collect())) == [
        ("u", at(0), at(30), 2, ["ios", "web"]), ("u", at(61), at(62), 2, [])]


def test_file_delivered_twice_counts_once(spark, tmp_path):
    # Made-up delivered lines: b repeats a, c shares one line with it.
    lines = [("b", 5, 1, '{"platform":"web"}'), ("b", 5, 2, "broken"), ("a", 3, 1, '{"platform":"web"}'),
             ("a", 3, 2, "broken"), ("c", 1, 1, '{"platform":"web"}'), ("c", 1, 2, "")]
    spark.createDataFrame([(p, T0 + dt.timedelta(minutes=m), n, x) for p, m, n, x in lines],
                          "file_path string, modified_at timestamp, line_no int, line string") \
        .write.parquet(f"{tmp_path}/landed_lines.parquet")
    got = jobs.file_intake_job(spark, str(tmp_path), f"{tmp_path}/run").drop("modified_at")
    assert sorted(map(tuple, got.collect())) == [
        ("a", 2, 1, 1, 0, None), ("b", 2, 1, 1, 0, "a"), ("c", 2, 1, 0, 1, None)]
    stored = spark.read.parquet(f"{tmp_path}/run/views").select("file_path", "line_no")
    assert sorted(map(tuple, stored.collect())) == [("a", 1), ("c", 1)]
    assert spark.read.parquet(f"{tmp_path}/run/rejects").count() == 2


def test_archive_keeps_each_record_once_across_a_restart(spark, tmp_path):
    wire = spark.read.parquet(folder("sf0.001") + "/view_wire.parquet")
    target = f"{tmp_path}/view_wire.parquet"
    wire.where("offset % 2 = 0").repartition(3).write.parquet(target)
    streams.topic_archive_job(spark, str(tmp_path), f"{tmp_path}/run")
    wire.where("offset % 2 <> 0").repartition(3).write.mode("append").parquet(target)
    got = streams.topic_archive_job(spark, str(tmp_path), f"{tmp_path}/run")
    expected = wire.groupBy("topic", "partition", F.to_date("timestamp").alias("day")).agg(
        F.count("*"), F.count_if(F.col("value").isNull()), F.coalesce(F.sum(F.length("value")), F.lit(0)),
        F.min("offset"), F.max("offset"))
    assert spark_rows(got) == spark_rows(expected)
    archive = spark.read.parquet(f"{tmp_path}/run/archive").select(wire.columns)
    assert spark_rows(archive) == spark_rows(wire)
