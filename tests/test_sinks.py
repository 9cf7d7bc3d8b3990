"""Jobs that write: decoded tables with quarantine, published records, text lines."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import folder
from viewtally.operators import records
from viewtally.plans import jobs


def test_decode_job_with_quarantine(spark):
    root = tempfile.mkdtemp(prefix="dec-")
    path = folder("sf0.001")
    jobs.decode_view_payloads_job(spark, path, os.path.join(root, "out"),
                                  os.path.join(root, "rejects"))
    out = spark.read.parquet(os.path.join(root, "out"))
    rejects = spark.read.parquet(os.path.join(root, "rejects"))
    assert out.count() == jobs.decode_view_payloads(spark, path).count()
    assert rejects.count() == jobs.quarantine_bad_payloads(spark, path).count()
    assert set(r["reason"] for r in rejects.select("reason").distinct().collect()) <= \
        set(records.REJECT_REASONS)


def test_decode_job_fails_without_quarantine(spark):
    root = tempfile.mkdtemp(prefix="decf-")
    try:
        jobs.decode_view_payloads_job(spark, folder("sf0.001"), os.path.join(root, "out"))
    except Exception as err:
        assert "rejected payload" in str(err)
    else:
        raise AssertionError("rejects must fail the job without a quarantine")


def test_landed_job_with_quarantine(spark):
    root = tempfile.mkdtemp(prefix="land-")
    path = folder("sf0.01")
    jobs.decode_landed_lines_job(spark, path, os.path.join(root, "out"),
                                 os.path.join(root, "rejects"))
    assert spark.read.parquet(os.path.join(root, "out")).count() == \
        jobs.decode_landed_lines(spark, path).count()
    assert spark.read.parquet(os.path.join(root, "rejects")).where(
        F.col("line_no").isNull()).count() == 0


def test_publish_keeps_keys_together(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    path = folder("odd")
    jobs.publish_page_views_job(spark, path, root)
    published = spark.read.parquet(root)
    assert published.count() == spark.read.parquet(path + "/page_views.parquet").count()
    spread = published.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count_distinct("partition").alias("n"))
    assert spread.where(F.col("n") > 1).count() == 0
    assert published.select("partition").distinct().count() <= 12
    wire = published.select("value", "topic", "partition", F.col("seq").alias("offset"), "seq")
    back = records.classify_wire(wire).join(
        spark.read.parquet(path + "/page_views.parquet").select("seq", F.col("platform").alias("p"),
                                                                 F.col("user_id").alias("u")),
        "seq")
    assert back.where((F.col("outcome") != "accepted") | ~F.col("platform").eqNullSafe(F.col("p"))
                      | ~F.col("user_id").eqNullSafe(F.col("u"))).count() == 0


def test_render_job_single_writer(spark):
    root = tempfile.mkdtemp(prefix="txt-")
    target = os.path.join(root, "lines")
    jobs.render_view_lines_job(spark, folder("sf0.001"), target, single_writer=True)
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1
    assert spark.read.text(target).count() == \
        spark.read.parquet(folder("sf0.001") + "/page_views.parquet").count()


def test_publish_stream_to_folder(spark):
    from viewtally.sources.sinks import publish_stream
    from viewtally.sources.streams import page_view_stream
    root = tempfile.mkdtemp(prefix="pubs-")
    views = page_view_stream(spark, folder("sf0.001"), glob="page_views.parquet")
    query = publish_stream(records.publish_records(views), os.path.join(root, "out"),
                           "web.pageviews", os.path.join(root, "ck"), available_now=True)
    query.awaitTermination()
    published = spark.read.parquet(os.path.join(root, "out"))
    assert published.count() == spark.read.parquet(folder("sf0.001") + "/page_views.parquet").count()
    spread = published.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count_distinct("partition").alias("n"))
    assert spread.where(F.col("n") > 1).count() == 0


def test_spread_only_when_scan_is_narrow(spark):
    from viewtally.sources.tables import spread
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4) is wide


def test_topic_partition_rule(spark):
    from viewtally.sources.sinks import topic_partition
    # Made-up keyed and keyless records.
    df = spark.createDataFrame([(b"u1", b"a"), (b"u1", b"b"), (None, b"c"), (None, b"c")],
                               "key binary, value binary")
    parts = [r["p"] for r in df.select(topic_partition("key", 12).alias("p")).collect()]
    assert all(0 <= p < 12 for p in parts)
    assert parts[0] == parts[1] and parts[2] == parts[3]
