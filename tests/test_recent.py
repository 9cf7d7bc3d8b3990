"""Jobs that keep small stores between runs: recent users, user summaries, published days; and salting by heat."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import duck, folder, spark_rows
from viewtally.operators import records, rollup
from viewtally.plans import jobs, streams
from viewtally.sources.tables import DEDUP_TOPIC, read_page_views, read_view_wire
from viewtally.streaming import recent


def test_views_pass_after_a_day_without_the_user(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recent, "MERGE_EVERY", 2)
    path = folder("sf0.001")
    accepted = records.decode_view_payloads(read_view_wire(spark, path, DEDUP_TOPIC), "quarantine")
    last, passes, open_ = {}, set(), set()
    for r in accepted.orderBy("ts", "partition", "offset").collect():
        away = r.ts - last[r.user_id] if r.user_id in last else dt.timedelta(days=99)
        if away > dt.timedelta(hours=24):
            (passes if away > dt.timedelta(hours=30) else open_).add((r.partition, r.offset))
        last[r.user_id] = r.ts
    assert len(open_) > 0 and len(passes) > 100
    wire = read_view_wire(spark, path)
    cuts = ["1960-01-01", "2026-03-03", "2026-03-03 18:00", "2026-03-04 12:00", "2030-01-01"]
    for low, high in zip(cuts, cuts[1:]):
        (wire.where(f"timestamp >= '{low}' AND timestamp < '{high}'").repartition(3)
         .write.mode("append").parquet(str(tmp_path / "view_wire.parquet")))
        got = streams.recent_dedup_job(spark, str(tmp_path), run=str(tmp_path / "run"))
    kept = [(r.partition, r.offset) for r in got.collect()]
    assert len(kept) == len(set(kept)) and passes <= set(kept) <= passes | open_
    assert spark_rows(streams.recent_dedup_job(spark, path), ["partition", "offset"]) == sorted(passes | open_, key=repr)


def test_repeated_publishing_adds_nothing(spark, tmp_path):
    path, day = folder("odd"), dt.date(2026, 3, 3)
    landed = read_page_views(spark, path).where("date(ingested_at) = '2026-03-03'")
    # A run that broke off had published every third view.
    from viewtally.sources.sinks import publish
    publish(records.publish_records(landed.dropDuplicates(["seq"]).where("seq % 3 = 0")).withColumn("run_day", F.lit(day)),
            str(tmp_path / "topic"), "web.pageviews")
    there = streams.published_views(spark, str(tmp_path)).count()
    reports = [streams.publish_landed_day(spark, path, str(tmp_path), day).collect() for _ in range(2)]
    n = landed.select("seq").distinct().count()
    assert reports[0] == reports[1] == [(day, n - there, there)] and there > 0
    found = streams.published_views(spark, str(tmp_path))
    assert spark_rows(found.drop("run_day")) == spark_rows(records.publish_records(landed.dropDuplicates(["seq"])))


def test_only_busy_platforms_are_salted(spark):
    path = folder("odd")
    salted = jobs.heat_salted_partials(spark, path).persist()
    assert spark_rows(rollup.merge_partials(salted)) == spark_rows(jobs.merge_salted_partials(spark, path))
    expected = duck(path).execute("""
        WITH n AS (SELECT floor(epoch(ts) / 3600)::BIGINT AS h, platform, count(*) AS n FROM page_views GROUP BY ALL)
        SELECT h, platform, ceil(20 * n / sum(n) OVER (PARTITION BY h)) FROM n""").fetchall()
    got = salted.select(F.floor(F.unix_seconds("window_start") / 3600), "platform", "buckets").distinct()
    assert spark_rows(got) == sorted(((h, p, int(b)) for h, p, b in expected), key=repr)
    assert salted.where("salt >= buckets OR salt < 0").isEmpty()
