"""Rollups whose windows close by a clock that moves in steps."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import duck, folder, spark_rows, sql_rows
from viewtally.operators import records
from viewtally.plans import jobs, streams
from viewtally.sources.tables import read_view_wire

EPOCH = dt.datetime(1970, 1, 1)
HOUR = dt.timedelta(hours=1)


def count_in_turn(rows, size=10):
    """The rule taken literally: one step after another over (step, partition, ts, platform, user) rows."""
    clock, clocks, counted, closed, late = None, {}, {}, {}, 0
    for step in sorted({r[0] for r in rows}):
        here = [r for r in rows if r[0] == step]
        before = clock
        for _, source, ts, platform, user in here:
            clocks[source] = max(clocks.get(source, ts), ts)
            end = EPOCH + dt.timedelta(seconds=((ts - EPOCH) // dt.timedelta(seconds=size) + 1) * size)
            if before is not None and end <= before:
                late += 1
            else:
                counted.setdefault((end, platform), []).append(user)
        least = min(clocks[source] for source in {r[1] for r in here})
        clock = least if clock is None else max(clock, least)
        for key in counted:
            if key[0] <= clock:
                closed.setdefault(key, step)
    result = [(end - dt.timedelta(seconds=size), end, platform, step, len(counted[end, platform]),
               tuple(sorted({u for u in counted[end, platform] if u is not None})))
              for (end, platform), step in closed.items()]
    return sorted(result, key=repr), late


def test_landings_in_several_runs_equal_one(spark, tmp_path):
    path = folder("sf0.001")
    views = spark.read.parquet(f"{path}/page_views.parquet")
    cuts = ["1960-01-01", "2026-03-02 00:07", "2026-03-02 00:08", "2026-03-03 12:01", "2030-01-01"]
    for low, high in zip(cuts, cuts[1:]):
        landed = views.where(F.col("ingested_at").between(F.lit(low).cast("timestamp"),
                                                          F.lit(high).cast("timestamp") - F.expr("INTERVAL 1 SECOND")))
        landed.repartition(3).write.mode("append").parquet(str(tmp_path / "page_views.parquet"))
        result = streams.landing_rollup_job(spark, str(tmp_path), run=str(tmp_path / "run"))
        # What is there after each run is what one run over the same landings gives.
        con = duck(path)
        con.execute(f"CREATE OR REPLACE VIEW page_views AS SELECT * FROM '{tmp_path}/page_views.parquet/*.parquet'")
        columns, expected = sql_rows(con, jobs.WATERMARKED_ROLLUP_STREAM_SQL)
        assert spark_rows(result.windows, columns) == expected
    columns, expected = sql_rows(con, jobs.LATE_ROWS_DROPPED_SQL)
    assert spark_rows(result.late, columns) == expected
    counts = result.counts.agg(F.sum("records"), F.sum("late"), F.count_distinct("step"), F.count("*")).first()
    landings = views.select("ingested_at").distinct().count()
    assert tuple(counts) == (views.count(), len(expected), landings, landings)


def test_nothing_landed(spark, tmp_path):
    views = spark.read.parquet(f"{folder('sf0.001')}/page_views.parquet")
    views.limit(0).write.parquet(str(tmp_path / "page_views.parquet"))
    result = streams.landing_rollup_job(spark, str(tmp_path))
    assert result.windows.count() == result.late.count() == result.counts.count() == 0
