"""Corrected totals: hour by hour as in one go, and equal to SQL over all rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, folder, spark_rows, sql_rows
from viewtally.plans import jobs, streams


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_changes_equal_sql_and_repeats_change_nothing(spark, tmp_path, where):
    path, run = folder(where), str(tmp_path / "run")
    columns, expected = sql_rows(duck(path), streams.ROLLUP_CORRECTIONS_SQL)
    for until in ("2026-03-02 09:00:00", "2026-03-02 09:00:00", "2026-03-03 20:00:00"):
        part = streams.rollup_corrections_job(spark, path, run=run, until=until)
        end = dt.datetime.fromisoformat(until)
        assert spark_rows(part, columns) == [r for r in expected if r[columns.index("run_hour")] < end]
    for _ in range(2):
        changes = streams.rollup_corrections_job(spark, path, run=run)
        assert spark_rows(changes, columns) == expected
    latest = changes.groupBy("window_start", "platform").agg(
        F.max("views_after").alias("views"), F.max("users_after").alias("users"))
    totals = jobs.window_distinct_user_count(spark, path)
    assert spark_rows(latest) == spark_rows(totals, latest.columns)


def test_late_views_by_hand(spark, tmp_path):
    # Made-up views of one window, landed in three hours.
    hour = lambda h: dt.datetime(2026, 1, 1, h, 30)
    rows = [(hour(1), "web", "a"), (hour(1), "web", "a"), (hour(1), None, None), (hour(3), "web", "a"), (hour(3), "web", "b"),
            (hour(4), None, "c")]
    (spark.createDataFrame([(k, dt.datetime(2026, 1, 1), *r) for k, r in enumerate(rows)],
                           "seq long, ts timestamp, ingested_at timestamp, platform string, user_id string")
     .write.parquet(str(tmp_path / "page_views.parquet")))
    got = streams.rollup_corrections_job(spark, str(tmp_path)).orderBy("run_hour", "platform").collect()
    assert [(r.run_hour.hour, r.platform, *r[4:]) for r in got] == [
        (1, None, 0, 1, 0, 0), (1, "web", 0, 2, 0, 1), (3, "web", 2, 4, 1, 2), (4, None, 1, 2, 0, 1)]
