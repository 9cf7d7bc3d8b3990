"""Every job that has SQL beside it equals that SQL run in DuckDB on the same tables."""

import pytest

from tests.conftest import duck, folder, spark_rows, sql_rows
from viewtally.plans import jobs

CASES = [
    ("daily_platform_rollup", jobs.DAILY_PLATFORM_ROLLUP_SQL),
    ("window_view_count", jobs.WINDOW_VIEW_COUNT_SQL),
    ("window_user_set", jobs.WINDOW_USER_SET_SQL),
    ("merge_salted_partials", jobs.MERGE_SALTED_PARTIALS_SQL),
    ("window_distinct_user_count", jobs.WINDOW_DISTINCT_USER_COUNT_SQL),
    ("distinct_users_per_platform", jobs.DISTINCT_USERS_PER_PLATFORM_SQL),
    ("rollup_without_repeats", jobs.ROLLUP_WITHOUT_REPEATS_SQL),
    ("hot_platform_profile", jobs.HOT_PLATFORM_PROFILE_SQL),
    ("new_users_per_window", jobs.NEW_USERS_PER_WINDOW_SQL),
    ("tumbling_window_assign", jobs.TUMBLING_WINDOW_ASSIGN_SQL),
    ("dedup_exact_records", jobs.DEDUP_EXACT_RECORDS_SQL),
    ("dedup_exact_by_user", jobs.DEDUP_EXACT_BY_USER_SQL),
    ("bloom_keep_prediction", jobs.BLOOM_KEEP_PREDICTION_SQL),
    ("render_view_lines", jobs.RENDER_VIEW_LINES_SQL),
    ("dedup_wire_retries", jobs.DEDUP_WIRE_RETRIES_SQL),
    ("watermarked_rollup_stream", jobs.WATERMARKED_ROLLUP_STREAM_SQL),
    ("late_rows_dropped", jobs.LATE_ROWS_DROPPED_SQL),
    ("platform_spelling_variants", jobs.PLATFORM_SPELLING_VARIANTS_SQL),
    ("late_row_recount", jobs.LATE_ROW_RECOUNT_SQL),
    ("topic_partition_load", jobs.TOPIC_PARTITION_LOAD_SQL),
    ("user_visits", jobs.USER_VISITS_SQL),
    ("peak_concurrent_visits", jobs.PEAK_CONCURRENT_VISITS_SQL),
    ("platform_audience_overlap", jobs.PLATFORM_AUDIENCE_OVERLAP_SQL),
    ("user_retention_by_day", jobs.USER_RETENTION_BY_DAY_SQL),
]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, where, name, sql):
    path = folder(where)
    con = duck(path)
    cols, expected = sql_rows(con, sql)
    got = spark_rows(getattr(jobs, name)(spark, path), cols)
    assert got == expected
