"""Windows of the processing clock, each fired once when the wall clock passes its end.

A record belongs to the tumbling window holding the time its micro-batch runs.
Partials per (platform, salt) live in group state with a processing-time
timeout at the window end, so a window fires even when no further input comes:
Spark runs a batch without data to deliver the timeout.  The partials are then
merged per window and platform like the event-time rollup.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from viewtally.functions.salt import DEFAULT_BUCKETS, hash_salt
from viewtally.functions.windows import duration_micros

# Shipped to Python workers by value: workers need pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = ("window_start timestamp, window_end timestamp, platform string, salt int, "
                  "views bigint, user_ids array<string>")
STATE_SCHEMA = "start_us bigint, views bigint, user_ids array<string>"


def wall_clock_partials(views: DataFrame, size="10 seconds",
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Salted partials per processing-time window, emitted once each window has ended."""
    step = duration_micros(size)
    stamped = views.select("platform", "user_id", hash_salt("user_id", buckets).alias("salt"),
                           F.unix_micros(F.current_timestamp()).alias("_now"))

    def emit(platform, salt, start_us, count, users):
        return pd.DataFrame({
            "window_start": [pd.Timestamp(start_us, unit="us", tz="UTC")],
            "window_end": [pd.Timestamp(start_us + step, unit="us", tz="UTC")],
            "platform": [platform], "salt": [salt], "views": [count],
            "user_ids": [sorted(users)]})

    def fire(key, batches, state):
        platform, salt = key
        if state.hasTimedOut:
            start_us, count, users = state.get
            state.remove()
            yield emit(platform, salt, start_us, count, users)
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        now = int(pdf["_now"].max())
        start = now - now % step
        users = set(pdf["user_id"].dropna())
        count = len(pdf)
        if state.exists:
            old_start, old_count, old_users = state.get
            if old_start == start:
                count += old_count
                users |= set(old_users)
            else:
                yield emit(platform, salt, old_start, old_count, old_users)
        state.update((start, count, sorted(users)))
        ms_left = max(1, (start + step) // 1000 - state.getCurrentProcessingTimeMs())
        state.setTimeoutDuration(ms_left)

    return (stamped.groupBy("platform", "salt")
            .applyInPandasWithState(fire, PARTIAL_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.ProcessingTimeTimeout))
