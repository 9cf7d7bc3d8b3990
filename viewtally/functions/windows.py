"""Epoch-aligned tumbling windows as plain column arithmetic."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}


def duration_micros(size: str | int | float) -> int:
    """Parse '10 seconds', '1 hour', '1 day' (or a number of seconds) to microseconds."""
    if isinstance(size, (int, float)):
        return int(size * 1_000_000)
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", size.lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"unsupported duration: {size!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def interval_text(size: str | int | float) -> str:
    """The duration as a Spark interval string, e.g. '10000000 microseconds'."""
    return f"{duration_micros(size)} microseconds"


def window_start(ts: Column | str, size: str | int | float) -> Column:
    """Largest multiple of ``size`` since the epoch not after ``ts`` (also before 1970)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(duration_micros(size))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def window_end(start: Column | str, size: str | int | float) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    return F.timestamp_micros(F.unix_micros(start) + F.lit(duration_micros(size)))


def with_window(df: DataFrame, ts: str, size: str | int | float,
                start_name: str = "window_start", end_name: str = "window_end") -> DataFrame:
    """Add the tumbling window bounds of ``ts`` as two timestamp columns."""
    return (df.withColumn(start_name, window_start(ts, size))
              .withColumn(end_name, window_end(start_name, size)))


def tumbling_window_assign(views: DataFrame, size: str | int | float = "10 seconds",
                           ts: str = "ts") -> DataFrame:
    """One row per view: seq, ts and the window it falls in."""
    return with_window(views.select("seq", ts), ts, size).select(
        "seq", ts, "window_start", "window_end")
