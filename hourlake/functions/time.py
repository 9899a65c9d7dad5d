"""Event-time expressions: event days, half-open windows, ISO weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_day(ts: Column) -> Column:
    """Calendar day of a UTC ``timestamp_ntz``; NULL stays NULL."""
    return F.to_date(ts)


def as_ntz(value: str | dt.datetime) -> Column:
    """A window bound literal as ``timestamp_ntz``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def in_window(
    events: DataFrame,
    lo: str | dt.datetime,
    hi: str | dt.datetime,
    time_col: str = "event_created_at",
    date_partition: str | None = None,
) -> DataFrame:
    """Rows with ``lo <= time < hi``; a NULL time is outside every window.

    ``date_partition`` names a date column that is known to hold the date of
    ``time_col`` (as in the lake's own fact table). A matching bound on it lets
    Spark prune whole date partitions; a filter on the time alone prunes none.
    """
    t = F.col(time_col)
    out = events.where((t >= as_ntz(lo)) & (t < as_ntz(hi)))
    if date_partition:
        lo_d = F.to_date(as_ntz(lo))
        hi_d = F.to_date(as_ntz(hi))
        out = out.where((F.col(date_partition) >= lo_d) & (F.col(date_partition) <= hi_d))
    return out


def week_start(day: Column) -> Column:
    """Monday on or before a date (ISO weeks)."""
    return F.date_trunc("week", day).cast("date")


def hour_floor(ts: Column) -> Column:
    """Start of the UTC hour of a ``timestamp_ntz``."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")
