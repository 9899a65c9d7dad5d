"""Daily count summaries.

Every summary is one pass: filter to the window, derive the UTC date, then a
single ``groupBy`` whose partial aggregation runs before the shuffle, so a hot
key (a bot account, a very active repository) is pre-counted in every task and
crosses the exchange as one row per task.

Visibility follows the fact table's three-valued ``is_public``: a NULL counts
towards the total only, so public + private may be below total; private is
never computed as total minus public.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.time import in_window
from hourlake.schemas import EVENT_TYPE_SUMMARY, REPO_SUMMARY, USER_SUMMARY, Summary


def public_count(col: str = "is_public") -> Column:
    return F.count_if(F.col(col)).cast("bigint")


def private_count(col: str = "is_public") -> Column:
    return F.count_if(~F.col(col)).cast("bigint")


def daily_counts(events: DataFrame, summary: Summary, time_col: str = "event_created_at") -> DataFrame:
    """Counts per UTC date of ``time_col`` and the summary's other key columns.

    Rows with a NULL time are dropped; NULL key parts form their own groups.
    """
    measures = {
        "total_events": F.count(F.lit(1)).alias("total_events"),
        "total_public_events": public_count().alias("total_public_events"),
        "total_private_events": private_count().alias("total_private_events"),
    }
    return (
        events.where(F.col(time_col).isNotNull())
        .withColumn("aggregation_date", F.to_date(time_col))
        .groupBy("aggregation_date", *summary.group_columns)
        .agg(*[measures[m] for m in summary.counts])
    )


def window_summary(
    events: DataFrame,
    summary: Summary,
    lo: str | dt.datetime,
    hi: str | dt.datetime,
    date_partition: str | None = None,
) -> DataFrame:
    """A summary over ``lo <= event_created_at < hi``."""
    return daily_counts(in_window(events, lo, hi, date_partition=date_partition), summary)


def daily_event_summary(events: DataFrame, lo, hi, date_partition: str | None = None) -> DataFrame:
    return window_summary(events, EVENT_TYPE_SUMMARY, lo, hi, date_partition)


def repo_activity_summary(events: DataFrame, lo, hi, date_partition: str | None = None) -> DataFrame:
    return window_summary(events, REPO_SUMMARY, lo, hi, date_partition)


def user_activity_summary(events: DataFrame, lo, hi, date_partition: str | None = None) -> DataFrame:
    return window_summary(events, USER_SUMMARY, lo, hi, date_partition)


def visibility_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Total, public, private and unknown-visibility rows per key, in one pass."""
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_events"),
        public_count().alias("total_public_events"),
        private_count().alias("total_private_events"),
        F.count_if(F.col("is_public").isNull()).cast("bigint").alias("unknown_events"),
    )


def event_count(events: DataFrame) -> DataFrame:
    """Rows per (event date, event type), repeats included."""
    return (
        events.withColumn("event_date", F.to_date("event_created_at"))
        .groupBy("event_date", "event_type")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
