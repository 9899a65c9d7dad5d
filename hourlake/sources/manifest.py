"""The hour manifest: one row per archive hour of a range, with every path derived from the hour.

The manifest drives fetching, landing and backfills. It is built with
``spark.range`` on the executors, so a range of years is as cheap as a range
of hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.paths import archive_url, clean_path, partition_key, rejects_path, source_hour_of_time


def _ts(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def hour_manifest(
    spark: SparkSession,
    start: str | dt.datetime,
    end: str | dt.datetime,
    base_url: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Archive hours ``start <= hour < end`` (UTC, whole hours).

    Columns: ``hour_ts`` (timestamp_ntz), ``source_hour``; with ``base_url``
    also ``url``; with ``root`` also ``raw_key``, ``clean_path`` and
    ``rejects_path``.
    """
    s, e = _ts(start), _ts(end)
    if s.minute or s.second or e.minute or e.second:
        raise ValueError("manifest bounds must be whole hours")
    n = int((e - s).total_seconds() // 3600)
    start_lit = F.lit(s.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    m = spark.range(max(n, 0)).select(
        (start_lit + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_ts")
    )
    m = m.withColumn("source_hour", source_hour_of_time(F.col("hour_ts")))
    if base_url is not None:
        m = m.withColumn("url", archive_url(base_url, F.col("hour_ts")))
    if root is not None:
        m = (
            m.withColumn("raw_key", partition_key(root, F.col("hour_ts")))
            .withColumn("clean_path", clean_path(root, F.col("source_hour")))
            .withColumn("rejects_path", rejects_path(root, F.col("source_hour")))
        )
    return m
