"""Sessions of activity: events of one account that follow each other within a gap.

Spark's session windows gather the distinct values of a session in one row, which an account that never pauses would make as large
as its history. Here an account's time is cut into slots as long as the gap. Events of one slot always belong together, so only
the first and the last time of each slot decide where sessions begin: one row for each account and slot, however many
events it holds. Distinct values are then counted by session in two steps, spread over tasks by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, at: str, counts: dict[str, str], gap_minutes: int = 30) -> DataFrame:
    """The sessions of each ``key``: ``key, session_start, session_end`` and a distinct count for each entry of ``counts``.

    An event at most ``gap_minutes`` after the one before it belongs to the same session. ``counts`` maps the names of result columns to the
    columns whose values they count; nulls don't count. Events without a key or a time take no part. ``at`` is a
    ``timestamp_ntz``; the session's time zone must be UTC.
    """
    gap = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(at).cast("timestamp"))
    kept = events.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    timed = kept.select(F.col(key), micros.alias("us"), (micros - F.pmod(micros, F.lit(gap))).alias("slot"), *(F.col(c).cast("string").alias(n) for n, c in counts.items()))

    by_time = Window.partitionBy(key).orderBy("slot")
    slots = timed.groupBy(key, "slot").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    before = F.lag("last").over(by_time)
    begins = slots.withColumn("begin", F.when(before.isNull() | (F.col("first") - before > gap), F.col("first")))
    placed = begins.select(key, "slot", "last", F.last("begin", ignorenulls=True).over(by_time).alias("begin"))

    values = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in counts)))
    distinct = timed.select(key, "slot", values.alias("v")).select(key, "slot", "v.*").distinct()
    by_value = distinct.join(placed, [key, "slot"]).groupBy(key, "begin", "name", "value").agg(F.max("last").alias("last"))
    totals = [F.count_if((F.col("name") == n) & F.col("value").isNotNull()).alias(n) for n in counts]
    found = by_value.groupBy(key, "begin").agg(F.max("last").alias("end"), *totals)
    start, end = (F.timestamp_micros(c).cast("timestamp_ntz").alias(f"session_{n}") for c, n in (("begin", "start"), ("end", "end")))
    return found.select(key, start, end, *counts)
