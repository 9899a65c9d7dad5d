"""Joining each row to the next time of another table, per key.

A window over all rows of a key would put a very busy key into one task. Rows are therefore matched within each hour of their key
first; what has no match there gets the first time of the next hour that has any, found over one row for each
key and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_time(rows: DataFrame, times: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """``rows`` with the earliest time of ``times`` at or after their own in ``name``, null if there is none.

    Both tables have the columns ``key`` and ``at``, neither null. Repeated rows of ``rows`` stay, those of ``times`` change nothing.
    """
    hour = F.date_trunc("hour", at).alias("hour")
    times = times.select(key, at).distinct()
    own = rows.select(key, at, hour, F.struct(*rows.columns).alias("row"), F.lit(None).cast(times.schema[at].dataType).alias("time"))
    both = own.unionByName(times.select(key, at, hour, F.col(at).alias("time")), allowMissingColumns=True)
    # Rows of the same time are in each other's frame.
    near = both.withColumn("near", F.min("time").over(Window.partitionBy(key, "hour").orderBy(F.col(at).desc()))).where("row is not null")

    firsts = times.groupBy(key, hour).agg(F.min(at).alias("first"))
    hours = firsts.unionByName(rows.select(key, hour).distinct(), allowMissingColumns=True).groupBy(key, "hour").agg(F.min("first").alias("first"))
    later = Window.partitionBy(key).orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    far = hours.withColumn("far", F.min("first").over(later)).where("far is not null").select(key, "hour", "far")
    return near.join(far, [key, "hour"], "left").select("row.*", F.coalesce("near", "far").alias(name))
