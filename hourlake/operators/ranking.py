"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k
rows per group and a day with millions of candidates still reaches its final
task as k rows per upstream partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), ranked from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
