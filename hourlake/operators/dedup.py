"""Keeping one row per key by an explicit order.

``first_per_key`` is an aggregation, not a window: ``min`` over a struct of
(order keys, row) is computed partially in every map task, so a key repeated
millions of times (a doubled archive, a hot event id) crosses the shuffle as
one row per task and no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (ascending; add ``isNull`` terms for NULLs last)."""
    cols = [c for c in df.columns if c not in key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("_row"))
    return df.groupBy(*key).agg(F.min(packed).alias("_m")).select(*key, "_m._row.*")
