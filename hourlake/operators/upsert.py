"""Keyed upserts into the stored summaries.

``merge_rows`` is the data side of ``INSERT ... ON CONFLICT (key) DO UPDATE``:
stored rows whose key is incoming are dropped (anti join), incoming rows are
added, and nothing else changes, so incoming counts replace stored counts and
never add to them, and applying the same rows twice equals applying them once.

``upsert_summary`` applies it to a lake summary: it checks the incoming keys
first (no NULL part, no repeat), reads only the stored dates the incoming
rows touch (partition pruning), materialises the merged dates to the
checkpoint folder and then replaces exactly those date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.keys import require_valid_keys
from hourlake.schemas import SUMMARIES
from hourlake.session import checkpointed
from hourlake.sources.lake import Lake


def merge_rows(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows not replaced by an incoming key, plus all incoming rows."""
    return stored.join(incoming.select(*key), key, "left_anti").unionByName(incoming.select(*stored.columns))


def upsert_summary(spark: SparkSession, lake: Lake, name: str, incoming: DataFrame, on_null_key: str = "raise") -> list:
    """Upsert ``incoming`` into the lake summary ``name``; returns the dates rewritten.

    Raises ``KeyViolation`` before writing anything when an incoming key
    repeats, or has a NULL part. With ``on_null_key="drop"`` rows with a NULL
    key part are left out instead.
    """
    s = SUMMARIES[name]
    incoming = incoming.select(*s.columns)
    if on_null_key == "drop":
        for k in s.key:
            incoming = incoming.where(F.col(k).isNotNull())
    elif on_null_key != "raise":
        raise ValueError(f"on_null_key must be 'raise' or 'drop', not {on_null_key!r}")
    incoming = checkpointed(incoming)  # computed once for the check and the merge
    require_valid_keys(incoming, list(s.key), f"{name} summary")
    dates = sorted(r[0] for r in incoming.select("aggregation_date").distinct().collect())
    if not dates:
        return []
    stored = lake.read_summary(spark, name).where(F.col("aggregation_date").isin(dates))
    merged = checkpointed(merge_rows(stored, incoming, list(s.key)))
    lake.write_summary_dates(spark, name, merged, dates)
    return dates
