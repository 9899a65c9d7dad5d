"""Rewriting the fact table for lookups: few files per partition, sorted rows, bloom filters.

Rows are rebalanced by the partition columns: small partitions share a task
and become one file each, and one larger than the session's advisory partition
size is split over several tasks, so the number of tasks follows the data. Rows
are sorted within files by event type, account and time, so that Parquet
row-group statistics skip most row groups for equality lookups. Each file has a
bloom filter on ``user_id`` for point lookups by account, of the smallest size
that fits its accounts. Values are unchanged; the NULL date keeps its own
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.schemas import FACT_COLUMNS, FACT_PARTITIONS

SORT_COLUMNS = ["event_type", "user_id", "event_created_at"]


def rewrite_clustered(facts: DataFrame, target: str) -> None:
    """Write ``facts`` to ``target`` partitioned by event date and hour, sorted for lookups."""
    (
        facts.select(*FACT_COLUMNS)
        .hint("rebalance", *map(F.col, FACT_PARTITIONS))
        .sortWithinPartitions(*FACT_PARTITIONS, *SORT_COLUMNS)
        .write.mode("overwrite")
        .option("parquet.bloom.filter.enabled#user_id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .partitionBy(*FACT_PARTITIONS)
        .parquet(target)
    )
