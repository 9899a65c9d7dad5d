"""Readers for the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourlake.session import use_utc
from hourlake.sources.json_lines import spread

# Tables a data folder holds, by name.
STORED_TABLES = (
    "archive_lines",
    "event_facts",
    "fetch_attempts",
    "load_log",
    "event_type_days",
    "repo_days",
    "user_days",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive line table, spread over the cores when it is stored in fewer parts than that."""
    return spread(read_table(spark, data_dir, "archive_lines"))


def event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_facts")
