"""Jobs that write the lake, each run in a fresh folder under the session's checkpoint root.

Every function of ``(spark, data_dir)`` builds a lake from the stored tables
of ``data_dir``, runs its job and returns the written table read back.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.functions.paths import source_hour_of_path
from hourlake.operators.flatten import flat_events, flatten, with_event_date
from hourlake.operators.layout import rewrite_clustered
from hourlake.plans import ingest
from hourlake.plans.parsing import FLATTEN_EVENTS_SQL, PARSED_LINES_SQL, REFUSED_HOURS_SQL
from hourlake.schemas import FACT_COLUMNS
from hourlake.session import scratch_dir
from hourlake.sources import json_lines as J
from hourlake.sources.lake import CLEAN_LAYER_SCHEMA, REJECT_SCHEMA, SUMMARY_TABLES, Lake
from hourlake.sources.raw import land_lines, read_raw_lines
from hourlake.sources.tables import archive_lines, event_facts, read_table

log = logging.getLogger(__name__)

# Source hours read back by the clean-layer scan (both included, as text).
SCAN_FIRST_HOUR = "2026-11-02-00"
SCAN_LAST_HOUR = "2026-11-03-23"
# The day whose archive hours are loaded twice into the fact table.
APPEND_DAY = "2026-11-02"
# The day whose loaded hours are replaced by corrected archives.
RELOAD_DAY = "2026-10-31"
BACKFILL_START = "2026-10-31 00:00:00"
BACKFILL_END = "2026-11-07 00:00:00"

FLAG_SCHEMA = "file_path string, line_no bigint, bad_fields array<string>, source_hour string"


def new_lake(spark: SparkSession, name: str) -> Lake:
    return Lake(scratch_dir(spark, name))


def write_clean_layer(spark: SparkSession, lake: Lake, lines: DataFrame, hours: list[str] | None = None) -> list[str]:
    """Parse ``lines`` and replace the clean-layer folder of each of their hours; returns the hours."""
    hours = ingest.hours_of(lines) if hours is None else hours
    lake.write_layer_by_hour(spark, flat_events(lines), lake.clean, CLEAN_LAYER_SCHEMA, hours)
    return hours


def write_rejects(spark: SparkSession, lake: Lake, parsed: DataFrame, hours: list[str]) -> None:
    """Replace each hour's quarantine folder with its lines that are not JSON objects, unchanged."""
    rejects = parsed.where(F.col("status") == J.REJECTED).select(*REJECT_SCHEMA.fieldNames())
    lake.write_layer_by_hour(spark, rejects, lake.rejects, REJECT_SCHEMA, hours)


def write_flags(spark: SparkSession, lake: Lake, parsed: DataFrame, hours: list[str]) -> None:
    """Replace each hour's list of flagged lines (objects with wrong-typed fields)."""
    flags = parsed.where(F.col("status") == J.FLAGGED).select("file_path", "line_no", "bad_fields", "source_hour")
    schema = T._parse_datatype_string(FLAG_SCHEMA)
    lake.write_layer_by_hour(spark, flags, f"{lake.root}/flags", schema, hours)


def clean_parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every archive hour's flat events to the clean layer twice; the rerun replaces each hour."""
    lake = new_lake(spark, "clean-write")
    lines = archive_lines(spark, data_dir)
    hours = write_clean_layer(spark, lake, lines)
    write_clean_layer(spark, lake, lines, hours)
    return lake.read_clean(spark)


CLEAN_PARQUET_WRITE_SQL = FLATTEN_EVENTS_SQL


def clean_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer, then read back only the folders of the scanned range of hours."""
    lake = new_lake(spark, "clean-scan")
    write_clean_layer(spark, lake, archive_lines(spark, data_dir))
    return lake.read_clean(spark, SCAN_FIRST_HOUR, SCAN_LAST_HOUR)


CLEAN_PARQUET_SCAN_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT * EXCLUDE (file_path, line_no) FROM flat WHERE source_hour BETWEEN '{SCAN_FIRST_HOUR}' AND '{SCAN_LAST_HOUR}'
"""


def raw_to_clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive hour through the raw, reject, flag and clean layers, run twice; the clean layer read back."""
    lake = new_lake(spark, "raw-to-clean")
    lines = archive_lines(spark, data_dir)
    hours = ingest.hours_of(lines)
    for _ in range(2):
        ingest.land_hours(spark, lake, lines, hours)
        raw = read_raw_lines(spark, lake.root, hours)
        # Parsed once for the three layers; of the lines themselves, only the rejected ones are kept.
        parsed = J.parse_lines(raw).withColumn("line", F.when(F.col("status") == J.REJECTED, F.col("line"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_rejects(spark, lake, parsed, hours)
            write_flags(spark, lake, parsed, hours)
            lake.write_layer_by_hour(spark, flatten(parsed), lake.clean, CLEAN_LAYER_SCHEMA, hours)
        finally:
            parsed.unpersist()
    return lake.read_clean(spark)


RAW_TO_CLEAN_HOURLY_SQL = FLATTEN_EVENTS_SQL


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive hours of one day into a copy of the fact table twice; replacing keeps one copy."""
    lake = new_lake(spark, "table-append")
    lake.import_history(spark, facts=event_facts(spark, data_dir))
    lines = archive_lines(spark, data_dir)
    day_lines = lines.where(F.substring(source_hour_of_path(F.col("file_path")), 1, 10) == APPEND_DAY)
    hours = ingest.hours_of(day_lines)
    rows = with_event_date(flatten(J.parse_lines(day_lines))).select(*FACT_COLUMNS)
    for _ in range(2):
        lake.replace_fact_hours(spark, rows, hours)
    return lake.read_facts(spark)


TABLE_APPEND_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT * FROM event_facts
UNION ALL
SELECT event_id, event_type, event_created_at, is_public, user_id, user_login, user_display_login,
       repo_id, repo_name, repo_url, CAST(event_created_at AS DATE) AS event_date, source_hour
FROM flat WHERE substr(source_hour, 1, 10) = '{APPEND_DAY}'
"""


def clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table into few sorted files per partition with a bloom filter on ``user_id``."""
    lake = new_lake(spark, "layout")
    lake.import_history(spark, facts=event_facts(spark, data_dir))
    target = f"{lake.root}/events_clustered"
    rewrite_clustered(lake.read_facts(spark), target)
    return lake.read_facts(spark, target)


CLUSTERED_LAYOUT_SQL = "SELECT * FROM event_facts"


def hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every archive hour of the backfill range not loaded yet, twice; the fact table read back."""
    lake = new_lake(spark, "backfill")
    lake.import_history(spark, facts=event_facts(spark, data_dir), load_log=read_table(spark, data_dir, "load_log"))
    lines = archive_lines(spark, data_dir)
    first = ingest.backfill(spark, lake, lines, BACKFILL_START, BACKFILL_END)
    second = ingest.backfill(spark, lake, lines, BACKFILL_START, BACKFILL_END)
    log.info("backfill loaded %d hours, refused %d; rerun loaded %d", len(first.loaded), len(first.refused), len(second.loaded))
    return lake.read_facts(spark)


HOURLY_BACKFILL_SQL = f"""
WITH {PARSED_LINES_SQL}, {REFUSED_HOURS_SQL},
loaded AS (SELECT DISTINCT source_hour FROM load_log WHERE status = 'loaded')
SELECT * FROM event_facts
UNION ALL
SELECT event_id, event_type, event_created_at, is_public, user_id, user_login, user_display_login,
       repo_id, repo_name, repo_url, CAST(event_created_at AS DATE) AS event_date, source_hour
FROM flat
WHERE source_hour >= '2026-10-31-00' AND source_hour < '2026-11-07-00'
  AND source_hour NOT IN (SELECT source_hour FROM loaded)
  AND source_hour NOT IN (SELECT source_hour FROM refused)
"""


def forced_hour_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the loaded hours of one day with their corrected archives and rebuild affected summary dates."""
    lake = new_lake(spark, "reload")
    lake.import_history(
        spark,
        facts=event_facts(spark, data_dir),
        load_log=read_table(spark, data_dir, "load_log"),
        summaries={"event_type": read_table(spark, data_dir, "event_type_days")},
    )
    lines = archive_lines(spark, data_dir)
    day_lines = lines.where(F.substring(source_hour_of_path(F.col("file_path")), 1, 10) == RELOAD_DAY)
    return reload_hours(spark, lake, day_lines)


def reload_hours(spark: SparkSession, lake: Lake, lines: DataFrame) -> DataFrame:
    """Force-reload every hour of ``lines`` and overwrite the event type summary of each affected date."""
    ingest.replace_hours_and_refresh(spark, lake, lines)
    return lake.read_summary(spark, "event_type")


FORCED_HOUR_RELOAD_SQL = f"""
WITH {PARSED_LINES_SQL}, {REFUSED_HOURS_SQL},
hrs AS (SELECT DISTINCT source_hour FROM flat WHERE substr(source_hour, 1, 10) = '{RELOAD_DAY}'
        UNION SELECT DISTINCT source_hour FROM p0 WHERE substr(source_hour, 1, 10) = '{RELOAD_DAY}'),
ok AS (SELECT source_hour FROM hrs WHERE source_hour NOT IN (SELECT source_hour FROM refused)),
new_facts AS (
  SELECT event_type, event_created_at, is_public, source_hour FROM event_facts
  WHERE source_hour NOT IN (SELECT source_hour FROM ok)
  UNION ALL
  SELECT event_type, event_created_at, is_public, source_hour FROM flat WHERE source_hour IN (SELECT source_hour FROM ok)
),
affected AS (
  SELECT DISTINCT CAST(event_created_at AS DATE) AS d FROM event_facts
  WHERE source_hour IN (SELECT source_hour FROM ok) AND event_created_at IS NOT NULL
  UNION
  SELECT DISTINCT CAST(event_created_at AS DATE) FROM flat
  WHERE source_hour IN (SELECT source_hour FROM ok) AND event_created_at IS NOT NULL
)
SELECT * FROM event_type_days WHERE aggregation_date NOT IN (SELECT d FROM affected)
UNION ALL
SELECT CAST(event_created_at AS DATE) AS aggregation_date, event_type, count(*) AS total_events,
       count(*) FILTER (WHERE is_public) AS total_public_events, count(*) FILTER (WHERE NOT is_public) AS total_private_events
FROM new_facts WHERE event_created_at IS NOT NULL AND CAST(event_created_at AS DATE) IN (SELECT d FROM affected)
GROUP BY 1, 2
"""


def raw_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every archive file unchanged in the raw layer, twice, and audit the landed copies.

    One row per file: its hour, the lines and gzip bytes landed, and whether
    the lines read back from the landed gzip equal the source lines exactly.
    """
    lake = new_lake(spark, "raw-land")
    lines = archive_lines(spark, data_dir)
    land_lines(lines, lake.root).collect()
    status = land_lines(lines, lake.root).collect()
    landed = spark.createDataFrame(status, "file_path string, raw_key string, n_lines bigint, n_bytes bigint, status string")
    back = read_raw_lines(spark, lake.root)
    src = lines.select("file_path", "line_no", F.col("line").alias("src"))
    diff = (
        src.join(back, ["file_path", "line_no"], "full")
        .groupBy("file_path")
        .agg(
            F.count("line").alias("n_lines_read"),
            F.count_if(~F.col("src").eqNullSafe(F.col("line"))).alias("n_different"),
        )
    )
    return landed.join(diff, "file_path", "left").select(
        "file_path",
        source_hour_of_path(F.col("file_path")).alias("source_hour"),
        "status",
        "n_lines",
        "n_bytes",
        "n_lines_read",
        (F.col("n_different") == 0).alias("identical"),
    )


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the lake's tables over an imported history, then create them again; existing data is kept.

    One row per table with its row count after the second creation. The
    lake's load log holds the imported log plus one ``imported`` row per
    archive hour of the imported facts, naming the partitions it filled.
    """
    lake = new_lake(spark, "create")
    lake.import_history(
        spark,
        facts=event_facts(spark, data_dir),
        load_log=read_table(spark, data_dir, "load_log"),
        summaries={n: read_table(spark, data_dir, t) for n, t in SUMMARY_TABLES.items()},
    )
    lake.create_tables(spark)
    counts = [("event_facts", lake.read_facts(spark)), ("load_log", lake.read_load_log(spark))]
    counts += [(t, lake.read_summary(spark, n)) for n, t in SUMMARY_TABLES.items()]
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_CREATE_SQL = """
SELECT 'event_facts' AS table_name, count(*) AS n_rows FROM event_facts
UNION ALL SELECT 'load_log', (SELECT count(*) FROM load_log) + (SELECT count(DISTINCT source_hour) FROM event_facts)
UNION ALL SELECT 'event_type_days', count(*) FROM event_type_days
UNION ALL SELECT 'repo_days', count(*) FROM repo_days
UNION ALL SELECT 'user_days', count(*) FROM user_days
"""
