"""Ingestion jobs: land, parse, clean, conform and load archive hours into the fact table.

``load_hours`` runs one batch of hours through every layer:

1. land each hour's lines unchanged as ``raw/yyyy-MM-dd/HH/events.json.gz``;
2. read the landed files back and parse them once per use (the parse is a
   narrow projection; the reject pass needs only the corrupt-record check,
   so column pruning drops the kind checks there);
3. quarantine the lines that are not JSON objects, per hour;
4. write the ten flat columns to the clean layer, one folder per hour;
5. refuse every hour holding a fact-bound string over 255 characters;
6. load the other hours into the fact table by replacing them (or appending,
   which adds rows without replacing and so doubles a re-loaded hour);
7. write one load-log row per hour, last.

Every step replaces whole hours, so rerunning a batch after a crash at any
point gives the same lake. Only hour and date lists reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.paths import source_hour_of_path
from hourlake.operators.flatten import PARSED_COLUMNS, flatten, refused_hours, with_event_date
from hourlake.operators.summaries import daily_counts
from hourlake.schemas import FACT_COLUMNS, SUMMARIES
from hourlake.session import checkpointed
from hourlake.sources.json_lines import REJECTED, parse_lines
from hourlake.sources.lake import CLEAN_LAYER_SCHEMA, HIVE_NULL, REJECT_SCHEMA, Lake
from hourlake.sources.manifest import hour_manifest
from hourlake.sources.raw import FETCH_SCHEMA, fetch_archives, land_lines, read_raw_lines

log = logging.getLogger(__name__)

REPLACE, APPEND = "replace", "append"


@dataclass
class LoadResult:
    """What a load did: hours loaded or refused (with the offending columns) and event dates touched."""

    loaded: list[str] = field(default_factory=list)
    refused: dict[str, list[str]] = field(default_factory=dict)
    dates: list = field(default_factory=list)


def hours_of(lines: DataFrame) -> list[str]:
    """Distinct archive hours of a line table (one small row per hour reaches the driver)."""
    hs = lines.select(source_hour_of_path(F.col("file_path")).alias("h")).distinct().collect()
    return sorted(r[0] for r in hs if r[0] is not None)


def only_hours(lines: DataFrame, hours: list[str]) -> DataFrame:
    return lines.where(source_hour_of_path(F.col("file_path")).isin(hours))


def land_hours(spark: SparkSession, lake: Lake, lines: DataFrame, hours: list[str]) -> DataFrame:
    """Land the lines of ``hours`` into the raw layer; returns the status rows (one per file), materialised."""
    status = land_lines(only_hours(lines, hours), lake.root).collect()
    bad = [r["file_path"] for r in status if r["status"] != "landed"]
    if bad:
        raise RuntimeError(f"raw files failed validation: {bad[:5]}")
    return spark.createDataFrame(status, "file_path string, raw_key string, n_lines bigint, n_bytes bigint, status string")


def load_hours(
    spark: SparkSession,
    lake: Lake,
    lines: DataFrame,
    hours: list[str],
    mode: str = REPLACE,
    land: bool = True,
) -> LoadResult:
    """Run ``hours`` of ``lines`` through raw, rejects, clean and fact layers; see the module docstring."""
    result = LoadResult()
    if not hours:
        return result
    started = dt.datetime.now(dt.timezone.utc)
    lake.create_tables(spark)
    if land:
        land_hours(spark, lake, lines, hours)
        source = read_raw_lines(spark, lake.root, hours)
    else:
        source = only_hours(lines, hours)

    # Parsed once, kept (memory and disk) for the reject and clean writes; a
    # lost executor recomputes its part from the raw files. Of the lines themselves, only the rejected ones are kept.
    parsed = parse_lines(source, columns=(*PARSED_COLUMNS, *REJECT_SCHEMA.fieldNames(), "status"))
    parsed = parsed.withColumn("line", F.when(F.col("status") == REJECTED, F.col("line"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = parsed.where(F.col("status") == REJECTED).select(*REJECT_SCHEMA.fieldNames())
        lake.write_layer_by_hour(spark, rejects, lake.rejects, REJECT_SCHEMA, hours)
        lake.write_layer_by_hour(spark, flatten(parsed), lake.clean, CLEAN_LAYER_SCHEMA, hours)
    finally:
        parsed.unpersist()

    clean = lake.read_clean(spark).where(F.col("source_hour").isin(hours))
    refused = {r["source_hour"]: list(r["columns"]) for r in refused_hours(clean).collect()}
    ok_hours = [h for h in hours if h not in refused]
    for h, cols in sorted(refused.items()):
        log.warning("refusing archive hour %s: strings over 255 characters in %s", h, ", ".join(cols))
    rows = with_event_date(clean.where(F.col("source_hour").isin(ok_hours))).select(*FACT_COLUMNS)
    if mode == REPLACE:
        dates, written = lake.replace_fact_hours(spark, rows, ok_hours)
    elif mode == APPEND:
        written = {}
        for r in rows.select(F.coalesce(F.col("event_date").cast("string"), F.lit(HIVE_NULL)), "source_hour").distinct().collect():
            written.setdefault(r[1], []).append(r[0])
        lake.append_load_log(spark, ok_hours, mode, "loading", started, written)
        lake.append_facts(rows)
        dates = sorted({None if d == HIVE_NULL else d for ds in written.values() for d in ds}, key=lambda d: (d is None, d or ""))
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    lake.append_load_log(spark, ok_hours, mode, "loaded", started, written)
    lake.append_load_log(spark, sorted(refused), mode, "failed", started)
    result.loaded, result.refused, result.dates = ok_hours, refused, dates
    return result


def pending_hours(spark: SparkSession, lake: Lake, lines: DataFrame, start: str, end: str) -> list[str]:
    """Hours ``start <= hour < end`` that have archive lines and no successful load in the lake's log."""
    lo = dt.datetime.fromisoformat(start).strftime("%Y-%m-%d-%H")
    hi = dt.datetime.fromisoformat(end).strftime("%Y-%m-%d-%H")
    lake.create_tables(spark)
    loaded = {r[0] for r in lake.read_load_log(spark).where(F.col("status") == "loaded").select("source_hour").distinct().collect()}
    return [h for h in hours_of(lines) if lo <= h < hi and h not in loaded]


def backfill(spark: SparkSession, lake: Lake, lines: DataFrame, start: str, end: str, mode: str = REPLACE) -> LoadResult:
    """Ingest every hour of ``[start, end)`` that is not loaded yet; a rerun loads nothing twice."""
    return load_hours(spark, lake, lines, pending_hours(spark, lake, lines, start, end), mode)


def replace_hours_and_refresh(spark: SparkSession, lake: Lake, lines: DataFrame, land: bool = True, hours: list[str] | None = None) -> list:
    """Replace every hour of ``lines`` in the fact table, then rebuild the three summaries of the affected dates.

    Affected dates are the event dates of the rows removed and of the rows
    added; each is recomputed whole from the new fact table, so keys that lost
    their last event disappear. Hours refused for long strings keep their old
    rows and affect nothing. Returns the affected dates.
    """
    hours = hours_of(lines) if hours is None else hours
    if not hours:
        return []
    before = lake.read_facts(spark).where(F.col("source_hour").isin(hours) & F.col("event_created_at").isNotNull())
    old = {(r[0], r[1]) for r in before.select("source_hour", F.to_date("event_created_at")).distinct().collect()}
    result = load_hours(spark, lake, lines, hours, REPLACE, land=land)
    after = lake.read_facts(spark).where(F.col("source_hour").isin(result.loaded) & F.col("event_created_at").isNotNull())
    new = {r[0] for r in after.select(F.to_date("event_created_at")).distinct().collect()}
    loaded = set(result.loaded)
    affected = sorted({d for h, d in old if h in loaded} | new)
    for name in SUMMARIES:
        rebuild_summary_dates(spark, lake, name, affected)
    return affected


def rebuild_summary_dates(spark: SparkSession, lake: Lake, name: str, dates: list) -> None:
    """Overwrite whole dates of a summary with counts from the lake's fact table (stale keys dropped).

    Events without a type are counted under NULL; unknown repositories and accounts have no row.
    """
    if not dates:
        return
    # The folder of each event date holds exactly that date's rows, so only these folders are read.
    facts = lake.read_facts(spark).where(F.col("event_date").isin(dates))
    counts = daily_counts(facts, SUMMARIES[name])
    fresh = checkpointed(counts if name == "event_type" else counts.dropna(subset=list(SUMMARIES[name].key)))
    lake.write_summary_dates(spark, name, fresh, dates)


def fetch_and_backfill(
    spark: SparkSession, lake: Lake, start: str, end: str, base_url: str, mode: str = REPLACE
) -> tuple[LoadResult, DataFrame]:
    """Fetch, land and load every hour of ``[start, end)`` without a successful load yet.

    The hour manifest is built on the executors and anti-joined with the
    lake's load log; the pending hours are downloaded in parallel into the raw
    layer (a failed or broken download stores nothing and the hour stays
    pending), then the landed hours are parsed, cleaned and loaded. Returns
    the load result and the fetch status rows (one per pending hour).
    """
    lake.create_tables(spark)
    loaded = lake.read_load_log(spark).where(F.col("status") == "loaded").select("source_hour").distinct()
    # One row per hour of the range: a bounded manifest.
    pending = hour_manifest(spark, start, end, base_url=base_url).join(F.broadcast(loaded), "source_hour", "left_anti")
    status = fetch_archives(pending, lake.root).collect()
    fetched = spark.createDataFrame(status, FETCH_SCHEMA)
    hours = sorted(r["source_hour"] for r in status if r["status"] == "landed")
    if not hours:
        return LoadResult(), fetched
    lines = read_raw_lines(spark, lake.root, hours)
    return load_hours(spark, lake, lines, hours, mode, land=False), fetched
