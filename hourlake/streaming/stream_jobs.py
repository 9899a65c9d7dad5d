"""Structured Streaming over the raw layer: hourly archive files arriving in any order.

The source is the raw layer itself, together with its landing log: the
checkpoint records which files and which landings were processed. Restarting
from it resumes with the others, so nothing is lost, whatever the files' times,
and an hour that lands again is loaded again.

* ``fact_load_stream`` loads each micro-batch's hours into the fact table in
  ``foreachBatch``, replacing those hours, and can rebuild the three
  summaries of every date the batch touched. A replayed batch replaces the same
  hours again, so the sink is idempotent.
* ``window_count_stream`` keeps per-hour tumbling-window counts by event
  type in the state store, with no watermark (late events are never
  dropped); each trigger rewrites the small result table.
* ``dedup_stream`` keeps, per event id, the earliest copy in archive order
  (smallest source hour, then line number) whatever the arrival order: the
  arriving files become flat rows with line numbers, and a stateful
  aggregation keeps the best copy per id in the state store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hourlake.functions.paths import source_hour_of_path
from hourlake.operators.dedup import first_per_key
from hourlake.operators.flatten import flat_events
from hourlake.plans import ingest
from hourlake.plans.lake_jobs import new_lake
from hourlake.plans.parsing import PARSED_LINES_SQL, REFUSED_HOURS_SQL
from hourlake.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from hourlake.sources.json_lines import events_only, parse_lines
from hourlake.sources.lake import Lake, overwrite_partitions, path_exists
from hourlake.session import scratch_dir, use_utc
from hourlake.sources.raw import LANDINGS, RAW_RELATIVE, file_system, land_lines, read_raw_lines
from hourlake.sources.tables import archive_lines, event_facts, read_table

log = logging.getLogger(__name__)

DEFAULT_FILES_PER_TRIGGER = 96


# File times say nothing about whether a file was read, so no file is ever too old.
ANY_AGE = "36500d"


def raw_stream(spark: SparkSession, root: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """The lines of landed archive files as a stream of ``value, file_path`` (raw-relative key)."""
    use_utc(spark)
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .option("maxFileAge", ANY_AGE)
        .option("lineSep", "\n")
        .load(f"{root.rstrip('/')}/raw/*/*/")
        .select("value", F.regexp_extract(F.col("_metadata.file_path"), RAW_RELATIVE, 1).alias("file_path"))
    )


def arrival_stream(spark: SparkSession, root: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """``source_hour`` of every archive file that is new or has landed again; no archive is opened.

    New files are found by their names, however they got there. A file source never
    returns to a name it has seen, so repeated landings come from the landing log.
    """
    use_utc(spark)
    files, base = file_system(root)
    files.create_dir(f"{base}/{LANDINGS}", recursive=True)
    options = {"maxFilesPerTrigger": str(files_per_trigger), "maxFileAge": ANY_AGE}
    listing = "path string, modificationTime timestamp, length long, content binary"
    new = spark.readStream.format("binaryFile").schema(listing).options(**options).load(f"{root.rstrip('/')}/raw/*/*/").select("path")
    again = spark.readStream.format("text").options(**options).load(f"{root.rstrip('/')}/{LANDINGS}").select("value")
    return new.union(again).select(source_hour_of_path(F.regexp_extract("path", RAW_RELATIVE, 1)).alias("source_hour"))


def _arrived(batch: DataFrame) -> list[str]:
    """The hours of a batch of arrivals."""
    return sorted(r[0] for r in batch.distinct().collect() if r[0] is not None)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process all that has arrived since the last run, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def fact_load_stream(
    spark: SparkSession, lake: Lake, checkpoint: str, refresh: bool = False, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> StreamingQuery:
    """Process every archive file that landed since the last run: replace its hour in the fact table (and refresh summaries)."""

    def batch(df: DataFrame, batch_id: int) -> None:
        hours = _arrived(df)
        if not hours:
            return
        lines = read_raw_lines(spark, lake.root, hours)
        if refresh:
            dates = ingest.replace_hours_and_refresh(spark, lake, lines, land=False, hours=hours)
            log.info("batch %d refreshed %d dates", batch_id, len(dates))
        else:
            ingest.load_hours(spark, lake, lines, hours, ingest.REPLACE, land=False)

    return run_available(arrival_stream(spark, lake.root, files_per_trigger).writeStream.foreachBatch(batch), checkpoint)


def window_count_stream(
    spark: SparkSession, root: str, result_path: str, checkpoint: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> StreamingQuery:
    """Hourly tumbling-window counts by event type, kept in the state store and written whole each trigger."""
    # Line numbers play no part in the counts, so the stream is parsed directly.
    lines = raw_stream(spark, root, files_per_trigger).select(
        "file_path", F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )
    events = events_only(parse_lines(lines))
    timed = events.select(F.col("created_at").cast("timestamp_ntz").alias("t"), F.col("type").alias("event_type"), "public")
    counts = (
        timed.where(F.col("t").isNotNull())
        .groupBy(F.window("t", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("public")).cast("bigint").alias("n_public"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "n_events", "n_public"
        )
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(result_path)

    return run_available(counts.writeStream.outputMode("complete").foreachBatch(batch), checkpoint)


DEDUP_ORDER = ["source_hour", "line_no"]
DEDUP_COLUMNS = CLEAN_COLUMNS + ["source_hour", "line_no"]
# Flat rows of the arriving archives, by archive hour; the partition column comes last.
FLAT_LINE_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("line_no", T.LongType()), T.StructField("source_hour", T.StringType())])
VERSION_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields
    + [
        T.StructField("source_hour", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def flat_line_stream(
    spark: SparkSession, root: str, flat_table: str, checkpoint: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> StreamingQuery:
    """Number and flatten each arriving file's lines, replacing its hour in a flat-row table.

    Line numbers need the whole file, so this runs per micro-batch; replacing
    whole hours makes a replayed batch harmless.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        if hours := _arrived(df):
            flat = flat_events(read_raw_lines(spark, root, hours), extra=("line_no", "source_hour"))
            overwrite_partitions(flat.select(*FLAT_LINE_SCHEMA.fieldNames()), flat_table, ["source_hour"])

    return run_available(arrival_stream(spark, root, files_per_trigger).writeStream.foreachBatch(batch), checkpoint)


def best_copy_stream(spark: SparkSession, flat_table: str, versions: str, checkpoint: str) -> StreamingQuery:
    """Keep the best copy of each event id in the state store; append the ids a trigger updates.

    The state holds ``min(struct(source_hour, line_no, row))`` per event id,
    so the result does not depend on arrival order, and re-reading replaced
    files cannot make it worse. Each trigger writes the updated ids of its
    batch into its own ``batch_id`` partition (replaced on replay).
    """
    rows = (
        spark.readStream.schema(FLAT_LINE_SCHEMA)
        .option("ignoreMissingFiles", "true")
        .parquet(flat_table)
        .where(F.col("event_id").isNotNull())
    )
    best = rows.groupBy("event_id").agg(
        F.min(F.struct(*DEDUP_ORDER, F.struct(*[c for c in DEDUP_COLUMNS if c not in ("event_id",)]).alias("row"))).alias("m")
    ).select("event_id", "m.row.*")

    def batch(df: DataFrame, batch_id: int) -> None:
        (
            df.select(*DEDUP_COLUMNS)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(versions)
        )

    return run_available(best.writeStream.outputMode("update").foreachBatch(batch), checkpoint)


def dedup_stream(
    spark: SparkSession, root: str, out_root: str, checkpoint: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> None:
    """Keep the earliest copy of each event id in archive order as archive files stream in.

    Two streams with their own checkpoints: the arriving files become flat
    rows with line numbers, and a stateful aggregation over those rows keeps
    the best copy per id. Work per trigger grows with the batch, not with
    the history; the state store remembers the ids already seen.
    """
    flat_table = f"{out_root}/flat"
    flat_line_stream(spark, root, flat_table, f"{checkpoint}/flat", files_per_trigger)
    if path_exists(spark, flat_table):
        best_copy_stream(spark, flat_table, f"{out_root}/versions", f"{checkpoint}/best")


def dedup_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The best copy per event id, plus every row with a NULL event id."""
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{out_root}/versions")
    best = first_per_key(versions.drop("batch_id"), ["event_id"], [F.col(c) for c in DEDUP_ORDER]).select(*DEDUP_COLUMNS)
    nulls = spark.read.schema(FLAT_LINE_SCHEMA).parquet(f"{out_root}/flat").where(F.col("event_id").isNull())
    return best.unionByName(nulls.select(*DEDUP_COLUMNS))


# Queries over the stored tables.



def arrival_waves(lines: DataFrame) -> list[list[str]]:
    """Two waves of arriving hours, later hours first, so files arrive out of order across a restart."""
    hours = ingest.hours_of(lines)
    half = len(hours) // 2
    return [hours[half:], hours[:half]]


def land_wave(lake: Lake, lines: DataFrame, hours: list[str]) -> None:
    land_lines(ingest.only_hours(lines, hours), lake.root).collect()


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive files (in two out-of-order waves, with a restart between) into the fact table."""
    lake = new_lake(spark, "stream-facts")
    lake.import_history(spark, facts=event_facts(spark, data_dir), load_log=read_table(spark, data_dir, "load_log"))
    lines = archive_lines(spark, data_dir)
    checkpoint = scratch_dir(spark, "stream-facts-checkpoint")
    for wave in arrival_waves(lines):
        land_wave(lake, lines, wave)
        fact_load_stream(spark, lake, checkpoint)
    return lake.read_facts(spark)


def stream_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive files into the fact table and keep the event type summary of touched dates current."""
    lake = new_lake(spark, "stream-refresh")
    lake.import_history(
        spark,
        facts=event_facts(spark, data_dir),
        load_log=read_table(spark, data_dir, "load_log"),
        summaries={"event_type": read_table(spark, data_dir, "event_type_days")},
    )
    lines = archive_lines(spark, data_dir)
    checkpoint = scratch_dir(spark, "stream-refresh-checkpoint")
    for wave in arrival_waves(lines):
        land_wave(lake, lines, wave)
        fact_load_stream(spark, lake, checkpoint, refresh=True)
    return lake.read_summary(spark, "event_type")


def stream_hourly_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tumbling-window counts by event type over the streamed archive files."""
    lake = new_lake(spark, "stream-windows")
    lines = archive_lines(spark, data_dir)
    checkpoint = scratch_dir(spark, "stream-windows-checkpoint")
    result = f"{lake.root}/hourly_window_counts"
    for wave in arrival_waves(lines):
        land_wave(lake, lines, wave)
        window_count_stream(spark, lake.root, result, checkpoint)
    return spark.read.parquet(result).select("window_start", "window_end", "event_type", "n_events", "n_public")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed archive events with the earliest copy of each event id kept."""
    lake = new_lake(spark, "stream-dedup")
    lines = archive_lines(spark, data_dir)
    checkpoint = scratch_dir(spark, "stream-dedup-checkpoint")
    out = f"{lake.root}/dedup"
    for wave in arrival_waves(lines):
        land_wave(lake, lines, wave)
        dedup_stream(spark, lake.root, out, checkpoint)
    return dedup_result(spark, out)


_NEW_FACTS_SQL = f"""
{PARSED_LINES_SQL}, {REFUSED_HOURS_SQL},
ok AS (SELECT DISTINCT source_hour FROM p0 WHERE source_hour NOT IN (SELECT source_hour FROM refused)),
new_facts AS (
  SELECT * FROM event_facts WHERE source_hour NOT IN (SELECT source_hour FROM ok)
  UNION ALL
  SELECT event_id, event_type, event_created_at, is_public, user_id, user_login, user_display_login,
         repo_id, repo_name, repo_url, CAST(event_created_at AS DATE) AS event_date, source_hour
  FROM flat WHERE source_hour IN (SELECT source_hour FROM ok)
)"""

STREAM_FACT_LOAD_SQL = f"""
WITH {_NEW_FACTS_SQL}
SELECT * FROM new_facts
"""

STREAM_SUMMARY_REFRESH_SQL = f"""
WITH {_NEW_FACTS_SQL},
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

STREAM_HOURLY_WINDOW_COUNTS_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT date_trunc('hour', event_created_at) AS window_start,
       date_trunc('hour', event_created_at) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS n_events, count(*) FILTER (WHERE is_public) AS n_public
FROM flat WHERE event_created_at IS NOT NULL GROUP BY 1, 2, 3
"""

_DEDUP_COLUMNS = ", ".join(CLEAN_COLUMNS + ["source_hour", "line_no"])

STREAM_DEDUP_EVENTS_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT {_DEDUP_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_hour, line_no) AS rn FROM flat WHERE event_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT {_DEDUP_COLUMNS} FROM flat WHERE event_id IS NULL
"""
