"""Fetch and load bookkeeping: what is landed, loaded, pending, doubled or out of step.

Hour sets (archive hours, loaded hours, a manifest range) hold at most one
row per archive hour, a few thousand per year of history, so they are
broadcast where they meet the line or fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions import paths as P
from hourlake.operators.flatten import any_too_long, flat_events
from hourlake.plans.parsing import PARSED_LINES_SQL, REFUSED_HOURS_SQL
from hourlake.sources.json_lines import REJECTED, SKIPPED, is_event, parse_lines
from hourlake.sources.manifest import hour_manifest
from hourlake.sources.tables import archive_lines, read_table

# Ranges of the backfill reports, [start, end) in whole UTC hours.
BACKFILL_START = "2026-10-31 00:00:00"
BACKFILL_END = "2026-11-07 00:00:00"
PENDING_END = "2026-11-07 03:00:00"

# Root of the lake in the path reports.
REPORT_ROOT = "/lake"
REPORT_KEY_ROOT = "lake"


def archive_hours(lines: DataFrame) -> DataFrame:
    """Distinct archive hours that have a file, read from ``file_path`` alone."""
    return lines.select(P.source_hour_of_path(F.col("file_path")).alias("source_hour")).distinct()


def loaded_hours(load_log: DataFrame) -> DataFrame:
    return load_log.where(F.col("status") == "loaded").select("source_hour").distinct()


def last_fetch(fetch_attempts: DataFrame) -> DataFrame:
    """Per hour: the attempt with the latest ``attempted_at``, ties to the larger ``attempt_id``."""
    return fetch_attempts.groupBy("source_hour").agg(
        F.max(F.struct("attempted_at", "attempt_id", "status", "http_status")).alias("last")
    )


def double_loaded_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive hours with two or more successful loads, whose rows the fact table may hold twice."""
    log = read_table(spark, data_dir, "load_log").where(F.col("status") == "loaded")
    return (
        log.groupBy("source_hour")
        .agg(
            F.count(F.lit(1)).alias("n_loaded"),
            F.count_if(F.col("mode") == "append").cast("bigint").alias("n_append"),
            F.min("started_at").alias("first_loaded_at"),
            F.max("started_at").alias("last_loaded_at"),
        )
        .where(F.col("n_loaded") >= 2)
    )


DOUBLE_LOADED_HOURS_SQL = """
SELECT source_hour, count(*) AS n_loaded, count(*) FILTER (WHERE mode = 'append') AS n_append,
       min(started_at) AS first_loaded_at, max(started_at) AS last_loaded_at
FROM load_log WHERE status = 'loaded' GROUP BY 1 HAVING count(*) >= 2
"""


def latest_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive hour: how many download attempts, when, and how the last one ended."""
    a = read_table(spark, data_dir, "fetch_attempts")
    return a.groupBy("source_hour").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.min("attempted_at").alias("first_attempted_at"),
        F.max("attempted_at").alias("last_attempted_at"),
        F.max(F.struct("attempted_at", "attempt_id", "status", "http_status")).alias("last"),
        F.max(F.col("status") == "ok").alias("ever_ok"),
    ).select(
        "source_hour",
        "n_attempts",
        "first_attempted_at",
        "last_attempted_at",
        F.col("last.status").alias("last_status"),
        F.col("last.http_status").alias("last_http_status"),
        "ever_ok",
    )


LATEST_FETCH_STATUS_SQL = """
SELECT source_hour, count(*) AS n_attempts, min(attempted_at) AS first_attempted_at,
       max(attempted_at) AS last_attempted_at,
       arg_max_null(status, (attempted_at, attempt_id)) AS last_status,
       arg_max_null(http_status, (attempted_at, attempt_id)) AS last_http_status,
       bool_or(status = 'ok') AS ever_ok
FROM fetch_attempts GROUP BY 1
"""


def pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the range not loaded yet, whether their archive is landed, and how the last fetch ended."""
    m = hour_manifest(spark, BACKFILL_START, PENDING_END).select("source_hour")
    loaded = loaded_hours(read_table(spark, data_dir, "load_log"))
    landed = archive_hours(archive_lines(spark, data_dir)).withColumn("has_archive", F.lit(True))
    fetch = last_fetch(read_table(spark, data_dir, "fetch_attempts"))
    return (
        m.join(F.broadcast(loaded), "source_hour", "left_anti")
        .join(F.broadcast(landed), "source_hour", "left")
        .join(F.broadcast(fetch), "source_hour", "left")
        .select(
            "source_hour",
            F.coalesce("has_archive", F.lit(False)).alias("has_archive"),
            F.col("last.status").alias("last_fetch_status"),
        )
    )


_ARCHIVE_HOURS_SQL = """
archive_hours AS (
  SELECT DISTINCT regexp_extract(file_path, 'raw/(\\d{4}-\\d{2}-\\d{2})/(\\d{2})/', 1) || '-' ||
                  regexp_extract(file_path, 'raw/(\\d{4}-\\d{2}-\\d{2})/(\\d{2})/', 2) AS source_hour
  FROM archive_lines
), last_fetch AS (
  SELECT source_hour, arg_max_null(status, (attempted_at, attempt_id)) AS last_status FROM fetch_attempts GROUP BY 1
), loaded AS (SELECT DISTINCT source_hour FROM load_log WHERE status = 'loaded')"""


def _hours_sql(start: str, end: str) -> str:
    return f"""hours AS (
  SELECT strftime(h, '%Y-%m-%d-%H') AS source_hour
  FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR) AS t(h)
)"""


PENDING_HOURS_SQL = f"""
WITH {_ARCHIVE_HOURS_SQL}, {_hours_sql(BACKFILL_START, PENDING_END)}
SELECT h.source_hour, a.source_hour IS NOT NULL AS has_archive, f.last_status AS last_fetch_status
FROM hours h LEFT JOIN archive_hours a USING (source_hour) LEFT JOIN last_fetch f USING (source_hour)
WHERE h.source_hour NOT IN (SELECT source_hour FROM loaded)
"""


def archive_fetch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose fetch log and raw layer disagree."""
    fetch = last_fetch(read_table(spark, data_dir, "fetch_attempts")).select("source_hour", F.col("last.status").alias("last_status"))
    landed = archive_hours(archive_lines(spark, data_dir)).withColumn("landed", F.lit(True))
    j = fetch.join(landed, "source_hour", "full")
    ok = F.coalesce(F.col("last_status") == "ok", F.lit(False))
    has = F.coalesce(F.col("landed"), F.lit(False))
    return j.where(ok != has).select(
        "source_hour",
        F.when(ok, "fetched_not_landed").otherwise("landed_last_fetch_not_ok").alias("issue"),
        "last_status",
    )


ARCHIVE_FETCH_RECONCILE_SQL = f"""
WITH {_ARCHIVE_HOURS_SQL}, j AS (
  SELECT coalesce(f.source_hour, a.source_hour) AS source_hour, coalesce(f.last_status = 'ok', false) AS ok,
         a.source_hour IS NOT NULL AS landed, f.last_status
  FROM last_fetch f FULL JOIN archive_hours a USING (source_hour)
)
SELECT source_hour, CASE WHEN ok THEN 'fetched_not_landed' ELSE 'landed_last_fetch_not_ok' END AS issue, last_status
FROM j WHERE ok <> landed
"""


def touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event dates whose summaries a load of the pending hours changes, late events included."""
    lines = archive_lines(spark, data_dir)
    loaded = loaded_hours(read_table(spark, data_dir, "load_log"))
    flat = flat_events(lines).join(F.broadcast(loaded), "source_hour", "left_anti").where(F.col("event_created_at").isNotNull())
    d = F.to_date("event_created_at")
    return (
        flat.withColumn("aggregation_date", d)
        .groupBy("aggregation_date")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(P.source_hour_date(F.col("source_hour")) > F.col("aggregation_date")).cast("bigint").alias("n_late"),
            F.min("source_hour").alias("first_hour"),
            F.max("source_hour").alias("last_hour"),
        )
    )


TOUCHED_DATES_SQL = f"""
WITH {PARSED_LINES_SQL}, loaded AS (SELECT DISTINCT source_hour FROM load_log WHERE status = 'loaded')
SELECT CAST(event_created_at AS DATE) AS aggregation_date, count(*) AS n_events,
       count(*) FILTER (WHERE CAST(substr(source_hour, 1, 10) AS DATE) > CAST(event_created_at AS DATE)) AS n_late,
       min(source_hour) AS first_hour, max(source_hour) AS last_hour
FROM flat WHERE event_created_at IS NOT NULL AND source_hour NOT IN (SELECT source_hour FROM loaded)
GROUP BY 1
"""


def partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-layer keys of the archive files, rebuilt from the root and the hour alone.

    A file name that does not end in ``.json.gz`` fails the query.
    """
    files = archive_lines(spark, data_dir).select("file_path").distinct()
    hour = P.checked_source_hour_of_key(F.col("file_path"))
    with_hour = files.select("file_path", hour.alias("source_hour"))
    return with_hour.select(
        "file_path", "source_hour", P.partition_key(REPORT_KEY_ROOT, P.hour_start(F.col("source_hour"))).alias("raw_key")
    )


PARTITION_KEY_SQL = """
WITH f AS (SELECT DISTINCT file_path FROM archive_lines),
h AS (SELECT file_path, regexp_extract(file_path, 'raw/(\\d{4}-\\d{2}-\\d{2})/(\\d{2})/', 1) AS d,
             regexp_extract(file_path, 'raw/(\\d{4}-\\d{2}-\\d{2})/(\\d{2})/', 2) AS hh FROM f)
SELECT file_path, d || '-' || hh AS source_hour, 'lake/raw/' || d || '/' || hh || '/events.json.gz' AS raw_key FROM h
"""


def clean_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and reject folders of each archive hour, from the lake root and the hour alone."""
    hours = archive_hours(archive_lines(spark, data_dir))
    return hours.select(
        "source_hour",
        P.clean_path(REPORT_ROOT, F.col("source_hour")).alias("clean_path"),
        P.rejects_path(REPORT_ROOT, F.col("source_hour")).alias("rejects_path"),
    )


CLEAN_PATH_SQL = f"""
WITH {_ARCHIVE_HOURS_SQL}
SELECT source_hour, '/lake/clean/source_hour=' || source_hour AS clean_path,
       '/lake/rejects/source_hour=' || source_hour AS rejects_path
FROM archive_hours
"""


def backfill_hour_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a backfill of the range does with each hour: skip, load, refuse, or wait for the archive."""
    m = hour_manifest(spark, BACKFILL_START, BACKFILL_END).select("source_hour")
    loaded = loaded_hours(read_table(spark, data_dir, "load_log")).withColumn("is_loaded", F.lit(True))
    # One parse: rows and the long-string flag per hour in a single aggregation.
    rows = flat_events(archive_lines(spark, data_dir)).groupBy("source_hour").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(any_too_long()).alias("refused")
    )
    landed = archive_hours(archive_lines(spark, data_dir)).withColumn("landed", F.lit(True))
    j = (
        m.join(F.broadcast(loaded), "source_hour", "left")
        .join(F.broadcast(landed), "source_hour", "left")
        .join(F.broadcast(rows), "source_hour", "left")
    )
    status = (
        F.when(F.col("is_loaded"), "already_loaded")
        .when(F.col("landed").isNull(), "no_archive")
        .when(F.col("refused"), "refused")
        .otherwise("loaded")
    )
    return j.select(
        "source_hour",
        status.alias("status"),
        F.when(status.isin("loaded", "refused"), F.coalesce("n_rows", F.lit(0))).cast("bigint").alias("n_rows"),
    )


BACKFILL_HOUR_STATUS_SQL = f"""
WITH {PARSED_LINES_SQL}, {REFUSED_HOURS_SQL}, {_ARCHIVE_HOURS_SQL}, {_hours_sql(BACKFILL_START, BACKFILL_END)},
n AS (SELECT source_hour, count(*) AS n_rows FROM flat GROUP BY 1),
s AS (
  SELECT h.source_hour,
         CASE WHEN h.source_hour IN (SELECT source_hour FROM loaded) THEN 'already_loaded'
              WHEN h.source_hour NOT IN (SELECT source_hour FROM archive_hours) THEN 'no_archive'
              WHEN h.source_hour IN (SELECT source_hour FROM refused) THEN 'refused'
              ELSE 'loaded' END AS status,
         coalesce(n.n_rows, 0) AS n_rows
  FROM hours h LEFT JOIN n USING (source_hour)
)
SELECT source_hour, status, CASE WHEN status IN ('loaded', 'refused') THEN n_rows END AS n_rows FROM s
"""


# An archive hour is flagged when its events fall below half of, or above
# twice, the typical volume of that hour of the day, or when more than 5% of
# its non-blank lines are not JSON objects.
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 2.0
MAX_REJECT_SHARE = 0.05


def hourly_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive hours whose volume suggests a partial, doubled or broken file.

    The expected volume of each hour of the day is learned from the loaded
    history; see ``volume_anomalies``.
    """
    return volume_anomalies(read_table(spark, data_dir, "event_facts"), archive_lines(spark, data_dir))


def volume_anomalies(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each archive hour's volume with the typical volume of its hour of the day.

    The expectation is the median number of fact rows per archive hour at
    that hour of the day in ``history`` (one value per history hour, so the
    groups are small). Output: one row per archive hour of ``lines`` with its
    counts, the expectation, the ratio and a verdict (``normal``,
    ``partial``, ``surge`` or ``corrupt``).
    """
    per_hour = (
        history.groupBy("source_hour")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("hour_of_day", F.substring("source_hour", 12, 2).cast("int"))
    )
    expected = per_hour.groupBy("hour_of_day").agg(
        F.median("n").cast("double").alias("expected_events"), F.count(F.lit(1)).alias("n_history_hours")
    )
    parsed = parse_lines(lines).select("source_hour", "status")
    observed = parsed.groupBy("source_hour").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_event(F.col("status"))).cast("bigint").alias("n_events"),
        F.count_if(F.col("status") == REJECTED).cast("bigint").alias("n_rejected"),
        F.count_if(F.col("status") != SKIPPED).cast("bigint").alias("n_nonblank"),
    ).withColumn("hour_of_day", F.substring("source_hour", 12, 2).cast("int"))
    # One row per hour of the day: a fixed-size side.
    j = observed.join(F.broadcast(expected), "hour_of_day", "left")
    ratio = F.col("n_events") / F.col("expected_events")
    reject_share = F.col("n_rejected") / F.greatest(F.col("n_nonblank"), F.lit(1))
    verdict = (
        F.when(reject_share > MAX_REJECT_SHARE, "corrupt")
        .when(ratio < LOW_VOLUME_RATIO, "partial")
        .when(ratio > HIGH_VOLUME_RATIO, "surge")
        .otherwise("normal")
    )
    return j.select(
        "source_hour",
        "n_lines",
        "n_events",
        "n_rejected",
        "expected_events",
        ratio.cast("double").alias("volume_ratio"),
        verdict.alias("verdict"),
        (verdict != "normal").alias("is_anomaly"),
    )


def archive_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download URLs rebuilt from each logged hour, checked against the URLs the fetch log used.

    The base is the part of a logged URL before its file name; the URL is
    ``<base>/yyyy-MM-dd-H.json.gz`` with the hour not zero-padded. One row per
    (hour, logged URL).
    """
    a = read_table(spark, data_dir, "fetch_attempts").select("source_hour", F.col("url").alias("logged_url")).distinct()
    base = F.regexp_extract(F.col("logged_url"), r"^(.*)/[^/]*$", 1)
    hour_ts = P.hour_start(F.col("source_hour"))
    rebuilt = F.concat(base, F.lit("/"), F.date_format(hour_ts, "yyyy-MM-dd-H"), F.lit(P.RAW_SUFFIX))
    return a.select("source_hour", rebuilt.alias("url"), "logged_url", (rebuilt == F.col("logged_url")).alias("matches_log"))


ARCHIVE_URL_SQL = """
WITH a AS (SELECT DISTINCT source_hour, url AS logged_url FROM fetch_attempts),
b AS (SELECT *, regexp_extract(logged_url, '^(.*)/[^/]*$', 1) || '/' ||
                strftime(strptime(source_hour, '%Y-%m-%d-%H'), '%Y-%m-%d-') ||
                CAST(CAST(substr(source_hour, 12, 2) AS INTEGER) AS VARCHAR) || '.json.gz' AS url FROM a)
SELECT source_hour, url, logged_url, url = logged_url AS matches_log FROM b
"""


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded archive hour: when its first successful load finished and how long after the hour closed.

    ``latency_minutes`` is the time from the end of the archive hour (its
    start plus one hour, UTC) to the earliest ``finished_at`` of its loads
    with status ``loaded``; negative values mean a load finished before the
    hour closed. ``n_loads`` counts those loads.
    """
    log = read_table(spark, data_dir, "load_log").where(F.col("status") == "loaded")
    per_hour = log.groupBy("source_hour").agg(
        F.min("finished_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("n_loads")
    )
    hour_end = (P.hour_start(F.col("source_hour")) + F.expr("INTERVAL 1 HOUR")).cast("timestamp")
    latency = (F.unix_micros(F.col("first_loaded_at")) - F.unix_micros(hour_end)) / F.lit(60_000_000.0)
    return per_hour.select("source_hour", "first_loaded_at", latency.cast("double").alias("latency_minutes"), "n_loads")


LOAD_LATENCY_SQL = """
SELECT source_hour, min(finished_at) AS first_loaded_at,
       (epoch_us(min(finished_at)) - epoch_us(strptime(source_hour, '%Y-%m-%d-%H') + INTERVAL 1 HOUR)) / 60000000.0 AS latency_minutes,
       count(*) AS n_loads
FROM load_log WHERE status = 'loaded' GROUP BY 1
"""
