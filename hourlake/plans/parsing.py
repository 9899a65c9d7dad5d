"""Line-level reports over archive lines: scans, parse outcomes, rejects, flat rows, type conforming.

``PARSED_LINES_SQL`` states the parse rules of ``hourlake.sources.json_lines``
in plain SQL over ``archive_lines``; the other ``*_SQL`` constants build on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators import flatten as FL
from hourlake.plans import ingest
from hourlake.sources import json_lines as J
from hourlake.sources.infer import infer_paths
from hourlake.sources.lake import REJECT_SCHEMA, Lake
from hourlake.session import checkpointed, scratch_dir
from hourlake.sources.tables import archive_lines

log = logging.getLogger(__name__)


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines read as nested records with the declared schema, one per object line."""
    return J.scan_events(archive_lines(spark, data_dir))


def json_tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line classified as ok, flagged, rejected or skipped, with its wrong-typed fields."""
    return J.classify(archive_lines(spark, data_dir))


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every non-blank line that is not one JSON object, unchanged, one folder per archive hour.

    The quarantine is written twice (a rerun replaces each hour's folder) and
    read back.
    """
    lake = Lake(scratch_dir(spark, "rejects"))
    lines = archive_lines(spark, data_dir)
    hours = ingest.hours_of(lines)
    for _ in range(2):
        rejects = J.rejected_lines(lines).select(*REJECT_SCHEMA.fieldNames())
        lake.write_layer_by_hour(spark, rejects, lake.rejects, REJECT_SCHEMA, hours)
    return lake.read_rejects(spark)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten renamed fact columns plus ``source_hour``, one row per object line."""
    return FL.flat_events(archive_lines(spark, data_dir))


def parse_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: lines by parse outcome, to spot partial, corrupt or drifting archives."""
    c = J.parse_lines(archive_lines(spark, data_dir)).select("file_path", "source_hour", "status")
    return c.groupBy("file_path", "source_hour").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("status") == s).cast("bigint").alias(f"n_{s}") for s in (J.SKIPPED, J.REJECTED, J.FLAGGED, J.OK)],
    ).drop("file_path")


def string_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact-bound text value over 255 characters, by file, line and column."""
    flat = FL.flat_events(archive_lines(spark, data_dir), extra=("file_path", "line_no"))
    return FL.length_violations(flat, keys=("file_path", "line_no")).select(
        "file_path", "line_no", "column_name", F.col("n_chars").cast("int")
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat rows coerced to the fact schema; hours holding an over-long string are refused whole.

    Each refused hour is reported (logged) with its offending columns; the
    list holds one row per refused hour.
    """
    lines = archive_lines(spark, data_dir)
    refused = checkpointed(_refused_hours(lines))
    for r in refused.collect():
        log.warning("refused archive hour %s: strings over 255 characters in %s", r["source_hour"], ", ".join(r["columns"]))
    return FL.conform(FL.flat_events(lines), refused)


def _refused_hours(lines: DataFrame) -> DataFrame:
    return FL.refused_hours(FL.flat_events(lines.where(FL.may_be_too_long(F.col("line")))))


def refused_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refused archive hour with the columns that hold over-long strings."""
    return _refused_hours(archive_lines(spark, data_dir))


def json_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member path of the object lines, with how many lines hold it, its JSON kinds and merged type."""
    return infer_paths(archive_lines(spark, data_dir))


_KIND = """CASE {t} WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'UBIGINT' THEN 'integer'
  WHEN 'BIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' WHEN 'OBJECT' THEN 'object'
  WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' END"""


def _kind(path: str) -> str:
    return _KIND.format(t=f"json_type(j, '{path}')")


def _wrong(k: str, expected: str) -> str:
    return f"({k} IS NOT NULL AND {k} <> 'null' AND {k} <> '{expected}')"


PARSED_LINES_SQL = f"""
p0 AS (
  SELECT file_path, line_no, line,
         regexp_extract(file_path, 'raw/(\\d{{4}}-\\d{{2}}-\\d{{2}})/(\\d{{2}})/([^/]+)$', 1) || '-' ||
         regexp_extract(file_path, 'raw/(\\d{{4}}-\\d{{2}}-\\d{{2}})/(\\d{{2}})/([^/]+)$', 2) AS source_hour,
         regexp_matches(line, '^\\s*$') AS blank,
         CASE WHEN NOT regexp_matches(line, '^\\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'
              THEN line::JSON END AS j
  FROM archive_lines
), p1 AS (
  SELECT *, {_kind('$.id')} AS k_id, {_kind('$.type')} AS k_type, {_kind('$.created_at')} AS k_created,
         {_kind('$.public')} AS k_public, {_kind('$.actor')} AS k_actor, {_kind('$.repo')} AS k_repo,
         {_kind('$.actor.id')} AS k_actor_id, {_kind('$.actor.login')} AS k_actor_login,
         {_kind('$.actor.display_login')} AS k_actor_display, {_kind('$.repo.id')} AS k_repo_id,
         {_kind('$.repo.name')} AS k_repo_name, {_kind('$.repo.url')} AS k_repo_url,
         TRY_CAST(CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN j->>'$.created_at' END AS TIMESTAMPTZ) AS created_ts
  FROM p0
), parsed AS (
  SELECT *,
    CASE WHEN blank THEN 'skipped' WHEN j IS NULL THEN 'rejected'
         WHEN len(bad) > 0 THEN 'flagged' ELSE 'ok' END AS status,
    CASE WHEN k_id = 'string' THEN j->>'$.id' END AS id,
    CASE WHEN k_type = 'string' THEN j->>'$.type' END AS type,
    created_ts AS created_at,
    CASE WHEN k_public = 'boolean' THEN CAST(j->>'$.public' AS BOOLEAN) END AS public,
    CASE WHEN k_actor = 'object' AND k_actor_id = 'integer' THEN j->>'$.actor.id' END AS actor_id_text,
    CASE WHEN k_actor = 'object' AND k_actor_login = 'string' THEN j->>'$.actor.login' END AS actor_login,
    CASE WHEN k_actor = 'object' AND k_actor_display = 'string' THEN j->>'$.actor.display_login' END AS actor_display_login,
    CASE WHEN k_repo = 'object' AND k_repo_id = 'integer' THEN j->>'$.repo.id' END AS repo_id_text,
    CASE WHEN k_repo = 'object' AND k_repo_name = 'string' THEN j->>'$.repo.name' END AS repo_name,
    CASE WHEN k_repo = 'object' AND k_repo_url = 'string' THEN j->>'$.repo.url' END AS repo_url
  FROM (SELECT *, CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE list_filter([
      CASE WHEN {_wrong('k_actor', 'object')} THEN 'actor' END,
      CASE WHEN {_wrong('k_actor_display', 'string')} THEN 'actor.display_login' END,
      CASE WHEN {_wrong('k_actor_id', 'integer')} THEN 'actor.id' END,
      CASE WHEN {_wrong('k_actor_login', 'string')} THEN 'actor.login' END,
      CASE WHEN {_wrong('k_created', 'string')} OR (k_created = 'string' AND created_ts IS NULL) THEN 'created_at' END,
      CASE WHEN {_wrong('k_id', 'string')} THEN 'id' END,
      CASE WHEN {_wrong('k_public', 'boolean')} THEN 'public' END,
      CASE WHEN {_wrong('k_repo', 'object')} THEN 'repo' END,
      CASE WHEN {_wrong('k_repo_id', 'integer')} THEN 'repo.id' END,
      CASE WHEN {_wrong('k_repo_name', 'string')} THEN 'repo.name' END,
      CASE WHEN {_wrong('k_repo_url', 'string')} THEN 'repo.url' END,
      CASE WHEN {_wrong('k_type', 'string')} THEN 'type' END
    ], lambda x: x IS NOT NULL) END AS bad FROM p1)
), flat AS (
  SELECT file_path, line_no, id AS event_id, type AS event_type, timezone('UTC', created_at) AS event_created_at,
         public AS is_public, actor_id_text AS user_id, actor_login AS user_login,
         actor_display_login AS user_display_login, repo_id_text AS repo_id, repo_name, repo_url, source_hour
  FROM parsed WHERE status IN ('ok', 'flagged')
)"""

JSON_SCAN_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_path, line_no, id, type, created_at, public,
       CASE WHEN k_actor = 'object' THEN struct_pack(id := CAST(actor_id_text AS BIGINT), login := actor_login,
            display_login := actor_display_login) END AS actor,
       CASE WHEN k_repo = 'object' THEN struct_pack(id := CAST(repo_id_text AS BIGINT), name := repo_name, url := repo_url) END AS repo,
       source_hour
FROM parsed WHERE status IN ('ok', 'flagged')
"""

JSON_TOLERANT_SCAN_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_path, line_no, status, CASE WHEN status = 'flagged' THEN bad ELSE []::VARCHAR[] END AS bad_fields FROM parsed
"""

REJECT_QUARANTINE_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_path, line_no, source_hour, line FROM parsed WHERE status = 'rejected'
"""

FLATTEN_EVENTS_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT * EXCLUDE (file_path, line_no) FROM flat
"""

PARSE_QUALITY_HOURLY_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT source_hour, count(*) AS n_lines, count(*) FILTER (WHERE status = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE status = 'rejected') AS n_rejected, count(*) FILTER (WHERE status = 'flagged') AS n_flagged,
       count(*) FILTER (WHERE status = 'ok') AS n_ok
FROM parsed GROUP BY file_path, source_hour
"""

_TEXT_COLUMNS = ["event_id", "event_type", "user_id", "user_login", "user_display_login", "repo_id", "repo_name", "repo_url"]

STRING_LENGTH_VIOLATIONS_SQL = f"""
WITH {PARSED_LINES_SQL}, u AS (
  {" UNION ALL ".join(f"SELECT file_path, line_no, '{c}' AS column_name, {c} AS v FROM flat" for c in _TEXT_COLUMNS)}
)
SELECT file_path, line_no, column_name, CAST(length(v) AS INTEGER) AS n_chars FROM u WHERE length(v) > 255
"""

REFUSED_HOURS_SQL = f"""
refused AS (
  SELECT DISTINCT source_hour FROM flat
  WHERE {" OR ".join(f"length({c}) > 255" for c in _TEXT_COLUMNS)}
)"""

CONFORM_TYPES_SQL = f"""
WITH {PARSED_LINES_SQL}, {REFUSED_HOURS_SQL}
SELECT event_id, event_type, event_created_at, is_public, user_id, user_login, user_display_login,
       repo_id, repo_name, repo_url, CAST(event_created_at AS DATE) AS event_date, source_hour
FROM flat WHERE source_hour NOT IN (SELECT source_hour FROM refused)
"""

REFUSED_HOUR_REPORT_SQL = f"""
WITH {PARSED_LINES_SQL}, u AS (
  {" UNION ALL ".join(f"SELECT source_hour, '{c}' AS column_name, {c} AS v FROM flat" for c in _TEXT_COLUMNS)}
)
SELECT source_hour, list_sort(list_distinct(list(column_name))) AS columns, count(*) AS n_values
FROM u WHERE length(v) > 255 GROUP BY 1
"""
