"""Summary jobs: window upserts, the daily refresh and the parameterised SQL template.

Each function of ``(spark, data_dir)`` seeds a lake in a fresh folder with
the stored summaries of ``data_dir``, runs the job against the fact table and
returns the resulting summary tables read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.keys import KeyViolation
from hourlake.operators.summaries import daily_counts, window_summary
from hourlake.operators.upsert import upsert_summary
from hourlake.plans.windowed import (
    DAILY_EVENT_SUMMARY_SQL,
    REPO_ACTIVITY_SUMMARY_SQL,
    REPORT_HI,
    REPORT_LO,
    USER_ACTIVITY_SUMMARY_SQL,
)
from hourlake.schemas import SUMMARIES
from hourlake.session import scratch_dir
from hourlake.sources.lake import SUMMARY_TABLES, Lake
from hourlake.sources.tables import event_facts, read_table

log = logging.getLogger(__name__)

# Whole dates recomputed by the daily refresh (both included).
REFRESH_FIRST_DATE = "2026-10-29"
REFRESH_LAST_DATE = "2026-10-31"


def seeded_lake(spark: SparkSession, data_dir: str, name: str, summaries: list[str]) -> Lake:
    lake = Lake(scratch_dir(spark, name))
    lake.import_history(spark, summaries={s: read_table(spark, data_dir, SUMMARY_TABLES[s]) for s in summaries})
    return lake


def window_upsert(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Upsert the summary ``name`` of the report window into the stored one; a failed check leaves it unchanged."""
    lake = seeded_lake(spark, data_dir, f"{name}-upsert", [name])
    incoming = window_summary(event_facts(spark, data_dir), SUMMARIES[name], REPORT_LO, REPORT_HI)
    try:
        upsert_summary(spark, lake, name, incoming)
    except KeyViolation as e:
        log.error("%s summary upsert failed, stored table unchanged: %s", name, e)
    return lake.read_summary(spark, name)


def event_type_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event type summary after upserting the report window's counts."""
    return window_upsert(spark, data_dir, "event_type")


def repo_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored repository summary after upserting the report window's counts."""
    return window_upsert(spark, data_dir, "repo")


def user_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored account summary after upserting the report window's counts."""
    return window_upsert(spark, data_dir, "user")


def _upsert_sql(table: str, incoming: str, key: list[str]) -> str:
    key_null = " OR ".join(f"{k} IS NULL" for k in key)
    match = " AND ".join(f"s.{k} = i.{k}" for k in key)
    return f"""
WITH i AS ({incoming}),
bad AS (SELECT count(*) AS n FROM (SELECT {", ".join(key)} FROM i GROUP BY ALL HAVING count(*) > 1 OR {key_null}))
SELECT * FROM {table} WHERE (SELECT n FROM bad) > 0
UNION ALL
SELECT * FROM {table} s WHERE (SELECT n FROM bad) = 0 AND NOT EXISTS (SELECT 1 FROM i WHERE {match})
UNION ALL
SELECT * FROM i WHERE (SELECT n FROM bad) = 0
"""


EVENT_TYPE_SUMMARY_UPSERT_SQL = _upsert_sql("event_type_days", DAILY_EVENT_SUMMARY_SQL, ["aggregation_date", "event_type"])
REPO_SUMMARY_UPSERT_SQL = _upsert_sql("repo_days", REPO_ACTIVITY_SUMMARY_SQL, ["aggregation_date", "repo_id", "repo_name"])
USER_SUMMARY_UPSERT_SQL = _upsert_sql("user_days", USER_ACTIVITY_SUMMARY_SQL, ["aggregation_date", "user_id"])


def refresh_dates(spark: SparkSession, lake: Lake, facts: DataFrame, dates: list[dt.date]) -> dict[str, str]:
    """Recompute the three summaries for whole ``dates`` and upsert each on its own.

    A summary whose computed keys fail the key check is not written; the
    others still are. Returns the outcome per summary.
    """
    # One pruned scan feeds all three summaries: the six columns they need,
    # for the refreshed dates only, kept in memory and on disk meanwhile.
    needed = ["event_created_at", "event_type", "is_public", "user_id", "repo_id", "repo_name"]
    dated = facts.where(F.to_date("event_created_at").isin(dates)).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    outcome = {}
    try:
        for name, summary in SUMMARIES.items():
            try:
                upsert_summary(spark, lake, name, daily_counts(dated, summary))
                outcome[name] = "written"
            except KeyViolation as e:
                log.error("refresh of the %s summary failed, stored rows kept: %s", name, e)
                outcome[name] = "failed"
    finally:
        dated.unpersist()
    return outcome


def _date_range(first: str, last: str) -> list[dt.date]:
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]


SUMMARY_COLUMNS = [
    "summary",
    "aggregation_date",
    "event_type",
    "repo_id",
    "repo_name",
    "user_id",
    "total_events",
    "total_public_events",
    "total_private_events",
]


def all_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    """The three stored summaries in one frame, tagged by ``summary``; columns outside a summary are NULL."""
    parts = []
    for name, summary in SUMMARIES.items():
        df = lake.read_summary(spark, name)
        cols = [
            F.lit(name).alias("summary")
            if c == "summary"
            else (F.col(c) if c in summary.columns else F.lit(None).cast("bigint" if c.startswith("total") else "string").alias(c))
            for c in SUMMARY_COLUMNS
        ]
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert the three summaries for the refresh dates, twice; the resulting tables."""
    lake = seeded_lake(spark, data_dir, "refresh", list(SUMMARIES))
    facts = event_facts(spark, data_dir)
    dates = _date_range(REFRESH_FIRST_DATE, REFRESH_LAST_DATE)
    for _ in range(2):
        refresh_dates(spark, lake, facts, dates)
    return all_summaries(spark, lake)


def _refresh_sql() -> str:
    dates = f"CAST(event_created_at AS DATE) BETWEEN DATE '{REFRESH_FIRST_DATE}' AND DATE '{REFRESH_LAST_DATE}'"
    f = f"(SELECT * FROM event_facts WHERE {dates})"
    t = f"""SELECT CAST(event_created_at AS DATE) AS aggregation_date, event_type, count(*) AS total_events,
       count(*) FILTER (WHERE is_public) AS total_public_events, count(*) FILTER (WHERE NOT is_public) AS total_private_events
       FROM {f} GROUP BY 1, 2"""
    r = f"""SELECT CAST(event_created_at AS DATE) AS aggregation_date, repo_id, repo_name, count(*) AS total_events
       FROM {f} GROUP BY 1, 2, 3"""
    u = f"""SELECT CAST(event_created_at AS DATE) AS aggregation_date, user_id, count(*) AS total_events,
       count(*) FILTER (WHERE is_public) AS total_public_events, count(*) FILTER (WHERE NOT is_public) AS total_private_events
       FROM {f} GROUP BY 1, 2"""
    et = _upsert_sql("event_type_days", t, ["aggregation_date", "event_type"])
    rp = _upsert_sql("repo_days", r, ["aggregation_date", "repo_id", "repo_name"])
    us = _upsert_sql("user_days", u, ["aggregation_date", "user_id"])
    return f"""
SELECT 'event_type' AS summary, aggregation_date, event_type, NULL::VARCHAR AS repo_id, NULL::VARCHAR AS repo_name,
       NULL::VARCHAR AS user_id, total_events, total_public_events, total_private_events FROM ({et})
UNION ALL
SELECT 'repo', aggregation_date, NULL, repo_id, repo_name, NULL, total_events, NULL::BIGINT, NULL::BIGINT FROM ({rp})
UNION ALL
SELECT 'user', aggregation_date, NULL, NULL, NULL, user_id, total_events, total_public_events, total_private_events FROM ({us})
"""


DAILY_REFRESH_SQL = _refresh_sql()


# The stored SQL text of the template job: the daily event type summary of a
# window, with the table and both bounds passed as parameters.
EVENT_TYPE_WINDOW_TEMPLATE = """
SELECT CAST(event_created_at AS DATE) AS aggregation_date,
       event_type,
       count(*) AS total_events,
       count_if(is_public) AS total_public_events,
       count_if(NOT is_public) AS total_private_events
FROM IDENTIFIER(:table)
WHERE event_created_at >= CAST(:lo AS TIMESTAMP_NTZ)
  AND event_created_at < CAST(:hi AS TIMESTAMP_NTZ)
GROUP BY 1, 2
"""

TEMPLATE_TARGET = "event_type_window_summary"


def run_template(spark: SparkSession, sql_text: str, params: dict[str, str], target: str, location: str) -> DataFrame:
    """Run a stored SQL text with named parameters and save the result as ``target``, replacing it.

    Parameters are bound as values (``:name``, table names through
    ``IDENTIFIER``), never pasted into the text. The table is external, at
    ``location``.
    """
    result = spark.sql(sql_text, args=params)
    result.write.mode("overwrite").option("path", location).saveAsTable(target)
    return spark.table(target)


def sql_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event type summary template over the fact table for the report window, saved twice as a named table."""
    facts = event_facts(spark, data_dir)
    facts.createOrReplaceTempView("event_facts")
    location = scratch_dir(spark, "template")
    params = {"table": "event_facts", "lo": REPORT_LO, "hi": REPORT_HI}
    run_template(spark, EVENT_TYPE_WINDOW_TEMPLATE, params, TEMPLATE_TARGET, location)
    return run_template(spark, EVENT_TYPE_WINDOW_TEMPLATE, params, TEMPLATE_TARGET, location)


SQL_TEMPLATE_SQL = DAILY_EVENT_SUMMARY_SQL
