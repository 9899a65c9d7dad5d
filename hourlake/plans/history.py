"""Reports on the loaded history: partitions, late events, repeated ids and repository renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlake.functions.paths import hour_start, source_hour_date
from hourlake.operators.dedup import first_per_key
from hourlake.operators.flatten import flat_events
from hourlake.schemas import FACT_COLUMNS
from hourlake.sources.tables import archive_lines, event_facts


def fact_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct whole rows and time range per (event_date, source_hour) partition.

    Distinct rows are counted in two aggregations (whole rows first), which
    keeps NULL values as values and needs no row expansion.
    """
    f = event_facts(spark, data_dir)
    whole = f.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return whole.groupBy("event_date", "source_hour").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min("event_created_at").alias("min_created_at"),
        F.max("event_created_at").alias("max_created_at"),
    )


FACT_PARTITION_STATS_SQL = """
WITH whole AS (SELECT *, count(*) AS copies FROM event_facts GROUP BY ALL)
SELECT event_date, source_hour, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
       min(event_created_at) AS min_created_at, max(event_created_at) AS max_created_at
FROM whole GROUP BY 1, 2
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive hour: rows created before the hour began, and the largest lag in seconds."""
    f = event_facts(spark, data_dir).withColumn("_start", hour_start(F.col("source_hour")))
    late = F.col("event_created_at") < F.col("_start")
    lag = F.expr("timestampdiff(SECOND, event_created_at, _start)")
    return f.groupBy("source_hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).cast("bigint").alias("n_late"),
        F.max(F.when(late, lag)).cast("bigint").alias("max_lag_seconds"),
        F.count_if(late & (F.to_date("event_created_at") < F.to_date("_start"))).cast("bigint").alias("n_other_day"),
    )


LATE_EVENT_REPORT_SQL = """
WITH f AS (SELECT *, strptime(source_hour, '%Y-%m-%d-%H') AS s FROM event_facts)
SELECT source_hour, count(*) AS n_rows,
       count(*) FILTER (WHERE event_created_at < s) AS n_late,
       CAST(max(floor(epoch(s) - epoch(event_created_at))) FILTER (WHERE event_created_at < s) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE event_created_at < s AND CAST(event_created_at AS DATE) < CAST(s AS DATE)) AS n_other_day
FROM f GROUP BY 1
"""


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: rows that arrived through archive hours of later dates."""
    f = event_facts(spark, data_dir).where(F.col("event_created_at").isNotNull())
    d = F.to_date("event_created_at")
    return (
        f.withColumn("event_date", d)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(source_hour_date(F.col("source_hour")) > F.col("event_date")).cast("bigint").alias("n_late_days"),
            F.max("source_hour").alias("last_source_hour"),
        )
    )


LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(event_created_at AS DATE) AS event_date, count(*) AS n_events,
       count(*) FILTER (WHERE CAST(substr(source_hour, 1, 10) AS DATE) > CAST(event_created_at AS DATE)) AS n_late_days,
       max(source_hour) AS last_source_hour
FROM event_facts WHERE event_created_at IS NOT NULL GROUP BY 1
"""


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids held by two or more fact rows, with their archive hours and whether the copies agree."""
    f = event_facts(spark, data_dir).where(F.col("event_id").isNotNull())
    rest = F.struct(*[c for c in FACT_COLUMNS if c not in ("event_id", "source_hour")])
    per_hour = f.groupBy("event_id", "source_hour").agg(
        F.count(F.lit(1)).alias("n"), F.min(rest).alias("lo"), F.max(rest).alias("hi")
    )
    return (
        per_hour.groupBy("event_id")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_hours"),
            F.array_sort(F.collect_list("source_hour")).alias("source_hours"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
        )
        .where(F.col("n_rows") >= 2)
        .select("event_id", "n_rows", "n_hours", "source_hours", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS n_rows, count(DISTINCT source_hour) AS n_hours,
       list_sort(list_distinct(list(source_hour))) AS source_hours,
       count(DISTINCT (event_type, event_created_at, is_public, user_id, user_login, user_display_login,
                       repo_id, repo_name, repo_url, event_date)) = 1 AS identical
FROM event_facts WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def _nulls_last(cols: list[str]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


# Which copy of an event id is kept: earliest archive hour, then event time,
# then the remaining columns in table order, NULLs last.
DISTINCT_ORDER = ["source_hour", "event_created_at"] + [
    c for c in FACT_COLUMNS if c not in ("event_id", "source_hour", "event_created_at")
]


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table with one row per event id; rows with a NULL id are all kept."""
    f = event_facts(spark, data_dir)
    kept = first_per_key(f.where(F.col("event_id").isNotNull()), ["event_id"], _nulls_last(DISTINCT_ORDER))
    return kept.select(*FACT_COLUMNS).unionByName(f.where(F.col("event_id").isNull()).select(*FACT_COLUMNS))


DISTINCT_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_hour NULLS LAST, event_created_at NULLS LAST,
         event_type NULLS LAST, is_public NULLS LAST, user_id NULLS LAST, user_login NULLS LAST,
         user_display_login NULLS LAST, repo_id NULLS LAST, repo_name NULLS LAST, repo_url NULLS LAST,
         event_date NULLS LAST) AS rn
  FROM event_facts WHERE event_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM event_facts WHERE event_id IS NULL
"""


def _repo_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(repo_id, repo_name, event time) from the fact table and from the archive lines."""
    cols = ["repo_id", "repo_name", "event_created_at"]
    facts = event_facts(spark, data_dir).select(*cols)
    parsed = flat_events(archive_lines(spark, data_dir), extra=()).select(*cols)
    both = facts.unionByName(parsed)
    return both.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull() & F.col("event_created_at").isNotNull())


def repo_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name each repository id has carried, with first and last sighting."""
    per_name = _repo_sightings(spark, data_dir).groupBy("repo_id", "repo_name").agg(
        F.min("event_created_at").alias("first_seen"),
        F.max("event_created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"),
    )
    n_names = F.count(F.lit(1)).over(Window.partitionBy("repo_id"))
    return per_name.select("repo_id", "repo_name", "first_seen", "last_seen", "n_events", n_names.alias("n_names"))


_PARSED_REPOS_SQL = """
SELECT CASE WHEN json_type(j, '$.repo.id') IN ('UBIGINT', 'BIGINT') THEN j->>'$.repo.id' END AS repo_id,
       CASE WHEN json_type(j, '$.repo.name') = 'VARCHAR' THEN j->>'$.repo.name' END AS repo_name,
       CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
            THEN timezone('UTC', TRY_CAST(j->>'$.created_at' AS TIMESTAMPTZ)) END AS event_created_at
FROM (SELECT CASE WHEN NOT regexp_matches(line, '^\\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'
                  THEN line::JSON END AS j FROM archive_lines) WHERE j IS NOT NULL
"""

_SIGHTINGS_SQL = f"""
WITH s AS (
  SELECT repo_id, repo_name, event_created_at FROM event_facts
  UNION ALL {_PARSED_REPOS_SQL}
), v AS (SELECT * FROM s WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND event_created_at IS NOT NULL)
"""

REPO_RENAME_HISTORY_SQL = f"""
{_SIGHTINGS_SQL}
SELECT repo_id, repo_name, min(event_created_at) AS first_seen, max(event_created_at) AS last_seen,
       count(*) AS n_events, count(*) OVER (PARTITION BY repo_id) AS n_names
FROM v GROUP BY 1, 2
"""


def repo_current_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository id's latest name (ties to the greatest name), whether it was renamed, and when last seen."""
    per_name = _repo_sightings(spark, data_dir).groupBy("repo_id", "repo_name").agg(F.max("event_created_at").alias("last"))
    return per_name.groupBy("repo_id").agg(
        F.max(F.struct("last", "repo_name")).alias("latest"),
        (F.count(F.lit(1)) > 1).alias("renamed"),
        F.max("last").alias("last_seen"),
    ).select("repo_id", F.col("latest.repo_name").alias("current_name"), "renamed", "last_seen")


REPO_CURRENT_NAME_SQL = f"""
{_SIGHTINGS_SQL}
SELECT repo_id, arg_max_null(repo_name, (event_created_at, repo_name)) AS current_name,
       count(DISTINCT repo_name) > 1 AS renamed, max(event_created_at) AS last_seen
FROM v GROUP BY 1
"""
