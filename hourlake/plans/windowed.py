"""Window summaries of the fact table and the checks built on them.

Each ``*_SQL`` constant states the same result in plain SQL over the stored
tables (as views under their own names); the tests compare both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.time import event_day as event_day_expr
from hourlake.functions.time import in_window, week_start
from hourlake.operators import summaries as S
from hourlake.operators.keys import key_violations
from hourlake.schemas import EVENT_TYPE_SUMMARY, REPO_SUMMARY, SUMMARIES, USER_SUMMARY
from hourlake.sources.tables import event_facts, read_table

# The reporting window of the window queries: three whole UTC days.
REPORT_LO = "2026-10-25 00:00:00"
REPORT_HI = "2026-10-28 00:00:00"

# Dates compared by the drift report (both included).
DRIFT_FIRST_DATE = "2026-10-16"
DRIFT_LAST_DATE = "2026-10-29"


def time_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with ``REPORT_LO <= event_created_at < REPORT_HI``, all columns unchanged."""
    return in_window(event_facts(spark, data_dir), REPORT_LO, REPORT_HI)


TIME_WINDOW_FILTER_SQL = """
SELECT * FROM event_facts
WHERE event_created_at >= TIMESTAMP '2026-10-25 00:00:00'
  AND event_created_at < TIMESTAMP '2026-10-28 00:00:00'
"""


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row's UTC calendar day, computed from the time (not the stored date)."""
    f = event_facts(spark, data_dir)
    return f.select("event_id", "event_created_at", "source_hour", event_day_expr(F.col("event_created_at")).alias("event_day"))


EVENT_DAY_SQL = """
SELECT event_id, event_created_at, source_hour, CAST(event_created_at AS DATE) AS event_day
FROM event_facts
"""


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (event date, event type) over the whole fact table, repeats included."""
    return S.event_count(event_facts(spark, data_dir))


EVENT_COUNT_SQL = """
SELECT CAST(event_created_at AS DATE) AS event_date, event_type, count(*) AS n_events
FROM event_facts GROUP BY 1, 2
"""


def visibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public, private and unknown-visibility rows per event type, in one pass."""
    return S.visibility_counts(event_facts(spark, data_dir), ["event_type"])


VISIBILITY_COUNTS_SQL = """
SELECT event_type, count(*) AS total_events,
       count(*) FILTER (WHERE is_public) AS total_public_events,
       count(*) FILTER (WHERE NOT is_public) AS total_private_events,
       count(*) FILTER (WHERE is_public IS NULL) AS unknown_events
FROM event_facts GROUP BY 1
"""


def daily_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, public and private events per day and event type over the report window."""
    return S.daily_event_summary(event_facts(spark, data_dir), REPORT_LO, REPORT_HI)


_WINDOW = """
WHERE event_created_at >= TIMESTAMP '2026-10-25 00:00:00'
  AND event_created_at < TIMESTAMP '2026-10-28 00:00:00'
"""

DAILY_EVENT_SUMMARY_SQL = f"""
SELECT CAST(event_created_at AS DATE) AS aggregation_date, event_type,
       count(*) AS total_events,
       count(*) FILTER (WHERE is_public) AS total_public_events,
       count(*) FILTER (WHERE NOT is_public) AS total_private_events
FROM event_facts {_WINDOW}
GROUP BY 1, 2
"""


def repo_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events per day, repository id and repository name over the report window."""
    return S.repo_activity_summary(event_facts(spark, data_dir), REPORT_LO, REPORT_HI)


REPO_ACTIVITY_SUMMARY_SQL = f"""
SELECT CAST(event_created_at AS DATE) AS aggregation_date, repo_id, repo_name,
       count(*) AS total_events
FROM event_facts {_WINDOW}
GROUP BY 1, 2, 3
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, public and private events per day and account over the report window."""
    return S.user_activity_summary(event_facts(spark, data_dir), REPORT_LO, REPORT_HI)


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT CAST(event_created_at AS DATE) AS aggregation_date, user_id,
       count(*) AS total_events,
       count(*) FILTER (WHERE is_public) AS total_public_events,
       count(*) FILTER (WHERE NOT is_public) AS total_private_events
FROM event_facts {_WINDOW}
GROUP BY 1, 2
"""


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date of the window: the three summaries' totals and whether they agree.

    The window slice is read once and shared by the three aggregations.
    """
    window = in_window(event_facts(spark, data_dir), REPORT_LO, REPORT_HI).select(
        "event_created_at", "event_type", "repo_id", "repo_name", "user_id", "is_public"
    )
    by_type = (
        S.daily_counts(window, EVENT_TYPE_SUMMARY)
        .groupBy("aggregation_date")
        .agg(
            F.sum("total_events").alias("by_type_total"),
            F.sum("total_public_events").alias("public_total"),
            F.sum("total_private_events").alias("private_total"),
        )
    )
    by_repo = S.daily_counts(window, REPO_SUMMARY).groupBy("aggregation_date").agg(F.sum("total_events").alias("by_repo_total"))
    by_user = S.daily_counts(window, USER_SUMMARY).groupBy("aggregation_date").agg(F.sum("total_events").alias("by_user_total"))
    joined = by_type.join(by_repo, "aggregation_date", "full").join(by_user, "aggregation_date", "full")
    totals = ["by_type_total", "by_repo_total", "by_user_total", "public_total", "private_total"]
    joined = joined.select("aggregation_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in totals])
    consistent = (
        (F.col("by_type_total") == F.col("by_repo_total"))
        & (F.col("by_type_total") == F.col("by_user_total"))
        & (F.col("public_total") + F.col("private_total") <= F.col("by_type_total"))
    )
    return joined.select("aggregation_date", "by_type_total", "by_repo_total", "by_user_total", "public_total", "private_total", consistent.alias("consistent"))


SUMMARY_RECONCILIATION_SQL = f"""
WITH w AS (SELECT * FROM event_facts {_WINDOW}),
t AS (SELECT CAST(event_created_at AS DATE) d, count(*) n,
             count(*) FILTER (WHERE is_public) p, count(*) FILTER (WHERE NOT is_public) q
      FROM w GROUP BY d, event_type),
r AS (SELECT CAST(event_created_at AS DATE) d, count(*) n FROM w GROUP BY d, repo_id, repo_name),
u AS (SELECT CAST(event_created_at AS DATE) d, count(*) n FROM w GROUP BY d, user_id),
tt AS (SELECT d, sum(n) n, sum(p) p, sum(q) q FROM t GROUP BY d),
rr AS (SELECT d, sum(n) n FROM r GROUP BY d),
uu AS (SELECT d, sum(n) n FROM u GROUP BY d)
SELECT tt.d AS aggregation_date, CAST(tt.n AS BIGINT) AS by_type_total, CAST(rr.n AS BIGINT) AS by_repo_total,
       CAST(uu.n AS BIGINT) AS by_user_total, CAST(tt.p AS BIGINT) AS public_total, CAST(tt.q AS BIGINT) AS private_total,
       (tt.n = rr.n AND tt.n = uu.n AND tt.p + tt.q <= tt.n) AS consistent
FROM tt JOIN rr USING (d) JOIN uu USING (d)
"""


def weekly_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily event type summary rolled up to ISO weeks (Monday starts)."""
    days = read_table(spark, data_dir, "event_type_days")
    return (
        days.withColumn("week_start", week_start(F.col("aggregation_date")))
        .groupBy("week_start", "event_type")
        .agg(
            F.countDistinct("aggregation_date").alias("n_days"),
            F.sum("total_events").cast("bigint").alias("total_events"),
            F.sum("total_public_events").cast("bigint").alias("total_public_events"),
            F.sum("total_private_events").cast("bigint").alias("total_private_events"),
        )
    )


WEEKLY_SUMMARY_ROLLUP_SQL = """
SELECT CAST(date_trunc('week', aggregation_date) AS DATE) AS week_start, event_type,
       count(DISTINCT aggregation_date) AS n_days,
       CAST(sum(total_events) AS BIGINT) AS total_events,
       CAST(sum(total_public_events) AS BIGINT) AS total_public_events,
       CAST(sum(total_private_events) AS BIGINT) AS total_private_events
FROM event_type_days GROUP BY 1, 2
"""


def stored_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose stored event type counts differ from a fresh count of the fact table."""
    first, last = F.to_date(F.lit(DRIFT_FIRST_DATE)), F.to_date(F.lit(DRIFT_LAST_DATE))
    facts = event_facts(spark, data_dir)
    fresh = (
        S.daily_counts(facts, EVENT_TYPE_SUMMARY)
        .where(F.col("aggregation_date").between(first, last))
        .select(
            "aggregation_date",
            "event_type",
            F.col("total_events").alias("fresh_total"),
            F.col("total_public_events").alias("fresh_public"),
            F.col("total_private_events").alias("fresh_private"),
        )
    )
    stored = (
        read_table(spark, data_dir, "event_type_days")
        .where(F.col("aggregation_date").between(first, last))
        .select(
            F.col("aggregation_date").alias("s_date"),
            F.col("event_type").alias("s_type"),
            F.col("total_events").alias("stored_total"),
            F.col("total_public_events").alias("stored_public"),
            F.col("total_private_events").alias("stored_private"),
        )
    )
    cond = (F.col("s_date") == F.col("aggregation_date")) & F.col("s_type").eqNullSafe(F.col("event_type"))
    j = stored.join(fresh, cond, "full")
    out = j.select(
        F.coalesce("s_date", "aggregation_date").alias("aggregation_date"),
        F.when(F.col("s_date").isNotNull(), F.col("s_type")).otherwise(F.col("event_type")).alias("event_type"),
        "stored_total",
        F.coalesce("fresh_total", F.lit(0)).cast("bigint").alias("fresh_total"),
        "stored_public",
        F.coalesce("fresh_public", F.lit(0)).cast("bigint").alias("fresh_public"),
        "stored_private",
        F.coalesce("fresh_private", F.lit(0)).cast("bigint").alias("fresh_private"),
    )
    same = (
        F.col("stored_total").eqNullSafe(F.col("fresh_total"))
        & F.col("stored_public").eqNullSafe(F.col("fresh_public"))
        & F.col("stored_private").eqNullSafe(F.col("fresh_private"))
    )
    return out.where(~same)


STORED_SUMMARY_DRIFT_SQL = """
WITH fresh AS (
  SELECT CAST(event_created_at AS DATE) AS d, event_type AS t, count(*) AS n,
         count(*) FILTER (WHERE is_public) AS p, count(*) FILTER (WHERE NOT is_public) AS q
  FROM event_facts WHERE event_created_at IS NOT NULL GROUP BY 1, 2
  HAVING CAST(event_created_at AS DATE) BETWEEN DATE '2026-10-16' AND DATE '2026-10-29'
), stored AS (
  SELECT * FROM event_type_days WHERE aggregation_date BETWEEN DATE '2026-10-16' AND DATE '2026-10-29'
)
SELECT coalesce(s.aggregation_date, f.d) AS aggregation_date,
       CASE WHEN s.aggregation_date IS NOT NULL THEN s.event_type ELSE f.t END AS event_type,
       s.total_events AS stored_total, coalesce(f.n, 0) AS fresh_total,
       s.total_public_events AS stored_public, coalesce(f.p, 0) AS fresh_public,
       s.total_private_events AS stored_private, coalesce(f.q, 0) AS fresh_private
FROM stored s FULL JOIN fresh f ON s.aggregation_date = f.d AND s.event_type IS NOT DISTINCT FROM f.t
WHERE s.total_events IS DISTINCT FROM coalesce(f.n, 0)
   OR s.total_public_events IS DISTINCT FROM coalesce(f.p, 0)
   OR s.total_private_events IS DISTINCT FROM coalesce(f.q, 0)
"""


def stale_summary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored repository summary keys that a fresh count of the fact table no longer produces."""
    stored = read_table(spark, data_dir, "repo_days")
    # One row per stored date: a small, fixed-size set.
    dates = stored.select("aggregation_date").distinct()
    fresh = (
        event_facts(spark, data_dir)
        .where(F.col("event_created_at").isNotNull())
        .select(F.to_date("event_created_at").alias("aggregation_date"), "repo_id", "repo_name")
        .join(F.broadcast(dates), "aggregation_date", "left_semi")
        .distinct()
    )
    stale = stored.join(fresh, ["aggregation_date", "repo_id", "repo_name"], "left_anti")
    names = fresh.groupBy("aggregation_date", "repo_id").agg(F.countDistinct("repo_name").alias("other_names_fresh"))
    return stale.join(names, ["aggregation_date", "repo_id"], "left").select(
        "aggregation_date",
        "repo_id",
        "repo_name",
        F.col("total_events").alias("stale_total"),
        F.coalesce("other_names_fresh", F.lit(0)).cast("bigint").alias("other_names_fresh"),
    )


STALE_SUMMARY_KEYS_SQL = """
WITH fresh AS (
  SELECT DISTINCT CAST(event_created_at AS DATE) AS d, repo_id, repo_name
  FROM event_facts WHERE event_created_at IS NOT NULL
)
SELECT s.aggregation_date, s.repo_id, s.repo_name, s.total_events AS stale_total,
       (SELECT count(DISTINCT f2.repo_name) FROM fresh f2 WHERE f2.d = s.aggregation_date AND f2.repo_id = s.repo_id) AS other_names_fresh
FROM repo_days s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.d = s.aggregation_date AND f.repo_id = s.repo_id AND f.repo_name = s.repo_name)
"""


def summary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with a NULL part or repeated, in the stored summaries and in those computed for the window."""
    facts = event_facts(spark, data_dir)
    stored_names = {"event_type": "event_type_days", "repo": "repo_days", "user": "user_days"}
    parts = []
    for name, summary in SUMMARIES.items():
        stored = read_table(spark, data_dir, stored_names[name])
        computed = S.window_summary(facts, summary, REPORT_LO, REPORT_HI)
        for source, df in (("stored", stored), ("computed", computed)):
            parts.append(
                key_violations(df, list(summary.key)).select(
                    F.lit(source).alias("source"), F.lit(name).alias("summary"), "key_parts", "n_rows", "reason"
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _key_check_sql(source: str, summary: str, table: str, key: list[str]) -> str:
    parts = ", ".join(["strftime(aggregation_date, '%Y-%m-%d')"] + key[1:])
    any_null = " OR ".join(f"{k} IS NULL" for k in key)
    return f"""
SELECT '{source}' AS source, '{summary}' AS summary, [{parts}] AS key_parts, count(*) AS n_rows,
       CASE WHEN {any_null} THEN 'null_key' ELSE 'repeated_key' END AS reason
FROM {table} AS src GROUP BY {", ".join(key)}
HAVING count(*) > 1 OR {any_null}"""


SUMMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    [
        _key_check_sql("stored", "event_type", "event_type_days", list(EVENT_TYPE_SUMMARY.key)),
        _key_check_sql("stored", "repo", "repo_days", list(REPO_SUMMARY.key)),
        _key_check_sql("stored", "user", "user_days", list(USER_SUMMARY.key)),
        _key_check_sql("computed", "event_type", f"({DAILY_EVENT_SUMMARY_SQL})", list(EVENT_TYPE_SUMMARY.key)),
        _key_check_sql("computed", "repo", f"({REPO_ACTIVITY_SUMMARY_SQL})", list(REPO_SUMMARY.key)),
        _key_check_sql("computed", "user", f"({USER_ACTIVITY_SUMMARY_SQL})", list(USER_SUMMARY.key)),
    ]
)
