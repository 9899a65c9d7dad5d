"""Daily activity reports over the fact table: active accounts, bots, top lists, cohorts.

Every report counts fact rows with repeats included and dates events by the
UTC day of ``event_created_at``; rows with a NULL time are left out. Each
``*_SQL`` constant states the same result over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.components import connected_components
from hourlake.operators.ranking import top_k
from hourlake.session import checkpointed
from hourlake.sources.tables import event_facts

TOP_K = 10
BOT_SUFFIX = "[bot]"
STAR_EVENT = "WatchEvent"
PUSH_EVENT = "PushEvent"


def _dated(spark: SparkSession, data_dir: str, *required: str) -> DataFrame:
    f = event_facts(spark, data_dir).where(F.col("event_created_at").isNotNull())
    for c in required:
        f = f.where(F.col(c).isNotNull())
    return f.withColumn("aggregation_date", F.to_date("event_created_at"))


def daily_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows, and distinct accounts, repositories and event ids behind them."""
    return _dated(spark, data_dir).groupBy("aggregation_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("repo_id").alias("n_repos"),
        F.countDistinct("event_id").alias("n_event_ids"),
    )


DAILY_ACTIVE_COUNTS_SQL = """
SELECT CAST(event_created_at AS DATE) AS aggregation_date, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users, count(DISTINCT repo_id) AS n_repos,
       count(DISTINCT event_id) AS n_event_ids
FROM event_facts WHERE event_created_at IS NOT NULL GROUP BY 1
"""


def bot_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: how much activity comes from accounts whose login ends in ``[bot]``."""
    is_bot = F.coalesce(F.col("user_login").endswith(BOT_SUFFIX), F.lit(False))
    return (
        _dated(spark, data_dir)
        .groupBy("aggregation_date")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(is_bot).cast("bigint").alias("n_bot_events"),
            F.countDistinct(F.when(is_bot, F.col("user_id"))).alias("n_bot_accounts"),
        )
        .withColumn("bot_share", (F.col("n_bot_events") / F.col("n_events")).cast("double"))
    )


BOT_ACTIVITY_SHARE_SQL = """
SELECT CAST(event_created_at AS DATE) AS aggregation_date, count(*) AS n_events,
       count(*) FILTER (WHERE ends_with(user_login, '[bot]')) AS n_bot_events,
       count(DISTINCT user_id) FILTER (WHERE ends_with(user_login, '[bot]')) AS n_bot_accounts,
       (count(*) FILTER (WHERE ends_with(user_login, '[bot]')))::DOUBLE / count(*) AS bot_share
FROM event_facts WHERE event_created_at IS NOT NULL GROUP BY 1
"""


def repo_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each repository first appears, its first event type and on how many days it is active.

    Two aggregations: per (repo, day) first, then per repo, so the distinct
    day count needs no row expansion and a hot repo is pre-aggregated.
    """
    earliest = F.struct("event_created_at", F.col("event_type").isNull().alias("type_null"), "event_type")
    per_day = _dated(spark, data_dir, "repo_id").groupBy("repo_id", "aggregation_date").agg(F.min(earliest).alias("first"))
    per_repo = per_day.groupBy("repo_id").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n_days"))
    return per_repo.select(
        "repo_id",
        F.col("first.event_created_at").alias("first_seen"),
        F.to_date("first.event_created_at").alias("first_date"),
        F.col("first.event_type").alias("first_type"),
        "n_days",
    )


REPO_FIRST_SEEN_SQL = """
SELECT repo_id, min(event_created_at) AS first_seen, CAST(min(event_created_at) AS DATE) AS first_date,
       arg_min_null(event_type, (event_created_at, event_type IS NULL, event_type)) AS first_type,
       count(DISTINCT CAST(event_created_at AS DATE)) AS n_days
FROM event_facts WHERE repo_id IS NOT NULL AND event_created_at IS NOT NULL GROUP BY 1
"""


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped by their first active day, counted again on each later active day.

    One shuffle by account gathers its distinct active days (at most one per
    day of history, pre-deduplicated in every map task); the cohort offset
    comes from the earliest of them.
    """
    days = (
        _dated(spark, data_dir, "user_id")
        .groupBy("user_id")
        .agg(F.collect_set("aggregation_date").alias("days"))
        .select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    )
    active = days.groupBy("cohort_date", F.datediff("day", "cohort_date").cast("int").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    sizes = active.where(F.col("day_offset") == 0).select("cohort_date", F.col("n_active").alias("cohort_size"))
    return active.join(sizes, "cohort_date").select("cohort_date", "day_offset", "cohort_size", "n_active")


USER_COHORT_RETENTION_SQL = """
WITH ud AS (
  SELECT DISTINCT user_id, CAST(event_created_at AS DATE) AS d FROM event_facts
  WHERE user_id IS NOT NULL AND event_created_at IS NOT NULL
), c AS (SELECT user_id, min(d) AS cohort_date FROM ud GROUP BY 1),
sz AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_date, CAST(datediff('day', c.cohort_date, ud.d) AS INTEGER) AS day_offset,
       sz.cohort_size, count(*) AS n_active
FROM ud JOIN c USING (user_id) JOIN sz USING (cohort_date)
GROUP BY 1, 2, 3
"""


def repo_daily_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts acting on each repository each day, pushers counted apart."""
    per_user = (
        _dated(spark, data_dir, "repo_id")
        .groupBy("aggregation_date", "repo_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("event_type") == PUSH_EVENT, F.lit(False))).alias("pushed"))
    )
    return per_user.groupBy("aggregation_date", "repo_id").agg(
        F.count("user_id").alias("n_users"),
        F.count_if(F.col("pushed") & F.col("user_id").isNotNull()).cast("bigint").alias("n_pushers"),
        F.sum("n").cast("bigint").alias("n_events"),
    )


REPO_DAILY_CONTRIBUTORS_SQL = """
SELECT CAST(event_created_at AS DATE) AS aggregation_date, repo_id,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'PushEvent') AS n_pushers,
       count(*) AS n_events
FROM event_facts WHERE repo_id IS NOT NULL AND event_created_at IS NOT NULL GROUP BY 1, 2
"""


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, public rows and distinct accounts per UTC hour of event time and event type."""
    f = event_facts(spark, data_dir).where(F.col("event_created_at").isNotNull())
    return (
        f.withColumn("event_hour", F.date_trunc("hour", "event_created_at").cast("timestamp_ntz"))
        .groupBy("event_hour", "event_type")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("is_public")).cast("bigint").alias("n_public"),
            F.countDistinct("user_id").alias("n_distinct_users"),
        )
    )


HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', event_created_at) AS event_hour, event_type, count(*) AS n_events,
       count(*) FILTER (WHERE is_public) AS n_public, count(DISTINCT user_id) AS n_distinct_users
FROM event_facts WHERE event_created_at IS NOT NULL GROUP BY 1, 2
"""


def top_repos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active repositories of each day; the name is that of the day's latest event."""
    per_repo = (
        _dated(spark, data_dir, "repo_id")
        .groupBy("aggregation_date", "repo_id")
        .agg(F.count(F.lit(1)).alias("total_events"), F.max(F.struct("event_created_at", "repo_name")).alias("latest"))
    )
    ranked = top_k(per_repo, ["aggregation_date"], [F.col("total_events").desc(), F.col("repo_id").asc()], TOP_K)
    return ranked.select("aggregation_date", "rank", "repo_id", F.col("latest.repo_name").alias("repo_name"), "total_events")


TOP_REPOS_DAILY_SQL = """
WITH c AS (
  SELECT CAST(event_created_at AS DATE) AS aggregation_date, repo_id, count(*) AS total_events,
         arg_max_null(repo_name, (event_created_at, repo_name IS NOT NULL, repo_name)) AS repo_name
  FROM event_facts WHERE repo_id IS NOT NULL AND event_created_at IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY aggregation_date ORDER BY total_events DESC, repo_id) AS INTEGER) AS rank FROM c
)
SELECT aggregation_date, rank, repo_id, repo_name, total_events FROM r WHERE rank <= 10
"""


def top_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active accounts of each day, bots included."""
    per_user = (
        _dated(spark, data_dir, "user_id")
        .groupBy("aggregation_date", "user_id")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.max("user_login").alias("user_login"),
            F.count_if(F.col("is_public")).cast("bigint").alias("total_public_events"),
        )
    )
    ranked = top_k(per_user, ["aggregation_date"], [F.col("total_events").desc(), F.col("user_id").asc()], TOP_K)
    return ranked.select("aggregation_date", "rank", "user_id", "user_login", "total_events", "total_public_events")


TOP_USERS_DAILY_SQL = """
WITH c AS (
  SELECT CAST(event_created_at AS DATE) AS aggregation_date, user_id, count(*) AS total_events,
         max(user_login) AS user_login, count(*) FILTER (WHERE is_public) AS total_public_events
  FROM event_facts WHERE user_id IS NOT NULL AND event_created_at IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY aggregation_date ORDER BY total_events DESC, user_id) AS INTEGER) AS rank FROM c
)
SELECT aggregation_date, rank, user_id, user_login, total_events, total_public_events FROM r WHERE rank <= 10
"""


def trending_repos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten repositories gaining the most distinct stargazers each day."""
    stars = (
        _dated(spark, data_dir, "repo_id", "user_id")
        .where(F.col("event_type") == STAR_EVENT)
        .groupBy("aggregation_date", "repo_id")
        .agg(F.countDistinct("user_id").alias("n_stars"))
    )
    ranked = top_k(stars, ["aggregation_date"], [F.col("n_stars").desc(), F.col("repo_id").asc()], TOP_K)
    return ranked.select("aggregation_date", "rank", "repo_id", "n_stars")


TRENDING_REPOS_DAILY_SQL = """
WITH c AS (
  SELECT CAST(event_created_at AS DATE) AS aggregation_date, repo_id, count(DISTINCT user_id) AS n_stars
  FROM event_facts
  WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND user_id IS NOT NULL AND event_created_at IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY aggregation_date ORDER BY n_stars DESC, repo_id) AS INTEGER) AS rank FROM c
)
SELECT aggregation_date, rank, repo_id, n_stars FROM r WHERE rank <= 10
"""


def user_login_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts seen with more than one login or display login (renames, case changes)."""
    f = event_facts(spark, data_dir).where(F.col("user_id").isNotNull())
    return (
        f.groupBy("user_id")
        .agg(
            F.array_sort(F.collect_set("user_login")).alias("logins"),
            F.array_sort(F.collect_set("user_display_login")).alias("display_logins"),
        )
        .where((F.size("logins") >= 2) | (F.size("display_logins") >= 2))
    )


USER_LOGIN_CHANGES_SQL = """
SELECT user_id, list_sort(list_distinct(list(user_login))) AS logins,
       list_sort(list_distinct(list(user_display_login))) AS display_logins
FROM event_facts WHERE user_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT user_login) >= 2 OR count(DISTINCT user_display_login) >= 2
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active accounts per day from a HyperLogLog++ sketch of fixed size per day.

    A relative standard deviation of 1% keeps every day well within 5% of the
    exact count while each group holds only a few kilobytes of registers.
    """
    return (
        _dated(spark, data_dir, "user_id")
        .groupBy("aggregation_date")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.approx_count_distinct("user_id", rsd=0.01).cast("double").alias("n_users_approx"),
        )
    )


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of events per account per day, with bounded memory.

    The per-account counts are exact; their percentiles come from Spark's
    Greenwald-Khanna summary with a rank error of at most 1/10000.
    """
    per_user = _dated(spark, data_dir, "user_id").groupBy("aggregation_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return (
        per_user.groupBy("aggregation_date")
        .agg(F.count(F.lit(1)).alias("n_users"), q.alias("q"), F.max("n").alias("max_events"))
        .select(
            "aggregation_date",
            "n_users",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
            "max_events",
        )
    )


HEAVY_SHARE = 0.01
# Counters a sketch keeps, which bounds its error to about 0.02% of a day's events.
HEAVY_COUNTERS = 10_000
HEAVY_ERROR = 0.0003


def approx_heavy_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the repositories holding at least 1% of that day's events.

    A frequent-items sketch per day keeps a fixed number of counters, however many
    repositories there are. Fewer than ``2 / HEAVY_SHARE`` of them can reach the
    share, so that many estimates lose none.
    """
    k = int(2 / HEAVY_SHARE)
    heavy = F.expr(f"approx_top_k(repo_id, {k}, {HEAVY_COUNTERS}) FILTER (WHERE repo_id IS NOT NULL)")
    days = _dated(spark, data_dir).groupBy("aggregation_date").agg(F.count(F.lit(1)).alias("day_total"), heavy.alias("heavy"))
    return (
        days.select("aggregation_date", "day_total", F.inline("heavy"))
        .select("aggregation_date", F.col("item").alias("repo_id"), (F.col("count") / F.col("day_total")).alias("share_approx"))
        .where(F.col("share_approx") >= HEAVY_SHARE - HEAVY_ERROR)
    )


def user_repo_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of accounts and the repositories they act on."""
    f = event_facts(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("repo_id").isNotNull())
    edges = f.select(
        F.concat(F.lit("user:"), F.col("user_id")).alias("src"), F.concat(F.lit("repo:"), F.col("repo_id")).alias("dst")
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


USER_REPO_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT 'user:' || user_id AS a, 'repo:' || repo_id AS b FROM event_facts
  WHERE user_id IS NOT NULL AND repo_id IS NOT NULL
), ee AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, lbl) AS (
  SELECT DISTINCT a, a FROM ee
  UNION
  SELECT ee.b, reach.lbl FROM reach JOIN ee ON reach.node = ee.a
), comp AS (SELECT node, min(lbl) AS component FROM reach GROUP BY 1)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""


def daily_components(events: DataFrame) -> DataFrame:
    """Connected communities of each UTC day, and how many of the day before each continues.

    The days are separate parts of one graph, so all are labelled together.
    """
    day = F.to_date("event_created_at").cast("string")
    edges = events.where("event_created_at is not null and user_id is not null and repo_id is not null").select(
        F.concat(day, F.lit(" user:"), "user_id").alias("src"), F.concat(day, F.lit(" repo:"), "repo_id").alias("dst")
    )
    after_day = len("yyyy-MM-dd ") + 1
    labels = checkpointed(
        connected_components(edges).select(
            F.to_date(F.substring("node", 1, 10)).alias("aggregation_date"),
            F.expr(f"substring(node, {after_day})").alias("node"), F.expr(f"substring(component, {after_day})").alias("component"),
        )
    )
    before = labels.select(F.date_add("aggregation_date", 1).alias("aggregation_date"), "node", F.col("component").alias("previous"))
    communities = (
        labels.join(before, ["aggregation_date", "node"], "left")
        .groupBy("aggregation_date", "component")
        .agg(F.count(F.lit(1)).alias("component_size"), F.countDistinct("previous").alias("n_previous"))
    )
    return labels.join(communities, ["aggregation_date", "component"]).select(
        "aggregation_date", "node", "component", "component_size", "n_previous"
    )


def user_repo_components_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's communities of accounts and repositories, to follow how they form and merge."""
    return daily_components(event_facts(spark, data_dir))


USER_REPO_COMPONENTS_BY_DAY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT CAST(event_created_at AS DATE) AS d, 'user:' || user_id AS a, 'repo:' || repo_id AS b FROM event_facts
  WHERE user_id IS NOT NULL AND repo_id IS NOT NULL AND event_created_at IS NOT NULL
), ee AS (SELECT d, a, b FROM e UNION SELECT d, b, a FROM e),
reach(d, node, lbl) AS (
  SELECT DISTINCT d, a, a FROM ee
  UNION
  SELECT ee.d, ee.b, reach.lbl FROM reach JOIN ee ON reach.d = ee.d AND reach.node = ee.a
), comp AS (SELECT d, node, min(lbl) AS component FROM reach GROUP BY 1, 2),
sizes AS (
  SELECT c.d, c.component, count(*) AS component_size, count(DISTINCT p.component) AS n_previous
  FROM comp c LEFT JOIN comp p ON p.node = c.node AND p.d = c.d - 1 GROUP BY 1, 2
)
SELECT d AS aggregation_date, node, component, component_size, n_previous FROM comp JOIN sizes USING (d, component)
"""
