"""How people work together, read from event payloads: the commits they push and the pull requests they review.

Only objects of the expected JSON kinds count; a wrong-typed value reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.asof import next_time
from hourlake.operators.similar_sets import most_similar
from hourlake.plans.activity import PUSH_EVENT
from hourlake.plans.parsing import PARSED_LINES_SQL
from hourlake.session import checkpointed, scratch_dir
from hourlake.sources.json_lines import events_only, json_kind, member, parse_lines
from hourlake.sources.tables import archive_lines, event_facts

PULL_REQUEST_EVENT = "PullRequestEvent"
REVIEW_EVENTS = ("PullRequestReviewEvent", "PullRequestReviewCommentEvent")


def _text(v: Column, path: str) -> Column:
    """The member at ``path`` if it is a JSON string."""
    found = member(v, path)
    return F.when(json_kind(found) == "string", F.variant_get(found, "$", "string"))


def commits(lines: DataFrame) -> DataFrame:
    """One row per distinct commit of all pushes, with its entry in the earliest push that lists it.

    Pushes are ordered by time (unknown last), file and line. The earliest entry is a partially aggregated
    minimum, so a commit that very many pushes list crosses the shuffle once per task.
    """
    # A line can only spell the type otherwise by an escape, so most lines without a push are never parsed.
    likely = lines.where(F.col("line").contains(PUSH_EVENT) | F.col("line").contains("\\u"))
    read = ("file_path", "line_no", "is_event", "id", "type", "created_at", "repo", "actor_id_text", "repo_id_text", "payload")
    pushes = events_only(parse_lines(likely, payload=True, columns=read)).where(F.col("type") == PUSH_EVENT)
    listed = pushes.select("*", F.posexplode(F.try_variant_get("payload", "$.commits", "array<variant>")).alias("position", "commit"))
    entry = F.struct(
        F.col("created_at").isNull().alias("undated"), "created_at", "file_path", "line_no", "position",
        F.col("repo_id_text").alias("repo_id"), F.col("repo.name").alias("repo_name"), F.col("actor_id_text").alias("pusher_id"),
        _text(F.col("commit"), "author.name").alias("author_name"), _text(F.col("commit"), "author.email").alias("author_email"),
        _text(F.col("commit"), "message").alias("message"),
    )
    entries = listed.select(_text(F.col("commit"), "sha").alias("sha"), entry.alias("entry"), "id", "repo_id_text").where("sha is not null")
    first = entries.groupBy("sha").agg(
        F.min("entry").alias("first"), F.countDistinct("id").alias("n_pushes"), F.countDistinct("repo_id_text").alias("n_repos")
    )
    return first.select(
        "sha", F.col("first.created_at").cast("timestamp_ntz").alias("first_pushed_at"),
        *(f"first.{c}" for c in ("repo_id", "repo_name", "pusher_id", "author_name", "author_email", "message")), "n_pushes", "n_repos",
    )


def commit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commit pushed, with its author, its message and where it was first pushed."""
    return commits(archive_lines(spark, data_dir))


COMMIT_LEDGER_SQL = f"""
WITH {PARSED_LINES_SQL}, pushes AS (
  SELECT *, json_extract(j, '$.payload.commits[*]') AS commits FROM parsed
  WHERE type = '{PUSH_EVENT}' AND json_type(j, '$.payload.commits') = 'ARRAY'
), listed AS (
  SELECT *, unnest(commits) AS c, generate_subscripts(commits, 1) AS position FROM pushes
), entries AS (
  SELECT *, c->>'$.sha' AS sha FROM listed WHERE json_type(c, '$.sha') = 'VARCHAR'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sha ORDER BY created_at NULLS LAST, file_path, line_no, position) AS r FROM entries
), counts AS (SELECT sha, count(DISTINCT id) AS n_pushes, count(DISTINCT repo_id_text) AS n_repos FROM entries GROUP BY 1)
SELECT sha, timezone('UTC', created_at) AS first_pushed_at, repo_id_text AS repo_id, repo_name, actor_id_text AS pusher_id,
       CASE WHEN json_type(c, '$.author.name') = 'VARCHAR' THEN c->>'$.author.name' END AS author_name,
       CASE WHEN json_type(c, '$.author.email') = 'VARCHAR' THEN c->>'$.author.email' END AS author_email,
       CASE WHEN json_type(c, '$.message') = 'VARCHAR' THEN c->>'$.message' END AS message, n_pushes, n_repos
FROM ranked JOIN counts USING (sha) WHERE r = 1
"""


def pull_requests(lines: DataFrame) -> DataFrame:
    """One row per pull request: when it was opened, first reviewed and closed.

    A close before the opening is that of an earlier state and doesn't count. The few columns needed are
    materialised once, as the closing time depends on the opening time.
    """
    number = member(F.col("payload"), "number")
    events = events_only(parse_lines(lines, payload=True)).where(F.col("type").isin(PULL_REQUEST_EVENT, *REVIEW_EVENTS))
    numbered = events.select(
        F.col("repo_id_text").alias("repo_id"), F.when(json_kind(number) == "integer", F.try_variant_get(number, "$", "bigint")).alias("number"),
        "created_at", "id", F.when(F.col("type") != PULL_REQUEST_EVENT, "reviewed").otherwise(_text(F.col("payload"), "action")).alias("action"),
        (F.col("type") != PULL_REQUEST_EVENT).alias("is_review"),
    )
    steps = checkpointed(numbered.dropna(subset=["repo_id", "number", "created_at"]))
    review = F.col("is_review")
    key = ["repo_id", "number"]
    whole = steps.groupBy(*key).agg(
        F.min(F.when(~review & (F.col("action") == "opened"), F.col("created_at"))).alias("opened_at"),
        F.min(F.when(review, F.col("created_at"))).alias("first_review_at"),
        F.countDistinct(F.when(review, F.col("id"))).alias("n_reviews"),
    )
    closes = steps.where(~review & (F.col("action") == "closed")).select(*key, F.col("created_at").alias("closed_at")).distinct()
    after = closes.join(whole.select(*key, "opened_at"), key).where("opened_at is null or closed_at >= opened_at")
    closed = after.groupBy(*key).agg(F.min("closed_at").alias("closed_at"))
    return whole.join(closed, key, "left").select(
        *key, *(F.col(c).cast("timestamp_ntz").alias(c) for c in ("opened_at", "first_review_at", "closed_at")),
        F.expr("(unix_micros(closed_at) - unix_micros(opened_at)) div 1000000").alias("seconds_to_close"), "n_reviews",
    )


def pull_request_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pull request from opening through review to closing."""
    return pull_requests(archive_lines(spark, data_dir))


PULL_REQUEST_CYCLE_TIMES_SQL = f"""
WITH {PARSED_LINES_SQL}, e AS (
  SELECT repo_id_text AS repo_id, TRY_CAST(j->>'$.payload.number' AS BIGINT) AS number, timezone('UTC', created_at) AS happened, id,
         type <> '{PULL_REQUEST_EVENT}' AS review, CASE WHEN json_type(j, '$.payload.action') = 'VARCHAR' THEN j->>'$.payload.action' END AS action
  FROM parsed WHERE type IN ('{PULL_REQUEST_EVENT}', '{REVIEW_EVENTS[0]}', '{REVIEW_EVENTS[1]}') AND created_at IS NOT NULL
    AND repo_id_text IS NOT NULL AND json_type(j, '$.payload.number') IN ('UBIGINT', 'BIGINT')
), o AS (
  SELECT *, min(happened) FILTER (WHERE NOT review AND action = 'opened') OVER (PARTITION BY repo_id, number) AS opened FROM e
), p AS (
  SELECT repo_id, number, any_value(opened) AS opened_at, min(happened) FILTER (WHERE review) AS first_review_at,
         min(happened) FILTER (WHERE NOT review AND action = 'closed' AND (opened IS NULL OR happened >= opened)) AS closed_at,
         count(DISTINCT id) FILTER (WHERE review) AS n_reviews
  FROM o GROUP BY 1, 2
)
SELECT repo_id, number, opened_at, first_review_at, closed_at, (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS seconds_to_close, n_reviews
FROM p
"""


STAR_EVENT = "WatchEvent"


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repository, the ten others whose stargazers overlap most with its own."""
    stars = event_facts(spark, data_dir).where(F.col("event_type") == STAR_EVENT)
    found = most_similar(stars, k=10, set_col="repo_id", member_col="user_id")
    return found.select("repo_id", "rank", F.col("other").alias("related_repo_id"), F.col("shared").alias("n_shared"), "similarity")


RELATED_REPOS_SQL = f"""
WITH stars AS (SELECT DISTINCT repo_id, user_id FROM event_facts WHERE event_type = '{STAR_EVENT}' AND repo_id IS NOT NULL AND user_id IS NOT NULL),
fans AS (SELECT repo_id, count(*) AS n FROM stars GROUP BY 1),
shared AS (
  SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS n_shared
  FROM stars a JOIN stars b ON a.user_id = b.user_id AND a.repo_id <> b.repo_id GROUP BY 1, 2
), scored AS (
  SELECT s.*, n_shared / (f.n + g.n - n_shared) AS similarity
  FROM shared s JOIN fans f ON f.repo_id = s.repo_id JOIN fans g ON g.repo_id = s.related_repo_id
)
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id) AS rank, related_repo_id, n_shared, similarity
FROM scored QUALIFY rank <= 10
"""


RELEASE_EVENT = "ReleaseEvent"


def changelog(lines: DataFrame) -> DataFrame:
    """``repo_id, sha, pushed_at, message, released_at, seconds_to_release``: each commit of a repository with the release that first shipped it.

    A commit's earliest push to the repository counts, and the first release at or after it; both tables come from one pass over the lines.
    """
    spark = lines.sparkSession
    events = events_only(parse_lines(lines, payload=True)).where(F.col("type").isin(PUSH_EVENT, RELEASE_EVENT) & F.expr("repo_id_text is not null and created_at is not null"))
    listed = events.select("*", F.posexplode_outer(F.try_variant_get("payload", "$.commits", "array<variant>")).alias("position", "commit"))
    release = F.col("type") == RELEASE_EVENT
    entries = listed.select(
        F.col("repo_id_text").alias("repo_id"), F.col("created_at").cast("timestamp_ntz").alias("pushed_at"), release.alias("release"),
        F.when(~release, _text(F.col("commit"), "sha")).alias("sha"), "file_path", "line_no", "position", _text(F.col("commit"), "message").alias("message"),
    )
    path = scratch_dir(spark, "changelog") + "/entries"
    entries.where("release or sha is not null").write.parquet(path)
    entries = spark.read.parquet(path)
    first = F.min(F.struct("pushed_at", "file_path", "line_no", "position", "message")).alias("first")
    commits = entries.where("sha is not null").groupBy("repo_id", "sha").agg(first).select("repo_id", "sha", "first.pushed_at", "first.message")
    found = next_time(commits, entries.where("release"), "repo_id", "pushed_at", "released_at")
    micros = F.unix_micros(F.col("released_at").cast("timestamp")) - F.unix_micros(F.col("pushed_at").cast("timestamp"))
    return found.withColumn("seconds_to_release", F.floor(micros / 1_000_000))


def release_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pushed commit with the release that first shipped it, for change logs, lead times and unreleased work."""
    return changelog(archive_lines(spark, data_dir))


RELEASE_CHANGELOG_SQL = f"""
WITH {PARSED_LINES_SQL}, known AS (
  SELECT *, timezone('UTC', created_at) AS happened FROM parsed WHERE repo_id_text IS NOT NULL AND created_at IS NOT NULL
), listed AS (
  SELECT *, unnest(json_extract(j, '$.payload.commits[*]')) AS c, generate_subscripts(json_extract(j, '$.payload.commits[*]'), 1) AS position
  FROM known WHERE type = '{PUSH_EVENT}' AND json_type(j, '$.payload.commits') = 'ARRAY'
), commits AS (
  SELECT repo_id_text AS repo_id, c->>'$.sha' AS sha, happened AS pushed_at, CASE WHEN json_type(c, '$.message') = 'VARCHAR' THEN c->>'$.message' END AS message
  FROM listed WHERE json_type(c, '$.sha') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY repo_id_text, c->>'$.sha' ORDER BY happened, file_path, line_no, position) = 1
), shipped AS (
  SELECT *, (SELECT min(happened) FROM known r WHERE r.type = '{RELEASE_EVENT}' AND r.repo_id_text = c.repo_id AND r.happened >= c.pushed_at) AS released_at FROM commits c
)
SELECT repo_id, sha, pushed_at, message, released_at, (epoch_us(released_at) - epoch_us(pushed_at)) // 1000000 AS seconds_to_release FROM shipped
"""
