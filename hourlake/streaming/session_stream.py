"""Accounts' working sessions, kept current while archive files stream in.

A late event can close the gap between two sessions at any time, and a corrected archive can open one again. The stream therefore keeps
the flat rows of each archive hour, replaced whole when the hour lands again, and each run derives the sessions from four columns
of them. A run that was stopped is made up for by the next: hours are found from the checkpoint, and sessions don't
depend on how hours were spread over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourlake.operators.sessions import sessions
from hourlake.plans.lake_jobs import new_lake
from hourlake.plans.parsing import PARSED_LINES_SQL
from hourlake.session import scratch_dir
from hourlake.sources.lake import path_exists
from hourlake.sources.tables import archive_lines
from hourlake.streaming.stream_jobs import DEFAULT_FILES_PER_TRIGGER, FLAT_LINE_SCHEMA, arrival_waves, flat_line_stream, land_wave


def account_sessions(flat: DataFrame) -> DataFrame:
    """The sessions of every account in flat event rows, with their distinct events and repositories."""
    return sessions(flat, "user_id", "event_created_at", {"n_events": "event_id", "n_repos": "repo_id"})


def session_stream(
    spark: SparkSession, root: str, out_root: str, checkpoint: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> None:
    """Take every archive file that landed below ``root`` since the last run, then write ``out_root/sessions`` anew."""
    flat_table = f"{out_root}/flat"
    flat_line_stream(spark, root, flat_table, checkpoint, files_per_trigger)
    if path_exists(spark, flat_table):
        account_sessions(spark.read.schema(FLAT_LINE_SCHEMA).parquet(flat_table)).write.mode("overwrite").parquet(f"{out_root}/sessions")


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions after all archive files streamed in, later hours first, with a restart between."""
    lake = new_lake(spark, "stream-sessions")
    lines = archive_lines(spark, data_dir)
    checkpoint = scratch_dir(spark, "stream-sessions-checkpoint")
    for wave in arrival_waves(lines):
        land_wave(lake, lines, wave)
        session_stream(spark, lake.root, f"{lake.root}/account_sessions", checkpoint)
    return spark.read.parquet(f"{lake.root}/account_sessions/sessions")


STREAM_ACCOUNT_SESSIONS_SQL = f"""
WITH {PARSED_LINES_SQL},
timed AS (SELECT user_id, event_created_at AS t, event_id, repo_id FROM flat WHERE user_id IS NOT NULL AND event_created_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, true) AS begins FROM timed
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(DISTINCT event_id) AS n_events, count(DISTINCT repo_id) AS n_repos
FROM numbered GROUP BY user_id, session
"""
