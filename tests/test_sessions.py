"""Account sessions against a plain walk over each account's events, and as a stream that stops, restarts and reloads."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourlake.functions.paths import source_hour_of_path
from hourlake.operators.flatten import flat_events
from hourlake.operators.sessions import sessions
from hourlake.sources.raw import land_lines
from hourlake.sources.tables import archive_lines
from hourlake.streaming import session_stream as S

from sqlcheck import assert_same, connect, rows_of_spark

GAP = dt.timedelta(minutes=30)


def walked(rows: list[tuple]) -> list[tuple]:
    found = []
    for user, at, event, repo in sorted((r for r in rows if None not in r[:2]), key=lambda r: r[:2]):
        if not found or found[-1][0] != user or at - found[-1][2] > GAP:
            found.append([user, at, at, set(), set()])
        found[-1][2] = at
        found[-1][3].add(event)
        found[-1][4].add(repo)
    return sorted((u, a, b, len(e - {None}), len(r - {None})) for u, a, b, e, r in found)


def test_sessions_match_a_walk_over_sorted_events(spark):
    rng = random.Random(8)
    start = dt.datetime(1969, 12, 31, 20)  # times before 1970 count down from zero
    rows = [
        (rng.choice("abc") * 2, start + dt.timedelta(minutes=rng.choice([0, 15, 30, 31]) * rng.randrange(60), microseconds=rng.choice([0, 0, 1])),
         rng.choice([None, *map(str, range(40))]), rng.choice([None, "1", "2", "3"]))
        for _ in range(150)
    ]
    rows += [("busy", start + dt.timedelta(minutes=29 * i), "same", None) for i in range(100)]  # never pauses
    rows += [("edge", start, None, None), ("edge", start + GAP, None, None), ("edge", start + 2 * GAP + dt.timedelta(microseconds=1), None, None)]
    rows += [(None, start, "1", "1"), ("none", None, "1", "1"), rows[0]]
    df = spark.createDataFrame(rows, "user_id string, event_created_at timestamp_ntz, event_id string, repo_id string")
    assert rows_of_spark(S.account_sessions(df.repartition(5))) == sorted(walked(rows), key=lambda r: tuple((v is None, str(v)) for v in r))
    assert sessions(df.limit(0), "user_id", "event_created_at", {"n": "event_id"}).collect() == []


def test_streamed_sessions_match_sql(spark, small_dir):
    assert_same(S.stream_account_sessions(spark, small_dir), connect(small_dir), S.STREAM_ACCOUNT_SESSIONS_SQL)


def test_late_hours_join_sessions_and_corrected_hours_split_them(spark, small_dir, workdir):
    lines = archive_lines(spark, small_dir).withColumn("hour", source_hour_of_path(F.col("file_path")))
    first, middle, last = ("2026-10-31-09", "2026-10-31-10", "2026-10-31-11")

    def run(kept: Column) -> list[tuple]:
        land_lines(lines.where(kept).drop("hour"), f"{workdir}/lake").collect()
        S.session_stream(spark, f"{workdir}/lake", f"{workdir}/out", f"{workdir}/checkpoint", files_per_trigger=1)
        return rows_of_spark(spark.read.parquet(f"{workdir}/out/sessions"))

    def batch(kept: Column) -> list[tuple]:
        return rows_of_spark(S.account_sessions(flat_events(lines.where(kept).drop("hour"))))

    hour = F.col("hour")
    apart = run(hour.isin(first, last))
    assert apart == batch(hour.isin(first, last))
    joined = run(hour == middle)
    assert joined == batch(hour.isin(first, middle, last)) != apart
    run((hour == middle) & (F.col("line_no") <= 1))
    assert rows_of_spark(spark.read.parquet(f"{workdir}/out/sessions")) == batch(hour.isin(first, last) | ((hour == middle) & (F.col("line_no") <= 1)))
