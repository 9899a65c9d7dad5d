"""Stored responses through to summaries, and repairs of doubled loads."""

from __future__ import annotations

import base64
import gzip
import json
import zlib

import pytest

from hourlake.plans import maintenance as M
from hourlake.plans.parsing import PARSED_LINES_SQL, REFUSED_HOURS_SQL
from hourlake.plans.summary_jobs import all_summaries
from hourlake.sources.lake import Lake

from sqlcheck import assert_same, connect, rows_of_spark

_KEYS = {"event_type": ["event_type"], "repo": ["repo_id", "repo_name"], "user": ["user_id"]}


def _summary_sql(name: str) -> str:
    """One summary of the loaded hours, without the dates that have a NULL in any key."""
    key = _KEYS[name]
    columns = [c if c in key else f"NULL::VARCHAR AS {c}" for c in ("event_type", "repo_id", "repo_name", "user_id")]
    sides = "NULL::BIGINT, NULL::BIGINT" if name == "repo" else "count(*) FILTER (WHERE is_public), count(*) FILTER (WHERE NOT is_public)"
    null = " OR ".join(f"{k} IS NULL" for k in key)
    return f"""SELECT '{name}' AS summary, d AS aggregation_date, {", ".join(columns)}, count(*) AS total_events, {sides}
      FROM good WHERE d NOT IN (SELECT d FROM good WHERE {null}) GROUP BY d, {", ".join(key)}"""


def _complete(body: str | None) -> bytes | None:
    """The text of an archive that is whole gzip members and nothing else."""
    try:
        data = base64.b64decode(body or "", validate=True)
        text = b"" if data else None
        while data:
            member = zlib.decompressobj(31)
            text += member.decompress(data)
            if not member.eof:
                return None
            data = member.unused_data
        return text
    except (ValueError, zlib.error):
        return None


def test_summaries_of_stored_responses(spark, small_dir):
    con = connect(small_dir)
    latest = {}
    query = f"SELECT source_hour, body FROM '{small_dir}/archive_responses.parquet' WHERE http_status = 200 ORDER BY received_at, response_id"
    for hour, body in con.execute(query).fetchall():
        text = _complete(body)
        if text is not None:
            latest[hour] = text
    con.execute("DROP VIEW archive_lines; CREATE TABLE archive_lines (file_path VARCHAR, line_no BIGINT, line VARCHAR)")
    lines = [(f"raw/{h[:10]}/{h[11:]}/events.json.gz", i, x.decode()) for h, t in latest.items() for i, x in enumerate(t.split(b"\n"), 1)]
    con.executemany("INSERT INTO archive_lines VALUES (?, ?, ?)", lines)
    sql = f"""
    WITH {PARSED_LINES_SQL}, {REFUSED_HOURS_SQL}, good AS (
      SELECT *, CAST(event_created_at AS DATE) AS d FROM flat
      WHERE event_created_at IS NOT NULL AND source_hour NOT IN (SELECT source_hour FROM refused)
    ) {" UNION ALL ".join(map(_summary_sql, _KEYS))}"""
    got = rows_of_spark(M.archives_to_daily_summaries(spark, small_dir))
    from sqlcheck import rows_of_sql

    assert got and got == rows_of_sql(con, sql)[1]


def _response(number: int, data: bytes, second: int, status: int = 200) -> tuple:
    return number, "2024-01-01-00", f"2024-01-01 01:00:{second:02d}", status, base64.b64encode(data).decode()


def test_only_the_latest_complete_archive_counts(spark, workdir):
    """The events and damaged archives are made up for this test."""
    event = {"type": "PushEvent", "actor": {"id": 1}, "repo": {"id": 2, "name": "a/b"}, "created_at": "2024-01-01T00:00:00Z"}
    line = (json.dumps(event) + "\n").encode()
    sound = gzip.compress(line) + gzip.compress(line)
    rows = [
        _response(1, gzip.compress(line), 1),
        _response(2, sound, 2),
        _response(3, sound[:-3], 3),
        _response(4, sound + b"\0\0", 4),
        _response(5, b"", 5),
        _response(6, b"<html>", 6),
        _response(7, gzip.compress(line), 7, status=500),
    ]
    responses = spark.createDataFrame(rows, "response_id long, source_hour string, received_at string, http_status int, body string")
    lake = Lake(workdir)
    for _ in range(2):
        assert M.load_responses(spark, lake, responses).loaded == ["2024-01-01-00"]
        assert {r["summary"]: r["total_events"] for r in all_summaries(spark, lake).collect()} == {"event_type": 2, "repo": 2, "user": 2}
    with open(f"{workdir}/raw/2024-01-01/00/events.json.gz", "rb") as f:
        assert f.read() == sound


@pytest.mark.parametrize("stops_at", [None, "append_load_log", "summarise_dates"])
def test_repair_runs_once_and_recounts(spark, workdir, monkeypatch, stops_at):
    """Rows made up for this test: one event appended twice, one that its archive repeats, one of another hour."""
    columns = "event_id string, event_type string, event_created_at timestamp_ntz, is_public boolean, user_id string, user_login string, "
    columns += "user_display_login string, repo_id string, repo_name string, repo_url string, event_date date, source_hour string"
    facts = spark.sql(
        """SELECT id AS event_id, 'PushEvent' AS event_type, timestamp_ntz'2024-01-01 00:10:00' AS event_created_at, true AS is_public,
        'u' AS user_id, '' AS user_login, '' AS user_display_login, 'r' AS repo_id, 'n' AS repo_name, '' AS repo_url,
        date'2024-01-01' AS event_date, hour AS source_hour
        FROM VALUES ('1', '2024-01-01-00'), ('1', '2024-01-01-00'), ('2', '2024-01-01-00'), ('2', '2024-01-01-00'), ('2', '2024-01-01-00'),
        ('3', '2024-01-01-01'), ('3', '2024-01-01-01') AS t(id, hour)"""
    ).to(spark.createDataFrame([], columns).schema)
    loads = spark.sql(
        """SELECT id AS load_id, hour AS source_hour, mode, 'loaded' AS status, timestamp'2024-01-01 02:00:00' AS started_at,
        timestamp'2024-01-01 02:00:00' AS finished_at
        FROM VALUES (1L, '2024-01-01-00', 'append'), (2L, '2024-01-01-00', 'replace'), (3L, '2024-01-01-00', 'append'),
        (4L, '2024-01-01-01', 'append'), (5L, '2024-01-01-01', 'replace') AS t(id, hour, mode)"""
    )
    lake = Lake(workdir)
    lake.import_history(spark, facts=facts, load_log=loads)
    if stops_at:  # the job dies after the rows were replaced, before or after this was logged
        with monkeypatch.context() as m:
            if stops_at == "append_load_log":
                m.setattr(Lake, "append_load_log", _stop_when_loaded(Lake.append_load_log))
            else:
                m.setattr(M, "summarise_dates", _stop)
            with pytest.raises(RuntimeError, match="stopped"):
                M.repair_doubled_loads(spark, lake)
    assert M.repair_doubled_loads(spark, lake) == ["2024-01-01-00"]
    assert M.repair_doubled_loads(spark, lake) == []
    assert sorted(r[0] for r in lake.read_facts(spark).select("event_id").collect()) == ["1", "2", "2", "3", "3"]
    assert [r["total_events"] for r in lake.read_summary(spark, "user").collect()] == [5]


def _stop(*args, **kwargs):
    raise RuntimeError("stopped")


def _stop_when_loaded(append):
    return lambda lake, spark, hours, mode, status, *rest: (_stop if status == "loaded" else append)(lake, spark, hours, mode, status, *rest)


def test_published_tables_follow_later_loads(spark, workdir, small_dir):
    from hourlake.sources.tables import event_facts

    lake, facts = Lake(workdir), event_facts(spark, small_dir)
    spark.sql(f"CREATE DATABASE later_loads LOCATION '{workdir}/names'")
    names = M.publish_history(spark, lake, facts.where("source_hour < '2026-10-25'"), {}, "later_loads", "facts")
    lake.append_facts(facts.where("source_hour >= '2026-10-25'"))
    assert M.publish_history(spark, lake, facts, {}, "later_loads", "facts") == names
    assert_same(spark.table(names[0]), connect(small_dir), "SELECT * FROM event_facts")
