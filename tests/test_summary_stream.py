"""Summaries kept by signed changes against a recount, for files in any order and runs that stop between their steps."""

from __future__ import annotations

import pytest

from hourlake.plans.summary_jobs import all_summaries
from hourlake.sources.lake import Lake
from hourlake.sources.tables import event_facts, read_table
from hourlake.streaming import summary_stream as S

from sqlcheck import connect, rows_of_spark, rows_of_sql
from test_maintenance import _KEYS, _complete, _summary_sql
from hourlake.plans.parsing import PARSED_LINES_SQL

_TEXT = ("event_id", "event_type", "user_login", "user_display_login", "repo_name", "repo_url")


def expected(data_dir: str) -> list[tuple]:
    """The summaries of the stored facts after each hour got its latest complete archive without an over-long string."""
    con = connect(data_dir)
    query = f"SELECT response_id, source_hour, body FROM '{data_dir}/archive_responses.parquet' WHERE http_status = 200"
    lines = []
    for number, hour, body in con.execute(query).fetchall():
        text = _complete(body)
        if text is not None:  # each response is parsed as a file of its own
            lines += [(f"raw/{hour[:10]}/{hour[11:]}/{number}", i, x.decode()) for i, x in enumerate([b"", *text.split(b"\n")])]
    con.execute("DROP VIEW archive_lines; CREATE TABLE archive_lines (file_path VARCHAR, line_no BIGINT, line VARCHAR)")
    con.executemany("INSERT INTO archive_lines VALUES (?, ?, ?)", lines)
    long = " OR ".join(f"length({c}) > 255" for c in _TEXT)
    sql = f"""
    WITH {PARSED_LINES_SQL}, numbered AS (SELECT *, split_part(file_path, '/', 4)::BIGINT AS response_id FROM flat),
    archives AS (SELECT DISTINCT split_part(file_path, '/', 4)::BIGINT AS response_id FROM archive_lines),
    best AS (
      SELECT source_hour, arg_max(response_id, (received_at, response_id)) AS response_id
      FROM archives JOIN '{data_dir}/archive_responses.parquet' USING (response_id)
      WHERE response_id NOT IN (SELECT response_id FROM numbered WHERE {long}) GROUP BY 1
    ), final AS (
      SELECT event_type, event_created_at, is_public, user_id, repo_id, repo_name FROM event_facts WHERE source_hour NOT IN (SELECT source_hour FROM best)
      UNION ALL
      SELECT event_type, event_created_at, is_public, user_id, repo_id, repo_name FROM numbered WHERE response_id IN (SELECT response_id FROM best)
    ), good AS (SELECT *, CAST(event_created_at AS DATE) AS d FROM final WHERE event_created_at IS NOT NULL)
    {" UNION ALL ".join(map(_summary_sql, _KEYS))}"""
    return rows_of_sql(con, sql)[1]


def test_all_responses_at_once(spark, small_dir):
    assert rows_of_spark(S.stream_daily_summaries(spark, small_dir)) == expected(small_dir)


def test_any_order_and_a_stop_between_the_steps(spark, small_dir, workdir, monkeypatch):
    lake = Lake(f"{workdir}/lake")
    lake.import_history(spark, facts=event_facts(spark, small_dir))
    responses = read_table(spark, small_dir, "archive_responses")
    inbox = f"{workdir}/inbox"
    for part in (2, 0):  # later corrections arrive first
        responses.where(f"response_id % 3 = {part}").coalesce(1).write.mode("append").parquet(inbox)
    with monkeypatch.context() as m:
        m.setattr(S.SummaryLedger, "publish", _stop_after(1, S.SummaryLedger.publish))
        with pytest.raises(Exception, match="stopped"):
            S.summary_stream(spark, lake, inbox, f"{workdir}/checkpoint", files_per_trigger=1)
    with monkeypatch.context() as m:
        m.setattr(S, "overwrite_partitions", _stop_after(1, S.overwrite_partitions))
        with pytest.raises(Exception, match="stopped"):
            S.summary_stream(spark, lake, inbox, f"{workdir}/checkpoint", files_per_trigger=1)
    S.summary_stream(spark, lake, inbox, f"{workdir}/checkpoint", files_per_trigger=1)
    responses.where("response_id % 3 = 1").coalesce(1).write.mode("append").parquet(inbox)
    S.summary_stream(spark, lake, inbox, f"{workdir}/checkpoint", files_per_trigger=1)
    assert rows_of_spark(all_summaries(spark, lake)) == expected(small_dir)


def _stop_after(calls: int, function):
    left = [calls]

    def stopping(*args):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        return function(*args)

    return stopping
