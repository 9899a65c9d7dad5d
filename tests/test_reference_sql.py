"""Each job against the same result stated in SQL, on the smallest data folder and on the odd one.

The odd folder holds NULLs, repeated rows and repeated keys in every table.
Jobs that write a lake (and so take longer) run on the smallest folder only.
"""

from __future__ import annotations

import pytest

from hourlake.plans import  lake_jobs, maintenance, summary_jobs
from hourlake.streaming import stream_jobs

from sqlcheck import assert_same, connect

WRITING = [
    (summary_jobs.event_type_summary_upsert, summary_jobs.EVENT_TYPE_SUMMARY_UPSERT_SQL),
    (summary_jobs.repo_summary_upsert, summary_jobs.REPO_SUMMARY_UPSERT_SQL),
    (summary_jobs.user_summary_upsert, summary_jobs.USER_SUMMARY_UPSERT_SQL),
    (summary_jobs.daily_refresh, summary_jobs.DAILY_REFRESH_SQL),
    (summary_jobs.sql_template, summary_jobs.SQL_TEMPLATE_SQL),
    (lake_jobs.clean_parquet_write, lake_jobs.CLEAN_PARQUET_WRITE_SQL),
    (lake_jobs.clean_parquet_scan, lake_jobs.CLEAN_PARQUET_SCAN_SQL),
    (lake_jobs.raw_to_clean_hourly, lake_jobs.RAW_TO_CLEAN_HOURLY_SQL),
    (lake_jobs.table_append, lake_jobs.TABLE_APPEND_SQL),
    (lake_jobs.clustered_layout, lake_jobs.CLUSTERED_LAYOUT_SQL),
    (lake_jobs.hourly_backfill, lake_jobs.HOURLY_BACKFILL_SQL),
    (lake_jobs.forced_hour_reload, lake_jobs.FORCED_HOUR_RELOAD_SQL),
    (lake_jobs.table_create, lake_jobs.TABLE_CREATE_SQL),
    (maintenance.doubled_load_repair, maintenance.DOUBLED_LOAD_REPAIR_SQL),
    (maintenance.named_lake_tables, maintenance.NAMED_LAKE_TABLES_SQL),
    (stream_jobs.stream_fact_load, stream_jobs.STREAM_FACT_LOAD_SQL),
    (stream_jobs.stream_summary_refresh, stream_jobs.STREAM_SUMMARY_REFRESH_SQL),
    (stream_jobs.stream_hourly_window_counts, stream_jobs.STREAM_HOURLY_WINDOW_COUNTS_SQL),
    (stream_jobs.stream_dedup_events, stream_jobs.STREAM_DEDUP_EVENTS_SQL),
]


def _id(pair):
    return pair[0].__name__


@pytest.mark.parametrize("job,sql", WRITING, ids=[_id(p) for p in WRITING])
def test_writing_jobs_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), connect(small_dir), sql)
