"""Physical plans (pushdown, one exchange per summary, map-side top-k) and the approximate reports' tolerances."""

from __future__ import annotations

import duckdb

from hourlake.plans import activity, windowed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(windowed.time_window_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(event_created_at), GreaterThanOrEqual(event_created_at" in plan


def test_summary_has_one_exchange_with_partial_aggregation(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(windowed.daily_event_summary(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<event_type:string,event_created_at:timestamp_ntz,is_public:boolean>" in plan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(activity.top_repos_daily(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _exact(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW event_facts AS SELECT * FROM read_parquet('{data_dir}/event_facts.parquet')")
    return con.execute(sql).fetchall()


def _check_approx_users(spark, data_dir):
    exact = dict(
        (d, (n, u))
        for d, n, u in _exact(
            data_dir,
            "SELECT CAST(event_created_at AS DATE), count(*), count(DISTINCT user_id) FROM event_facts "
            "WHERE event_created_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1",
        )
    )
    got = {r[0]: (r[1], r[2]) for r in activity.approx_daily_active_users(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for d, (n, u) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - u) <= 0.05 * u


def _check_quantiles(spark, data_dir):
    per_day = {}
    for d, n in _exact(
        data_dir,
        "SELECT CAST(event_created_at AS DATE), count(*) FROM event_facts "
        "WHERE event_created_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, user_id",
    ):
        per_day.setdefault(d, []).append(n)
    for r in activity.approx_user_activity_quantiles(spark, data_dir).collect():
        counts = sorted(per_day[r["aggregation_date"]])
        n = len(counts)
        assert r["n_users"] == n and r["max_events"] == counts[-1]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, c in enumerate(counts) if c == v]
            assert any((q - 0.01) * n <= rk <= (q + 0.01) * n + 1 for rk in ranks), (q, v)


def _check_heavy(spark, data_dir):
    exact = {
        (d, r): s
        for d, r, s in _exact(
            data_dir,
            "WITH t AS (SELECT CAST(event_created_at AS DATE) d, repo_id FROM event_facts WHERE event_created_at IS NOT NULL) "
            "SELECT d, repo_id, count(*) / (SELECT count(*) FROM t t2 WHERE t2.d = t.d) FROM t "
            "WHERE repo_id IS NOT NULL GROUP BY d, repo_id",
        )
    }
    got = {(r[0], r[1]): r[2] for r in activity.approx_heavy_repos(spark, data_dir).collect()}
    for k, s in exact.items():
        if s >= 0.01:
            assert k in got and abs(got[k] - s) <= 0.001
        if s < 0.009:
            assert k not in got


def test_approximate_reports_small(spark, small_dir):
    _check_approx_users(spark, small_dir)
    _check_quantiles(spark, small_dir)
    _check_heavy(spark, small_dir)


def test_approximate_reports_odd(spark, odd_dir):
    _check_approx_users(spark, odd_dir)
    _check_quantiles(spark, odd_dir)
    _check_heavy(spark, odd_dir)


def test_clean_scan_reads_only_the_hours_in_range(spark, small_dir, workdir):
    from hourlake.plans.lake_jobs import write_clean_layer
    from hourlake.sources.lake import Lake
    from hourlake.sources.tables import archive_lines

    lake = Lake(workdir)
    write_clean_layer(spark, lake, archive_lines(spark, small_dir))
    plan = _plan(lake.read_clean(spark, "2026-11-02-00", "2026-11-03-23"))
    assert "PartitionFilters: [isnotnull(source_hour" in plan and "2026-11-02-00" in plan


def test_no_python_in_summary_and_parse_plans(spark, small_dir):
    from hourlake.plans import parsing

    for df in (
        windowed.daily_event_summary(spark, small_dir),
        windowed.user_activity_summary(spark, small_dir),
        parsing.flatten_events(spark, small_dir),
        parsing.json_tolerant_scan(spark, small_dir),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
