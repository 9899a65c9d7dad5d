"""The raw layer (exact round trips, validated replacement, downloads) and streaming against batch."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from hourlake.functions.paths import source_hour_of_path
from hourlake.operators.summaries import daily_counts
from hourlake.plans import ingest
from hourlake.schemas import LINE_SCHEMA, SUMMARIES
from hourlake.sources.lake import Lake
from hourlake.sources.manifest import hour_manifest
from hourlake.sources.raw import fetch_archives, land_lines, read_raw_lines
from hourlake.sources.tables import archive_lines, event_facts
from hourlake.streaming import stream_jobs as S


def _lines(spark):
    """Made-up lines of three hours, with a blank line, a reject and Unicode text."""
    rows = []
    for h, hour in enumerate(["2024-01-01-22", "2024-01-01-23", "2024-01-02-00"]):
        path = f"raw/{hour[:10]}/{hour[11:13]}/events.json.gz"
        for n in range(1, 6):
            created = f"{hour[:10]}T{hour[11:13]}:{n:02d}:00Z"
            rows.append((path, n, json.dumps({"id": str(n + 10 * (h % 2)), "type": "Push" if n % 2 else "Watch",
                                              "created_at": created, "public": n != 3,
                                              "actor": {"id": n, "login": f"üser{n}"}, "repo": {"id": 7, "name": "o/r"}})))
        rows.append((path, 6, ""))
        rows.append((path, 7, '{"id":'))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_land_and_read_back_is_exact(spark, workdir):
    lines = _lines(spark)
    status = land_lines(lines, workdir).collect()
    assert {r["status"] for r in status} == {"landed"} and len(status) == 3
    back = read_raw_lines(spark, workdir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))


def test_fetch_lands_valid_files_and_keeps_old_copies(spark, workdir):
    origin = os.path.join(workdir, "origin")
    os.makedirs(origin)
    with gzip.open(os.path.join(origin, "2024-01-01-0.json.gz"), "wb") as f:
        f.write(b'{"id":"1"}\n{"id":"2"}\n')
    with open(os.path.join(origin, "2024-01-01-1.json.gz"), "wb") as f:
        f.write(gzip.compress(b'{"id":"3"}\n')[:12])
    root = os.path.join(workdir, "lake")
    old = os.path.join(root, "raw", "2024-01-01", "01", "events.json.gz")
    os.makedirs(os.path.dirname(old))
    with gzip.open(old, "wb") as f:
        f.write(b'{"id":"old"}\n')
    m = hour_manifest(spark, "2024-01-01 00:00:00", "2024-01-01 03:00:00", base_url=f"file://{origin}")
    got = {r["source_hour"]: (r["status"], r["n_lines"]) for r in fetch_archives(m, root).collect()}
    assert got == {"2024-01-01-00": ("landed", 2), "2024-01-01-01": ("invalid", None), "2024-01-01-02": ("missing", None)}
    with gzip.open(old, "rb") as f:
        assert f.read() == b'{"id":"old"}\n'
    assert not os.path.exists(os.path.join(root, "raw", "2024-01-01", "02"))


def _land(lake, lines, hours):
    land_lines(ingest.only_hours(lines, hours), lake.root).collect()


def test_stream_load_equals_batch_load_across_restarts(spark, workdir):
    lines = _lines(spark)
    hours = ingest.hours_of(lines)
    batch = Lake(os.path.join(workdir, "batch"))
    ingest.load_hours(spark, batch, lines, hours)
    streamed = Lake(os.path.join(workdir, "stream"))
    checkpoint = os.path.join(workdir, "checkpoint")
    for wave in ([hours[2]], [hours[0], hours[1]]):
        _land(streamed, lines, wave)
        S.fact_load_stream(spark, streamed, checkpoint, files_per_trigger=1)
    S.fact_load_stream(spark, streamed, checkpoint)
    assert sorted(map(tuple, streamed.read_facts(spark).collect())) == sorted(map(tuple, batch.read_facts(spark).collect()))


def test_stream_windows_and_dedup_do_not_depend_on_order(spark, workdir):
    lines = _lines(spark)
    hours = ingest.hours_of(lines)
    lake = Lake(os.path.join(workdir, "lake"))
    result = os.path.join(workdir, "windows")
    dedup = os.path.join(workdir, "dedup")
    for wave in ([hours[2]], [hours[1]], [hours[0]]):
        _land(lake, lines, wave)
        S.window_count_stream(spark, lake.root, result, os.path.join(workdir, "cp-windows"))
        S.dedup_stream(spark, lake.root, dedup, os.path.join(workdir, "cp-dedup"))
    windows = {(r["window_start"].hour, r["event_type"]): (r["n_events"], r["n_public"]) for r in spark.read.parquet(result).collect()}
    assert windows[(22, "Push")] == (3, 2) and windows[(0, "Watch")] == (2, 2)
    kept = {r["event_id"]: r["source_hour"] for r in S.dedup_result(spark, dedup).collect()}
    assert kept["1"] == "2024-01-01-22" and kept["11"] == "2024-01-01-23"
    assert S.dedup_result(spark, dedup).where(F.col("event_id") == "1").count() == 1


def test_fetch_and_backfill_loads_landed_hours_and_leaves_the_rest_pending(spark, workdir):
    origin = os.path.join(workdir, "origin")
    os.makedirs(origin)
    # Made-up archives: hour 00 complete, hour 01 broken, hour 02 never published.
    good = "\n".join(json.dumps({"id": str(i), "type": "Push", "created_at": f"2024-01-01T00:0{i}:00Z"}) for i in range(3)) + "\n"
    with gzip.open(os.path.join(origin, "2024-01-01-0.json.gz"), "wt") as f:
        f.write(good + "\n{broken\n")
    with open(os.path.join(origin, "2024-01-01-1.json.gz"), "wb") as f:
        f.write(gzip.compress(good.encode())[:10])
    lake = Lake(os.path.join(workdir, "lake"))
    args = (spark, lake, "2024-01-01 00:00:00", "2024-01-01 03:00:00", f"file://{origin}")
    result, fetched = ingest.fetch_and_backfill(*args)
    assert result.loaded == ["2024-01-01-00"]
    assert {r["source_hour"]: r["status"] for r in fetched.collect()} == {
        "2024-01-01-00": "landed", "2024-01-01-01": "invalid", "2024-01-01-02": "missing"
    }
    assert sorted(r["event_id"] for r in lake.read_facts(spark).collect()) == ["0", "1", "2"]
    assert lake.read_rejects(spark).count() == 1
    again, fetched_again = ingest.fetch_and_backfill(*args)
    assert again.loaded == [] and sorted(r["source_hour"] for r in fetched_again.collect()) == ["2024-01-01-01", "2024-01-01-02"]


def test_stream_loads_old_files_and_hours_that_land_again(spark, workdir):
    lines = _lines(spark)
    hours = ingest.hours_of(lines)
    lake = Lake(f"file://{workdir}/lake")
    checkpoint = os.path.join(workdir, "checkpoint")
    _land(lake, lines, hours[:1])
    S.fact_load_stream(spark, lake, checkpoint)

    # Copied into the raw layer with its old file time, not landed by this library.
    other = os.path.join(workdir, "other")
    land_lines(ingest.only_hours(lines, hours[1:2]), other).collect()
    key = f"raw/{hours[1][:10]}/{hours[1][11:]}/events.json.gz"
    os.makedirs(os.path.dirname(f"{workdir}/lake/{key}"))
    os.link(f"{other}/{key}", f"{workdir}/lake/{key}")
    os.utime(f"{workdir}/lake/{key}", (1_000_000_000, 1_000_000_000))
    S.fact_load_stream(spark, lake, checkpoint)
    assert {r[0] for r in lake.read_facts(spark).select("source_hour").distinct().collect()} == set(hours[:2])

    corrected = lines.where(F.col("line_no") <= 2)
    _land(lake, corrected, hours[:1])
    S.fact_load_stream(spark, lake, checkpoint)
    counts = {r["source_hour"]: r["count"] for r in lake.read_facts(spark).groupBy("source_hour").count().collect()}
    assert counts == {hours[0]: 2, hours[1]: 5}


def test_unknown_file_systems_are_refused(spark):
    with pytest.raises(Exception):
        land_lines(_lines(spark), "nosuchstore://bucket/lake")


def test_a_stream_keeps_all_three_summaries_like_a_batch_recount(spark, small_dir, workdir):
    lake = Lake(f"{workdir}/lake")
    lake.import_history(spark, facts=event_facts(spark, small_dir))
    lines = archive_lines(spark, small_dir)
    for hours in (["2026-10-31-10", "2026-10-31-11"], ["2026-10-31-09"]):
        land_lines(lines.where(source_hour_of_path(F.col("file_path")).isin(hours)), lake.root).collect()
        S.fact_load_stream(spark, lake, f"{workdir}/checkpoint", refresh=True)
    for name, summary in SUMMARIES.items():
        stored = lake.read_summary(spark, name)
        dates = [r[0] for r in stored.select("aggregation_date").distinct().collect()]
        recount = daily_counts(lake.read_facts(spark).where(F.col("event_date").isin(dates)), summary)
        expected = recount if name == "event_type" else recount.dropna(subset=list(summary.key))
        assert dates and sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


def test_long_archives_land_in_slices(spark, workdir):
    from hourlake.sources import raw

    keys = [f"raw/2024-01-01/0{h}/events.json.gz" for h in range(3)]
    rows = [(k, i, f"{k} {i}") for h, k in enumerate(keys) for i in range(1, 1502 + h)]
    landing = raw.land_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string"), workdir, 1)
    assert "MapInArrow" in landing._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["file_path"], r["n_lines"], r["status"]) for r in landing.collect()) == [(k, 1501 + h, "landed") for h, k in enumerate(keys)]
    assert sorted(map(tuple, raw.read_raw_lines(spark, workdir).collect())) == rows


def test_lines_are_joined_outside_python():
    import pyarrow as pa
    from hourlake.sources import raw

    lines = pa.array(["before", "é", "", "x", "after"])
    joined = raw._joined(lines.slice(1, 3))
    assert isinstance(joined, pa.Buffer) and joined.to_pybytes() == "é\n\nx".encode()


def test_archives_land_in_more_parts_than_cores(spark, workdir):
    landing = land_lines(_lines(spark), workdir)
    assert landing.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
