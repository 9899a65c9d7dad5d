"""Lake writes on small made-up data: upserts, key checks, replacing hours, backfills, reloads."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hourlake.operators.keys import KeyViolation, key_violations
from hourlake.operators.layout import rewrite_clustered
from hourlake.operators.upsert import merge_rows, upsert_summary
from hourlake.plans import ingest
from hourlake.schemas import EVENT_TYPE_SUMMARY, FACT_COLUMNS, LINE_SCHEMA, summary_schema
from hourlake.sources.lake import Lake

D0, D1 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _summary(spark, rows):
    return spark.createDataFrame(rows, summary_schema(EVENT_TYPE_SUMMARY))


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_inserts_and_keeps(spark, workdir):
    lake = Lake(workdir)
    lake.import_history(spark, summaries={"event_type": _summary(spark, [(D0, "A", 5, 5, 0), (D1, "A", 1, 1, 0), (D1, "B", 7, 7, 0)])})
    incoming = _summary(spark, [(D1, "A", 4, 4, 0), (D1, "C", 2, 2, 0)])
    expected = [(D0, "A", 5, 5, 0), (D1, "A", 4, 4, 0), (D1, "B", 7, 7, 0), (D1, "C", 2, 2, 0)]
    upsert_summary(spark, lake, "event_type", incoming)
    assert _table(lake.read_summary(spark, "event_type")) == expected
    upsert_summary(spark, lake, "event_type", incoming)
    assert _table(lake.read_summary(spark, "event_type")) == expected


def test_merge_rows_never_adds_counts(spark):
    stored = _summary(spark, [(D0, "A", 5, 5, 0)])
    incoming = _summary(spark, [(D0, "A", 2, 1, 1)])
    assert _table(merge_rows(stored, incoming, ["aggregation_date", "event_type"])) == [(D0, "A", 2, 1, 1)]


def test_null_key_raises_before_writing(spark, workdir):
    lake = Lake(workdir)
    stored = [(D0, "A", 5, 5, 0)]
    lake.import_history(spark, summaries={"event_type": _summary(spark, stored)})
    with pytest.raises(KeyViolation):
        upsert_summary(spark, lake, "event_type", _summary(spark, [(D0, None, 1, 1, 0), (D0, "A", 9, 9, 0)]))
    assert _table(lake.read_summary(spark, "event_type")) == stored


def test_key_violations_report_nulls_and_repeats(spark):
    df = _summary(spark, [(D0, "A", 1, 1, 0), (D0, "A", 2, 2, 0), (D0, None, 1, 0, 0), (D0, None, 1, 0, 0), (D1, "B", 1, 1, 0)])
    got = {(tuple(r["key_parts"]), r["n_rows"], r["reason"]) for r in key_violations(df, ["aggregation_date", "event_type"]).collect()}
    assert got == {(("2024-01-01", "A"), 2, "repeated_key"), (("2024-01-01", None), 2, "null_key")}


def _lines(spark, hours_events):
    """Made-up archive lines: {hour: [(id, created_at)]}."""
    rows = []
    for hour, events in hours_events.items():
        path = f"raw/{hour[:10]}/{hour[11:13]}/events.json.gz"
        for n, (i, created) in enumerate(events, 1):
            rows.append((path, n, json.dumps({"id": i, "type": "Push", "created_at": created, "public": True,
                                              "actor": {"id": 1, "login": "u"}, "repo": {"id": 2, "name": "o/r"}})))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_replacing_an_hour_twice_keeps_one_copy_and_append_doubles(spark, workdir):
    lines = _lines(spark, {"2024-01-01-05": [("1", "2024-01-01T05:00:00Z"), ("2", "2024-01-01T05:10:00Z")]})
    lake = Lake(workdir)
    for _ in range(2):
        ingest.load_hours(spark, lake, lines, ["2024-01-01-05"])
    assert lake.read_facts(spark).count() == 2
    ingest.load_hours(spark, lake, lines, ["2024-01-01-05"], mode=ingest.APPEND)
    assert lake.read_facts(spark).count() == 4


def test_replacing_an_hour_empties_partitions_it_no_longer_fills(spark, workdir):
    lake = Lake(workdir)
    first = _lines(spark, {"2024-01-02-00": [("1", "2024-01-01T23:59:00Z"), ("2", "2024-01-02T00:05:00Z")]})
    ingest.load_hours(spark, lake, first, ["2024-01-02-00"])
    corrected = _lines(spark, {"2024-01-02-00": [("2", "2024-01-02T00:05:00Z")]})
    ingest.load_hours(spark, lake, corrected, ["2024-01-02-00"])
    facts = lake.read_facts(spark)
    assert [r["event_id"] for r in facts.collect()] == ["2"]


def test_backfill_skips_loaded_hours_and_resumes(spark, workdir):
    lake = Lake(workdir)
    lines = _lines(spark, {"2024-01-01-00": [("1", "2024-01-01T00:01:00Z")], "2024-01-01-01": [("2", "2024-01-01T01:01:00Z")]})
    first = ingest.backfill(spark, lake, lines, "2024-01-01 00:00:00", "2024-01-01 02:00:00")
    assert first.loaded == ["2024-01-01-00", "2024-01-01-01"]
    again = ingest.backfill(spark, lake, lines, "2024-01-01 00:00:00", "2024-01-01 02:00:00")
    assert again.loaded == []
    assert lake.read_facts(spark).count() == 2
    log = lake.read_load_log(spark).where(F.col("status") == "loaded")
    assert sorted(r["source_hour"] for r in log.collect()) == ["2024-01-01-00", "2024-01-01-01"]


def test_refused_hour_stays_pending(spark, workdir):
    lake = Lake(workdir)
    rows = [("raw/2024-01-01/03/events.json.gz", 1, json.dumps({"id": "1", "type": "t" * 300, "created_at": "2024-01-01T03:00:00Z"}))]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    result = ingest.backfill(spark, lake, lines, "2024-01-01 00:00:00", "2024-01-02 00:00:00")
    assert result.loaded == [] and result.refused == {"2024-01-01-03": ["event_type"]}
    assert ingest.pending_hours(spark, lake, lines, "2024-01-01 00:00:00", "2024-01-02 00:00:00") == ["2024-01-01-03"]


def test_forced_reload_drops_stale_summary_keys(spark, workdir):
    lake = Lake(workdir)
    lake.import_history(spark, summaries={"event_type": _summary(spark, [(D0, "Old", 3, 3, 0), (D1, "Keep", 1, 1, 0)])})
    ingest.load_hours(spark, lake, _lines(spark, {"2024-01-01-05": [("1", "2024-01-01T05:00:00Z")]}), ["2024-01-01-05"])
    affected = ingest.replace_hours_and_refresh(spark, lake, _lines(spark, {"2024-01-01-05": [("1", "2024-01-01T05:00:00Z")]}))
    assert affected == [D0]
    assert _table(lake.read_summary(spark, "event_type")) == [(D0, "Push", 1, 1, 0), (D1, "Keep", 1, 1, 0)]


def test_a_range_equals_its_days_loaded_singly(spark, workdir):
    lines = _lines(
        spark,
        {
            "2024-01-01-23": [("1", "2024-01-01T23:30:00Z"), ("2", "2024-01-01T22:00:00Z")],
            "2024-01-02-00": [("3", "2024-01-01T23:59:59Z"), ("4", "2024-01-02T00:01:00Z")],
            "2024-01-02-01": [("5", "2024-01-02T01:00:00Z")],
        },
    )
    whole = Lake(f"{workdir}/whole")
    ingest.backfill(spark, whole, lines, "2024-01-01 00:00:00", "2024-01-03 00:00:00")
    daily = Lake(f"{workdir}/daily")
    for lo, hi in (("2024-01-02 00:00:00", "2024-01-03 00:00:00"), ("2024-01-01 00:00:00", "2024-01-02 00:00:00")):
        ingest.backfill(spark, daily, lines, lo, hi)
    assert _table(whole.read_facts(spark)) == _table(daily.read_facts(spark))
    assert len(_table(whole.read_facts(spark))) == 5


def test_replacing_an_imported_hour_uses_the_logged_partitions(spark, workdir):
    from hourlake.schemas import FACT_SCHEMA

    def fact(i, ts, d):
        return (i, "Push", ts, True, "1", "u", "u", "2", "o/r", "x", d, "2024-01-02-00")

    # Made-up history: one archive hour holding a late event (previous day) and a NULL-dated row.
    history = spark.createDataFrame(
        [
            fact("1", dt.datetime(2024, 1, 1, 23, 0), D0),
            fact("2", dt.datetime(2024, 1, 2, 0, 5), D1),
            fact("3", None, None),
        ],
        FACT_SCHEMA,
    )
    lake = Lake(workdir)
    lake.import_history(spark, facts=history)
    corrected = _lines(spark, {"2024-01-02-00": [("2", "2024-01-02T00:05:00Z")]})
    ingest.load_hours(spark, lake, corrected, ["2024-01-02-00"])
    assert [r["event_id"] for r in lake.read_facts(spark).collect()] == ["2"]


def test_null_keys_can_be_dropped_instead(spark, workdir):
    lake = Lake(workdir)
    lake.import_history(spark, summaries={"event_type": _summary(spark, [(D0, "A", 5, 5, 0)])})
    upsert_summary(spark, lake, "event_type", _summary(spark, [(D0, None, 1, 1, 0), (D0, "A", 9, 9, 0)]), on_null_key="drop")
    assert _table(lake.read_summary(spark, "event_type")) == [(D0, "A", 9, 9, 0)]


def test_compacting_the_load_log_keeps_its_rows(spark, workdir):
    lake = Lake(workdir)
    lines = _lines(spark, {"2024-01-01-00": [("1", "2024-01-01T00:01:00Z")], "2024-01-01-01": [("2", "2024-01-01T01:01:00Z")]})
    ingest.backfill(spark, lake, lines, "2024-01-01 00:00:00", "2024-01-01 02:00:00")
    before = _table(lake.read_load_log(spark).drop("event_dates"))
    lake.compact_load_log(spark)
    assert _table(lake.read_load_log(spark).drop("event_dates")) == before
    assert ingest.pending_hours(spark, lake, lines, "2024-01-01 00:00:00", "2024-01-01 02:00:00") == []


def test_clustered_layout_sorts_rows_splits_large_hours_and_keeps_filters_small(spark, workdir):
    hour = F.when(F.col("id") < 40_000, "2026-10-25-01").otherwise(F.concat(F.lit("2026-10-25-0"), (2 + F.col("id") % 3).cast("string")))
    columns = {
        "event_id": F.col("id").cast("string"),
        "event_type": F.concat(F.lit("Type"), F.col("id") % 5),
        "event_created_at": F.lit("2026-10-25 01:00:00").cast("timestamp_ntz"),
        "is_public": F.lit(True),
        "user_id": F.xxhash64("id").cast("string"),
        "event_date": F.when(F.col("id") >= 0, F.lit("2026-10-25").cast("date")),
        "source_hour": hour,
    }
    facts = spark.range(0, 43_000, 1, 8).select(*(columns.get(c, F.lit("x")).alias(c) for c in FACT_COLUMNS))
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "256k")
    try:
        rewrite_clustered(facts, f"{workdir}/clustered")
    finally:
        spark.conf.set(advisory, before)

    files = sorted(Path(workdir, "clustered").rglob("*.parquet"))
    per_hour = Counter(f.parent.name for f in files)
    assert per_hour["source_hour=2026-10-25-01"] > 1
    assert len(per_hour) == 4
    n_rows = 0
    for f in files:
        rows = pq.ParquetFile(f).read(["event_type", "user_id"]).to_pylist()
        keys = [(r["event_type"], r["user_id"]) for r in rows]
        assert keys == sorted(keys)
        n_rows += len(rows)
        assert f.stat().st_size < 200 * len(rows) + 20_000
    assert n_rows == 43_000


def test_layers_of_an_archive_share_one_parse(spark, workdir, monkeypatch):
    from hourlake.plans import lake_jobs
    from hourlake.sources import json_lines

    key = "raw/2024-01-01/00/events.json.gz"
    lines = [(key, 1, '{"id": "1"}'), (key, 2, "{"), (key, 3, '{"id": 2}')]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{workdir}/archive_lines.parquet")
    parse, calls = json_lines.parse_lines, []
    monkeypatch.setattr(json_lines, "parse_lines", lambda *a, **k: calls.append(a) or parse(*a, **k))
    assert sorted(r["event_id"] or "" for r in lake_jobs.raw_to_clean_hourly(spark, workdir).collect()) == ["", "1"]
    assert len(calls) == 2  # one for each of the two runs
