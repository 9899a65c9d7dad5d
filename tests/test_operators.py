"""Operators against brute force: graph components, first copies, top-k, schema inference, paths."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from hourlake.functions import paths as P
from hourlake.operators.components import _round, connected_components
from hourlake.operators.dedup import first_per_key
from hourlake.operators.ranking import top_k
from hourlake.schemas import LINE_SCHEMA
from hourlake.sources.infer import infer_paths
from hourlake.sources.manifest import hour_manifest


def _components_brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(f"user:{rnd.randint(1, 40)}", f"repo:{rnd.randint(1, 60)}") for _ in range(70)]
    edges += [("user:a", "repo:z"), ("user:b", "repo:z"), ("user:b", "repo:y")] * 2
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == _components_brute_force(edges)


def test_components_of_a_long_chain(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(120)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 121


def test_components_of_long_chains_with_any_labels(spark):
    rising = [(300 - i, 299 - i) for i in range(300)]
    mixed = [(1000 + (i * 37) % 301, 1000 + ((i + 1) * 37) % 301) for i in range(300)]
    df = spark.createDataFrame(rising + mixed + [(5000, 5000), (6000, None)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1301)} | {5000: 5000}


def test_first_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "h2", 2), ("a", "h1", 3), ("b", None, 4)], "k string, h string, v int")
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], [F.col("h").isNull(), F.col("h")]).collect()}
    assert got == {"a": 3, "b": 4}


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("d", f"r{i}", c) for i, c in enumerate([5, 5, 3, 9, 1])], "g string, k string, n int")
    got = [r["k"] for r in top_k(df, ["g"], [F.col("n").desc(), F.col("k")], 3).orderBy("rank").collect()]
    assert got == ["r3", "r0", "r1"]


def _paths_brute_force(objs):
    seen, kinds = {}, {}

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "integer"
        if isinstance(v, float):
            return "number"
        if isinstance(v, str):
            return "string"
        return "array" if isinstance(v, list) else "object"

    def walk(v, prefix, out):
        if isinstance(v, dict):
            for k, x in v.items():
                p = f"{prefix}.{k}" if prefix else k
                out.setdefault(p, set()).add(kind(x))
                walk(x, p, out)
        elif isinstance(v, list):
            for x in v:
                walk(x, prefix + "[]", out)

    for o in objs:
        out = {}
        walk(o, "", out)
        for p, ks in out.items():
            seen[p] = seen.get(p, 0) + 1
            kinds.setdefault(p, set()).update(ks)
    return {p: (seen[p], sorted(kinds[p])) for p in seen}


def test_infer_paths_match_a_walk_of_every_object(spark):
    objs = [
        {"id": "1", "payload": {"commits": [{"sha": "a", "n": 1}, {"sha": None}], "size": 2}, "public": True},
        {"id": 2, "payload": {"commits": [], "size": 1.5}, "org": None},
        {"id": "3", "payload": {"commits": [[{"deep": 1}]]}},
    ]
    rows = [("raw/2024-01-01/00/events.json.gz", i, json.dumps(o)) for i, o in enumerate(objs, 1)]
    rows.append(("raw/2024-01-01/00/events.json.gz", 9, "[1, 2]"))
    got = {r["path"]: (r["n_objects"], r["json_kinds"]) for r in infer_paths(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got == _paths_brute_force(objs)


def test_infer_paths_counts_repeated_lines_each_and_lists_any_depth(spark):
    obj = {"id": "1", "a.b": 1, "a": {"b": [{"c": {"d": [1]}}, {"c": None}]}}
    rows = [("raw/2024-01-01/00/events.json.gz", 1, json.dumps(obj))] * 2
    for levels in (1, 8):
        got = {r["path"]: (r["n_objects"], r["json_kinds"]) for r in infer_paths(spark.createDataFrame(rows, LINE_SCHEMA), levels).collect()}
        assert got == _paths_brute_force([obj, obj])


def test_component_rounds_broadcast_no_nodes(spark):
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    assert "Broadcast" not in _round(links)._jdf.queryExecution().executedPlan().toString()


def test_paths_of_an_hour(spark):
    hour = dt.datetime(2024, 1, 1, 9)
    m = hour_manifest(spark, hour, hour + dt.timedelta(hours=1), base_url="https://archive.invalid", root="/drawer").first()
    assert m["url"] == "https://archive.invalid/2024-01-01-9.json.gz"
    assert m["raw_key"] == "/drawer/raw/2024-01-01/09/events.json.gz"
    assert m["clean_path"] == "/drawer/clean/source_hour=2024-01-01-09"
    with pytest.raises(ValueError):
        P.partition_key("/drawer", F.lit(hour), "events.json")


def test_clean_path_ignores_raw_in_other_names(spark):
    df = spark.createDataFrame([("lake/rawdata/raw/2024-01-01/09/events.json.gz",)], "file_path string")
    hour = df.select(P.source_hour_of_path(F.col("file_path")).alias("h")).first()["h"]
    assert hour == "2024-01-01-09"
    assert df.select(P.clean_path("/lake", F.lit(hour))).first()[0] == "/lake/clean/source_hour=2024-01-01-09"


def test_volume_anomalies_flag_partial_surging_and_corrupt_hours(spark):
    from hourlake.plans.operations import volume_anomalies
    from hourlake.schemas import FACT_SCHEMA

    # Made-up history: ten rows in each of three earlier days' hour 05.
    hist = [(str(i), "Push", None, True, "1", "u", "u", "2", "o/r", "x", None, f"2024-01-0{d}-05") for d in (1, 2, 3) for i in range(10)]
    history = spark.createDataFrame(hist, FACT_SCHEMA)

    def lines_of(hour, n_ok, n_bad):
        path = f"raw/{hour[:10]}/{hour[11:13]}/events.json.gz"
        rows = [(path, i + 1, json.dumps({"id": str(i)})) for i in range(n_ok)]
        rows += [(path, n_ok + i + 1, "<html>502</html>") for i in range(n_bad)]
        return rows

    made_up = lines_of("2024-01-04-05", 10, 0) + lines_of("2024-01-05-05", 3, 0) + lines_of("2024-01-06-05", 25, 0) + lines_of("2024-01-07-05", 9, 2)
    got = {r["source_hour"]: r["verdict"] for r in volume_anomalies(history, spark.createDataFrame(made_up, LINE_SCHEMA)).collect()}
    assert got == {"2024-01-04-05": "normal", "2024-01-05-05": "partial", "2024-01-06-05": "surge", "2024-01-07-05": "corrupt"}


def test_jdbc_merge_statement_updates_and_inserts_on_the_key():
    from hourlake.sources.jdbc import merge_statement

    sql = merge_statement("t_sum", "t_stage", ["d", "k"], ["d", "k", "n"])
    assert sql == (
        "MERGE INTO t_sum t USING t_stage s ON t.d = s.d AND t.k = s.k "
        "WHEN MATCHED THEN UPDATE SET n = s.n "
        "WHEN NOT MATCHED THEN INSERT (d, k, n) VALUES (s.d, s.k, s.n)"
    )


def test_json_infer_schema_on_the_archive_lines_matches_a_walk(spark, small_dir):
    import duckdb

    from hourlake.plans import parsing

    con = duckdb.connect()
    lines = [r[0] for r in con.execute(f"SELECT line FROM read_parquet('{small_dir}/archive_lines.parquet')").fetchall()]
    objs = []
    for line in lines:
        try:
            v = json.loads(line)
        except ValueError:
            continue
        if isinstance(v, dict):
            objs.append(v)
    got = {r["path"]: (r["n_objects"], r["json_kinds"]) for r in parsing.json_infer_schema(spark, small_dir).collect()}
    assert got == _paths_brute_force(objs)


def test_raw_land_round_trips_every_archive_file(spark, small_dir):
    import duckdb

    from hourlake.plans import lake_jobs

    con = duckdb.connect()
    expected = dict(con.execute(f"SELECT file_path, count(*) FROM read_parquet('{small_dir}/archive_lines.parquet') GROUP BY 1").fetchall())
    rows = lake_jobs.raw_land(spark, small_dir).collect()
    assert {r["file_path"]: r["n_lines"] for r in rows} == expected
    assert all(r["status"] == "landed" and r["identical"] and r["n_lines_read"] == r["n_lines"] for r in rows)


def test_hourly_volume_anomaly_counts_agree_with_parse_quality(spark, small_dir):
    from hourlake.plans import operations, parsing

    quality = {r["source_hour"]: (r["n_lines"], r["n_ok"] + r["n_flagged"], r["n_rejected"]) for r in parsing.parse_quality_hourly(spark, small_dir).collect()}
    rows = operations.hourly_volume_anomaly(spark, small_dir).collect()
    assert {r["source_hour"]: (r["n_lines"], r["n_events"], r["n_rejected"]) for r in rows} == quality
    assert {r["verdict"] for r in rows} <= {"normal", "partial", "surge", "corrupt"}
    assert all(r["is_anomaly"] == (r["verdict"] != "normal") for r in rows)
