"""Parsing rules on small made-up archive lines: outcomes, typed values, times, summaries."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from hourlake.operators.flatten import conform, flat_events, may_be_too_long, refused_hours
from hourlake.operators.summaries import daily_event_summary, repo_activity_summary, user_activity_summary
from hourlake.plans.collaboration import commits
from hourlake.schemas import LINE_SCHEMA
from hourlake.sources import json_lines as J
from hourlake.sources.infer import infer_paths


def event(i, typ, created, public, actor, repo, rname):
    """A made-up archive event line."""
    return json.dumps(
        {
            "id": str(i),
            "type": typ,
            "created_at": created,
            "public": public,
            "actor": {"id": actor, "login": f"u{actor}", "display_login": f"U{actor}"},
            "repo": {"id": repo, "name": rname, "url": f"x/{rname}"},
            "payload": {"a": 1},
        }
    )


def edge_corpus(spark):
    """Nine made-up lines in three hourly files, covering bounds, NULL visibility, renames, repeats and late events."""
    h0, h23, h24 = "raw/2024-01-01/00/events.json.gz", "raw/2024-01-01/23/events.json.gz", "raw/2024-01-02/00/events.json.gz"
    rows = [
        (h0, 1, event(1, "Push", "2024-01-01T00:00:00Z", True, 1, 10, "o/a")),
        (h0, 2, event(2, "Push", "2024-01-01T00:30:00Z", False, 1, 10, "o/a")),
        (h0, 3, '{"id":"99","type":'),
        (h23, 1, event(3, "Watch", "2024-01-01T23:10:00Z", None, 2, 10, "o/b")),
        (h23, 2, event(4, "Push", "2024-01-01T23:59:59Z", True, 2, 20, "o/c")),
        (h23, 3, event(4, "Push", "2024-01-01T23:59:59Z", True, 2, 20, "o/c")),
        (h24, 1, event(5, "Push", "2024-01-02T00:00:00Z", True, 1, 10, "o/b")),
        (h24, 2, event(6, "Watch", "2024-01-01T23:59:58Z", True, 3, 20, "o/c")),
        (h24, 3, event(7, "Push", None, True, 3, 20, "o/c")),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


LO, HI = "2024-01-01 00:00:00", "2024-01-02 00:00:00"


def test_edge_corpus_rows_and_rejects(spark):
    lines = edge_corpus(spark)
    assert flat_events(lines).count() == 8
    assert J.rejected_lines(lines).count() == 1


def test_edge_corpus_summaries(spark):
    facts = conform(flat_events(edge_corpus(spark)))
    d = dt.date(2024, 1, 1)
    by_type = {(r[0], r[1]): tuple(r[2:]) for r in daily_event_summary(facts, LO, HI).collect()}
    assert by_type == {(d, "Push"): (4, 3, 1), (d, "Watch"): (2, 1, 0)}
    by_repo = {tuple(r[:3]): r[3] for r in repo_activity_summary(facts, LO, HI).collect()}
    assert by_repo == {(d, "10", "o/a"): 2, (d, "10", "o/b"): 1, (d, "20", "o/c"): 3}
    by_user = {tuple(r[:2]): tuple(r[2:]) for r in user_activity_summary(facts, LO, HI).collect()}
    assert by_user == {(d, "1"): (2, 1, 1), (d, "2"): (3, 2, 0), (d, "3"): (1, 1, 0)}


def _one(spark, line):
    lines = spark.createDataFrame([("raw/2024-01-01/01/events.json.gz", 1, line)], LINE_SCHEMA)
    return J.parse_lines(lines).first()


def test_blank_lines_are_skipped(spark):
    for line in ["", "   ", "\t"]:
        assert _one(spark, line)["status"] == J.SKIPPED


def test_non_objects_are_rejected(spark):
    # Made-up damaged lines: junk, a top-level array, bare scalars, a truncated object, trailing junk.
    for line in ["not json", '[{"id":"1"}]', "42", "null", '{"id":"1",', '{"id":"1"} trailing', "<html>502</html>"]:
        assert _one(spark, line)["status"] == J.REJECTED, line


def test_wrong_typed_field_is_flagged_and_nulled(spark):
    r = _one(spark, '{"id":"4","actor":{"id":"oops","login":"z"}}')
    assert r["status"] == J.FLAGGED
    assert r["bad_fields"] == ["actor.id"]
    assert r["actor_id_text"] is None and r["actor"]["login"] == "z"


def test_every_kind_check(spark):
    r = _one(spark, '{"id":1,"type":2,"created_at":1700000000,"public":"true","actor":"me","repo":{"id":1.5,"name":3,"url":[]}}')
    assert r["status"] == J.FLAGGED
    assert r["bad_fields"] == ["actor", "created_at", "id", "public", "repo.id", "repo.name", "repo.url", "type"]
    assert r["id"] is None and r["public"] is None and r["created_at"] is None and r["actor"] is None


def test_missing_and_null_fields_are_not_wrong(spark):
    r = _one(spark, '{"id":"1","type":null,"actor":null}')
    assert r["status"] == J.OK and r["bad_fields"] == []
    assert r["actor"] is None and r["repo"] is None


def test_offsets_are_applied_and_fractions_kept(spark):
    lines = spark.createDataFrame(
        [
            ("raw/2024-01-01/01/events.json.gz", 1, '{"id":"1","created_at":"2024-01-01T01:30:00+02:00"}'),
            ("raw/2024-01-01/01/events.json.gz", 2, '{"id":"2","created_at":"2024-01-01T01:30:00.250Z"}'),
        ],
        LINE_SCHEMA,
    )
    got = {r["event_id"]: r["event_created_at"] for r in flat_events(lines).collect()}
    assert got["1"] == dt.datetime(2023, 12, 31, 23, 30, 0)
    assert got["2"] == dt.datetime(2024, 1, 1, 1, 30, 0, 250000)
    dated = conform(flat_events(lines)).where(F.col("event_id") == "1").first()
    assert dated["event_date"] == dt.date(2023, 12, 31)


def test_large_ids_and_unicode_text_are_exact(spark):
    line = '{"id":"7","actor":{"id":12345678901234567890,"login":"\\u00e9t\\u00e9"},"repo":{"id":5,"name":"ä/β"}}'
    r = flat_events(spark.createDataFrame([("raw/2024-01-01/01/events.json.gz", 1, line)], LINE_SCHEMA)).first()
    assert r["user_id"] == "12345678901234567890"
    assert r["user_login"] == "été" and r["repo_name"] == "ä/β" and r["repo_id"] == "5"


def test_length_limit_refuses_the_whole_hour(spark):
    ok_url = "u" * 255
    long_url = "u" * 256
    rows = [
        ("raw/2024-01-01/01/events.json.gz", 1, json.dumps({"id": "1", "repo": {"id": 1, "name": "a", "url": ok_url}})),
        ("raw/2024-01-01/02/events.json.gz", 1, json.dumps({"id": "2", "repo": {"id": 1, "name": "a", "url": long_url}})),
        ("raw/2024-01-01/02/events.json.gz", 2, json.dumps({"id": "3"})),
    ]
    flat = flat_events(spark.createDataFrame(rows, LINE_SCHEMA))
    refused = {r["source_hour"]: r["columns"] for r in refused_hours(flat).collect()}
    assert refused == {"2024-01-01-02": ["repo_url"]}
    assert sorted(r["event_id"] for r in conform(flat).collect()) == ["1"]


def test_only_one_complete_object_is_an_event_and_values_keep_their_source_form(spark):
    big = "1234567890123456789012345678901234567890"
    cases = {  # made-up lines
        '{"id":"1"} {"id":"2"}': ("rejected", []),
        '{"id":"1"}}': ("rejected", []),
        '{"id":"1"} junk}': ("rejected", []),
        '{"id":"1"},{"id":"2"}': ("rejected", []),
        '{"id":"1"}]': ("rejected", []),
        '{"id":"2"},{"~end":true}] junk': ("rejected", []),
        "null": ("rejected", []),
        "{}": ("ok", []),
        '{"actor":{"id":12345678901234567890}}': ("ok", []),
        '{"actor":{"id":12345678901234567890.0}}': ("flagged", ["actor.id"]),
        '{"created_at":"12:30:00"}': ("flagged", ["created_at"]),
        '{"actor":{"id":12.0}}': ("flagged", ["actor.id"]),
        '{"actor":{"id":%s}}' % big: ("ok", []),
        '{"actor":{"id":1,"id":2,"login":"a"}}': ("ok", []),
    }
    lines = spark.createDataFrame([("raw/2024-01-01/00/events.json.gz", i, x) for i, x in enumerate(cases)], "file_path string, line_no long, line string")
    rows = {r["line"]: r for r in J.parse_lines(lines).collect()}
    assert {k: (r["status"], r["bad_fields"]) for k, r in rows.items()} == cases
    assert rows['{"actor":{"id":%s}}' % big]["actor_id_text"] == big
    assert rows['{"actor":{"id":1,"id":2,"login":"a"}}']["actor_id_text"] == "2"
    assert rows['{"created_at":"12:30:00"}']["created_at"] is None


def test_inferred_paths_cover_repeated_names_fractions_and_any_depth(spark):
    deep = '{"a":' * 70 + "1" + "}" * 70
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(['{"n":1.0,"n":1.0}', '{"n":2}', deep])], "file_path string, line_no long, line string")
    got = {r["path"]: (r["n_objects"], r["json_kinds"]) for r in infer_paths(lines).collect()}
    assert got["n"] == (2, ["integer", "number"])
    assert got[".".join("a" * 70)] == (1, ["integer"]) and len(got) == 71


def test_lines_without_long_strings_are_told_apart_unparsed(spark):
    def held(name: str) -> bool:
        lines = spark.createDataFrame([(json.dumps({"id": "1", "repo": {"name": name}}),)], "line string")
        return lines.where(may_be_too_long(F.col("line"))).count() == 1

    assert held("r" * 256) and held("é" * 256) and held('"r' * 128)
    assert not held("r" * 200)


def test_long_strings_are_looked_for_after_quotes_only(spark):
    # White space before the first quote belongs to no string.
    lines = spark.createDataFrame([(" " * 300 + '{"id":"1"}',), ('{"id":' + "1" * 300 + "}",)], "line string")
    assert [r["line"][0] for r in lines.where(may_be_too_long(F.col("line"))).collect()] == ["{"]


def _type_checks(spark, df) -> int:
    """How often a plan works out the type of a value."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "2000")
    try:
        return df._jdf.queryExecution().optimizedPlan().toString().count("schemaOfVariant")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_the_type_of_each_value_is_worked_out_once(spark):
    lines = spark.createDataFrame([("raw/2024-01-01/00/events.json.gz", 1, "{}")], "file_path string, line_no long, line string")
    assert 0 < _type_checks(spark, J.scan_events(lines)) <= 24


def test_rejected_lines_are_found_without_their_fields(spark):
    texts = ['{"id": "1"}', '{"id": 1}', '{"id": "1"', "[1]", " ", "7", None, '{"id": "1"} x']
    lines = spark.createDataFrame([("raw/2024-01-01/00/events.json.gz", i, x) for i, x in enumerate(texts)], "file_path string, line_no long, line string")
    found = J.rejected_lines(lines)
    assert _type_checks(spark, found) == 0
    whole = J.parse_lines(lines).where("status = 'rejected'").select(found.columns)
    assert sorted(found.collect()) == sorted(whole.collect()) and {2, 3, 5, 7} <= {r["line_no"] for r in found.collect()}


def test_flat_rows_are_read_by_code_small_enough_to_compile(spark, capsys):
    """The JVM interprets generated methods over 8,000 bytes, and functions with a lambda leave code generation."""
    flat_events(spark.createDataFrame([("raw/2026-11-02/07/events.json.gz", 1, "{}")], "file_path string, line_no long, line string")).explain("codegen")
    plan = capsys.readouterr().out
    assert max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)) < 8000
    assert "lambda" not in plan


def test_commits_are_found_without_parsing_lines_of_other_events(spark, capsys):
    line = '{"id":"1","type":"%s","payload":{"commits":[{"sha":"%s"}]}}'
    # Made-up events; the second one spells its type with an escape.
    texts = [line % ("PushEvent", "a"), line % (r"\u0050ushEvent", "b"), line % ("WatchEvent", "c")]
    found = commits(spark.createDataFrame([("raw/2026-11-02/07/events.json.gz", n, x) for n, x in enumerate(texts)], LINE_SCHEMA))
    assert {r["sha"] for r in found.collect()} == {"a", "b"}
    found.explain()
    assert "Contains(line" in capsys.readouterr().out
