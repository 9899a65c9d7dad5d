"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["archive_lines", "event_facts", "fetch_attempts", "load_log", "event_type_days", "repo_days", "user_days"]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols
    got = rows_of_spark(df)
    missing = [r for r in expected if r not in set(got)][:3]
    extra = [r for r in got if r not in set(expected)][:3]
    assert got == expected, f"{len(got)} vs {len(expected)} rows; only in Spark: {extra}; only in SQL: {missing}"
