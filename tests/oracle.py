"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "sensor_readings", "sensor_sites", "pattern_events", "raw_file_lines", "text_lines", "topic_messages",
    "staff", "staff_versions", "payroll_events", "pay_grades", "calibration_changes",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, exp, tol=1e-9, what=""):
    assert len(got) == len(exp), f"{what}: {len(got)} rows, expected {len(exp)}"
    got = sorted(got, key=_key)
    exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, tol), f"{what}: {g} != {e}"


def assert_matches_sql(df, con, sql, tol=1e-9, what=""):
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names, f"{what}: columns {df.columns} != {names}"
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql), tol, what)
