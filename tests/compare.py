"""Row-set comparison of Spark results with DuckDB results, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("cell_activity", "activity_arrivals", "city_grid", "sensor_legend", "sensor_readings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (2, 0.0)
        return (1, float(f"{v:.6g}"))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if v is None:
        return (0, 0)
    return (1, v)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> int:
    """Spark rows equal the SQL rows as a multiset (or in order), column by column."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want = [tuple(r) for r in rel.fetchall()]
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_norm(v) for v in r))
        want = sorted(want, key=lambda r: tuple(_norm(v) for v in r))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"\nspark: {g}\nsql:   {w}"
    return len(got)
