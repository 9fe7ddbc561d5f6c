"""Compare a Spark DataFrame with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

RAW_TABLES = (
    "green_tripdata", "yellow_tripdata", "yellow_tripdata_legacy", "taxi_zone_lookup", "taxi_zone_lookup_monthly",
    "green_tripdata_next", "yellow_tripdata_next", "green_tripdata_reissued",
)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, f"{v:.6g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (1, v.isoformat())
    return (1, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(df, sql: str, tables_dir: str) -> None:
    names, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    actual.sort(key=lambda r: tuple(_key(v) for v in r))
    expected.sort(key=lambda r: tuple(_key(v) for v in r))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), f"row {i} differs:\n{a}\n{e}"
