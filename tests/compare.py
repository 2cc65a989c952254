"""Comparing a Spark result with a DuckDB result of reference SQL."""

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("green_trips", "green_trips_legacy", "taxi_zones", "load_requests"):
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same column names, same multiset of rows (or same sequence when ``ordered``)."""
    cols, expected = duckdb_result(folder, sql)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
    if not ordered:
        def key(r):
            return tuple((x is None, str(_norm(x))) for x in r)

        actual, expected = sorted(actual, key=key), sorted(expected, key=key)
    bad = []
    for a, e in zip(actual, expected):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, e)):
            bad.append((a, e))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
