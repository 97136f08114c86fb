"""Run reference SQL with DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        f = float(v)
        return None if math.isnan(f) else f
    return v


def _key(row):
    # Text-like values first (exact), then numbers at full precision, so rows that
    # agree up to rounding pair up in the same order on both sides.
    exact, numbers = [], []
    for v in row:
        if v is None:
            exact.append((0, ""))
        elif isinstance(v, (float, int)) and not isinstance(v, bool):
            numbers.append(float(v))
        else:
            exact.append((2, str(v)))
    return exact, numbers


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-7, abs_tol: float = 1e-9):
    """The Spark DataFrame and the SQL give the same multiset of rows (columns by name)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        ok = all(_close(a, b, rel, abs_tol) for a, b in zip(g, e))
        assert ok, f"row differs:\n spark  {g}\n duckdb {e}"
