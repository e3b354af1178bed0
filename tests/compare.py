"""Comparison of a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("tns_lines", "tns_feed_lines", "value_inputs", "cust_lists")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql, rel=1e-9, abs_=1e-6, round_digits=6):
    """Same columns and the same multiset of rows (floats compared with tolerance)."""
    cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    d_cols = [d[0] for d in res.description]
    assert [c.lower() for c in d_cols] == [c.lower() for c in cols], (d_cols, cols)
    d_rows = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))

    def sortable(row):
        return _key(tuple(round(x, round_digits) if isinstance(x, float) else x for x in row))

    s_sorted = sorted(s_rows, key=sortable)
    d_sorted = sorted(d_rows, key=sortable)
    bad = []
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
