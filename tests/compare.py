"""Order-aware and order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [norm(r) for r in df.collect()]


def duck_rows(con, sql):
    return [norm(r) for r in con.execute(sql).fetchall()]


def key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", str(x)) for x in t)


def assert_same_rows(got, want, ordered=False):
    if not ordered:
        got = sorted(got, key=key)
        want = sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
