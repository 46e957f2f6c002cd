"""Comparing a Spark result with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["station_readings", "zone_boxes", "feed_lines", "feed_messages", "feed_snapshots"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sortable(x):
    if x is None:
        return (1, "", 0)
    if isinstance(x, tuple):
        return (0, "tuple", tuple(_sortable(y) for y in x))
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (0, "num", round(float(x), 9))
    return (0, type(x).__name__, x)


def _key(row):
    return tuple(_sortable(x) for x in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; empty when they match."""
    left = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(norm(x) for x in r) for r in duck), key=_key)
    if len(left) != len(right):
        lset = {repr(r) for r in left}
        rset = {repr(r) for r in right}
        only_l = [r for r in lset - rset][:limit]
        only_r = [r for r in rset - lset][:limit]
        return [f"row counts {len(left)} != {len(right)}", f"only spark: {only_l}", f"only duckdb: {only_r}"]
    out = []
    for a, b in zip(left, right):
        if not same_value(a, b):
            out.append(f"spark {a} != duckdb {b}")
            if len(out) >= limit:
                break
    return out
