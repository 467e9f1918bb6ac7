"""Order-insensitive comparison of Spark results with DuckDB results, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if isinstance(v, float):
        return (1, round(v, 4))
    if v is None:
        return (0, "")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, limit=5):
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    if len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)):
        return
    gs, ws = set(map(repr, g)), set(map(repr, w))
    missing = [r for r in w if repr(r) not in gs][:limit]
    extra = [r for r in g if repr(r) not in ws][:limit]
    raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
