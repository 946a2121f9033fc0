"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "")
        return (1, f"{v:.6g}")
    if isinstance(v, (int, bool)):
        return (1, f"{float(v):.6g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (2, v.isoformat())
    return (2, str(v))


def _same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_equal(actual, expected, rel=1e-9):
    """Assert two lists of row tuples hold the same multiset of rows."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: [_key(v) for v in r])
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: [_key(v) for v in r])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"width {len(x)} != {len(y)}: {x} vs {y}"
        assert all(_same(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
