"""Comparison of result rows as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL = 1e-6
ABS = 1e-9


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.5e}"))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        else:
            out.append((3, str(v)))
    return out


def close(a, b, rel=REL, abs_=ABS) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_match(actual, expected, rel=REL, abs_=ABS) -> tuple[bool, str]:
    """Compare two row lists as multisets; floats are compared with tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(close(x, y, rel, abs_) for x, y in zip(ra, re_)):
            return False, f"first difference: {ra} != {re_}"
    return True, ""
