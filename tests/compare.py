"""Result comparison shared by the tests: multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-9


def normalise(value):
    """Comparable form of one value: lists become tuples, numbers become floats."""
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, bool) or value is None or isinstance(value, (str, dt.datetime, dt.date)):
        return value
    if isinstance(value, (int, float)):
        return float(value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "" if math.isnan(v) else f"{round(v, 6):.6f}")
        if isinstance(v, tuple):
            return (2, tuple(key(x) for x in v))
        return (3, str(v))
    return tuple(key(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(actual: list, expected: list, limit: int = 5) -> list[str]:
    """Differences between two row collections compared as multisets (empty when equal)."""
    left = sorted((normalise(tuple(r)) for r in actual), key=_sort_key)
    right = sorted((normalise(tuple(r)) for r in expected), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if not _close(a, b):
            problems.append(f"{a!r} != {b!r}")
            if len(problems) >= limit:
                break
    return problems
