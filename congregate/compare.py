"""Order-insensitive comparison of two query results given as rows of Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Sequence


def canonical(v):
    """One comparable form per value: instants as naive UTC, decimals and floats rounded."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def differences(
    actual_columns: Sequence[str], actual: Sequence[Sequence], expected_columns: Sequence[str],
    expected: Sequence[Sequence], limit: int = 5,
) -> list[str]:
    """Human-readable differences between two results; empty when they agree as multisets."""
    if list(actual_columns) != list(expected_columns):
        return [f"columns differ: {list(actual_columns)} != {list(expected_columns)}"]
    a = Counter(tuple(canonical(v) for v in row) for row in actual)
    e = Counter(tuple(canonical(v) for v in row) for row in expected)
    problems = []
    if sum(a.values()) != sum(e.values()):
        problems.append(f"row counts differ: {sum(a.values())} != {sum(e.values())}")
    missing = list((e - a).elements())
    extra = list((a - e).elements())
    if missing:
        problems.append(f"{len(missing)} expected rows missing, e.g. {missing[:limit]}")
    if extra:
        problems.append(f"{len(extra)} unexpected rows, e.g. {extra[:limit]}")
    return problems
