"""Row-set comparison of a Spark result with a reference result.

Rows are compared as multisets: both sides are sorted on a coarse key and
then matched pairwise, doubles with a relative tolerance of 1e-9 and an
absolute tolerance of 1e-6, lists element by element.  Used by the tests to
check queries against their reference SQL.
"""

from __future__ import annotations

import datetime as dt
import math

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _plain(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(v):
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else f"{round(v, 3):.3f}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (0 if v is None else 3, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_plain(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def diff_rows(left, right, limit: int = 5) -> list[str]:
    """Differences between two row collections (empty when they agree)."""
    a, b = normalized_rows(left), normalized_rows(right)
    if len(a) != len(b):
        return [f"row counts {len(a)} vs {len(b)}"] + [f"left: {r}" for r in a[:limit]] + [
            f"right: {r}" for r in b[:limit]]
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    return [f"left {x} != right {y}" for x, y in bad[:limit]]
