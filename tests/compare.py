"""Order-insensitive comparison of Spark rows with reference rows."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    if a == e:
        return
    sa, se = set(a), set(e)
    only_a = [r for r in a if r not in se][:5]
    only_e = [r for r in e if r not in sa][:5]
    raise AssertionError(
        f"{label}: {len(a)} rows vs {len(e)} expected\n"
        f"  only in result: {only_a}\n  only in expected: {only_e}"
    )
