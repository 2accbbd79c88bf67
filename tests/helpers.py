"""Comparison of Spark results with reference rows, as multisets with a float tolerance."""

from __future__ import annotations

import math


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 4) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, rel=1e-9):
    got = sorted((tuple(r) for r in got), key=_key)
    want = sorted((tuple(r) for r in want), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y, rel) for x, y in zip(g, w)), f"{g} != {w}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
