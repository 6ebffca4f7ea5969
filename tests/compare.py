"""Multiset comparison of a Spark result with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "item") and not hasattr(value, "__len__"):
        value = value.item()
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _normal(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(_normal(v) for v in value.values())
    return value


def _sort_key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    return [tuple(_normal(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str], rel: float = 1e-6) -> None:
    got = sorted(rows_of(actual, columns), key=_sort_key)
    want = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for index, (a, b) in enumerate(zip(got, want)):
        assert _close(a, b, rel), f"row {index} differs: {a} != {b}"
