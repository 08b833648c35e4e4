"""Comparison helpers for multisets of rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def as_counter(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
