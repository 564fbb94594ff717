"""Comparing a Spark result with expected rows, by key, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(df) -> list[dict]:
    if isinstance(df, pd.DataFrame):
        return df.to_dict("records")
    return [r.asDict() for r in df.collect()]


def assert_same_rows(actual, expected, key: list[str], columns: list[str] | None = None, rel: float = 1e-9):
    got, want = rows_of(actual), rows_of(expected)
    cols = columns or [c for c in (want[0].keys() if want else [])]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def canon(v):
        v = _norm(v)
        if isinstance(v, (dt.date, dt.datetime)):
            return pd.Timestamp(v).isoformat()
        if isinstance(v, float) and v.is_integer():
            return str(int(v))
        return str(v)

    def k(row):
        return tuple((_norm(row[c]) is None, canon(row[c])) for c in key)

    got_by = {k(r): r for r in got}
    assert len(got_by) == len(got), "duplicate keys in result"
    bad = []
    for w in want:
        g = got_by.get(k(w))
        if g is None:
            bad.append(("missing", {c: w[c] for c in key}))
            continue
        for c in cols:
            if not _same(g[c], w[c], rel):
                bad.append((c, {x: w[x] for x in key}, g[c], w[c]))
    assert not bad, f"{len(bad)} differences, first: {bad[:5]}"
