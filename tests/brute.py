"""Plain-Python restatements of the load rules, used as independent answers in tests."""

from __future__ import annotations

import datetime as dt

MAX = dt.date(9999, 12, 31)


def differs(a, b, null_safe=False):
    if null_safe:
        return a != b
    return a is not None and b is not None and a != b


def scd2(target, source, key, tracked, cols, d, null_safe=False):
    """target: list of dicts with validity columns; source: list of dicts (unique keys)."""
    src = {r[key]: r for r in source}
    out = []
    for t in target:
        s = src.get(t[key]) if t[key] is not None else None
        if t["active_flag"] == 1 and s is not None and any(differs(t[c], s[c], null_safe) for c in tracked):
            t = dict(t, effective_end_date=d, active_flag=0)
        out.append(t)
    open_keys = {t[key] for t in out if t["active_flag"] == 1 and t[key] is not None}
    for s in source:
        if s[key] not in open_keys:
            new = {c: (s[c] if c == key or c in tracked else None) for c in cols}
            new.update(effective_start_date=d, effective_end_date=MAX, active_flag=1)
            out.append(new)
    return out


def stream_loads(rows, date_col="extract_date", landed="ingested_at", gap=dt.timedelta(hours=24)):
    """Group rows into loads: per date, landing sessions split where the next row lands ``gap``
    or more after the previous one; loads in order of their first landing."""
    by_date = {}
    for r in rows:
        by_date.setdefault(r[date_col], []).append(r)
    loads = []
    for d, rs in by_date.items():
        rs.sort(key=lambda r: r[landed])
        current = [rs[0]]
        for r in rs[1:]:
            if r[landed] - current[-1][landed] >= gap:
                loads.append((current[0][landed], d, current))
                current = []
            current.append(r)
        loads.append((current[0][landed], d, current))
    return [(d, rs) for _, d, rs in sorted(loads, key=lambda x: (x[0], x[1]))]


def valid_keys(rows, key):
    keys = [r[key] for r in rows]
    return None not in keys and len(keys) == len(set(keys))
