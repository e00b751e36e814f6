"""A step-by-step Python model of the history merge, used as a brute-force check."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc
FLOOR = dt.datetime(2026, 3, 1)
OPEN = dt.datetime(9999, 12, 31)


def _valid_from(row, tracked, created):
    start = row[tracked] if row[tracked] is not None else row[created]
    return FLOOR if start is None or start < FLOOR else start


def merge(dim: list[dict], stage: list[dict], key: str, tracked: str, created: str, attributes) -> list[dict]:
    """Merge one load into ``dim`` (list of row dicts); every test uses the old dimension."""
    new = [dict(r) for r in dim]
    by_key = {}
    for s in stage:
        if s[key] is not None:
            by_key[s[key]] = s
    for r in new:
        s = by_key.get(r[key]) if r[key] is not None else None
        if s is None or not r["is_current"]:
            continue
        if r[tracked] != s[tracked]:
            r["valid_to"] = s[tracked]
            r["is_current"] = False
        else:
            for a in attributes:
                r[a] = s[a]
    seen = {(r[key], r[tracked]) for r in dim}
    for s in stage:
        if (s[key], s[tracked]) not in seen:
            row = dict(s)
            row["valid_from"] = _valid_from(s, tracked, created)
            row["valid_to"] = OPEN
            row["is_current"] = True
            new.append(row)
    return new
