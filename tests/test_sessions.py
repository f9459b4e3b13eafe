"""Sessions and page paths on small, hand-built click streams with the cases that stress cutting
the stream into time buckets: one session running across many buckets, a gap of exactly the
limit (same session) and one minute over (new session), equal timestamps broken by event id,
NULL pages and repeated pages. Compared with a plain sort-and-scan in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from funnelkit.operators import sessions

GAP = dt.timedelta(minutes=30)
T0 = dt.datetime(2025, 3, 5, 8, 0)


def _clicks() -> list[tuple]:
    rows = []
    eid = 0

    def add(unit, at, page):
        nonlocal eid
        eid += 1
        rows.append((unit, eid, at, page))

    # user 1: a click every 20 minutes for ten hours (one session over many hourly buckets),
    # then a gap of exactly 30 minutes (same session), then 31 minutes (new session)
    pages = ["home", "offer_a", "offer_a", "help", None, "offer_b"]
    t = T0
    for i in range(31):
        add(1, t, pages[i % len(pages)])
        t += dt.timedelta(minutes=20)
    last = t - dt.timedelta(minutes=20)
    add(1, last + GAP, "home")
    add(1, last + GAP + dt.timedelta(minutes=31), "offer_a")
    add(1, last + GAP + dt.timedelta(minutes=32), "help")
    add(1, last + GAP + dt.timedelta(minutes=33), "home")
    # user 2: equal timestamps (event id decides the order), NULL and repeated pages, and a
    # session that starts just before an hour boundary and continues after it
    base = dt.datetime(2025, 3, 6, 9, 59)
    for page in ["a", "b", None, "b", "c"]:
        add(2, base, page)
    add(2, base + dt.timedelta(minutes=2), "a")
    add(2, base + dt.timedelta(minutes=25), "d")
    add(2, base + dt.timedelta(hours=5), "a")
    # user 3: a single click
    add(3, T0, "solo")
    return rows


def _brute_sessions(rows):
    out = []
    for unit in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == unit), key=lambda r: (r[2], r[1]))
        current = [mine[0]]
        for prev, row in zip(mine, mine[1:]):
            if row[2] - prev[2] > GAP:
                out.append((unit, current))
                current = []
            current.append(row)
        out.append((unit, current))
    return out


def test_sessionize_matches_scan(spark):
    rows = _clicks()
    df = spark.createDataFrame(rows, "unit_id bigint, event_id bigint, event_at timestamp_ntz, page string")
    pages = spark.createDataFrame([("offer_a",), ("offer_b",), ("offer_a",)], "page string")
    got = {
        (r.unit_id, r.session_start): (r.session_end, r.events, r.offer_events, r.pages)
        for r in sessions.sessionize_clicks(df, pages, 30).collect()
    }
    want = {}
    for unit, part in _brute_sessions(rows):
        start, end = part[0][2], part[-1][2]
        offer = sum(1 for r in part if r[3] in ("offer_a", "offer_b"))
        want[(unit, start)] = (end, len(part), offer, len({r[3] for r in part if r[3] is not None}))
    assert got == want


def test_page_paths_match_scan(spark):
    rows = _clicks()
    df = spark.createDataFrame(rows, "unit_id bigint, event_id bigint, event_at timestamp_ntz, page string")
    got = {(r.page_1, r.page_2, r.page_3): r.paths for r in sessions.page_paths(df, 30).collect()}
    want: Counter = Counter()
    for _, part in _brute_sessions(rows):
        steps = []
        for r in part:
            if r[3] is not None and (not steps or steps[-1] != r[3]):
                steps.append(r[3])
        for i in range(len(steps) - 2):
            want[tuple(steps[i:i + 3])] += 1
    assert got == dict(want)
