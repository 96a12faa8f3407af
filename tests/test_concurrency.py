"""Peak open sessions per destination and hour, against a brute-force count over every instant."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logweave.operators.reports import session_concurrency

T0 = dt.datetime(2025, 6, 1, 9, 0, 0)
SCHEMA = "email STRING, clear_names STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


# Made-up sessions, each chosen for one edge case.
EDGE_SESSIONS = [
    ("u1", "a.example", at(10), at(20)),          # u1 and u2 touch at 20 s: two open at that instant
    ("u2", "a.example", at(20), at(30)),
    ("u3", "a.example", at(3500), at(7300)),      # runs into the next hours, carried into 10:00 and 11:00
    ("u4", "a.example", at(3600), at(3610)),      # starts exactly at 10:00: not carried, counted at 10:00
    ("u5", "a.example", at(5000), at(10800)),     # ends exactly at 12:00: open at that instant
    ("u1", "b.example", at(100), at(200)),        # another destination is counted apart
    ("u2", "b.example", at(100), at(200)),        # identical times: both open
]


def brute_force(rows):
    """Every (destination, hour) a session is open in, with counts at every candidate instant."""
    out = {}
    hours = set()
    for _, dest, start, end in rows:
        h = start.replace(minute=0, second=0, microsecond=0)
        while h <= end:
            hours.add((dest, h))
            h += dt.timedelta(hours=1)
    for dest, h in hours:
        mine = [(s, e) for _, d, s, e in rows if d == dest]
        nxt = h + dt.timedelta(hours=1)
        instants = sorted({h} | {s for s, _ in mine if h <= s < nxt})
        counts = [(sum(1 for s, e in mine if s <= t <= e), t) for t in instants]
        peak = max(n for n, _ in counts)
        out[(dest, h)] = (
            sum(1 for s, e in mine if s < h <= e),
            sum(1 for s, _ in mine if h <= s < nxt),
            peak,
            min(t for n, t in counts if n == peak),
        )
    return out


def concurrency_of(spark, rows):
    df = session_concurrency(spark.createDataFrame(rows, SCHEMA))
    assert df.columns == ["clear_names", "hour", "open_at_hour_start", "sessions_started", "peak_sessions",
                          "peak_at"]
    return {(r[0], r[1]): tuple(r[2:]) for r in df.collect()}


def test_edge_cases(spark):
    got = concurrency_of(spark, EDGE_SESSIONS)
    assert got == brute_force(EDGE_SESSIONS)
    assert got[("a.example", T0)] == (0, 3, 2, at(20))
    assert got[("a.example", at(3600))] == (1, 2, 2, at(3600))
    assert got[("a.example", at(10800))] == (1, 0, 1, at(10800))
    assert got[("b.example", T0)] == (0, 2, 2, at(100))


@pytest.mark.parametrize("seed", [1, 2])
def test_random_sessions_against_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        start = rng.uniform(0, 4 * 3600)
        # Whole seconds make touching ends and starts, and hour boundaries, common.
        start = float(int(start)) if rng.random() < 0.5 else start
        length = rng.choice([1.0, 15.0, 600.0, rng.uniform(1, 7200)])
        rows.append((f"u{i % 40}", rng.choice(["a.example", "b.example", "c.example"]), at(start),
                     at(start + length)))
    assert concurrency_of(spark, rows) == brute_force(rows)
