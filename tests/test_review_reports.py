"""First-seen days of user labels and cached names that drifted from the lookup, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from logweave.operators.enrich import lookup_drift
from logweave.operators.reports import user_first_seen

HITS_SCHEMA = "line_id BIGINT, domain STRING, email STRING, datetime TIMESTAMP_NTZ"
STORE_SCHEMA = "email STRING, clear_names STRING, session_start TIMESTAMP_NTZ"


def day(d: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 6, d, hour, 0, 0)


def test_user_first_seen(spark):
    # Made-up hits and stored sessions.
    hits = spark.createDataFrame([
        (1, "a.example", "u1", day(3)),
        (1, "a.example", "u1", day(3)),          # a replayed copy changes nothing
        (2, "a.example", "u1", day(5)),
        (3, "a.example", "u2", day(2, 23)),
        (4, "b.example", "u3", day(4)),
        (5, "b.example", "u4", day(6)),
    ], HITS_SCHEMA)
    store = spark.createDataFrame([
        ("u1", "a.example", day(1)),             # seen in the store first
        ("u2", "a.example", day(2, 1)),          # same day in both: not new
        ("u4", "b.example", day(7)),             # the log is earlier: new
        ("u5", "b.example", day(1)),             # only in the store
        (None, "b.example", day(1)),             # a stored row without a user label
    ], STORE_SCHEMA)
    got = {r["email"]: tuple(r)[1:] for r in user_first_seen(hits, store).collect()}

    def d(n: int) -> dt.date:
        return dt.date(2025, 6, n)

    assert got == {
        "u1": (d(1), d(3), d(1), False),
        "u2": (d(2), d(2), d(2), False),
        "u3": (d(4), d(4), None, True),
        "u4": (d(6), d(6), d(7), True),
        "u5": (d(1), None, d(1), False),
        None: (d(1), None, d(1), False),
    }


def test_lookup_drift(spark):
    # Made-up cache, lookup answers and hits.
    cache = spark.createDataFrame([
        ("192.0.2.1", "Example Cloud, LLC"),
        ("192.0.2.2", "Sample Transit GmbH"),
        ("192.0.2.3", "Pixel Hosting Ltd"),
        ("192.0.2.4", "Quiet Networks"),
    ], "ip STRING, org STRING")
    lookup = spark.createDataFrame([
        ("192.0.2.1", "AS64496 Example Cloud, LLC"),         # same name after cleaning: no drift
        ("192.0.2.2", "AS64497  Sample Transit  AG"),     # renamed, odd white space
        ("192.0.2.2", "AS64497 Sample Transit AG"),           # the same answer again: one row
        ("192.0.2.3", "AS64498"),                            # failed answer: not drift
        ("192.0.2.4", "AS64499 Loud Networks"),               # drifted, but no traffic in this log
        ("192.0.2.9", "AS64500 Uncached Inc"),                # not cached: not drift
    ], "ip STRING, raw_org STRING")
    hits = spark.createDataFrame([
        (1, "192.0.2.2", "u1", day(1)),
        (1, "192.0.2.2", "u1", day(1)),          # a replayed copy counts once
        (2, "192.0.2.2", "u1", day(1)),
        (3, "192.0.2.2", "u2", day(2)),
        (4, "192.0.2.1", "u1", day(2)),
        (5, "www.example.com", "u3", day(2)),
    ], HITS_SCHEMA)
    got = sorted(tuple(r) for r in lookup_drift(cache, lookup, hits).collect())
    assert got == [
        ("192.0.2.2", "Sample Transit GmbH", "Sample Transit AG", 3, 2),
        ("192.0.2.4", "Quiet Networks", "Loud Networks", 0, 0),
    ]
