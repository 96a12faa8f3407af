"""A hand-checked 22-line log through every stage of the job.

The log, cache, lookup answers, blocklist and suffix rules are made up for
the test; each line pins down one rule of the job (see the comments).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators import clean, enrich, parse, sessions
from logweave.plans.job import JobInputs, build_sessions, hits
from logweave.sources import ip_cache, rule_files

LOG = [
    # 1-2: a gap of exactly 15 s stays in the session; source, protocol and port are not keys.
    "2025/06/01 10:00:00.000000 from 192.0.2.1:4001 accepted tcp:www.example.com:443 [in >> out] email: u1",
    "2025/06/01 10:00:15.000000 from 192.0.2.2:4002 accepted udp:api.example.com:80 [in >> out] email: u1",
    # 3: 15.000001 s splits; the lone hit is dropped and leaves a hole at id 1.
    "2025/06/01 10:00:30.000001 from 192.0.2.1:4003 accepted tcp:www.example.com:443 [in >> out] email: u1",
    # 4-6: unordered input; a duplicate counts; exactly 1 s is kept.
    "2025/06/01 10:01:01.000000 from 192.0.2.1:4004 accepted tcp:www.example.com:443 [in >> out] email: u1",
    "2025/06/01 10:01:00.000000 from 192.0.2.1:4005 accepted tcp:www.example.com:443 [in >> out] email: u1",
    "2025/06/01 10:01:00.000000 from 192.0.2.1:4005 accepted tcp:www.example.com:443 [in >> out] email: u1",
    # 7: a noise word in a subdomain; if kept it would bridge lines 3 and 5.
    "2025/06/01 10:00:45.000000 from 192.0.2.1:4006 accepted tcp:SYNC.example.com:443 [in >> out] email: u1",
    # 8-9: two hits 0.999999 s apart are dropped.
    "2025/06/01 10:00:00.000000 from 192.0.2.3:4007 accepted tcp:www.example.com:443 [in >> out] email: u2",
    "2025/06/01 10:00:00.999999 from 192.0.2.3:4008 accepted tcp:www.example.com:443 [in >> out] email: u2",
    # 10-11: two addresses of one organization merge across midnight.
    "2025/06/01 23:59:55.000000 from 192.0.2.3:4009 accepted udp:203.0.113.7:443 [in >> out] email: u2",
    "2025/06/02 00:00:05.000000 from 192.0.2.3:4010 accepted udp:203.0.113.8:443 [in >> out] email: u2",
    # 12-13: an unresolved address stays; a prefixed source does not matter.
    "2025/06/02 09:00:00.000000 from 192.0.2.3:4011 accepted tcp:203.0.113.99:443 [in >> out] email: u2",
    "2025/06/02 09:00:02.500000 from tcp:192.0.2.3:4012 accepted tcp:203.0.113.99:443 [in >> out] email: u2",
    # 14: a noise word in an organization name; 15: the blocklist applies after normalization.
    "2025/06/02 09:01:00.000000 from 192.0.2.3:4013 accepted tcp:203.0.113.9:443 [in >> out] email: u2",
    "2025/06/02 09:02:00.000000 from 192.0.2.3:4014 accepted tcp:cdn.example.net:443 [in >> out] email: u2",
    # 16-17: no registrable domain; these must not form a NULL-keyed session.
    "2025/06/02 09:03:00.000000 from 192.0.2.3:4015 accepted tcp:printer.lan:631 [in >> out] email: u2",
    "2025/06/02 09:03:05.000000 from 192.0.2.3:4016 accepted tcp:[2001:db8::1]:443 [in >> out] email: u2",
    # 18-19: a newly resolved address; the last token is taken as the user.
    "2025/06/02 09:04:00.000000 from 192.0.2.4:4017 accepted tcp:203.0.113.10:443 [in >> out]",
    "2025/06/02 09:04:03.000000 from 192.0.2.4:4018 accepted tcp:203.0.113.10:443 [in >> out]",
    # 20: not accepted; 21: only 8 tokens; 22: no port, so quarantined.
    "2025/06/02 09:05:00.000000 from 192.0.2.4:4019 rejected tcp:www.example.com:443 [in >> out] email: u3",
    "2025/06/02 09:05:01.000000 from 192.0.2.4:4020 accepted tcp:www.example.com:443 email: u3",
    "2025/06/02 09:05:02.000000 from 192.0.2.4:4021 accepted tcp:www.example.com [in >> out] email: u3",
]

CACHE_DOC = ('{"203.0.113.7": "Example Cloud, LLC", "203.0.113.8": "Example Cloud, LLC", '
             '"203.0.113.9": "Pixel Hosting Ltd"}')

LOOKUP = [
    ("203.0.113.7", "AS64496 Renamed Cloud"),       # loses to the cache
    ("203.0.113.10", "AS64497 Sample  Transit GmbH"),
    ("203.0.113.11", "AS64498"),                    # no name
    ("203.0.113.200", "AS64499 Unused Networks"),   # never logged
]

BLOCKLIST_LINES = ["example.net", "", "  127.0.0.1 "]

SUFFIX_LINES = [
    "// rules for the test", "// ===BEGIN ICANN DOMAINS===", "com", "org", "net", "io", "uk", "co.uk",
    "*.ck", "!www.ck", "", "// ===END ICANN DOMAINS===", "// ===BEGIN PRIVATE DOMAINS===", "github.io",
    "// ===END PRIVATE DOMAINS===",
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


EXPECTED = {
    ("u1", "example.com", 0, ts("2025-06-01 10:00:00"), ts("2025-06-01 10:00:15"), 2, 15.0),
    ("u1", "example.com", 2, ts("2025-06-01 10:01:00"), ts("2025-06-01 10:01:01"), 3, 1.0),
    ("u2", "Example Cloud, LLC", 0, ts("2025-06-01 23:59:55"), ts("2025-06-02 00:00:05"), 2, 10.0),
    ("u2", "203.0.113.99", 0, ts("2025-06-02 09:00:00"), ts("2025-06-02 09:00:02.500000"), 2, 2.5),
    ("out]", "Sample Transit GmbH", 0, ts("2025-06-02 09:04:00"), ts("2025-06-02 09:04:03"), 2, 3.0),
}


@pytest.fixture(scope="module")
def inputs(spark):
    log = spark.createDataFrame(list(enumerate(LOG, 1)), "line_id long, value string")
    cache = ip_cache.cache_from_documents(spark.createDataFrame([(CACHE_DOC,)], "body string"))
    lookup = spark.createDataFrame(LOOKUP, "ip string, raw_org string")
    blocklist = rule_files.read_blocklist(
        spark.createDataFrame(list(enumerate(BLOCKLIST_LINES, 1)), "line_no long, text string"))
    rules = rule_files.suffix_rules(
        spark.createDataFrame(list(enumerate(SUFFIX_LINES, 1)), "line_no long, text string"))
    store = spark.createDataFrame([], "email string")
    return JobInputs(log, cache, lookup, blocklist, rules, store)


def _refreshed(inputs):
    return enrich.refresh_cache(hits(inputs.log), inputs.cache, inputs.lookup)


def test_stage_counts(inputs):
    tokenized = parse.tokenize_lines(inputs.log)
    assert tokenized.count() == 22
    assert parse.accepted_lines(tokenized).count() == 20
    parsed = parse.parse_log(inputs.log)
    assert parse.good_hits(parsed).count() == 19
    assert [r.reason for r in parse.quarantined(parsed).collect()] == ["endpoint"]
    cache, uncached = _refreshed(inputs)
    assert uncached.count() == 2
    named = enrich.name_destinations(parse.good_hits(parsed), cache)
    cleaned = clean.drop_keyword_noise(clean.normalize_names(named, inputs.rules))
    assert cleaned.count() == 17
    assert cleaned.select("clear_names").distinct().count() == 6
    kept_hits = clean.drop_blocklisted(cleaned, inputs.blocklist)
    assert kept_hits.count() == 16
    assert sessions.keyed_hits(kept_hits).count() == 14
    assert sessions.aggregate_sessions(kept_hits).count() == 7


def test_kept_sessions(inputs):
    cache, _ = _refreshed(inputs)
    got = build_sessions(inputs.log, cache, inputs.rules, inputs.blocklist)
    assert {tuple(r) for r in got.collect()} == EXPECTED


def test_refreshed_cache_keeps_stored_names(inputs):
    cache, _ = _refreshed(inputs)
    got = dict(cache.collect())
    assert got["203.0.113.7"] == "Example Cloud, LLC"
    assert got["203.0.113.10"] == "Sample Transit GmbH"
    assert "203.0.113.11" not in got and "203.0.113.200" not in got
    again, uncached = enrich.refresh_cache(hits(inputs.log), cache, inputs.lookup)
    assert dict(again.collect()) == got


def test_empty_log_gives_no_sessions(spark, inputs):
    empty = spark.createDataFrame([], "line_id long, value string")
    got = build_sessions(empty, inputs.cache, inputs.rules, inputs.blocklist)
    assert got.count() == 0


def test_replayed_lines_count_once(spark, inputs):
    replayed = inputs.log.unionByName(inputs.log.where(F.col("line_id") <= 6))
    cache, _ = _refreshed(inputs)
    got = build_sessions(replayed, cache, inputs.rules, inputs.blocklist)
    assert {tuple(r) for r in got.collect()} == EXPECTED
