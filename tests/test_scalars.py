"""Column functions on single values: IPs, organization names, domains and times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.functions.net import is_ipv4
from logweave.functions.noise import is_noisy
from logweave.functions.orgs import clean_org_name
from logweave.functions.text import words
from logweave.functions.times import event_time
from logweave.operators.domains import with_registrable
from logweave.sources import rule_files


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_classify_ip(spark):
    good = ["0.0.0.0", "255.255.255.255", "10.0.0.1"]
    bad = ["256.1.1.1", "01.2.3.4", "1.2.3", "1.2.3.4.5", "[2001", "198.18.0.1.", " 1.2.3.4", "", None]
    assert one_column(spark, good + bad, is_ipv4) == [True] * len(good) + [False] * len(bad)


def test_clean_org_name(spark):
    values = ["AS1  Foo   Bar", "AS1  Foo\tBar, LLC", "AS64600", "", "   ", None, "AS2 Zé Net"]
    assert one_column(spark, values, clean_org_name) == [
        "Foo Bar", "Foo Bar, LLC", None, None, None, None, "Zé Net"]


def test_words_split_on_unicode_space(spark):
    # Made-up lines with tabs, a no-break space, an ideographic space and a trailing CR.
    values = ["a\tb c　d\r", "  ", "", "x  y"]
    assert one_column(spark, values, words) == [["a", "b", "c", "d"], [], [], ["x", "y"]]


def test_noise_words(spark):
    values = ["soundtrackly.qx", "Pixelvyom Media Ltd", "example.com", "", None, "AdServer.zz"]
    assert one_column(spark, values, is_noisy) == [True, True, False, False, False, True]


RULE_LINES = [
    "// ===BEGIN ICANN DOMAINS===", "com", "org", "net", "io", "uk", "co.uk", "*.ck", "!www.ck",
    "kq", "*.kq", "!portal.kq", "zz", "каво", "ед.каво", "// ===END ICANN DOMAINS===",
    "// ===BEGIN PRIVATE DOMAINS===", "github.io", "pages.zz", "// ===END PRIVATE DOMAINS===",
]

CASES = [
    ("a.b.example.org", "example.org"), ("example.org.", "example.org"),
    ("shop.example.co.uk", "example.co.uk"), ("a.b.demo.ck", "b.demo.ck"), ("a.www.ck", "www.ck"),
    ("www.ck", "www.ck"), ("one.github.io", "github.io"), ("WWW.Example.NET", "Example.NET"),
    ("x.portal.kq", "portal.kq"), ("one.nimo.pages.zz", "pages.zz"), ("nimbus.xn--80aews", "nimbus.xn--80aews"),
    ("a.b.ед.xn--80aews", "b.ед.xn--80aews"), ("a.b.xn--d1ab.каво", "b.xn--d1ab.каво"), ("a.nimbus.каво", "nimbus.каво"), ("WWW.Example.COM.", "Example.COM"),
    ("co.uk", None), ("demo.ck", None), ("localhost", None), ("printer.lan", None), ("[2001", None),
    ("ед.каво", None), ("co.zz", "co.zz"), ("", None),
]


@pytest.fixture(scope="module")
def rules(spark):
    lines = spark.createDataFrame(list(enumerate(RULE_LINES, 1)), "line_no long, text string")
    return rule_files.suffix_rules(lines)


def test_suffix_rules(rules):
    got = {r.suffix: (r.is_rule, r.is_wildcard, r.is_exception) for r in rules.collect()}
    assert got["ck"] == (False, True, False)
    assert got["www.ck"] == (False, False, True)
    assert got["kq"] == (True, True, False)
    assert "github.io" not in got and "pages.zz" not in got
    assert got["xn--80aews"] == got["каво"] == (True, False, False)
    assert got["xn--d1ab.xn--80aews"] == (True, False, False)
    assert "каво".encode("punycode").decode() == "80aews"


def test_registrable_domain(spark, rules):
    df = spark.createDataFrame([(h,) for h, _ in CASES], "domain string")
    got = {r.domain: r.registrable for r in with_registrable(df, "domain", rules).collect()}
    assert got == dict(CASES)


def test_event_time(spark):
    df = spark.createDataFrame(
        [("2025/06/01", "10:00:00"), ("2025/06/01", "10:00:00.5"), ("2025/02/30", "00:00:00"),
         ("26/03/05", "10:00:00"), ("2025/06/01", "24:00:01.000000"), ("2025/06/01", "10:00:00.1234567"),
         ("2025/6/01", "10:00:00")],
        "d string, t string")
    got = [r[0] for r in df.select(event_time("d", "t")).collect()]
    assert got == [dt.datetime(2025, 6, 1, 10), dt.datetime(2025, 6, 1, 10, 0, 0, 500000), None, None, None,
                   None, None]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2025/03/30", "02:30:00.5")], "d string, t string")
        assert df.select(event_time("d", "t")).first()[0] == dt.datetime(2025, 3, 30, 2, 30, 0, 500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
