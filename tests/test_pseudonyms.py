"""Pseudonyms in log lines. All lines, users and addresses are made up for the tests."""

from __future__ import annotations

import re

import pytest

from logweave.operators import parse, sessions
from logweave.operators.pseudonyms import client_pseudonym, pseudonymize_lines, user_pseudonym
from logweave.sources.tables import proxy_log

KEY = b"made up for the test"
HEAD = "2026/03/05 10:42:02.676367 from "
TAIL = " accepted tcp:www.host.zz:443 [inbound-443 >> direct]"


def _values(spark, values, secret=KEY):
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows + rows[:2], "line_id BIGINT, value STRING")
    return {r["line_id"]: r["value"] for r in pseudonymize_lines(df, secret).collect()}


def test_only_client_and_user_change(spark):
    def ip(a):
        return client_pseudonym(a, KEY)

    def user(w):
        return user_pseudonym(w, KEY)

    cases = [
        (f"{HEAD}192.0.2.1:53{TAIL} email: kavel", f"{HEAD}{ip('192.0.2.1')}:53{TAIL} email: {user('kavel')}"),
        (f" {HEAD}tcp:192.0.2.1:53{TAIL}\temail:  Office　Router \r", f" {HEAD}tcp:{ip('192.0.2.1')}:53{TAIL}\temail:  {user('Office')}　{user('Router')} \r"),
        (f"{HEAD}[2001:db8::1]:53{TAIL} email:\U0001f600 email: x", f"{HEAD}{ip('[2001:db8::1]')}:53{TAIL} email:{user('\U0001f600')} {user('email:')} {user('x')}"),
        (f"{HEAD}192.0.2.1:53{TAIL}", f"{HEAD}{ip('192.0.2.1')}:53{TAIL}"),
        (f"{HEAD}192.0.2.1{TAIL} noemail: x", f"{HEAD}{ip('192.0.2.1')}{TAIL} noemail: x"),
        (f"{HEAD}192.0.2.1:53 rejected  proxy: invalid", f"{HEAD}{ip('192.0.2.1')}:53 rejected  proxy: invalid"),
        ("rejected", "rejected"), ("a b email: x rejected", f"a b email: {user('x')} {user('rejected')}"),
        ("", None), (None, None), (f"{HEAD}192.0.2.1:53 accep", None),
    ]
    assert _values(spark, [c[0] for c in cases]) == {k: new for k, (_, new) in enumerate(cases) if new is not None}


def test_pseudonyms_are_lasting_and_distinct():
    addresses = [f"192.0.{a}.{b}" for a in range(40) for b in range(256)]
    found = {client_pseudonym(a, KEY) for a in addresses}
    assert len(found) == len(addresses)
    assert all(re.fullmatch(r"(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}", f) for f in found)
    assert client_pseudonym("192.0.2.1", b"other") != client_pseudonym("192.0.2.1", KEY)
    assert len({user_pseudonym(w, KEY) for w in ("kavel2", "Kavel2", "007", "7", "")}) == 5
    assert ":" not in client_pseudonym("01.2.3.4:x", KEY) and client_pseudonym("", KEY) == ""


def test_the_secret_is_not_in_the_plan(spark, capsys):
    df = spark.createDataFrame([(1, "x")], "line_id BIGINT, value STRING")
    pseudonymize_lines(df, KEY).explain(True)
    assert KEY.decode() not in capsys.readouterr().out
    with pytest.raises(ValueError):
        pseudonymize_lines(df, b"")


def test_sessions_stay_the_same(spark, small_folder):
    log = proxy_log(spark, small_folder)

    def built(lines):
        hits = parse.good_hits(parse.parse_log(lines)).withColumnRenamed("domain", "clear_names")
        found = sessions.sessionize(hits, dedupe_key="line_id").drop("email")
        return sorted(tuple(r) for r in found.collect())

    assert built(pseudonymize_lines(log, KEY)) == built(log)
