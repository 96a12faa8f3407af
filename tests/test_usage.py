"""Usage reports against brute force on random hits and sessions. All users and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from logweave.operators import forecast, usage

START = dt.datetime(2026, 3, 2, 23, 50)


def _at(us):
    return START + dt.timedelta(microseconds=us)


def test_shared_accounts_equal_brute_force(spark):
    draw = random.Random(1)
    hits = []
    for user, n in (("hot", 700), ("few", 12), ("one", 40), ("Few", 9)):
        addresses = ["192.0.2.9"] if user == "one" else [f"192.0.2.{k}" for k in range(12)]
        hits += [(user, draw.choice(addresses), _at(draw.randrange(0, 7200) * 1_000_000 + draw.choice([0, 0, 1]))) for _ in range(n)]
    hits += [("edge", "192.0.2.1", _at(0)), ("edge", "192.0.2.2", _at(60_000_000)), ("late", "192.0.2.1", _at(0)), ("late", "192.0.2.2", _at(60_000_001)),
             ("edge", "tcp", _at(0))]
    rows = [(i, *h) for i, h in enumerate(hits)]
    df = spark.createDataFrame(rows + rows[:50], "line_id BIGINT, email STRING, src_ip STRING, datetime TIMESTAMP_NTZ")
    expected = {}
    by_user = defaultdict(list)
    for user, ip, t in hits:
        if ip != "tcp":
            by_user[user].append((t, ip))
    for user, seen in by_user.items():
        counts = [(len({ip for u, ip in seen if t - dt.timedelta(seconds=60) <= u <= t}), t) for t, _ in seen]
        peak = max(n for n, _ in counts)
        if peak >= 2:
            expected[user] = (peak, min(t for n, t in counts if n == peak), len({ip for _, ip in seen}), len(seen))
    assert {r[0]: tuple(r[1:]) for r in usage.shared_accounts(df).collect()} == expected
    assert "edge" in expected and "late" not in expected


def _sessions(spark, n, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        first = draw.randrange(0, 3 * 86_400) * 1_000_000
        rows.append((draw.choice("uuuv"), draw.choice(["a.zz", "b.zz", "c.zz"]), _at(first), _at(first + draw.choice([1_000_000, 600_000_000, 90_000_000_000]))))
    rows += [("touch", "a.zz", _at(0), _at(600_000_000)), ("touch", "a.zz", _at(600_000_000), _at(700_000_000)), ("touch", "b.zz", _at(700_000_001), _at(701_000_000))]
    return rows, spark.createDataFrame(rows, "email STRING, clear_names STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ")


def test_online_time_equals_brute_force(spark):
    rows, df = _sessions(spark, 60, 2)
    expected = {}
    parts = defaultdict(list)
    for user, _, first, last in rows:
        while first < last:
            midnight = dt.datetime.combine(first.date() + dt.timedelta(days=1), dt.time())
            parts[user, first.date()].append((first, min(last, midnight)))
            first = midnight
    for key, day in parts.items():
        periods = []
        for first, last in sorted(day):
            if periods and first <= periods[-1][1]:
                periods[-1][1] = max(periods[-1][1], last)
            else:
                periods.append([first, last])
        expected[key] = (sum((b - a).total_seconds() for a, b in periods), sum((b - a).total_seconds() for a, b in day), len(periods))
    found = {(r["email"], r["day"]): r for r in usage.user_online_time(df).collect()}
    assert set(found) == set(expected)
    for key, (online, busy, periods) in expected.items():
        row = found[key]
        assert abs(row["online_seconds"] - online) < 1e-6 and abs(row["session_seconds"] - busy) < 1e-6 and row["periods"] == periods
        assert row["online_seconds"] <= min(row["session_seconds"], 86_400)


def test_background_candidates_at_the_limit(spark):
    def starts(user, name, pauses):
        at, out = 0, []
        for pause in [0, *pauses]:
            at += pause
            out.append((user, name, _at(at), _at(at)))
        return out

    regular = [100, 100, 90, 110, 111, 89]  # usual pause 100; 90 and 110 lie on the limit
    rows = starts("u", "a.zz", regular) + starts("v", "a.zz", [5, 5, 5, 5]) + starts("w", "a.zz", [1, 2, 3, 4, 5, 6]) + starts("u", "b.zz", [7])
    df = spark.createDataFrame(rows, "email STRING, clear_names STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ")
    assert [tuple(r) for r in usage.background_candidates(df).collect()] == [("a.zz", 2, 12, 5, 5 / 12)]


def test_rejected_sources_read_the_log_once(spark):
    good = "2026/03/05 10:42:0{} from {}:53 accepted tcp:a.zz:443 [in >> out] email: {}"
    bad = "{} from {}:53 rejected proxy: unknown user"
    lines = [(1, "n1", good.format(1, "192.0.2.1", "u")), (1, "n1", good.format(1, "192.0.2.1", "u")), (2, "n1", good.format(2, "192.0.2.1", "v")),
             (3, "n1", bad.format("2026/03/05 10:00:00", "192.0.2.1")), (4, "n2", bad.format("2026/03/05 09:00:00", "tcp:192.0.2.1")),
             (5, "n2", bad.format("2026/02/30 09:00:00", "192.0.2.2")), (6, "n2", good.format(3, "192.0.2.3", "v")), (7, "n2", "rejected"), (8, "n2", "")]
    found = usage.rejected_sources(spark.createDataFrame(lines, "line_id BIGINT, node STRING, value STRING"))
    assert {tuple(r) for r in found.collect()} == {
        ("192.0.2.1", 2, 2, dt.datetime(2026, 3, 5, 9), dt.datetime(2026, 3, 5, 10), 2, 2), ("192.0.2.2", 1, 1, None, None, 0, 0)}


def test_routes_of_odd_tags(spark):
    line = "2026/03/05 10:42:0{} from 192.0.2.1:53 accepted tcp:{}:443 {} email: {}"
    tags = ["[in >> out]", "[in >> out]", "[in >> a >> b]", "[in ]x >> out]", "[in]", "x [in >> out]", "[] z", "[in >> out", "in >> out]", "[ in >> [out] ]"]
    rows = [(k, line.format(k, "ab"[k % 2] + ".zz", tag, "u")) for k, tag in enumerate(tags)]
    found = usage.route_traffic(spark.createDataFrame(rows + rows[:1], "line_id BIGINT, value STRING"))
    assert {tuple(r) for r in found.collect()} == {
        ("in", "out", 3, 1, 2), ("in", "a >> b", 1, 1, 1), ("in ]x", "out", 1, 1, 1), ("in", None, 1, 1, 1), ("", None, 1, 1, 1),
        (None, None, 2, 1, 2), (" in", "[out", 1, 1, 1)}


def test_usage_jumps_equal_brute_force(spark):
    draw = random.Random(4)
    hits = []
    for user in ("a", "b", "A"):
        for day in sorted(draw.sample(range(70), 35)):
            hits += [(user, draw.choice(["192.0.2.1", "192.0.2.2", "tcp", f"192.0.2.{day}"]), START + dt.timedelta(days=day))
                     for _ in range(draw.choice([1, 2, 2, 3, 6, 9]))]
    rows = [(i, *h) for i, h in enumerate(hits)]
    df = spark.createDataFrame(rows + rows[:20], "line_id BIGINT, email STRING, src_ip STRING, datetime TIMESTAMP_NTZ")
    days = defaultdict(list)
    for user, ip, t in hits:
        days[user, t.date()].append(ip)
    expected = set()
    for (user, day), ips in days.items():
        before = sorted(len(v) for (u, d), v in days.items() if u == user and 1 <= (day - d).days <= 28)
        if len(before) >= 5 and len(ips) >= 3 * (usual := before[(len(before) + 1) // 2 - 1]):
            known = {ip for (u, d), v in days.items() if u == user and d < day for ip in v}
            now = set(ips) - {"tcp"}
            expected.add((user, day, len(ips), usual, len(now), len(now - known)))
    assert {tuple(r) for r in usage.usage_jumps(df).collect()} == expected and expected


def test_load_forecast_uses_earlier_weeks_only(spark):
    first = dt.datetime(2026, 3, 2, 6)

    def run(extra=()):
        # One hit every day at 6, and k more in week k at Monday 8.
        times = [first + dt.timedelta(days=d) for d in range(29)]
        times += [first + dt.timedelta(days=7 * k, hours=2, minutes=m) for k in range(4) for m in range(k)]
        rows = [(i, t) for i, t in enumerate([*times, *extra])]
        found = forecast.load_forecast(spark.createDataFrame(rows + rows[:3], "line_id BIGINT, datetime TIMESTAMP_NTZ")).collect()
        assert len(found) == 336
        return {r["hour"]: (r["hits"], r["forecast"]) for r in found}

    plain = run()
    monday, tuesday = dt.datetime(2026, 3, 23, 8), dt.datetime(2026, 3, 24, 8)
    # Three Mondays with 6 hits before the first week, four with 10 before the second; 3 of 24 and 6 of 34 hits are at 8.
    assert plain[monday] == (3, 6 / 3 * 3 / 24) and plain[tuesday] == (0, 1 * 3 / 24)
    assert plain[monday + dt.timedelta(days=7)] == (None, 10 / 4 * 6 / 34) and plain[tuesday + dt.timedelta(hours=1)] == (0, 0.0)
    later = run([monday + dt.timedelta(days=2)] * 5)
    assert {h: f for h, (_, f) in later.items() if h < dt.datetime(2026, 3, 30)} == {
        h: f for h, (_, f) in plain.items() if h < dt.datetime(2026, 3, 30)}
    short = spark.createDataFrame([(1, first), (2, first + dt.timedelta(days=1))], "line_id BIGINT, datetime TIMESTAMP_NTZ")
    assert {r["hour"].hour for r in forecast.load_forecast(short).where("forecast > 0").collect()} == {6}
    assert forecast.load_forecast(short.limit(0)).count() == 0


def test_embedded_destinations_equal_brute_force(spark):
    draw = random.Random(8)
    rows = {("edge", "a.zz", _at(0)), ("edge", "b.zz", _at(5_000_000)), ("edge", "c.zz", _at(5_000_001)), ("edge", "d.zz", _at(5_000_001)),
            ("Edge", "e.zz", _at(5_000_002))}
    for user in ("hot", "hot2", "few"):
        for name in ("a.zz", "b.zz", "page.zz", "tracker.zz", "é.zz"):
            at = 0
            for _ in range(60 if user != "few" else 3):
                at += draw.randrange(16, 30) * 1_000_000  # sessions of a pair lie more than the gap apart
                rows.add((user, name, _at(at)))
    expected = {}
    for name in {r[1] for r in rows}:
        own = [(u, t) for u, n, t in rows if n == name]
        leaders = [{n for v, n, s in rows if v == u and n != name and dt.timedelta() < t - s <= dt.timedelta(seconds=5)} for u, t in own]
        counts = defaultdict(int)
        for leader in (n for found in leaders for n in found):
            counts[leader] += 1
        best = min(counts, key=lambda n: (-counts[n], n), default=None)
        led = sum(map(bool, leaders))
        expected[name] = (len(own), len({u for u, _ in own}), led, led / len(own), best, counts[best] if best else 0)
    df = spark.createDataFrame(sorted(rows), "email STRING, clear_names STRING, session_start TIMESTAMP_NTZ")
    assert {r[0]: tuple(r[1:]) for r in usage.embedded_destinations(df).collect()} == expected
    assert usage.embedded_destinations(df.limit(0)).count() == 0
