"""Properties of sessionization over the stored tables and over random hits."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from logweave.operators import sessions
from logweave.plans.run import LogRun
from logweave.plans.session_queries import build_sessions


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_independent_of_row_order_and_partitions(spark, small_folder):
    run = LogRun(spark, small_folder)
    hits = run.after_blocklist.select("line_id", "email", "clear_names", "datetime").cache()
    base = rows(sessions.sessionize(hits))
    shuffled = hits.orderBy(F.rand(7)).repartition(1)
    assert rows(sessions.sessionize(shuffled)) == base
    assert rows(sessions.sessionize(hits.repartition(13), bucket_seconds=37)) == base
    assert rows(sessions.sessionize(hits, bucket_seconds=100_000)) == base
    hits.unpersist()


def test_requests_sum_to_keyed_hits(spark, small_folder):
    run = LogRun(spark, small_folder)
    total = run.all_sessions.agg(F.sum("requests")).first()[0]
    assert total == run.keyed.count()


def test_kept_sessions_of_a_key_are_apart(spark, small_folder):
    kept = build_sessions(spark, small_folder)
    w = F.lag("session_end").over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("email", "clear_names")
        .orderBy("session_start"))
    gaps = kept.select(
        F.timestamp_diff("MICROSECOND", w, F.col("session_start")).alias("gap")).where("gap IS NOT NULL")
    assert gaps.where(F.col("gap") <= 15_000_000).count() == 0
    assert kept.where(F.col("session_time") < 1).count() == 0


def test_session_window_gives_the_same_groups(spark, small_folder):
    run = LogRun(spark, small_folder)
    keyed = run.keyed
    windowed = keyed.groupBy("email", "clear_names", F.session_window(
        F.col("datetime").cast("timestamp"), "15 seconds")).agg(
        F.min("datetime").alias("session_start"), F.max("datetime").alias("session_end"),
        F.count(F.lit(1)).alias("requests"))
    ours = run.all_sessions.select("email", "clear_names", "session_start", "session_end", "requests")
    assert rows(windowed.drop("session_window")) == rows(ours)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_hits_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    start = dt.datetime(2026, 3, 1)
    data = []
    for i in range(400):
        user = rnd.choice(["a", "A", "b"])
        name = rnd.choice(["x.zz", "y.zz"])
        step = rnd.choice([0, 1, 15, 15, 16, 300, 301, 299, 7])
        start = start + dt.timedelta(seconds=step, microseconds=rnd.choice([0, 0, 1, 999_999]))
        data.append((i, user, name, start))
        if rnd.random() < 0.1:
            data.append((i, user, name, start))  # a replayed copy of the same line
    df = spark.createDataFrame(data, "line_id long, email string, clear_names string, datetime timestamp_ntz")
    got = rows(sessions.sessionize(df, dedupe_key="line_id", bucket_seconds=60))

    expected = []
    unique = {r[0]: r for r in data}.values()
    by_key = {}
    for _, u, n, t in unique:
        by_key.setdefault((u, n), []).append(t)
    for (u, n), times in by_key.items():
        times.sort()
        sid, first, last, count, out = 0, times[0], times[0], 0, []
        prev = None
        for t in times:
            if prev is not None and (t - prev) > dt.timedelta(seconds=15):
                out.append((sid, first, last, count))
                sid, first, count = sid + 1, t, 0
            last, prev, count = t, t, count + 1
        out.append((sid, first, last, count))
        for sid, first, last, count in out:
            secs = (last - first) / dt.timedelta(seconds=1)
            if secs >= 1:
                expected.append((u, n, sid, first, last, count, secs))
    assert got == sorted(expected)
