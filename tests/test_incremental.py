"""Incremental daily runs: same sessions as one batch run, repeat-safe, crash-safe, and untouched parts stay."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import incremental
from logweave.plans.job import JobInputs, build_sessions
from logweave.sources import workspace
from logweave.sources.tables import read_table
from logweave.testing.compare import diff_rows, spark_rows


def _day_lines(log, day):
    return log.where(F.to_date("received_at") == F.lit(day))


@pytest.fixture(scope="module")
def daily(spark, small_folder):
    inputs = JobInputs.from_folder(spark, small_folder)
    log = read_table(spark, small_folder, "proxy_log")
    days = [r[0] for r in log.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    return inputs, log, days


def assert_same_rows(left, right):
    assert left.columns == right.columns
    assert diff_rows(spark_rows(left)[1], spark_rows(right)[1]) is None


def _state(spark):
    return incremental.session_state(spark, workspace.run_folder(spark, "incremental-test"))


def _batch(log, inputs, kept):
    return build_sessions(log, inputs.cache, inputs.rules, inputs.blocklist).select(*kept.columns)


def test_daily_runs_match_one_batch_run(spark, daily):
    inputs, log, days = daily
    state = _state(spark)
    # The second day first: its sessions are then extended and joined by older lines.
    for day in [days[1], days[0], *days[2:6]]:
        incremental.run_increment(_day_lines(log, day), inputs, state, day.isoformat())
    number = state.version().number
    incremental.run_increment(_day_lines(log, days[0]), inputs, state, days[0].isoformat())
    assert state.version().number == number
    kept = incremental.kept_sessions(state.read())
    assert_same_rows(kept, _batch(log.where(F.to_date("received_at") <= F.lit(days[5])), inputs, kept))


def _line(line_id, time, user):
    return line_id, f"2026/03/{time} from 192.0.2.1:5 accepted tcp:www.host.zz:443 [in >> out] email: {user}"


def test_only_touched_parts_are_written(spark, daily):
    """Lines made up for the test: a late one joins two sessions across midnight."""
    inputs = daily[0]
    state = _state(spark)
    schema = "line_id BIGINT, value STRING"
    users = [f"user{k}" for k in range(40)]
    old = [_line(k, "05 10:00:00", u) for k, u in enumerate(users)]
    old += [_line(100, "05 23:59:50", "user1"), _line(101, "06 00:00:09", "user1"), _line(102, "06 12:00:00", "user1")]
    before = incremental.run_increment(spark.createDataFrame(old, schema), inputs, state, "old")
    after = incremental.run_increment(spark.createDataFrame([_line(200, "06 00:00:00", "user1")], schema), inputs, state, "late")
    changed = {name for name in before.parts if before.parts[name] != after.parts.get(name)}
    assert len({name.split("/")[1] for name in changed}) == 1 and len(changed) == 2
    assert len(before.parts) > 5
    for name in set(before.parts) - changed:
        assert os.listdir(os.path.join(state.root, after.parts[name]).removeprefix("file:"))
    # Much later on the same day: the part's earlier sessions stay.
    incremental.run_increment(spark.createDataFrame([_line(300, "06 20:00:00", "user1"), _line(301, "06 20:00:02", "user1")], schema),
                              inputs, state, "evening")
    found = incremental.kept_sessions(state.read()).orderBy("session_id").collect()
    assert [tuple(r)[2:] for r in found] == [
        (1, dt.datetime(2026, 3, 5, 23, 59, 50), dt.datetime(2026, 3, 6, 0, 0, 9), 3, 19.0),
        (3, dt.datetime(2026, 3, 6, 20), dt.datetime(2026, 3, 6, 20, 0, 2), 2, 2.0)]
