"""Tables that change in one step, and logs loaded from growing downloads. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logweave.operators import store
from logweave.sources import workspace


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(table, name):
    folder = os.path.join(table.root, table.version().parts[name]).removeprefix("file:")
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


def _download(folder, day, logs):
    path = folder / str(day)
    for node, text in logs.items():
        (path / f"node={node}").mkdir(parents=True)
        (path / f"node={node}" / "log.txt").write_bytes(text.encode())
    return str(path)


def test_restated_sessions_are_joined_and_renamed(spark):
    def at(second):
        return dt.datetime(2026, 2, 1) + dt.timedelta(seconds=second)

    rows = [("u", "198.51.100.1", 0, at(0), at(10), 2, 10.0), ("u", "198.51.100.1", 0, at(0), at(10), 2, 10.0),
            ("u", "Org", 4, at(25), at(30), 1, 5.0), ("u", "Org", 5, at(46), at(50), 1, 4.0), ("U", "Org", 0, at(5), at(6), 1, 1.0),
            ("u", "198.51.100.2", 0, at(0), at(9), 1, 9.0), ("u", "listed.zz", 0, at(0), at(9), 1, 9.0), ("u", "Org", 6, at(90), at(80), 1, -10.0)]
    table = store.session_table(spark, workspace.run_folder(spark, "restate-test"))
    store.load_sessions(table, spark.createDataFrame(rows, store.STORED_SESSIONS))
    cache = spark.createDataFrame([("198.51.100.1", "Org"), ("198.51.100.2", "Pixel Media"), ("Org", "never twice")], "ip STRING, org STRING")
    cache = cache.where("ip <> 'Org'")
    quarantine = store.restate(table, cache, spark.createDataFrame([("listed.zz",)], "name STRING"))
    assert _rows(table.read()) == [("U", "Org", 0, at(5), at(6), 1, 1.0), ("u", "Org", 0, at(0), at(30), 3, 30.0),
                                   ("u", "Org", 1, at(46), at(50), 1, 4.0)]
    assert _rows(quarantine) == [rows[-1]]
