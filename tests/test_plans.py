"""Plan shape: the log is scanned with pruned columns, dimensions are broadcast, no Python runs per row."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from logweave.operators import sessions
from logweave.plans.run import LogRun
from logweave.plans.session_queries import (aggregate_sessions, build_sessions, filter_sessions, session_duration,
                                            session_gap_sweep)


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_build_sessions_plan(spark, small_folder):
    text = formatted_plan(build_sessions(spark, small_folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("BroadcastHashJoin") >= 3
    scans = [line.strip() for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert "ReadSchema: struct<line_id:bigint,value:string>" in scans
    # One shuffle of the hits on (key, time bucket); the other exchanges carry small rows.
    assert text.count("hashpartitioning(email") >= 1


def test_gap_sweep_shares_one_hit_shuffle(spark, small_folder):
    text = formatted_plan(session_gap_sweep(spark, small_folder))
    log_scans = [line for line in text.splitlines() if line.startswith("Location") and "proxy_log" in line]
    assert len(log_scans) == 1
    assert "Generate" in text


@pytest.mark.parametrize("query", [aggregate_sessions, session_duration, filter_sessions])
def test_sessions_remove_replays_in_their_own_shuffle(spark, small_folder, query):
    text = formatted_plan(query(spark, small_folder))
    assert len([line for line in text.splitlines() if line.startswith("Location") and "proxy_log" in line]) == 1
    assert "hashpartitioning(line_id" not in text


def test_session_tasks_grow_with_the_log(spark, small_folder, monkeypatch):
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 1000)
    rows = spark.read.parquet(f"{small_folder}/proxy_log.parquet").count()
    text = formatted_plan(build_sessions(spark, small_folder))
    # Hits by key and time bucket, and their pieces by key.
    assert text.count(f", {-(-rows // 1000)}), REPARTITION_BY_NUM") == 2


def test_cleaning_runs_as_compiled_code(spark, small_folder, request):
    """The JVM leaves methods of more than 8,000 bytes of code uncompiled."""
    # An adaptive plan has no code before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.enabled"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        LogRun(spark, small_folder).replayed_hits.select("line_id", "email", "clear_names", "datetime").explain("codegen")
    assert max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())) <= 8000
