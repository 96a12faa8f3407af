"""Streaming ingestion keeps lines whatever their date. All lines are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from logweave.streaming import log_stream


def _line(day: str, destination: str = "tcp:site.zz:443") -> str:
    return f"{day} 10:00:00.000000 from 192.0.2.1:5000 accepted {destination} [in >> out] email: ada"


def test_no_line_is_too_late(spark, tmp_path):
    start = datetime(2026, 3, 20)
    days = [
        [(1, _line("2026/03/20")), (2, _line("2099/01/01"))],
        [(3, _line("2026/03/21")), (4, _line("2026/03/11")), (1, _line("2026/03/20"))],
        [(5, _line("2026/02/30")), (6, _line("2026/03/22", "no-port")), (7, _line("2026/03/22"))],
    ]
    source = str(tmp_path / "source")
    for k, rows in enumerate(days):
        arrived = [(i, "node-01", start + timedelta(days=k if i != 1 else 0), text) for i, text in rows]
        spark.createDataFrame(arrived, log_stream.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        lines = log_stream.arrived_lines(spark.readStream.schema(log_stream.LOG_SCHEMA).parquet(source))
        for name, rows_of in (("hits", log_stream.ingested_hits), ("bad", log_stream.ingested_quarantine)):
            log_stream.run_available(log_stream.to_files(rows_of(lines), str(tmp_path / name), str(tmp_path / f"{name}-progress")))
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "hits")).select("line_id").collect()) == [1, 2, 3, 4, 7]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "bad")).select("line_id", "reason").collect())) == [(5, "time"), (6, "endpoint")]


def test_one_pass_gives_hits_and_quarantined_lines(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "lines")
    parts = [[(1, _line("2026/03/20")), (2, _line("2026/02/30")), (3, "rejected")],
             [(1, _line("2026/03/20")), (2, _line("2026/02/30")), (4, _line("2026/03/20", "no-port")), (5, _line("2026/03/20"))]]
    for rows in parts:
        arrived = [(i, "node-01", datetime(2026, 3, 20), text) for i, text in rows]
        spark.createDataFrame(arrived, log_stream.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        lines = log_stream.arrived_lines(spark.readStream.schema(log_stream.LOG_SCHEMA).parquet(source))
        log_stream.run_available(log_stream.to_files(log_stream.ingested_lines(lines), out, str(tmp_path / "progress"), by=["outcome"]))
    found = spark.read.parquet(out).select("line_id", "outcome", "reason", "value").collect()
    assert sorted(map(tuple, found)) == [
        (1, "hit", None, None), (2, "quarantined", "time", _line("2026/02/30")),
        (4, "quarantined", "endpoint", _line("2026/03/20", "no-port")), (5, "hit", None, None)]


def test_state_is_dealt_to_as_many_tasks_as_cores(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.createDataFrame([(k, "node-01", datetime(2026, 3, 20), _line("2026/03/20")) for k in range(20)],
                          log_stream.LOG_SCHEMA).write.parquet(source)
    hits = log_stream.ingested_hits(log_stream.arrived_lines(spark.readStream.schema(log_stream.LOG_SCHEMA).parquet(source)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    log_stream.run_available(log_stream.to_files(hits, str(tmp_path / "hits"), str(tmp_path / "progress")))
    tasks = [p for p in (tmp_path / "progress" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(tasks) == spark.sparkContext.defaultParallelism != int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.read.parquet(str(tmp_path / "hits")).count() == 20
