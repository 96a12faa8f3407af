"""Writing and reading back: CSV files, the JSON cache document, JDBC tables and day partitions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from logweave.sources import ip_cache

# Made-up sessions with values that a careless CSV round trip would change.
SESSIONS = [
    ("007", "Pixelvyom Media Ltd", 0, dt.datetime(2026, 3, 2, 1, 2, 3, 4), dt.datetime(2026, 3, 2, 1, 2, 4, 5), 2,
     1.000001),
    ("7", 'Zuqugra "Edge" Co., Ltd', 3, dt.datetime(2026, 3, 2, 23, 59, 59), dt.datetime(2026, 3, 3, 0, 0, 1), 5,
     2.0),
    ("NA", "", 1, dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 3, 0, 0, 1), 1, 1.0),
    ("null", "line\nbreak.zz", 2, dt.datetime(2026, 3, 4), dt.datetime(2026, 3, 4, 0, 1), 3, 60.0),
    ("Office Router", None, 4, dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 5, 0, 0, 2), 2, 2.0),
]


def new_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="logweave-io-"), "out")


def test_cache_document_round_trip(spark):
    # Made-up cache entries with non-ASCII, quotes and commas.
    entries = [("198.18.0.1", "Zé \"Edge\", Ltd"), ("198.18.0.2", "Каво Net"), ("198.18.0.3", "Pixel Media")]
    cache = spark.createDataFrame(entries, "ip string, org string")
    path = ip_cache.write_ip_cache(cache, new_dir())
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    raw = open(os.path.join(path, files[0]), encoding="utf-8").read()
    assert "Каво Net" in raw and raw.strip().startswith("{")
    assert sorted(map(tuple, ip_cache.read_ip_cache(spark, path).collect())) == sorted(entries)
    assert sorted(map(tuple, ip_cache.read_written_cache(spark, path).collect())) == sorted(entries)
    nothing = ip_cache.write_ip_cache(cache.where("false"), new_dir())
    assert ip_cache.read_ip_cache(spark, nothing).count() == ip_cache.read_written_cache(spark, nothing).count() == 0
    assert ip_cache.read_ip_cache(spark, new_dir()).count() == 0


def test_log_files_round_trip(spark):
    from logweave.sources import log_files

    # Made-up log lines: a CRLF ending, a CR inside, an empty line and non-ASCII text.
    rows = [(1, "node-01", "a b c\r"), (2, "node-01", ""), (3, "node-02", "x\ry"), (4, "node-02", "ü ed.каво\r\r")]
    df = spark.createDataFrame(rows, "line_id long, node string, value string")
    path = new_dir()
    log_files.write_log(df, path)
    back = sorted(map(tuple, log_files.read_log(spark, path).collect()))
    assert back == sorted([("node-01", "a b c"), ("node-01", ""), ("node-02", "x\ry"), ("node-02", "ü ed.каво\r")])
