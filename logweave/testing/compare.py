"""Comparing a DataFrame with the rows of a SQL statement run in embedded DuckDB.

Rows are compared as multisets: values are normalized (zoned timestamps to
naive UTC, lists to tuples) and doubles are compared with a small relative
tolerance, since sums of doubles depend on the order of addition.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

STORED_TABLES = ("proxy_log", "ip_cache_doc", "ip_lookup", "noise_lines", "suffix_lines", "session_store")


def duckdb_rows(folder: str, sql: str, tables=STORED_TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the Parquet tables of ``folder`` registered as views; return columns and rows."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row) -> tuple:
    return tuple((0, round(v, 6)) if isinstance(v, float) and math.isfinite(v) else (1, repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the multisets agree, else a short description of the difference."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
        only_a = list((ca - cb).elements())[:3]
        only_b = list((cb - ca).elements())[:3]
        return f"{len(a)} rows vs {len(b)}; only left {only_a}; only right {only_b}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"first difference: {x} vs {y}"
    return None
