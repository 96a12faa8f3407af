"""The warehouse session table: repeats, loads that never duplicate rows, and restating it under new names.

The store is kept in one part for each ``day``, the start date of its
sessions, and changes in one step (see :mod:`logweave.sources.versions`). A
load replaces the days it covers and leaves the files of all others alone, so
loading the same sessions twice leaves the same table. Restating replaces the
whole table; readers see the old sessions or the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.times import from_micros, ntz_micros
from logweave.operators import clean, enrich
from logweave.operators.intervals import US, join_stretches
from logweave.operators.reports import distinct_sessions
from logweave.operators.sessions import DEFAULT_GAP_SECONDS, KEYS, SESSION_TIME_COLUMNS
from logweave.sources.versions import Version, VersionedTable
from logweave.sources.workspace import materialize

STORED_SESSIONS = ("email STRING, clear_names STRING, session_id BIGINT, session_start TIMESTAMP_NTZ, "
                   "session_end TIMESTAMP_NTZ, requests BIGINT, session_time DOUBLE")


def dedupe_store(store: DataFrame) -> DataFrame:
    """One row per distinct store row, all seven columns compared exactly."""
    return distinct_sessions(store)


def duplicate_loads(store: DataFrame) -> DataFrame:
    """Store rows that occur more than once, with their number of ``copies``."""
    counted = store.groupBy(*SESSION_TIME_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


# Stored column types, so every day partition has the same schema.
_TYPES = {"session_id": "bigint", "requests": "bigint", "session_time": "double"}


def with_day(sessions: DataFrame) -> DataFrame:
    """Sessions in the stored column types, with ``day``, the date of ``session_start``."""
    cols = [F.col(c).cast(_TYPES[c]).alias(c) if c in _TYPES else F.col(c) for c in SESSION_TIME_COLUMNS]
    return sessions.select(*cols, F.to_date("session_start").alias("day"))


def write_by_day(sessions: DataFrame, path: str) -> None:
    """Write sessions partitioned by start day, replacing only the days present in ``sessions``.

    The rows are rebalanced by day: small days are written by one task and
    adaptive execution splits a large one over as many as its size calls for.
    """
    (with_day(sessions).hint("rebalance", F.col("day")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned session table, ``day`` included."""
    return spark.read.parquet(path).select(*SESSION_TIME_COLUMNS, F.col("day").cast("date"))


def merge_into_store(store: DataFrame, sessions: DataFrame) -> DataFrame:
    """The store after a load: distinct rows of days the new sessions do not cover, plus the new sessions."""
    days = with_day(sessions).select("day").distinct()
    kept = with_day(distinct_sessions(store)).join(days, "day", "left_anti")
    return kept.unionByName(with_day(sessions))


def session_table(spark: SparkSession, root: str) -> VersionedTable:
    """The session store at ``root``, in one part for each start day."""
    return VersionedTable(spark, root, STORED_SESSIONS)


def load_sessions(table: VersionedTable, sessions: DataFrame) -> Version:
    """Replace the days that ``sessions`` covers, all in one step; other days keep their files."""
    return table.commit(table.write(with_day(sessions), ("day",)))


def backwards(store: DataFrame) -> DataFrame:
    """Stored sessions that end before they start, each once."""
    return store.where("session_end < session_start").select(*SESSION_TIME_COLUMNS).distinct()


def restated_sessions(store: DataFrame, cache: DataFrame, blocklist: DataFrame,
                      gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Stored sessions under today's names: repeats, noise and blocklisted names gone, and ids without holes.

    A destination that is an IP in ``cache`` gets its organization. Sessions of
    one user and name that then overlap or lie within the gap become one.
    Sessions that end before they start are left out, see :func:`backwards`.
    """
    facts = (store.where("session_end >= session_start")
             .select(*KEYS, "session_start", "session_end", "requests").distinct()
             .withColumnRenamed("clear_names", "domain"))
    named = clean.drop_blocklisted(clean.drop_keyword_noise(enrich.name_destinations(facts, cache)), blocklist)
    spans = named.select(*KEYS, "requests", ntz_micros("session_start").alias("first_us"), ntz_micros("session_end").alias("last_us"))
    joined = join_stretches(spans, KEYS, gap_seconds, ["requests"])
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy("first_us"))
    return joined.select(
        *KEYS, (place - 1).cast("long").alias("session_id"), from_micros("first_us").alias("session_start"),
        from_micros("last_us").alias("session_end"), "requests",
        ((F.col("last_us") - F.col("first_us")) / F.lit(float(US))).alias("session_time"))


def restate(table: VersionedTable, cache: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Replace the stored sessions by the restated ones, in one step; returns the quarantined rows, written to a table."""
    store = table.read()
    quarantine = materialize(backwards(store), "backward-sessions")
    table.commit(table.write(with_day(restated_sessions(store, cache, blocklist)), ("day",)), replace=True)
    return quarantine
