"""Queries over the raw log: tokens, accepted lines, hits, quarantine and arrival.

Each function takes a Spark session and the folder of stored tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in SQL
over the stored tables (see :mod:`logweave.plans.sql_chain`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.times import ntz_micros, utc_micros
from logweave.operators import parse
from logweave.plans import sql_chain as S
from logweave.plans.run import LogRun, hit_columns
from logweave.sources import workspace

_US = 1_000_000


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line id with the white-space-separated tokens of its text."""
    return LogRun(spark, folder).tokenized.select("line_id", "tokens")


TOKENIZE_LINES_SQL = S.with_chain("SELECT line_id, t AS tokens FROM tok")


def accepted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with 9 or more tokens, one of which is exactly 'accepted'."""
    return parse.accepted_lines(LogRun(spark, folder).tokenized).select("line_id", "value")


ACCEPTED_LINES_SQL = S.with_chain("SELECT line_id, value FROM acc")


def parse_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The eight hit fields and the event time of each well-formed accepted line."""
    return hit_columns(LogRun(spark, folder).hits)


PARSE_HITS_SQL = S.with_chain(f"SELECT {S.HIT_COLS} FROM hits")


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines that cannot be parsed, with the reason ('endpoint' or 'time')."""
    return LogRun(spark, folder).quarantine.select("line_id", "value", "reason")


QUARANTINE_LINES_SQL = S.with_chain("SELECT line_id, value, reason FROM quarantine")


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Date and time tokens of each accepted line and their zoneless timestamp, or NULL."""
    return LogRun(spark, folder).parsed.select("line_id", "date", "time", "datetime")


EVENT_TIME_SQL = S.with_chain("SELECT line_id, date, time, datetime FROM parsed")


def dedupe_replayed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log with one row per line id, written as a table and read back."""
    lines = LogRun(spark, folder).lines.select("line_id", "node", "received_at", "value")
    path = workspace.run_folder(spark, "log-deduped")
    lines.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


DEDUPE_REPLAYED_LINES_SQL = S.with_chain("SELECT line_id, node, received_at, value FROM lines")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per node and reason, with the first and last line id."""
    return LogRun(spark, folder).quarantine.groupBy("node", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


QUARANTINE_SUMMARY_SQL = S.with_chain(
    "SELECT node, reason, count(*) AS lines, min(line_id) AS first_line_id, max(line_id) AS last_line_id"
    " FROM quarantine GROUP BY node, reason")


def _delay_us() -> F.Column:
    """Arrival time minus event time in microseconds, reading the event time as UTC."""
    return utc_micros("received_at") - ntz_micros("datetime")


def arrival_delay_by_node(spark: SparkSession, folder: str) -> DataFrame:
    """How late hits reach the collector, per node: counts over 1 min, 1 h and 1 day."""
    hits = LogRun(spark, folder).hits.where(F.col("datetime").isNotNull())
    delay = hits.select("node", _delay_us().alias("_d"))
    return delay.groupBy("node").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("_d") > 60 * _US, 1)).alias("late_1m"),
        F.count(F.when(F.col("_d") > 3600 * _US, 1)).alias("late_1h"),
        F.count(F.when(F.col("_d") > 86400 * _US, 1)).alias("late_1d"),
        (F.max("_d") / F.lit(float(_US))).alias("max_delay_seconds"),
    )


_DELAY_SQL = ("date_diff('microsecond', h.datetime, CAST(timezone('UTC', l.received_at) AS TIMESTAMP))")

ARRIVAL_DELAY_BY_NODE_SQL = S.with_chain(f"""
SELECT node, count(*) AS hits, count(*) FILTER (WHERE d > 60000000) AS late_1m,
       count(*) FILTER (WHERE d > 3600000000) AS late_1h, count(*) FILTER (WHERE d > 86400000000) AS late_1d,
       max(d) / 1e6 AS max_delay_seconds
FROM (SELECT l.node, {_DELAY_SQL} AS d FROM hits h JOIN lines l ON h.line_id = l.line_id)
GROUP BY node""")


def day_close_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day, the hits that arrive after the day ends, 1 hour after and 1 day after."""
    hits = LogRun(spark, folder).hits.where(F.col("datetime").isNotNull())
    day = F.to_date("datetime")
    close_us = ntz_micros(F.to_timestamp_ntz(F.date_add(day, 1)))
    staged = hits.select(
        day.alias("day"),
        (utc_micros("received_at") - close_us).alias("_after"),
        _delay_us().alias("_d"),
    )
    return staged.groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("_after") > 0, 1)).alias("after_close"),
        F.count(F.when(F.col("_after") > 3600 * _US, 1)).alias("after_1h"),
        F.count(F.when(F.col("_after") > 86400 * _US, 1)).alias("after_1d"),
        (F.max("_d") / F.lit(float(_US))).alias("max_delay_seconds"),
    )


DAY_CLOSE_LATENESS_SQL = S.with_chain("""
SELECT day, count(*) AS hits, count(*) FILTER (WHERE r > close) AS after_close,
       count(*) FILTER (WHERE r > close + INTERVAL 1 HOUR) AS after_1h,
       count(*) FILTER (WHERE r > close + INTERVAL 1 DAY) AS after_1d,
       max(date_diff('microsecond', datetime, r)) / 1e6 AS max_delay_seconds
FROM (SELECT CAST(h.datetime AS DATE) AS day, h.datetime,
             CAST(CAST(h.datetime AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS close,
             CAST(timezone('UTC', l.received_at) AS TIMESTAMP) AS r
      FROM hits h JOIN lines l ON h.line_id = l.line_id)
GROUP BY day""")


def user_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """User labels that differ only in letter case, grouped by their lower-case form.

    The distinct labels of a group are gathered with ``collect_set``, whose
    partial aggregation keeps one entry per label, so even a user with a
    large share of the hits adds only one element.
    """
    hits = LogRun(spark, folder).hits.select("email")
    groups = hits.groupBy(F.lower("email").alias("folded")).agg(
        F.sort_array(F.collect_set("email")).alias("labels"),
        F.count(F.lit(1)).alias("hits"),
    )
    return groups.where(F.size("labels") >= 2)


USER_LABEL_VARIANTS_SQL = S.with_chain("""
SELECT lower(email) AS folded, list_sort(list_distinct(list(email))) AS labels, count(*) AS hits
FROM hits GROUP BY lower(email) HAVING count(DISTINCT email) >= 2""")
