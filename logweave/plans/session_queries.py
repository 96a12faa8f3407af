"""Queries that sessionize cleaned hits, and the counts that validate a run.

Each function takes a Spark session and the folder of stored tables and
returns a DataFrame; the ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators import clean, enrich, reports, sessions
from logweave.operators.lookup import lookup_side
from logweave.operators.sessions import SESSION_COLUMNS, SESSION_TIME_COLUMNS
from logweave.plans import sql_chain as S
from logweave.plans.run import LogRun
from logweave.sources import workspace

# Inactivity thresholds compared by the gap sweep, in seconds.
SWEEP_GAPS = (5, 15, 30, 60, 300)


def session_input(spark: SparkSession, folder: str) -> DataFrame:
    """Blocklist-cleaned hits projected to the columns sessionization uses."""
    return sessions.session_input(LogRun(spark, folder).after_blocklist)


SESSION_INPUT_SQL = S.with_chain(
    "SELECT line_id, datetime, email, src_ip, src_port, protocol, clear_names, domain, port FROM bl_clean")


def hit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed hit with the seconds since the previous hit of its key."""
    run = LogRun(spark, folder)
    return sessions.hit_gaps(run.replayed_hits, dedupe_key="line_id", tasks=run.tasks)


HIT_GAPS_SQL = S.with_chain("SELECT email, clear_names, datetime, time_diff FROM all_sessions_gaps")


def session_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed hit with ``new_session``: is its gap over 15 s?"""
    run = LogRun(spark, folder)
    return sessions.session_breaks(run.replayed_hits, dedupe_key="line_id", tasks=run.tasks)


SESSION_BREAKS_SQL = S.with_chain(
    "SELECT email, clear_names, datetime, time_diff, new_session FROM all_sessions_breaks")


def session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed hit with its session id, the running count of breaks of its key."""
    run = LogRun(spark, folder)
    return sessions.session_ids(run.replayed_hits, dedupe_key="line_id", tasks=run.tasks)


SESSION_IDS_SQL = S.with_chain("SELECT email, clear_names, datetime, session_id FROM all_sessions_ids")


def aggregate_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every session, short ones included: first hit, last hit and hit count."""
    return LogRun(spark, folder).all_sessions.select(*SESSION_COLUMNS)


AGGREGATE_SESSIONS_SQL = S.with_chain(
    "SELECT email, clear_names, session_id, session_start, session_end, requests FROM all_sessions")


def session_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Every session with its length in seconds."""
    return LogRun(spark, folder).all_sessions.select(*SESSION_TIME_COLUMNS)


SESSION_DURATION_SQL = S.with_chain(
    "SELECT email, clear_names, session_id, session_start, session_end, requests, session_time FROM all_sessions")


def filter_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of at least one second with at least one request."""
    return sessions.filter_sessions(LogRun(spark, folder).all_sessions).select(*SESSION_TIME_COLUMNS)


KEPT_SESSIONS_SQL = S.with_chain(
    "SELECT email, clear_names, session_id, session_start, session_end, requests, session_time FROM kept")
FILTER_SESSIONS_SQL = KEPT_SESSIONS_SQL


def build_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Kept sessions of the raw log, named with the stored cache as it is.

    Replayed copies of a line are removed inside the session shuffle, so the
    whole job shuffles the log once.
    """
    return LogRun(spark, folder).kept


BUILD_SESSIONS_SQL = KEPT_SESSIONS_SQL


def ordered_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Kept sessions with their 1-based position in user, destination and start order.

    The sessions are range-partitioned and sorted within partitions, so no
    task holds more than its range. Each row's index inside its partition
    comes from ``monotonically_increasing_id``, which follows the sorted
    order; the offset of each partition is the running sum of the partition
    sizes, a table with one row per partition. The sorted table is
    written first so both uses see the same partitions.
    """
    workspace.checkpoint_root(spark)
    kept = LogRun(spark, folder).kept
    order = ["email", "clear_names", "session_start"]
    ranked = (
        kept.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    ranked = workspace.materialize(ranked, "ordered-sessions")
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33) + F.lit(1)
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    out = ranked.join(F.broadcast(offsets), "_part")
    return out.select(*SESSION_TIME_COLUMNS, (F.col("_off") + local).cast("long").alias("position"))


ORDERED_SESSIONS_SQL = S.with_chain(
    "SELECT *, row_number() OVER (ORDER BY email, clear_names, session_start) AS position FROM kept")


def _one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a join."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols += p.columns
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: cleaned hits, kept sessions and the users and names among them.

    Cleaned hits are written once. Nearly all are counted by the sessions that
    they belong to; only those without a name are counted by themselves.
    """
    hits = workspace.materialize(
        LogRun(spark, folder).replayed_hits.select("line_id", "email", "clear_names", "datetime"), "summary-hits")
    nameless = hits.where("clear_names is null").agg(F.count_distinct("line_id").alias("nameless"))
    every = workspace.materialize(
        sessions.session_duration(sessions.aggregate_sessions(hits, dedupe_key="line_id", tasks=sessions.tasks_for(hits))),
        "summary-sessions")
    kept = sessions.filter_sessions(every).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("email").alias("users"),
        F.countDistinct("clear_names").alias("names"),
    )
    named = every.agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("named"))
    return _one_row(nameless, named, kept).select(
        (F.col("nameless") + F.col("named")).alias("rows"), "sessions", "users", "names")


SESSION_SUMMARY_SQL = S.with_chain("""
SELECT (SELECT count(*) FROM bl_clean) AS rows, count(*) AS sessions, count(DISTINCT email) AS users,
       count(DISTINCT clear_names) AS names FROM kept""")


def session_gap_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Kept sessions, requests and seconds for each inactivity threshold of the sweep."""
    run = LogRun(spark, folder)
    all_sessions = sessions.sweep_gaps(run.replayed_hits, SWEEP_GAPS, dedupe_key="line_id", tasks=run.tasks)
    kept = sessions.filter_sessions(sessions.session_duration(all_sessions))
    return kept.groupBy(F.col("gap_seconds").cast("int").alias("gap_seconds")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("requests").alias("requests"),
        F.sum("session_time").alias("session_seconds"),
    )


def _sweep_sql() -> str:
    parts = [S.sessions_of("keyed", str(g), f"sweep_{g}") for g in SWEEP_GAPS]
    selects = " UNION ALL ".join(
        f"SELECT {g} AS gap_seconds, count(*) AS sessions, CAST(sum(requests) AS BIGINT) AS requests, "
        f"sum(session_time) AS session_seconds FROM sweep_{g} WHERE session_time >= 1"
        for g in SWEEP_GAPS)
    return S.with_chain(selects, S.CHAIN + "," + ",".join(parts))


SESSION_GAP_SWEEP_SQL = _sweep_sql()


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """One row of counts from raw lines to kept sessions, with the stored cache.

    Every accepted line is classified once, in one pass over the log: hit or
    quarantined, removed by a noise word or by the blocklist, keyed or not.
    The classification is checkpointed, the counts come from it, and the
    sessions are built from its blocklist-cleaned rows, so the log is read
    twice in all (once more for the distinct line ids).
    """
    workspace.checkpoint_root(spark)
    run = LogRun(spark, folder)
    lines = run.inputs.log.agg(F.countDistinct("line_id").alias("lines"))
    named = enrich.name_destinations(run.parsed, run.cache)
    normalized = clean.normalize_names(named, run.rules, run.keywords, run.depth)
    side = lookup_side(run.inputs.blocklist.select(F.col("name").alias("_b"), F.lit(True).alias("_listed")))
    marked = normalized.join(side, F.col("clear_names") == F.col("_b"), "left")
    hit = F.col("reason").isNull()
    after_keywords = hit & ~run.noisy("clear_names")
    after_blocklist = after_keywords & ~F.coalesce(F.col("_listed"), F.lit(False))
    flags = marked.select(
        "line_id", "email", "clear_names", "datetime", hit.alias("_hit"),
        after_keywords.alias("_kw"), after_blocklist.alias("_bl"),
    )
    flags = workspace.materialize(flags, "funnel-lines")
    counts = flags.agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count(F.when(~F.col("_hit"), 1)).alias("quarantined"),
        F.count(F.when(F.col("_hit"), 1)).alias("hits"),
        F.count(F.when(F.col("_kw"), 1)).alias("after_keywords"),
        F.count(F.when(F.col("_bl"), 1)).alias("after_blocklist"),
        F.count(F.when(F.col("_bl") & F.col("clear_names").isNotNull(), 1)).alias("keyed"),
    )
    all_sessions = workspace.materialize(
        sessions.session_duration(sessions.aggregate_sessions(flags.where("_bl"), tasks=sessions.tasks_for(flags))), "funnel-sessions")
    kept = sessions.filter_sessions(all_sessions)
    return _one_row(
        lines, counts,
        all_sessions.agg(F.count(F.lit(1)).alias("sessions")),
        kept.agg(F.count(F.lit(1)).alias("kept"), F.countDistinct("email").alias("users"),
                 F.countDistinct("clear_names").alias("names")),
    )


STAGE_FUNNEL_SQL = S.with_chain("""
SELECT (SELECT count(*) FROM lines) AS lines, (SELECT count(*) FROM acc) AS accepted,
       (SELECT count(*) FROM quarantine) AS quarantined, (SELECT count(*) FROM hits) AS hits,
       (SELECT count(*) FROM kw_clean) AS after_keywords, (SELECT count(*) FROM bl_clean) AS after_blocklist,
       (SELECT count(*) FROM keyed) AS keyed, (SELECT count(*) FROM all_sessions) AS sessions,
       count(*) AS kept, count(DISTINCT email) AS users, count(DISTINCT clear_names) AS names
FROM kept""")


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned keyed hits, users and destinations per event hour."""
    keyed = LogRun(spark, folder).keyed
    return keyed.groupBy(reports.hour_of("datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("email").alias("users"),
        F.countDistinct("clear_names").alias("destinations"),
    )


HOURLY_TRAFFIC_SQL = S.with_chain("""
SELECT date_trunc('hour', datetime) AS hour, count(*) AS hits, count(DISTINCT email) AS users,
       count(DISTINCT clear_names) AS destinations
FROM keyed GROUP BY 1""")


def approx_heavy_destinations(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Destinations whose share of keyed hits exceeds ``share``, with their hit count.

    Counting per name is a map-side partial aggregation followed by a
    shuffle of one row per name and partition, so the cost is a single scan;
    the counts are exact, which meets any estimate bound. The total comes
    from the same counts as one scalar.
    """
    workspace.checkpoint_root(spark)
    keyed = LogRun(spark, folder).keyed
    counts = workspace.materialize(
        keyed.groupBy("clear_names").agg(F.count(F.lit(1)).alias("hits_estimate")), "name-counts")
    total = counts.agg(F.sum("hits_estimate")).first()[0] or 0
    return counts.where(F.col("hits_estimate") > F.lit(float(share) * total))


APPROX_HEAVY_DESTINATIONS_SQL = S.with_chain("""
SELECT clear_names, count(*) AS hits_estimate FROM keyed GROUP BY clear_names
HAVING count(*) > 0.01 * (SELECT count(*) FROM keyed)""")
