"""Reports over sessions: daily load, user grids, drill-downs and distributions.

Every report is a grouped aggregation with map-side partial aggregation, so
the shuffle carries one row per group and partition, never the sessions of
a group. A session belongs to the calendar day of its ``session_start``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.sessions import SESSION_TIME_COLUMNS

# Lower bounds, in seconds, of the session-length bands; each band runs to the next bound.
LENGTH_BANDS = (1, 5, 15, 60, 300, 1800, 7200)


def distinct_sessions(store: DataFrame) -> DataFrame:
    """Store rows with exact repeats removed (repeated loads are artifacts)."""
    return store.select(*SESSION_TIME_COLUMNS).distinct()


def _day() -> F.Column:
    return F.to_date("session_start")


def daily_load(sessions: DataFrame, with_users: bool = False) -> DataFrame:
    """Sessions, requests and active seconds per start day; days without sessions are absent."""
    aggs = [
        F.count(F.lit(1)).alias("sessions"),
        F.sum("requests").alias("requests"),
        F.sum("session_time").alias("active_seconds"),
    ]
    if with_users:
        aggs.append(F.countDistinct("email").alias("users"))
    return sessions.groupBy(_day().alias("day")).agg(*aggs)


def user_activity_grid(sessions: DataFrame) -> DataFrame:
    """Requests per user and month, one column per day of the month (``d01`` .. ``d31``)."""
    day = _day()
    staged = sessions.select(
        "email", F.date_format(day, "yyyy-MM").alias("month"), F.dayofmonth(day).alias("_dom"), "requests")
    cells = [F.sum(F.when(F.col("_dom") == d, F.col("requests"))).alias(f"d{d:02d}") for d in range(1, 32)]
    return staged.groupBy("email", "month").agg(*cells)


def user_destinations(sessions: DataFrame, users: Sequence[str] | None = None) -> DataFrame:
    """Totals per (user, destination) for the selected users, or for all when ``users`` is None."""
    if users is not None:
        sessions = sessions.where(F.col("email").isin(list(users)))
    return sessions.groupBy("email", "clear_names").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("requests").alias("requests"),
        F.sum("session_time").alias("active_seconds"),
        F.min("session_start").alias("first_start"),
        F.max("session_end").alias("last_end"),
    )


def top_destinations_per_user(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` destinations with the most requests, ties broken by name.

    The filter on ``row_number`` lets Spark insert a partial per-user limit
    before the shuffle, so a user with many destinations sends at most ``k``
    rows per map task.
    """
    pairs = sessions.groupBy("email", "clear_names").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_time").alias("active_seconds"),
    )
    w = Window.partitionBy("email").orderBy(F.col("requests").desc(), F.col("clear_names").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("email", F.col("rank").cast("int"), "clear_names", "requests", "sessions",
                         "active_seconds")


def new_destinations(sessions: DataFrame, store: DataFrame) -> DataFrame:
    """(user, destination) pairs of ``sessions`` that no store row has, with first visit and totals."""
    pairs = sessions.groupBy("email", "clear_names").agg(
        F.min("session_start").alias("first_start"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("requests").alias("requests"),
    )
    seen = store.select("email", "clear_names").distinct()
    # Both sides hold one row per pair before the join, so a busy pair is
    # reduced by partial aggregation instead of landing whole in one task.
    return pairs.join(seen, ["email", "clear_names"], "left_anti")


def session_length_histogram(sessions: DataFrame, bands: Sequence[int] = LENGTH_BANDS) -> DataFrame:
    """Sessions, requests and users per length band; every band appears, empty ones with 0."""
    spark = sessions.sparkSession
    t = F.col("session_time")
    band = F.lit(None).cast("long")
    for lower in bands:
        band = F.when(t >= lower, F.lit(lower).cast("long")).otherwise(band)
    counts = sessions.select(band.alias("lower_seconds"), "requests", "email").where(
        F.col("lower_seconds").isNotNull()
    ).groupBy("lower_seconds").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("requests").alias("requests"),
        F.countDistinct("email").alias("users"),
    )
    all_bands = spark.createDataFrame([(int(b),) for b in bands], "lower_seconds long")
    return all_bands.join(F.broadcast(counts), "lower_seconds", "left").select(
        "lower_seconds",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("users", F.lit(0)).alias("users"),
    )


def user_activity_spans(sessions: DataFrame) -> DataFrame:
    """Per user: first start, last end, active days, destinations and totals."""
    return sessions.groupBy("email").agg(
        F.min("session_start").alias("first_start"),
        F.max("session_end").alias("last_end"),
        F.countDistinct(_day()).alias("active_days"),
        F.countDistinct("clear_names").alias("destinations"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("requests").alias("requests"),
        F.sum("session_time").alias("active_seconds"),
    )


def approx_users_per_destination(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sessions and a HyperLogLog++ estimate of distinct users per destination."""
    return sessions.groupBy("clear_names").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("email", rsd).cast("double").alias("users_estimate"),
    )


def approx_session_time_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per destination: sessions and approximate 50th, 90th and 99th percentile lengths."""
    q = F.percentile_approx("session_time", [0.5, 0.9, 0.99], accuracy)
    out = sessions.groupBy("clear_names").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return out.select("clear_names", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


_TUPLE = ["email", "clear_names", "session_start", "session_end", "requests"]


def reconcile_store_overlap(store: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per day that both cover: store and new session tuples, matched and one-sided counts."""
    s = store.select(*_TUPLE).distinct().withColumn("_in_store", F.lit(True))
    n = sessions.select(*_TUPLE).distinct().withColumn("_in_new", F.lit(True))
    both = s.join(n, _TUPLE, "full_outer")
    per_day = both.groupBy(_day().alias("day")).agg(
        F.count("_in_store").alias("store_sessions"),
        F.count("_in_new").alias("new_sessions"),
        F.count(F.when(F.col("_in_store") & F.col("_in_new"), 1)).alias("matched"),
    )
    covered = per_day.where((F.col("store_sessions") > 0) & (F.col("new_sessions") > 0))
    return covered.select(
        "day", "store_sessions", "new_sessions", "matched",
        (F.col("store_sessions") - F.col("matched")).alias("store_only"),
        (F.col("new_sessions") - F.col("matched")).alias("new_only"),
    )


def hour_of(ts: str) -> F.Column:
    """The zoneless hour that holds ``ts``, independent of the session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def session_concurrency(sessions: DataFrame) -> DataFrame:
    """Per destination and hour: sessions open as the hour begins, sessions started, and the peak.

    A session is open from its start to its end, both included, so sessions
    of different users that touch at one instant count together. The peak is
    the largest number open at one instant of the hour; ``peak_at`` is the
    first instant it is reached. Hours are those any session is open in.

    One pass over the sessions turns each into a +1 event at its start, a -1
    event at its end, and a carried +1 at the start of every later hour it is
    still open in. The events are shuffled once, on (destination, hour); in
    each partition they are summed per instant (all carried events of an hour
    fall on its first instant) and a running sum in time order gives the
    number open. A destination with a large share of the traffic is thus
    spread over as many tasks as it has hours.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    first_hour, last_hour = hour_of("session_start"), hour_of("session_end")

    def event(at_hour, at, order: int, delta: int) -> F.Column:
        return F.struct(at_hour.alias("hour"), at.alias("_at"), F.lit(order).alias("_order"),
                        F.lit(delta).cast("long").alias("_delta"))

    carried = F.transform(
        F.when(last_hour > first_hour, F.sequence(first_hour + hour, last_hour, hour))
        .otherwise(F.array().cast("array<timestamp_ntz>")),
        lambda h: event(h, h, 0, 1))
    edges = F.array(event(first_hour, F.col("session_start"), 1, 1), event(last_hour, F.col("session_end"), 2, -1))
    events = (sessions.select("clear_names", F.inline(F.concat(carried, edges)))
              .repartition("clear_names", "hour")
              .groupBy("clear_names", "hour", "_at", "_order").agg(F.sum("_delta").alias("_delta")))
    w = (Window.partitionBy("clear_names", "hour").orderBy("_at", "_order")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = events.withColumn("_open", F.sum("_delta").over(w))
    per_hour = running.groupBy("clear_names", "hour").agg(
        F.sum(F.when(F.col("_order") == 0, F.col("_delta")).otherwise(F.lit(0).cast("long")))
        .alias("open_at_hour_start"),
        F.sum(F.when(F.col("_order") == 1, F.col("_delta")).otherwise(F.lit(0).cast("long")))
        .alias("sessions_started"),
        F.min(F.struct((-F.col("_open")).alias("neg_open"), F.col("_at").alias("at"))).alias("_peak"),
    )
    return per_hour.select("clear_names", "hour", "open_at_hour_start", "sessions_started",
                           (-F.col("_peak.neg_open")).alias("peak_sessions"), F.col("_peak.at").alias("peak_at"))


def user_first_seen(hits: DataFrame, store: DataFrame) -> DataFrame:
    """Per user label: first day in this log, first day in the store, the earlier one, and if it is new.

    ``new_in_log`` is true when the label's first log day comes before any
    stored session of it. Both sides are reduced to one row per label with
    partial aggregation before they are joined.
    """
    in_log = hits.groupBy("email").agg(F.min(F.to_date("datetime")).alias("first_log_day"))
    in_store = store.groupBy("email").agg(F.min(F.to_date("session_start")).alias("first_store_day"))
    both = in_log.join(in_store, "email", "full_outer")
    log_day, store_day = F.col("first_log_day"), F.col("first_store_day")
    return both.select(
        "email", F.least(log_day, store_day).alias("first_seen"), "first_log_day", "first_store_day",
        (log_day.isNotNull() & (store_day.isNull() | (log_day < store_day))).alias("new_in_log"),
    )
