"""Sessions: per-user, per-destination runs of hits with no gap over a threshold.

A session key is ``(email, clear_names)``. Within a key, hits are ordered by
``datetime``; a new session starts where the gap to the previous distinct
time is strictly greater than ``gap_seconds`` (15 by default). ``session_id``
counts the starts before a hit, from 0 per key, so hits at one time share an
id. Sessions are summarized by first hit, last hit and hit count, and sessions
shorter than one second are dropped afterwards, which leaves holes in the ids.

Hot keys are never gathered into one task. Hits are shuffled once, on the key
*and* a time bucket (``bucket_seconds``); inside a (key, bucket) partition a
window finds the breaks and cuts the hits into *pieces*, maximal runs with no
inner gap over the threshold, each reduced to its first time, last time and
hit count. A piece never spans buckets, and a bucket of ``bucket_seconds``
holds at most ``bucket_seconds / gap_seconds + 1`` pieces, so the pieces of a
key are bounded by its time span, not by its number of hits. A second, small
window over the pieces of each key then decides which pieces start a session
(the gap to the previous piece exceeds the threshold) and numbers them with a
running count, and pieces are merged into sessions. Replayed copies of a line
share a key and bucket, so they are removed in the same partition.

The shuffles of hits and pieces have ``tasks`` partitions where the caller
gives a number (see :func:`tasks_for`), so a task holds about the same number
of hits however long the log is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import ntz_micros, seconds_between
from logweave.sources.workspace import materialize

KEYS = ("email", "clear_names")
DEFAULT_GAP_SECONDS = 15
# Width of the time buckets that split a key's hits across tasks.
DEFAULT_BUCKET_SECONDS = 300

SESSION_COLUMNS = ("email", "clear_names", "session_id", "session_start", "session_end", "requests")
SESSION_TIME_COLUMNS = SESSION_COLUMNS + ("session_time",)

# Rows of the log for each task that sessionizes its hits.
ROWS_PER_TASK = 250_000

_US = 1_000_000


def tasks_for(log: DataFrame) -> int:
    """Tasks to sessionize the hits of ``log`` with: enough for all cores, and more as the log grows.

    The rows of a Parquet table are counted from its file footers.
    """
    return max(log.sparkSession.sparkContext.defaultParallelism, -(-log.count() // ROWS_PER_TASK))


def session_input(hits: DataFrame) -> DataFrame:
    """Project cleaned hits to the columns sessionization needs."""
    return hits.select("line_id", "datetime", "email", "src_ip", "src_port", "protocol",
                       "clear_names", "domain", "port")


def keyed_hits(hits: DataFrame) -> DataFrame:
    """Hits with a destination name; a NULL name cannot key a session."""
    return hits.where(F.col("clear_names").isNotNull() & F.col("datetime").isNotNull())


def _gap_us(gap_seconds: float | Column) -> Column:
    """The gap threshold in whole microseconds, as a column."""
    if isinstance(gap_seconds, Column):
        return F.round(gap_seconds * F.lit(_US)).cast("long")
    return F.lit(int(round(gap_seconds * _US)))


def _bucketed(hits: DataFrame, bucket_seconds: int, dedupe_key: str | None,
              keys: Sequence[str] = KEYS, carry: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    t = ntz_micros("datetime")
    cols = (["line_id"] if dedupe_key else []) + [*keys, "datetime", *carry]
    timed = (
        hits.select(*dict.fromkeys(cols))
        .withColumn("_t", t)
        .withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_seconds * _US)).cast("long"))
    )
    staged = timed.repartition(*([tasks] if tasks else []), *keys, "_bucket")
    if dedupe_key:
        # Copies of a line have the same key and bucket, so this needs no
        # further shuffle.
        staged = staged.dropDuplicates([*keys, "_bucket", dedupe_key])
    return staged


def _local(staged: DataFrame, gap_seconds: float | Column, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per (key, bucket): the previous time, a local break flag and a local piece index."""
    w = Window.partitionBy(*keys, "_bucket").orderBy("_t")
    prev = F.lag("_t").over(w)
    out = staged.withColumn("_prev", prev)
    brk = F.coalesce((F.col("_t") - F.col("_prev")) > _gap_us(gap_seconds), F.lit(False))
    out = out.withColumn("_brk", brk.cast("long"))
    # The default frame with an ordering is RANGE ... CURRENT ROW, so tied
    # times share the running count.
    return out.withColumn("_piece", F.sum("_brk").over(w))


def _pieces(local: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return local.groupBy(*keys, "_bucket", "_piece").agg(
        F.min("_t").alias("_p_first"),
        F.max("_t").alias("_p_last"),
        F.min("datetime").alias("_p_start"),
        F.max("datetime").alias("_p_end"),
        F.count(F.lit(1)).alias("_p_n"),
    )


def _piece_ids(pieces: DataFrame, gap_seconds: float | Column, keys: Sequence[str] = KEYS,
               tasks: int | None = None) -> DataFrame:
    """Pieces with ``session_id`` and ``_prev_last``, the last time of the key's previous piece.

    Pieces of one key never overlap, so ordering by first time is total.
    """
    w = Window.partitionBy(*keys).orderBy("_p_first")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_last = F.lag("_p_last").over(w)
    dealt = pieces.repartition(tasks, *keys) if tasks else pieces
    with_prev = dealt.withColumn("_prev_last", prev_last)
    brk = F.coalesce((F.col("_p_first") - F.col("_prev_last")) > _gap_us(gap_seconds), F.lit(False))
    return with_prev.withColumn("session_id", F.sum(brk.cast("long")).over(running))


def tagged_hits(hits: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS, dedupe_key: str | None = None,
                tasks: int | None = None) -> DataFrame:
    """Keyed hits with ``time_diff``, ``new_session`` and ``session_id``.

    ``time_diff`` is the seconds since the key's previous hit (NULL for its
    first); with tied times one hit gets the gap and the others 0. The
    per-hit rows are written once, because they are read twice: once to
    number the pieces and once to carry the numbers back to the hits.
    """
    staged = _bucketed(keyed_hits(hits), bucket_seconds, dedupe_key, tasks=tasks)
    local = materialize(_local(staged, gap_seconds), "tagged-hits")
    ids = _piece_ids(_pieces(local), gap_seconds, tasks=tasks).select(*KEYS, "_bucket", "_piece", "_prev_last", "session_id")
    joined = local.join(ids, [*KEYS, "_bucket", "_piece"], "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    time_diff = (F.col("_t") - prev) / F.lit(float(_US))
    new_session = F.coalesce((F.col("_t") - prev) > _gap_us(gap_seconds), F.lit(False))
    return joined.select(
        *KEYS, "datetime",
        time_diff.alias("time_diff"),
        new_session.alias("new_session"),
        "session_id",
    )


def hit_gaps(hits: DataFrame, **kw) -> DataFrame:
    """Keyed hits with the seconds since the previous hit of the same key."""
    return tagged_hits(hits, **kw).select(*KEYS, "datetime", "time_diff")


def session_breaks(hits: DataFrame, **kw) -> DataFrame:
    """Keyed hits with ``new_session``: the gap exceeds the threshold."""
    return tagged_hits(hits, **kw).select(*KEYS, "datetime", "time_diff", "new_session")


def session_ids(hits: DataFrame, **kw) -> DataFrame:
    """Keyed hits with their ``session_id``."""
    return tagged_hits(hits, **kw).select(*KEYS, "datetime", "session_id")


def aggregate_sessions(hits: DataFrame, gap_seconds: float | Column = DEFAULT_GAP_SECONDS,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS, dedupe_key: str | None = None,
                       keys: Sequence[str] = KEYS, tasks: int | None = None) -> DataFrame:
    """Every session of the keyed hits: first hit, last hit and hit count.

    Short sessions are included. Pass ``dedupe_key='line_id'`` to remove
    replayed copies of a line inside the session shuffle. ``keys`` may add
    columns in front of the user and destination, and ``gap_seconds`` may be
    a column.
    """
    keys = tuple(keys)
    staged = _bucketed(keyed_hits(hits), bucket_seconds, dedupe_key, keys, tasks=tasks)
    return _merged(_pieces(_local(staged, gap_seconds, keys), keys), gap_seconds, keys, tasks)


def sweep_gaps(hits: DataFrame, gaps: Sequence[int], bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               dedupe_key: str | None = None, tasks: int | None = None) -> DataFrame:
    """The sessions for each of several inactivity thresholds, told apart by ``gap_seconds``.

    Hits are shuffled once and cut into pieces at the smallest threshold. Only
    these pieces are repeated for every threshold, which joins them again.
    """
    pieces = _pieces(_local(_bucketed(keyed_hits(hits), bucket_seconds, dedupe_key, tasks=tasks), min(gaps)))
    swept = pieces.withColumn("gap_seconds", F.explode(F.array(*[F.lit(g) for g in gaps])))
    return _merged(swept, F.col("gap_seconds"), ("gap_seconds", *KEYS), tasks and tasks * len(gaps))


def _merged(pieces: DataFrame, gap_seconds: float | Column, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Sessions put together from the pieces of each key."""
    return _piece_ids(pieces, gap_seconds, keys, tasks).groupBy(*keys, "session_id").agg(
        F.min("_p_start").alias("session_start"),
        F.max("_p_end").alias("session_end"),
        F.sum("_p_n").alias("requests"),
    )


def session_duration(sessions: DataFrame) -> DataFrame:
    """Add ``session_time``: end minus start in seconds, exact to the microsecond."""
    return sessions.withColumn("session_time", seconds_between("session_start", "session_end"))


def filter_sessions(sessions: DataFrame, min_seconds: float = 1.0, min_requests: int = 1) -> DataFrame:
    """Keep sessions of at least ``min_seconds`` with at least ``min_requests`` hits."""
    return sessions.where((F.col("session_time") >= F.lit(float(min_seconds)))
                          & (F.col("requests") >= F.lit(min_requests)))


def sessionize(hits: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS, min_seconds: float = 1.0,
               min_requests: int = 1, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               dedupe_key: str | None = None, tasks: int | None = None) -> DataFrame:
    """Kept sessions of cleaned hits, in the seven session columns."""
    sessions = session_duration(aggregate_sessions(hits, gap_seconds, bucket_seconds, dedupe_key, tasks=tasks))
    return filter_sessions(sessions, min_seconds, min_requests).select(*SESSION_TIME_COLUMNS)
