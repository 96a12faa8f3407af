"""Sessions kept up to date run by run, carrying every session of every key as state.

Each run reads only the lines that arrived since the last run plus the part
of the state that they can change. The state holds every session so far,
short ones included, in parts by the day a session starts and a bucket of its
key. A late hit can only extend a session or join neighbouring ones, never
split one, so a run

1. cleans its new lines into keyed hits, with replays of a line removed
   (copies of a line arrive together, in the same run);
2. cuts those hits into pieces per key and time bucket, exactly as the batch
   job does, so a hot key's new hits are reduced in many tasks;
3. reads the state's parts whose sessions reach within the gap of a piece of
   their bucket, and joins sessions and pieces that lie at most the gap apart;
4. writes those parts anew and commits them under the run's label, in one
   step (see :mod:`logweave.sources.versions`). All other parts keep their
   files.

A run that dies before its commit has changed nothing and is simply repeated;
a run whose label is already committed does nothing.

The kept sessions are the state's sessions of at least ``min_seconds``;
``session_id`` is the position of a session among all sessions of its key,
because every session after the first starts with a break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.times import from_micros
from logweave.operators import clean, enrich, parse, sessions
from logweave.operators.intervals import US, join_stretches
from logweave.operators.sessions import DEFAULT_BUCKET_SECONDS, DEFAULT_GAP_SECONDS, KEYS
from logweave.plans.job import JobInputs
from logweave.sources.versions import Version, VersionedTable
from logweave.sources.workspace import materialize

STATE = "email STRING, clear_names STRING, first_us BIGINT, last_us BIGINT, requests BIGINT"
DAY_US = 86_400 * US
# Parts of the state for each day; more keep a run's rewriting smaller where few users are active.
KEY_BUCKETS = 8


def session_state(spark: SparkSession, root: str) -> VersionedTable:
    """The state at ``root``."""
    return VersionedTable(spark, root, STATE)


def keyed_hits_of(lines: DataFrame, inputs: JobInputs) -> DataFrame:
    """Keyed, cleaned hits of a batch of log lines, with the stored cache as it is."""
    raw = parse.good_hits(parse.parse_log(lines))
    named = enrich.name_destinations(raw, inputs.cache)
    cleaned = clean.drop_keyword_noise(clean.normalize_names(named, inputs.rules))
    return sessions.keyed_hits(clean.drop_blocklisted(cleaned, inputs.blocklist))


def new_pieces(hits: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The new hits cut into pieces per key and time bucket, in the state's columns."""
    staged = sessions._bucketed(hits, bucket_seconds, "line_id")
    pieces = sessions._pieces(sessions._local(staged, gap_seconds))
    return pieces.select(*KEYS, F.col("_p_first").alias("first_us"), F.col("_p_last").alias("last_us"),
                         F.col("_p_n").alias("requests"))


def _placed(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows with the part of the state they belong to."""
    return rows.withColumn("day", F.floor(F.col("first_us") / DAY_US)).withColumn("bucket", F.pmod(F.xxhash64(*KEYS), F.lit(buckets)))


def _touched(pieces: DataFrame, state: Version, gap_seconds: float) -> list[str]:
    """The state's parts that new pieces belong to, or whose sessions may lie within the gap of one.

    The driver gets one row for each bucket and day with new pieces, and
    compares it with the time each part reaches to.
    """
    gap_us = int(round(gap_seconds * US))
    spans = pieces.groupBy("day", "bucket").agg(F.min("first_us").alias("first"), F.max("last_us").alias("last")).collect()
    touched = []
    for name in state.parts:
        day, bucket = (int(value.split("=")[1]) for value in name.split("/"))
        near = [s for s in spans if s["bucket"] == bucket and s["last"] + gap_us >= day * DAY_US]
        if any(s["day"] == day or s["first"] - gap_us <= state.counters[name] for s in near):
            touched.append(name)
    return touched


def run_increment(lines: DataFrame, inputs: JobInputs, table: VersionedTable, label: str,
                  gap_seconds: float = DEFAULT_GAP_SECONDS, buckets: int = KEY_BUCKETS) -> Version:
    """Apply one run's new lines to the state; returns its version with ``label``.

    ``buckets`` must stay the same for all runs over one state.
    """
    done = table.version(label)
    if done is not None:
        return done
    last = table.version() or Version()
    pieces = materialize(_placed(new_pieces(keyed_hits_of(lines, inputs), gap_seconds), buckets), "new-pieces")
    touched = _touched(pieces, last, gap_seconds)
    both = table.read(touched, last).unionByName(pieces.drop("day", "bucket"))
    parts = table.write(_placed(join_stretches(both, KEYS, gap_seconds, ["requests"]), buckets), ("day", "bucket"))
    written = _placed(table.read(version=Version(parts=parts)), buckets)
    reach = {f"day={r['day']}/bucket={r['bucket']}": r["last"]
             for r in written.groupBy("day", "bucket").agg(F.max("last_us").alias("last")).collect()}
    return table.commit(parts, reach, label, removed=touched, last=last)


def kept_sessions(state: DataFrame, min_seconds: float = 1.0) -> DataFrame:
    """Sessions of the state with their ids and lengths, those under ``min_seconds`` dropped."""
    w = Window.partitionBy(*KEYS).orderBy("first_us")
    numbered = state.select(
        *KEYS, (F.row_number().over(w) - 1).cast("long").alias("session_id"), from_micros("first_us").alias("session_start"),
        from_micros("last_us").alias("session_end"), "requests")
    return sessions.filter_sessions(sessions.session_duration(numbered), min_seconds).select(*sessions.SESSION_TIME_COLUMNS)
