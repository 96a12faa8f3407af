"""Structured Streaming over the log: ingestion, hourly counts and sessions.

The log arrives as a stream of rows ``line_id, node, received_at, value`` in
arrival order. Every line is tokenized and its event time parsed. Ingestion
carries its watermark on the arrival time, so no line is too late for it; for
windows and sessions the event time (read as UTC) carries it. Each step after that is the
batch operator of the same name, applied to the stream: stream-static
broadcast joins against the cache, suffix rules and blocklist, and built-in
stateful operators for deduplication, hourly windows and gap sessions.

Two rules make the streaming results equal the batch ones:

* **Every line advances event time.** The watermark is taken before lines
  are filtered, so a rejected or quarantined line with a valid time still
  moves it forward. The filter that keeps hits refers to the event time in
  the same predicate, which keeps the optimizer from moving it below the
  watermark.
* **Replays are dropped in state.** Copies of a line share its line id and
  event time, so ``dropDuplicatesWithinWatermark`` on the line id removes
  them however far apart they arrive, as long as it is within the watermark
  delay; the default delay of 3 days exceeds any lateness of the log.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweave.functions.noise import NOISE_WORDS
from logweave.functions.times import ntz_micros
from logweave.operators import clean, enrich, parse
from logweave.operators.sessions import DEFAULT_GAP_SECONDS
from logweave.plans.job import JobInputs

DEFAULT_WATERMARK = "3 days"

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A job that stops after each run opens saved state at once; from a log of changes it would have to put every key in again.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Counting the rows of the state would look up each key once more when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

LOG_SCHEMA = "line_id BIGINT, node STRING, received_at TIMESTAMP, value STRING"


def event_timestamp(datetime: Column | str = "datetime") -> Column:
    """The zoneless event time as a TIMESTAMP with the same wall clock in UTC."""
    return F.timestamp_micros(ntz_micros(datetime))


def timed_lines(lines: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Every line with its parsed fields, ``accepted``, ``reason`` and a watermarked ``event_ts``."""
    tokenized = parse.tokenize_lines(lines.select("line_id", "node", "received_at", "value"))
    fields = parse.parse_fields(tokenized).withColumn("accepted", parse.accepted())
    return fields.withColumn("event_ts", event_timestamp()).withWatermark("event_ts", watermark)


def _kept(condition: Column) -> Column:
    # One predicate that mentions the event time, so it stays above the
    # watermark; kept rows always have an event time.
    return F.when(condition, F.col("event_ts")).isNotNull()


def stream_hits(timed: DataFrame) -> DataFrame:
    """Accepted, well-formed lines as hit rows with node, arrival time and ``event_ts``."""
    good = timed.where(_kept(F.col("accepted") & F.col("reason").isNull()))
    hits = good.select(*parse.HIT_COLUMNS, "node", "received_at", "event_ts")
    return hits.dropDuplicatesWithinWatermark(["line_id"])


def arrived_lines(lines: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Accepted lines with their parsed fields and ``reason``, watermarked by arrival.

    Ingestion keeps every line whatever its date: lines come in arrival order,
    so a late, far-future or undated line is never behind this watermark.
    """
    tokenized = parse.tokenize_lines(lines.select("line_id", "node", "received_at", "value"))
    return parse.parse_fields(parse.accepted_lines(tokenized)).withWatermark("received_at", watermark)


def ingested_hits(arrived: DataFrame) -> DataFrame:
    """Well-formed lines as hit rows with node and arrival time, one per line id."""
    hits = arrived.where(F.col("reason").isNull()).select(*parse.HIT_COLUMNS, "node", "received_at")
    return hits.dropDuplicatesWithinWatermark(["line_id"])


def ingested_quarantine(arrived: DataFrame) -> DataFrame:
    """Accepted lines that cannot be parsed, with their reason, one per line id."""
    bad = arrived.where(F.col("reason").isNotNull()).select("line_id", "node", "received_at", "value", "reason")
    return bad.dropDuplicatesWithinWatermark(["line_id"])


def ingested_lines(arrived: DataFrame) -> DataFrame:
    """Hits and quarantined lines in one pass over the log, one per line id, told apart by ``outcome``.

    ``outcome`` is 'hit' or 'quarantined'; ``value`` and ``reason`` are NULL for
    hits. Written by ``outcome``, each kind has a folder of its own, and a
    batch's rows appear in both at once.
    """
    bad = F.col("reason").isNotNull()
    lines = arrived.select(
        *parse.HIT_COLUMNS, "node", "received_at", F.when(bad, F.col("value")).alias("value"), "reason",
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("hit")).alias("outcome"))
    return lines.dropDuplicatesWithinWatermark(["line_id"])


def clean_stream(hits: DataFrame, inputs: JobInputs, keywords: Iterable[str] = NOISE_WORDS) -> DataFrame:
    """Name, normalize and clean streamed hits against the static dimensions; NULL names dropped."""
    keywords = tuple(keywords)
    named = enrich.name_destinations(hits, inputs.cache)
    normalized = clean.normalize_names(named, inputs.rules, keywords)
    kept = clean.drop_blocklisted(clean.drop_keyword_noise(normalized, keywords), inputs.blocklist)
    return kept.where(F.col("clear_names").isNotNull())


def hourly_counts(cleaned: DataFrame) -> DataFrame:
    """Hits and distinct users per one-hour event window, emitted when the window closes.

    Hits are counted per user first and the users of an hour when it closes,
    so the state holds one small row for each hour and user.
    """
    by_user = cleaned.groupBy(F.window("event_ts", "1 hour").alias("user_hour"), "email").agg(F.count(F.lit(1)).alias("hits"))
    windowed = by_user.groupBy(F.window(F.window_time("user_hour"), "1 hour").alias("w")).agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("users"))
    return windowed.select(
        F.timestamp_add("HOUR", F.floor(F.unix_seconds("w.start") / 3600).cast("int"),
                        F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))).alias("hour"),
        "hits", "users",
    )


def gap_sessions(cleaned: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS,
                 min_seconds: float = 1.0) -> DataFrame:
    """Sessions per (email, clear_names) as event-time gap windows, emitted when they close.

    ``session_start`` and ``session_end`` are the first and last hit, not the
    window bounds; sessions shorter than ``min_seconds`` are dropped.
    """
    gap = f"{int(round(gap_seconds * 1_000_000))} microseconds"
    grouped = cleaned.groupBy("email", "clear_names", F.session_window("event_ts", gap)).agg(
        F.min("datetime").alias("session_start"),
        F.max("datetime").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
    )
    timed = grouped.select(
        "email", "clear_names", "session_start", "session_end", "requests",
        (F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / 1e6)
        .alias("session_time"),
    )
    return timed.where(F.col("session_time") >= min_seconds)


def to_files(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
             by: Sequence[str] = ()) -> DataStreamWriter:
    """A Parquet file sink, partitioned by the ``by`` columns: exactly once across restarts, through its checkpoint."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    return writer.partitionBy(*by) if by else writer


def start_available(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start processing everything available now; progress stays in the checkpoint.

    A new query deals its state to as many tasks as there are cores, because
    each batch opens and saves the state of every task, however little it
    holds. State lies on disk, so it may outgrow the memory of the executors.
    The query takes both settings over when it starts; a resumed one keeps the
    number of tasks that it began with.
    """
    settings = {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism), **STATE_ON_DISK}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_available(*writers: DataStreamWriter) -> None:
    """Process everything available now with all ``writers`` side by side, then stop."""
    spark = SparkSession.active()
    queries = [start_available(writer, spark) for writer in writers]
    for query in queries:
        query.awaitTermination()
