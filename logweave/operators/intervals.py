"""Joining stretches of time that overlap or lie close together, and counting how many are open at once.

Both work in two steps, so that no key's rows meet in one task: first within
(key, time bucket), then over the few stretches that are left of each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.sessions import DEFAULT_BUCKET_SECONDS

US = 1_000_000
# Width of the time buckets in which open stretches are counted.
COUNT_BUCKET_SECONDS = 1800


def _joined(rows: DataFrame, keys: Sequence[str], gap_us: int, totals: Sequence[str]) -> DataFrame:
    """One row per unbroken stretch of each key."""
    order = Window.partitionBy(*keys).orderBy("first_us", "last_us")
    latest = F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_us") - latest > gap_us, F.lit(False)).cast("long")
    runs = rows.withColumn("_starts", starts).withColumn(
        "_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), *[F.sum(t).alias(t) for t in totals]).drop("_run")


def join_stretches(rows: DataFrame, keys: Sequence[str], gap_seconds: float = 0, totals: Sequence[str] = (),
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Stretches ``first_us`` to ``last_us`` of each key, joined where they overlap or lie at most the gap apart.

    ``totals`` are summed over the rows of a joined stretch. After the first
    step the stretches that start in one bucket lie more than the gap apart,
    so the second one sees a number that the key's time span bounds, however
    many rows it has.
    """
    gap_us = int(round(gap_seconds * US))
    bucketed = rows.select(*keys, "first_us", "last_us", *totals,
                           F.floor(F.col("first_us") / F.lit(bucket_seconds * US)).alias("_bucket"))
    pieces = _joined(bucketed, [*keys, "_bucket"], gap_us, totals).drop("_bucket")
    return _joined(pieces, keys, gap_us, totals)


def peak_open(rows: DataFrame, keys: Sequence[str], bucket_seconds: int = COUNT_BUCKET_SECONDS) -> DataFrame:
    """Per key, ``peak``: the most stretches open at one instant, both ends included, and ``peak_us``, its first instant.

    Each stretch is cut at the time buckets it crosses and every bucket is
    counted by itself. A peak is first reached where a stretch begins, and
    never by the parts that go on from an earlier bucket: all of those were
    open there already.
    """
    width = F.lit(bucket_seconds * US)
    bucket = F.explode(F.sequence(F.floor(F.col("first_us") / width), F.floor(F.col("last_us") / width)))
    parts = rows.select(*keys, "first_us", "last_us", bucket.alias("_bucket"))
    begins = F.col("first_us") >= F.col("_bucket") * width
    steps = parts.select(*keys, "_bucket", F.explode(F.array(
        F.struct(F.greatest("first_us", F.col("_bucket") * width).alias("us"), F.lit(1).alias("step"), begins.alias("begins")),
        # One microsecond later, as a stretch is open at its last instant.
        F.struct((F.col("last_us") + 1).alias("us"), F.lit(-1).alias("step"), F.lit(False).alias("begins")))).alias("e"))
    counted = (steps.groupBy(*keys, "_bucket", "e.us")
               .agg(F.sum("e.step").alias("step"), F.max("e.begins").alias("begins"))
               .withColumn("open", F.sum("step").over(
                   Window.partitionBy(*keys, "_bucket").orderBy("us").rowsBetween(Window.unboundedPreceding, 0))))
    best = F.max(F.struct("open", (-F.col("us")).alias("before"))).alias("best")
    return counted.where("begins").groupBy(*keys).agg(best).select(
        *keys, F.col("best.open").alias("peak"), (-F.col("best.before")).alias("peak_us"))
