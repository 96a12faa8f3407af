"""A forecast of the proxy's hourly load, tested on the last full week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import from_micros, ntz_micros
from logweave.operators.intervals import US
from logweave.operators.parse import dedupe_replayed_lines
from logweave.sources.workspace import materialize

HOUR_US = 3600 * US
DAY = 24
WEEK = 7 * DAY


def load_forecast(hits: DataFrame) -> DataFrame:
    """``hour, hits, forecast`` for the week before the log's last date and for the week from that date on.

    The last date may be incomplete, so it is forecast as well and ``hits`` is
    null from there on. An hour's forecast is the mean load of its weekday
    times the hour's share of a day's load; single hours of single weekdays
    would be too few to learn from. While no such weekday lies before, the
    mean of all days takes its place. Only hits from before an hour's own week
    count. The log is reduced to one row per hour first.
    """
    lines = dedupe_replayed_lines(hits.select("line_id", F.floor(ntz_micros("datetime") / F.lit(HOUR_US)).alias("at")))
    loads = materialize(lines.groupBy("at").agg(F.count("*").alias("n")), "hourly-loads").where("at is not null")
    span = loads.agg((F.floor(F.min("at") / DAY) * DAY).alias("since"), (F.floor(F.max("at") / DAY) * DAY).alias("today")).first()
    since, today = span["since"] or 0, span["today"] or 0

    def of_day(at):
        return F.pmod(at, F.lit(DAY)).alias("of_day")

    def weekday(at):
        return F.pmod(F.floor(F.col(at) / DAY), F.lit(7)).alias("weekday")

    earlier = loads.withColumn("week", F.explode(F.array(F.lit(today - WEEK), F.lit(today)))).where("at < week")
    by_hour = earlier.groupBy("week", of_day("at")).agg(F.sum("n").alias("in_hour")).withColumn(
        "in_all", F.sum("in_hour").over(Window.partitionBy("week")))
    by_weekday = earlier.groupBy("week", weekday("at")).agg(F.sum("n").alias("in_weekday"))

    hours = hits.sparkSession.range(today - WEEK, today + WEEK).where(F.lit(span["today"] is not None)).withColumnRenamed("id", "hour")
    hours = hours.select("hour", of_day("hour"), weekday("hour"), F.when(F.col("hour") < today, today - WEEK).otherwise(today).alias("week"))
    weeks = F.floor((F.col("hour") - since) / WEEK)
    days = (F.col("week") - since) / DAY
    usual = F.when(weeks > 0, F.coalesce("in_weekday", F.lit(0)) / weeks).when(days > 0, F.col("in_all") / days)
    joined = hours.join(by_hour, ["week", "of_day"], "left").join(by_weekday, ["week", "weekday"], "left").join(
        loads.withColumnRenamed("at", "hour"), "hour", "left")
    return joined.select(
        from_micros(F.col("hour") * HOUR_US).alias("hour"), F.when(F.col("hour") < today, F.coalesce("n", F.lit(0))).alias("hits"),
        F.coalesce(usual * F.col("in_hour") / F.col("in_all"), F.lit(0.0)).alias("forecast"))
