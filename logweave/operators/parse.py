"""From raw log lines to hits.

A full proxy log line has 11 white-space-separated tokens::

    0      1      2    3           4        5                     6     7  8      9      10
    <date> <time> from <ip>:<port> accepted <proto>:<host>:<port> [<in> >> <out>] email: <user>

A line counts as accepted when it has at least 9 tokens and one of them is
exactly ``accepted``. Endpoints are split at every colon, so an IPv6
destination such as ``[2001:db8::1]`` yields host ``[2001``. The user is the
last token, whatever it is: a line without a user part yields the route tag.
Accepted lines whose endpoints or time cannot be parsed are not dropped
silently; they are returned by :func:`quarantine_lines` with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import words
from logweave.functions.times import event_time

HIT_FIELDS = ("date", "time", "src_ip", "src_port", "protocol", "domain", "port", "email")
HIT_COLUMNS = ("line_id",) + HIT_FIELDS + ("datetime",)

MIN_TOKENS = 9


def dedupe_replayed_lines(log: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per line id: collector replays of a line are identical copies."""
    return log.dropDuplicates([key])


def tokenize_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``tokens``: the white-space-separated words of each line.

    The array is produced by a one-row generator, so filters on the tokens
    refer to the computed array instead of re-running the regex each time
    the optimizer copies the expression into a predicate.
    """
    cols = [F.col(c) for c in lines.columns]
    row = F.struct(*cols, words(value).alias("tokens"))
    return lines.select(F.inline(F.array(row)))


def accepted(tokens: Column | str = "tokens") -> Column:
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return (F.size(t) >= MIN_TOKENS) & F.array_contains(t, "accepted")


def accepted_lines(tokenized: DataFrame) -> DataFrame:
    """Keep lines with at least 9 tokens, one of which is exactly 'accepted'."""
    return tokenized.where(accepted())


def _parts(tokens: Column, index: int) -> Column:
    return F.split(F.get(tokens, index), ":", -1)


def parse_fields(tokenized: DataFrame) -> DataFrame:
    """Add the eight hit fields, ``datetime`` and ``reason`` to accepted tokenized lines.

    ``reason`` is NULL for a good line, 'endpoint' when the source has no
    colon or the destination fewer than two, else 'time' when the date and
    time do not form a valid event time.
    """
    t = F.col("tokens")
    src, dst = _parts(t, 3), _parts(t, 5)
    fields = {
        "date": F.get(t, 0),
        "time": F.get(t, 1),
        "src_ip": F.get(src, 0),
        "src_port": F.get(src, 1),
        "protocol": F.get(dst, 0),
        "domain": F.get(dst, 1),
        "port": F.get(dst, 2),
        "email": F.try_element_at(t, F.lit(-1)),
    }
    out = tokenized.select("*", *[c.alias(n) for n, c in fields.items()])
    out = out.withColumn("datetime", event_time("date", "time"))
    bad_endpoint = (F.size(src) < 2) | (F.size(dst) < 3)
    reason = F.when(bad_endpoint, F.lit("endpoint")).when(F.col("datetime").isNull(), F.lit("time"))
    return out.withColumn("reason", reason)


def parse_log(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokenize, keep accepted lines and parse them, carrying ``keep`` columns along.

    The result has ``line_id``, ``value``, the hit columns, ``reason`` and
    the extra columns; replays are not removed here.
    """
    base = log.select("line_id", "value", *keep)
    parsed = parse_fields(accepted_lines(tokenize_lines(base)))
    return parsed.drop("tokens")


def good_hits(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The parsed lines that have no quarantine reason, as hit rows."""
    return parsed.where(F.col("reason").isNull()).select(*HIT_COLUMNS, *extra)


def quarantined(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The parsed lines that failed, with their value and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "value", "reason", *extra)
