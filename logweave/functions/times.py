"""Event-time parsing and microsecond arithmetic on zoneless timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import as_column

# 'YYYY/MM/DD' with ASCII digits only.
DATE_PATTERN = "^[0-9]{4}/[0-9]{2}/[0-9]{2}\\z"

# 'HH:MM:SS' with hours 00-23, optionally followed by a fraction of 1-6 digits.
TIME_PATTERN = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,6})?\\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def event_time(date: Column | str, time: Column | str) -> Column:
    """Combine a log date and time into a zoneless timestamp.

    The shape of both parts is checked first, because the cast alone would
    accept single-digit months or days. The cast then rejects impossible
    calendar dates such as February 30 and gives NULL. No time zone is
    applied, so wall-clock times in daylight-saving gaps are kept as written.
    """
    d, t = as_column(date), as_column(time)
    text = F.concat(F.translate(d, "/", "-"), F.lit(" "), t)
    return F.when(
        d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), as_column(col))


def utc_micros(col: Column | str) -> Column:
    """Microseconds since the Unix epoch of a zoned (UTC-based) timestamp."""
    return F.unix_micros(as_column(col))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in seconds, exact to the microsecond, as a double."""
    return F.timestamp_diff("MICROSECOND", as_column(start), as_column(end)) / F.lit(1_000_000.0)


def from_micros(col: Column | str) -> Column:
    """The zoneless timestamp of microseconds since 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", as_column(col), _epoch())
