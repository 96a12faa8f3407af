"""Advertising, tracking and sync words that mark background traffic."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import as_column

# The noise words, matched as case-insensitive substrings of a destination
# name. Longer variants such as "usersync" or "doubleclick" are covered by
# the shorter words they contain.
NOISE_WORDS = (
    "adserver", "adservice", "adsystem", "adtech", "bid", "click", "cpm",
    "criteo", "dsp", "impression", "openx", "pixel", "rtb", "rubicon", "ssp",
    "sync", "track",
)


def noise_pattern(keywords: Iterable[str] = NOISE_WORDS) -> str | None:
    """A case-insensitive alternation of the escaped keywords, or None if empty."""
    escaped = [re.escape(k) for k in keywords if k]
    if not escaped:
        return None
    return "(?iu)(" + "|".join(escaped) + ")"


def is_noisy(col: Column | str, keywords: Iterable[str] = NOISE_WORDS) -> Column:
    """True when the value contains a keyword, ignoring case; false for NULL."""
    pattern = noise_pattern(keywords)
    if pattern is None:
        return F.lit(False)
    return F.coalesce(as_column(col).rlike(pattern), F.lit(False))
