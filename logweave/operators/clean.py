"""Normalizing destination names and removing background noise.

Hosts that are neither IP literals nor noisy are reduced to their registrable
domain. Noise is then removed twice: hits whose final name contains a noise
word, and hits whose final name is listed in the blocklist. Names are matched
exactly and case-sensitively against the blocklist, after normalization, so
a listed IP only matches while it stays unresolved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.net import is_ipv4
from logweave.functions.noise import NOISE_WORDS, is_noisy
from logweave.operators.domains import with_registrable
from logweave.operators.lookup import DEFAULT_BROADCAST_ROWS, lookup_side


def flag_noise(hits: DataFrame, column: str = "domain", keywords: Iterable[str] = NOISE_WORDS) -> DataFrame:
    """One row per distinct destination with ``is_noise``."""
    return hits.select(column).distinct().select(column, is_noisy(column, keywords).alias("is_noise"))


def normalize_names(named: DataFrame, rules: DataFrame, keywords: Iterable[str] = NOISE_WORDS,
                    depth: int | None = None) -> DataFrame:
    """Replace ``clear_names`` by its registrable domain for ordinary hosts.

    A destination that is an IP literal or contains a noise word keeps its
    name: a cached organization, an unresolved IP or a noisy host left whole.
    The registrable domain may be NULL (no public suffix, or nothing before it).

    The name comes from a one-row generator, so later filters on it read the
    value instead of repeating its expressions. Repeated, they make the
    generated method longer than the JVM compiles, which then interprets it.
    """
    keywords = tuple(keywords)
    ordinary = ~is_ipv4("domain") & ~is_noisy("domain", keywords)
    cols = named.columns
    with_reg = with_registrable(named, "clear_names", rules, out="_registrable", depth=depth)
    name = F.when(ordinary, F.col("_registrable")).otherwise(F.col("clear_names"))
    return with_reg.select(*[F.explode(F.array(name)).alias(c) if c == "clear_names" else F.col(c) for c in cols])


def drop_keyword_noise(hits: DataFrame, keywords: Iterable[str] = NOISE_WORDS) -> DataFrame:
    """Drop hits whose ``clear_names`` contains a noise word; NULL names stay."""
    return hits.where(~is_noisy("clear_names", keywords))


def drop_blocklisted(hits: DataFrame, blocklist: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Drop hits whose ``clear_names`` equals a blocklist name; NULL names stay."""
    names = lookup_side(blocklist.select(F.col("name").alias("_blocked")).distinct(), max_broadcast_rows)
    return hits.join(names, hits["clear_names"] == names["_blocked"], "left_anti")
