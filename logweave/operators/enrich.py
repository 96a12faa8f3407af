"""Naming IP destinations by organization through a cache and a lookup table.

Only destinations that are IPv4 literals are resolved. Successful answers are
added to the cache and never change afterwards; failed lookups are not
remembered, so they are tried again on the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.net import is_ipv4
from logweave.functions.orgs import clean_org_name
from logweave.operators.lookup import DEFAULT_BROADCAST_ROWS, lookup_side


def classify_ip(hits: DataFrame, column: str = "domain") -> DataFrame:
    """One row per distinct destination with ``is_ip``."""
    return hits.select(column).distinct().select(column, is_ipv4(column).alias("is_ip"))


def destination_ips(hits: DataFrame, column: str = "domain") -> DataFrame:
    """Distinct destinations that are IPv4 literals, as ``ip``."""
    return hits.where(is_ipv4(column)).select(F.col(column).alias("ip")).distinct()


def uncached_ips(ips: DataFrame, cache: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Destination IPs that are not keys of the cache."""
    keys = lookup_side(cache.select("ip"), max_broadcast_rows)
    return ips.join(keys, "ip", "left_anti")


def clean_lookup(lookup: DataFrame) -> DataFrame:
    """Lookup answers reduced to organization names; failed answers give NULL."""
    return lookup.select("ip", clean_org_name("raw_org").alias("org"))


def resolve_orgs(uncached: DataFrame, lookup: DataFrame) -> DataFrame:
    """Organization names of uncached IPs; IPs without a usable answer are dropped."""
    answers = clean_lookup(lookup).where(F.col("org").isNotNull())
    return uncached.join(answers, "ip", "inner").select("ip", "org")


def merge_ip_cache(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The cache plus newly resolved entries; stored entries are kept as they are.

    ``resolved`` comes from uncached IPs, so the two inputs are disjoint.
    """
    return cache.select("ip", "org").unionByName(resolved.select("ip", "org"))


def refresh_cache(hits: DataFrame, cache: DataFrame, lookup: DataFrame,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Return ``(refreshed_cache, uncached_ips)`` for the destinations of ``hits``."""
    uncached = uncached_ips(destination_ips(hits), cache, max_broadcast_rows)
    return merge_ip_cache(cache, resolve_orgs(uncached, lookup)), uncached


def name_destinations(hits: DataFrame, cache: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``clear_names``: the cached organization of ``domain``, else ``domain`` itself.

    The match is exact and applies to every destination, IP or not. The
    cache must hold one row per ip, which its JSON form guarantees.
    """
    side = lookup_side(cache.select(F.col("ip").alias("_cache_ip"), F.col("org").alias("_cache_org")),
                       max_broadcast_rows)
    joined = hits.join(side, hits["domain"] == side["_cache_ip"], "left")
    return joined.withColumn("clear_names", F.coalesce("_cache_org", "domain")).drop("_cache_ip", "_cache_org")


def lookup_drift(cache: DataFrame, lookup: DataFrame, hits: DataFrame,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Cached entries whose current lookup answer names another organization, with their traffic.

    Cached names never change, so this is the review list for them: one row
    per cached IP and differing answer, with the hits and users of this log
    that the cached name applies to. Failed answers are not drift. The hits
    are first cut to the drifted IPs (broadcast when that list is proven
    small) and then counted with partial aggregation. Hits count distinct
    ``line_id`` values, so replayed copies of a line count once and ``hits``
    may include them: only the drifted IPs' hits are ever shuffled.
    """
    answers = clean_lookup(lookup).where(F.col("org").isNotNull()).select("ip", F.col("org").alias("lookup_org"))
    drift = (cache.select("ip", F.col("org").alias("cached_org")).join(answers.distinct(), "ip", "inner")
             .where(~F.col("cached_org").eqNullSafe(F.col("lookup_org"))))
    ips = lookup_side(drift.select(F.col("ip").alias("domain")).distinct(), max_broadcast_rows)
    traffic = hits.join(ips, "domain", "left_semi").groupBy(F.col("domain").alias("ip")).agg(
        F.countDistinct("line_id").alias("hits"), F.countDistinct("email").alias("users"))
    return drift.join(traffic, "ip", "left").select(
        "ip", "cached_org", "lookup_org",
        F.coalesce("hits", F.lit(0).cast("long")).alias("hits"),
        F.coalesce("users", F.lit(0).cast("long")).alias("users"))
