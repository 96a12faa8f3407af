"""Registrable domains under public suffix rules, as broadcast joins.

For a host with labels ``l1. ... .ln`` the candidate suffix of depth k is
its last k labels, lower-cased. Each depth is looked up in the rule table
(``suffix, is_rule, is_wildcard, is_exception``) with a broadcast hash join,
so no row of the data is shuffled. The public suffix length is then

* ``k - 1`` when the depth-k candidate is an exception (exceptions win);
* otherwise the largest of ``k`` for a rule match and ``k + 1`` for a
  wildcard match that has a further label in front of it.

The registrable domain is the suffix plus one label, in the original case,
or NULL when no rule matched or no label precedes the suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import as_column
from logweave.operators.lookup import lookup_side

# A rule table larger than this is joined with a shuffle instead of broadcast.
MAX_BROADCAST_RULES = 1_000_000


def rule_depth(rules: DataFrame) -> int:
    """The largest number of labels in any suffix of the rule table."""
    depth = rules.agg(F.max(F.size(F.split("suffix", "\\.")))).first()[0]
    return int(depth or 0)


def _stripped(host: Column) -> Column:
    """The host without trailing dots."""
    return F.regexp_replace(host, "\\.+$", "")


def _labels(host: Column) -> Column:
    return F.split(_stripped(host), "\\.", -1)


def with_registrable(df: DataFrame, column: str, rules: DataFrame, out: str = "registrable",
                     depth: int | None = None) -> DataFrame:
    """Add ``out``: the registrable domain of ``column`` under ``rules``."""
    if depth is None:
        depth = rule_depth(rules)
    side = lookup_side(rules.select("suffix", "is_rule", "is_wildcard", "is_exception"), MAX_BROADCAST_RULES)
    labels = _labels(as_column(column))
    # Lower-casing the whole host and splitting it gives the lower-cased
    # labels without a per-element lambda, which would leave generated code.
    lowered = F.split(F.lower(_stripped(as_column(column))), "\\.", -1)
    cur = df.withColumn("_labels", labels).withColumn("_n", F.size("_labels"))
    cur = cur.withColumn("_low", lowered)
    exception_len, match_len = [], []
    for k in range(1, depth + 1):
        cand = F.when(F.col("_n") >= k, F.array_join(F.slice("_low", -k, k), "."))
        cur = cur.withColumn(f"_c{k}", cand)
        rk = side.select(
            F.col("suffix").alias(f"_s{k}"),
            F.col("is_rule").alias(f"_r{k}"),
            F.col("is_wildcard").alias(f"_w{k}"),
            F.col("is_exception").alias(f"_e{k}"),
        )
        cur = cur.join(rk, F.col(f"_c{k}") == F.col(f"_s{k}"), "left")
        exception_len.append(F.when(F.col(f"_e{k}"), F.lit(k - 1)))
        match_len.append(F.when(F.col(f"_r{k}"), F.lit(k)))
        match_len.append(F.when(F.col(f"_w{k}") & (F.col("_n") > k), F.lit(k + 1)))
    if depth == 0:
        suffix_len = F.lit(0)
    else:
        suffix_len = F.coalesce(
            F.greatest(*exception_len, F.lit(None).cast("int")) if exception_len else F.lit(None),
            F.greatest(*match_len, F.lit(None).cast("int")),
            F.lit(0),
        )
    take = suffix_len + 1
    registrable = F.when(
        (suffix_len > 0) & (F.col("_n") >= take),
        F.array_join(F.slice("_labels", -take, take), "."),
    )
    helpers = ["_labels", "_n", "_low"] + [f"_{p}{k}" for k in range(1, depth + 1) for p in "csrwe"]
    return cur.withColumn(out, registrable).drop(*helpers)


def registrable_domain(domains: DataFrame, rules: DataFrame, column: str = "domain") -> DataFrame:
    """Distinct values of ``column`` with their ``registrable`` domain."""
    distinct = domains.select(column).distinct()
    return with_registrable(distinct, column, rules).select(column, "registrable")
