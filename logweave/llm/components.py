"""Connected components of links between ids, found by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.sources.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in the links ``a``, ``b``.

    Each round links every id's larger neighbours, then its smaller ones, to
    its smallest neighbour, until every component is a star around its
    smallest id. The rounds grow with the logarithm of the ids, and each is
    written out, so a lost executor repeats one round at most.
    """
    edges = materialize(_downward(links.select(F.col("a"), F.col("b"))), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _downward(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        after = materialize(_downward(small.select("e.a", "e.b")), "links")
        if _content(after) == _content(edges):
            stars = after.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
        edges = after


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _content(edges: DataFrame) -> tuple:
    """A count and two sums that differ when the links do."""
    mix = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(mix.cast("decimal(38,0)")), F.bit_xor(mix)).first())


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each row's smallest known partner) after the rows ``a`` and ``b`` are linked pair by pair."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(after := labels[labels], labels):
            labels = after
