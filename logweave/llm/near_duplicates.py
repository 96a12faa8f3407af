"""Near-duplicate documents by min-max hashing of their word shingles.

Every permutation keeps both the smallest and the largest value over a text's
shingles, so 64 permutations give a signature of 128 values. Bands of four
values deal texts into buckets: a pair with similarity 0.75 misses all 32
bands about once in 190,000 times. Pairs are confirmed on the full sets of shingles.

Texts with equal sets are one class and are compared once. In each bucket,
first every class is compared with the smallest one. Buckets whose classes
are then still in different components are compared in full, in tiles of a
bounded size that return a spanning forest of their links. So a large group
of near copies never yields all its pairs.

Null texts and texts without words have no shingles and link with nothing.
Rows that share a ``doc_id`` count as one document. A null ``doc_id`` is
never linked and gets no component; the row is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.llm.components import components, joined
from logweave.operators.lookup import lookup_side
from logweave.sources.workspace import materialize

PERMUTATIONS = 64
BAND_VALUES = 4
# A tile compares two blocks of a bucket; long texts make for smaller blocks.
BLOCK_CLASSES = 400
BLOCK_SHINGLES = 1_000_000
STRIP_SHINGLES = 2048
MOST_BROADCAST_IDS = 1_000_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when 100 times their shared shingles are at least
    ``percent`` times all their shingles. ``component_id`` is the smallest
    ``doc_id`` reachable over links, and only that document is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(_sign, _SIGNATURE), "signatures")
    classes = materialize(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_a", "set_b").agg(
            F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "shingle-classes")
    members = _bucket_members(classes)

    centred = members.where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    first = _confirmed(texts, centred, percent)
    labelled = members.join(components(first), "id", "left").withColumn("component", F.coalesce("component", "id"))
    second = _links_across(texts, labelled.select("bucket", "id", "n_shingles", "component"), percent)

    linked = components(first.unionByName(second)).withColumnRenamed("component", "linked_to")
    ids = classes.select("n_shingles", "set_a", "set_b", "id").join(linked, "id", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("linked_to", "id").alias("class_component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return signed.select("doc_id", "n_shingles", "set_a", "set_b").join(ids, ["n_shingles", "set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


@words.memory_returned
def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of distinct shingles, a fingerprint of their set and the buckets of each text."""
    for batch in batches:
        for first, last in words.text_batches(batch["text"], 1 << 19):
            part = batch.slice(first, last - first)
            values, firsts = words.shingles(part["text"])
            sets = [np.unique(values[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            n = len(part)
            longs = np.zeros((2, n), np.uint64)
            bands = np.zeros((n, 2 * PERMUTATIONS // BAND_VALUES), np.uint64)
            if len(filled):
                every = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[filled]
                longs[0, filled] = np.add.reduceat(every, starts)
                longs[1, filled] = np.add.reduceat(words.mixed(every ^ _MIX), starts)
                extremes = np.empty((2 * PERMUTATIONS, len(filled)), np.uint64)
                for k, factor in enumerate(_FACTORS):
                    permuted = every * factor
                    np.minimum.reduceat(permuted, starts, out=extremes[k])
                    np.maximum.reduceat(permuted, starts, out=extremes[PERMUTATIONS + k])
                mixed = words.mixed(extremes ^ (np.arange(2 * PERMUTATIONS, dtype=np.uint64)[:, None] * _MIX))
                bands[filled] = words.mixed(mixed.reshape(-1, BAND_VALUES, len(filled)).sum(axis=1, dtype=np.uint64)).T
            signed = longs.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), *[pa.array(c) for c in signed],
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * bands.shape[1], pa.int32()), pa.array(bands.view(np.int64).ravel()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _bucket_members(classes: DataFrame) -> DataFrame:
    """The classes of every bucket that holds several: ``bucket``, ``id``, ``n_shingles`` and the bucket's smallest id as ``center``."""
    dealt = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.min("id").alias("center"), F.max("id").alias("largest")).where("center < largest")
    return materialize(dealt.join(shared.select("bucket", "center"), "bucket"), "bucket-members")


def _confirmed(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets of shingles are similar enough."""
    pairs = materialize(pairs, "candidate-pairs")
    sets = _sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    @words.memory_returned
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return materialize(both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "confirmed-links")


def _links_across(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between different components that share a bucket."""
    mix = F.xxhash64("id")
    open_buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(mix).alias("same_a"), F.sum(F.shiftright(mix, 32)).alias("same_b"),
        F.sum("n_shingles").alias("shingles"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # Similar texts share several buckets; of those with the same members one is enough.
    open_buckets = open_buckets.groupBy("n", "same_a", "same_b").agg(F.min("bucket").alias("bucket"), F.max("shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    dealt = materialize(members.join(open_buckets.select("bucket", blocks.alias("blocks")), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "open-buckets")
    sets = _sets_of(texts, dealt.select(F.col("id").alias("doc_id")).distinct())
    tiles = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "bucket", "id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        return _tile_links(tile, percent)

    return materialize(tiles.join(sets, "id").groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long"), "links-across")


def _tile_links(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A spanning forest of the links between the different components of one tile."""
    ids, component = tile["id"].to_numpy(), tile["component"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several texts count; their matrix is multiplied in strips.
    place = np.cumsum(counts > 1) - 1
    owner, column = (x[counts[column] > 1] for x in (np.repeat(np.arange(len(sets)), sizes), column))
    column = place[column]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, STRIP_SHINGLES):
        a, b = np.searchsorted(column, [at, at + STRIP_SHINGLES])
        strip = np.zeros((len(sets), STRIP_SHINGLES), np.float32)
        strip[owner[a:b], column[a:b] - at] = 1
        shared += strip @ strip.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    a, b = np.nonzero(np.triu(similar & (component[:, None] != component[None, :])))
    root = joined(np.arange(len(ids)), a, b)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def _sets_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` (sorted distinct hashes) of the texts with these ids."""
    wanted = texts.join(lookup_side(ids, MOST_BROADCAST_IDS), "doc_id", "left_semi")
    return materialize(wanted.mapInArrow(_sets, "id long, shingles binary"), "shingle-sets")


@words.memory_returned
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in words.text_batches(batch["text"]):
            part = batch.slice(first, last - first)
            sets = [s.tobytes() for s in words.shingle_sets(part["text"])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["id", "shingles"])
