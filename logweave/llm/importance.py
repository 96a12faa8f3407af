"""Choosing documents that read like a target corpus, by importance resampling over hashed word features.

A text's features are its words and, if asked for, its pairs of neighbouring
words; each falls into a bucket by the CRC-32 of its bytes. A bucket's gain is
the log ratio of its share in the target to its share in all documents, and a
document's weight is the mean gain of its features. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement in
proportion to their weight.

Words follow a steep distribution, so the vocabulary has a head and a tail.
The CRC state and bucket of the most frequent words, and the buckets of the
most frequent pairs, are broadcast, which is bounded by their number. All
other features take a direct CRC, a pair's continuing from its first word's
state. Both ways give the same bucket, so the totals are exact whatever the
head holds.

A-Z count as a-z; words are runs of digits, letters a-z and characters beyond
ASCII. Null and empty texts have no features and weight 0. Repeated rows are
documents of their own; rows with one id and score take neighbouring ranks.
An empty target gives every bucket a smoothed share.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.words import text_batches
from logweave.sources.workspace import materialize

HEAD = 20_000
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = 10, least_words: int = 20, pairs: bool = False,
             buckets: int = 10_000, seed: str = "2024", head: int = HEAD) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; the drawn ones have ranks from 1.

    ``share_percent`` of the documents with at least ``least_words`` words are
    drawn. ``target`` has a column ``text``. Weights are in thousandths.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(_frequent(docs, pairs, head))
    in_docs = _bucket_totals(docs, vocabulary, pairs, buckets)
    in_target = _bucket_totals(target, vocabulary, pairs, buckets)
    s, t = float(in_docs.sum()), float(in_target.sum())
    gains = np.array([math.floor(1000 * math.log((b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets))))
                      for a, b in zip(in_docs.tolist(), in_target.tolist())], np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Buckets(vocabulary.value, buckets)
        for part in _parts(batches):
            found, words, features = lookup.of(part["text"], pairs)
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            ends = np.cumsum(features)
            weights = (sums[ends] - sums[ends - features]) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(words), pa.array(features), pa.array(weights)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weights = _texts(docs, "doc_id").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = materialize(weights.withColumn("score", F.col("weight") + _gumbel(seed)), "document-weights")
    return _ranked(scored, F.col("n_words") >= least_words, share_percent)


def _gumbel(seed: str) -> Column:
    """Noise in thousandths that only the seed and the document id decide; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _ranked(scored: DataFrame, eligible: Column, share_percent: int) -> DataFrame:
    """``scored`` with ``rank`` for the drawn share of eligible rows: by score, then by id.

    Scores are whole numbers within some ten thousands, so the rows above each
    score are a small table; only rows of equal score are sorted together.
    """
    scored = scored.withColumn("_eligible", eligible)
    sizes = scored.where("_eligible").groupBy("score").agg(F.count("*").alias("_rows"))
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = sizes.select(F.lit(True).alias("_eligible"), "score", F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_above"))
    drawn = scored.where("_eligible").count() * share_percent // 100
    position = F.col("_above") + F.row_number().over(Window.partitionBy("score", "_eligible").orderBy(F.col("doc_id").asc_nulls_last()))
    return (scored.join(F.broadcast(above), ["_eligible", "score"], "left")
            .withColumn("rank", position)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")))


def _texts(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*[F.col(k).cast("long").alias(k) for k in keys], F.col("text").cast("string").alias("text"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in text_batches(batch["text"]):
            yield batch.slice(first, last - first)


def _words(text: pa.StringScalar) -> list[bytes]:
    """The words of a text, in lower case."""
    data = text.as_buffer()
    return data.to_pybytes().translate(_WORD_BYTES).split() if data else []


def _frequent(docs: DataFrame, pairs: bool, head: int) -> dict[bytes, int]:
    """The CRC state of about the ``head`` most frequent words of all documents, and of as many pairs.

    Each task counts all its texts and forgets rare features when it holds
    many, so a frequent one may be missing, which costs only speed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [Counter() for _ in range(2 if pairs else 1)]
        for part in _parts(batches):
            for text in part["text"]:
                words = _words(text)
                kinds[0].update(words)
                if pairs:
                    kinds[1].update(map(b" ".join, pairwise(words)))
            kinds = [Counter(dict(k.most_common(2 * head))) if len(k) > 10 * head else k for k in kinds]
        for number, kind in enumerate(kinds):
            terms = kind.most_common(head)
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(terms), pa.int32()), pa.array([t for t, _ in terms], pa.binary()),
                                              pa.array([n for _, n in terms], pa.int64())], ["kind", "term", "n"])

    totals = _texts(docs).mapInArrow(count, "kind int, term binary, n long").groupBy("kind", "term").agg(F.sum("n").alias("n"))
    frequent = [totals.where(F.col("kind") == k).orderBy(F.col("n").desc(), "term").limit(head) for k in range(2 if pairs else 1)]
    return {bytes(r["term"]): crc32(r["term"]) for part in frequent for r in part.select("term").collect()}


def _bucket_totals(df: DataFrame, vocabulary, pairs: bool, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Buckets(vocabulary.value, buckets)
        totals = np.zeros(buckets, np.int64)
        for part in _parts(batches):
            totals += np.bincount(lookup.of(part["text"], pairs)[0], minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in _texts(df).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


class _Buckets(dict):
    """The bucket of each frequent feature; others are computed when asked for and not remembered."""

    def __init__(self, states: dict[bytes, int], buckets: int):
        super().__init__({feature: state % buckets for feature, state in states.items()})
        self.states, self.buckets = states, buckets

    def __missing__(self, feature: bytes) -> int:
        return crc32(feature) % self.buckets

    def pair(self, first: bytes, second: bytes) -> int:
        known = self.get(first + b" " + second)
        if known is not None:
            return known
        state = self.states.get(first)
        return crc32(b" " + second, crc32(first) if state is None else state) % self.buckets

    def of(self, texts: pa.Array, pairs: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The buckets of all features, text by text, and each text's words and features."""
        found, words, features = [], [], []
        for text in texts:
            split = _words(text)
            before = len(found)
            found.extend(map(self.__getitem__, split))
            if pairs:
                found.extend(map(self.pair, split, split[1:]))
            words.append(len(split))
            features.append(len(found) - before)
        return np.array(found, np.int64), np.array(words, np.int64), np.array(features, np.int64)
