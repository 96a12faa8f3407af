"""Benchmark items inside training documents, by size-partitioned min-hash containment search.

Test items are short and documents long, so their similarity says little.
What counts is an item's containment: the share of its shingles that a
document holds. Items are partitioned by the size of their shingle sets: 1,
2 to 3, 4 to 7 and so on. The signature of an item is the smallest hashes of
its set. A document that holds enough of an item can lack only so many of its
shingles, so each partition's signatures are longer than that: such a document
always holds some of the signature, and more of it in the partitions of longer
items. Documents that do are then verified on the full sets of shingles. So
the search misses nothing.

Null texts and texts without words match nothing. An item with fewer than
five words is found only in documents that consist of the same words. Each
row counts for itself; a null ``doc_id`` or ``item_id`` is reported as null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import words
from logweave.sources.workspace import materialize

# Shingle sets that travel to the tasks at once.
PASS_BYTES = 64 << 20


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.75, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Each document that holds a benchmark item: ``doc_id, item_id, shared, item_shingles, containment``.

    The items' shingles travel to the tasks in parts of about ``pass_bytes``;
    a larger benchmark is searched in several passes over the documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = materialize(items.mapInArrow(_item_sets, "item_id long, shingles binary"), "benchmark-items")
    passes = max(1, -(-(items.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0) // pass_bytes))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(passes)) == k)
        hits = texts.mapInArrow(_search(part.collect(), containment, docs.sparkSession), _HIT)
        found = found.unionByName(hits) if found else hits
    return found


_HIT = "doc_id long, item_id long, shared long, item_shingles long, containment double"
_HIT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("shared", pa.int64()),
                         ("item_shingles", pa.int64()), ("containment", pa.float64())])


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted distinct shingles of each item that has any."""
    for batch in batches:
        for first, last in words.text_batches(batch["text"]):
            part = batch.slice(first, last - first)
            sets = [s.tobytes() or None for s in words.shingle_sets(part["text"])]
            both = pa.RecordBatch.from_arrays([part["item_id"], pa.array(sets, pa.binary())], ["item_id", "shingles"])
            yield both.filter(both["shingles"].is_valid())


def signature_sizes(sizes: np.ndarray, containment: float) -> tuple[np.ndarray, np.ndarray]:
    """For items of so many shingles: the length of their signatures, and how much of it a document must hold.

    The length follows from the largest size in an item's partition, which is
    one less than a power of two.
    """
    def lacking(n: np.ndarray) -> np.ndarray:
        return n - np.ceil(containment * n - 1e-9).astype(np.int64)

    largest = (np.int64(1) << np.frexp(sizes)[1].astype(np.int64)) - 1
    lengths = np.minimum(sizes, lacking(largest) + np.maximum(1, largest // 16))
    return lengths, lengths - lacking(sizes)


def _search(items: list, containment: float, spark):
    sets = [np.frombuffer(i["shingles"], np.uint64) for i in items]
    lengths, needed = signature_sizes(np.array([len(s) for s in sets], np.int64), containment)
    hashes = np.concatenate([s[:n] for s, n in zip(sets, lengths)] or [np.zeros(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(hashes, kind="stable")
    shared = spark.sparkContext.broadcast(([i["item_id"] for i in items], sets, hashes[order], owners[order], needed))

    @words.memory_returned
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, sets, hashes, owners, needed = shared.value
        known = np.unique(hashes)
        # A first look at 22 bits of each hash leaves few to search for.
        marked = np.zeros(1 << 22, bool)
        marked[known >> np.uint64(42)] = True
        for batch in batches:
            for first, last in words.text_batches(batch["text"]):
                part = batch.slice(first, last - first)
                values, firsts = words.shingles(part["text"])
                places = np.flatnonzero(marked[values >> np.uint64(42)])
                places = places[np.isin(values[places], known)]
                rows = []
                texts = np.searchsorted(firsts, places, "right") - 1
                for text in np.unique(texts):
                    held = np.unique(values[places[texts == text]])
                    low, high = np.searchsorted(hashes, held, "left"), np.searchsorted(hashes, held, "right")
                    candidates, counts = np.unique(np.concatenate([owners[a:b] for a, b in zip(low, high)]), return_counts=True)
                    candidates = candidates[counts >= needed[candidates]]
                    whole = np.unique(values[firsts[text]:firsts[text + 1]]) if len(candidates) else None
                    for k in candidates:
                        item = sets[k]
                        # Items are short, so their shingles are looked up in the document's.
                        at = np.minimum(np.searchsorted(whole, item), len(whole) - 1)
                        both = int((whole[at] == item).sum())
                        if both >= containment * len(item) - 1e-9:
                            rows.append({"doc_id": part["doc_id"][int(text)].as_py(), "item_id": item_ids[k], "shared": both,
                                         "item_shingles": len(item), "containment": both / len(item)})
                yield pa.RecordBatch.from_pylist(rows, schema=_HIT_SCHEMA)

    return search
