"""Near-duplicate embeddings by int8 tile products with error bounds.

Vectors are scaled to length one and stored as int8 codes with one scale each.
Only these codes are dealt to the tiles of a block-by-block product. Products
of codes are whole numbers and exact; the length of each vector's rounding
error bounds how far they can be from the true cosine. That settles most
pairs. Vectors with a pair that it leaves open come back to their tile in
full, and only such pairs are computed again in double precision.

Equal vectors are one class with a weight and are multiplied once. A tile
returns link counts and a spanning forest of its links, never its pairs.
Vectors that are null, empty, zero or hold null or non-finite components link
with nothing, and so do vectors of different lengths with each other. Rows
that share a ``vec_id`` count as separate copies with one component. A null
``vec_id`` is never linked and gets no component; the row is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import components, joined
from logweave.sources.workspace import materialize

BLOCK_ROWS = 8192
STRIP_ROWS = 512
# Up to this length, sums of products of int8 codes stay below 2**24 and 32-bit floats hold them exactly.
MOST_EXACT_32 = (1 << 24) // 127 ** 2

_CLASS = "key string, id long, weight long, embedding array<double>, codes binary, scale double, error double"
_LINKS = "low int, high int, id long, key string, others long, joined long, open boolean"


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``; ``component_id`` is the smallest ``vec_id`` reachable over
    links, and only that vector is kept.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & \
        F.exists("embedding", lambda x: x != 0)
    keyed = rows.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding")).withColumn(
        "key", F.when(F.col("embedding").isNotNull(), F.sha2(F.to_json("embedding"), 256)))
    classes = keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding"))
    classes = materialize(classes.mapInPandas(_quantised, _CLASS), "vector-classes")

    blocks = max(4, -(-classes.count() // block_rows))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    codes = ["id", "key", "weight", "codes", "scale", "error"]
    dealt = classes.select(*codes, block.alias("block")).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = dealt.select(*codes, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def multiply(tile: pd.DataFrame) -> pd.DataFrame:
        return _tile_links(tile, threshold)

    settled = materialize(dealt.groupBy("low", "high").applyInPandas(multiply, _LINKS), "vector-links")
    again = settled.where("open").select("low", "high", "key").join(classes.select(*codes, "embedding", block.alias("block")), "key")
    recomputed = materialize(again.groupBy("low", "high").applyInPandas(multiply, _LINKS), "recomputed-links")
    linked = settled.unionByName(recomputed).where("others > 0")
    counts = linked.groupBy("key").agg(F.sum("others").alias("others"))
    reach = components(linked.where("joined <> id").select(F.col("id").alias("a"), F.col("joined").alias("b")))
    known = classes.select("key", "id", "weight").join(counts, "key", "left").join(reach, "id", "left").select(
        "key", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("reached"))
    component = F.coalesce("reached", "vec_id")
    return keyed.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length one."""
    full = np.stack(vectors.to_numpy()).astype(float)
    full /= np.abs(full).max(axis=1, keepdims=True)
    return full / np.linalg.norm(full, axis=1, keepdims=True)


def _quantised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors with their int8 codes, the scale of these and the length of what rounding took away."""
    for batch in batches:
        for _, same in batch.groupby(batch["embedding"].map(len)):
            full = _unit(same["embedding"])
            scale = np.abs(full).max(axis=1) / 127
            codes = np.rint(full / scale[:, None]).astype(np.int8)
            error = np.linalg.norm(full - codes * scale[:, None], axis=1)
            yield same.astype({"key": object}).assign(codes=[c.tobytes() for c in codes], scale=scale, error=error)


def _tile_links(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Of one tile's vectors that link: the weight of their partners in it and the smallest id they reach in it.

    Codes alone settle the pairs that their bounds allow and mark the vectors
    of the others as ``open``. A tile that holds the full ``embedding`` of
    such vectors counts just the pairs that were left open.
    """
    found = [pd.DataFrame({c.split()[0]: [] for c in _LINKS.split(", ")})]
    low, high = int(tile["low"].iloc[0]), int(tile["high"].iloc[0])
    for _, same in tile.groupby(tile["codes"].map(len)):
        same = same.sort_values("id", kind="stable").reset_index(drop=True)
        first = same["block"].to_numpy() == low
        left = np.flatnonzero(first)
        right = left if low == high else np.flatnonzero(~first)
        if not len(left) or not len(right):
            continue
        codes = np.stack([np.frombuffer(c, np.int8) for c in same["codes"]])
        full = _unit(same["embedding"]) if "embedding" in same else None
        scale, error, weight = (same[c].to_numpy() for c in ("scale", "error", "weight"))
        # What double precision itself may add to the lengths, scales and products.
        slack = 8 * (codes.shape[1] + 8) * np.finfo(float).eps
        kind = np.float32 if codes.shape[1] <= MOST_EXACT_32 else np.float64
        columns = codes[right].T.astype(kind)
        others, labels, still_open = np.zeros(len(same), np.int64), np.arange(len(same)), np.zeros(len(same), bool)
        widest = float(error.max()) * (2 + float(error.max())) + slack
        for at in range(0, len(left), STRIP_ROWS):
            strip = left[at:at + STRIP_ROWS]
            about = (codes[strip].astype(kind) @ columns).astype(float)
            about *= scale[strip, None]
            about *= scale[right]
            a, b = np.nonzero(about >= threshold - widest)
            about = about[a, b]
            a, b = strip[a], right[b]
            bound = error[a] + error[b] + error[a] * error[b] + slack
            sure = about - bound >= threshold
            unsure = np.flatnonzero(~sure & (about + bound >= threshold) & (a != b))
            if full is None:
                still_open[a[unsure]] = still_open[b[unsure]] = True
            else:
                sure[:] = False
                for k in range(0, len(unsure), 100_000):
                    part = unsure[k:k + 100_000]
                    sure[part] = np.einsum("ij,ij->i", full[a[part]], full[b[part]]) >= threshold
            sure &= a != b
            a, b = a[sure], b[sure]
            others += np.bincount(a, weight[b], minlength=len(same)).astype(np.int64)
            if right is not left:
                others += np.bincount(b, weight[a], minlength=len(same)).astype(np.int64)
            labels = joined(labels, a, b)
        told = np.flatnonzero((others > 0) | still_open)
        found.append(pd.DataFrame({"low": low, "high": high, "id": same["id"].to_numpy()[told], "key": same["key"].to_numpy()[told],
                                   "others": others[told], "joined": same["id"].to_numpy()[labels[told]], "open": still_open[told]}))
    return pd.concat(found[1:] or found).astype({"key": object})
