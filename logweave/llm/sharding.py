"""Shards of nearly equal bytes by a k-d tree over document metadata.

The tree starts with all documents. Each node that is larger than a shard is
split at a weighted median of its widest metadata dimension, until every leaf
reaches the target bytes. So documents of similar length, language and source
lie in the same shard.

Equal texts take the metadata of one of them and lie next to each other in
every order, so they share a shard. Only a group that would leave a shard
off its target by more than ``tolerance`` is divided, at one place.

A document's size is the UTF-8 bytes of its text (none for null) plus 1.
Null metadata counts as the lowest value. Every row gets a shard and a slot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.numbering import numbered
from logweave.sources.workspace import materialize

# The order within a node, from the first key to the last: metadata, text, document.
DIGIT_BITS = 12
DIGITS = 1 << DIGIT_BITS
LEVELS = 5
TOLERANCE = 0.002
MOST_FREQUENT = 10_000


def shard(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None,
          dimensions: tuple[str, ...] = ("n_chars", "lang", "source"), tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of each row, in shards of ``target_bytes`` or in so many ``shards``.

    ``slot`` counts from 0 without gaps in each shard. Numbers are used as
    dimensions by their logarithm, other values by their first characters.
    """
    types = dict(docs.dtypes)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    axes = [_coordinate(F.col(d), types[d]).alias(f"axis_{k}") for k, d in enumerate(dimensions) if d in types] or [F.lit(0.0).alias("axis_0")]
    names = [f"axis_{k}" for k in range(len(axes))]
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), *[a.alias(n) for a, n in zip(axes, names)])
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    shards = shards or max(1, round(total / target_bytes))

    copies = rows.groupBy("text_key").agg(F.count("*").alias("n"), F.min(F.struct(*names)).alias("shared")).where("n > 1")
    copies = materialize(copies, "text-copies")
    # Fewer than MOST_FREQUENT texts can have this many copies. They go to all tasks, so no text's copies meet in one.
    frequent = F.col("n") > F.lit(n_rows / MOST_FREQUENT)
    known = rows.join(F.broadcast(copies.where(frequent).select("text_key", "shared")), "text_key", "left")
    others = known.where("shared is null").drop("shared").join(copies.where(~frequent).select("text_key", "shared"), "text_key", "left")
    placed = known.where("shared is not null").unionByName(others).select(
        "row", "doc_id", "size", "text_crc32", "text_key", *[F.coalesce(f"shared.{n}", n).alias(n) for n in names])
    placed = _scaled(placed, names).withColumn("node", F.lit(0))

    # Each node is known by its first shard and has this many of them to fill.
    open_nodes = {0: shards}
    while any(n > 1 for n in open_nodes.values()):
        placed = materialize(placed, "tree-level")
        placed, open_nodes = _split(placed, names, open_nodes, total / shards * tolerance)
    dealt = placed.select("row", "doc_id", "size", "text_crc32", F.col("node").alias("shard"))
    return numbered(dealt, ["shard"], ["doc_id", "row"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("position").alias("slot"))


def _coordinate(value: Column, kind: str) -> Column:
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal"):
        number = F.coalesce(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))
        return F.signum(number) * F.log1p(F.least(F.abs(number), F.lit(1e300)))
    first = F.rpad(F.hex(F.encode(F.substring(value.cast("string"), 1, 6), "utf-8")), 12, "0")
    return F.coalesce(F.conv(F.substring(first, 1, 12), 16, 10).cast("double"), F.lit(0.0))


def _scaled(rows: DataFrame, names: list[str]) -> DataFrame:
    """The dimensions as whole numbers from 0 to DIGITS - 1 over the range of each."""
    span = rows.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    columns = []
    for n in names:
        low, high = span[f"min_{n}"] or 0.0, span[f"max_{n}"] or 0.0
        columns.append(F.floor((F.col(n) - low) / ((high - low) or 1.0) * (DIGITS - 1)).cast("int").alias(n))
    return rows.select(*[c for c in rows.columns if c not in names], *columns)


def _split(rows: DataFrame, names: list[str], open_nodes: dict[int, int], tolerated: float) -> tuple[DataFrame, dict[int, int]]:
    """Every node with several shards divided in two, at the weighted median of its widest dimension."""
    wide = [node for node, n in open_nodes.items() if n > 1]
    ranges = rows.where(F.col("node").isin(wide)).groupBy("node").agg(
        F.sum("size").alias("size"), *[(F.max(n) - F.min(n)).alias(n) for n in names]).collect()
    if not ranges:
        return rows, {node: 1 for node in open_nodes}
    axis = {r["node"]: max(range(len(names)), key=lambda k: r[names[k]]) for r in ranges}
    wanted = {r["node"]: r["size"] * (open_nodes[r["node"]] // 2) / open_nodes[r["node"]] for r in ranges}

    chosen = _by_node({n: a for n, a in axis.items()})
    first = reduce(lambda other, k: F.when(chosen == k, F.col(names[k])).otherwise(other), range(len(names)), F.lit(0))
    own = F.xxhash64("row")
    digits = [first] + [F.shiftrightunsigned(F.col("text_key"), 64 - DIGIT_BITS * (k + 1)).bitwiseAND(DIGITS - 1) for k in range(2)] + [
        F.shiftrightunsigned(own, 64 - DIGIT_BITS * (k + 1)).bitwiseAND(DIGITS - 1) for k in range(LEVELS - 3)]

    # The cut of each node is found digit by digit: rows that agree with it so far are counted by their next digit.
    cut: dict[int, list[int]] = {n: [] for n in axis}
    before = {n: 0 for n in axis}
    for level, digit in enumerate(digits):
        searching = [n for n in cut if len(cut[n]) == level]
        if not searching:
            break
        same = [d.eqNullSafe(_by_node({n: cut[n][k] for n in searching})) for k, d in enumerate(digits[:level])]
        here = reduce(Column.__and__, same, F.col("node").isin(searching))
        weights: dict[int, list] = {}
        for r in rows.where(here).groupBy("node", digit.cast("int").alias("digit")).agg(F.sum("size").alias("size")).collect():
            weights.setdefault(r["node"], []).append((r["digit"], r["size"]))
        for node, counted in weights.items():
            for value, size in sorted(counted):
                if before[node] + size > wanted[node]:
                    cut[node].append(value)
                    break
                before[node] += size
            else:
                cut[node].append(DIGITS)
            short, over = wanted[node] - before[node], before[node] + size - wanted[node]
            # Near enough: the cut goes before or after all rows with these digits.
            if min(short, over) <= tolerated and cut[node][-1] < DIGITS:
                cut[node] += [0 if short <= over else DIGITS] + [0] * (LEVELS - level)
    left = F.lit(False)
    for level in reversed(range(LEVELS)):
        at = _by_node({n: c[level] if level < len(c) else 0 for n, c in cut.items()})
        left = (digits[level] < at) | ((digits[level] == at) & left)
    halves = {n: open_nodes[n] // 2 for n in axis}
    node = F.when(_by_node(halves).isNotNull() & ~left, F.col("node") + _by_node(halves)).otherwise(F.col("node"))
    after = {}
    for n, shards in open_nodes.items():
        half = halves.get(n, 0)
        after[n] = half or 1
        if half:
            after[n + half] = shards - half
    return rows.withColumn("node", node.cast("int")), after


def _by_node(values: dict[int, int]) -> Column:
    """The value listed for the row's node, or null."""
    listed = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.try_element_at(listed, F.col("node"))
