"""Packing documents into training sequences of a fixed capacity by cutting-stock column generation.

Every stretch of ``capacity`` tokens of a long document fills a sequence by
itself. The rest of each document is an item of the cutting-stock problem:
items are counted in a histogram of lengths, and a linear program chooses how
often to use each pattern, a set of lengths that fits one sequence. A knapsack
dynamic program prices new patterns until none improves the program. The
pattern counts are rounded down and handed to the documents of each length by
rank. Items that no pattern takes are joined end to end and cut into full
sequences; the last of these is cut at powers of two, which need no padding.

Null and empty texts hold only the end token. Repeated rows are packed once
each. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.numbering import numbered
from logweave.llm.tokens import shared_encoder
from logweave.llm.words import memory_returned, text_batches
from logweave.sources.workspace import materialize

CAPACITY = 2048
LENGTH_CLASSES = 256
# The share of a sequence that a pattern may waste before cutting its items is better.
CUT_COST = 0.005
FULL_ENOUGH = 0.996

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_patterns(demand: np.ndarray, cut_cost: float = CUT_COST, tolerance: float = 5e-4,
                    most_rounds: int = 600) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern, for ``demand[k - 1]`` items of k units and sequences of ``len(demand)`` units.

    A pattern lists how many items of each length it takes. The simplex starts
    from cutting every item, at its share of a sequence and ``cut_cost`` of it more, so
    every round has a usable answer; after ``most_rounds`` the rest is filled greedily.
    """
    wanted = np.flatnonzero(demand)
    if not len(wanted):
        return []
    cutting = _shares(len(demand))[wanted] * (1 + cut_cost)
    inverse = np.eye(len(wanted))
    amounts = demand[wanted].astype(float)
    costs = cutting.copy()
    columns: list[np.ndarray | None] = [None] * len(wanted)
    prices = np.zeros(len(demand))
    for _ in range(most_rounds):
        prices[wanted] = costs @ inverse
        over = prices[wanted] - cutting
        k = int(np.argmax(over))
        if over[k] > 1e-9:
            column, cost, pattern = inverse[:, k], cutting[k], None
        else:
            pattern, worth = _best_pattern(prices)
            if worth <= 1 + tolerance:
                break
            column, cost = inverse @ pattern[wanted], 1.0
        ratios = np.where(column > 1e-9, amounts / np.where(column > 1e-9, column, 1), np.inf)
        row = int(np.argmin(ratios))
        step = ratios[row]
        amounts = np.maximum(amounts - step * column, 0)
        amounts[row] = step
        pivot = inverse[row] / column[row]
        inverse -= np.outer(column, pivot)
        inverse[row] = pivot
        costs[row], columns[row] = cost, pattern
    chosen = [(int(n + 1e-6), p) for n, p in zip(amounts, columns) if p is not None and n + 1e-6 >= 1]
    return chosen + _for_the_rest(demand - sum((n * p for n, p in chosen), np.zeros(len(demand))))


def _for_the_rest(left: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Nearly full patterns for what rounding down leaves over, long items first, each used as often as items last."""
    chosen, open_lengths = [], left > 0
    lengths = np.arange(1, len(left) + 1)
    shares = _shares(len(left))
    while open_lengths.any():
        pattern, _ = _best_pattern(np.where(open_lengths, shares, 0))
        if pattern @ lengths < FULL_ENOUGH * len(left):
            break
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        if times:
            chosen.append((times, pattern))
            left = left - times * pattern
        open_lengths &= left >= np.maximum(pattern, 1)
    return chosen


def _shares(units: int) -> np.ndarray:
    """Each length's share of a sequence, a trace more for long items so that they find their partners first."""
    lengths = np.arange(1, units + 1) / units
    return lengths + 1e-4 * lengths ** 2


def _best_pattern(prices: np.ndarray) -> tuple[np.ndarray, float]:
    """The pattern with the highest sum of prices, by dynamic programming over the filled units."""
    units = len(prices)
    worth = np.zeros(units + 1)
    last = np.zeros(units + 1, dtype=int)
    for filled in range(1, units + 1):
        options = prices[:filled] + worth[filled - 1::-1]
        k = int(np.argmax(options))
        if options[k] > worth[filled - 1]:
            worth[filled], last[filled] = options[k], k + 1
        else:
            worth[filled] = worth[filled - 1]
    pattern = np.zeros(units)
    left = units
    while left:
        if last[left]:
            pattern[last[left] - 1] += 1
        left -= last[left] or 1
    return pattern, float(worth[units])


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
         cut_cost: float = CUT_COST) -> DataFrame:
    """The pieces of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers; ``start`` counts its document's ids before it and ``offset`` the
    ids before it in its sequence. ``capacity`` must be a multiple of 256.
    """
    tokens = materialize(_encoded(docs, tokenizer, end_id), "document-tokens")
    pieces = _placed(tokens.select("row", "n_tokens"), capacity, cut_cost)
    by_row = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    @memory_returned
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ids = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                docs = batch.slice(at, 128)
                pieces = pa.RecordBatch.from_struct_array(docs["pieces"].flatten())
                doc = np.repeat(np.arange(docs.num_rows), docs["pieces"].value_lengths())
                ids = [open_ids.decompress(i) for i in docs["ids"].to_pylist()]
                start, length = pieces["start"], pieces["length"]
                cut_ids = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.to_pylist(), length.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [docs["doc_id"].take(pa.array(doc)), start, length, pa.array(cut_ids, pa.binary()),
                     docs["n_tokens"].take(pa.array(doc)), pieces["sequence_id"], pieces["offset"]], schema=_PIECE_SCHEMA)

    return tokens.join(by_row, "row").select("doc_id", "n_tokens", "ids", "pieces").mapInArrow(cut, PIECES)


_PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's number of tokens and its compressed ids, with a number for its row."""

    @memory_returned
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, squeeze = shared_encoder(tokenizer), zstandard.ZstdCompressor(level=1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, last in text_batches(batch["text"], 1 << 19):
                part = batch.slice(first, last - first)
                ids = [i + end for i in encoder.ids([t or "" for t in part["text"].to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array([squeeze.compress(i) for i in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary").withColumn(
        "row", F.monotonically_increasing_id())


def _placed(lengths: DataFrame, capacity: int, cut_cost: float) -> DataFrame:
    """Where each row's tokens go: ``row, start, length, sequence_id, offset``."""
    spark = lengths.sparkSession
    width = capacity // LENGTH_CLASSES
    items = (
        lengths.withColumn("full", F.floor(F.col("n_tokens") / capacity))
        .withColumn("rest", F.col("n_tokens") % capacity)
        .withColumn("units", F.ceil(F.col("rest") / width))
    )
    # At most one row per length class comes to the driver.
    classes = {r["units"]: r for r in items.groupBy("units").agg(F.count("*").alias("n"), F.sum("full").alias("full")).collect()}
    demand = np.array([classes[k]["n"] if k in classes else 0 for k in range(1, LENGTH_CLASSES + 1)])

    next_id, bases = 0, [(0, 0)]
    for units, row in sorted(classes.items()):
        bases.append((units, next_id))
        next_id += row["full"]
    taken = np.zeros(LENGTH_CLASSES, dtype=int)
    places = [(-1, 0, 0, 1, 0)]
    for times, pattern in choose_patterns(demand, cut_cost):
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            places.append((int(k) + 1, int(taken[k]), int(taken[k]) + times * each, each, next_id))
            taken[k] += times * each
        next_id += times

    ranked = materialize(numbered(items, ["units"], ["row"], "full"), "ranked-lengths")
    base = spark.createDataFrame(bases[1:] or bases, "units long, first_sequence long")
    whole = ranked.where("full > 0").join(F.broadcast(base), "units").select(
        "row", F.posexplode(F.sequence(F.lit(0), F.col("full") - 1)).alias("k", "_k"), (F.col("first_sequence") + F.col("before")).alias("first"),
    ).select("row", (F.col("k") * F.lit(capacity).cast("long")).alias("start"), F.lit(capacity).cast("long").alias("length"),
             (F.col("first") + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    place = spark.createDataFrame(places, "place_units long, from_rank long, to_rank long, each long, first_sequence long")
    rests = ranked.where("rest > 0").select("row", (F.col("n_tokens") - F.col("rest")).alias("start"), "rest", "units", "position")
    rests = rests.join(F.broadcast(place), (F.col("units") == F.col("place_units")) & (F.col("position") >= F.col("from_rank"))
                       & (F.col("position") < F.col("to_rank")), "left")
    in_pattern = rests.where("each is not null").select(
        "row", "start", F.col("rest").alias("length"),
        (F.col("first_sequence") + F.floor((F.col("position") - F.col("from_rank")) / F.col("each"))).alias("sequence_id"))
    # A sequence holds at most 256 items, so each of these groups is small.
    in_pattern = in_pattern.withColumn("offset", F.expr(
        "sum(length) over (partition by sequence_id order by length desc, row) - length"))
    joined = numbered(rests.where("each is null").select("row", "start", "rest"), [], ["row"], "rest")
    return whole.unionByName(in_pattern).unionByName(_chopped(joined, capacity, next_id))


def _chopped(joined: DataFrame, capacity: int, next_id: int) -> DataFrame:
    """The items laid end to end and cut at every full sequence, and after the last one at powers of two."""
    total = joined.agg(F.coalesce(F.sum("rest"), F.lit(0))).first()[0]
    last = total - total % capacity
    cuts, at = [], last
    for power in reversed(range(capacity.bit_length())):
        if (total - last) & (1 << power):
            cuts.append(at)
            at += 1 << power
    cuts = cuts or [last]
    listed = F.array(*[F.lit(c).cast("long") for c in cuts])
    begin, end = F.col("before"), F.col("before") + F.col("rest")
    border = F.floor(end / capacity) * capacity
    inside = F.filter(F.array_distinct(F.concat(F.array(border), listed)), lambda c: (c > begin) & (c < end))
    firsts = F.array_sort(F.concat(F.array(begin), inside))
    pieces = joined.select("row", "start", "before", end.alias("end"), firsts.alias("firsts")).select(
        "row", "start", "before", "end", "firsts", F.posexplode("firsts").alias("k", "first"))
    after = F.coalesce(F.get("firsts", F.col("k") + 1), F.col("end"))
    opened = F.when(F.col("first") < last, F.floor(F.col("first") / capacity) * capacity).otherwise(
        F.array_max(F.filter(listed, lambda c: c <= F.col("first"))))
    sequence = F.when(F.col("first") < last, F.floor(F.col("first") / capacity)).otherwise(
        F.lit(last // capacity - 1) + F.size(F.filter(listed, lambda c: c <= F.col("first"))))
    return pieces.select("row", (F.col("start") + F.col("first") - F.col("before")).alias("start"),
                         (after - F.col("first")).alias("length"), (F.lit(next_id) + sequence).cast("long").alias("sequence_id"),
                         (F.col("first") - opened).cast("long").alias("offset"))
