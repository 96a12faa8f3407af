"""Stretches of a text that repeat one passage over and over, and the texts without the repeats.

A run is a stretch of words with smallest period ``q``, so that words ``q``
apart are equal, of at least ``max(24, 3 * q)`` words, that no neighbouring
word extends. Runs are found by internal pattern matching, many texts at once:

1. Prefix doubling sorts the suffixes of the word sequence and names every
   block of 2, 4, 8, ... words; equal blocks are an interval of the suffix array.
2. Every aligned block of ``m`` words asks a wavelet tree over the suffix array
   for its next occurrences within ``m`` and within ``2 * m`` words. The ones
   of each window form an arithmetic progression.
3. A progression of one or two gives its distances as candidate periods. In a
   longer one the block itself has a shorter period, and the candidates are
   the distances between the ends of the stretches with that period.
4. The block names extend every candidate to both sides, and long enough
   stretches are runs. Of several periods of a stretch the smallest counts.

A run holds every one of its words in 16 words that occur twice in the text.
All other words are cut out beforehand, which leaves little of most texts.

Null, empty and short texts have no runs. Repeated rows are searched once
each. Memory grows with the longest single text, by some 200 bytes for each of
its words that lie in repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import mixed, text_batches

LEAST_WORDS = 24
LEAST_PERIODS = 3
REPEATED_WORDS = 16
FIRST_LEVEL = 3
BLOCK_BYTES = 1 << 21

RUNS = "array<struct<start: long, length: long, period: long>>"


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` lie in order of start, then period, with words numbered from 0;
    ``collapsed`` is the text's words joined by one space, without those that
    a run holds after its first period.
    """
    pairs = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_batches(batch["text"], BLOCK_BYTES):
                part = batch.slice(first, last - first)
                words = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in part["text"]]
                sizes = np.array([len(w) for w in words])
                owner, start, length, period = runs_of(_numbers(words), sizes)
                offsets = np.searchsorted(owner, np.arange(len(words) + 1))
                values = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], fields=list(pairs.value_type))
                kept = _kept(sizes, owner, start, length, period)
                texts = [b" ".join(w if k is None else [x for x, y in zip(w, k) if y]).decode() for w, k in zip(words, kept)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.array(texts, pa.string())],
                    ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")


def _numbers(texts: list[list[bytes]]) -> np.ndarray:
    """A number for every distinct word, for the words of all texts in a row."""
    known: dict[bytes, int] = {}
    out = [known.setdefault(w, len(known)) for words in texts for w in words]
    return np.array(out, np.int64)


def _kept(sizes: np.ndarray, owner: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> list[list[bool] | None]:
    """Which words of each text stay; None if all do."""
    out: list[list[bool] | None] = [None] * len(sizes)
    for text in np.unique(owner):
        mine = owner == text
        change = np.zeros(sizes[text] + 1, np.int64)
        np.add.at(change, start[mine] + period[mine], 1)
        np.add.at(change, start[mine] + length[mine], -1)
        out[text] = (np.cumsum(change[:-1]) == 0).tolist()
    return out


def runs_of(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, start, length, period`` of all runs of texts whose word numbers lie in a row, in that order."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    repeated = _repeated(words, owner)
    at = np.flatnonzero(repeated)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    # Cuts between stretches are numbers that occur once, so nothing matches across them.
    cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner[at]) != 0)) + 1
    kept = np.insert(words[at], cut, words.max() + 1 + np.arange(len(cut)))
    places = np.insert(at, cut, -1)
    start, end, period = _Blocks(kept).runs()
    begin = places[start]
    text = owner[begin]
    begin = begin - (np.cumsum(sizes) - sizes)[text]
    order = np.lexsort((period, begin, text))
    return text[order], begin[order], (end - start)[order], period[order]


def _repeated(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words within 16 words that occur at least twice in their text, by hash; a few others may be among them."""
    found = np.zeros(len(words), bool)
    if len(words) < LEAST_WORDS:
        return found
    code = mixed(words.astype(np.uint64) + np.uint64(1))
    size = 1
    while size < REPEATED_WORDS:
        code = mixed(code[:-size] * np.uint64(0x9E3779B97F4A7C15) + code[size:])
        size *= 2
    whole = owner[:len(code)] == owner[REPEATED_WORDS - 1:]
    code = np.where(whole, code ^ mixed(owner[:len(code)].astype(np.uint64)), mixed(np.arange(len(code), dtype=np.uint64) + np.uint64(1 << 63)))
    ordered = np.sort(code)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return found
    change = np.zeros(len(words) + 1, np.int64)
    first = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, code), len(twice) - 1)] == code)
    change[first] += 1
    change[first + REPEATED_WORDS] -= 1
    return np.cumsum(change[:-1]) > 0


class _Blocks:
    """Names of all blocks of 1, 2, 4, ... words of a sequence, and the suffix array they sort into."""

    def __init__(self, words: np.ndarray):
        n = self.n = len(words)
        self.names: list[np.ndarray] = []
        name = np.unique(words, return_inverse=True)[1].astype(np.int64)
        size = 1
        while True:
            # A block's name is the place of its interval in the suffix array.
            order = np.argsort(name, kind="stable")
            new = np.concatenate([[True], name[order][1:] != name[order][:-1]])
            name = np.empty(n, np.int64)
            name[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            self.names.append(name.astype(np.int32))
            if new.all():
                break
            following = np.zeros(n, np.int64)
            following[:max(n - size, 0)] = name[size:] + 1
            name = name * (n + 1) + following
            size *= 2
        self.suffixes = _WaveletTree(order)

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        a, b = a.copy(), b.copy()
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            inside = np.maximum(a, b) < self.n
            equal = inside & (self.names[level][np.where(inside, a, 0)] == self.names[level][np.where(inside, b, 0)]) & (a != b)
            step = equal.astype(np.int64) << level
            a, b, total = a + step, b + step, total + step
        return total

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``."""
        a, b = a.copy(), b.copy()
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            size = 1 << level
            inside = np.minimum(a, b) >= size
            equal = inside & (self.names[level][np.where(inside, a - size, 0)] == self.names[level][np.where(inside, b - size, 0)]) & (a != b)
            step = equal.astype(np.int64) << level
            a, b, total = a - step, b - step, total + step
        return total

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``start, end, period`` of every run."""
        at, period = [], []
        for level in range(FIRST_LEVEL, len(self.names) - 1):
            for a, p in self._candidates(level):
                at.append(a)
                period.append(p)
        if not at:
            return (np.zeros(0, np.int64),) * 3
        a, p = np.concatenate(at), np.concatenate(period)
        good = (p > 0) & (a + p < self.n)
        a, p = np.unique(np.stack([a[good], p[good]]), axis=1)
        start = a - self.behind(a, a + p)
        end = a + p + self.ahead(a, a + p)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
        start, end, p = start[long], end[long], p[long]
        order = np.lexsort((p, end, start))
        start, end, p = start[order], end[order], p[order]
        first = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)])[:len(start)]
        return start[first], end[first], p[first]

    def _candidates(self, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and possible periods of runs there, from the next occurrences of the aligned blocks."""
        size = 1 << level
        block = np.arange(0, self.n - size + 1, size)
        name = self.names[level]
        low = name[block].astype(np.int64)
        high = low + np.bincount(name, minlength=self.n)[low]
        again = high - low > 1
        block, low, high = block[again], low[again], high[again]
        before = self.suffixes.below(low, high, block + 1)
        for reach in (size + 1, 2 * size):
            until = self.suffixes.below(low, high, block + reach)
            count = until - before
            some = count > 0
            b, lo, hi, first, n = block[some], low[some], high[some], before[some], count[some]
            before = until
            one = self.suffixes.smallest(lo, hi, first)
            yield b, one - b
            more = n > 1
            b, lo, hi, first, n, one = b[more], lo[more], hi[more], first[more], n[more], one[more]
            two = self.suffixes.smallest(lo, hi, first + 1)
            yield b, two - b
            more = n > 2
            b, one, step = b[more], one[more], (two - one)[more]
            # The block has the period ``step``; so has a stretch around it and one around its occurrences.
            yield b, one + self.ahead(one, one + step) - b - self.ahead(b, b + step)
            yield b, one - self.behind(one, one + step) - b + self.behind(b, b + step)


class _WaveletTree:
    """Counts and selects the smallest values within ranges of an array of distinct numbers."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(len(values) - 1).bit_length(), 1)
        self.ones: list[np.ndarray] = []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit) & 1 == 1
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]).astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range ``low`` to ``high`` are less than ``limit``."""
        everything = limit >= 1 << self.bits
        count = np.zeros(len(low), np.int64)
        lo, hi = low, high
        for bit, ones in zip(range(self.bits - 1, -1, -1), self.ones):
            first, last = ones[lo].astype(np.int64), ones[hi].astype(np.int64)
            up = (limit >> bit) & 1 == 1
            count += np.where(up, (hi - last) - (lo - first), 0)
            zeros = len(ones) - 1 - int(ones[-1])
            lo, hi = np.where(up, zeros + first, lo - first), np.where(up, zeros + last, hi - last)
        return np.where(everything, high - low, count)

    def smallest(self, low: np.ndarray, high: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        """The smallest value of each range but for the ``skipped`` smallest ones."""
        out, skipped = np.zeros(len(low), np.int64), skipped.copy()
        lo, hi = low, high
        for bit, ones in zip(range(self.bits - 1, -1, -1), self.ones):
            first, last = ones[lo].astype(np.int64), ones[hi].astype(np.int64)
            zeros_here = (hi - last) - (lo - first)
            up = skipped >= zeros_here
            skipped = np.where(up, skipped - zeros_here, skipped)
            zeros = len(ones) - 1 - int(ones[-1])
            lo, hi = np.where(up, zeros + first, lo - first), np.where(up, zeros + last, hi - last)
            out |= up.astype(np.int64) << bit
        return out
