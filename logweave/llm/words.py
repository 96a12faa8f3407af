"""Hashed word shingles of Arrow text columns, computed for a whole batch at once.

Words are runs of anything but spaces and the control characters 0x09 to
0x0D; A-Z count as a-z. A text's shingles are its runs of five words; a text
with fewer words has its whole word sequence as the only one, and a text
without words has none. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 19

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15 | 5
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@cache
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse for a whole block; only tasks that hash words hold them."""
    return _powers(_BASE, BLOCK_BYTES * 2), _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES * 2)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits well mixed (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def memory_returned(step: Callable) -> Callable:
    """A step of ``mapInArrow`` that leaves no memory of its batches with the Python worker, which waits for later tasks."""

    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return run


def text_batches(column: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``most_bytes`` each; a longer text is a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield first, last
        first = last


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column back to back, and where each text begins (one more at the end)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw and bounds[-1] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = _BREAK,
                codes: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the texts that lie back to back in ``data``, and the text each belongs to.

    ``breaks`` marks the bytes between words; bytes with equal ``codes`` count as equal.
    """
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):  # a block ends between words
            gaps = np.flatnonzero(breaks[data[end:end + BLOCK_BYTES]])
            end = end + int(gaps[0]) if len(gaps) else min(end + BLOCK_BYTES, len(data))
            if len(gaps):
                break
        block = data[at:end]
        word = ~breaks[block]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        edges = bounds[np.searchsorted(bounds, at, "left"):np.searchsorted(bounds, end, "left")] - at
        first[edges] |= word[edges]
        edges = edges[edges > 0] - 1
        last[edges] |= word[edges]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        n = len(block)
        powers, inverses = _block_powers() if n <= 2 * BLOCK_BYTES else (
            _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes[block] * powers[:n], out=sums[1:])
        hashes.append(mixed((sums[last + 1] - sums[first]) * inverses[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.searchsorted(bounds, np.concatenate(starts), "right") - 1


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, repeats included, and where each text's begin (one more at the end)."""
    word, text = word_hashes(*flat(column))
    counts = np.bincount(text, minlength=len(column))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    # The whole sequence of a text with fewer words ends in its length instead of the missing words.
    padded = np.concatenate([word, np.zeros(SHINGLE_WORDS, np.uint64)])
    owner = np.concatenate([text, np.full(SHINGLE_WORDS, -1)])
    total = np.zeros(len(word), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        here = padded[k:k + len(word)] if k == 0 else np.where(
            owner[k:k + len(word)] == text, padded[k:k + len(word)], np.uint64(k))
        total = (total + here) * _STEP
    whole = owner[SHINGLE_WORDS - 1:SHINGLE_WORDS - 1 + len(word)] == text
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole[firsts[few]] = True
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    return mixed(total[whole]), np.concatenate([[0], np.cumsum(sizes)])


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    values, firsts = shingles(column)
    return [np.unique(values[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
