"""Whole columns of text as numpy arrays: word bounds, word hashes and n-gram hashes.

The functions work on slices of an Arrow batch that hold about half a MB of text, so the memory of
a task does not depend on how long its documents are (beyond the longest single one).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MUL = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: The C library's own way to shrink the heap, where it has one.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def release_memory() -> None:
    """Give freed memory back to the system; workers live on after their tasks, beside those of other steps."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``size`` bytes (one row at least).

    What the caller freed meanwhile is released after the last one.
    """
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each row starts (null: empty)."""
    rows = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(rows.buffers()[1], np.int64, len(rows) + 1, rows.offset * 8)
    if rows.buffers()[2] is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(rows.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between white space, and the first word of each row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, from running sums of byte values times powers."""
    if len(_powers[0]) < len(data) + 1:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        with np.errstate(over="ignore"):
            for i, base in enumerate((_BASE, inverse)):
                _powers[i] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(len(data), SLICE_BYTES), base)]))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def gram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and where each row's runs start.

    A row with fewer words has one run of all its words; a row without words has none.
    """
    counts = np.diff(first)
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(grams)])
    at = np.repeat(first[:-1] - bounds[:-1], grams) + np.arange(bounds[-1])
    size = np.repeat(np.minimum(counts, n), grams)
    out = size.astype(np.uint64)
    for k in range(n):
        inside = size > k
        out[inside] = mix(out[inside] * _MUL + words[at[inside] + k])
    return out, bounds


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``counts[0]`` values, then the next, end to end."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
