"""Hash the words of Arrow text columns with numpy, without making Python strings.

Functions here run inside Spark tasks. They read an Arrow column's own bytes, a
few megabytes at a time, whatever the length of a text or of a batch.

Words are runs of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED = _BYTE.copy()
_LOWERED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of at most ``most`` bytes.

    A longer text comes alone. Nulls come as empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of all words, and where each row's words begin (with the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    white = _WHITE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = white[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~white)
    edge[1:-1] = white[1:]
    edge[offsets] = True
    ends = np.flatnonzero(edge[1:] & ~white)
    return starts, ends, np.searchsorted(starts, offsets).astype(np.int64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each row's words begin (with the end)."""
    starts, ends, rows = word_spans(data, offsets)
    if not len(data):
        return np.zeros(0, np.uint64), rows
    # A word's bytes times powers of the base, as the difference of two running
    # sums, moved back to power 0.
    sums = (_LOWERED if lower else _BYTE)[data]
    sums *= _power_table(_BASE, len(data))
    np.cumsum(sums, out=sums)
    hashes = sums[ends]
    hashes[1:] -= sums[starts[1:] - 1]
    if len(starts) and starts[0]:
        hashes[0] -= sums[starts[0] - 1]
    hashes *= _power_table(pow(_BASE, -1, 2**64), len(data))[starts]
    return mixed(hashes), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``k`` words, and where each row's windows begin.

    A row with fewer words has one window of all its words; one without words has none.
    """
    counts = np.diff(rows)
    n = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(begin[-1]) + np.repeat(rows[:-1] - begin[:-1], n)
    short = np.repeat(np.where(counts < k, counts, k), n)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words, np.zeros(k, np.uint64)))
    few = np.flatnonzero(short < k)
    for j in range(k):
        part = padded[at + j] * _PLACE[j]
        part[few[short[few] <= j]] = 0
        out += part
    return mixed(out), begin


class SpanHashes:
    """Hashes of any strings of ``units``, which are bytes or word hashes."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum((_BYTE[units] if units.dtype == np.uint8 else units) * _power_table(_BASE, len(units)),
                  out=self.sums[1:])
        self.back = _power_table(pow(_BASE, -1, 2**64), len(units) + 1)

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all strings of ``size`` units, by the place where each begins. Only their high bits are mixed."""
        n = max(0, len(self.sums) - size)
        return (self.sums[size:] - self.sums[:n]) * self.back[:n]

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings [begin, end)."""
        return mixed((self.sums[end] - self.sums[begin]) * self.back[begin])
