"""Words of whole texts as flat arrays, for operators that hash text.

A word is a run of characters other than space and the control characters
0x09 to 0x0D; A-Z and a-z hash alike.  All functions work on Arrow string
columns piece by piece, so memory follows the largest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a piece of its own.
PIECE_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept and grown as texts need."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of several texts: byte positions, hashes and text borders.

    Words of text ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        low, high = int(bounds[0]), int(bounds[-1])
        self.data = np.frombuffer(data, np.uint8, high - low, low) if high > low else np.empty(0, np.uint8)
        self.bounds = bounds - low
        inside = ~SPACE[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        starts = self.bounds[:-1][self.bounds[:-1] < len(inside)]
        ends = self.bounds[1:][self.bounds[1:] > 0]
        opens[starts] |= inside[starts]
        closes[ends - 1] |= inside[ends - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, blind to the case of A-Z."""
        return hash_spans(self.data, self.start, self.end)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and apart."""
    out = np.empty(len(start), np.uint64)
    inverse = pow(_BASE, -1, 2**64)
    i = 0
    while i < len(out):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + PIECE_BYTES, "right")))
        size = int(end[j - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[low:low + size]] * _power_table(_BASE, size), out=sums[1:])
        first, last = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((sums[last] - sums[first]) * _power_table(inverse, size + 1)[first])
        i = j
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive entries; of all of them
    together if there are fewer, and nothing for nothing."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i:len(hashes) - size + 1 + i]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece hold about ``size`` bytes, or its
    lists as many entries."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        sizes = length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        reach, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = reach[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(reach, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
