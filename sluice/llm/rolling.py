"""Hashes of any byte range of a column of texts, computed for a whole batch at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: An odd multiplier has an inverse modulo 2**64, which moves a range's hash to position 0.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """Polynomial hashes modulo 2**64 of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(BASE, max(1, len(data)))[:len(data)], out=self.sums[1:])
        self.inverse = _powers_of(BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_every(self, length: int) -> np.ndarray:
        """The hash of each range of this length, by its start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


@dataclass
class Pieces:
    """Consecutive texts, or overlapping parts of a long one, laid end to end in one buffer."""

    data: np.ndarray
    row: np.ndarray      # of each piece: its text's row in the batch
    shift: np.ndarray    # where it starts in its text
    start: np.ndarray    # where it starts in data
    end: np.ndarray


def pieces(texts: pa.Array, size: int = 1 << 18, overlap: int | None = None) -> Iterator[Pieces]:
    """Cut a string column into buffers of about `size` bytes; a null counts as empty.

    With an overlap, texts longer than `size` are cut into parts that share
    that many bytes; without one, a long text is a buffer of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_string(texts.type):
        texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        rows = np.arange(first, last)
        lo, hi = offsets[first], offsets[last]
        if overlap is not None and hi - lo > size:
            for at in range(0, max(1, hi - lo - overlap), size - overlap):
                part = data[lo + at:min(hi, lo + at + size)]
                yield Pieces(part, rows, np.array([at]), np.array([0]), np.array([len(part)]))
        else:
            yield Pieces(data[lo:hi], rows, np.zeros(len(rows), np.int64), offsets[first:last] - lo, offsets[first + 1:last + 1] - lo)
        first = last
