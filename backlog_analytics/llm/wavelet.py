"""A wavelet matrix: a sequence of integers as bit planes that answer lookups without being unpacked.

Plane 0 holds the highest bit of every value. Each next plane holds the next bit after a stable split of the values
by the bit before it, zeros first. Running counts of ones, every 512 bits, make ``rank`` and ``select`` short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 512
STEP = 1 << 16


def _parts(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Parts of a plane that fit the processor's cache, with where their zeros and ones are."""
    for at in range(0, len(bits), STEP):
        part = bits[at:at + STEP]
        yield slice(at, at + STEP), np.flatnonzero(~part), np.flatnonzero(part)


class WaveletMatrix:
    """``planes``: one row of packed bits a level; ``ones``: ones before each block; ``zeros``: zeros in each plane."""

    def __init__(self, size: int, planes: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
        self.size, self.planes, self.zeros, self.ones = size, planes, zeros, ones

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(values.max(initial=0)).bit_length())
        values = values.astype(np.uint16 if levels <= 16 else np.uint32)
        width = (len(values) // BLOCK + 1) * BLOCK // 8
        planes, zeros = np.zeros((levels, width), np.uint8), np.zeros(levels, np.int64)
        for level in range(levels):
            bits = (values & values.dtype.type(1 << (levels - 1 - level))) != 0
            packed = np.packbits(bits, bitorder="little")
            planes[level, :len(packed)] = packed
            low, high = 0, len(values) - np.count_nonzero(bits)
            zeros[level], split = high, np.empty_like(values)
            for part, rest, ones in _parts(bits):
                part = values[part]
                split[low:low + len(rest)] = part[rest]
                split[high:high + len(ones)] = part[ones]
                low, high = low + len(rest), high + len(ones)
            values = split
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(levels, -1, BLOCK // 64).sum(axis=2, dtype=np.uint32)
        ones = np.zeros((levels, counts.shape[1] + 1), np.uint32)
        np.cumsum(counts, axis=1, out=ones[:, 1:])
        return cls(len(values), planes, zeros, ones)

    def values(self) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            low, high, merged = 0, int(self.zeros[level]), np.empty_like(out)
            out[high:] |= out.dtype.type(1 << (len(self.planes) - 1 - level))
            for part, rest, ones in _parts(bits):
                part = merged[part]
                part[rest] = out[low:low + len(rest)]
                part[ones] = out[high:high + len(ones)]
                low, high = low + len(rest), high + len(ones)
            out = merged
        return out

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block = at // BLOCK
        rest = self.planes[level, block * BLOCK // 8:at // 8]
        last = int(self.planes[level, at // 8]) & ((1 << at % 8) - 1) if at % 8 else 0
        return int(self.ones[level, block]) + int(np.bitwise_count(rest).sum()) + last.bit_count()

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Where the ``nth`` (from 0) such bit of a plane is."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            low, high = (low, middle) if (ones if bit else middle + 1 - ones) > nth else (middle + 1, high)
        return low

    def access(self, at: int) -> int:
        """The value at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, at // 8]) >> at % 8 & 1
            ones = self._rank(level, at)
            at = int(self.zeros[level]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.planes)):
            before, until = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = int(self.zeros[level]) + before, int(self.zeros[level]) + until
            else:
                start, end = start - before, end - until
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of a value among the first ``end`` (default: all)."""
        if value >> len(self.planes):
            return 0
        start, end = self._range(value, self.size if end is None else end)
        return end - start

    def find(self, value: int, nth: int = 0) -> int:
        """Position of the ``nth`` occurrence (from 0) of a value, or -1."""
        if nth < 0 or nth >= self.count(value):
            return -1
        at = self._range(value, self.size)[0] + nth
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - int(self.zeros[level]) if bit else at)
        return at
