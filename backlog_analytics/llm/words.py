"""Hashes of the words of Arrow text columns, computed for a whole batch at once with numpy.

A word is a run of letters, digits and non-ASCII characters; ASCII letters count as lower case. Each word gets a
64-bit polynomial hash taken from running sums over the UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def _folding_table() -> bytes:
    """Each byte's lower-case form within a word, or 0 where the byte separates words."""
    return bytes(b if chr(b).isalnum() or b >= 0x80 else 0 for b in range(256)).lower()


FOLD = _folding_table()
_FOLD = np.frombuffer(FOLD, np.uint8)


def _powers(base: int) -> np.ndarray:
    out = np.full(CHUNK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's start in them (one more entry than rows); nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds at most ``most_bytes`` in each part; a longer text gets its own part."""
    sizes = np.cumsum(np.diff(utf8(batch.column(column))[1]))
    at = 0
    while at < len(batch):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(at, end - at)
        at = end


class Words:
    """The words of a text column in order.

    ``hashes`` holds one value a word, ``stems`` one for its first five bytes, ``rows`` the row each word is in, and
    ``bounds`` where each row's words start.
    """

    def __init__(self, texts: pa.Array, with_stems: bool = False):
        data, offsets = utf8(texts)
        folded = _FOLD[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = folded != 0
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
        first[cuts] = inside[1:-1][cuts]
        last[cuts - 1] = inside[1:-1][cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(starts, offsets)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.lengths = ends - starts
        self.hashes = self._hash(folded, starts, ends)
        self.stems = self._hash(folded, starts, np.minimum(ends, starts + 5)) if with_stems else None

    @staticmethod
    def _hash(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out, i = np.zeros(len(starts), np.uint64), 0
        while i < len(starts):
            low = starts[i]
            j = int(np.searchsorted(ends, low + CHUNK, "right"))
            if j <= i:  # one word longer than a chunk
                out[i] = int.from_bytes(hashlib.blake2b(folded[low:ends[i]].tobytes(), digest_size=8).digest(), "little")
                i += 1
                continue
            part = folded[low:ends[j - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _UP[:len(part)], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * _DOWN[starts[i:j] - low]
            i = j
        return mix(out)
