"""Polynomial hashes of byte ranges, computed for whole Arrow batches of texts at once.

A batch of texts is one contiguous byte buffer. Prefix sums over it give the hash
of any byte range in constant time, so words, character runs and long passages are
hashed without a Python loop over them. Hashes are taken modulo 2**64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 64, size=256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all its bits (bijective on 64 bits)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    first = column.offset
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[first : first + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def powers_of(x: int, count: int) -> np.ndarray:
    """1, x, x**2, ... modulo 2**64."""
    factors = np.full(count, x, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class RangeHasher:
    """Hashes of any byte range of blocks of up to ``capacity`` bytes."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.powers, self.inverses = (powers_of(x, capacity + 1) for x in (BASE, INVERSE))

    def load(self, block: np.ndarray) -> None:
        """Take the block whose ranges :meth:`ranges` hashes next."""
        self.sums = np.empty(len(block) + 1, np.uint64)
        self.sums[0] = 0
        np.cumsum(BYTE_VALUES[block] * self.powers[: len(block)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hash of each run of ``length`` bytes, by start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.inverses[:n]

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start up to its end."""
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Kind of each byte for words between white space (0), and for runs of letters (1) and of signs (2).
WORDS = np.ones(256, np.uint8)
WORDS[[32, *range(9, 14)]] = 0
RUNS = WORDS.copy()
RUNS[[i for i in range(33, 128) if not chr(i).isalnum()]] = 2


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, stem: int | None = None, kinds: np.ndarray = WORDS, size: int = 1 << 18
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the n + 1 offsets of each text's words.

    A word is a run of bytes of one kind other than 0. With ``stem``, only its first so
    many bytes count. A word that is longer than ``size`` bytes counts as several.
    """
    data = LOWER[data]
    kind = kinds[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    hasher, hashes, starts, at = RangeHasher(min(size, len(data))), [], [], 0
    while at < len(data):
        stop = min(at + size, len(data))
        if stop < len(data) and len(breaks := np.flatnonzero(kind[at:stop] == 0)):
            stop = at + breaks[-1] + 1
        here = kind[at:stop]
        edge = new_text[at : stop + 1].copy()
        edge[1:-1] |= here[1:] != here[:-1]
        edge[0] = edge[-1] = True
        edges = np.flatnonzero(edge)
        word = here[edges[:-1]] > 0
        begins, ends = edges[:-1][word], edges[1:][word]
        if stem:
            ends = np.minimum(ends, begins + stem)
        hasher.load(data[at:stop])
        hashes.append(mix(hasher.ranges(begins, ends)))
        starts.append(begins + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
