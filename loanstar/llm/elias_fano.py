"""Elias-Fano coding of non-decreasing integers.

Of n values up to u, each keeps its low log2(u / n) bits as they are. The high
parts are written as one bit vector, in which value i sets bit (high part + i).
That takes about 2 + log2(u / n) bits a value, and any value can be read on its
own: the position of the i-th set bit gives its high part. Counts of set bits
before every 64th byte lead to that position without a scan.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<qqBxxxI")
_STEP = 64


def _pack(values: np.ndarray, bits: int) -> bytes:
    if not bits:
        return b""
    spread = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def encode(values: np.ndarray) -> bytes:
    """Bytes for a non-decreasing array of 64-bit integers; the array may be empty."""
    values = np.asarray(values, np.int64)
    n, base = len(values), int(values[0]) if len(values) else 0
    rest = values.view(np.uint64) - np.uint64(base % 2**64)
    low = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
    high = (rest >> np.uint64(low)).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(high[-1]) + 1 if n else 0, np.uint8)
    bits[high] = 1
    vector = np.packbits(bits, bitorder="little").tobytes()
    return _HEADER.pack(n, base, low, len(vector)) + vector + _pack(rest, low)


class EliasFano:
    """Reads values from the bytes at `start`; `end` is where they stop."""

    def __init__(self, data: bytes, start: int = 0):
        self.n, self.base, self.low, length = _HEADER.unpack_from(data, start)
        start += _HEADER.size
        self.high = np.frombuffer(data, np.uint8, length, start)
        self.end = start + length + -(-self.n * self.low // 8)
        self.rest = np.frombuffer(data, np.uint8, self.end - start - length, start + length)
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, length, _STEP)))]) if length else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """Value i."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        bits = np.unpackbits(self.high[block * _STEP : (block + 1) * _STEP], bitorder="little")
        place = block * _STEP * 8 + int(np.flatnonzero(bits)[i - self.before[block]])
        value = place - i
        if self.low:
            first = i * self.low
            own = np.unpackbits(self.rest[first // 8 : -(-(first + self.low) // 8)], bitorder="little")[first % 8 :][: self.low]
            value = (value << self.low) | sum(int(bit) << k for k, bit in enumerate(own))
        return self.base + value

    def all(self) -> np.ndarray:
        """All values in order."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        values = high.astype(np.uint64) << np.uint64(self.low)
        if self.low:
            bits = np.unpackbits(self.rest, bitorder="little")[: self.n * self.low].reshape(self.n, self.low)
            values |= (bits.astype(np.uint64) << np.arange(self.low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (values + np.uint64(self.base % 2**64)).view(np.int64)
