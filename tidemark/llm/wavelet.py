"""A wavelet matrix: token ids as succinct bit-planes with random access, counting and lookup.

Plane 0 holds every id's highest bit. Each plane's order is the one before it, stably
partitioned by that bit, zeros first. Counts of ones per block make ``rank`` on a plane a
table lookup and a few bytes to count, so an id can be read, or a symbol's occurrences
counted and found, without decoding the rest. A matrix takes one bit per id and plane plus
the counts.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK_BITS = 2048
_HEADER = struct.Struct("<4sQI")
_MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, n: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.n, self.zeros, self.planes, self.ranks = n, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        if len(ids) and int(ids.max()) >> bits:
            raise ValueError(f"an id needs more than {bits} bits")
        n, blocks = len(ids), len(ids) // BLOCK_BITS + 1
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = np.zeros((bits, blocks * BLOCK_BITS // 8), np.uint8)
        zeros = np.zeros(bits, np.uint64)
        for k in range(bits):
            ones = (rest & rest.dtype.type(1 << (bits - 1 - k))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[k, :len(packed)] = packed
            low = rest[~ones]
            zeros[k] = len(low)
            rest = np.concatenate([low, rest[ones]])
        ones = np.bitwise_count(planes.view(np.uint64)).reshape(bits, blocks, -1).sum(axis=2, dtype=np.uint64)
        return cls(n, zeros, planes, np.cumsum(ones, axis=1, dtype=np.uint64) - ones)

    def to_bytes(self) -> bytes:
        return b"".join([_HEADER.pack(_MAGIC, self.n, len(self.zeros)), self.zeros.tobytes(), self.ranks.tobytes(),
                         self.planes.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, n, bits = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks, at = n // BLOCK_BITS + 1, _HEADER.size
        zeros = np.frombuffer(data, np.uint64, bits, at)
        ranks = np.frombuffer(data, np.uint64, bits * blocks, at + 8 * bits).reshape(bits, blocks)
        planes = np.frombuffer(data, np.uint8, bits * blocks * BLOCK_BITS // 8, at + 8 * bits * (1 + blocks))
        return cls(n, zeros, planes.reshape(bits, -1), ranks)

    def _ones(self, k: int, i: int) -> int:
        """Ones among the first ``i`` bits of plane ``k``."""
        block = i // BLOCK_BITS
        tail = np.unpackbits(self.planes[k, block * BLOCK_BITS // 8:(i + 7) // 8], bitorder="little")
        return int(self.ranks[k, block]) + int(tail[:i % BLOCK_BITS].sum())

    def _bit(self, k: int, i: int) -> int:
        return int(self.planes[k, i // 8]) >> (i % 8) & 1

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for k in range(len(self.zeros)):
            bit = self._bit(k, i)
            value = 2 * value + bit
            i = int(self.zeros[k]) + self._ones(k, i) if bit else i - self._ones(k, i)
        return value

    def _range(self, symbol: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``symbol`` before ``end`` lie after the last plane."""
        first, bits = 0, len(self.zeros)
        for k in range(bits):
            a, b = self._ones(k, first), self._ones(k, end)
            if symbol >> (bits - 1 - k) & 1:
                first, end = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                first, end = first - a, end - b
        return first, end

    def rank(self, symbol: int, end: int | None = None) -> int:
        """How often ``symbol`` occurs before position ``end`` (default: anywhere)."""
        if symbol < 0 or symbol >> len(self.zeros):
            return 0
        first, last = self._range(symbol, self.n if end is None else end)
        return last - first

    def select(self, symbol: int, nth: int) -> int:
        """Position of the occurrence number ``nth`` (from 0) of ``symbol``."""
        if not 0 <= nth < self.rank(symbol):
            raise IndexError(nth)
        i = self._range(symbol, self.n)[0] + nth
        bits = len(self.zeros)
        for k in reversed(range(bits)):
            one = symbol >> (bits - 1 - k) & 1
            wanted = i - int(self.zeros[k]) if one else i  # bits of this kind before it
            low, high = 0, self.n
            while low < high:
                mid = (low + high) // 2
                seen = self._ones(k, mid + 1)
                if (seen if one else mid + 1 - seen) > wanted:
                    high = mid
                else:
                    low = mid + 1
            i = low
        return i

    def to_array(self) -> np.ndarray:
        """All ids in order, undoing one partition per plane."""
        bits = len(self.zeros)
        values = np.zeros(self.n, np.uint16 if bits <= 16 else np.uint32)
        for k in reversed(range(bits)):
            ones = np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~ones] = values[:int(self.zeros[k])]
            above[ones] = values[int(self.zeros[k]):] | values.dtype.type(1 << (bits - 1 - k))
            values = above
        return values
