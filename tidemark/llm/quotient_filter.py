"""Counting quotient filters for n-grams of 64-bit word ids: compact, and exact.

An n-gram is its word ids side by side. An invertible permutation first spreads n-grams
evenly. Then the leading bits, the quotient, only say in which run an entry lies, and all
other bits, the remainder, are stored there. As no bit of the remainder is cut off, two
n-grams never share an entry, and reading a filter gives the n-grams back. Most counts take
one byte.

Entries are sorted, so a filter can be cut into slices by its leading bits, and filters of
the same slice merge like sorted lists.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np

_HEADER = struct.Struct("<QQQBB")
_LANE = np.dtype("<u8")
_BIG = 255  # a count byte of this value refers to the list of large counts


def _spread(keys: np.ndarray) -> np.ndarray:
    """Permute n-grams (rows of word ids); applying it again undoes it.

    The first id is combined with a value that depends on all the others alone.
    """
    out = keys.copy()
    if keys.shape[1] > 1:
        h = np.zeros(len(keys), np.uint64)
        for i in range(1, keys.shape[1]):
            h = (h ^ keys[:, i]) * np.uint64(0x9FB21C651E98DF25)
            h ^= h >> np.uint64(32)
        out[:, 0] ^= h
    return out


def leading_bits(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits of each permuted n-gram, as 64-bit integers."""
    return (_spread(ngrams)[:, 0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(ngrams), np.int64)


class CountingQuotientFilter:
    """Permuted n-grams in ascending order, each once, with their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts

    @classmethod
    def count(cls, ngrams: np.ndarray, counts: np.ndarray) -> CountingQuotientFilter:
        """A filter of n-grams that may repeat, each occurring ``counts`` times."""
        return cls._sorted(_spread(ngrams), counts)

    @classmethod
    def _sorted(cls, keys: np.ndarray, counts: np.ndarray) -> CountingQuotientFilter:
        order = np.argsort(keys[:, 0], kind="stable")  # runs of earlier filters are in order already
        ordered = keys[order]
        equal = ordered[1:] == ordered[:-1]
        if (equal[:, 0] & ~equal.all(axis=1)).any():  # other n-grams with the same first part: sort by all parts
            order = np.lexsort(keys.T[::-1])
            ordered = keys[order]
            equal = ordered[1:] == ordered[:-1]
        first = np.flatnonzero(np.append(True, ~equal.all(axis=1))) if len(keys) else np.zeros(0, np.int64)
        sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
        return cls(ordered[first], sums)

    @classmethod
    def merge(cls, filters: Sequence[CountingQuotientFilter]) -> CountingQuotientFilter:
        return cls._sorted(np.concatenate([f.keys for f in filters]), np.concatenate([f.counts for f in filters]))

    def ngrams(self) -> np.ndarray:
        """The n-grams that were counted, in the order of ``counts``."""
        return _spread(self.keys)

    def slices(self, bits: int) -> Iterator[tuple[int, CountingQuotientFilter]]:
        """Cut by the first ``bits`` bits; slices without an entry are left out."""
        slot = self.keys[:, 0] >> np.uint64(64 - bits) if bits else np.zeros(len(self.keys), np.uint64)
        cuts = np.flatnonzero(np.diff(slot)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(slot)], strict=True):
            if a < b:
                yield int(slot[a]), CountingQuotientFilter(self.keys[a:b], self.counts[a:b])

    def to_bytes(self) -> bytes:
        """Run lengths by quotient, remainders and counts.

        The quotient has as many whole bytes as leave four entries or more in an average run.
        """
        n, lanes = self.keys.shape
        head, size = self.keys[:, 0], 0
        while size < 4 and n and 4 * (int(head[-1] >> np.uint64(56 - 8 * size)) - int(head[0] >> np.uint64(56 - 8 * size)) + 1) <= n:
            size += 1
        quotient = head >> np.uint64(64 - 8 * size) if size else np.zeros(n, np.uint64)
        first = int(quotient[0]) if n else 0
        runs = np.bincount((quotient - np.uint64(first)).astype(np.int64)).astype("<u4")
        rest = np.ascontiguousarray(head, _LANE).view(np.uint8).reshape(n, 8)[:, :8 - size]
        large = self.counts >= _BIG
        return b"".join([_HEADER.pack(n, first, len(runs), lanes, size), runs.tobytes(), rest.tobytes(),
                         np.ascontiguousarray(self.keys[:, 1:], _LANE).tobytes(),
                         np.where(large, _BIG, self.counts).astype(np.uint8).tobytes(), self.counts[large].astype("<i8").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        n, first, n_runs, lanes, size = _HEADER.unpack_from(data)
        at = _HEADER.size

        def take(dtype: str | type, count: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(data, dtype, count, at)
            at += values.nbytes
            return values

        runs = take("<u4", n_runs)
        head = np.zeros((n, 8), np.uint8)
        head[:, :8 - size] = take(np.uint8, n * (8 - size)).reshape(n, 8 - size)
        keys = np.empty((n, lanes), np.uint64)
        keys[:, 0] = head.view(_LANE)[:, 0]
        if size:
            keys[:, 0] |= np.repeat(np.arange(n_runs, dtype=np.uint64) + np.uint64(first), runs) << np.uint64(64 - 8 * size)
        keys[:, 1:] = take(_LANE, n * (lanes - 1)).reshape(n, lanes - 1)
        counts = take(np.uint8, n).astype(np.int64)
        large = np.flatnonzero(counts == _BIG)
        counts[large] = take("<i8", len(large))
        return cls(keys, counts)
