"""Hashes of all words of many texts at once, computed on their UTF-8 bytes.

A word's hash is a polynomial in its bytes. Every byte is multiplied by a power that
depends on its place in the block; one segmented sum and the inverse power of the word's
start turn that into a value that depends on the word alone. Sums modulo 2 ** 64 can cancel
out in very long regular words, so those get a cryptographic hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_240_607)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
LONG_WORD = 256  # bytes
_SPACE = np.array([9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _byte_values(letters_only: bool, either_case: bool = True) -> np.ndarray:
    """A random odd value for each byte of a word, and 0 for separators."""
    values = _VALUES.copy()
    if either_case:
        values[65:91] = values[97:123]
    values[_SPACE] = 0
    if letters_only:
        values[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return values


_VALUES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Words are runs of letters and digits (any byte from 128 on counts as a letter), or all but white space.
LETTERS, VISIBLE = _byte_values(True), _byte_values(False)
#: As VISIBLE, but capitals differ from small letters.
EXACT = _byte_values(False, either_case=False)


class _Powers:
    """Powers of the factor and of its inverse, extended when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins, with the end last."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), ends


def byte_blocks(ends: np.ndarray, max_bytes: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``max_bytes`` (one text at least, fewer than 65,536)."""
    first = 0
    while first < len(ends) - 1:
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1)
        end = min(end, first + 65_535)
        yield first, end
        first = end


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes that begin at ``starts``; each ends at the next separator or start."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(data))
    terms = values[data]
    terms *= up[:len(data)]
    hashes = mix(np.add.reduceat(terms, starts) * down[starts])
    stops = np.append(starts[1:], len(data))
    for i in np.flatnonzero(stops - starts >= LONG_WORD).tolist():
        word = values[data[starts[i]:stops[i]]]
        word = word[word != 0]  # separators may follow it
        if len(word) >= LONG_WORD:
            hashes[i] = int.from_bytes(blake2b(word.tobytes(), digest_size=8).digest(), "little")
    return hashes


def hash_words(data: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the texts ``data[ends[i]:ends[i + 1]]``: the words' hashes, where each starts, and words per text."""
    base = int(ends[0])
    data, ends = data[base:int(ends[-1])], ends - base
    inside = values[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    per_text = np.diff(np.searchsorted(starts, ends))
    return hash_runs(data, starts, values), starts + base, per_text


def spell_words(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, values: np.ndarray) -> list[bytes]:
    """The bytes of the words that begin at ``starts``; a word ends at the next separator or with its text."""
    base, last = int(ends[0]), int(ends[-1])
    breaks = np.append(np.flatnonzero(values[data[base:last]] == 0) + base, last)
    stops = np.minimum(breaks[np.searchsorted(breaks, starts)], ends[np.searchsorted(ends, starts, side="right")])
    raw = data[base:last].tobytes()
    return [raw[a:b] for a, b in zip((starts - base).tolist(), (stops - base).tolist(), strict=True)]
