"""Token ids of whole texts under a vocabulary that drops white space, one worker-wide table of pieces.

The vocabulary parts a word into runs of letters, single digits, runs of punctuation and
English contractions, and never joins two of them. Such pieces are far fewer than words, so
texts are cut into pieces on their bytes, and the library encodes each piece when it is
first met. Words with other characters than ASCII and Latin letters stay whole.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm.token_counts import load_tokenizer
from tidemark.llm.word_hash import EXACT, byte_blocks, hash_runs, text_bytes

ID_TYPE = np.dtype("<u4")
_WORD_END = "</w>"

#: Kinds of bytes. Two-byte letters up to U+023F lower-case to one letter each. A word with
#: ``<`` may hold a special token, so it is OTHER, as are all characters not listed here.
BLANK, LETTER, DIGIT, MARK, OTHER = range(5)
_KINDS = np.full(256, OTHER, np.uint8)
_KINDS[33:127] = MARK
_KINDS[ord("<")] = OTHER
_KINDS[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xC9)]] = LETTER
_KINDS[48:58] = DIGIT
_KINDS[[*range(9, 14), 32]] = BLANK
_NOT_LETTERS = [c.encode() for c in "×÷İ"]  # two signs, and a capital that becomes two characters
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces(NamedTuple):
    """Pieces of consecutive texts: ``data[starts[i]:]`` up to the next start or blank."""

    data: np.ndarray  # A-Z in lower case, but in whole words
    starts: np.ndarray
    whole: np.ndarray  # which pieces are words that only the library can part
    per_text: np.ndarray

    def stops(self, which: np.ndarray) -> np.ndarray:
        blanks = np.append(np.flatnonzero(_KINDS[self.data] == BLANK), len(self.data))
        return np.minimum(np.append(self.starts, len(self.data))[which + 1], blanks[np.searchsorted(blanks, self.starts[which])])


def cut_pieces(data: np.ndarray, ends: np.ndarray) -> Pieces:
    """The pieces of the texts ``data[ends[i]:ends[i + 1]]``."""
    data, ends = np.append(data[int(ends[0]):int(ends[-1])], np.full(4, 32, np.uint8)), ends - ends[0]
    kind, small = _KINDS[data], _LOWER[data]
    for first, second in _NOT_LETTERS:
        kind[:-1][(data[:-1] == first) & (data[1:] == second)] = OTHER
    changes = np.append(True, kind[1:] != kind[:-1])
    changes[ends[:-1]] = True
    seen = kind != BLANK
    words = seen & np.append(True, ~seen[:-1])
    words[ends[:-1]] = seen[ends[:-1]]
    begins = seen & (changes | (kind == DIGIT))

    # An apostrophe alone between other kinds takes the letters of a contraction with it.
    at = np.flatnonzero(data == ord("'"))
    at = at[begins[at] & begins[at + 1] & (kind[at + 1] == LETTER) & ~words[at + 1]]
    one, two = small[at + 1], small[at + 2]
    short = np.isin(one, list(b"stmd"))
    long = ~begins[at + 2] & (((two == ord("e")) & np.isin(one, list(b"rv"))) | ((one == ord("l")) & (two == ord("l"))))
    begins[at[short | long] + 1] = False
    rest = np.append(at[short] + 2, at[long] + 3)
    begins[rest] |= kind[rest] == LETTER

    others, whole = np.flatnonzero(kind == OTHER), np.zeros(len(data), bool)
    if len(others):
        is_whole = np.zeros(int(words.sum()), bool)
        is_whole[np.searchsorted(np.flatnonzero(words), others, side="right") - 1] = True
        whole = is_whole[np.cumsum(words) - 1]
        begins &= words | ~whole
        small = np.where(whole, data, small)
    starts = np.flatnonzero(begins)
    return Pieces(small, starts, whole[starts], np.diff(np.searchsorted(starts, ends)))


def _slices(flat: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``flat[first[i]:first[i] + length[i]]`` for all i, one after the other."""
    return flat[np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())]


class PieceIds:
    """The ids of each piece met so far, by the piece's hash.

    New pieces are encoded many to a text; the vocabulary marks the last token of each, which
    tells them apart again. ``limit`` bounds the memory: a table about to outgrow it keeps
    the pieces just asked for. Results don't depend on it.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        self.tokenizer, self.limit = load_tokenizer(path), limit
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True
        self.hashes, self.length, self.flat = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, ID_TYPE)
        self.first = self.length

    def _encode(self, pieces: Pieces, which: np.ndarray, per_text: int) -> list[np.ndarray]:
        """Ids of texts that hold ``per_text`` pieces each, with blanks between them."""
        length = pieces.stops(which) - pieces.starts[which] + 1
        ends = np.cumsum(length)
        spelled = _slices(pieces.data, pieces.starts[which], length)
        spelled[ends - 1] = 32
        raw, cuts = spelled.tobytes(), [0, *ends[per_text - 1:-1:per_text].tolist(), len(spelled)]
        texts = [raw[a:b - 1].decode() for a, b in pairwise(cuts)]
        return [np.array(e.ids, ID_TYPE) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: Pieces, hashes: np.ndarray, which: np.ndarray, per_text: int = 64) -> None:
        whole = pieces.whole[which]
        flat, length = [self.flat], np.zeros(len(which), np.int64)
        if not whole.all():
            flat += self._encode(pieces, which[~whole], per_text)
            length[~whole] = np.diff(np.flatnonzero(self.last[np.concatenate(flat[1:])]), prepend=-1)
        if whole.any():
            ids = self._encode(pieces, which[whole], 1)
            flat += ids
            length[whole] = [len(i) for i in ids]
        order = np.argsort(whole, kind="stable")  # as their ids were added
        hashes, length = hashes[order], length[order]
        first = len(self.flat) + np.cumsum(length) - length
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.flat = hashes[order], np.concatenate(flat)
        self.first, self.length = np.append(self.first, first)[order], np.append(self.length, length)[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        return at, known

    def look_up(self, pieces: Pieces, hashes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces ``which``, one piece after the other, and how many each has; ``hashes`` ascend."""
        at, known = self._find(hashes)
        if not known.all():
            if len(self.hashes) + len(hashes) - known.sum() > self.limit:
                kept = at[known]
                self.flat, self.length = _slices(self.flat, self.first[kept], self.length[kept]), self.length[kept]
                self.hashes, self.first = self.hashes[kept], np.cumsum(self.length) - self.length
            self._learn(pieces, hashes[~known], which[~known])
            at = self._find(hashes)[0]
        return _slices(self.flat, self.first[at], self.length[at]), self.length[at]


@functools.lru_cache(maxsize=2)
def _table(path: str) -> PieceIds:
    return PieceIds(path)


def encode_texts(path: str, texts: pa.Array, end_id: int) -> Iterator[bytes]:
    """Per text, its ids and then ``end_id``, as little-endian unsigned 32-bit integers.

    Each distinct piece of a block is looked up once; the texts are then put together from
    the places of their pieces.
    """
    table, (data, ends) = _table(path), text_bytes(texts)
    for a, b in byte_blocks(ends, 1 << 21):
        pieces = cut_pieces(data, ends[a:b + 1])
        hashes, which, used = np.unique(hash_runs(pieces.data, pieces.starts, EXACT), return_index=True, return_inverse=True)
        flat, lengths = table.look_up(pieces, hashes, which)
        flat, lengths = np.append(flat, ID_TYPE.type(end_id)), np.append(lengths, 1)
        used = np.insert(used, np.cumsum(pieces.per_text), len(hashes))
        size = lengths[used]
        joined = _slices(flat, (np.cumsum(lengths) - lengths)[used], size).tobytes()
        cuts = [0, *(np.cumsum(size)[np.cumsum(pieces.per_text + 1) - 1] * ID_TYPE.itemsize).tolist()]
        yield from (joined[i:j] for i, j in pairwise(cuts))
