"""Byte-level BPE encoding and decoding in batched NumPy merge rounds.

The symbols of many words lie in one flat array. Each round looks every neighbouring pair
up by binary search in the sorted pair keys, finds the lowest merge rank within each word,
and applies that merge everywhere it occurs; words without a known pair are finished and
leave the array. The number of rounds depends on the longest word's merges, not on how
many words there are.

A null text counts as empty; an empty text has no tokens. Repeated rows give repeated
results, and only the id and text columns are read, so other columns can't clash.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.corpus import id_and_text, text_blocks
from tidemark.llm.pieces import PieceTable, restore_blank, spaced_pieces, split_spaced

#: How a text is split into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(0x100)]


class ByteBPE:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        keys = left * self.size + right
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)[order]
        symbols = byte_symbols()
        self._byte_ids = np.array([vocab[s] for s in symbols], np.int64)
        self._byte_ranks, self._byte_merged = self._look_up(np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256))

        byte_of = {s: b for b, s in enumerate(symbols)}
        token_bytes = [b""] * self.size
        for token, i in vocab.items():
            token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            token_bytes[i] = token.encode()
        self._token_len = np.array([len(t) for t in token_bytes], np.int64)
        self._token_at = np.cumsum(self._token_len) - self._token_len
        self._token_bytes = np.frombuffer(b"".join(token_bytes), np.uint8)

        self._words = regex.compile(WORD_PATTERN)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merge rank of every pair of symbols, and the symbol it becomes."""
        if not len(self._keys):
            return np.full(len(left), _NO_RANK), np.zeros(len(left), np.int64)
        keys = left * self.size + right
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_RANK), self._merged[at]

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        if self._specials is None or not self._specials.search(text):
            return self._words.findall(text)
        parts = self._specials.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._words.findall(part))]

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has."""
        special = [i for i, w in enumerate(words) if w in self.special]
        raw = [b"" if w in self.special else w.encode() for w in words] if special else [w.encode() for w in words]
        ids, counts = self.merge_bytes(np.frombuffer(b"".join(raw), np.uint8), np.fromiter(map(len, raw), np.int64, len(raw)))
        if special:
            ids = np.insert(ids, np.cumsum(counts)[special], [self.special[words[i]] for i in special])
            counts[special] = 1
        return ids, counts

    def merge_bytes(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words whose bytes follow each other in ``data``, and how many each word has."""
        sym, word = self._byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        rank, merged = np.full(len(sym), _NO_RANK), np.zeros(len(sym), np.int64)  # of each symbol with the next one
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        inside = word[:-1] == word[1:]
        rank[:-1][inside], merged[:-1][inside] = self._byte_ranks[pairs[inside]], self._byte_merged[pairs[inside]]
        done_sym, done_word = [], []
        while len(sym):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            active = best != _NO_RANK
            done_sym.append(sym[~active])
            done_word.append(word[~active])
            merge = np.flatnonzero((rank == best) & active)
            if len(merge):
                # In a run such as "aaaa" the pairs overlap: take every other one from its start.
                first = np.append(True, np.diff(merge) != 1)
                run_start = np.maximum.accumulate(np.where(first, np.arange(len(merge)), 0))
                merge = merge[(np.arange(len(merge)) - run_start) % 2 == 0]
                sym[merge] = merged[merge]
                active[merge + 1] = False
            new = np.zeros(len(sym), bool)
            new[merge] = True
            sym, word, rank, merged, new = (v[active] for v in (sym, word, rank, merged, new))
            # Only pairs with a merged symbol have changed.
            new[:-1] |= new[1:]
            new = np.flatnonzero(new)
            rank[new] = _NO_RANK
            new = new[new < len(sym) - 1]
            new = new[word[new] == word[new + 1]]
            rank[new], merged[new] = self._look_up(sym[new], sym[new + 1])
        sym, word = np.concatenate([*done_sym, sym]), np.concatenate([*done_word, word])
        return sym[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def encode(self, text: str) -> np.ndarray:
        return self.encode_words(self.split(text))[0]

    def decode_bytes(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bytes of all tokens joined, and how many each token has."""
        lengths = self._token_len[ids]
        ends = np.cumsum(lengths)
        source = np.repeat(self._token_at[ids] - (ends - lengths), lengths) + np.arange(lengths.sum())
        return self._token_bytes[source].tobytes(), lengths

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_bytes(np.asarray(ids, np.int64))[0].decode("utf-8", errors="replace")

    def round_trip(self, texts: Sequence[str]) -> list[tuple[str, bytes]]:
        """Per text, its ids written in decimal and joined by commas, and the bytes they decode to."""
        words = [self.split(t) for t in texts]
        ids, per_word = self.encode_words([w for ws in words for w in ws])
        data, lengths = self.decode_bytes(ids)
        id_ends = np.append(0, np.cumsum(per_word))[np.cumsum([0, *map(len, words)])]
        byte_ends = np.append(0, np.cumsum(lengths))[id_ends].tolist()
        names, id_ends = list(map(str, ids.tolist())), id_ends.tolist()
        return [(",".join(names[id_ends[i]:id_ends[i + 1]]), data[byte_ends[i]:byte_ends[i + 1]])
                for i in range(len(texts))]


@functools.lru_cache(maxsize=2)
def _tables(path: str) -> tuple[PieceTable, PieceTable]:
    """Round trips of pieces after a blank, and of whole pieces; kept between tasks."""
    bpe = ByteBPE(path)
    return (PieceTable(lambda pieces: bpe.round_trip([restore_blank(p) for p in pieces]), 1_000_000),
            PieceTable(bpe.round_trip, 50_000))


SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return counts and digests of both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after_blank, whole = _tables(tokenizer_path)
        for batch in batches:
            texts, rows = batch.column("text").to_pylist(), []
            for a, b in text_blocks(texts):
                split = [split_spaced(t) for t in texts[a:b]]
                after_blank.learn([tail for _, tail in split])
                heads = [spaced_pieces(head) for head, _ in split]
                whole.learn(heads)
                for head, (_, tail) in zip(heads, split, strict=True):
                    parts = [*map(whole.__getitem__, head), *map(after_blank.__getitem__, tail)]
                    ids = ",".join(map(itemgetter(0), parts))
                    text = b"".join(map(itemgetter(1), parts))
                    rows.append((ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                                 hashlib.sha256(text).hexdigest()))
            n, ids_sha, text_sha = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, SCHEMA)
