"""Packing documents into training windows by the online sum-of-squares rule.

Each task packs the documents it reads, one after the other. A document longer than a
window fills whole windows first; what is left goes to the open window (or a new one) that
makes the sum over all fill levels of the squared number of windows at that level smallest.
That keeps few windows open at any level, so later documents find a place that fits. A
level array holds these counts. When the task's input ends, the pieces of the windows still
open are cut and laid end to end, so that at most one window per task needs padding.

A null text counts as empty and still has its end token. Repeated rows are packed once
each. Only the id and text columns are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.corpus import id_and_text
from tidemark.llm.word_ids import ID_TYPE, encode_texts

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, first: int, end: int) -> Piece:
        size = ID_TYPE.itemsize
        return self._replace(start=self.start + first, ids=self.ids[first * size:end * size])


def ids_of(piece: Piece) -> int:
    return len(piece.ids) // ID_TYPE.itemsize


class WindowPacker:
    """Places pieces into windows of ``capacity`` tokens and gives back the windows that are full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.level = np.zeros(capacity + 1, np.int64)  # open windows by fill; nothing is kept at the capacity
        self.open: dict[int, list[list[Piece]]] = {}

    def _best_level(self, size: int) -> int:
        """The fill to place ``size`` tokens on (0: a new window) for the smallest sum of squares."""
        before = self.level[:self.capacity + 1 - size]
        after = self.level[size:]
        growth = 2 * (after - before) + 2
        growth[-1] = 1 - 2 * before[-1]  # the window becomes full and leaves
        usable = before > 0
        growth[0], usable[0] = 2 * after[0] + 1, True
        return int(np.flatnonzero(usable)[np.argmin(growth[usable])])

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        size, first = ids_of(piece), 0
        while size - first >= self.capacity:
            yield [piece.cut(first, first + self.capacity)]
            first += self.capacity
        if first == size:
            return
        piece, size = piece.cut(first, size), size - first
        fill = self._best_level(size)
        window = self.open[fill].pop() if fill else []
        self.level[fill] -= bool(fill)
        window.append(piece)
        if fill + size == self.capacity:
            yield window
        else:
            self.level[fill + size] += 1
            self.open.setdefault(fill + size, []).append(window)

    def close(self) -> Iterator[list[Piece]]:
        """Lay the pieces of all open windows end to end; only the last window may be short."""
        window, room = [], self.capacity
        for fill in sorted(self.open, reverse=True):
            for piece in (p for w in self.open[fill] for p in w):
                first = 0
                while first < ids_of(piece):
                    taken = min(room, ids_of(piece) - first)
                    window.append(piece.cut(first, first + taken))
                    first, room = first + taken, room - taken
                    if not room:
                        yield window
                        window, room = [], self.capacity
        if window:
            yield window


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(capacity)
        sequence = TaskContext.get().partitionId() << 36

        def table(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in windows:
                offset = 0
                for p in window:
                    rows.append((p.doc_id, p.start, ids_of(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset))
                    offset += ids_of(p)
                sequence += 1
            columns = zip(*rows, strict=True) if rows else [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              [f.split()[0] for f in SCHEMA.split(", ")])

        for batch in batches:
            full = []
            encoded = encode_texts(tokenizer_path, batch.column("text"), end_id)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                full.extend(packer.add(Piece(doc_id, 0, ids, len(ids) // ID_TYPE.itemsize)))
                if len(full) >= 512:
                    yield table(full)
                    full = []
            yield table(full)
        yield table(list(packer.close()))

    return id_and_text(docs, id_col, text_col).mapInArrow(run, SCHEMA)
