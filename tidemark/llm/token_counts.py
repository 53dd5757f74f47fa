"""Exact token counts of whole texts, with huge documents encoded in overlapping chunks.

A huge document is cut into chunks that overlap, and each chunk is encoded with character
offsets. Two neighbouring encodings are spliced where both have a token boundary between a
visible character and white space: a byte-level tokenizer always splits there and never
looks back, so from that place on both encodings go on alike. If the overlap holds no such
place (one very long word), it is widened until it does or the document ends.

Other documents are cut at the same places, so that the library encodes each distinct
piece of text once per worker.

A null text counts as empty and has no tokens; repeated rows give repeated results. Only
the id and text columns are read.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.corpus import id_and_text, text_blocks
from tidemark.llm.pieces import PieceTable, restore_blank, spaced_pieces, split_spaced

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def load_tokenizer(path: str):
    """A ``tokenizers`` tokenizer without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_starts(tokenizer, text: str, at: int) -> np.ndarray:
    """Where each token of ``text`` starts, counted from the start of the document."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    return np.array([start for start, _ in encoding.offsets], np.int64) + at


def _common_boundary(text: str, left: np.ndarray, right: np.ndarray, first: int, end: int) -> int | None:
    """The last place in ``(first, end)`` where both encodings may be spliced."""
    shared = np.intersect1d(left[(left > first) & (left < end)], right)
    for at in shared[::-1].tolist():
        if text[at].isspace() and not text[at - 1].isspace():
            return at
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = 32_768, overlap: int = 256) -> int:
    """Number of tokens of ``text``, encoding at most about ``chunk`` characters at once."""
    total, start, end = 0, 0, min(chunk, len(text))
    left = _token_starts(tokenizer, text[:end], 0)
    while end < len(text):
        width = overlap
        while True:
            begin = max(start, end - width)
            stop = min(len(text), begin + max(chunk, 2 * width))
            right = _token_starts(tokenizer, text[begin:stop], begin)
            splice = _common_boundary(text, left, right, begin, end)
            if splice is not None:
                total += int(np.searchsorted(left, splice))
                start, end, left = splice, stop, right[np.searchsorted(right, splice):]
                break
            if begin == start:  # nothing earlier to align with: encode on from the last splice
                end = stop if stop > end else min(len(text), end + chunk)
                left = _token_starts(tokenizer, text[start:end], start)
                break
            width *= 2
    return total + len(left)


@functools.lru_cache(maxsize=2)
def _tables(path: str):
    tokenizer = load_tokenizer(path)

    def count(pieces):
        return [len(e.ids) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return tokenizer, PieceTable(lambda p: count([restore_blank(x) for x in p])), PieceTable(count, 50_000)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, chunk: int = 32_768,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    Texts above ``chunk`` characters are counted in overlapping chunks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, after_blank, whole = _tables(tokenizer_path)
        for batch in batches:
            texts, counts = batch.column("text").to_pylist(), []
            for a, b in text_blocks(texts):
                split = [split_spaced(t) if len(t) <= chunk else ("", []) for t in texts[a:b]]
                after_blank.learn([tail for _, tail in split])
                heads = [spaced_pieces(head) for head, _ in split]
                whole.learn(heads)
                for text, head, (_, tail) in zip(texts[a:b], heads, split, strict=True):
                    counts.append(count_in_chunks(tokenizer, text, chunk) if len(text) > chunk else
                                  sum(map(whole.__getitem__, head)) + sum(map(after_blank.__getitem__, tail)))
            n = np.array(counts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(n), pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, SCHEMA)
