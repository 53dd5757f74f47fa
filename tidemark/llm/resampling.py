"""Drawing documents that resemble a target collection, by importance resampling.

Words are hashed into a fixed number of buckets. A bucket gains what it is more common in
the target than in the corpus (a log ratio), and a document weighs the mean gain of its
words. Random noise from the Gumbel distribution is added to the weights; taking the
highest sums draws documents without replacement in proportion to their importance. The
noise comes from a hash of the id, so a draw can be repeated.

Counts cover all texts. The gains are one array of fixed size, which every task holds; the
final order comes from a distributed radix sort.

Words are runs of digits, letters A-Z (in either case) and any characters beyond ASCII. A
null text has no words. Documents below the least number of words and rows without an id
aren't drawn, nor is anything else when the table is empty; repeated rows count and are
drawn as often as they occur. Only the id and text columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_and_text
from tidemark.llm.radix_sort import radix_ranks
from tidemark.llm.sums import add_up
from tidemark.session import ensure_checkpoint_dir

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TABLE = bytes(b if b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


class WordBuckets(dict):
    """The bucket of each word met so far, emptied before it outgrows ``limit``."""

    def __init__(self, buckets: int, limit: int = 1_000_000):
        super().__init__()
        self.buckets, self.limit = buckets, limit

    def __missing__(self, word: bytes) -> int:
        found = self[word] = crc32(word) % self.buckets
        return found

    def of(self, text: bytes, block: int = 1 << 22) -> Iterator[np.ndarray]:
        """Buckets of all words of ``text``, about ``block`` bytes of it at a time."""
        text, at = text.translate(_TABLE), 0
        while at < len(text):
            end = len(text)
            if end - at > block:
                end = text.find(b" ", at + block) + 1 or end
            words = text[at:end].split()
            if len(self) > self.limit:
                self.clear()
            yield np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            at = end


def count_buckets(texts: DataFrame, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table, total = WordBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for found in table.of(b" ".join(batch.column("text").cast(pa.binary()).to_pylist())):
                total += np.bincount(found, minlength=buckets)
        return total

    return add_up(texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")), count, buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus frequency, one added to every count."""
    all_corpus, all_target = corpus.sum() + len(corpus), target.sum() + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(doc_id: int, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the id and seed alone."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weigh_documents(docs: DataFrame, gains: np.ndarray, seed: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_features`` (words), ``weight`` (their mean gain, 0 without words) and ``score`` (with noise)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        table = WordBuckets(len(gains))
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for doc_id, text in zip(ids, batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                n = total = 0
                for found in table.of(text):
                    n, total = n + len(found), total + int(gains[found].sum())
                weight = total // n if n else 0
                rows.append((n, weight, None if doc_id is None else weight + gumbel_noise(doc_id, seed)))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, *columns)],
                                             ["doc_id", "n_features", "weight", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_features long, weight long, score long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
                     seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its weight and score; ``rank`` numbers the drawn ones from 1 and is null for the others.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down:
    those with the highest scores, ties to the smaller id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(count_buckets(docs, buckets, text_col), count_buckets(target, buckets))
    weighed = weigh_documents(docs, gains, seed, id_col, text_col).checkpoint()
    able = F.coalesce((F.col("n_features") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    ranked = radix_ranks(weighed.where(able).withColumn("descending", -F.col("score")), ["descending", "doc_id"]).drop("descending")
    drawn = weighed.where(able).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select("doc_id", "n_features", "weight", "score", rank).unionByName(
        weighed.where(~able).withColumn("rank", F.lit(None).cast("long")))
