"""Nearest vectors through a permutation index.

A vector is represented by its nearest pivots in order. Close vectors see the pivots in
similar orders, so the order alone tells which vectors are worth comparing:

1. Pivots are drawn from the distinct vectors, a fixed number whatever the table's size.
   Nearness is the inner product, so an added component first brings all vectors to the
   same length: then the largest inner product is the smallest angle.
2. The index deals vectors to blocks. A block posts each vector in the inverted files of
   its nearest pivots, with the pivot's place in the vector's order.
3. A query reads the files of its own nearest pivots and sums up the footrule distance
   between its order and those of the block's vectors. A pivot missing from an order counts
   as placed right behind its end.
4. The vectors with the smallest distances, a fixed share of each block and all that tie
   with them, are ranked by their inner product in double precision.
5. The last of a query's ``k`` best so far sets a bar. Orders say little where vectors have
   very unlike lengths or no near neighbours, so every other vector of the block that
   reaches the bar is ranked too. No nearer vector is missed.

Queries meet the blocks in batches, so a task holds one block and one batch. Vectors that
are null, zero, or hold a null or non-finite component take no part, nor do rows without an
id. Shorter vectors count as filled up with zeros. Rows that repeat an id count once, with
the vector whose hash is smallest. Only the id and vector columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``vector`` (doubles), its ``hash`` and its ``norm``, for the vectors that take part."""
    rows = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    rows = rows.withColumn("hash", F.xxhash64("vector")).groupBy("vec_id").agg(
        F.min_by("vector", "hash").alias("vector"), F.min("hash").alias("hash"))
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))  # squares of the rest neither vanish nor overflow
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + (v / largest) * (v / largest))
    return rows.withColumn("norm", largest * F.sqrt(squares))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, zeros behind the shorter ones."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _same_length(x: np.ndarray, longest: float) -> np.ndarray:
    """``x`` over ``longest``, with a component that makes every row a unit vector."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))])


def draw_pivots(vectors: DataFrame, n: int, width: int, longest: float) -> np.ndarray:
    """The ``n`` distinct vectors with the smallest hashes (all, if there are fewer), as unit vectors."""
    chosen = vectors.select("hash").distinct().orderBy("hash").limit(n)
    rows = vectors.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.first("vector").alias("vector")).orderBy("hash")
    return _same_length(_matrix(pa.array([r["vector"] for r in rows.collect()], pa.list_(pa.float64())), width), longest)


def pivot_orders(x: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """For each row of ``x`` the numbers of its ``length`` nearest pivots, nearest first."""
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :length]


class InvertedFiles:
    """For each pivot, the vectors of a block that have it among their nearest, and at which place."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.n, self.length = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.vectors, self.places = by_pivot // self.length, (by_pivot % self.length).astype(np.float32)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """Half of what each vector's footrule distance to ``order`` lies below the greatest possible one.

        Two orders of length ``k`` without a common pivot are ``k * (k + 1)`` apart; a common
        pivot at places ``i`` and ``j`` takes off ``2 * (k - max(i, j))``.
        """
        close = np.zeros(self.n, np.float32)
        for place, pivot in enumerate(order.tolist()):
            a, b = self.starts[pivot], self.starts[pivot + 1]
            close[self.vectors[a:b]] += self.length - np.maximum(self.places[a:b], place)
        return close


def nearest_in_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, pivots: np.ndarray,
                     longest: float, length: int, share: float, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors for every query: query ids, vector ids and inner products."""
    files = InvertedFiles(pivot_orders(_same_length(x, longest), pivots, length), len(pivots))
    orders = pivot_orders(np.column_stack([queries / longest, np.zeros(len(queries))]), pivots, length)
    compared = min(len(ids), max(least, int(np.ceil(share * len(ids)))))
    slack, found = 1e-12 * longest, []
    for i, (query_id, query, order) in enumerate(zip(query_ids.tolist(), queries, orders, strict=True)):
        if i % 256 == 0:
            products = queries[i:i + 256] @ x.T
        close = files.closeness(order)
        bound = np.partition(close, len(ids) - compared)[len(ids) - compared]
        first = products[i % 256][(close >= bound) & (ids != query_id)]
        bar = np.partition(first, len(first) - k)[len(first) - k] if len(first) >= k else -np.inf
        # Rounding may put an equal product a little below the bar, and an overflow is compared in full.
        near = np.flatnonzero(~(products[i % 256] < bar - slack * np.linalg.norm(query)) & (ids != query_id))
        score = (x[near] * query).sum(axis=1)  # row by row, so that equal vectors score the same in every block
        best = np.lexsort((ids[near], -score))[:k]
        found.append((np.full(len(best), query_id), ids[near][best], score[best]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, n_pivots: int = 512, length: int = 32, share: float = 0.3,
                 least: int = 1000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every query its ``k`` nearest vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Nearest is the largest inner product, ties go to the smaller id, and a row never answers
    a query with its own id. ``share`` of the vectors, ``least`` per block or more, set the bar that
    all others are held against.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors, queries = (usable_vectors(t, id_col, vector_col).checkpoint() for t in (vectors, queries))
    size = F.max(F.size("vector"))
    n, width, longest = vectors.agg(F.count("*"), size, F.max("norm")).first()
    n_queries, query_width = queries.agg(F.count("*"), size).first()
    width = max(width or 0, query_width or 0)
    blocks, batches = n * width // (1 << 20) + 1, n_queries * width // (1 << 18) + 1
    pivots = draw_pivots(vectors, n_pivots, width, longest) if n else np.zeros((0, width + 1))

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(block) and len(batch):
            found = nearest_in_block(block.column("vec_id").to_numpy(), _matrix(block.column("vector"), width),
                                     batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width),
                                     k, pivots, longest, length, share, least)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        # Both sides need keys of one type, or equal keys are shuffled to different tasks.
        return rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other), "vec_id", "vector").groupBy("block", "batch")

    found = dealt(vectors, "block", blocks, "batch", batches).cogroup(dealt(queries, "batch", batches, "block", blocks)) \
        .applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
