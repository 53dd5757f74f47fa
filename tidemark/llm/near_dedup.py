"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

1. Every text becomes a set of five-word shingles (letters and digits, any case). How many
   texts hold a shingle is counted for the whole corpus in a table of fixed size; the mean
   load of its slots is subtracted, so collisions between rare shingles cancel out.
2. A shingle weighs ``1 + ln(count in the text)``, times 1 to ``1 + rarity`` from the most
   common to the rarest. Improved consistent weighted sampling draws shingles so that two
   texts agree on a draw with a probability equal to their weighted Jaccard similarity.
3. Draws are grouped into bands. Texts that share a band go to one bucket; buckets with the
   same members count once. A bucket of more than ``block_size`` texts is dealt into blocks
   at random, anew for every band, and one leading text joins all its blocks.
4. In each block the exact weighted Jaccard similarity decides. A text is compared with
   those that are not linked to it yet, and only links that join groups are kept.
5. In a bucket that was dealt into blocks, texts may still lie outside its largest group.
   These, few as a rule, are compared with the whole bucket, so no link of it is missed.

Equal texts are reduced to one before step 3. A null text counts as empty; texts without a
word are alike only when equal. A text of fewer than five words is one shingle. Repeated
rows belong to one group; an id that comes with several texts may belong to several. Rows
without an id stay only if their whole group has none. Only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.corpus import id_and_text
from tidemark.llm.slot_filter import part_by_keys
from tidemark.llm.sums import add_up
from tidemark.llm.word_hash import LETTERS, byte_blocks, hash_words, mix, text_bytes
from tidemark.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
_SHINGLE_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TEXT_SHIFT = np.uint64(48)  # of a text's number within its block; the hash has the bits below


def shingles(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: number of the text, 48-bit hash, and count in the text."""
    words, _, per_text = hash_words(data, ends, LETTERS)
    if not len(words):
        return np.zeros(0, np.int64), words, np.zeros(0, np.int64)
    text_end = np.cumsum(per_text)
    n = np.where(per_text, np.maximum(per_text - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(per_text)), n)
    at = np.arange(n.sum()) + np.repeat(text_end - per_text - (np.cumsum(n) - n), n)
    last = text_end[text]
    h = words[at] * _SHINGLE_FACTORS[0]
    for k in range(1, SHINGLE_WORDS):
        inside = at + k < last
        h += np.where(inside, words[np.where(inside, at + k, 0)] * _SHINGLE_FACTORS[k], 0)
    keys = np.sort((mix(h) >> np.uint64(16)) | (text.astype(np.uint64) << _TEXT_SHIFT))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[new]
    return ((keys >> _TEXT_SHIFT).astype(np.int64), keys & np.uint64((1 << 48) - 1),
            np.diff(np.append(new, len(text))))


class Weights:
    """Weight of a shingle from its count in the text and in the corpus."""

    def __init__(self, slots: np.ndarray, n_texts: int, rarity: float):
        common = np.maximum(slots - slots.sum() / len(slots), 0)
        self.rare = (1 + rarity * (1 - np.log1p(np.minimum(common, n_texts)) / np.log(n_texts + 2))).astype(np.float32)

    def __call__(self, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
        return (1 + np.log(count.astype(np.float32))) * self.rare[slot_of(shingle, len(self.rare))]


def slot_of(shingle: np.ndarray, slots: int) -> np.ndarray:
    return (shingle & np.uint64(slots - 1)).astype(np.int64)


class Sampler:
    """Improved consistent weighted sampling with ``bands`` x ``rows`` draws."""

    TABLE = 1 << 16

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        draw = np.random.default_rng(11)
        self.r = draw.gamma(2, 1, self.TABLE).astype(np.float32)
        self.inverse_r = 1 / self.r
        self.log_c = np.log(draw.gamma(2, 1, self.TABLE)).astype(np.float32)
        self.beta = draw.random(self.TABLE, np.float32)
        self.seeds = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def bands_of(self, starts: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Per text (whose shingles begin at ``starts``) one hash for each band."""
        log_weight = np.log(weight)
        out = np.zeros((self.bands, len(starts)), np.uint64)
        for k, seed in enumerate(self.seeds):
            h = shingle * seed
            h ^= h >> np.uint64(32)
            i = (h & np.uint64(self.TABLE - 1)).astype(np.int64)
            r = self.r[i]
            t = np.floor(log_weight * self.inverse_r[i] + self.beta[i])
            log_a = self.log_c[i] - r * (t - self.beta[i] + 1)
            order = ((log_a + 64) * (1 << 25)).astype(np.uint64)  # the smallest wins, then the smallest hash
            drawn = ((h >> np.uint64(17)) + t.astype(np.int64).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
            least = np.minimum.reduceat((order << np.uint64(32)) | drawn, starts) & np.uint64(0xFFFFFFFF)
            out[k // self.rows] = mix(out[k // self.rows] * np.uint64(31) + least + np.uint64(k + 1))
        return out.T


def count_in_slots(docs: DataFrame, slots: int) -> tuple[np.ndarray, int]:
    """How many texts hold a shingle of each slot, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(slots + 1)
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            total[slots] += batch.num_rows
            for a, b in byte_blocks(ends):
                total[:slots] += np.bincount(slot_of(shingles(data, ends[a:b + 1])[1], slots), minlength=slots)
        return total

    total = add_up(docs.select("text"), count, slots + 1)
    return total[:slots], int(total[slots])


def similar_groups(data: np.ndarray, ends: np.ndarray, weights: Weights, threshold: float) -> np.ndarray:
    """For each text the first text of its group, when links of ``threshold`` or more are followed."""
    texts = len(ends) - 1
    group = np.arange(texts)
    parts = [(a, *shingles(data, ends[a:b + 1])) for a, b in byte_blocks(ends)]
    text = np.concatenate([a + t for a, t, _, _ in parts])
    _, item = np.unique(np.concatenate([s for _, _, s, _ in parts]), return_inverse=True)
    weight = np.concatenate([weights(s, c) for _, _, s, c in parts]).astype(np.float64)
    total = np.bincount(text, weight, texts)
    own = np.append(0, np.cumsum(np.bincount(text, minlength=texts)))
    all_item, all_weight = item, weight
    unseen = total > 0
    for first in range(texts):
        if not unseen[first]:
            continue
        unseen[first] = False
        queue = [first]
        while queue:
            x = queue.pop()
            near = np.zeros(item.max(initial=-1) + 1)
            mine = slice(own[x], own[x + 1])
            inside = all_item[mine] < len(near)
            near[all_item[mine][inside]] = all_weight[mine][inside]
            shared = np.bincount(text, np.minimum(weight, near[item]), texts)
            linked = np.flatnonzero(unseen & (shared >= threshold * (total + total[x] - shared) - 1e-9))
            group[linked] = first
            unseen[linked] = False
            queue.extend(linked.tolist())
            if len(linked):
                left = unseen[text]
                text, item, weight = text[left], item[left], weight[left]
    return group


def _row_key(doc_id: Column, text: Column) -> Column:
    """A number for each pair of id and text, in the order of the ids; rows without an id come first."""
    known = F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63))).cast("decimal(19,0)")
    return (known * F.lit(1 << 62) + F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1))).cast("decimal(38,0)")


def _matching(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``keys``, which a join would shuffle for nothing."""
    return part_by_keys(rows, key, keys)[0].select("row.*")


def _left_over(members: DataFrame, block_size: int) -> DataFrame:
    """Blocks in which the texts outside a bucket's largest group meet all texts of the bucket.

    ``members`` has ``band``, ``key``, ``text_id`` and the ``component`` found so far. Both
    sides are dealt into halves of a block, and every half of the one meets every half of the other.
    """
    bucket, half = ["band", "key"], max(block_size // 2, 1)
    sizes = members.groupBy(*bucket, "component").count().groupBy(*bucket).agg(
        F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("main"))
    sizes = sizes.withColumn("rest", F.col("n") - F.col("main.count")).where("rest > 0")
    rows, columns = F.ceil(F.col("rest") / half).cast("int"), F.ceil(F.col("n") / half).cast("int")
    row, column = F.pmod(F.xxhash64("text_id", F.lit(5)), rows).cast("int"), F.pmod(F.xxhash64("text_id", F.lit(6)), columns).cast("int")
    along_row = F.transform(F.sequence(F.lit(0), columns - 1), lambda c: F.struct(row.alias("row"), c.alias("column")))
    along_column = F.transform(F.sequence(F.lit(0), rows - 1), lambda r: F.struct(r.alias("row"), column.alias("column")))
    cells = F.when(F.col("component") != F.col("main.component"), F.array_union(along_row, along_column)).otherwise(along_column)
    return members.join(sizes, bucket).select("text_id", *bucket, F.explode(cells).alias("block"))


def _grouped(docs: DataFrame, threshold: float, bands: int = 14, rows: int = 3, rarity: float = 0.25, slots: int = 1 << 20,
             block_size: int = 500) -> DataFrame:
    """:func:`find_near_duplicates` for ``doc_id`` and ``text``, with each row's key."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.withColumn("row_key", _row_key(F.col("doc_id"), F.col("text")))
    weights = spark.sparkContext.broadcast(Weights(*count_in_slots(docs, slots), rarity))
    sampler = Sampler(bands, rows)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            keys = np.zeros((batch.num_rows, bands), np.int64)
            has_words = np.zeros(batch.num_rows, bool)
            for a, b in byte_blocks(ends):
                text, shingle, count = shingles(data, ends[a:b + 1])
                if len(text):
                    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
                    keys[a + text[starts]] = sampler.bands_of(starts, shingle, weights.value(shingle, count)).view(np.int64)
                    has_words[a + text[starts]] = True
            digests = [hashlib.sha256(data[a:b]).digest()[:16] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(has_words * bands)).astype(np.int32),
                                             keys[has_words].ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("row_key"),
                                              pa.array(digests, pa.binary()), lists], ["doc_id", "row_key", "digest", "keys"])

    sampled = docs.mapInArrow(sample, "doc_id long, row_key decimal(38,0), digest binary, keys array<long>").checkpoint()
    distinct = sampled.groupBy("digest").agg(F.min("row_key").alias("text_id"), F.first("keys").alias("keys")).checkpoint()
    banded = distinct.select("text_id", F.posexplode("keys").alias("band", "key"))
    # One leader per bucket, drawn at random so that it differs between bands.
    leader = F.min(F.struct(F.xxhash64("text_id", "key"), "text_id"))["text_id"]
    buckets = banded.groupBy("band", "key").agg(F.count("*").alias("n"), leader.alias("leader"),
                                                F.sum(F.xxhash64("text_id").cast("decimal(20,0)")).alias("members"))
    buckets = buckets.where("n > 1")
    small = F.col("n") <= block_size  # only these are compared whole, so one of each membership is enough
    same = [F.when(small, "same").otherwise(F.concat_ws("-", "band", "key")), F.when(small, F.col("n")), F.when(small, F.col("members"))]
    buckets = buckets.groupBy(*same).agg(F.min(F.struct("band", "key", "n", "leader")).alias("b")).select("b.*").checkpoint()
    blocks = F.ceil(F.col("n") / block_size)
    dealt = F.when((blocks > 1) & (F.col("text_id") == F.col("leader")), F.sequence(F.lit(0), (blocks - 1).cast("int")))
    dealt = dealt.otherwise(F.array(F.pmod(F.xxhash64("text_id", "key", F.lit(3)), blocks).cast("int")))
    bucket = F.xxhash64("band", "key")
    placed = (_matching(banded, bucket, buckets.select(bucket.alias("key"))).join(buckets, ["band", "key"])
              .select("text_id", "band", "key", F.explode(dealt).alias("block")).checkpoint())

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("text_id")
        data, ends = text_bytes(pa.concat_arrays(table.column("text").chunks))
        group = similar_groups(data, ends, weights.value, threshold)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(group[linked]))})

    texts = docs.select(F.col("row_key").alias("text_id"), "text")

    def links_within(placed: DataFrame) -> DataFrame:
        some = _matching(texts, F.col("text_id"), placed.select(F.col("text_id").alias("key")))
        return placed.join(some, "text_id").groupBy("band", "key", "block").applyInArrow(link, "a decimal(38,0), b decimal(38,0)")

    groups = connected_components(links_within(placed)).select(F.col("node").alias("text_id"), "component")
    large = buckets.where(F.col("n") > block_size).select("band", "key")
    if not large.isEmpty():
        members = _matching(banded, bucket, large.select(bucket.alias("key"))).join(large, ["band", "key"]).join(groups, "text_id", "left")
        left_over = _left_over(members.withColumn("component", F.coalesce("component", "text_id")), block_size).checkpoint()
        if not left_over.isEmpty():
            known = groups.select(F.col("text_id").alias("a"), F.col("component").alias("b"))
            groups = connected_components(links_within(left_over).unionByName(known)).select(F.col("node").alias("text_id"), "component")
    named = (distinct.select("digest", "text_id").join(groups, "text_id", "left")
             .select("digest", F.coalesce("component", "text_id").alias("group")))
    members = sampled.select("doc_id", "row_key", "digest").join(named, "digest")
    sizes = members.groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return members.join(sizes, "group").select(
        "doc_id", "group_id", "group_size", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"), "row_key")


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 14, rows: int = 3, rarity: float = 0.25,
                         slots: int = 1 << 20, block_size: int = 500, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per document its group, named by the group's smallest id, the group's size and whether it stays."""
    found = _grouped(id_and_text(docs, id_col, text_col), threshold, bands, rows, rarity, slots, block_size)
    return found.drop("row_key")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group; all columns stay as they are.

    Only rows that may have to go are shuffled.
    """
    dropped = _grouped(id_and_text(docs, id_col, text_col), threshold).where("not kept")
    dropped = dropped.select(F.col("row_key").alias("key")).distinct().checkpoint()
    maybe, others = part_by_keys(docs, _row_key(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))), dropped)
    return others.unionByName(maybe.join(dropped, "key", "left_anti").select("row")).select("row.*")
