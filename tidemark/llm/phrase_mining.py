"""Phrases whose words occur together more often than apart, from exact counts of word n-grams.

Words get 64-bit ids from a hash that is checked to be free of collisions on this corpus,
so tasks agree on ids without a shared dictionary. Phrases are counted by length. Each task
collects its n-grams in :class:`~tidemark.llm.quotient_filter.CountingQuotientFilter` s and
cuts them into slices; the filters of a slice are merged wherever Spark puts it. A phrase
can't occur ``min_count`` times unless both phrases that are one word shorter do, so a
bitmap of fixed size with those phrases sorts out most others before they are counted. A
bitmap that fills up lets more n-grams through, and results stay the same.

Text is lower-cased (A-Z only) and cut into pieces at line breaks and ``.,;:!?``; words are
the runs of other characters than blanks and tabs, and phrases don't reach across pieces.
Everything is counted per language. A null language is ``und``, a null text is empty, and
repeated rows count as often as they occur. Only the text and language columns are read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.quotient_filter import CountingQuotientFilter, leading_bits
from tidemark.session import ensure_checkpoint_dir, new_run_dir

_CAPITALS = bytes(range(65, 91))
_TABLE = bytes.maketrans(_CAPITALS + b"\t.,;:!?\x0b\x0c\r", _CAPITALS.lower() + b" " + b"\n" * 9)
#: Ids that stand for no word: nothing between two blanks, and the end of a piece.
NOTHING, PIECE_END = 0, 1
BITMAP_BITS = 32_768  # bits in each bitmap that Spark's bitmap functions build


class WordIds(dict):
    """Ids of the words met so far, emptied before it outgrows ``limit``."""

    def __init__(self, seed: int, limit: int = 1_000_000):
        self.key, self.limit = seed.to_bytes(8, "little"), limit
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.update({b"": NOTHING, b"\n": PIECE_END})

    def __missing__(self, word: bytes) -> int:
        found = self[word] = int.from_bytes(blake2b(word, digest_size=8, key=self.key).digest(), "little") | 2
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: bytes) -> list[bytes]:
    """Words, with a line break as an item at the end of each piece and empty items between blanks."""
    return text.translate(_TABLE).replace(b"\n", b" \n ").split(b" ")


def _blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[tuple[str, list[bytes]]]:
    """The words of each language's texts, about ``size`` bytes of text at a time, cut between pieces."""
    for batch in batches:
        langs, texts = batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(langs, texts, strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, group in by_lang.items():
            joined = b"\n".join(group).translate(_TABLE)
            at = 0
            while at < len(joined):
                end = len(joined)
                if end - at > size:
                    end = joined.rfind(b"\n", at, at + size) + 1 or joined.find(b"\n", at + size) + 1 or end
                yield lang, split_words(joined[at:end])
                at = end


def _count_words(docs: DataFrame, seed: int) -> DataFrame:
    """Every distinct word per language: ``lang``, ``id``, ``word`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(seed)
        for lang, words in _blocks(batches):
            found, first, n = np.unique(ids.of(words), return_index=True, return_counts=True)
            real = found > PIECE_END
            spelled = [words[i].decode() for i in first[real].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(spelled), pa.string()), pa.array(found[real].view(np.int64)), pa.array(spelled, pa.string()),
                 pa.array(n[real])], ["lang", "id", "word", "n"])

    counted = docs.mapInArrow(run, "lang string, id long, word string, n long")
    return counted.groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _word_table(docs: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """The stored word counts, and the first hash seed under which no two words share an id."""
    for seed in itertools.count():
        words = _stored(_count_words(docs, seed), folder, f"words-{seed}")
        if words.groupBy("lang", "id").count().where("count > 1").isEmpty():
            return words, seed


def _bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """Bytes of a bitmap with ``2 ** bits`` bits, set where a row's ``slot`` points."""
    parts = slots.select((F.col("slot") + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((max(1, (1 << bits) // BITMAP_BITS), BITMAP_BITS // 8), np.uint8)
    for row in parts.collect():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _count_ngrams(docs: DataFrame, n: int, seed: int, shorter: np.ndarray, bits: int, slice_bits: int, min_count: int,
                  entries: int = 2_000_000) -> DataFrame:
    """Phrases of ``n`` words that occur ``min_count`` times or more: ``lang``, ``ids``, ``n`` and ``slot``.

    ``shorter`` is the bitmap of the frequent phrases with one word less.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(shorter)

    def count(words: np.ndarray) -> CountingQuotientFilter:
        bitmap = frequent.value
        words = words[words != NOTHING]
        whole = words > PIECE_END
        for i in range(1, n - 1):
            whole = whole[:-1] & (words[i:] > PIECE_END)
        places = np.flatnonzero(whole)
        slots = leading_bits(np.stack([words[places + i] for i in range(n - 1)], axis=1), bits)
        usable = np.zeros(len(words) + 1, bool)
        usable[places] = bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        places = np.flatnonzero(usable[:-1] & usable[1:])
        return CountingQuotientFilter.count(np.stack([words[places + i] for i in range(n)], axis=1), np.ones(len(places), np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = WordIds(seed), {}

        def release() -> Iterator[pa.RecordBatch]:
            for lang, filters in held.items():
                parts = list(CountingQuotientFilter.merge(filters).slices(slice_bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(parts), pa.string()), pa.array([i for i, _ in parts], pa.int64()),
                     pa.array([f.to_bytes() for _, f in parts], pa.binary())], ["lang", "slice", "filter"])
            held.clear()

        for lang, words in _blocks(batches):
            held.setdefault(lang, []).append(count(ids.of(words)))
            if sum(len(f.counts) for filters in held.values() for f in filters) > entries:
                yield from release()
        yield from release()

    def merge(table: pa.Table) -> pa.Table:
        merged = CountingQuotientFilter.merge([CountingQuotientFilter.from_bytes(b) for b in table.column("filter").to_pylist()])
        kept = CountingQuotientFilter(merged.keys[merged.counts >= min_count], merged.counts[merged.counts >= min_count])
        ngrams = kept.ngrams()
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(ngrams), pa.string()),
                         "ids": pa.array(list(ngrams.view(np.int64)), pa.list_(pa.int64())), "n": kept.counts,
                         "slot": leading_bits(ngrams, bits)})

    return (docs.mapInArrow(run, "lang string, slice long, filter binary")
            .groupBy("lang", "slice").applyInArrow(merge, "lang string, ids array<long>, n long, slot long"))


def _scored(grams: dict[int, DataFrame], size: int) -> DataFrame:
    """Phrases of ``size`` words with their lowest-scoring cut; of equal scores the earliest cut counts."""
    rows, cuts = grams[size].select("lang", "ids", F.col("n").alias("a")), []
    for k in range(1, size):
        for side, part, length in ((f"l{k}", F.slice("ids", 1, k), k), (f"r{k}", F.slice("ids", k + 1, size - k), size - k)):
            counts = grams[length].select("lang", F.col("ids").alias("part"), F.col("n").alias(side))
            rows = rows.withColumn("part", part).join(counts, ["lang", "part"]).drop("part")
        exact = {c: f"cast({c} as decimal(16,0))" for c in ("a", f"l{k}", f"r{k}")}  # products may need more than 64 bits
        score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) div ({exact[f'l{k}']} * {exact[f'r{k}']})")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    best = F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]
    return rows.withColumn("cut", best).select("lang", "ids", "a", "cut.l", "cut.r", "cut.score")


def _not_absorbed(rows: DataFrame, longer: DataFrame, size: int, share: int) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase.

    Phrases with one word more suffice: a still longer one occurs no more often than they do.
    """
    inside = longer.select("lang", "n", F.explode(F.array(F.slice("ids", 1, size), F.slice("ids", 2, size))).alias("ids"))
    inside = inside.groupBy("lang", "ids").agg(F.max("n").alias("longer"))
    return rows.join(inside, ["lang", "ids"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("longer")


def mine_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang", bitmap_bits: int = 26) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words per language.

    A phrase that occurs ``a`` times is cut in two where ``1000000 * a * a / (l * r)`` is lowest,
    with ``l`` and ``r`` the counts of its two parts; that value, rounded down, is its score. A
    phrase goes when ``absorbed_percent`` of its occurrences or more lie inside one longer phrase.
    Ranked by score, then count, then the phrase's UTF-8 bytes; ``n`` is the language's word count.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "phrases")
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words, seed = _word_table(docs, folder)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    slices = (words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] >> 22).bit_length()

    words = words.where(F.col("n") >= min_count)
    grams = {1: words.select("lang", F.array("id").alias("ids"), "n")}
    slots = words.select(F.shiftrightunsigned("id", 64 - bitmap_bits).alias("slot"))
    for size in range(2, max_words + 1):
        counted = _count_ngrams(docs, size, seed, _bitmap(slots, bitmap_bits), bitmap_bits, slices, min_count)
        grams[size] = _stored(counted, folder, f"phrases-{size}")
        slots = grams[size].select("slot")

    found = []
    for size in range(2, max_words + 1):
        rows = _scored(grams, size)
        found.append(_not_absorbed(rows, grams[size + 1], size, absorbed_percent) if size < max_words else rows)
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    by_score = [F.col("score").desc(), F.col("a").desc()]
    best = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).where(F.col("place") <= top)
    for i in range(max_words):
        spelled = words.select("lang", F.col("id").alias("id"), F.col("word").alias(f"word{i}"))
        best = best.withColumn("id", F.get("ids", F.lit(i))).join(spelled, ["lang", "id"], "left").drop("id")
    best = best.withColumn("phrase", F.concat_ws(" ", *[f"word{i}" for i in range(max_words)]))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*by_score, "phrase")).cast("long")
    return (best.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
