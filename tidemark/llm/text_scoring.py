"""Log probabilities of texts under a causal self-attention model and corpus word counts.

Texts are read once and kept as blocks: the block's distinct words with their subword ids,
and for every document the places of its words in that list. Later steps need no text.

1. Every training document's words are counted over the whole corpus.
2. The most frequent subwords become the model's symbols; all others are spelled in bytes,
   so any text has a probability. Symbols that begin a word have classes of their own,
   which makes the chance that a word ends here a sum over classes.
3. Every task trains the attention model on all its training documents, in rounds; after each
   round the tasks' parameters are averaged.
4. Every symbol is scored once, in overlapping windows. A word's probability is the
   attention model's, mixed with the word's share in the training corpus.

A document's tokens are its words (runs without white space, A-Z in lower case) and one end.
A null text counts as empty and is an end alone. Repeated rows are scored alike; only the id
and text columns are read. Without any training document the counts are zero and the
attention model keeps its initial parameters.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.attention import CLASSES, MEMBERS, Attention
from tidemark.llm.byte_bpe import ByteBPE
from tidemark.llm.corpus import id_and_text
from tidemark.llm.pieces import PieceTable
from tidemark.llm.sums import add_up
from tidemark.llm.word_hash import VISIBLE, byte_blocks, hash_words, spell_words, text_bytes
from tidemark.session import new_run_dir

BLOCKS = ("block long, doc_ids array<long>, held_out array<boolean>, doc_words array<int>, words binary, "
          "hashes array<long>, counts array<long>, subwords binary, lengths binary, tokens array<int>, token_counts array<long>")
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _by_plane(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their first bytes together, then all second bytes, and so on."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


@functools.lru_cache(maxsize=1)
def _subwords(path: str) -> PieceTable:
    """Subword ids (as bytes) of words given with a blank before them."""
    bpe = ByteBPE(path)

    def encode(words: list[bytes]) -> list[bytes]:
        ids, counts = bpe.merge_bytes(np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words)))
        flat, ends = ids.astype(np.uint16).tobytes(), np.append(0, np.cumsum(counts) * 2).tolist()
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    return PieceTable(encode)


def to_blocks(docs: DataFrame, tokenizer_path: str, block_bytes: int = 1 << 24) -> DataFrame:
    """Rows of about ``block_bytes`` of text each, from ``doc_id``, ``text`` and ``held_out``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, table = TaskContext.get().partitionId() << 32, _subwords(tokenizer_path)
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            data, ends = text_bytes(pa.concat_arrays(rows.column("text").chunks))
            parts = [hash_words(data, ends[a:b + 1], VISIBLE) for a, b in byte_blocks(ends)]
            hashes, starts, per_doc = (np.concatenate([p[i] for p in parts]) for i in range(3))
            distinct, first, words, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-uses, kind="stable")  # frequent words first: small numbers, which compress well
            distinct, first, words = distinct[order], first[order], np.argsort(order)[words]
            free = np.repeat(~rows.column("held_out").to_numpy(), per_doc)
            counts = np.bincount(words[free], minlength=len(distinct))
            spelled = [b" " + w for w in spell_words(_LOWER[data], ends, starts[first], VISIBLE)]
            table.learn([spelled])
            subwords = [table[w] for w in spelled]
            lengths = np.fromiter(map(len, subwords), np.int64, len(subwords)) // 2
            flat = np.frombuffer(b"".join(subwords), np.uint16)
            token_counts = np.bincount(flat, np.repeat(counts, lengths)).astype(np.int64)
            tokens = np.flatnonzero(token_counts)
            values = [[block], [rows.column("doc_id").to_pylist()], [rows.column("held_out").to_numpy()], [per_doc.astype(np.int32)],
                      [_by_plane(words)], [distinct.view(np.int64)], [counts.astype(np.int64)], [flat.tobytes()],
                      [lengths.astype(np.uint32).tobytes()], [tokens.astype(np.int32)], [token_counts[tokens]]]
            kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
                     "array<int>": pa.list_(pa.int32()), "array<boolean>": pa.list_(pa.bool_())}
            fields = [f.split() for f in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for v, (_, k) in zip(values, fields, strict=True)],
                                              [name for name, _ in fields])

        size = 0
        for batch in batches:
            ends, first = text_bytes(batch.column("text"))[1], 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes - size, side="right")) - 1)
                held.append(batch.slice(first, last - first))
                size += int(ends[last] - ends[first])
                first = last
                if size >= block_bytes or first < batch.num_rows:
                    yield close()
                    held, size, block = [], 0, block + 1
        if held:
            yield close()

    return docs.mapInArrow(run, BLOCKS)


class Symbols(NamedTuple):
    """How subword ids become model symbols."""

    first: np.ndarray  # of each subword id's symbols in ``flat``
    length: np.ndarray
    flat: np.ndarray
    counts: np.ndarray  # of every symbol in the training corpus
    end: int
    start_classes: int

    def of_words(self, subwords: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words in one array, and how many each word has."""
        n = self.length[subwords]
        flat = self.flat[np.repeat(self.first[subwords] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        ends = np.append(0, np.cumsum(n))[np.append(0, np.cumsum(lengths))]
        return flat, np.diff(ends)


def choose_symbols(token_counts: np.ndarray, bpe: ByteBPE, n_docs: int) -> Symbols:
    """The most frequent subwords, all bytes, and the end of a text."""
    texts = [bpe.decode_bytes(np.array([i]))[0] for i in range(bpe.size)]
    byte_ids = {t[0]: i for i, t in enumerate(texts) if len(t) == 1}
    room = (CLASSES - 2) * MEMBERS - len(byte_ids)  # two classes may be partly filled
    longer = [i for i in np.argsort(-token_counts, kind="stable").tolist() if len(texts[i]) > 1 and token_counts[i] > 0]
    chosen = [*byte_ids.values(), *longer[:room]]
    spelled = [[i] if i in byte_ids.values() else [byte_ids[b] for b in t] for i, t in enumerate(texts)]
    for i in chosen:
        spelled[i] = [i]
    length = np.array([len(s) for s in spelled])
    flat = np.array([i for s in spelled for i in s])
    used = np.bincount(flat, np.repeat(token_counts, length), len(texts)) + 0.5
    starts = sorted((i for i in chosen if texts[i][:1] == b" "), key=lambda i: -used[i])
    others = sorted((i for i in chosen if texts[i][:1] != b" "), key=lambda i: -used[i])
    start_classes = -(-(len(starts) + 1) // MEMBERS)
    symbol, counts = np.zeros(len(texts), np.int32), np.zeros(CLASSES * MEMBERS)
    symbol[starts] = np.arange(1, len(starts) + 1)
    symbol[others] = start_classes * MEMBERS + np.arange(len(others))
    counts[symbol[chosen]] = used[chosen]
    counts[0] = n_docs + 0.5
    return Symbols(np.cumsum(length) - length, length, symbol[flat], counts, 0, start_classes)


class _Stream(NamedTuple):
    """Consecutive documents as symbols."""

    symbols: np.ndarray
    doc_lengths: np.ndarray
    word_starts: np.ndarray  # ends of texts count as words
    words: np.ndarray  # places in the block's list; the end of a text follows the last word


def _streams(row: dict, symbols: Symbols, most: int = 1 << 18) -> Iterator[tuple[int, int, _Stream]]:
    """The documents of a block in portions of about ``most`` words."""
    flat, lengths = symbols.of_words(np.frombuffer(row["subwords"], np.uint16), np.frombuffer(row["lengths"], np.uint32).astype(np.int64))
    flat, lengths = np.append(flat, symbols.end), np.append(lengths, 1)
    first, words = np.cumsum(lengths) - lengths, _from_planes(row["words"])
    per_doc = np.array(row["doc_words"], np.int64)
    ends = np.append(0, np.cumsum(per_doc))
    for a, b in byte_blocks(ends, most):
        n = per_doc[a:b]
        mine = np.insert(words[ends[a]:ends[b]].astype(np.int64), np.cumsum(n), len(lengths) - 1)
        size = lengths[mine]
        starts = np.cumsum(size) - size
        stream = flat[np.repeat(first[mine] - starts, size) + np.arange(size.sum())]
        yield a, b, _Stream(stream, np.add.reduceat(size, np.cumsum(n + 1) - n - 1), starts, mine)


def _training_batches(batches: Iterator[pa.RecordBatch], known: Symbols, model: Attention, share: range, of: int, passes: int,
                      size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Inputs and targets of the training documents' windows whose number modulo ``of`` lies in ``share``."""
    draw = np.random.default_rng(0)
    for row in (r for batch in batches for r in batch.to_pylist()):
        free = ~np.array(row["held_out"], bool)
        for a, b, stream in _streams(row, known):
            x, target, _ = model.windows(stream.symbols, stream.doc_lengths)
            use = np.flatnonzero(np.repeat(free[a:b], -(-stream.doc_lengths // model.span)))
            number = np.arange(len(use)) % of
            use = use[(number >= share.start) & (number < share.stop)]
            for _ in range(passes if len(use) else 0):
                for rows in np.array_split(draw.permutation(use), max(1, round(len(use) / size))):
                    yield x[rows], target[rows]


def fit_attention(blocks: DataFrame, symbols: Symbols, edges: tuple[int, ...] = (0, 1, 4, 16, 64), rate: float = 0.03,
                  least_steps: int = 600, batch: int = 128) -> Attention:
    """Train on every window of all training documents, in rounds that end with the average of the tasks' models.

    ``edges`` part the windows among the rounds. The first rounds are short, because models that
    went far apart have no useful average; their result is the common start of the next, longer
    round. Every window belongs to one round. Corpora too small for ``least_steps`` batches are
    gone through several times.
    """
    spark, model = blocks.sparkSession, Attention(symbols.counts)
    size, columns = len(model.flat), blocks.select("held_out", "doc_words", "words", "subwords", "lengths")
    shared = spark.sparkContext.broadcast(symbols)
    passes = max(1, round(least_steps * batch * model.span / symbols.counts.sum()))

    for share in map(range, edges, edges[1:]):
        start = spark.sparkContext.broadcast(model.flat)

        def learn(batches: Iterator[pa.RecordBatch], share: range = share, start: Broadcast = start) -> np.ndarray:
            own = Attention(shared.value.counts, flat=start.value.copy())
            seen = own.train(_training_batches(batches, shared.value, own, share, edges[-1], passes, batch), rate)
            return np.append(own.flat * float(seen), seen)

        total = add_up(columns, learn, size + 1)
        if total[size]:
            model = Attention(symbols.counts, flat=total[:size] / total[size])
    return model


def score_texts(docs: DataFrame, tokenizer_path: str, folds: int = 5, held_fold: int = 1, word_share: float = 0.4,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its size, what a smoothed word-count model gives it (base), and the model's log10 probability.

    Documents whose CRC-32 of the id falls into ``held_fold`` of ``folds`` are held out from
    everything that is learnt. ``word_share`` is the weight of the corpus word counts.
    """
    spark = docs.sparkSession
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))
    docs = id_and_text(docs, id_col, text_col).withColumn("held_out", fold == held_fold)
    path = new_run_dir(spark, "text-blocks")
    to_blocks(docs, tokenizer_path).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.schema(BLOCKS).parquet(path)

    listed = blocks.select("block", F.posexplode(F.arrays_zip("hashes", "counts")).alias("place", "w"))
    totals_path = new_run_dir(spark, "word-counts")
    listed.groupBy(F.col("w.hashes").alias("hash")).agg(F.sum("w.counts").alias("c")).where("c > 0").write.parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    n_docs = blocks.select(F.sum(F.size(F.filter("held_out", lambda h: ~h)))).first()[0] or 0
    n_words, distinct = totals.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    train_tokens, kinds = n_words + n_docs, distinct + (n_docs > 0)

    bpe = ByteBPE(tokenizer_path)
    token_counts = np.zeros(bpe.size)
    pairs = blocks.select(F.explode(F.arrays_zip("tokens", "token_counts")).alias("t"))
    for token, n in pairs.groupBy("t.tokens").agg(F.sum("t.token_counts")).collect():  # at most the vocabulary's size
        token_counts[token] = n
    symbols = choose_symbols(token_counts, bpe, n_docs)
    shared = spark.sparkContext.broadcast((symbols, fit_attention(blocks, symbols).flat))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat = shared.value
        model = Attention(known.counts, flat=flat)
        for row in (r for batch in batches for r in batch.to_pylist()):
            count = np.zeros(len(row["lengths"]) // 4 + 1)
            count[-1] = n_docs
            if row["places"]:
                count[np.array(row["places"])] = row["totals"]
            base = np.log10((count + 0.5) / (train_tokens + 0.5 * (kinds + 1)))
            with np.errstate(divide="ignore"):
                share = np.log(word_share * count / max(train_tokens, 1))
            out = []
            for a, b, s in _streams(row, known):
                x, target, place = model.windows(s.symbols, s.doc_lengths)
                parts = [model.score(x[i:i + 1024], target[i:i + 1024], known.start_classes) for i in range(0, len(x), 1024)]
                chosen, starts = (np.concatenate([p[i] for p in parts])[place].astype(np.float64) for i in (0, 1))
                # A word's probability ends with the chance that another one begins after it.
                begins = starts[s.word_starts]
                docs_at = np.searchsorted(s.word_starts, np.cumsum(s.doc_lengths) - s.doc_lengths)
                word = np.add.reduceat(chosen, s.word_starts) - begins
                is_end = s.words == len(count) - 1
                word[~is_end] += begins[np.flatnonzero(~is_end) + 1]
                word = np.logaddexp(np.log(1 - word_share) + word, share[s.words]) / np.log(10)
                sums = [np.add.reduceat(v, docs_at) for v in ((count > 0)[s.words].astype(np.int64), base[s.words], word)]
                out.append([row["doc_ids"][a:b], row["held_out"][a:b], np.array(row["doc_words"][a:b], np.int64) + 1, sums[0],
                            np.full(b - a, train_tokens), sums[1], sums[2]])
            types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            for part in out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(part, types, strict=True)],
                                                 [f.split()[0] for f in SCORES.split(", ")])

    found = (listed.select("block", "place", F.col("w.hashes").alias("hash")).join(totals, "hash").groupBy("block")
             .agg(F.collect_list(F.struct("place", "c")).alias("found")))
    return (blocks.select("block", "doc_ids", "held_out", "doc_words", "words", "subwords", "lengths").join(found, "block", "left")
            .drop("block").withColumns({"places": F.col("found.place"), "totals": F.col("found.c")}).drop("found")
            .mapInArrow(score, SCORES))
