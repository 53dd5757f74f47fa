"""Storing a corpus as token ids in wavelet-matrix shards, and reading documents back.

Documents are range-partitioned and sorted by id, so shards follow each other in document
order. A shard is one row of a Parquet table: the ids of consecutive documents as a
:class:`~tidemark.llm.wavelet.WaveletMatrix`, with each document's id and length. Spark's
writer commits the shards, so a lost executor leaves no half-written file, and any store
that Spark can write to will do.

A null text counts as empty and is stored as its end token alone. Rows without an id come
first. Repeated rows are stored once each. Only the id and text columns are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_and_text
from tidemark.llm.wavelet import WaveletMatrix
from tidemark.llm.word_ids import ID_TYPE, encode_texts

SHARD_SCHEMA = "part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary"
DOCUMENT_SCHEMA = "part int, shard int, place int, doc_id long, before long, n_tokens long, ids_crc32 long"


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, bits: int = 16,
                      shard_tokens: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write shards of about ``shard_tokens`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, encoded, size, shard = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), ID_TYPE)
            lengths = [len(e) // ID_TYPE.itemsize for e in encoded]
            values = [[part], [shard], [len(ids)], [doc_ids], [lengths], [WaveletMatrix.build(ids, bits).to_bytes()]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)],
                                              [f.split()[0] for f in SHARD_SCHEMA.split(", ")])

        part = 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encode_texts(tokenizer_path, batch.column("text"), end_id), strict=True):
                doc_ids.append(doc_id)
                encoded.append(ids)
                size += len(ids) // ID_TYPE.itemsize
                if size >= shard_tokens:
                    yield close()
                    doc_ids, encoded, size, shard = [], [], 0, shard + 1
        if encoded:
            yield close()

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, SHARD_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document: where its ids start in the corpus, how many there are, and their CRC-32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["ids"]).to_array().astype(ID_TYPE)
                ends = np.cumsum(np.array(row["doc_tokens"], np.int64))
                starts = ends - np.array(row["doc_tokens"], np.int64)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(crc)
                columns = [np.full(n, row["part"], np.int32), np.full(n, row["shard"], np.int32),
                           np.arange(n, dtype=np.int32), pa.array(row["doc_ids"], pa.int64()), starts, ends - starts,
                           np.array(crc, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 [f.split()[0] for f in DOCUMENT_SCHEMA.split(", ")])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("shard_start"))
    documents = shards.select("part", "shard", "doc_ids", "doc_tokens", "ids").mapInArrow(run, DOCUMENT_SCHEMA)
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
