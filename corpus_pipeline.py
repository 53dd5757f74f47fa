"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the data folder, and
returns documents; the last one returns the packed pieces. ``run`` writes every stage's
result as Parquet and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus_table, tokenizer_file
from tidemark.llm.exact_dedup import drop_exact_duplicates
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import fit_quality, keep_good_documents
from tidemark.llm.secret_scan import redact_secrets
from tidemark.session import new_run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, fit_quality(docs, read_corpus_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = redact_secrets(docs, new_run_dir(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into windows of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read_corpus_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
