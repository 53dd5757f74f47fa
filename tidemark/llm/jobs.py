"""The corpus operators applied to the tables of a data folder, with their usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.byte_bpe import encode_and_decode
from tidemark.llm.corpus import read_corpus_table, tokenizer_file
from tidemark.llm.exact_dedup import find_exact_duplicates
from tidemark.llm.near_dedup import find_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.permutation_index import find_nearest
from tidemark.llm.phrase_mining import mine_phrases
from tidemark.llm.quality import fit_quality, score_quality
from tidemark.llm.resampling import draw_like_target
from tidemark.llm.secret_scan import find_secrets
from tidemark.llm.text_scoring import score_texts
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.token_store import read_token_store, write_token_store
from tidemark.llm.vector_dedup import find_near_duplicate_vectors
from tidemark.session import new_run_dir


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again: counts and digests."""
    return encode_and_decode(read_corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact byte-level token count of every document."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, found through a new ledger."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(docs, new_run_dir(spark, "secret-ledger"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as wavelet-matrix shards and read back."""
    path = new_run_dir(spark, "token-store")
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_store(spark, path)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a weighted Jaccard similarity of 0.8 or more."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.93 or more under the same label."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_corpus_table(spark, data_dir, "labels")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from four fifths of them."""
    return score_texts(read_corpus_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest(vectors, vectors.where("vec_id % 20 = 0"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    return mine_phrases(read_corpus_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, with every document's weight."""
    return draw_like_target(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
