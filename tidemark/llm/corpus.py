"""Reading the corpus tables, and walking texts in blocks of bounded size inside a task."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns most operators need, under fixed names; a null text is empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder TOKENIZER_DIR names.

    Executors open the same path, so the folder must be installed on every machine.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_blocks(texts: Sequence[str], max_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``max_chars`` characters each (one text at least)."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)
