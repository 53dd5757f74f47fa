"""Ranking, top-k, first-per-key and tagged unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Dense 1-based position per key under a total order (``row_number``)."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """First ``k`` rows per key. Catalyst turns the rank filter into a per-partition group limit."""
    return rank_within(df, keys, order, out).where(F.col(out) <= k)


def rank_coefficients(coefs: DataFrame, keys: Sequence[str] = ("pair",), by_abs: bool = False,
                      threshold: float = 1e-6) -> DataFrame:
    """Drop coefficients below ``threshold`` in magnitude; rank the rest descending, ties by name."""
    score = F.abs("coefficient") if by_abs else F.col("coefficient")
    kept = coefs.where(F.abs("coefficient") >= threshold)
    return rank_within(kept, keys, [score.desc(), F.col("feature").asc()])


def union_tagged(tables: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack tables with a tag column, keeping duplicates; missing columns are null."""
    out = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias(tag), "*")
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def sort_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending by keys, then period."""
    return df.orderBy(*columns)
