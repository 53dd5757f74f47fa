"""Outlier flags and clipping per series.

Group statistics are computed with one aggregate per key and joined back; the statistics
table has one row per key, so the join is a broadcast of a key-sized table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_join(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = stats.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def outliers_zscore(df: DataFrame, keys: Sequence[str], value: str, threshold: float = 3.0,
                    out: str = "is_outlier") -> DataFrame:
    """Flag ``abs(x - mean) / sd > threshold`` with the sample deviation; constant series flag nothing."""
    stats = df.groupBy(*keys).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))
    z = F.try_divide(F.col(value) - F.col("_mean"), F.col("_sd"))
    flagged = _null_safe_join(df, stats, keys).withColumn("z", F.when(F.col("_sd") > 0, z))
    return flagged.withColumn(out, F.coalesce(F.abs("z") > threshold, F.lit(False))).drop("_mean", "_sd")


def iqr_fences(df: DataFrame, keys: Sequence[str], value: str, approx: bool = False,
               accuracy: int = 10000) -> DataFrame:
    """First and third quartiles per key.

    Exact quartiles interpolate linearly between order statistics (``percentile``). With
    ``approx=True`` they come from mergeable quantile summaries (``percentile_approx``),
    which pre-aggregate map-side and keep memory bounded for a key holding most rows.
    """
    rows = df.where(F.col(value).isNotNull())
    if approx:
        q = F.percentile_approx(value, [0.25, 0.75], accuracy)
        return rows.groupBy(*keys).agg(q.alias("_q")).select(*keys, F.col("_q")[0].alias("q1"),
                                                             F.col("_q")[1].alias("q3"))
    return rows.groupBy(*keys).agg(F.percentile(value, 0.25).alias("q1"), F.percentile(value, 0.75).alias("q3"))


def outliers_iqr(df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5, out: str = "is_outlier",
                 approx: bool = False) -> DataFrame:
    """Flag values strictly outside ``[Q1 - k IQR, Q3 + k IQR]``; null values are never flagged."""
    fences = iqr_fences(df, keys, value, approx)
    joined = _null_safe_join(df, fences, keys)
    iqr = F.col("q3") - F.col("q1")
    flag = (F.col(value) < F.col("q1") - k * iqr) | (F.col(value) > F.col("q3") + k * iqr)
    return joined.withColumn(out, F.coalesce(flag, F.lit(False))).drop("q1", "q3")


def sigma_clip(df: DataFrame, keys: Sequence[str], value: str, k: float = 3.0) -> DataFrame:
    """Keep rows within ``k`` sample deviations of the series mean, bounds included, in one pass.

    Null values and series with a single value (undefined deviation) give no rows. A series
    of equal values keeps them all, also where their computed mean is off by a rounding.
    """
    constant = (F.min(value) == F.max(value)) & (F.count(value) > 1)
    stats = df.groupBy(*keys).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"), constant.alias("_constant"))
    joined = _null_safe_join(df.where(F.col(value).isNotNull()), stats, keys)
    lo, hi = F.col("_mean") - k * F.col("_sd"), F.col("_mean") + k * F.col("_sd")
    return joined.where(F.col("_constant") | F.col(value).between(lo, hi)).drop("_mean", "_sd", "_constant")
