"""Pearson correlation between series, as long tables ``(group, a, b, n, corr)``.

Values are self-joined on their group and time keys, so each correlation only sees the
times both series share, and the co-moments come from Spark's numerically stable
``regr_sxx`` / ``regr_syy`` / ``regr_sxy`` aggregates. Only pairs with ``a <= b`` are
computed and the rest mirrored, which halves the work and makes ``corr(a, b)`` equal
``corr(b, a)`` exactly. A side that is constant over the shared times (``min = max``)
or fewer than two shared times give null, never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def guarded_corr(y: str, x: str, n: Column | None = None) -> list[Column]:
    """Aggregates for a guarded correlation of ``x`` and ``y`` over rows where both are set."""
    return [
        F.regr_count(y, x).alias("_n"),
        F.regr_sxy(y, x).alias("_sxy"), F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
        F.min(F.when(F.col(y).isNotNull(), F.col(x))).alias("_xmin"),
        F.max(F.when(F.col(y).isNotNull(), F.col(x))).alias("_xmax"),
        F.min(F.when(F.col(x).isNotNull(), F.col(y))).alias("_ymin"),
        F.max(F.when(F.col(x).isNotNull(), F.col(y))).alias("_ymax"),
    ]


def corr_from_moments() -> Column:
    ok = (F.col("_n") >= 2) & (F.col("_xmin") < F.col("_xmax")) & (F.col("_ymin") < F.col("_ymax"))
    r = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    # Rounding can push |r| a hair past 1 for perfectly linear data.
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


MOMENT_COLS = ("_n", "_sxy", "_sxx", "_syy", "_xmin", "_xmax", "_ymin", "_ymax")


def pairwise_correlation(long: DataFrame, groups: Sequence[str], series: str, time: Sequence[str], value: str,
                         include_self: bool = True, out_a: str = "series_a", out_b: str = "series_b",
                         drop_null_values: bool = True) -> DataFrame:
    """Correlation of every two series of a group over the times both have non-null values.

    Output has one row per group and ordered pair sharing at least one time (``n`` shared
    times with both values set, ``corr``), plus ``(s, s)`` rows when ``include_self``. With
    ``drop_null_values=False`` a time where a value is null still pairs the two series, so
    every two series present in a group get a row, possibly with ``n = 0``.
    """
    rows = long.where(F.col(value).isNotNull()) if drop_null_values else long
    rows = rows.select(*groups, *time, series, value)
    a = rows.select(*groups, *time, F.col(series).alias("_a"), F.col(value).alias("_va"))
    b = rows.select(*groups, *time, F.col(series).alias("_b"), F.col(value).alias("_vb"))
    cond = "_a <= _b" if include_self else "_a < _b"
    pairs = a.join(b, [*groups, *time], "inner").where(cond)
    half = pairs.groupBy(*groups, "_a", "_b").agg(*guarded_corr("_vb", "_va"))
    half = half.select(*groups, "_a", "_b", F.col("_n").alias("n"), corr_from_moments().alias("corr"))
    mirrored = half.where("_a <> _b").select(*groups, F.col("_b").alias("_a"), F.col("_a").alias("_b"), "n", "corr")
    both = half.unionByName(mirrored)
    return both.select(*groups, F.col("_a").alias(out_a), F.col("_b").alias(out_b), "n", "corr")


def shared_correlations(x: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of one series and each row of ``others``: the number of shared times, and the correlation over them.

    NaN marks a time without a value, and a correlation that isn't defined.
    """
    both = ~np.isnan(x) & ~np.isnan(others)
    n = both.sum(axis=1)

    def centred(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = np.where(both, v, 0).sum(axis=1) / np.maximum(n, 1)
        varies = np.where(both, v, np.inf).min(axis=1) < np.where(both, v, -np.inf).max(axis=1)
        return np.where(both, v - mean[:, None], 0), varies

    (dx, x_varies), (dy, y_varies) = centred(np.broadcast_to(x, others.shape)), centred(others)
    scale = np.sqrt((dx * dx).sum(axis=1) * (dy * dy).sum(axis=1))
    defined = (n >= 2) & x_varies & y_varies & (scale != 0)
    r = np.divide((dx * dy).sum(axis=1), scale, out=np.full(len(others), np.nan), where=defined)
    return n, np.clip(r, -1, 1)


def correlate_all(long: DataFrame, series: str, time: str, value: str, out_a: str = "series_a", out_b: str = "series_b",
                  block_size: int = 256) -> DataFrame:
    """As ``pairwise_correlation`` without groups, for many series with one value per time at most.

    Series are dealt to blocks, and a task compares two blocks as matrices. So the work, which
    grows with the square of the number of series, spreads over as many tasks as there are
    pairs of blocks, and only the series are shuffled, not every two of their values.
    """
    ensure_checkpoint_dir(long.sparkSession)
    rows = long.where(F.col(value).isNotNull()).select(
        F.col(series).alias("series"), F.col(time).alias("time"), F.col(value).cast("double").alias("value")).checkpoint()
    blocks = rows.select("series").distinct().count() // block_size + 1
    own, other = F.pmod(F.xxhash64("series"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = rows.select("series", "time", "value", own.cast("int").alias("own"), other.alias("other")).withColumns(
        {"left": F.least("own", "other"), "right": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        names, times = (table.column(c).combine_chunks().dictionary_encode() for c in ("series", "time"))
        names, times = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (names, times))
        at = names.indices.to_numpy()
        values = np.full((len(names.dictionary), len(times.dictionary)), np.nan)
        values[at, times.indices.to_numpy()] = table.column("value").to_numpy()
        block = np.zeros(len(values), np.int32)
        block[at] = table.column("own").to_numpy()
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for a in np.flatnonzero(block == left):
            b = np.flatnonzero(block == right)
            b = b[b >= a] if left == right else b
            n, r = shared_correlations(values[a], values[b])
            b, n, r = b[n > 0], n[n > 0], r[n > 0]
            found.append((np.full(len(b), a), b, n, r))
            found.append((b[b != a], np.full((b != a).sum(), a), n[b != a], r[b != a]))
        a, b, n, r = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"a": names.dictionary.take(pa.array(a)), "b": names.dictionary.take(pa.array(b)), "n": n,
                         "corr": pa.array(r, from_pandas=True)})

    pairs = dealt.groupBy("left", "right").applyInArrow(compare, "a string, b string, n long, corr double")
    return pairs.select(F.col("a").alias(out_a), F.col("b").alias(out_b), "n", "corr")


def corr_with_target(long: DataFrame, groups: Sequence[str], feature: str, value: str, target: str) -> DataFrame:
    """Correlation of each feature with a target column carried on the same long rows."""
    agg = long.groupBy(*groups, feature).agg(F.count(F.lit(1)).alias("n"), *guarded_corr(target, value))
    return agg.select(*groups, feature, "n", corr_from_moments().alias("corr"))


def select_top_correlated(corr: DataFrame, positions: DataFrame, keys: Sequence[str] = ("pair",),
                          sides: Sequence[str] = ("partner_", "anchor_"), k: int = 5, total: int = 10) -> DataFrame:
    """Pick features by their strongest absolute correlation with any other feature.

    Score = max abs(corr) over other features; features without a score are never chosen.
    Per side (in ``sides`` order), features rank by score descending, ties by column
    position. Take ``k`` per side, then top up to ``total`` from the sides in order.
    ``positions`` maps ``feature`` to its column ``position``.
    """
    scored = (corr.where(F.col("corr").isNotNull() & (F.col("feature_a") != F.col("feature_b")))
              .groupBy(*keys, F.col("feature_a").alias("feature"))
              .agg(F.max(F.abs("corr")).alias("score")))
    # The first matching prefix names the side; the loop runs backwards so it ends outermost.
    side_col, side_ord = F.lit(None).cast("string"), F.lit(None).cast("int")
    for i, prefix in reversed(list(enumerate(sides))):
        starts = F.col("feature").startswith(prefix)
        side_col = F.when(starts, F.lit(prefix.rstrip("_"))).otherwise(side_col)
        side_ord = F.when(starts, F.lit(i)).otherwise(side_ord)
    ranked = (scored.join(positions, "feature", "inner")
              .withColumns({"side": side_col, "_side": side_ord})
              .where(F.col("_side").isNotNull()))
    ranked = ranked.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*keys, "_side").orderBy(F.col("score").desc(), F.col("position").asc())))
    tier = F.when(F.col("_rn") <= k, F.lit(0)).otherwise(F.lit(1) + F.col("_side"))
    final = ranked.withColumn("_tier", tier).withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy("_tier", "_side", "_rn")))
    return final.where(F.col("rank") <= total).select(*keys, F.col("rank").cast("int"), "feature", "side", "score")
