"""Technical indicators on daily bars: rolling statistics, Bollinger bands, KDJ, crossovers.

A series is ``(venue, pair)`` ordered by date; one venue's quotes of one pair are bounded
by the trading calendar, so each window partition stays small however many venues quote
a pair. All indicators of one series share a single window partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import ewma_chain, rolling, series_window

SERIES = ("venue", "pair")


def rolling_stats(bars: DataFrame, keys: Sequence[str] = SERIES, time: str = "date",
                  n_mean: int = 20, n_range: int = 9) -> DataFrame:
    """Trailing mean and sample deviation of close over ``n_mean`` bars; lowest low and
    highest high over ``n_range`` bars; each null until its frame is full."""
    w = series_window(keys, time)
    return bars.withColumns({
        "mean_20": rolling("close_price", w, n_mean, F.avg),
        "sd_20": rolling("close_price", w, n_mean, F.stddev_samp),
        "min_low_9": rolling("low_price", w, n_range, F.min),
        "max_high_9": rolling("high_price", w, n_range, F.max),
    })


def bollinger_bands(bars: DataFrame, keys: Sequence[str] = SERIES, time: str = "date", n: int = 20,
                    k: float = 2.0) -> DataFrame:
    """Mid band and ``k`` sample deviations either side; strict high/low breaks, false when null."""
    w = series_window(keys, time)
    mid = rolling("close_price", w, n, F.avg)
    sd = rolling("close_price", w, n, F.stddev_samp)
    out = bars.withColumns({"mid": mid, "_sd": sd})
    out = out.withColumns({"upper": F.col("mid") + k * F.col("_sd"), "lower": F.col("mid") - k * F.col("_sd")})
    return out.withColumns({
        "break_up": F.coalesce(F.col("high_price") > F.col("upper"), F.lit(False)),
        "break_down": F.coalesce(F.col("low_price") < F.col("lower"), F.lit(False)),
    }).drop("_sd")


def stochastic_rsv(bars: DataFrame, keys: Sequence[str] = SERIES, time: str = "date", n: int = 9) -> DataFrame:
    """``100 * (close - lowest low) / (highest high - lowest low)`` over ``n`` bars; a flat range gives null."""
    w = series_window(keys, time)
    lo = rolling("low_price", w, n, F.min)
    hi = rolling("high_price", w, n, F.max)
    rng = hi - lo
    return bars.withColumn("rsv", F.when(rng != 0, F.lit(100.0) * (F.col("close_price") - lo) / rng))


def kdj(bars: DataFrame, keys: Sequence[str] = SERIES, time: str = "date", n: int = 9, span: float = 3.0,
        high: float = 80.0, low: float = 20.0, keep: Sequence[str] = ()) -> DataFrame:
    """``K = ewma(RSV)``, ``D = ewma(K)``, ``J = 3K - 2D`` (not clipped), with J thresholds
    and the crossovers of K over D; of the other columns, those in ``keep`` stay.

    Each series is smoothed in one vectorised pass (``ewma_chain``); a ``(venue, pair)``
    series of daily bars is bounded by the trading calendar, so one series per task stays
    small.
    """
    out = stochastic_rsv(bars, keys, time, n).select(*keys, time, *keep, "rsv")
    out = ewma_chain(out, keys, time, [("rsv", "k"), ("k", "d")], span, previous={"k": "_k_before", "d": "_d_before"})
    out = out.withColumn("j", 3 * F.col("k") - 2 * F.col("d"))
    return out.withColumns({
        "overbought": F.coalesce(F.col("j") > high, F.lit(False)),
        "oversold": F.coalesce(F.col("j") < low, F.lit(False)),
        **_crossovers(F.col("k"), F.col("d"), F.col("_k_before"), F.col("_d_before")),
    }).drop("_k_before", "_d_before")


def _crossovers(fast: Column, slow: Column, fast_before: Column, slow_before: Column) -> dict[str, Column]:
    return {"golden_cross": F.coalesce((fast_before < slow_before) & (fast > slow), F.lit(False)),
            "death_cross": F.coalesce((fast_before > slow_before) & (fast < slow), F.lit(False))}


def crossover_signals(df: DataFrame, keys: Sequence[str] = SERIES, time: str = "date", fast: str = "k",
                      slow: str = "d") -> DataFrame:
    """Golden cross: fast below slow on the previous row and above it now; death cross mirrors it.

    Ties, the first row and missing values never signal.
    """
    w = series_window(keys, time)
    return df.withColumns(_crossovers(F.col(fast), F.col(slow), F.lag(fast).over(w), F.lag(slow).over(w)))
