"""Monthly resampling with a calendar spine.

Empty months inside a series' span are rows with null values, as a calendar resampler
gives them. The spine is generated per series from its first and last month with
``sequence``, so its size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_spine(bounds: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """One row per key and month end between the months of ``first`` and ``last``."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return bounds.select(*keys, F.explode(months).alias("_m")).select(*keys, F.last_day("_m").alias("month"))


def _null_safe_join(spine: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join values to the spine on the keys (null matching null) and the month."""
    renamed = values.withColumnsRenamed({k: f"_r_{k}" for k in (*keys, "month")})
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys] + [F.col("month") == F.col("_r_month")]
    return spine.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in (*keys, "month")])


def resample_mean(df: DataFrame, keys: Sequence[str], time: str, value: str, out: str = "value") -> DataFrame:
    """Monthly mean labelled by month end; empty inner months are null rows."""
    rows = df.where(F.col(value).isNotNull() & F.col(time).isNotNull())
    monthly = rows.groupBy(*keys, F.last_day(time).alias("month")).agg(F.avg(value).alias(out))
    bounds = monthly.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    spine = month_spine(bounds, keys, "_first", "_last")
    return _null_safe_join(spine, monthly, keys)


def resample_ohlc(bars: DataFrame, keys: Sequence[str], time: str = "date", tie: str | None = "venue") -> DataFrame:
    """Monthly bars: open of the earliest bar, highest high, lowest low, close of the latest bar.

    Ties on the date go to the smallest ``tie`` value for the open and the greatest for the close.
    Labelled by month end; months without bars inside the span are null rows.
    """
    order = F.struct(time, tie) if tie else F.col(time)
    monthly = bars.groupBy(*keys, F.last_day(time).alias("month")).agg(
        F.min_by("open_price", order).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order).alias("close_price"))
    bounds = monthly.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    return _null_safe_join(month_spine(bounds, keys, "_first", "_last"), monthly, keys)
