"""Grouped aggregates over keyed series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def with_period(df: DataFrame, time: str) -> DataFrame:
    """Add integer calendar ``year`` and ``quarter`` of a date column."""
    return df.withColumn("year", F.year(time)).withColumn("quarter", F.quarter(time))


def quarterly_means(df: DataFrame, keys: Sequence[str], time: str, values: Mapping[str, str],
                    decimals: int, exact: bool = False) -> DataFrame:
    """Mean per key and calendar quarter, rounded half up; null keys form their own group.

    With ``exact`` the values are averaged as decimals (each double taken at its shortest
    decimal text), so a mean that lies exactly on a rounding half, such as 6.25135, rounds
    up whatever the summation order. Meant for observation tables whose values are decimal
    text; large double inputs keep the faster double mean, and so does a group with a value
    too large for the decimal type.
    """
    def mean(src):
        rounded = F.round(F.avg(src), decimals)
        if not exact:
            return rounded.cast("double")
        fits = F.abs(src) < 1e15
        decimal = F.avg(F.when(fits, F.col(src)).cast("decimal(38,10)"))
        return F.when(F.coalesce(F.every(fits), F.lit(True)), F.round(decimal, decimals).cast("double")).otherwise(rounded)
    aggs = [mean(src).alias(dst) for dst, src in values.items()]
    return with_period(df, time).groupBy(*keys, "year", "quarter").agg(*aggs)


def series_summary(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Per series: all-row count and date range; min, max, mean and latest over dated non-null values.

    A first aggregate per (series, date) makes the latest value a ``max_by`` over dates.
    """
    dated = F.col(time).isNotNull()
    v = F.when(dated, F.col(value))
    per_day = df.groupBy(*keys, time).agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("s"), F.count(v).alias("c"),
        F.min(v).alias("mn"), F.max(v).alias("mx"))
    return per_day.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        F.min(time).alias("first_date"),
        F.max(time).alias("last_date"),
        F.min("mn").alias("min_value"),
        F.max("mx").alias("max_value"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("mean_value"),
        F.max_by(F.col("s") / F.col("c"), F.when(F.col("c") > 0, F.col(time))).alias("latest_value"),
    )


def latest_value(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Latest date with a non-null value per series, and the mean of the values on that date."""
    per_day = (df.where(F.col(value).isNotNull() & F.col(time).isNotNull())
               .groupBy(*keys, time).agg(F.avg(value).alias("v")))
    return per_day.groupBy(*keys).agg(F.max(time).alias("latest_date"),
                                      F.max_by("v", time).alias("latest_value"))


def total_change(df: DataFrame, keys: Sequence[str], time: str, value: str, decimals: int = 2) -> DataFrame:
    """Last minus first value with both endpoints, for series with at least two rows."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(time).alias(f"first_{time}"), F.min_by(value, time).alias("first_value"),
        F.max(time).alias(f"last_{time}"), F.max_by(value, time).alias("last_value"))
    return (agg.where(F.col("_n") >= 2).drop("_n")
            .withColumn("change", F.round(F.col("last_value") - F.col("first_value"), decimals)))


def asof_lookback(df: DataFrame, keys: Sequence[str], time: str, value: str, days: int = 365) -> DataFrame:
    """Latest date and mean value per series, with the mean value on the latest date at or
    before ``days`` days earlier (null if none). Days, not calendar years.
    """
    per_day = (df.where(F.col(value).isNotNull() & F.col(time).isNotNull())
               .groupBy(*keys, time).agg(F.avg(value).alias("v")))
    # A window over one series' daily means (null keys included) finds its latest date.
    dated = per_day.withColumn("update_date", F.max(time).over(Window.partitionBy(*keys)))
    old_time = F.when(F.col(time) <= F.date_sub("update_date", days), F.col(time))
    return dated.groupBy(*keys, "update_date").agg(
        F.max_by("v", F.when(F.col(time) == F.col("update_date"), F.col(time))).alias("current"),
        F.max_by("v", old_time).alias("old"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the listed columns."""
    return df.select(*columns).distinct()


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of several tables, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
