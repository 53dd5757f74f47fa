"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cleaning import filter_members


def pivot_discovered(df: DataFrame, keys: Sequence[str], column: str, value: str) -> DataFrame:
    """Long to wide over every label found; duplicate cells are averaged.

    Discovering the labels costs one extra job; pass a list to ``pivot_listed`` when known.
    """
    return df.groupBy(*keys).pivot(column).agg(F.avg(value))


def pivot_listed(df: DataFrame, keys: Sequence[str], column: str, value: str, names: Mapping[str, str],
                 unique: bool = False) -> DataFrame:
    """Long to wide over a fixed list ``{label: column_name}``.

    Only rows with a listed label take part. A listed label without data is an all-null
    column. With ``unique=True`` a second value for one cell raises instead of averaging.
    """
    labels = list(names)
    rows = filter_members(df, column, labels)
    if not unique:
        wide = rows.groupBy(*keys).pivot(column, labels).agg(F.avg(value))
        return wide.select(*keys, *[F.col(f"`{lab}`").alias(name) for lab, name in names.items()])
    wide = rows.groupBy(*keys).pivot(column, labels).agg(F.first(value).alias("v"), F.count(F.lit(1)).alias("n"))
    cols = []
    for lab, name in names.items():
        n, v = F.col(f"`{lab}_n`"), F.col(f"`{lab}_v`")
        msg = F.concat(F.lit(f"duplicate cell for {lab} at "), F.concat_ws("/", *[F.col(k).cast("string") for k in keys]))
        cols.append(F.when(F.coalesce(n, F.lit(0)) > 1, F.raise_error(msg).cast("double")).otherwise(v).alias(name))
    return wide.select(*keys, *cols)


def to_long(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "feature",
            value: str = "value") -> DataFrame:
    """Wide to long: one row per key and listed column, nulls kept."""
    return df.unpivot(list(keys), list(columns), name, value)


def unpivot_years(df: DataFrame, ids: Sequence[str], year_columns: Mapping[int, str]) -> DataFrame:
    """Year columns to ``(year, value)`` rows, keeping the id columns and null values."""
    stacked = df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(year).cast("int").alias("year"), F.col(col).cast("double").alias("value"))
        for year, col in year_columns.items()])).alias("_yv"))
    return stacked.select(*ids, "_yv.year", "_yv.value")
