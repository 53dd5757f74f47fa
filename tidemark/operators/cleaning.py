"""Row filters, projections and label clean-up."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep ``close > 0 AND high >= low``; a null in any of the three drops the row."""
    return bars.where((F.col("close_price") > 0) & (F.col("high_price") >= F.col("low_price")))


def intraday_return(bars: DataFrame, out: str = "change") -> DataFrame:
    """Same-day return ``(close - open) / open``; a zero open gives null."""
    return bars.withColumn(out, F.try_divide(F.col("close_price") - F.col("open_price"), F.col("open_price")))


def filter_policy_rows(df: DataFrame, exclude_regions: Sequence[str] = ("Eurozone",), drop_zero: bool = True,
                       region: str = "region", value: str = "value") -> DataFrame:
    """Drop excluded regions, null regions, null values and (by default) exact zeros.

    Negative values stay. ``drop_zero=False`` keeps a true 0% policy rate.
    """
    cond = F.col(region).isNotNull() & F.col(value).isNotNull() & ~F.col(region).isin(list(exclude_regions))
    if drop_zero:
        cond = cond & (F.col(value) != 0)
    return df.where(cond)


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows that are null in any listed column; zeros stay."""
    return df.na.drop(how="any", subset=list(subset))


def filter_preferred_series(df: DataFrame, region: str = "US", category: str = "Interest Rate",
                            series: str = "Fed Funds Target Rate") -> DataFrame:
    """Within one region and category keep only one named series; everything else passes.

    Three-valued logic on purpose: a row of that region and category with a null series
    is dropped, while other regions and categories pass even with a null series.
    """
    keep = (F.col("region") != region) | (F.col("indicator") != category) | (F.col("series") == series)
    return df.where(keep)


def filter_members(df: DataFrame, column: str, values: str | Iterable[str]) -> DataFrame:
    """Keep rows whose column equals a value or is in a list."""
    vals = [values] if isinstance(values, str) else list(values)
    return df.where(F.col(column).isin(vals))


def filter_date_range(df: DataFrame, time: str, start: str, end: str) -> DataFrame:
    """Keep a date range, both ends included."""
    return df.where(F.col(time).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, rename and reorder in one projection: ``{new_name: source_column}``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def prefix_columns(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Prefix every non-key column, for example with a role (``anchor_``) or a region."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keys})


def feature_columns(schema: T.StructType, exclude: Sequence[str] = ("pair", "year", "quarter", "rate"),
                    prefixes: Sequence[str] | None = None) -> list[str]:
    """Names of numeric columns that are not keys or the label, in table order."""
    out = []
    for field in schema.fields:
        if field.name in exclude or not isinstance(field.dataType, T.NumericType):
            continue
        if prefixes and not any(field.name.startswith(p) for p in prefixes):
            continue
        out.append(field.name)
    return out


def fill_constant(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a constant."""
    return df.fillna(dict(defaults))


def align_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose a target layout: missing columns become typed nulls, existing ones are cast.

    Types come from the target schema, never from column names; extra columns are dropped.
    """
    have = set(df.columns)
    cols = [(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields]
    return df.select(*cols)


def non_empty_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns with at least one non-null value, found with a single aggregate."""
    if not columns:
        return []
    counts = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if counts[f"n{i}"] > 0]


def complete_cases(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Drop entirely-null columns first, then rows with any remaining null.

    In that order, one empty column cannot remove every row.
    """
    present = non_empty_columns(df, list(columns))
    return df.select(*keep, *present).na.drop(how="any", subset=present) if present else df.select(*keep)


def harmonize_labels(df: DataFrame, column: str, aliases: DataFrame, out: str | None = None) -> DataFrame:
    """Replace labels that exactly equal a known variant by the canonical name; others pass.

    The alias table is a tiny lookup; Catalyst broadcasts it from its size estimate.
    """
    lookup = aliases.select(F.col("variant").alias("__variant"), F.col("canonical").alias("__canonical"))
    joined = df.join(lookup, F.col(column) == F.col("__variant"), "left")
    return (joined.withColumn(out or column, F.coalesce(F.col("__canonical"), F.col(column)))
            .drop("__variant", "__canonical"))


def qualify_labels(column: Column | str, labels: Sequence[str] = ("Exports", "Imports"),
                   prefix: str = "Foreign Trade ") -> Column:
    """Prefix chosen labels, such as ``Exports`` -> ``Foreign Trade Exports``."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isin(list(labels)), F.concat(F.lit(prefix), c)).otherwise(c)


def scale_units(column: Column | str, divisor: float = 1000.0) -> Column:
    """Convert units by a divisor, such as millions to billions."""
    c = F.col(column) if isinstance(column, str) else column
    return c / F.lit(float(divisor))


def change_direction(change: Column | str, zero_is_up: bool) -> Column:
    """``up`` or ``down``; a zero change counts as ``up`` only when ``zero_is_up``."""
    c = F.col(change) if isinstance(change, str) else change
    up = (c >= 0) if zero_is_up else (c > 0)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(up, F.lit("up")).otherwise(F.lit("down"))
