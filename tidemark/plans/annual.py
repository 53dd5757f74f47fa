"""Jobs over the wide annual country indicators: unpivot, outlier flags, correlations."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.correlation import pairwise_correlation
from tidemark.operators.outliers import outliers_iqr
from tidemark.operators.reshape import unpivot_years
from tidemark.tables import read_table

ID_COLUMNS = ("series_name", "series_code", "country_name", "country_code")


def year_columns(columns: Sequence[str], ids: Sequence[str] = ID_COLUMNS) -> dict[int, str]:
    """Year of each non-id column from the first four digits of its header.

    ``yr2020`` and ``2020 [YR2020]`` both give 2020; headers without four digits are skipped.
    """
    years = {}
    for name in columns:
        match = re.search(r"(\d{4})", name)
        if name not in ids and match:
            years[int(match.group(1))] = name
    return dict(sorted(years.items()))


def annual_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per indicator row and year, null values kept; names trimmed, codes as given."""
    raw = read_table(spark, data_dir, "wdi_annual")
    years = year_columns(raw.columns)
    wide = raw.select("series_code", F.trim("series_name").alias("series_name"), "country_code",
                      F.trim("country_name").alias("country_name"), *years.values())
    return unpivot_years(wide, ["series_code", "series_name", "country_code", "country_name"], years)


def annual_indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values outside the 1.5 IQR fences of their series over all countries and years."""
    flagged = outliers_iqr(annual_long(spark, data_dir), ["series_code"], "value", 1.5)
    return flagged.select("series_code", "series_name", "country_code", "country_name", "year", "value",
                          "is_outlier")


def annual_indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, correlation of every two indicators over the years both have values."""
    long = annual_long(spark, data_dir)
    return pairwise_correlation(long, ["country_code"], "series_code", ["year"], "value", include_self=True,
                                out_a="series_a", out_b="series_b", drop_null_values=False)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ANNUAL_LONG_SQL = r"""
annual AS (
  SELECT series_code, trim(series_name) AS series_name, country_code, trim(country_name) AS country_name,
         CAST(year AS INTEGER) AS year, value
  FROM (SELECT *, yr2020 AS "2020", yr2021 AS "2021", yr2022 AS "2022", yr2023 AS "2023", yr2024 AS "2024"
        FROM wdi_annual)
  UNPIVOT INCLUDE NULLS (value FOR year IN ("2020", "2021", "2022", "2023", "2024")))"""

ANNUAL_INDICATOR_OUTLIERS_SQL = "WITH " + ANNUAL_LONG_SQL + r""",
fences AS (SELECT series_code, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
           FROM annual WHERE value IS NOT NULL GROUP BY series_code)
SELECT a.series_code, a.series_name, a.country_code, a.country_name, a.year, a.value,
       coalesce(a.value < f.q1 - 1.5 * (f.q3 - f.q1) OR a.value > f.q3 + 1.5 * (f.q3 - f.q1), false) AS is_outlier
FROM annual a LEFT JOIN fences f USING (series_code)"""

ANNUAL_INDICATOR_CORRELATION_SQL = "WITH " + ANNUAL_LONG_SQL + r""",
pairs AS (
  SELECT a.country_code, a.series_code AS series_a, b.series_code AS series_b, a.value AS va, b.value AS vb
  FROM annual a JOIN annual b ON a.country_code = b.country_code AND a.year = b.year)
SELECT country_code, series_a, series_b, regr_count(vb, va) AS n,
       CASE WHEN regr_count(vb, va) >= 2
             AND min(va) FILTER (WHERE vb IS NOT NULL) < max(va) FILTER (WHERE vb IS NOT NULL)
             AND min(vb) FILTER (WHERE va IS NOT NULL) < max(vb) FILTER (WHERE va IS NOT NULL)
            THEN greatest(-1.0, least(1.0, regr_sxy(vb, va) / sqrt(regr_sxx(vb, va) * regr_syy(vb, va)))) END AS corr
FROM pairs GROUP BY ALL"""
