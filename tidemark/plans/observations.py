"""Jobs over central-bank and macroeconomic observations.

Cleaning parses dates and numeric text, maps label variants to canonical names and
drops unusable rows; quarterly and monthly jobs aggregate per series; the comparison
jobs report the latest level of each series against its value a year earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import format_fixed, format_signed, nan_to_null, parse_number_text, parse_text_date
from tidemark.functions.dates import period_label
from tidemark.operators.aggregates import asof_lookback, quarterly_means
from tidemark.operators.aggregates import series_summary as series_summary_op
from tidemark.operators.aggregates import total_change as total_change_op
from tidemark.operators.cleaning import (change_direction as direction_of, filter_policy_rows,
                                         filter_preferred_series as preferred_op, harmonize_labels,
                                         qualify_labels, scale_units)
from tidemark.operators.outliers import sigma_clip as sigma_clip_op
from tidemark.operators.ranking import union_tagged
from tidemark.operators.reshape import pivot_discovered as pivot_discovered_op
from tidemark.operators.reshape import pivot_listed
from tidemark.operators.resample import resample_mean as resample_mean_op
from tidemark.operators.windows import ewma as ewma_op
from tidemark.session import new_run_dir
from tidemark.sources.files import read_csv_positional, read_csv_with_header, sink_csv, sink_csv_single
from tidemark.sources.files import sink_delimited, transcode_delimited
from tidemark.tables import read_table

EXCLUDED_REGIONS = ("Eurozone",)
RATE = "Interest Rate"
RESERVES = "Foreign Exchange Reserves"
BENCHMARK_REGION, BENCHMARK_SERIES = "US", "Fed Funds Target Rate"
SERIES_KEYS = ["region", "data_type", "rate_type"]

# The eleven macro indicators of the region panel, with their column names, in panel order.
MACRO_INDICATORS = {
    "Real GDP Growth Rate": "gdp",
    "CPI (All Items)": "cpi",
    "Consumer Confidence Index": "confidence",
    "Unemployment Rate": "unemployment",
    "Foreign Trade Exports": "exports",
    "Foreign Trade Imports": "imports",
    "Government Debt to GDP Ratio": "debt_to_gdp",
    "Industrial Production Index": "industrial_production",
    "House Price Index": "house_price",
    "Retail Sales (Value)": "retail_sales_value",
    "Retail Sales (Volume)": "retail_sales_volume",
}

CLEAN_POLICY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("data_type", T.StringType()),
    T.StructField("interest_rate_type", T.StringType()), T.StructField("frequency", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])
CLEAN_MACRO_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("indicator_type", T.StringType()),
    T.StructField("indicator", T.StringType()), T.StructField("frequency", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
])
QUARTERLY_POLICY_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("indicator", T.StringType()),
    T.StructField("series", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()), T.StructField("value", T.DoubleType()),
])
QUARTERLY_MACRO_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("indicator", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


# ---------------------------------------------------------------- typed rows


def policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central-bank rows with parsed date, canonical data type and trimmed rate type.

    NaN values become null; an empty rate type is null. Nothing is dropped.
    """
    raw = read_table(spark, data_dir, "policy_obs")
    return typed_policy_rows(harmonize_labels(raw, "data_type", read_table(spark, data_dir, "label_aliases")))


def typed_policy_rows(rows: DataFrame) -> DataFrame:
    """Raw central-bank rows with their date, rate type and value parsed."""
    rate_type = F.trim("interest_rate_type")
    return rows.select(
        "region", "data_type", F.when(rate_type != "", rate_type).alias("rate_type"), "frequency", "unit",
        parse_text_date("dateinfo").alias("date"), nan_to_null("datavalue").alias("value"))


def macro_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro rows with parsed date and value, canonical then trade-qualified indicator label."""
    raw = read_table(spark, data_dir, "macro_obs")
    aliased = harmonize_labels(raw, "indicator_name", read_table(spark, data_dir, "label_aliases"))
    return aliased.select(
        "region", "indicator_type", qualify_labels("indicator_name").alias("indicator"), "frequency",
        parse_text_date("dateinfo").alias("date"), parse_number_text("datavalue").alias("value"))


def clean_policy_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned central-bank rows: excluded and null regions, null, NaN and zero values and
    unparseable dates dropped; negatives and exact repeats kept."""
    rows = filter_policy_rows(policy_rows(spark, data_dir), EXCLUDED_REGIONS, drop_zero=True)
    return rows.where(F.col("date").isNotNull()).select(
        "region", "data_type", F.col("rate_type").alias("interest_rate_type"), "frequency", "unit", "date", "value")


def clean_macro_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned macro rows: rows without a value or a date dropped; zeros and repeats kept."""
    return macro_rows(spark, data_dir).where(F.col("value").isNotNull() & F.col("date").isNotNull())


def quarterly_policy_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per region, data type, rate type (null is a group) and quarter, to 4 decimals."""
    clean = clean_policy_frame(spark, data_dir)
    q = quarterly_means(clean, ["region", "data_type", "interest_rate_type"], "date", {"value": "value"}, 4,
                        exact=True)
    return q.select("region", F.col("data_type").alias("indicator"), F.col("interest_rate_type").alias("series"),
                    "year", "quarter", "value")


def quarterly_macro_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per region, indicator and quarter whatever the frequency, to 4 decimals."""
    q = quarterly_means(clean_macro_frame(spark, data_dir), ["region", "indicator"], "date", {"value": "value"}, 4,
                        exact=True)
    return q.select("region", "indicator", "year", "quarter", "value")


def monthly_policy_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean per central-bank series (region, data type, rate type), labelled by month
    end, with empty inner months as null rows. Zeros and the excluded region are kept."""
    rows = policy_rows(spark, data_dir).where(F.col("region").isNotNull())
    return resample_mean_op(rows, SERIES_KEYS, "date", "value").select(*SERIES_KEYS, "month", "value")


def clean_monthly_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means clipped at three sample deviations of each series' monthly means."""
    return sigma_clip_op(monthly_policy_frame(spark, data_dir), SERIES_KEYS, "value", 3.0)


# ---------------------------------------------------------------- stored outputs


def clean_policy_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean central-bank rows, stored as headerless comma-delimited part files and read back."""
    out = new_run_dir(spark, "clean_policy_observations")
    sink_csv(clean_policy_frame(spark, data_dir), out, sep=",", header=False)
    return read_csv_positional(spark, out, CLEAN_POLICY_SCHEMA)


def clean_macro_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean macro rows, stored as headerless comma-delimited part files and read back."""
    out = new_run_dir(spark, "clean_macro_observations")
    sink_csv(clean_macro_frame(spark, data_dir), out, sep=",", header=False)
    return read_csv_positional(spark, out, CLEAN_MACRO_SCHEMA)


def quarterly_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly central-bank means as one sorted CSV report, read back."""
    out = new_run_dir(spark, "quarterly_policy")
    sink_csv_single(quarterly_policy_frame(spark, data_dir), out,
                    ["region", "indicator", "series", "year", "quarter"])
    return read_csv_with_header(spark, out, QUARTERLY_POLICY_SCHEMA)


def quarterly_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly macro means as one sorted CSV report (numbers, never formatted text), read back."""
    out = new_run_dir(spark, "quarterly_macro")
    sink_csv_single(quarterly_macro_frame(spark, data_dir), out, ["region", "indicator", "year", "quarter"])
    return read_csv_with_header(spark, out, QUARTERLY_MACRO_SCHEMA)


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned central-bank rows as U+0001 text, rewrite them as quoted CSV, read back."""
    out = new_run_dir(spark, "export_delimited")
    sink_delimited(clean_policy_frame(spark, data_dir), f"{out}/hive", "\x01")
    return transcode_delimited(spark, f"{out}/hive", f"{out}/csv", CLEAN_POLICY_SCHEMA, "\x01", ",")


# ---------------------------------------------------------------- monthly series


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_policy_frame(spark, data_dir)


def sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_monthly_frame(spark, data_dir)


def clean_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop missing rows, monthly means, then a three-sigma clip per central-bank series."""
    return clean_monthly_frame(spark, data_dir)


def ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span-3 exponentially weighted mean over each monthly series, carried across empty months."""
    out = ewma_op(monthly_policy_frame(spark, data_dir), SERIES_KEYS, "month", "value", "ewma", 3.0)
    return out.select(*SERIES_KEYS, "month", "ewma")


def total_change_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = clean_monthly_frame(spark, data_dir).where(F.col("data_type") == RATE)
    out = total_change_op(rates, ["region", "rate_type"], "month", "value", 2)
    return out.select("region", "rate_type", "first_month", "first_value", "last_month", "last_value", "change")


def total_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last minus first monthly rate per series, largest change first."""
    return total_change_frame(spark, data_dir).orderBy(F.col("change").desc())


def policy_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a cleaned monthly policy-rate series moved: the rate, the previous
    kept month's rate, the change and its direction (a series' first month never counts).

    One window per series, bounded by its months.
    """
    rates = clean_monthly_frame(spark, data_dir).where(F.col("data_type") == RATE)
    w = Window.partitionBy("region", "rate_type").orderBy("month")
    moves = rates.select("region", "rate_type", "month", "value",
                         F.lag("value").over(w).alias("previous"))
    change = F.col("value") - F.col("previous")
    return moves.where(change != 0).select(
        "region", "rate_type", "month", "value", "previous", change.alias("change"),
        direction_of(change, zero_is_up=False).alias("direction"))


def policy_spread_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark rate minus every other region's rate, on the months both have."""
    rates = clean_monthly_frame(spark, data_dir).where(F.col("data_type") == RATE)
    bench = rates.where((F.col("region") == BENCHMARK_REGION) & (F.col("rate_type") == BENCHMARK_SERIES)) \
        .select("month", F.col("value").alias("_bench"))
    others = rates.where(F.col("region") != BENCHMARK_REGION)
    return others.join(bench, "month", "inner").select(
        "region", "rate_type", "month", (F.col("_bench") - F.col("value")).alias("spread"))


def rate_reserves_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month, the mean policy rate beside reserves in billions, months both have."""
    monthly = monthly_policy_frame(spark, data_dir).where(F.col("value").isNotNull())
    per_month = monthly.groupBy("region", "month").agg(
        F.avg(F.when(F.col("data_type") == RATE, F.col("value"))).alias("rate"),
        F.avg(F.when(F.col("data_type") == RESERVES, F.col("value"))).alias("_reserves"))
    return per_month.where(F.col("rate").isNotNull() & F.col("_reserves").isNotNull()).select(
        "region", "month", "rate", scale_units("_reserves", 1000.0).alias("reserves_billions"))


# ---------------------------------------------------------------- comparisons


def rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest level of each rate series and its change from 365 days earlier."""
    raw = read_table(spark, data_dir, "policy_obs").where((F.col("data_type") == RATE) & F.col("region").isNotNull())
    look = asof_lookback(typed_policy_rows(raw), ["region", "rate_type"], "date", "value", 365)
    return look.select("region", "rate_type", F.col("current").alias("current_rate"), "update_date",
                       (F.col("current") - F.col("old")).alias("change_1y"))


def reserves_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reserves per region in billions, with the change from 365 days earlier."""
    rows = policy_rows(spark, data_dir).where(
        (F.col("data_type") == RESERVES) & F.col("region").isNotNull()) \
        .withColumn("billions", scale_units("value", 1000.0))
    look = asof_lookback(rows, ["region"], "date", "billions", 365)
    change = F.col("current") - F.col("old")
    return look.select(
        "region", F.col("current").alias("reserves_billions"), "update_date", change.alias("change_billions"),
        F.when(F.col("old") != 0, F.lit(100.0) * change / F.col("old")).alias("change_pct"))


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text for both comparison reports: '+0.25' rate changes, '-6B (-2.7%)' reserves."""
    rates = rate_comparison(spark, data_dir).select(
        F.lit("rate").alias("report"),
        F.concat("region", F.lit(" / "), F.coalesce("rate_type", F.lit(""))).alias("key"),
        "update_date",
        format_fixed("current_rate", 2).alias("level_text"),
        format_signed("change_1y", 2).alias("change_text"))
    res = reserves_comparison(spark, data_dir)
    pct = F.coalesce(F.concat(format_signed("change_pct", 1, missing=None), F.lit("%")), F.lit("N/A"))
    change = F.when(F.col("change_billions").isNotNull(), F.concat(
        format_signed("change_billions", 0), F.lit("B ("), pct, F.lit(")"))).otherwise(F.lit("N/A"))
    reserves = res.select(F.lit("reserves").alias("report"), F.col("region").alias("key"), "update_date",
                          format_fixed("reserves_billions", 0).alias("level_text"), change.alias("change_text"))
    return rates.unionByName(reserves)


def change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up/down labels: zero is up for quarterly exchange-rate returns, down for rate changes."""
    from tidemark.plans.bars import quarterly_rates_of

    fx = quarterly_rates_of(spark, data_dir).select(
        F.lit("rate").alias("kind"), F.col("pair").alias("key"), period_label("year", "quarter").alias("period"),
        F.col("avg_change").alias("change"))
    fx = fx.withColumn("direction", direction_of("change", zero_is_up=True))
    pol = total_change_frame(spark, data_dir).select(
        F.lit("policy").alias("kind"), F.concat("region", F.lit(" / "), F.coalesce("rate_type", F.lit(""))).alias("key"),
        F.lit(None).cast("string").alias("period"), "change")
    pol = pol.withColumn("direction", direction_of("change", zero_is_up=False))
    return fx.unionByName(pol)


# ---------------------------------------------------------------- summaries and reshaping


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per macro series: all-row count and date range, value range, mean and latest value."""
    out = series_summary_op(macro_rows(spark, data_dir), ["region", "indicator"], "date", "value")
    return out.select("region", "indicator", "n_rows", "first_date", "last_date", "min_value", "max_value",
                      "mean_value", "latest_value")


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned central-bank and macro rows stacked into one tagged long table, repeats kept."""
    policy = clean_policy_frame(spark, data_dir).select(
        "region", F.col("data_type").alias("indicator"), F.col("interest_rate_type").alias("series"), "date", "value")
    macro = clean_macro_frame(spark, data_dir).select("region", "indicator", "date", "value")
    out = union_tagged({"policy": policy, "macro": macro}, "source")
    return out.select("source", "region", "indicator", "series", "date", "value")


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail sales value beside volume per region, on the exact dates both exist."""
    clean = clean_macro_frame(spark, data_dir)
    value = clean.where(F.col("indicator") == "Retail Sales (Value)").groupBy("region", "date") \
        .agg(F.avg("value").alias("value_sales"))
    volume = clean.where(F.col("indicator") == "Retail Sales (Volume)").groupBy("region", "date") \
        .agg(F.avg("value").alias("volume_sales"))
    return value.join(volume, ["region", "date"], "inner").select("region", "date", "value_sales", "volume_sales")


def filter_preferred_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly central-bank rows, keeping only the preferred series of US interest rates."""
    return preferred_op(quarterly_policy_frame(spark, data_dir), BENCHMARK_REGION, RATE, BENCHMARK_SERIES)


def pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly macro values wide over every indicator label present, duplicates averaged."""
    return pivot_discovered_op(quarterly_macro_frame(spark, data_dir), ["region", "year", "quarter"],
                               "indicator", "value")


def macro_panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly macro values wide over the eleven listed indicators; a duplicate cell fails."""
    return pivot_listed(quarterly_macro_frame(spark, data_dir), ["region", "year", "quarter"], "indicator",
                        "value", MACRO_INDICATORS, unique=True)


def pivot_listed_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro_panel_frame(spark, data_dir)


def policy_panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and quarter: mean quarterly interest rate (all series) and reserves."""
    q = quarterly_policy_frame(spark, data_dir)
    return q.groupBy("region", "year", "quarter").agg(
        F.avg(F.when(F.col("indicator") == RATE, F.col("value"))).alias("interest_rate"),
        F.avg(F.when(F.col("indicator") == RESERVES, F.col("value"))).alias("foreign_reserves"))


def region_panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro panel rows with the policy columns of the same region and quarter (left join)."""
    macro = macro_panel_frame(spark, data_dir)
    policy = policy_panel_frame(spark, data_dir)
    joined = macro.join(policy, ["region", "year", "quarter"], "left")
    return joined.select("region", "year", "quarter", "interest_rate", "foreign_reserves",
                         *MACRO_INDICATORS.values())


def region_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_panel_frame(spark, data_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The exact mean of ``value`` to 4 decimals, half up: the decimal sum in units of 1e-10
# (an integer) is divided by 1e6 * count with rounding away from zero at the half.
_SQL_DECIMAL_SUM = "sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 10)))"
_SQL_MEAN_4 = (f"CAST(sign({_SQL_DECIMAL_SUM}) * ((abs(CAST({_SQL_DECIMAL_SUM} * 10000000000 AS HUGEINT)) * 2"
               f" + count(value) * 1000000) // (2 * count(value) * 1000000)) AS DOUBLE) / 10000")

# Text dates: yyyy/M/d or yyyy-M-d (padded or not), or a month yyyy/M or yyyy-M meaning day 1.
_SQL_DATE = r"""CASE
  WHEN regexp_full_match({c}, '\d{{4}}/\d{{1,2}}/\d{{1,2}}') OR regexp_full_match({c}, '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
    THEN CAST(try_strptime(replace({c}, '/', '-'), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({c}, '\d{{4}}/\d{{1,2}}') OR regexp_full_match({c}, '\d{{4}}-\d{{1,2}}')
    THEN CAST(try_strptime(replace({c}, '/', '-') || '-1', '%Y-%m-%d') AS DATE)
END"""

OBSERVATION_CTES_SQL = r"""
policy_rows AS (
  SELECT p.region, coalesce(a.canonical, p.data_type) AS data_type,
         CASE WHEN trim(p.interest_rate_type) <> '' THEN trim(p.interest_rate_type) END AS rate_type,
         p.frequency, p.unit, """ + _SQL_DATE.format(c="p.dateinfo") + r""" AS date,
         CASE WHEN NOT isnan(p.datavalue) THEN p.datavalue END AS value
  FROM policy_obs p LEFT JOIN label_aliases a ON p.data_type = a.variant),
clean_policy AS (
  SELECT region, data_type, rate_type AS interest_rate_type, frequency, unit, date, value FROM policy_rows
  WHERE region IS NOT NULL AND region <> 'Eurozone' AND value IS NOT NULL AND value <> 0 AND date IS NOT NULL),
macro_named AS (
  SELECT m.*, coalesce(a.canonical, m.indicator_name) AS canon,
         replace(trim(m.datavalue), ',', '') AS num
  FROM macro_obs m LEFT JOIN label_aliases a ON m.indicator_name = a.variant),
macro_rows AS (
  SELECT region, indicator_type,
         CASE WHEN canon IN ('Exports', 'Imports') THEN 'Foreign Trade ' || canon ELSE canon END AS indicator,
         frequency, """ + _SQL_DATE.format(c="dateinfo") + r""" AS date,
         CASE WHEN regexp_full_match(num, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(num AS DOUBLE) END AS value
  FROM macro_named),
clean_macro AS (SELECT * FROM macro_rows WHERE value IS NOT NULL AND date IS NOT NULL),
quarterly_policy AS (
  SELECT region, data_type AS indicator, interest_rate_type AS series, CAST(year(date) AS INTEGER) AS year,
         CAST(quarter(date) AS INTEGER) AS quarter,
         """ + _SQL_MEAN_4 + r""" AS value
  FROM clean_policy GROUP BY ALL),
quarterly_macro AS (
  SELECT region, indicator, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
         """ + _SQL_MEAN_4 + r""" AS value
  FROM clean_macro GROUP BY ALL),
monthly_means AS (
  SELECT region, data_type, rate_type, last_day(date) AS month, avg(value) AS value
  FROM policy_rows WHERE region IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
month_spine AS (
  SELECT region, data_type, rate_type, last_day(CAST(m AS DATE)) AS month FROM (
    SELECT region, data_type, rate_type, unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS m FROM (
      SELECT region, data_type, rate_type, date_trunc('month', min(month)) AS f, date_trunc('month', max(month)) AS l
      FROM monthly_means GROUP BY region, data_type, rate_type))),
resample_mean AS (
  SELECT s.region, s.data_type, s.rate_type, s.month, m.value
  FROM month_spine s LEFT JOIN monthly_means m
    ON s.region = m.region AND s.data_type = m.data_type AND s.rate_type IS NOT DISTINCT FROM m.rate_type
   AND s.month = m.month),
clip_stats AS (
  SELECT region, data_type, rate_type, avg(value) AS mu, stddev_samp(value) AS sd FROM resample_mean GROUP BY ALL),
clean_monthly AS (
  SELECT r.* FROM resample_mean r JOIN clip_stats c
    ON r.region = c.region AND r.data_type = c.data_type AND r.rate_type IS NOT DISTINCT FROM c.rate_type
  WHERE r.value BETWEEN c.mu - 3 * c.sd AND c.mu + 3 * c.sd),
macro_panel AS (
  SELECT region, year, quarter,
    max(value) FILTER (WHERE indicator = 'Real GDP Growth Rate') AS gdp,
    max(value) FILTER (WHERE indicator = 'CPI (All Items)') AS cpi,
    max(value) FILTER (WHERE indicator = 'Consumer Confidence Index') AS confidence,
    max(value) FILTER (WHERE indicator = 'Unemployment Rate') AS unemployment,
    max(value) FILTER (WHERE indicator = 'Foreign Trade Exports') AS exports,
    max(value) FILTER (WHERE indicator = 'Foreign Trade Imports') AS imports,
    max(value) FILTER (WHERE indicator = 'Government Debt to GDP Ratio') AS debt_to_gdp,
    max(value) FILTER (WHERE indicator = 'Industrial Production Index') AS industrial_production,
    max(value) FILTER (WHERE indicator = 'House Price Index') AS house_price,
    max(value) FILTER (WHERE indicator = 'Retail Sales (Value)') AS retail_sales_value,
    max(value) FILTER (WHERE indicator = 'Retail Sales (Volume)') AS retail_sales_volume
  FROM quarterly_macro
  WHERE indicator IN ('Real GDP Growth Rate', 'CPI (All Items)', 'Consumer Confidence Index', 'Unemployment Rate',
                      'Foreign Trade Exports', 'Foreign Trade Imports', 'Government Debt to GDP Ratio',
                      'Industrial Production Index', 'House Price Index', 'Retail Sales (Value)',
                      'Retail Sales (Volume)')
  GROUP BY ALL),
policy_panel AS (
  SELECT region, year, quarter,
         avg(value) FILTER (WHERE indicator = 'Interest Rate') AS interest_rate,
         avg(value) FILTER (WHERE indicator = 'Foreign Exchange Reserves') AS foreign_reserves
  FROM quarterly_policy GROUP BY ALL),
region_panel AS (
  SELECT m.region, m.year, m.quarter, p.interest_rate, p.foreign_reserves, m.gdp, m.cpi, m.confidence,
         m.unemployment, m.exports, m.imports, m.debt_to_gdp, m.industrial_production, m.house_price,
         m.retail_sales_value, m.retail_sales_volume
  FROM macro_panel m LEFT JOIN policy_panel p USING (region, year, quarter)),
total_change AS (
  SELECT region, rate_type, min(month) AS first_month, arg_min(value, month) AS first_value,
         max(month) AS last_month, arg_max(value, month) AS last_value,
         round(arg_max(value, month) - arg_min(value, month), 2) AS change
  FROM clean_monthly WHERE data_type = 'Interest Rate' AND value IS NOT NULL
  GROUP BY region, rate_type HAVING count(*) >= 2),
rate_days AS (
  SELECT region, rate_type, date, avg(value) AS v FROM policy_rows
  WHERE data_type = 'Interest Rate' AND region IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
rate_comparison AS (
  SELECT region, rate_type, current_rate, update_date, current_rate - old AS change_1y FROM (
    SELECT d.region, d.rate_type, max(d.date) AS update_date,
           arg_max(d.v, d.date) AS current_rate,
           arg_max(d.v, d.date) FILTER (WHERE d.date <= u.update_date - INTERVAL 365 DAY) AS old
    FROM rate_days d JOIN (SELECT region, rate_type, max(date) AS update_date FROM rate_days GROUP BY ALL) u
      ON d.region = u.region AND d.rate_type IS NOT DISTINCT FROM u.rate_type
    GROUP BY d.region, d.rate_type)),
reserve_days AS (
  SELECT region, date, avg(value / 1000.0) AS v FROM policy_rows
  WHERE data_type = 'Foreign Exchange Reserves' AND region IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL),
reserves_comparison AS (
  SELECT region, current AS reserves_billions, update_date, current - old AS change_billions,
         CASE WHEN old <> 0 THEN 100.0 * (current - old) / old END AS change_pct FROM (
    SELECT d.region, max(d.date) AS update_date, arg_max(d.v, d.date) AS current,
           arg_max(d.v, d.date) FILTER (WHERE d.date <= u.update_date - INTERVAL 365 DAY) AS old
    FROM reserve_days d JOIN (SELECT region, max(date) AS update_date FROM reserve_days GROUP BY ALL) u USING (region)
    GROUP BY d.region))"""

CLEAN_POLICY_OBSERVATIONS_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM clean_policy"
EXPORT_DELIMITED_SQL = CLEAN_POLICY_OBSERVATIONS_SQL
CLEAN_MACRO_OBSERVATIONS_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM clean_macro"
QUARTERLY_POLICY_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM quarterly_policy"
QUARTERLY_MACRO_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM quarterly_macro"
RESAMPLE_MEAN_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM resample_mean"
SIGMA_CLIP_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM clean_monthly"
CLEAN_MONTHLY_SERIES_SQL = SIGMA_CLIP_SQL
TOTAL_CHANGE_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM total_change"
PIVOT_LISTED_MACRO_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM macro_panel"
REGION_PANEL_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM region_panel"
RATE_COMPARISON_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM rate_comparison"
RESERVES_COMPARISON_SQL = "WITH " + OBSERVATION_CTES_SQL + "\nSELECT * FROM reserves_comparison"

FILTER_PREFERRED_SERIES_SQL = "WITH " + OBSERVATION_CTES_SQL + r"""
SELECT * FROM quarterly_policy
WHERE region <> 'US' OR indicator <> 'Interest Rate' OR series = 'Fed Funds Target Rate'"""

POLICY_SPREAD_REPORT_SQL = "WITH " + OBSERVATION_CTES_SQL + r""",
rates AS (SELECT * FROM clean_monthly WHERE data_type = 'Interest Rate')
SELECT o.region, o.rate_type, o.month, b.value - o.value AS spread
FROM rates o JOIN rates b ON b.region = 'US' AND b.rate_type = 'Fed Funds Target Rate' AND b.month = o.month
WHERE o.region <> 'US'"""

RATE_RESERVES_ALIGNMENT_SQL = "WITH " + OBSERVATION_CTES_SQL + r"""
SELECT region, month, rate, reserves / 1000.0 AS reserves_billions FROM (
  SELECT region, month, avg(value) FILTER (WHERE data_type = 'Interest Rate') AS rate,
         avg(value) FILTER (WHERE data_type = 'Foreign Exchange Reserves') AS reserves
  FROM resample_mean WHERE value IS NOT NULL GROUP BY ALL)
WHERE rate IS NOT NULL AND reserves IS NOT NULL"""

SERIES_SUMMARY_SQL = "WITH " + OBSERVATION_CTES_SQL + r""",
days AS (SELECT region, indicator, date, avg(value) AS v FROM macro_rows
         WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT r.region, r.indicator, count(*) AS n_rows, min(r.date) AS first_date, max(r.date) AS last_date,
       min(r.value) FILTER (WHERE r.date IS NOT NULL) AS min_value,
       max(r.value) FILTER (WHERE r.date IS NOT NULL) AS max_value,
       avg(r.value) FILTER (WHERE r.date IS NOT NULL) AS mean_value,
       any_value(l.v) AS latest_value
FROM macro_rows r LEFT JOIN (SELECT region, indicator, arg_max(v, date) AS v FROM days GROUP BY ALL) l
  USING (region, indicator)
GROUP BY r.region, r.indicator"""

UNION_SERIES_SQL = "WITH " + OBSERVATION_CTES_SQL + r"""
SELECT 'policy' AS source, region, data_type AS indicator, interest_rate_type AS series, date, value FROM clean_policy
UNION ALL
SELECT 'macro', region, indicator, NULL, date, value FROM clean_macro"""

ALIGN_SERIES_SQL = "WITH " + OBSERVATION_CTES_SQL + r"""
SELECT region, date, value_sales, volume_sales FROM
  (SELECT region, date, avg(value) AS value_sales FROM clean_macro
   WHERE indicator = 'Retail Sales (Value)' GROUP BY ALL)
JOIN
  (SELECT region, date, avg(value) AS volume_sales FROM clean_macro
   WHERE indicator = 'Retail Sales (Volume)' GROUP BY ALL)
USING (region, date)"""

FORMAT_VALUES_SQL = "WITH " + OBSERVATION_CTES_SQL + r"""
SELECT 'rate' AS report, region || ' / ' || coalesce(rate_type, '') AS key, update_date,
       printf('%.2f', current_rate) AS level_text,
       coalesce(printf('%+.2f', change_1y), 'N/A') AS change_text
FROM rate_comparison
UNION ALL
SELECT 'reserves', region, update_date, printf('%.0f', reserves_billions),
       CASE WHEN change_billions IS NULL THEN 'N/A'
            ELSE printf('%+.0f', change_billions) || 'B (' || coalesce(printf('%+.1f', change_pct) || '%', 'N/A') || ')' END
FROM reserves_comparison"""


def _change_direction_sql() -> str:
    from tidemark.plans.bars import BAR_CTES_SQL

    return "WITH " + BAR_CTES_SQL + "," + OBSERVATION_CTES_SQL + r"""
SELECT 'rate' AS kind, pair AS key, CAST(year AS VARCHAR) || 'Q' || CAST(quarter AS VARCHAR) AS period,
       avg_change AS change,
       CASE WHEN avg_change IS NULL THEN NULL WHEN avg_change >= 0 THEN 'up' ELSE 'down' END AS direction
FROM quarterly_rates
UNION ALL
SELECT 'policy', region || ' / ' || coalesce(rate_type, ''), NULL, change,
       CASE WHEN change IS NULL THEN NULL WHEN change > 0 THEN 'up' ELSE 'down' END
FROM total_change"""


CHANGE_DIRECTION_SQL = _change_direction_sql()

POLICY_RATE_MOVES_SQL = "WITH " + OBSERVATION_CTES_SQL + r"""
SELECT region, rate_type, month, value, previous, value - previous AS change,
       CASE WHEN value - previous > 0 THEN 'up' ELSE 'down' END AS direction
FROM (SELECT region, rate_type, month, value,
             lag(value) OVER (PARTITION BY region, rate_type ORDER BY month) AS previous
      FROM clean_monthly WHERE data_type = 'Interest Rate')
WHERE value <> previous"""
