"""What was known about a currency pair on each trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import base_currency, quote_currency
from tidemark.operators.cleaning import prefix_columns
from tidemark.operators.windows import asof_values
from tidemark.plans.bars import BAR_CTES_SQL, bars_of
from tidemark.plans.observations import (MACRO_INDICATORS, OBSERVATION_CTES_SQL, RATE, RESERVES, clean_macro_frame,
                                         clean_policy_frame)
from tidemark.session import ensure_checkpoint_dir
from tidemark.tables import read_table

INDICATORS = {RATE: "interest_rate", RESERVES: "foreign_reserves", **MACRO_INDICATORS}


def observed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and observation date, the mean of each of the thirteen indicators observed that day."""
    policy = clean_policy_frame(spark, data_dir).select("region", "date", F.col("data_type").alias("indicator"), "value")
    macro = clean_macro_frame(spark, data_dir).select("region", "date", "indicator", "value")
    rows = policy.where(F.col("indicator").isin(RATE, RESERVES)).unionByName(
        macro.where(F.col("indicator").isin(*MACRO_INDICATORS)))
    means = [F.avg(F.when(F.col("indicator") == label, F.col("value"))).alias(name) for label, name in INDICATORS.items()]
    return rows.groupBy("region", "date").agg(*means)


def daily_features_of(closes: DataFrame, observed: DataFrame, regions: DataFrame) -> DataFrame:
    """``closes`` (pair, date, close) beside the indicators known by each day for both currencies' regions.

    A region's values are looked up once for each day on which any of its pairs traded.
    """
    for side, currency in (("base", base_currency("pair")), ("quote", quote_currency("pair"))):
        closes = closes.withColumn("_ccy", currency).join(
            regions.select(F.col("ccy_code").alias("_ccy"), F.col("region").alias(f"{side}_region")), "_ccy", "left").drop("_ccy")
    wanted = closes.select(F.explode(F.array("base_region", "quote_region")).alias("region"), "date").where("region IS NOT NULL")
    known = asof_values(wanted, observed, ["region"], "date", list(INDICATORS.values()))
    for side in ("base", "quote"):
        values = prefix_columns(known, f"{side}_", ["region", "date"]).withColumnRenamed("region", f"{side}_region")
        closes = closes.join(values, [f"{side}_region", "date"], "left")
    return closes.select("pair", "date", "close", *[f"{side}_{name}" for side in ("base", "quote") for name in INDICATORS.values()])


def daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and trading day: the mean close, and the latest indicators of both regions dated by that day.

    An observation counts from its own date on, at any age. Later observations never change a row.
    """
    ensure_checkpoint_dir(spark)
    closes = bars_of(spark, data_dir).groupBy("pair", "date").agg(F.avg("close_price").alias("close")).checkpoint()
    return daily_features_of(closes, observed_indicators(spark, data_dir), read_table(spark, data_dir, "currency_regions"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_FEATURE_TABLE_SQL = "WITH " + BAR_CTES_SQL + "," + OBSERVATION_CTES_SQL + r""",
closes AS (SELECT pair, base, quote, date, avg(close_price) AS close FROM daily_bars GROUP BY ALL),
observed AS (
  SELECT region, indicator, date, avg(value) AS value FROM (
    SELECT region, data_type AS indicator, date, value FROM clean_policy
    UNION ALL SELECT region, indicator, date, value FROM clean_macro) GROUP BY ALL),
sides AS (
  SELECT c.pair, c.date, s.side, r.region FROM closes c
  CROSS JOIN (VALUES ('base'), ('quote')) s(side)
  JOIN currency_regions r ON r.ccy_code = CASE s.side WHEN 'base' THEN c.base ELSE c.quote END),
known AS (
  SELECT w.pair, w.date, w.side || '_' || w.name AS feature, o.value
  FROM (SELECT * FROM sides CROSS JOIN (VALUES """ + ", ".join(f"('{label}', '{name}')" for label, name in INDICATORS.items()) + r""") i(indicator, name)) w
  ASOF JOIN observed o ON w.region = o.region AND w.indicator = o.indicator AND w.date >= o.date)
SELECT c.pair, c.date, any_value(c.close) AS close,
""" + ",\n".join(f"  max(k.value) FILTER (WHERE k.feature = '{side}_{name}') AS {side}_{name}"
                 for side in ("base", "quote") for name in INDICATORS.values()) + r"""
FROM closes c LEFT JOIN known k ON c.pair = k.pair AND c.date = k.date
GROUP BY c.pair, c.date"""
