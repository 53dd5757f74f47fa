"""Walk-forward forecasts of quarterly rates, each from earlier quarters only.

The model explains a pair's log change by its previous change, its distance from its own
recent mean, and the differences in interest rate and growth between its two regions. All
pairs share the coefficients, because one pair has few quarters. They are refitted for
every quarter from sums over all earlier quarters, which are kept running, so a fit never
reads the rows again. Shrinking them towards zero pulls forecasts towards no change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import period_index
from tidemark.operators.windows import asof_values
from tidemark.plans.features import feature_inputs
from tidemark.session import new_run_dir
from tidemark.tables import read_table

INPUTS = ("momentum", "distance", "rate_gap", "growth_gap")
#: What a mean close that was rounded to zero may have been at most, half of its last decimal.
SMALLEST_RATE = 5e-7


def forecast_rows(rates: DataFrame, panel: DataFrame, regions: DataFrame) -> DataFrame:
    """Per pair and quarter: the model's inputs as known before the quarter, and its log ``change``.

    A missing input is 0. ``earlier`` counts the pair's rows before this one, ``level`` is its
    last rate above 0.
    """
    pair = Window.partitionBy("pair").orderBy("period")
    before = pair.rowsBetween(Window.unboundedPreceding, -1)
    rows = rates.select("pair", "year", "quarter", period_index("year", "quarter").alias("period"), F.col("avg_close").alias("actual"))
    rows = rows.withColumn("log_rate", F.when(F.col("actual") > 0, F.log("actual")))
    rows = rows.withColumns({
        "earlier": F.count(F.lit(1)).over(before), "no_change": F.lag("actual").over(pair),
        "level": F.coalesce(F.exp(F.last("log_rate", ignorenulls=True).over(before)), F.lit(SMALLEST_RATE)),
        "change": F.col("log_rate") - F.lag("log_rate").over(pair),
        "distance": F.lag("log_rate").over(pair) - F.avg("log_rate").over(pair.rowsBetween(-4, -1))})
    rows = rows.withColumns({"momentum": F.lag("change").over(pair), "known_by": F.col("period") - 1})

    sides = {"base": F.substring("pair", 1, 3), "quote": F.substring("pair", 4, 3)}
    for side, currency in sides.items():
        rows = rows.withColumn("ccy_code", currency).join(
            regions.select("ccy_code", F.col("region").alias(f"{side}_region")), "ccy_code", "left").drop("ccy_code")
    wanted = rows.select(F.explode(F.array("base_region", "quote_region")).alias("region"), "known_by").where("region IS NOT NULL")
    observed = panel.select("region", period_index("year", "quarter").alias("known_by"), "interest_rate", "gdp")
    known = asof_values(wanted, observed, ["region"], "known_by", ["interest_rate", "gdp"])
    for side in sides:
        rows = rows.join(known.select(F.col("region").alias(f"{side}_region"), "known_by", F.col("interest_rate").alias(f"{side}_rate"),
                                      F.col("gdp").alias(f"{side}_gdp")), [f"{side}_region", "known_by"], "left")
    rows = rows.withColumns({"rate_gap": F.col("base_rate") - F.col("quote_rate"), "growth_gap": F.col("base_gdp") - F.col("quote_gdp")})
    return rows.select("pair", "year", "quarter", "period", "earlier", "actual", "no_change", "level", "change",
                       *[F.coalesce(c, F.lit(0.0)).alias(c) for c in INPUTS])


def walk_forward_coefficients(rows: DataFrame, shrink: float = 3.0, largest: float = 0.25) -> DataFrame:
    """``period`` and its ``coefficients``, fitted on the rows of all earlier periods.

    Changes beyond ``largest`` count as that. Coefficients are rounded, so that a run doesn't
    depend on the order in which Spark adds numbers up.
    """
    k = len(INPUTS)
    change = F.greatest(F.lit(-largest), F.least(F.lit(largest), F.col("change")))
    products = [F.col(a) * F.col(b) for a in INPUTS for b in INPUTS] + [F.col(a) * change for a in INPUTS]
    sums = rows.groupBy("period").agg(*[F.sum(F.when(F.col("change").isNotNull(), p)).alias(f"s{i}") for i, p in enumerate(products)])
    # One row a quarter, so the calendar bounds this window.
    earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    running = sums.select("period", F.array(*[F.coalesce(F.sum(f"s{i}").over(earlier), F.lit(0.0)) for i in range(len(products))]).alias("sums"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for values in batch["sums"]:
                xx, xy = np.array(values[:k * k]).reshape(k, k), np.array(values[k * k:])
                found.append((np.linalg.pinv(xx + shrink * np.diag(np.diag(xx))) @ xy).round(6).tolist())
            yield pd.DataFrame({"period": batch["period"], "coefficients": found})

    return running.mapInPandas(fit, "period int, coefficients array<double>")


def backtest(rows: DataFrame, least_earlier: int = 8, largest: float = 0.25) -> DataFrame:
    """Forecasts for every row with ``least_earlier`` earlier ones, beside the actual and the previous rate."""
    expected = sum((F.col("coefficients")[i] * F.col(c) for i, c in enumerate(INPUTS)), F.lit(0.0))
    expected = F.greatest(F.lit(-largest), F.least(F.lit(largest), expected))
    return (rows.join(walk_forward_coefficients(rows), "period").where(F.col("earlier") >= least_earlier)
            .select("pair", "year", "quarter", "actual", "no_change", (F.col("level") * F.exp(expected)).alias("forecast")))


def errors_by_pair(forecasts: DataFrame) -> DataFrame:
    """Mean absolute percentage errors of the forecast and of no change, over actual rates above 0."""
    def error(column: str):
        return (100 * F.avg(F.abs(F.col(column) / F.col("actual") - 1))).alias(f"{column}_mape")

    return forecasts.where("actual > 0").groupBy("pair").agg(F.count("*").alias("n"), error("forecast"), error("no_change"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's rate forecast one quarter ahead, beside the actual rate and a no-change forecast.

    Both errors per pair are stored with the forecasts, in the folders ``errors`` and ``forecasts``.
    """
    rates, panel = feature_inputs(spark, data_dir)
    rows = forecast_rows(rates, panel, read_table(spark, data_dir, "currency_regions")).checkpoint()
    out = new_run_dir(spark, "forecast_backtest")
    backtest(rows).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    errors_by_pair(forecasts).write.parquet(f"{out}/errors")
    return forecasts


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, how far quarterly forecasts and a no-change forecast were off on average, in percent."""
    return errors_by_pair(forecast_backtest(spark, data_dir))
