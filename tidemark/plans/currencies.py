"""The value of single currencies, from the pairs they are quoted in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.bars import BAR_CTES_SQL, bars_of
from tidemark.plans.observations import OBSERVATION_CTES_SQL, RATE, clean_monthly_frame
from tidemark.tables import read_table


def monthly_pair_changes(bars: DataFrame) -> DataFrame:
    """Per pair and month end, the mean over its venues of the log change from the month before.

    A venue's month counts with its last bar's close; without a bar in the calendar month
    before, it has no change.
    """
    closes = bars.groupBy("venue", "pair", F.last_day("date").alias("month")).agg(F.max_by("close_price", "date").alias("close"))
    w = Window.partitionBy("venue", "pair").orderBy("month")
    follows = F.lag("month").over(w) == F.last_day(F.add_months("month", -1))
    changes = closes.withColumn("change", F.when(follows, F.log(F.col("close") / F.lag("close").over(w))))
    return changes.where(F.col("change").isNotNull()).groupBy("pair", "month").agg(F.avg("change").alias("change"))


def currency_index_frame(bars: DataFrame) -> DataFrame:
    """Per currency and month: how many pairs moved, their mean change in its favour, and the chained index.

    Every pair counts once, negated for its quote currency. The index is 100 before a
    currency's first change; months without a change have no row.
    """
    pairs = monthly_pair_changes(bars).withColumns({"base": F.substring("pair", 1, 3), "quote": F.substring("pair", 4, 3)})
    sides = F.array(F.struct(F.col("base").alias("currency"), "change"),
                    F.struct(F.col("quote").alias("currency"), (-F.col("change")).alias("change")))
    moves = pairs.where("base != quote").select("month", F.inline(sides)).groupBy("currency", "month").agg(
        F.count("*").alias("n_pairs"), F.avg("change").alias("change"))
    so_far = Window.partitionBy("currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return moves.withColumn("index", 100 * F.exp(F.sum("change").over(so_far)))


def currency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and month, an index of its value against all currencies it is quoted with."""
    return currency_index_frame(bars_of(spark, data_dir))


def policy_responses(rates: DataFrame, index: DataFrame, regions: DataFrame, least: float = 1e-9) -> DataFrame:
    """Each change of a monthly policy rate beside its currencies' changes in that month and in three months.

    ``rates`` has a row per region, rate type and month. A change of up to ``least`` is none.
    """
    series = Window.partitionBy("region", "rate_type").orderBy("month")
    moves = rates.select("region", "rate_type", "month", (F.col("value") - F.lag("value").over(series)).alias("points"))
    months = Window.partitionBy("currency").orderBy("month")
    unbroken = F.lead("month", 2).over(months) == F.last_day(F.add_months("month", 2))
    three = F.col("change") + F.lead("change").over(months) + F.lead("change", 2).over(months)
    changes = index.select("currency", "month", F.col("change").alias("change_month"), F.when(unbroken, three).alias("change_quarter"))
    return (moves.where(F.abs("points") > least)
            .join(regions.select("region", F.col("ccy_code").alias("currency")), "region")
            .join(changes, ["currency", "month"], "left")
            .select("region", "rate_type", "month", "currency", "points", "change_month", "change_quarter"))


def policy_move_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every change of a policy rate, how the region's currency moved that month and over three months."""
    rates = clean_monthly_frame(spark, data_dir).where(F.col("data_type") == RATE)
    return policy_responses(rates, currency_index(spark, data_dir), read_table(spark, data_dir, "currency_regions"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CURRENCY_INDEX_CTES_SQL = r""",
month_closes AS (
  SELECT venue, pair, last_day(date) AS month, arg_max(close_price, date) AS close FROM daily_bars GROUP BY ALL),
pair_changes AS (
  SELECT a.pair, a.month, avg(ln(a.close / b.close)) AS change
  FROM month_closes a JOIN month_closes b
    ON a.venue = b.venue AND a.pair = b.pair AND b.month = CAST(date_trunc('month', a.month) AS DATE) - 1
  GROUP BY ALL),
currency_changes AS (
  SELECT currency, month, count(*) AS n_pairs, avg(change) AS change FROM (
    SELECT substr(pair, 1, 3) AS currency, month, change FROM pair_changes WHERE substr(pair, 1, 3) <> substr(pair, 4, 3)
    UNION ALL
    SELECT substr(pair, 4, 3), month, -change FROM pair_changes WHERE substr(pair, 1, 3) <> substr(pair, 4, 3))
  GROUP BY ALL)"""

CURRENCY_INDEX_SQL = "WITH " + BAR_CTES_SQL + CURRENCY_INDEX_CTES_SQL + r"""
SELECT currency, month, n_pairs, change, 100 * exp(sum(change) OVER (PARTITION BY currency ORDER BY month)) AS index
FROM currency_changes"""

POLICY_MOVE_RESPONSE_SQL = "WITH " + BAR_CTES_SQL + "," + OBSERVATION_CTES_SQL + CURRENCY_INDEX_CTES_SQL + r""",
moves AS (
  SELECT region, rate_type, month, value - lag(value) OVER (PARTITION BY region, rate_type ORDER BY month) AS points
  FROM clean_monthly WHERE data_type = 'Interest Rate')
SELECT m.region, m.rate_type, m.month, r.ccy_code AS currency, m.points, any_value(c.change) FILTER (WHERE c.month = m.month) AS change_month,
       CASE WHEN count(c.month) = 3 THEN sum(c.change) END AS change_quarter
FROM moves m JOIN currency_regions r USING (region)
LEFT JOIN currency_changes c
  ON c.currency = r.ccy_code AND c.month BETWEEN m.month AND last_day(CAST(date_trunc('month', m.month) + INTERVAL 2 MONTH AS DATE))
WHERE abs(m.points) > 1e-9
GROUP BY ALL"""
