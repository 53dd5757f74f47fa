"""When bars arrived, and which never did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import is_valid_pair
from tidemark.plans.bars import BAR_CTES_SQL, BAR_KEY, SERIES, raw_bars
from tidemark.sources.bars import normalize_bars, with_reason

_DAY_MICROS = 86_400_000_000


def first_known_rates(raw: DataFrame) -> DataFrame:
    """Quarterly mean closes as known at the quarter's end (``first``) and from all rows (``final``).

    One aggregate per bar picks both winners: the latest valid version, and the latest among
    those loaded before 00:00 UTC on the day after the bar's quarter.
    """
    checked = with_reason(normalize_bars(raw)).withColumn("valid", F.col("reason").isNull())
    next_quarter = F.add_months(F.trunc("date", "quarter"), 3)
    in_time = F.unix_micros("loaded_at") < F.unix_date(next_quarter) * F.lit(_DAY_MICROS)
    version = F.struct("valid", "loaded_at", "close_price", "open_price", "high_price", "low_price")
    bars = checked.groupBy(*BAR_KEY).agg(
        F.max(version).alias("final"), F.max(F.when(F.col("valid") & in_time, version)).alias("first")).where("final.valid")
    return bars.groupBy("pair", F.year("date").alias("year"), F.quarter("date").alias("quarter")).agg(
        F.count("first").alias("n_first"), F.avg("first.close_price").alias("close_first"),
        F.count("final").alias("n_final"), F.avg("final.close_price").alias("close_final"))


def rates_as_first_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and quarter, the mean close as known when the quarter ended, beside today's.

    Rows loaded later, restatements included, never change the first one, so a model tested
    on it sees what could be known then.
    """
    return first_known_rates(raw_bars(spark, data_dir))


# ---------------------------------------------------------------- missing days

_MONDAY = 3  # days from a Monday to 1970-01-01


def trading_days_until(date: Column) -> Column:
    """Number of days from Monday to Friday since a fixed Monday, ``date`` included."""
    days = F.unix_date(date) + _MONDAY
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))).cast("int")


def trading_day(number: Column) -> Column:
    """The date that :func:`trading_days_until` counts as ``number``."""
    return F.date_from_unix_date((F.floor((number - 1) / 5) * 7 + F.pmod(number - 1, F.lit(5)) - _MONDAY).cast("int"))


def missing_runs(raw: DataFrame) -> DataFrame:
    """Unbroken runs of trading days without a bar, between a series' first and last bar.

    Neighbouring bars give the run between them by counting days, so the calendar is never
    listed. Days whose rows were all rejected follow the bar before them and are counted with it.
    """
    checked = with_reason(normalize_bars(raw)).where(F.col("date").isNotNull() & is_valid_pair("pair"))
    days = checked.groupBy(*BAR_KEY).agg(F.max(F.col("reason").isNull()).alias("bar"))
    # Days compress so well that a shuffle sized by bytes would give a task too many to sort in memory.
    days = days.repartition(8 * raw.rdd.getNumPartitions(), *SERIES)
    series = Window.partitionBy(*SERIES)
    bar_day = F.when(F.col("bar"), F.col("date"))
    days = days.withColumns({"first": F.min(bar_day).over(series), "last": F.max(bar_day).over(series)})
    # Weekend bars matter only where a series begins or ends.
    days = days.where(F.col("date").between(F.col("first"), F.col("last"))
                      & ((F.weekday("date") < 5) | F.col("date").isin(F.col("first"), F.col("last"))))
    stretch = F.count(F.when(F.col("bar"), 1)).over(series.orderBy("date"))
    stretches = days.withColumn("stretch", stretch).groupBy(*SERIES, "stretch").agg(
        F.min("date").alias("bar"), F.count(F.when(~F.col("bar"), 1)).alias("n_rejected"))
    following = F.lead("bar").over(series.orderBy("stretch"))
    runs = stretches.select(*SERIES, "n_rejected", (trading_days_until(F.col("bar")) + 1).alias("a"),
                            trading_days_until(F.date_sub(following, 1)).alias("b")).where("a <= b")
    return runs.select(*SERIES, trading_day(F.col("a")).alias("first_day"), trading_day(F.col("b")).alias("last_day"),
                       (F.col("b") - F.col("a") + 1).cast("long").alias("n_days"), "n_rejected")


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holes in every venue's daily series, and how many of the missing days were rejected
    rather than never received."""
    return missing_runs(raw_bars(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

RATES_AS_FIRST_KNOWN_SQL = "WITH " + BAR_CTES_SQL + r""",
in_time AS (
  SELECT venue, pair, date, close_price FROM bar_checked
  WHERE reason IS NULL AND loaded_at < date_trunc('quarter', date) + INTERVAL 3 MONTH
  QUALIFY row_number() OVER (PARTITION BY venue, pair, date ORDER BY loaded_at DESC, close_price DESC, open_price DESC,
                                                                     high_price DESC, low_price DESC) = 1)
SELECT b.pair, CAST(year(b.date) AS INTEGER) AS year, CAST(quarter(b.date) AS INTEGER) AS quarter,
       count(t.close_price) AS n_first, avg(t.close_price) AS close_first, count(*) AS n_final, avg(b.close_price) AS close_final
FROM daily_bars b LEFT JOIN in_time t ON b.venue = t.venue AND b.pair = t.pair AND b.date = t.date
GROUP BY ALL"""

MISSING_TRADING_DAYS_SQL = "WITH " + BAR_CTES_SQL + r""",
spans AS (SELECT venue, pair, min(date) AS a, max(date) AS b FROM daily_bars GROUP BY ALL),
calendar AS (
  SELECT venue, pair, date, row_number() OVER (PARTITION BY venue, pair ORDER BY date) AS n
  FROM (SELECT venue, pair, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
  WHERE isodow(date) <= 5),
missing AS (
  SELECT *, n - row_number() OVER (PARTITION BY venue, pair ORDER BY n) AS run
  FROM calendar ANTI JOIN daily_bars USING (venue, pair, date))
SELECT venue, pair, min(date) AS first_day, max(date) AS last_day, count(*) AS n_days,
       count(*) FILTER (WHERE (venue, pair, date) IN (SELECT (venue, pair, date) FROM bar_norm WHERE date IS NOT NULL)) AS n_rejected
FROM missing GROUP BY venue, pair, run"""
