"""Publishing each pair's rates as an output of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import is_valid_pair
from tidemark.plans.bars import BAR_CTES_SQL, raw_bars
from tidemark.session import new_run_dir
from tidemark.sources.bars import BAR_KEY, PRICES, normalize_bars, valid_winners, with_reason
from tidemark.sources.keyed_store import KeyedStore

PAIR_RATES_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("n_bars", T.LongType()), T.StructField("avg_close", T.DoubleType()), T.StructField("published", T.IntegerType())])


def year_loaded() -> Column:
    """The UTC year in which a landed row was loaded."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")))


def pair_rate_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, PAIR_RATES_SCHEMA, ["pair"])


def checked_rows(landed: DataFrame) -> DataFrame:
    """Landed rows of real pairs, parsed, with the year they were loaded in and the reason for a rejection."""
    checked = with_reason(normalize_bars(landed)).where(is_valid_pair("pair"))
    return checked.select(*BAR_KEY, *PRICES, "loaded_at", "reason", year_loaded().alias("round"))


def publish(store: KeyedStore, landed: DataFrame, arrived: DataFrame, published: int) -> None:
    """Replace the output of every pair with a row in ``arrived`` by its quarterly rates from all ``landed`` rows.

    Both hold rows from :func:`checked_rows` or rows as landed. Rejected rows count as
    arrivals too. Pairs that aren't six letters play no part.
    """
    landed, arrived = (rows if "reason" in rows.columns else checked_rows(rows) for rows in (landed, arrived))
    pairs = arrived.select("pair").distinct()
    pairs = store.spark.createDataFrame(pairs.collect(), pairs.schema)  # the store lists them as well
    bars = valid_winners(landed.join(F.broadcast(pairs), "pair", "left_semi"))
    rates = bars.groupBy("pair", F.year("date").alias("year"), F.quarter("date").alias("quarter")).agg(
        F.count("*").alias("n_bars"), F.avg("close_price").alias("avg_close")).withColumn("published", F.lit(published))
    store.replace(rates, pairs)


def publish_pair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quarterly rates pair by pair, once for each year in which rows were loaded.

    A round replaces only pairs with new rows, each as a whole, so readers never see half a
    version. Every landed row is parsed once, for all rounds. Returns
    what the store holds after the last round.
    """
    path, store = new_run_dir(spark, "checked-rows"), pair_rate_store(spark, new_run_dir(spark, "publish_pair_rates"))
    checked = checked_rows(raw_bars(spark, data_dir))
    checked.write.parquet(path)
    landed = spark.read.schema(checked.schema).parquet(path)
    for year in sorted(r[0] for r in landed.select("round").distinct().collect()):
        publish(store, landed.where(F.col("round") <= year), landed.where(F.col("round") == year), year)
    store.remove_replaced()
    return store.read()


# ---------------------------------------------------------------- reference SQL (DuckDB)

PUBLISH_PAIR_RATES_SQL = "WITH " + BAR_CTES_SQL + r"""
SELECT pair, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, count(*) AS n_bars,
       avg(close_price) AS avg_close, any_value(published) AS published
FROM daily_bars JOIN (SELECT pair, CAST(max(year(loaded_at)) AS INTEGER) AS published FROM bar_norm GROUP BY pair) USING (pair)
GROUP BY ALL"""
