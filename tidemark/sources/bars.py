"""Loading landed price bars into a typed, deduplicated daily bar table.

A bar is named by ``(venue, pair, date)``. Landed rows repeat (files loaded twice),
arrive late, and restate earlier rows with a later ``loaded_at``. The winning version of a
bar is the row with the latest ``loaded_at``; ties go to the greatest close, then open,
high and low, nulls lowest. The winner is picked with one ``max(struct(...))`` aggregate,
which Spark combines map-side, so a hot key (a pair quoted by many venues, or a file
loaded many times) is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import (base_currency, is_valid_pair, nan_to_null, normalize_pair,
                                parse_text_date, quote_currency)
from tidemark.sources.files import path_within

BAR_KEY = ("venue", "pair", "date")
PRICES = ("open_price", "high_price", "low_price", "close_price")

# Reasons a landed row is rejected, in the order they are checked.
REASONS = ("bad_date", "bad_pair", "null_price", "nonpositive_close", "inverted_range")

BAR_COLUMNS = ("venue", "pair", "base", "quote", "date", *PRICES, "loaded_at")


def normalize_bars(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``pair``, ``base``, ``quote`` and a parsed ``date``; NaN prices become null.

    Raw columns are kept so that quarantine and quality reports can show them, and so are
    ``extra`` columns.
    """
    pair = normalize_pair("tricker")
    return raw.select(
        "source_file", "venue", "tricker", "dateinfo",
        *[nan_to_null(p).alias(p) for p in PRICES],
        "loaded_at",
        pair.alias("pair"),
        base_currency(pair).alias("base"),
        quote_currency(pair).alias("quote"),
        parse_text_date("dateinfo").alias("date"),
        *extra,
    )


def rejection_reason(df: DataFrame) -> Column:
    """The first rule a normalised row fails, or null for a good row."""
    any_null = F.lit(False)
    for p in PRICES:
        any_null = any_null | F.col(p).isNull()
    return (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(~is_valid_pair("pair"), F.lit("bad_pair"))
        .when(any_null, F.lit("null_price"))
        .when(F.col("close_price") <= 0, F.lit("nonpositive_close"))
        .when(F.col("high_price") < F.col("low_price"), F.lit("inverted_range"))
    )


def with_reason(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn("reason", rejection_reason(normalized))


def latest_versions(rows: DataFrame, first: tuple[str, ...] = ()) -> DataFrame:
    """One row per bar: the latest load, ties to the greatest close, open, high, low.

    ``first`` columns rank before the load time (a validity flag, for instance).
    """
    order = (*first, "loaded_at", "close_price", "open_price", "high_price", "low_price")
    winner = F.max(F.struct(*order)).alias("w")
    return (rows.groupBy(*BAR_KEY).agg(winner)
            .select(*BAR_KEY, *[F.col(f"w.{c}").alias(c) for c in order]))


def daily_bars(raw: DataFrame) -> DataFrame:
    """Valid daily bars: one winning row per bar among rows that pass every check.

    Validity ranks first in the winner ordering and bars whose winner is invalid are
    dropped after the aggregate: the same result as filtering first, but each landed row's
    text is parsed once instead of once for the filter and again for the projection.
    """
    return valid_winners(with_reason(normalize_bars(raw)))


def valid_winners(checked: DataFrame) -> DataFrame:
    """``daily_bars`` from rows that already carry their ``reason``."""
    flagged = checked.withColumn("_valid", F.col("reason").isNull())
    winners = latest_versions(flagged, first=("_valid",)).where(F.col("_valid"))
    return winners.withColumns({"base": base_currency("pair"), "quote": quote_currency("pair")}).select(*BAR_COLUMNS)


def rejected(checked: DataFrame) -> DataFrame:
    """``quarantine`` from rows that already carry their ``reason``."""
    return (checked.where(F.col("reason").isNotNull())
            .select("source_file", "tricker", "dateinfo", *PRICES, "loaded_at", "reason"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every rejected landed row, repeats included, with its raw fields and first reason."""
    return rejected(with_reason(normalize_bars(raw)))


def write_bar_table(bars: DataFrame, path: str) -> None:
    """Write the bar table partitioned by pair.

    Tasks take ranges of pairs and dates, so a pair holding a large share of all bars is
    written by several tasks, and the number of files is at most that of the pairs and the
    tasks together. Dynamic partition overwrite replaces only the pairs present, so a rerun
    after a stop rewrites the same partitions with the same content.
    """
    (bars.repartitionByRange("pair", "date", "venue").sortWithinPartitions("pair", "venue", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pair").parquet(path))


def read_bar_table(spark, path: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("venue", T.StringType()), T.StructField("base", T.StringType()),
        T.StructField("quote", T.StringType()), T.StructField("date", T.DateType()),
        *[T.StructField(p, T.DoubleType()) for p in PRICES],
        T.StructField("loaded_at", T.TimestampType()), T.StructField("pair", T.StringType()),
    ])
    return spark.read.schema(schema).parquet(path).select(*BAR_COLUMNS)


def first_loaded(raw: DataFrame) -> DataFrame:
    """One row per bar, keeping the earliest load; ties to the smallest close, open, high, low.

    Rows with an unparseable date are dropped; prices are not validated (NaN is null) and
    nulls sort last.
    """
    n = normalize_bars(raw).select("venue", "pair", "date", *PRICES, "loaded_at").where(F.col("date").isNotNull())
    key_parts = []
    for p in ("close_price", "open_price", "high_price", "low_price"):
        key_parts += [F.col(p).isNull().alias(f"{p}_missing"), F.col(p).alias(p)]
    first = F.min(F.struct(F.col("loaded_at").alias("loaded_at"), *key_parts)).alias("w")
    return (n.groupBy(*BAR_KEY).agg(first)
            .select(*BAR_KEY, *[F.col(f"w.{p}").alias(p) for p in PRICES], F.col("w.loaded_at").alias("loaded_at")))


def read_quote_downloads(spark, folder: str) -> DataFrame:
    """Daily bars from a folder of downloaded quote files, ``<anything>/<PAIR>=X_<first>_<last>.csv``.

    The pair stands only in the file name, up to its first ``_`` and without ``=X``; its
    spelling is kept. Heading lines hold no date in their first field and give no row, nor
    does any other such line. The other fields are open, high, low and close. Empty prices
    are null; nothing is checked, and repeated lines stay. One scan reads all files,
    subfolders included.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in ("day", *PRICES)])
    lines = spark.read.schema(text).option("recursiveFileLookup", True).option("escape", '"').csv(folder, header=False)
    lines = lines.select("*", path_within(folder).alias("source_file"))
    name = F.substring_index(F.substring_index("source_file", "/", -1), "_", 1)
    return lines.select("source_file", F.replace(name, F.lit("=X"), F.lit("")).alias("pair"), parse_text_date("day").alias("date"),
                        *[F.col(p).try_cast("double").alias(p) for p in PRICES]).where(F.col("date").isNotNull())
