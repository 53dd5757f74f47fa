"""Structured Streaming jobs over landed bar rows.

Landed rows arrive as files in ``loaded_at`` order. Late rows and restatements must
replace older versions of the same bar ``(venue, pair, date)``, so the jobs keep a bar
store: a Parquet table partitioned by ``month`` that holds the winning version of every
bar seen. The calendar bounds the months, so the number of files doesn't grow with the
pairs. Each micro-batch

1. reduces its rows to one winner per bar (``max`` of the version ordering, combined map-side),
2. reads only the months of the store that the batch touches, picks the winner of old and
   new versions, and writes the merged partitions to a folder of the batch's own, and
3. overwrites exactly those partitions (dynamic partition overwrite).

The winner is a maximum, which is commutative and idempotent, so the store does not depend
on batch sizes or arrival order, and a replayed batch changes nothing. A batch stopped
while it replaces partitions is replayed from its own folder. Each query's checkpoint
records the last committed batch, so a restarted query resumes after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import is_valid_pair
from tidemark.operators.aggregates import quarterly_means
from tidemark.operators.cleaning import intraday_return
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.bars import PRICES, latest_versions, normalize_bars, with_reason
from tidemark.sources.keyed_store import folder_exists, remove_folder

STORE_PARTITIONS = ["month"]
RATES_PARTITIONS = ["year", "quarter"]
STORE_SCHEMA = T.StructType([
    T.StructField("venue", T.StringType()), T.StructField("date", T.DateType()),
    *[T.StructField(p, T.DoubleType()) for p in PRICES],
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("pair", T.StringType()), T.StructField("month", T.StringType()),
])
RATES_SCHEMA = T.StructType([
    T.StructField("avg_open", T.DoubleType()), T.StructField("avg_close", T.DoubleType()),
    T.StructField("avg_change", T.DoubleType()),
    T.StructField("pair", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
])
QUOTES_SCHEMA = T.StructType([
    T.StructField("last_date", T.DateType()), T.StructField("close", T.DoubleType()),
    T.StructField("n_venues", T.LongType()), T.StructField("pair", T.StringType()),
])
STORE_COLUMNS = ["venue", "date", *PRICES, "loaded_at", "pair", "month"]


# ---------------------------------------------------------------- quarantine


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Rows failing a check, with raw fields, prices and the first failing reason."""
    checked = with_reason(normalize_bars(rows))
    return checked.where(F.col("reason").isNotNull()).select(
        "source_file", "tricker", "dateinfo", *PRICES, "loaded_at", "reason")


def start_quarantine(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every invalid streamed row to a Parquet table at ``sink``.

    The file sink commits each batch's files in its log together with the source offsets,
    so a restart neither loses nor repeats rows.
    """
    writer = (quarantine_rows(stream).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- the bar store


def batch_winners(rows: DataFrame, validate: bool) -> DataFrame:
    """One winning version per bar among a batch's rows, in store layout.

    With ``validate`` only rows passing every check compete (as in the loaded bar table);
    otherwise rows with a parseable date and a six-letter pair do, whatever their prices.
    """
    normalized = normalize_bars(rows)
    if validate:
        candidates = with_reason(normalized).where(F.col("reason").isNull())
    else:
        candidates = normalized.where(F.col("date").isNotNull() & is_valid_pair("pair"))
    winners = latest_versions(candidates.select("venue", "pair", "date", *PRICES, "loaded_at"))
    return winners.withColumn("month", F.date_format("date", "yyyy-MM")).select(*STORE_COLUMNS)


def init_table(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str]) -> None:
    """Create an empty partitioned table at ``path`` unless one exists."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for; a large one is written by several tasks."""
    (df.repartitionByRange(*partitions, "pair").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def once(spark: SparkSession, make: Callable[[], DataFrame], path: str, schema: T.StructType) -> DataFrame:
    """What ``make`` gives, written to ``path`` the first time and read from there when repeated.

    A mark written after the rows tells a finished write from a broken one. Replaying a
    batch after a stop thus gives the same rows, whatever the stop left half-replaced.
    """
    try:
        spark.read.parquet(f"{path}-done").first()
    except AnalysisException:
        make().write.mode("overwrite").parquet(path)
        spark.range(1).coalesce(1).write.parquet(f"{path}-done")
    return spark.read.schema(schema).parquet(path)


def store_months(spark: SparkSession, store: str, touched: DataFrame) -> DataFrame:
    """The store's rows of the months in ``touched``.

    The months, which the calendar bounds, are given as values, so other months' files are
    never listed for reading.
    """
    months = [row.month for row in touched.select("month").distinct().collect()]
    return read_store(spark, store).where(F.col("month").isin(months))


def merge_into_store(winners: DataFrame, store: str, redo: str) -> DataFrame:
    """Merge a batch's winners into the store; returns the merged rows of touched partitions.

    Only the months present in the batch are read and rewritten. The
    merged rows are first written to ``redo``, a path of the batch's own: replacing a
    partition removes the old one before the new one is in place, and after a stop in
    between, the replayed batch takes the rows from there.
    """
    spark = winners.sparkSession
    ensure_checkpoint_dir(spark)

    def merge() -> DataFrame:
        new = winners.checkpoint(eager=True)
        current = store_months(spark, store, new)
        merged = latest_versions(current.unionByName(new).select("venue", "pair", "date", *PRICES, "loaded_at"))
        return merged.withColumn("month", F.date_format("date", "yyyy-MM")).select(*STORE_COLUMNS)

    merged = once(spark, merge, f"{redo}/bars", STORE_SCHEMA)
    _overwrite_partitions(merged, store, STORE_PARTITIONS)
    return merged


def _foreach(merge: Callable[[DataFrame, str], None], stream: DataFrame, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``merge`` on every batch with a folder of the batch's own.

    A folder made in this run is removed when the next batch comes, since Spark has then
    recorded the batch as done and never replays it.
    """
    spark, done = stream.sparkSession, []

    def apply(batch: DataFrame, batch_id: int) -> None:
        while done:
            remove_folder(spark, done.pop())
        redo = f"{checkpoint}/redo/{batch_id}"
        made_here = not folder_exists(spark, redo)
        merge(batch, redo)
        if made_here:
            done.append(redo)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_bars_upsert(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert streamed bar rows into the store: late rows and restatements replace older versions.

    Prices are not validated; rows without a parseable date or a six-letter pair are skipped.
    """
    init_table(stream.sparkSession, store, STORE_SCHEMA, STORE_PARTITIONS)

    def apply(batch: DataFrame, redo: str) -> None:
        merge_into_store(batch_winners(batch, validate=False), store, redo)

    return _foreach(apply, stream, checkpoint, available_now)


# ---------------------------------------------------------------- derived tables


def start_quarterly_rates(stream: DataFrame, store: str, rates: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep quarterly pair means current as valid bars stream in.

    Each batch merges its valid rows into the (validated) bar store, then recomputes the
    means of the quarters it touched from the store's three month partitions per quarter,
    and overwrites those quarters' partitions of the rates table in place.
    """
    spark = stream.sparkSession
    init_table(spark, store, STORE_SCHEMA, STORE_PARTITIONS)
    init_table(spark, rates, RATES_SCHEMA, RATES_PARTITIONS)

    def apply(batch: DataFrame, redo: str) -> None:
        merged = merge_into_store(batch_winners(batch, validate=True), store, redo)
        months = merged.select(F.explode(F.transform(F.array(*map(F.lit, range(3))), lambda i: F.date_format(
            F.add_months(F.trunc("date", "quarter"), i), "yyyy-MM"))).alias("month"))
        bars = store_months(spark, store, months)
        means = quarterly_means(intraday_return(bars, "change"), ["pair"], "date",
                                {"avg_open": "open_price", "avg_close": "close_price", "avg_change": "change"}, 6)
        _overwrite_partitions(means.select(*[f.name for f in RATES_SCHEMA.fields]), rates, RATES_PARTITIONS)

    return _foreach(apply, stream, checkpoint, available_now)


def start_latest_quotes(stream: DataFrame, store: str, quotes: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep, per pair, the mean close over venues on the most recent trading date seen.

    Bars are only ever added or restated, and a batch gives the whole months it touches. So
    where these reach a pair's stored latest date, they hold all its bars of the new one;
    where they don't, the stored quote still holds. The table has one row per pair and is
    replaced as a whole.
    """
    spark = stream.sparkSession
    init_table(spark, store, STORE_SCHEMA, STORE_PARTITIONS)
    init_table(spark, quotes, QUOTES_SCHEMA, [])

    def apply(batch: DataFrame, redo: str) -> None:
        merged = merge_into_store(batch_winners(batch, validate=True), store, redo)

        def latest() -> DataFrame:
            days = merged.groupBy("pair", F.col("date").alias("last_date")).agg(
                F.avg("close_price").alias("close"), F.count(F.lit(1)).alias("n_venues"))
            stored = spark.read.schema(QUOTES_SCHEMA).parquet(quotes)
            seen = days.withColumn("new", F.lit(True)).unionByName(stored.withColumn("new", F.lit(False)))
            newest = seen.groupBy("pair").agg(F.max(F.struct("last_date", "new", "close", "n_venues")).alias("q"))
            return newest.select("q.last_date", "q.close", "q.n_venues", "pair")

        rows = once(spark, latest, f"{redo}/quotes", QUOTES_SCHEMA)
        rows.coalesce(1).write.mode("overwrite").parquet(quotes)

    return _foreach(apply, stream, checkpoint, available_now)


def read_rates(spark: SparkSession, rates: str) -> DataFrame:
    return spark.read.schema(RATES_SCHEMA).parquet(rates).select(
        "pair", "year", "quarter", "avg_open", "avg_close", "avg_change")


def read_quotes(spark: SparkSession, quotes: str) -> DataFrame:
    return spark.read.schema(QUOTES_SCHEMA).parquet(quotes).select("pair", "last_date", "close", "n_venues")


def read_bar_store(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, store).select("venue", "pair", "date", *PRICES, "loaded_at")
