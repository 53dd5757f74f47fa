"""Jobs over the landed price bars: loading, quarterly rates, indicators, quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import is_valid_pair, normalize_pair, parse_text_date, period_index, period_label
from tidemark.operators.aggregates import quarterly_means
from tidemark.operators.cleaning import filter_valid_bars, intraday_return
from tidemark.operators.correlation import correlate_all
from tidemark.operators.indicators import bollinger_bands as bollinger_op
from tidemark.operators.indicators import kdj as kdj_op
from tidemark.operators.indicators import rolling_stats as rolling_op
from tidemark.operators.models import random_split as random_split_op
from tidemark.operators.models import time_split as time_split_op
from tidemark.operators.outliers import iqr_fences, outliers_zscore
from tidemark.operators.ranking import sort_series
from tidemark.operators.ranking import top_k as top_k_op
from tidemark.operators.resample import resample_ohlc
from tidemark.operators.windows import lag_feature as lag_op
from tidemark.operators.windows import trailing_std
from tidemark.session import new_run_dir
from tidemark.sources import bars as bar_source
from tidemark.sources.files import read_csv_with_header, sink_csv_single
from tidemark.tables import read_table

BAR_KEY = ["venue", "pair", "date"]
SERIES = ["venue", "pair"]

QUARTERLY_RATES_SCHEMA = T.StructType([
    T.StructField("pair", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()), T.StructField("avg_open", T.DoubleType()),
    T.StructField("avg_close", T.DoubleType()), T.StructField("avg_change", T.DoubleType()),
])


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_bars")


def bars_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated daily bars (lazy)."""
    return bar_source.daily_bars(raw_bars(spark, data_dir))


def quarterly_rate_frame(bars: DataFrame) -> DataFrame:
    """Mean open, close and intraday return per pair and calendar quarter, to 6 decimals."""
    returns = intraday_return(bars, "change")
    return quarterly_means(returns, ["pair"], "date",
                           {"avg_open": "open_price", "avg_close": "close_price", "avg_change": "change"}, 6)


def quarterly_rates_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_rate_frame(bars_of(spark, data_dir))


# ---------------------------------------------------------------- loading


def load_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed bars into a typed bar table partitioned by pair, with a quarantine table.

    Returns the stored bar table. Both writes overwrite their own fresh folders, so a rerun
    after a stop produces the same tables. Each write scans the landed table itself: a
    column-pruned Parquet scan costs less than holding every checked row in cache, and the
    quarantine keeps only the few rejected rows.
    """
    raw = raw_bars(spark, data_dir)
    out = new_run_dir(spark, "load_bar_files")
    bar_source.quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    bar_source.write_bar_table(bar_source.daily_bars(raw), f"{out}/bars")
    return bar_source.read_bar_table(spark, f"{out}/bars")


def quarterly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly pair means, written as one sorted CSV report and read back from it."""
    out = new_run_dir(spark, "quarterly_rates")
    sink_csv_single(quarterly_rates_of(spark, data_dir), out, ["pair", "year", "quarter"])
    return read_csv_with_header(spark, out, QUARTERLY_RATES_SCHEMA)


def rates_from_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly pair means straight from a folder of downloaded quote files, in order of pair and time.

    Repeated lines of a file count once. Lines without a usable price, and files whose name
    doesn't start with a pair, are left out.
    """
    bars = filter_valid_bars(bar_source.read_quote_downloads(spark, folder).distinct())
    bars = bars.withColumn("pair", normalize_pair("pair")).where(is_valid_pair("pair"))
    return sort_series(quarterly_rate_frame(bars), ["pair", "year", "quarter"])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised pairs of the bar feed, with base and quote for six-letter pairs."""
    pairs = raw_bars(spark, data_dir).select(normalize_pair("tricker").alias("pair")).distinct()
    ok = is_valid_pair("pair")
    return pairs.select("pair", F.when(ok, F.substring("pair", 1, 3)).alias("base"),
                        F.when(ok, F.substring("pair", 4, 3)).alias("quote"))


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-loaded row per bar (earliest ``loaded_at``)."""
    return bar_source.first_loaded(raw_bars(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, exact repeats, rejections by first reason, superseded versions.

    Repeats are counted first, in one scan. Every later step works on distinct rows.
    """
    raw = raw_bars(spark, data_dir)
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    checked = bar_source.with_reason(bar_source.normalize_bars(versions, extra=("copies",)))
    good = F.col("reason").isNull()
    # Rejected rows never win a bar. Many share a missing date, so their own values spread them.
    spread = F.when(~good, F.xxhash64("source_file", "dateinfo", *bar_source.PRICES, "loaded_at"))
    newest = [F.col(c).desc() for c in ("loaded_at", "close_price", "open_price", "high_price", "low_price", "source_file")]
    place = F.row_number().over(Window.partitionBy(*BAR_KEY, "_spread").orderBy(*newest))
    placed = checked.withColumn("_spread", spread).withColumn("_place", place)

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return placed.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"), (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
        *[rows_where(F.coalesce(F.col("reason") == r, F.lit(False))).alias(r) for r in bar_source.REASONS],
        (rows_where(good) - F.count(F.when(good & (F.col("_place") == 1), 1))).alias("n_superseded"))


# ---------------------------------------------------------------- indicators

_BAND_COLS = ["mid", "upper", "lower", "break_up", "break_down"]
_KDJ_COLS = ["rsv", "k", "d", "j", "overbought", "oversold"]


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rolling_op(bars_of(spark, data_dir))
    return out.select(*BAR_KEY, "mean_20", "sd_20", "min_low_9", "max_high_9")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return bollinger_op(bars_of(spark, data_dir)).select(*BAR_KEY, *_BAND_COLS)


def kdj(spark: SparkSession, data_dir: str) -> DataFrame:
    return kdj_op(bars_of(spark, data_dir)).select(*BAR_KEY, *_KDJ_COLS)


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kdj_op(bars_of(spark, data_dir)).select(*BAR_KEY, "golden_cross", "death_cross")


def bar_technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger bands, KDJ and crossovers of every bar, on one window partitioning."""
    out = kdj_op(bollinger_op(bars_of(spark, data_dir)), keep=_BAND_COLS)
    return out.select(*BAR_KEY, *_BAND_COLS, "k", "d", "j", "overbought", "oversold", "golden_cross", "death_cross")


# ---------------------------------------------------------------- monthly bars


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly OHLC per pair, all venues pooled, with empty inner months as null rows."""
    return resample_ohlc(bars_of(spark, data_dir), ["pair"], "date", tie="venue")


def monthly_bar_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = outliers_zscore(monthly_bars(spark, data_dir), ["pair"], "close_price", 3.0)
    return flagged.select("pair", "month", "open_price", "high_price", "low_price", "close_price", "is_outlier")


def pair_close_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    closes = monthly_bars(spark, data_dir).where(F.col("close_price").isNotNull())
    return correlate_all(closes, "pair", "month", "close_price", out_a="pair_a", out_b="pair_b")


# ---------------------------------------------------------------- co-movement


def daily_pair_returns(bars: DataFrame) -> DataFrame:
    """Per pair and trading day: the mean close over venues and its return on the pair's
    previous trading day (close to close; null on the first day)."""
    closes = bars.groupBy("pair", "date").agg(F.avg("close_price").alias("close"))
    prev = F.lag("close").over(Window.partitionBy("pair").orderBy("date"))
    return closes.withColumn("ret", F.try_divide(F.col("close") - prev, prev))


def rolling_return_correlation(spark: SparkSession, data_dir: str, window: int = 60) -> DataFrame:
    """Per pair and trading day, the correlation of its daily return with the market's, the
    mean return of all pairs that day, over the pair's trailing ``window`` trading days.

    Null until that many days exist, or when either side is constant over them. The market
    has one row a day, and a pair's series is bounded by the trading calendar.
    """
    rets = daily_pair_returns(bars_of(spark, data_dir)).where(F.col("ret").isNotNull())
    both = rets.join(rets.groupBy("date").agg(F.avg("ret").alias("market")), "date", "inner")
    w = Window.partitionBy("pair").orderBy("date").rowsBetween(1 - window, 0)
    n = F.count(F.lit(1)).over(w)
    sxy, sxx, syy = (F.regr_sxy("market", "ret").over(w), F.regr_sxx("market", "ret").over(w),
                     F.regr_syy("market", "ret").over(w))
    varying = ((F.min("ret").over(w) < F.max("ret").over(w)) & (F.min("market").over(w) < F.max("market").over(w)))
    corr = F.when((n == window) & varying, F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx * syy)))))
    return both.select("pair", "date", n.alias("n"), corr.alias("corr"))


# ---------------------------------------------------------------- approximate statistics


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of daily closes per pair and quarter from quantile sketches."""
    bars = bars_of(spark, data_dir).withColumns({"year": F.year("date"), "quarter": F.quarter("date")})
    q = F.percentile_approx("close_price", [0.5, 0.9], 10000)
    agg = bars.groupBy("pair", "year", "quarter").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("pair", "year", "quarter", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct venues and quoted days per pair from mergeable HLL sketches (exact when small)."""
    rows = raw_bars(spark, data_dir).select(
        normalize_pair("tricker").alias("pair"), "venue", F.unix_date(parse_text_date("dateinfo")).alias("_day"))
    agg = rows.groupBy("pair").agg(F.hll_sketch_agg("venue", 12).alias("_v"), F.hll_sketch_agg("_day", 12).alias("_d"))
    return agg.select("pair", F.hll_sketch_estimate("_v").alias("venues"), F.hll_sketch_estimate("_d").alias("days"))


def approx_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns outside 1.5 IQR fences per pair, quartiles from quantile sketches."""
    rets = intraday_return(bars_of(spark, data_dir), "ret").select("venue", "pair", "date", "ret")
    fences = iqr_fences(rets, ["pair"], "ret", approx=True)
    iqr = F.col("q3") - F.col("q1")
    flagged = rets.join(fences, "pair", "inner").where(
        (F.col("ret") < F.col("q1") - 1.5 * iqr) | (F.col("ret") > F.col("q3") + 1.5 * iqr))
    return flagged.select("venue", "pair", "date", "ret")


# ---------------------------------------------------------------- quarterly series features


def quarterly_lag_frame(rates: DataFrame) -> DataFrame:
    """Model inputs per pair and quarter: period index and label, previous return, trailing volatility."""
    order = ["year", "quarter"]
    out = lag_op(rates, ["pair"], order, "avg_change", "lag_change")
    out = trailing_std(out, ["pair"], order, "avg_change", "volatility", 4)
    return out.select("pair", "year", "quarter", period_index("year", "quarter").alias("period_index"),
                      period_label("year", "quarter").alias("period_label"), "avg_close", "avg_change",
                      "lag_change", "volatility")


def lag_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = quarterly_rates_of(spark, data_dir)
    return lag_op(rates, ["pair"], ["year", "quarter"], "avg_change", "lag_change") \
        .select("pair", "year", "quarter", "avg_change", "lag_change")


def trailing_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = quarterly_rates_of(spark, data_dir)
    return trailing_std(rates, ["pair"], ["year", "quarter"], "avg_change", "volatility", 4) \
        .select("pair", "year", "quarter", "volatility")


def quarterly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_lag_frame(quarterly_rates_of(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = quarterly_lag_features(spark, data_dir)
    return time_split_op(feats, ["pair"], "period_index", 0.8).select("pair", "year", "quarter", "period_index", "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 row split of the quarterly rows, the fallback when a time split has no test rows."""
    feats = quarterly_lag_features(spark, data_dir)
    return random_split_op(feats, ["pair", "year", "quarter"], (0.8, 0.2), 42) \
        .select("pair", "year", "quarter", "period_index", "split")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, the five quarters with the largest absolute mean return."""
    rates = quarterly_rates_of(spark, data_dir)
    order = [F.abs("avg_change").desc_nulls_last(), F.col("year").asc(), F.col("quarter").asc()]
    return top_k_op(rates, ["pair"], order, 5).select("pair", F.col("rank").cast("int"), "year", "quarter", "avg_change")


# ---------------------------------------------------------------- reference SQL (DuckDB)

BAR_CTES_SQL = r"""
bar_norm AS (
  SELECT source_file, venue, tricker, dateinfo, loaded_at,
         CASE WHEN NOT isnan(open_price) THEN open_price END AS open_price,
         CASE WHEN NOT isnan(high_price) THEN high_price END AS high_price,
         CASE WHEN NOT isnan(low_price) THEN low_price END AS low_price,
         CASE WHEN NOT isnan(close_price) THEN close_price END AS close_price,
         replace(replace(upper(trim(tricker)), '=X', ''), '_', '') AS pair,
         CASE
           WHEN regexp_full_match(dateinfo, '\d{4}/\d{1,2}/\d{1,2}') OR regexp_full_match(dateinfo, '\d{4}-\d{1,2}-\d{1,2}')
             THEN CAST(try_strptime(replace(dateinfo, '/', '-'), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(dateinfo, '\d{4}/\d{1,2}') OR regexp_full_match(dateinfo, '\d{4}-\d{1,2}')
             THEN CAST(try_strptime(replace(dateinfo, '/', '-') || '-1', '%Y-%m-%d') AS DATE)
         END AS date
  FROM fx_bars
),
bar_checked AS (
  SELECT *,
         CASE WHEN date IS NULL THEN 'bad_date'
              WHEN NOT regexp_full_match(pair, '[A-Z]{6}') THEN 'bad_pair'
              WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL THEN 'null_price'
              WHEN close_price <= 0 THEN 'nonpositive_close'
              WHEN high_price < low_price THEN 'inverted_range'
         END AS reason
  FROM bar_norm
),
daily_bars AS (
  SELECT venue, pair, substr(pair, 1, 3) AS base, substr(pair, 4, 3) AS quote, date,
         open_price, high_price, low_price, close_price, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY venue, pair, date
                                     ORDER BY loaded_at DESC, close_price DESC, open_price DESC,
                                              high_price DESC, low_price DESC) AS rn
        FROM bar_checked WHERE reason IS NULL)
  WHERE rn = 1
),
quarterly_rates AS (
  SELECT pair, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
         CAST(round(CAST(CAST(avg(open_price) AS VARCHAR) AS DECIMAL(38, 12)), 6) AS DOUBLE) AS avg_open, CAST(round(CAST(CAST(avg(close_price) AS VARCHAR) AS DECIMAL(38, 12)), 6) AS DOUBLE) AS avg_close,
         CAST(round(CAST(CAST(avg(CASE WHEN open_price <> 0 THEN (close_price - open_price) / open_price END)
                              AS VARCHAR) AS DECIMAL(38, 12)), 6) AS DOUBLE) AS avg_change
  FROM daily_bars GROUP BY ALL
)"""

LOAD_BAR_FILES_SQL = "WITH " + BAR_CTES_SQL + "\nSELECT * FROM daily_bars"

QUARTERLY_RATES_SQL = "WITH " + BAR_CTES_SQL + "\nSELECT * FROM quarterly_rates"

DISTINCT_PAIRS_SQL = r"""
SELECT pair,
       CASE WHEN regexp_full_match(pair, '[A-Z]{6}') THEN substr(pair, 1, 3) END AS base,
       CASE WHEN regexp_full_match(pair, '[A-Z]{6}') THEN substr(pair, 4, 3) END AS quote
FROM (SELECT DISTINCT replace(replace(upper(trim(tricker)), '=X', ''), '_', '') AS pair FROM fx_bars)"""

DEDUPE_FIRST_SQL = "WITH " + BAR_CTES_SQL + r"""
SELECT venue, pair, date, open_price, high_price, low_price, close_price, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY venue, pair, date
                               ORDER BY loaded_at, close_price NULLS LAST, open_price NULLS LAST,
                                        high_price NULLS LAST, low_price NULLS LAST) AS rn
  FROM bar_norm WHERE date IS NOT NULL) WHERE rn = 1"""

BAR_QUALITY_REPORT_SQL = "WITH " + BAR_CTES_SQL + r""",
winners AS (
  SELECT source_file FROM (
    SELECT source_file, row_number() OVER (PARTITION BY venue, pair, date
             ORDER BY loaded_at DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC,
                      source_file DESC) AS rn
    FROM bar_checked WHERE reason IS NULL) WHERE rn = 1),
distinct_rows AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM fx_bars) GROUP BY 1)
SELECT c.source_file, count(*) AS n_rows, count(*) - any_value(d.n_distinct) AS n_repeats,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'bad_pair') AS bad_pair,
       count(*) FILTER (WHERE reason = 'null_price') AS null_price,
       count(*) FILTER (WHERE reason = 'nonpositive_close') AS nonpositive_close,
       count(*) FILTER (WHERE reason = 'inverted_range') AS inverted_range,
       count(*) FILTER (WHERE reason IS NULL)
         - coalesce((SELECT count(*) FROM winners w WHERE w.source_file = c.source_file), 0) AS n_superseded
FROM bar_checked c JOIN distinct_rows d USING (source_file)
GROUP BY c.source_file"""

ROLLING_STATS_SQL = "WITH " + BAR_CTES_SQL + r"""
SELECT venue, pair, date,
  CASE WHEN count(*) OVER w20 >= 20 THEN avg(close_price) OVER w20 END AS mean_20,
  CASE WHEN count(*) OVER w20 >= 20 THEN stddev_samp(close_price) OVER w20 END AS sd_20,
  CASE WHEN count(*) OVER w9 >= 9 THEN min(low_price) OVER w9 END AS min_low_9,
  CASE WHEN count(*) OVER w9 >= 9 THEN max(high_price) OVER w9 END AS max_high_9
FROM daily_bars
WINDOW w20 AS (PARTITION BY venue, pair ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w9 AS (PARTITION BY venue, pair ORDER BY date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)"""

BOLLINGER_BANDS_SQL = "WITH " + BAR_CTES_SQL + r""",
bands AS (
  SELECT venue, pair, date, high_price, low_price,
    CASE WHEN count(*) OVER w >= 20 THEN avg(close_price) OVER w END AS mid,
    CASE WHEN count(*) OVER w >= 20 THEN stddev_samp(close_price) OVER w END AS sd
  FROM daily_bars
  WINDOW w AS (PARTITION BY venue, pair ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT venue, pair, date, mid, mid + 2 * sd AS upper, mid - 2 * sd AS lower,
       coalesce(high_price > mid + 2 * sd, false) AS break_up,
       coalesce(low_price < mid - 2 * sd, false) AS break_down
FROM bands"""

MONTHLY_BARS_CTE_SQL = r""",
monthly AS (
  SELECT pair, last_day(date) AS month,
         arg_min(open_price, (date, venue)) AS open_price, max(high_price) AS high_price,
         min(low_price) AS low_price, arg_max(close_price, (date, venue)) AS close_price
  FROM daily_bars GROUP BY ALL),
spine AS (
  SELECT pair, last_day(CAST(m AS DATE)) AS month FROM (
    SELECT pair, unnest(generate_series(date_trunc('month', min(month)), date_trunc('month', max(month)),
                                        INTERVAL 1 MONTH)) AS m
    FROM monthly GROUP BY pair)),
monthly_bars AS (
  SELECT s.pair, s.month, m.open_price, m.high_price, m.low_price, m.close_price
  FROM spine s LEFT JOIN monthly m USING (pair, month))"""

MONTHLY_BAR_OUTLIERS_SQL = "WITH " + BAR_CTES_SQL + MONTHLY_BARS_CTE_SQL + r""",
stats AS (SELECT pair, avg(close_price) AS mu, stddev_samp(close_price) AS sd FROM monthly_bars GROUP BY pair)
SELECT b.pair, b.month, b.open_price, b.high_price, b.low_price, b.close_price,
       coalesce(CASE WHEN s.sd > 0 THEN abs((b.close_price - s.mu) / s.sd) > 3 END, false) AS is_outlier
FROM monthly_bars b JOIN stats s USING (pair)"""

PAIR_CLOSE_CORRELATION_SQL = "WITH " + BAR_CTES_SQL + MONTHLY_BARS_CTE_SQL + r""",
closes AS (SELECT pair, month, close_price AS v FROM monthly_bars WHERE close_price IS NOT NULL)
SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v)
            THEN greatest(-1.0, least(1.0, regr_sxy(b.v, a.v) / sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)))) END AS corr
FROM closes a JOIN closes b USING (month)
GROUP BY a.pair, b.pair"""

APPROX_CLOSE_QUANTILES_SQL = None  # approximate: checked by rank bounds in tests

QUARTERLY_LAG_FEATURES_SQL = "WITH " + BAR_CTES_SQL + r"""
SELECT pair, year, quarter, CAST(year * 4 + quarter AS INTEGER) AS period_index,
       CAST(year AS VARCHAR) || 'Q' || CAST(quarter AS VARCHAR) AS period_label, avg_close, avg_change,
       lag(avg_change) OVER w AS lag_change,
       CASE WHEN count(avg_change) OVER w4 >= 2 THEN stddev_samp(avg_change) OVER w4 END AS volatility
FROM quarterly_rates
WINDOW w AS (PARTITION BY pair ORDER BY year, quarter),
       w4 AS (PARTITION BY pair ORDER BY year, quarter ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)"""

LAG_FEATURE_SQL = "WITH " + BAR_CTES_SQL + r"""
SELECT pair, year, quarter, avg_change, lag(avg_change) OVER (PARTITION BY pair ORDER BY year, quarter) AS lag_change
FROM quarterly_rates"""

TRAILING_VOLATILITY_SQL = "WITH " + BAR_CTES_SQL + r"""
SELECT pair, year, quarter,
       CASE WHEN count(avg_change) OVER w4 >= 2 THEN stddev_samp(avg_change) OVER w4 END AS volatility
FROM quarterly_rates
WINDOW w4 AS (PARTITION BY pair ORDER BY year, quarter ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)"""

TIME_SPLIT_SQL = "WITH " + BAR_CTES_SQL + r""",
ranked AS (
  SELECT pair, year, quarter, CAST(year * 4 + quarter AS INTEGER) AS period_index,
         dense_rank() OVER (PARTITION BY pair ORDER BY year * 4 + quarter) AS pr
  FROM quarterly_rates)
SELECT pair, year, quarter, period_index,
       CASE WHEN pr <= greatest(1, floor(0.8 * max(pr) OVER (PARTITION BY pair))) THEN 'train' ELSE 'test' END AS split
FROM ranked"""

TOP_K_SQL = "WITH " + BAR_CTES_SQL + r"""
SELECT pair, CAST(rank AS INTEGER) AS rank, year, quarter, avg_change FROM (
  SELECT pair, year, quarter, avg_change,
         row_number() OVER (PARTITION BY pair ORDER BY abs(avg_change) DESC NULLS LAST, year, quarter) AS rank
  FROM quarterly_rates) WHERE rank <= 5"""

MONTHLY_BARS_SQL = "WITH " + BAR_CTES_SQL + MONTHLY_BARS_CTE_SQL + "\nSELECT * FROM monthly_bars"

ROLLING_RETURN_CORRELATION_SQL = "WITH " + BAR_CTES_SQL + r""",
closes AS (SELECT pair, date, avg(close_price) AS close FROM daily_bars GROUP BY ALL),
rets AS (
  SELECT pair, date, (close - lag(close) OVER (PARTITION BY pair ORDER BY date))
                     / lag(close) OVER (PARTITION BY pair ORDER BY date) AS ret
  FROM closes),
market AS (SELECT date, avg(ret) AS market FROM rets WHERE ret IS NOT NULL GROUP BY date)
SELECT pair, date, count(*) OVER w AS n,
       CASE WHEN count(*) OVER w = 60 AND min(ret) OVER w < max(ret) OVER w AND min(market) OVER w < max(market) OVER w
            THEN greatest(-1.0, least(1.0, regr_sxy(market, ret) OVER w
                                            / sqrt(regr_sxx(market, ret) OVER w * regr_syy(market, ret) OVER w))) END AS corr
FROM rets JOIN market USING (date)
WHERE ret IS NOT NULL
WINDOW w AS (PARTITION BY pair ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"""
