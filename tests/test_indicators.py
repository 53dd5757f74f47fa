"""Indicator jobs on the smallest tables against pandas computed per series."""

import math

import pandas as pd

from tidemark.plans import bars, observations


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and abs(a - b) <= 1e-9 * max(1.0, abs(a))


def test_kdj_and_crossovers_match_pandas(spark, small_dir):
    loaded = bars.load_bar_files(spark, small_dir).toPandas()
    got = bars.bar_technical_indicators(spark, small_dir).toPandas().set_index(["venue", "pair", "date"])
    for (venue, pair), s in loaded.groupby(["venue", "pair"]):
        s = s.sort_values("date")
        lo = s["low_price"].rolling(9).min()
        hi = s["high_price"].rolling(9).max()
        rsv = (100 * (s["close_price"] - lo) / (hi - lo)).where(hi != lo)
        k = rsv.ewm(span=3, adjust=False).mean()
        d = k.ewm(span=3, adjust=False).mean()
        j = 3 * k - 2 * d
        golden = (k.shift() < d.shift()) & (k > d)
        death = (k.shift() > d.shift()) & (k < d)
        for i, date in enumerate(s["date"]):
            row = got.loc[(venue, pair, date)]
            assert _close(k.iloc[i], row["k"]) and _close(d.iloc[i], row["d"]) and _close(j.iloc[i], row["j"])
            assert bool(row["overbought"]) == bool(j.iloc[i] > 80)
            assert bool(row["oversold"]) == bool(j.iloc[i] < 20)
            assert bool(row["golden_cross"]) == bool(golden.iloc[i])
            assert bool(row["death_cross"]) == bool(death.iloc[i])
    assert got[["overbought", "oversold", "golden_cross", "death_cross"]].any().all()


def test_indicators_shuffle_twice_and_the_quality_report_scans_once(spark, small_dir):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert plan(bars.bar_technical_indicators(spark, small_dir)).count("Exchange hashpartitioning") == 2
    assert plan(bars.bar_quality_report(spark, small_dir)).count("FileScan parquet") == 1


def test_ewma_job_matches_pandas(spark, small_dir):
    monthly = observations.resample_mean(spark, small_dir).toPandas()
    got = observations.ewma(spark, small_dir).toPandas()
    keys = ["region", "data_type", "rate_type"]
    merged = monthly.merge(got, on=[*keys, "month"], how="outer")
    assert len(merged) == len(monthly) == len(got)
    for _, s in merged.groupby(keys, dropna=False):
        s = s.sort_values("month")
        want = s["value"].astype(float).ewm(span=3, adjust=False).mean()
        for a, b in zip(want, s["ewma"]):
            assert _close(a, None if pd.isna(b) else float(b))
