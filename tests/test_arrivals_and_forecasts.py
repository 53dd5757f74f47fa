"""Bars as first known, missing trading days, and forecasts that see earlier quarters only."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans.arrivals import first_known_rates, missing_runs, missing_trading_days, trading_day, trading_days_until
from tidemark.plans.bars import bars_of
from tidemark.plans.forecasts import backtest, errors_by_pair, forecast_rows
from tidemark.tables import SCHEMAS

EARLY, IN_TIME, LATE = (dt.datetime(2021, 1, 5), dt.datetime(2021, 3, 31, 23, 59, 59), dt.datetime(2021, 4, 1))


def landed(spark, rows):
    return spark.createDataFrame([("f", venue, "GBPUSD=X", date, 1.0, 9.0, 0.5, close, loaded) for venue, date, close, loaded in rows],
                                 SCHEMAS["fx_bars"])


def test_late_rows_leave_first_known_rates_alone(spark):
    rows = [("a", "2021/1/4", 1.0, EARLY), ("a", "2021/1/4", 2.0, IN_TIME), ("a", "2021/1/5", 4.0, EARLY), ("a", "2021/1/6", 0.0, EARLY)]
    late = [("a", "2021/1/4", 8.0, LATE), ("b", "2021/1/4", 5.0, LATE), ("a", "2021/4/1", 3.0, LATE), ("a", "2020/12/31", 3.0, LATE)]
    before = {tuple(r) for r in first_known_rates(landed(spark, rows)).collect()}
    assert before == {("GBPUSD", 2021, 1, 2, 3.0, 2, 3.0)}
    after = {tuple(r) for r in first_known_rates(landed(spark, rows + late)).collect()}
    assert after == {("GBPUSD", 2021, 1, 2, 3.0, 3, 17 / 3), ("GBPUSD", 2021, 2, 1, 3.0, 1, 3.0), ("GBPUSD", 2020, 4, 0, None, 1, 3.0)}


def test_trading_days_are_numbered_without_weekends(spark):
    days = spark.sql("SELECT explode(sequence(date'1969-12-20', date'1970-02-10')) AS d").select(
        "d", trading_days_until(F.col("d")).alias("n"), trading_day(trading_days_until(F.col("d"))).alias("back")).orderBy("d").collect()
    for before, after in zip(days, days[1:]):
        assert after.n - before.n == (after.d.weekday() < 5)
    assert all(r.back == r.d for r in days if r.d.weekday() < 5)


def test_missing_runs_by_hand(spark):
    rows = [("a", "2021/1/4", 1.0, EARLY), ("a", "2021/1/5", 1.0, EARLY),
            ("a", "2021/1/7", 0.0, EARLY), ("a", "2021/1/7", 0.0, LATE),  # rejected twice, one missing day
            ("a", "2021/1/9", 1.0, EARLY),  # a bar on a Saturday doesn't end the run
            ("a", "2021/1/10", 0.0, EARLY), ("a", "2021/1/13", 1.0, EARLY), ("a", "2021/1/14", 0.0, EARLY),
            ("b", "2021/1/8", 1.0, EARLY), ("b", "2021/1/11", 1.0, EARLY),  # Friday, Monday
            ("c", "2021/1/2", 1.0, EARLY), ("c", "2021/1/5", 1.0, EARLY), ("d", "2021/1/5", 0.0, EARLY)]
    found = sorted((r.venue, str(r.first_day), str(r.last_day), r.n_days, r.n_rejected) for r in missing_runs(landed(spark, rows)).collect())
    assert found == [("a", "2021-01-06", "2021-01-12", 5, 1), ("c", "2021-01-04", "2021-01-04", 1, 0)]


def test_bars_and_missing_days_make_up_all_trading_days(spark, small_dir):
    bars = bars_of(spark, small_dir).groupBy("venue", "pair").agg(
        F.count(F.when(F.weekday("date") < 5, 1)).alias("bars"), F.min("date").alias("a"), F.max("date").alias("b")).collect()
    missing = {(r.venue, r.pair): r.n for r in missing_trading_days(spark, small_dir).groupBy("venue", "pair").agg(F.sum("n_days").alias("n")).collect()}
    assert missing
    for r in bars:
        assert r.bars + missing.get((r.venue, r.pair), 0) == np.busday_count(r.a, r.b + dt.timedelta(days=1))


@pytest.fixture(scope="module")
def history():
    rng = np.random.default_rng(8)
    pairs = {p: np.exp(rng.normal(0, 0.05, 16).cumsum()) * 1.5 for p in ("GBPUSD", "USDJPY", "EURUSD", "USDXXX")}
    rates = [(p, 2018 + i // 4, i % 4 + 1, float(v)) for p, values in pairs.items() for i, v in enumerate(values)]
    panel = [(r, 2018 + i // 4, i % 4 + 1, float(rng.normal(2, 1)), float(rng.normal(1, 1))) for r in ("UK", "US", "Japan") for i in range(16)]
    return rates, panel


def forecasts(spark, rates, panel):
    regions = spark.createDataFrame([("GBP", "UK"), ("USD", "US"), ("JPY", "Japan")], "ccy_code string, region string")
    rows = forecast_rows(spark.createDataFrame(rates, "pair string, year int, quarter int, avg_close double"),
                         spark.createDataFrame(panel, "region string, year int, quarter int, interest_rate double, gdp double"), regions)
    return {(r.pair, r.year, r.quarter): r for r in backtest(rows).collect()}


def test_forecasts_ignore_their_own_and_later_quarters(spark, history):
    rates, panel = history
    before = forecasts(spark, rates, panel)
    assert set(before) == {r[:3] for r in rates if r[1] >= 2020}
    assert all(r.forecast > 0 for r in before.values())
    assert any(abs(r.forecast / r.no_change - 1) > 1e-4 for r in before.values())
    later = (2021, 2)
    changed = forecasts(spark, [(*r[:3], r[3] * (3 + r[2])) if r[1:3] >= later else r for r in rates],
                        [(*r[:3], r[3] * 5, -r[4]) if r[1:3] >= later else r for r in panel])
    for key, row in before.items():
        if key[1:] <= later:
            assert changed[key].forecast == row.forecast, key
    assert any(changed[k].forecast != before[k].forecast for k in before)


def test_forecasts_find_a_trend_and_survive_rates_rounded_to_zero(spark):
    trend = [(p, 2018 + i // 4, i % 4 + 1, start * 1.05 ** i) for p, start in (("GBPUSD", 1.0), ("AAAUSD", 7.0)) for i in range(16)]
    found = forecasts(spark, trend + [("USDZZZ", 2018 + i // 4, i % 4 + 1, 0.0) for i in range(10)], [("Mars", 2018, 1, 1.0, 1.0)])
    assert {k for k in found if k[0] == "USDZZZ"} == {("USDZZZ", 2020, 1), ("USDZZZ", 2020, 2)}
    for r in found.values():
        assert r.forecast > 0
        if r.actual > 0:
            assert abs(r.forecast / r.actual - 1) < abs(r.no_change / r.actual - 1)


def test_errors_by_pair(spark):
    rows = spark.createDataFrame([("A", 2.0, 1.0, 3.0), ("A", 4.0, 4.0, 3.0), ("A", 0.0, 1.0, 1.0)], "pair string, actual double, no_change double, forecast double")
    assert [tuple(r) for r in errors_by_pair(rows).collect()] == [("A", 2, 37.5, 25.0)]
