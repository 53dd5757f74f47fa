"""Worked values for daily features, currency indexes and responses to policy moves."""

import datetime as dt
import math

import pytest

from tidemark.operators.windows import asof_values
from tidemark.plans.arrivals import missing_runs
from tidemark.plans.currencies import currency_index_frame, policy_responses
from tidemark.plans.daily import INDICATORS, daily_features_of
from tidemark.tables import SCHEMAS


def day(text):
    return dt.date.fromisoformat(text)


def test_latest_values_by_each_day(spark):
    observed = spark.createDataFrame([("UK", day("2021-01-01"), 1.0, None), ("UK", day("2021-03-01"), None, 5.0),
                                      ("UK", day("2021-04-01"), 2.0, None)], "region string, date date, a double, b double")
    wanted = spark.createDataFrame([("UK", day(d)) for d in ("2020-12-31", "2021-01-01", "2021-03-31", "2023-01-01", "2023-01-01")]
                                   + [("France", day("2021-01-01"))], "region string, date date")
    found = {(r.region, str(r.date)): (r.a, r.b) for r in asof_values(wanted, observed, ["region"], "date", ["a", "b"]).collect()}
    assert found == {("UK", "2020-12-31"): (None, None), ("UK", "2021-01-01"): (1.0, None), ("UK", "2021-03-31"): (1.0, 5.0),
                     ("UK", "2023-01-01"): (2.0, 5.0), ("France", "2021-01-01"): (None, None)}


def test_later_observations_change_no_earlier_day(spark):
    closes = spark.createDataFrame([("GBPUSD", day("2021-01-04"), 1.3), ("GBPUSD", day("2021-02-01"), 1.4), ("USDXXX", day("2021-02-01"), 9.0)],
                                   "pair string, date date, close double")
    regions = spark.createDataFrame([("GBP", "UK"), ("USD", "US")], "ccy_code string, region string")

    def table(february):
        rows = [("UK", day("2021-01-01"), 0.1), ("US", day("2021-01-05"), 0.25), ("UK", day("2021-02-01"), february)]
        observed = spark.createDataFrame(rows, "region string, date date, interest_rate double")
        for name in list(INDICATORS.values())[1:]:
            observed = observed.selectExpr("*", f"cast(null as double) AS {name}")
        return {(r.pair, str(r.date)): (r.close, r.base_interest_rate, r.quote_interest_rate, r.base_gdp)
                for r in daily_features_of(closes, observed, regions).collect()}

    assert table(0.5) == {("GBPUSD", "2021-01-04"): (1.3, 0.1, None, None), ("GBPUSD", "2021-02-01"): (1.4, 0.5, 0.25, None),
                          ("USDXXX", "2021-02-01"): (9.0, 0.25, None, None)}
    assert table(7.0)[("GBPUSD", "2021-01-04")] == table(0.5)[("GBPUSD", "2021-01-04")]


@pytest.fixture
def index(spark):
    rows = [("v1", "GBPUSD", "2021-01-08", 1.0), ("v1", "GBPUSD", "2021-01-29", 2.0), ("v1", "GBPUSD", "2021-02-26", 4.0),
            ("v2", "GBPUSD", "2021-01-29", 2.0), ("v2", "GBPUSD", "2021-02-26", 2.0),  # half of GBPUSD's venues stand still
            ("v1", "USDJPY", "2021-01-29", 100.0), ("v1", "USDJPY", "2021-02-26", 50.0),
            ("v1", "USDJPY", "2021-04-30", 10.0), ("v1", "USDJPY", "2021-05-31", 20.0),  # nothing in March, so none in April
            ("v1", "USDUSD", "2021-01-29", 1.0), ("v1", "USDUSD", "2021-02-26", 3.0)]
    return currency_index_frame(spark.createDataFrame([(v, p, day(d), c) for v, p, d, c in rows],
                                                      "venue string, pair string, date date, close_price double"))


def test_currency_index_by_hand(index):
    found = {(r.currency, str(r.month)): (r.n_pairs, r.change, r["index"]) for r in index.collect()}
    ln2 = math.log(2)
    want = {("GBP", "2021-02-28"): (1, ln2 / 2, 100 * math.sqrt(2)), ("JPY", "2021-02-28"): (1, ln2, 200.0),
            ("USD", "2021-02-28"): (2, -0.75 * ln2, 100 * 2 ** -0.75), ("JPY", "2021-05-31"): (1, -ln2, 100.0),
            ("USD", "2021-05-31"): (1, ln2, 100 * 2 ** 0.25)}
    assert set(found) == set(want)
    for key, values in want.items():
        assert found[key] == pytest.approx(values)


def test_responses_to_policy_moves(spark):
    months = [day(f"2021-0{m}-{d}") for m, d in ((1, 31), (2, 28), (3, 31), (4, 30), (5, 31))]
    rates = spark.createDataFrame([("US", None, m, v) for m, v in zip(months, (1.0, 1.0, 1.5, 1.5 + 1e-12, 1.0), strict=True)]
                                  + [("US", "Other", months[1], 9.0), ("Mars", None, months[0], 1.0), ("Mars", None, months[1], 2.0)],
                                  "region string, rate_type string, month date, value double")
    index = spark.createDataFrame([("USD", months[2], 0.1), ("USD", months[3], 0.2), ("USD", months[4], 0.4), ("XUS", months[4], 1.0)],
                                  "currency string, month date, change double")
    regions = spark.createDataFrame([("USD", "US"), ("XUS", "US")], "ccy_code string, region string")
    found = sorted((str(r.month), r.currency, round(r.points, 9), r.change_month, r.change_quarter)
                   for r in policy_responses(rates, index, regions).collect())
    assert found == [("2021-03-31", "USD", 0.5, 0.1, pytest.approx(0.7)), ("2021-03-31", "XUS", 0.5, None, None),
                     ("2021-05-31", "USD", -0.5, 0.4, None), ("2021-05-31", "XUS", -0.5, 1.0, None)]


def test_series_are_spread_over_tasks_by_the_number_of_rows_read(spark):
    raw = spark.createDataFrame([("f", "v", "EURUSD", f"2024/1/{d}", 1.0, 1.0, 1.0, 1.0, None) for d in (1, 2, 5)], SCHEMAS["fx_bars"])
    runs = missing_runs(raw.repartition(6))
    assert runs.rdd.getNumPartitions() == 48 and [tuple(r)[4:] for r in runs.collect()] == [(2, 0)]
