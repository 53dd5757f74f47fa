"""Bar loading, versions and quarantine on invented landed rows, dirty ones included."""

import datetime as dt
import os

import pytest

from tidemark.operators.reshape import pivot_listed
from tidemark.plans.bars import rates_from_downloads
from tidemark.sources import bars as bar_source
from tidemark.tables import SCHEMAS

T0 = dt.datetime(2021, 1, 5, 0, 0)
T1 = dt.datetime(2021, 2, 1, 0, 0)


def _raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fx_bars"])


def test_latest_load_wins_and_bad_rows_are_quarantined(spark):
    nan = float("nan")
    rows = [
        ("v1/GBPUSD=X_a.csv", "v1", "GBPUSD=X", "2021/1/4", 1.0, 1.2, 0.9, 1.1, T0),
        ("v1/GBPUSD=X_a.csv", "v1", "GBPUSD=X", "2021/1/4", 1.0, 1.2, 0.9, 1.1, T0),   # repeat
        ("v1/GBPUSD=X_b.csv", "v1", " gbp_usd ", "2021-01-04", 1.0, 1.3, 0.9, 1.2, T1),  # restatement
        ("v1/GBPUSD=X_a.csv", "v1", "GBPUSD=X", "2021/2/30", 1.0, 1.2, 0.9, 1.1, T0),  # impossible date
        ("v1/GBPUSD=X_a.csv", "v1", "GBPUSDX=X", "2021/1/5", 1.0, 1.2, 0.9, 1.1, T0),  # bad pair
        ("v1/GBPUSD=X_a.csv", "v1", "GBPUSD=X", "2021/1/6", nan, 1.2, 0.9, 1.1, T0),   # NaN price
        ("v1/GBPUSD=X_a.csv", "v1", "GBPUSD=X", "2021/1/7", 1.0, 1.2, 0.9, 0.0, T0),   # zero close
        ("v1/GBPUSD=X_a.csv", "v1", "GBPUSD=X", "2021/1/8", 1.0, 0.8, 0.9, 1.1, T0),   # high below low
        ("v1/GBPUSD=X_a.csv", "v1", "GBPUSD=X", "", None, None, None, None, T0),         # empty everything
    ]
    raw = _raw(spark, rows)
    bars = bar_source.daily_bars(raw).collect()
    assert len(bars) == 1
    assert bars[0]["close_price"] == 1.2 and bars[0]["loaded_at"] == T1
    assert (bars[0]["base"], bars[0]["quote"], bars[0]["date"]) == ("GBP", "USD", dt.date(2021, 1, 4))
    reasons = sorted(r["reason"] for r in bar_source.quarantine(raw).collect())
    assert reasons == sorted(["bad_date", "bad_pair", "null_price", "nonpositive_close", "inverted_range",
                              "bad_date"])


def test_equal_loads_tie_on_greatest_close(spark):
    rows = [("f", "v", "USDJPY", "2021/1/4", 100.0, 101.0, 99.0, 100.5, T0),
            ("f", "v", "USDJPY", "2021/1/4", 100.0, 101.0, 99.0, 100.7, T0)]
    assert bar_source.daily_bars(_raw(spark, rows)).first()["close_price"] == 100.7
    assert bar_source.first_loaded(_raw(spark, rows)).first()["close_price"] == 100.5


def test_listed_pivot_fails_on_duplicate_cell(spark):
    df = spark.createDataFrame([("UK", 2020, 1, "CPI (All Items)", 1.0), ("UK", 2020, 1, "CPI (All Items)", 2.0)],
                               "region string, year int, quarter int, indicator string, value double")
    wide = pivot_listed(df, ["region", "year", "quarter"], "indicator", "value",
                        {"CPI (All Items)": "cpi", "House Price Index": "house_price"}, unique=True)
    with pytest.raises(Exception):
        wide.collect()
    ok = pivot_listed(df.limit(1), ["region", "year", "quarter"], "indicator", "value",
                      {"CPI (All Items)": "cpi", "House Price Index": "house_price"}, unique=True).first()
    assert ok["cpi"] == 1.0 and ok["house_price"] is None


def test_quote_downloads_are_known_by_path_and_lines(spark, scratch):
    # Made-up landed files in the layout of a quote download: three heading lines, then rows.
    heading = "Price,Open,High,Low,Close\nTicker,GBPUSD=X,GBPUSD=X,GBPUSD=X,GBPUSD=X\nDate,,,,\n"
    for venue in ("v 1", "v+2%20"):
        os.makedirs(f"{scratch}/in/{venue}")
    with open(f"{scratch}/in/v 1/GBPUSD=X_20200101_20200131.csv", "w") as fh:
        fh.write(heading + "2020-01-02,1.31,1.32,1.30,0.1234567890123456\n2020/1/3,1.30,1.31,,1e-7\n2020/1/3,1.30,1.31,,1e-7\nN/A,1,1,1,1\n")
    with open(f"{scratch}/in/v+2%20/usdjpy_20200101_20200131.csv", "w") as fh:
        fh.write(heading + "2020-01-02,108.0,109.0,107.5,108.7\n")
    rows = sorted(map(tuple, bar_source.read_quote_downloads(spark, f"file:{scratch}/in/").collect()), key=str)
    first, second = "v 1/GBPUSD=X_20200101_20200131.csv", "v+2%20/usdjpy_20200101_20200131.csv"
    assert rows == [(first, "GBPUSD", dt.date(2020, 1, 2), 1.31, 1.32, 1.30, 0.1234567890123456),
                    *[(first, "GBPUSD", dt.date(2020, 1, 3), 1.30, 1.31, None, 1e-7)] * 2,
                    (second, "usdjpy", dt.date(2020, 1, 2), 108.0, 109.0, 107.5, 108.7)]
    assert [tuple(r)[:5] for r in rates_from_downloads(spark, f"{scratch}/in").collect()] == [
        ("GBPUSD", 2020, 1, 1.31, 0.123457), ("USDJPY", 2020, 1, 108.0, 108.7)]


def test_bar_table_has_few_files(spark, scratch):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=15 * i) for i in range(60)]
    rows = [("v", p, p[:3], p[3:], d, 1.0, 2.0, 0.5, 1.5, dt.datetime(2024, 1, 1)) for p in ("EURUSD", "GBPUSD", "USDJPY") for d in days]
    schema = "venue string, pair string, base string, quote string, date date, " + ", ".join(
        f"{p} double" for p in bar_source.PRICES) + ", loaded_at timestamp"
    bar_source.write_bar_table(spark.createDataFrame(rows, schema), f"{scratch}/bars")
    table = bar_source.read_bar_table(spark, f"{scratch}/bars")
    assert len(table.inputFiles()) <= 3 + 4 and sorted(table.collect()) == sorted(rows)
