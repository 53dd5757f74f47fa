"""Column functions on small invented values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import (format_fixed, format_signed, normalize_pair, parse_iso_date, parse_number_text,
                                parse_text_date, split_pair, title_from_stem)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_text_date(spark):
    values = ["2021/3/4", "2021-03-04", "2021/03/04", "2021-3-4", "2021/3", "2021-03", "2021/2/30", "", "N/A",
              "20220315", None, "2021/3-4", " 2021/3/4"]
    d = dt.date(2021, 3, 4)
    m = dt.date(2021, 3, 1)
    assert _one(spark, values, parse_text_date) == [d, d, d, d, m, m, None, None, None, None, None, None, None]


def test_parse_iso_date_strips_byte_order_mark(spark):
    assert _one(spark, ["﻿2020-01-31", " 2020-02-01 ", "2020/01/01", "."], parse_iso_date) == [
        dt.date(2020, 1, 31), dt.date(2020, 2, 1), None, None]


def test_parse_number_text(spark):
    values = ["12,345.67", "4.6E+11", "  3.5 ", ".", "", "n/a", None, "-0.25", "NaN", "1e-3", "+7"]
    assert _one(spark, values, parse_number_text) == [12345.67, 4.6e11, 3.5, None, None, None, None, -0.25, None,
                                                       0.001, 7.0]


def test_normalize_and_split_pair(spark):
    values = ["gbpusd=x", " GBPUSD=X ", "GBPUSD", "GBP_USD"]
    assert _one(spark, values, normalize_pair) == ["GBPUSD"] * 4
    df = spark.createDataFrame([("usd_jpy=X",)], "t string")
    base, quote = split_pair("t")
    assert df.select(base, quote).first() == ("USD", "JPY")


def test_formatting_rounds_half_even_on_binary_value(spark):
    assert _one(spark, [2.675, -1.5, 0.25, None], lambda c: format_signed(c, 2), "double") == [
        "+2.67", "-1.50", "+0.25", "N/A"]
    assert _one(spark, [1234567.4, None], lambda c: format_fixed(c, 0), "double") == ["1234567", "N/A"]


def test_title_from_stem(spark):
    assert _one(spark, ["UK_CPI_Index_Monthly", "north  gasquaka_exports", "GDP_growth"], title_from_stem) == [
        "Uk Cpi Index Monthly", "North Gasquaka Exports", "Gdp Growth"]
