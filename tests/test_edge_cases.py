"""Worked values for inputs that are unusual but allowed."""

import numpy as np
import pytest

from tidemark import tables
from tidemark.functions.text import is_valid_pair
from tidemark.operators.aggregates import quarterly_means
from tidemark.operators.models import _lasso_cd
from tidemark.operators.outliers import sigma_clip
from tidemark.plans import features


def test_constant_series_keeps_its_rows(spark):
    df = spark.createDataFrame([("a", 0.1)] * 3 + [("b", 5.0)], "k string, v double")
    assert [r.k for r in sigma_clip(df, ["k"], "v").collect()] == ["a"] * 3


def test_a_pair_has_no_line_break(spark):
    df = spark.createDataFrame([("GBPUSD",), ("GBPUSD\n",)], "pair string")
    assert [r[0] for r in df.select(is_valid_pair("pair")).collect()] == [True, False]


def test_quarterly_means_of_very_large_values(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 3e30), ("b", 6.2513), ("b", 6.2514)], "k string, v double")
    df = df.selectExpr("k", "date'2024-01-05' AS d", "v")
    means = {r.k: r.m for r in quarterly_means(df, ["k"], "d", {"m": "v"}, 4, exact=True).collect()}
    assert means == {"a": 2e30, "b": 6.2514}


def test_a_missing_column_is_an_error(spark, scratch):
    spark.range(1).selectExpr("'x' AS variant").write.parquet(f"{scratch}/label_aliases.parquet")
    with pytest.raises(ValueError, match="canonical"):
        tables.read_table(spark, scratch, "label_aliases")


def test_lasso_settles_at_its_optimum():
    r = np.array([[1.0, 0.999], [0.999, 1.0]])
    c = np.array([0.8, 0.5])
    u = _lasso_cd(r, c, 0.1)
    slope = c - r @ u
    assert all(abs(s - 0.1 * np.sign(b)) < 1e-9 if b else abs(s) <= 0.1 + 1e-9 for s, b in zip(slope, u, strict=True))


def test_aligned_table_has_real_values(spark, small_dir):
    aligned = features.align_schema(spark, small_dir).toPandas()
    table = features.pair_feature_frame(spark, small_dir).toPandas().set_index(["pair", "year", "quarter"])
    assert len(aligned) and aligned[features.FEATURES].notna().any(axis=None)
    assert all(table.loc[(r.pair, r.year, r.quarter), "rate"] == r.rate for r in aligned.itertuples())


def test_report_lists_pairs_without_features(spark, small_dir):
    uncovered = {tuple(r) for r in features.pair_coverage(spark, small_dir).collect()}
    report = features.rate_driver_report(spark, small_dir).where("section = 'skipped'")
    assert any(pair == "EURUSD" for pair, _ in uncovered)
    assert uncovered <= {(r.pair, r.item_a) for r in report.collect()}
