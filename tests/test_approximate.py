"""Sketch-based queries against exact brute-force answers within their stated bounds."""

import math

from pyspark.sql import functions as F

from tidemark.functions import normalize_pair, parse_text_date
from tidemark.plans import bars
from tidemark.tables import read_table


def test_close_quantiles_fall_within_rank_bounds(spark, small_dir):
    daily = bars.bars_of(spark, small_dir).withColumns({"year": F.year("date"), "quarter": F.quarter("date")})
    closes = {}
    for r in daily.select("pair", "year", "quarter", "close_price").collect():
        closes.setdefault((r[0], r[1], r[2]), []).append(r[3])
    for r in bars.approx_close_quantiles(spark, small_dir).collect():
        values = sorted(closes[(r["pair"], r["year"], r["quarter"])])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_venue_and_day_counts(spark, small_dir):
    raw = read_table(spark, small_dir, "fx_bars").select(
        normalize_pair("tricker").alias("pair"), "venue", parse_text_date("dateinfo").alias("date"))
    exact = {r["pair"]: r for r in raw.groupBy("pair").agg(
        F.countDistinct("venue").alias("venues"), F.countDistinct("date").alias("days")).collect()}
    for r in bars.approx_distinct_venues(spark, small_dir).collect():
        for col in ("venues", "days"):
            want = exact[r["pair"]][col]
            if want <= 100:
                assert r[col] == want
            else:
                assert abs(r[col] - want) <= 0.05 * want


def test_return_outliers_match_exact_fences_away_from_the_boundary(spark, small_dir):
    rets = bars.bars_of(spark, small_dir).select(
        "venue", "pair", "date", F.try_divide(F.col("close_price") - F.col("open_price"), F.col("open_price")).alias("r"))
    exact = rets.groupBy("pair").agg(F.percentile("r", 0.25).alias("q1"), F.percentile("r", 0.75).alias("q3"))
    flagged = {(r["venue"], r["pair"], r["date"]) for r in bars.approx_return_outliers(spark, small_dir).collect()}
    rows = rets.join(exact, "pair").collect()
    for r in rows:
        if r["r"] is None:
            continue
        iqr = r["q3"] - r["q1"]
        lo, hi = r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr
        margin = 0.05 * iqr
        key = (r["venue"], r["pair"], r["date"])
        if r["r"] < lo - margin or r["r"] > hi + margin:
            assert key in flagged
        elif lo + margin < r["r"] < hi - margin:
            assert key not in flagged
