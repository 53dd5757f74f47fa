"""Window operators against brute-force pandas versions on invented series."""

import math
import random

import pandas as pd

from tidemark.operators.windows import ewma, trailing_std
from tidemark.operators.indicators import crossover_signals


def test_trailing_volatility_example(spark):
    df = spark.createDataFrame([("A", i, float(v)) for i, v in enumerate([0, 1, 4, 9, 16, 25])], "k string, t int, v double")
    out = [r["vol"] for r in trailing_std(df, ["k"], "t", "v", "vol", 4).orderBy("t").collect()]
    expected = [None, None, 0.7071, 2.0817, 4.0415, 6.5574]
    for got, want in zip(out, expected):
        assert (got is None and want is None) or abs(got - want) < 1e-4


def test_ewma_matches_pandas_with_gaps(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        for t in range(500):
            v = None if rng.random() < 0.25 else rng.uniform(-5, 5)
            rows.append((key, t, v))
    # A series that starts with gaps and one that is empty.
    rows += [("d", t, None if t < 3 else float(t)) for t in range(10)]
    rows += [("e", t, None) for t in range(4)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {(r["k"], r["t"]): r["y"] for r in ewma(df, ["k"], "t", "v", "y", 3.0).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"])
    for key, part in pdf.groupby("k"):
        want = part.sort_values("t")["v"].astype(float).ewm(span=3, adjust=False).mean()
        for t, w in zip(part.sort_values("t")["t"], want):
            g = got[(key, t)]
            if w is None or math.isnan(w):
                assert g is None
            else:
                assert abs(g - w) <= 1e-9 * max(1.0, abs(w))


def test_crossovers_never_signal_on_ties_or_first_row(spark):
    rows = [("s", 0, 1.0, 2.0), ("s", 1, 3.0, 2.0), ("s", 2, 2.0, 2.0), ("s", 3, 1.0, 2.0), ("s", 4, 0.5, 0.4),
            ("s", 5, None, 1.0), ("s", 6, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "pair string, date int, k double, d double")
    out = crossover_signals(df, ["pair"], "date").orderBy("date").collect()
    assert [r["golden_cross"] for r in out] == [False, True, False, False, True, False, False]
    assert [r["death_cross"] for r in out] == [False, False, False, False, False, False, False]


def test_death_cross(spark):
    df = spark.createDataFrame([("s", 0, 3.0, 2.0), ("s", 1, 1.0, 2.0)], "pair string, date int, k double, d double")
    assert [r["death_cross"] for r in crossover_signals(df, ["pair"], "date").orderBy("date").collect()] == [False, True]
