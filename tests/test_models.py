"""Per-key linear models against closed forms and NumPy."""

import numpy as np
import pytest

from tidemark.operators.correlation import correlate_all, pairwise_correlation
from tidemark.operators.models import fit_ols, fit_penalised, random_split, time_split


def _frame(spark, keys_x_y, features):
    cols = ", ".join(["pair string", "t int", *[f"{f} double" for f in features], "y double"])
    return spark.createDataFrame(keys_x_y, cols)


def test_ols_minimum_norm_on_duplicated_feature(spark):
    rows = [("P", i, float(i), float(i), 2.0 * i) for i in range(1, 11)]
    out = {r["feature"]: r for r in fit_ols(_frame(spark, rows, ["x1", "x2"]), ["pair"], ["t"], ["x1", "x2"], "y")
           .collect()}
    assert abs(out["x1"]["coefficient"] - 2.8723) < 1e-4
    assert abs(out["x2"]["coefficient"] - 2.8723) < 1e-4
    assert out["x1"]["rank"] == 1
    assert abs(out["x1"]["r2"] - 1.0) < 1e-9


def test_ols_matches_numpy_lstsq_on_more_features_than_rows(spark):
    rng = np.random.default_rng(3)
    n, p = 12, 15
    x = rng.normal(size=(n, p))
    x[:, 3] = x[:, 1] * 2.0  # collinear column
    x[:, 7] = 5.0            # constant column
    y = rng.normal(size=n)
    feats = [f"f{j}" for j in range(p)]
    rows = [("P", i, *map(float, x[i]), float(y[i])) for i in range(n)]
    got = {r["feature"]: r["coefficient"] for r in fit_ols(_frame(spark, rows, feats), ["pair"], ["t"], feats, "y")
           .collect()}
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    want, *_ = np.linalg.lstsq(np.c_[np.ones(n), z], y, rcond=None)
    # lstsq includes the intercept in the norm; centring makes it equal to mean(y) either way.
    zc = z
    want = np.linalg.pinv(zc) @ (y - y.mean())
    for j, f in enumerate(feats):
        assert abs(got[f] - want[j]) < 1e-7, f


def test_single_feature_penalised_closed_forms(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=30)
    y = 0.7 * x + rng.normal(scale=0.5, size=30)
    rows = [("P", i, float(x[i]), float(y[i])) for i in range(30)]
    df = _frame(spark, rows, ["x"])
    cov = np.cov(x, y, bias=True)[0, 1]
    sd_x, sd_y = x.std(), y.std()
    c = cov / sd_x
    lasso = {r["feature"]: r["coefficient"] for r in
             fit_penalised(df, ["pair"], ["t"], ["x"], "y", kind="lasso", reg=0.1).collect()}
    assert abs(lasso["x"] - np.sign(c) * max(abs(c) - 0.1, 0.0) / sd_x) < 1e-9
    ridge = {r["feature"]: r["coefficient"] for r in
             fit_penalised(df, ["pair"], ["t"], ["x"], "y", kind="ridge", reg=0.01).collect()}
    assert abs(ridge["x"] - cov / (sd_x ** 2 * (1 + 0.01 / sd_y))) < 1e-9


def test_time_split_counts_and_order(spark):
    rows = [("A", p) for p in range(20)] + [("B", 0), ("B", 1)] + [("C", 5), ("C", 5)]
    df = spark.createDataFrame(rows, "pair string, period int")
    out = time_split(df, ["pair"], "period", 0.8).collect()
    by = {}
    for r in out:
        by.setdefault(r["pair"], []).append((r["period"], r["split"]))
    assert sum(1 for _, s in by["A"] if s == "train") == 16
    assert max(p for p, s in by["A"] if s == "train") < min(p for p, s in by["A"] if s == "test")
    assert sorted(s for _, s in by["B"]) == ["test", "train"]
    assert all(s == "train" for _, s in by["C"])


def test_random_split_is_stable_across_partitionings(spark):
    df = spark.createDataFrame([("A", i) for i in range(500)], "pair string, t int")
    a = {(r["t"], r["split"]) for r in random_split(df.repartition(7), ["pair", "t"]).collect()}
    b = {(r["t"], r["split"]) for r in random_split(df.coalesce(1), ["pair", "t"]).collect()}
    assert a == b
    share = sum(1 for _, s in a if s == "train") / 500
    assert 0.72 < share < 0.88


def test_forest_finds_a_planted_signal(spark):
    from tidemark.operators.models import fit_forests

    rng = np.random.default_rng(21)
    rows = []
    for key in ("A", "B"):
        for i in range(200):
            x1, x2 = rng.uniform(-1, 1), rng.uniform(-1, 1)
            rows.append((key, i, float(x1), float(x2), float(3 * x1 + rng.normal(scale=0.1))))
    df = spark.createDataFrame(rows, "pair string, t int, x1 double, x2 double, y double")
    train, test = df.where("t < 160"), df.where("t >= 160")
    preds, imp = fit_forests(train, test, ["pair"], ["x1", "x2"], "y", num_trees=30, max_depth=5, seed=7)
    importance = {(r["pair"], r["feature"]): r["importance"] for r in imp.collect()}
    for key in ("A", "B"):
        assert importance[(key, "x1")] > 0.8 > importance[(key, "x2")]
        assert abs(importance[(key, "x1")] + importance[(key, "x2")] - 1.0) < 1e-9
    out = preds.select("pair", "y", "prediction").toPandas()
    assert len(out) == 80
    for _, g in out.groupby("pair"):
        r2 = 1 - ((g["y"] - g["prediction"]) ** 2).sum() / ((g["y"] - g["y"].mean()) ** 2).sum()
        assert r2 > 0.8


def test_correlation_in_blocks_equals_the_join(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{i}", t, float(i if i == 3 else rng.normal())) for i in range(11) for t in range(12) if rng.random() < 0.5]
    long = spark.createDataFrame(rows, "s string, t int, v double")
    got, want = ({(r[0], r[1]): (r[2], r[3]) for r in df.collect()} for df in (
        correlate_all(long, "s", "t", "v", block_size=3), pairwise_correlation(long, [], "s", ["t"], "v")))
    assert got.keys() == want.keys()
    assert all(got[k] == (n, None if r is None else pytest.approx(r, abs=1e-9)) for k, (n, r) in want.items())
    assert all(got[a, b] == got[b, a] for a, b in got)
