"""Model and reshaping jobs on the smallest tables, against NumPy brute force and invariants."""

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import features, observations
from tidemark.plans.features import FEATURES, MODEL_FEATURES


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return features.pair_feature_frame(spark, small_dir).toPandas()


def _standardised(x):
    sd = x.std(axis=0)
    span = x.max(axis=0) - x.min(axis=0)
    ok = (sd > 0) & (span > 0)
    return np.where(ok, (x - x.mean(axis=0)) / np.where(ok, sd, 1.0), 0.0)


def test_fit_ols_is_minimum_norm_least_squares(spark, small_dir, table):
    got = features.fit_ols(spark, small_dir).toPandas()
    assert set(got["pair"]) == {p for p, g in table.groupby("pair") if len(g) >= 10}
    for pair, g in table.groupby("pair"):
        if len(g) < 10:
            continue
        z = _standardised(g[FEATURES].to_numpy(float))
        y = g["rate"].to_numpy(float)
        want = np.linalg.pinv(z - z.mean(axis=0), rcond=1e-10) @ (y - y.mean())
        mine = got[got["pair"] == pair].set_index("feature").loc[FEATURES]
        fitted = z @ mine["coefficient"].to_numpy() + (y.mean() - z.mean(axis=0) @ mine["coefficient"].to_numpy())
        sse = float(((y - fitted) ** 2).sum())
        best = float(((y - y.mean() - (z - z.mean(axis=0)) @ want) ** 2).sum())
        assert sse <= best + 1e-6 * max(1.0, float(((y - y.mean()) ** 2).sum()))
        assert abs(np.linalg.norm(mine["coefficient"]) - np.linalg.norm(want)) <= 1e-5 * max(1.0, np.linalg.norm(want))
        assert int(mine["rank"].iloc[0]) == np.linalg.matrix_rank(z - z.mean(axis=0), tol=1e-8)


def test_ridge_and_metrics_match_closed_form(spark, small_dir, table):
    got = features.ridge_residuals(spark, small_dir).toPandas()
    metrics = features.regression_metrics(spark, small_dir).toPandas().set_index("pair")
    for pair, g in table.groupby("pair"):
        x = g[FEATURES].to_numpy(float)
        y = g["rate"].to_numpy(float)
        sd = x.std(axis=0)
        act = (sd > 0) & (x.max(axis=0) > x.min(axis=0))
        w = np.zeros(len(FEATURES))
        if act.any() and y.std() > 0:
            xs = (x[:, act] - x[:, act].mean(axis=0)) / sd[act]
            r = xs.T @ xs / len(y)
            c = xs.T @ (y - y.mean()) / len(y)
            u = np.linalg.solve(r + (0.01 / y.std()) * np.eye(act.sum()), c)
            w[act] = u / sd[act]
        pred = y.mean() + (x - x.mean(axis=0)) @ w
        mine = got[got["pair"] == pair].sort_values(["year", "quarter"])
        order = g.sort_values(["year", "quarter"]).index
        want = pd.Series(pred, index=g.index).loc[order].to_numpy()
        assert np.allclose(mine["prediction"].to_numpy(), want, rtol=1e-7, atol=1e-9)
        resid = y - pred
        assert abs(metrics.loc[pair, "mse"] - float((resid ** 2).mean())) <= 1e-9 * max(1.0, float((resid ** 2).mean()))
        assert metrics.loc[pair, "n"] == len(y)


def test_lasso_meets_optimality_conditions(spark, small_dir):
    rows = features.model_rows_frame(spark, small_dir).where("split = 'train'").toPandas()
    got = features.fit_lasso(spark, small_dir).toPandas()
    for pair, g in rows.groupby("pair"):
        x = g[MODEL_FEATURES].to_numpy(float)
        y = g["avg_change"].to_numpy(float)
        coef = got[got["pair"] == pair].set_index("feature")["coefficient"]
        w = coef.loc[MODEL_FEATURES].to_numpy()
        b = coef.loc["(intercept)"]
        sd = x.std(axis=0)
        resid = y - b - x @ w
        assert abs(resid.mean()) < 1e-9 * max(1.0, abs(y).max())
        grad = -(x - x.mean(axis=0)).T @ resid / len(y)
        for j in range(len(MODEL_FEATURES)):
            if sd[j] == 0 or x[:, j].max() == x[:, j].min():
                assert w[j] == 0
            elif w[j] != 0:
                assert abs(grad[j] + 0.1 * sd[j] * np.sign(w[j])) < 1e-6 * max(1.0, sd[j])
            else:
                assert abs(grad[j]) <= 0.1 * sd[j] + 1e-9


def test_rank_coefficients_orders_kept_coefficients(spark, small_dir):
    ranked = features.rank_coefficients(spark, small_dir).toPandas()
    assert (ranked["coefficient"].abs() >= 1e-6).all()
    for _, g in ranked.groupby("pair"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        keys = list(zip(-g["coefficient"], g["feature"]))
        assert keys == sorted(keys)


def test_forest_outputs_are_consistent(spark, small_dir):
    imp = features.forest_importances(spark, small_dir).toPandas()
    for _, g in imp.groupby("pair"):
        assert abs(g["importance"].sum() - 1.0) < 1e-9 or g["importance"].sum() == 0
        assert list(g.sort_values("rank")["importance"]) == sorted(g["importance"], reverse=True)
    preds = features.forest_predictions(spark, small_dir).toPandas()
    rows = features.model_rows_frame(spark, small_dir, split_first=False).toPandas()
    test_keys = set(map(tuple, rows[rows["split"] == "test"][["pair", "year", "quarter"]].to_numpy()))
    assert set(map(tuple, preds[["pair", "year", "quarter"]].to_numpy())) == test_keys


def test_pivot_and_layout_jobs(spark, small_dir, table):
    long = observations.quarterly_macro(spark, small_dir).toPandas()
    wide = observations.pivot_discovered(spark, small_dir).toPandas().set_index(["region", "year", "quarter"])
    for r in long.itertuples():
        assert wide.loc[(r.region, r.year, r.quarter), r.indicator] == r.value
    aligned = features.align_schema(spark, small_dir)
    assert aligned.columns == ["pair", "year", "quarter", "rate", *FEATURES]
    packed = features.assemble_features(spark, small_dir).toPandas().set_index(["pair", "year", "quarter"])
    for r in table.itertuples(index=False):
        assert list(packed.loc[(r.pair, r.year, r.quarter), "features"]) == [getattr(r, f) for f in FEATURES]


def test_complete_cases_has_no_gaps(spark, small_dir):
    cc = features.complete_cases(spark, small_dir).toPandas()
    assert cc["value"].notna().all()
    per_row = cc.groupby(["pair", "year", "quarter"])["feature"].nunique()
    per_pair = cc.groupby("pair")["feature"].nunique()
    for (pair, _, _), n in per_row.items():
        assert n == per_pair[pair]


def test_rate_driver_report_sections(spark, small_dir):
    report = features.rate_driver_report(spark, small_dir).toPandas()
    assert set(report["section"]) <= {"correlation", "coefficient", "fit", "skipped"}
    corr = features.corr_features(spark, small_dir).toPandas().set_index(["pair", "feature_a", "feature_b"])
    for r in report[report["section"] == "correlation"].itertuples():
        want = corr.loc[(r.pair, r.item_a, r.item_b), "corr"]
        assert (pd.isna(want) and pd.isna(r.value)) or abs(want - r.value) < 1e-12


def _top_correlated_by_hand(corr: pd.DataFrame, k: int = 5, total: int = 10):
    position = {f: i for i, f in enumerate(FEATURES)}
    picks = {}
    for pair, g in corr[corr["corr"].notna()].groupby("pair"):
        score = g.assign(a=g["corr"].abs()).groupby("feature_a")["a"].max()
        sides = {}
        for side in ("partner", "anchor"):
            feats = [f for f in score.index if f.startswith(side + "_")]
            sides[side] = sorted(feats, key=lambda f: (-score[f], position[f]))
        chosen = sides["partner"][:k] + sides["anchor"][:k]
        for side in ("partner", "anchor"):
            for f in sides[side][k:]:
                if len(chosen) < total:
                    chosen.append(f)
        picks[pair] = [(f, score[f]) for f in chosen]
    return picks


def test_select_top_correlated_matches_rules(spark, small_dir):
    corr = features.corr_features(spark, small_dir).toPandas()
    want = _top_correlated_by_hand(corr)
    got = features.select_top_correlated(spark, small_dir).toPandas()
    assert set(got["pair"]) == set(want)
    for pair, g in got.groupby("pair"):
        g = g.sort_values("rank")
        assert list(g["feature"]) == [f for f, _ in want[pair]]
        assert np.allclose(g["score"], [s for _, s in want[pair]])
        assert list(g["side"]) == [f.split("_")[0] for f in g["feature"]]


def test_model_summary_counts_and_coverage(spark, small_dir, table):
    summary = features.model_summary(spark, small_dir).toPandas().set_index("pair")
    rows = features.model_rows_frame(spark, small_dir, split_first=False).toPandas()
    for pair, g in rows.groupby("pair"):
        assert summary.loc[pair, "n_train"] == (g["split"] == "train").sum()
        assert summary.loc[pair, "n_test"] == (g["split"] == "test").sum()
    covered = set(table["pair"])
    issues = features.pair_coverage(spark, small_dir).toPandas()
    assert not covered & set(issues["pair"])
