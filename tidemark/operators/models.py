"""Feature preparation and linear models fitted per key from distributed co-moments.

Linear fits never move row-level data to one place. Spark aggregates, per key, the
population covariance matrix of the features and the label with stable co-moment
aggregates (one self-join on the row keys, one ``groupBy``). Only that small
``(p + 1) x (p + 1)`` matrix per key reaches Python, in ``applyInPandas``, where NumPy
solves the normal equations in standardised coordinates:

* OLS: the minimum-norm solution via an eigen-decomposition (pseudo-inverse), with the
  numerical rank of the centred design;
* ridge: ``(R + (reg / sd_y) I) u = c``;
* lasso: coordinate descent on ``1/2 u'Ru - c'u + reg * |u|_1``.

Here ``R`` is the correlation matrix of the non-constant features, ``c`` their
covariance with the label divided by their deviation, and ``u_j = sd_j * w_j``. Constant
features get a zero coefficient.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.reshape import to_long

# The per-key solvers run in Python workers; shipping this module's functions by value
# means executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABEL = "__label__"


def standardize_long(df: DataFrame, keys: Sequence[str], row_keys: Sequence[str], features: Sequence[str],
                     ddof: int = 0) -> DataFrame:
    """One row per key, row and feature: ``z = (x - mean) / sd`` within the key.

    ``ddof=0`` divides by ``n`` (population), ``ddof=1`` by ``n - 1``. A constant feature
    (``min = max``) gives ``z = 0``.
    """
    long = to_long(df, [*keys, *row_keys], features, "feature", "x")
    stats = long.groupBy(*keys, "feature").agg(
        F.avg("x").alias("_m"), (F.stddev_pop("x") if ddof == 0 else F.stddev_samp("x")).alias("_s"),
        F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    joined = long.join(stats, [*keys, "feature"], "inner")
    z = F.when((F.col("_lo") < F.col("_hi")) & (F.col("_s") > 0), (F.col("x") - F.col("_m")) / F.col("_s")) \
        .otherwise(F.lit(0.0))
    return joined.select(*keys, *row_keys, "feature", z.alias("z"))


def time_split(df: DataFrame, keys: Sequence[str], period: str, fraction: float = 0.8) -> DataFrame:
    """Add ``split``: the earliest ``max(1, floor(fraction * n))`` distinct periods per key are
    ``train``, the rest ``test``; every training period precedes every test period."""
    w = Window.partitionBy(*keys)
    ranked = df.withColumn("_pr", F.dense_rank().over(w.orderBy(period)))
    ranked = ranked.withColumn("_np", F.max("_pr").over(w))
    cutoff = F.greatest(F.lit(1), F.floor(F.col("_np") * F.lit(fraction)))
    return ranked.withColumn("split", F.when(F.col("_pr") <= cutoff, "train").otherwise("test")).drop("_pr", "_np")


def random_split(df: DataFrame, row_keys: Sequence[str], weights: Sequence[float] = (0.8, 0.2),
                 seed: int = 42) -> DataFrame:
    """Seeded ``train``/``test`` split by a hash of the row keys.

    Unlike ``rand()``, the draw depends only on the row's keys and the seed, so the split
    is the same for any partitioning or retry of the input.
    """
    u = (F.abs(F.xxhash64(F.lit(seed), *[F.col(k) for k in row_keys])) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    share = float(weights[0]) / float(sum(weights))
    return df.withColumn("split", F.when(u < share, "train").otherwise("test"))


def comoments_long(long: DataFrame, keys: Sequence[str], row_keys: Sequence[str], var: str = "feature",
                   value: str = "value") -> DataFrame:
    """Per key and pair of variables ``a <= b`` of a long table, the population covariance
    over the rows both have, with ``a``'s mean, minimum and maximum.

    The label is the variable named ``LABEL``. One self-join on the row keys, one aggregate.
    """
    a = long.select(*keys, *row_keys, F.col(var).alias("a"), F.col(value).alias("va"))
    b = long.select(*keys, *row_keys, F.col(var).alias("b"), F.col(value).alias("vb"))
    pairs = a.join(b, [*keys, *row_keys], "inner").where("a <= b")
    return pairs.groupBy(*keys, "a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("va", "vb").alias("cov"),
        F.avg("va").alias("mean_a"), F.min("va").alias("min_a"), F.max("va").alias("max_a"))


def comoments(df: DataFrame, keys: Sequence[str], row_keys: Sequence[str], features: Sequence[str],
              label: str) -> DataFrame:
    """``comoments_long`` of a wide table's features and label column."""
    long = to_long(df, [*keys, *row_keys], [*features, label], "_var", "_v") \
        .withColumn("_var", F.when(F.col("_var") == label, F.lit(LABEL)).otherwise(F.col("_var")))
    return comoments_long(long, keys, row_keys, "_var", "_v")


def _matrices(pdf: pd.DataFrame, features: Sequence[str] | None):
    if features is None:
        features = sorted(set(pdf["a"]) - {LABEL})
    names = list(features) + [LABEL]
    idx = {n: i for i, n in enumerate(names)}
    m = len(names)
    cov = np.zeros((m, m))
    mean, lo, hi = np.zeros(m), np.zeros(m), np.zeros(m)
    n = int(pdf["n"].max()) if len(pdf) else 0
    for a, b, c, mu, mn, mx in zip(pdf["a"], pdf["b"], pdf["cov"], pdf["mean_a"], pdf["min_a"], pdf["max_a"]):
        if a not in idx or b not in idx:
            continue
        i, j = idx[a], idx[b]
        cov[i, j] = cov[j, i] = 0.0 if c is None or np.isnan(c) else c
        if i == j:
            mean[i], lo[i], hi[i] = mu, mn, mx
    p = len(features)
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    active = np.array([(hi[i] > lo[i]) and sd[i] > 0 for i in range(p)], dtype=bool)
    return list(features), n, cov, mean, sd, active


def _standardised_system(cov, sd, active, p):
    act = np.flatnonzero(active)
    s = sd[act]
    r = cov[np.ix_(act, act)] / np.outer(s, s)
    c = cov[act, p] / s
    return act, r, c


def _min_norm(r: np.ndarray, c: np.ndarray, rel_tol: float = 1e-12):
    if r.size == 0:
        return np.zeros(0), 0
    vals, vecs = np.linalg.eigh(r)
    top = max(vals.max(), 0.0)
    keep = vals > top * max(r.shape[0], 1) * rel_tol
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    u = vecs @ (inv * (vecs.T @ c))
    return u, int(keep.sum())


def _lasso_cd(r: np.ndarray, c: np.ndarray, reg: float, tol: float = 1e-12, patience: int = 200_000):
    """Coordinate descent until no coefficient moves; raises if it hasn't settled after ``patience`` rounds."""
    u = np.zeros_like(c)
    for _ in range(patience):
        delta = 0.0
        for j in range(len(c)):
            rho = c[j] - r[j] @ u + r[j, j] * u[j]
            new = np.sign(rho) * max(abs(rho) - reg, 0.0) / r[j, j]
            delta = max(delta, abs(new - u[j]))
            u[j] = new
        if delta <= tol * max(1.0, np.abs(u).max(initial=0.0)):
            return u
    raise ArithmeticError(f"the penalised fit still moves by {delta:.1e}")


OLS_SCHEMA = "feature string, coefficient double, n bigint, rank int, r2 double, adj_r2 double, mse double"
LINEAR_SCHEMA = "feature string, coefficient double, n bigint, r2_train double, rmse_train double"


def _ols_group(features: Sequence[str] | None, min_rows: int, p_adjust: int | None):
    def fit(key, pdf: pd.DataFrame) -> pd.DataFrame:
        names, n, cov, mean, sd, active = _matrices(pdf, features)
        p = len(names)
        if n < min_rows:
            return pd.DataFrame(columns=["feature", "coefficient", "n", "rank", "r2", "adj_r2", "mse"])
        act, r, c = _standardised_system(cov, sd, active, p)
        u, rank = _min_norm(r, c)
        w = np.zeros(p)
        w[act] = u
        var_y = cov[p, p]
        sse_n = max(var_y - 2.0 * float(u @ c) + float(u @ r @ u), 0.0) if len(act) else max(var_y, 0.0)
        r2 = None if var_y <= 0 else 1.0 - sse_n / var_y
        k = p if p_adjust is None else p_adjust
        adj = None if (r2 is None or n <= k + 1) else 1.0 - (1.0 - r2) * (n - 1) / (n - k - 1)
        out = pd.DataFrame({"feature": names, "coefficient": w})
        out["n"], out["rank"], out["r2"], out["adj_r2"], out["mse"] = n, rank, r2, adj, sse_n
        return out
    return fit


def _with_keys(fit, keys: Sequence[str]):
    def wrapped(key, pdf):
        out = fit(key, pdf)
        for i, k in enumerate(keys):
            out.insert(i, k, key[i])
        return out
    return wrapped


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)


def fit_ols(df: DataFrame, keys: Sequence[str], row_keys: Sequence[str], features: Sequence[str], label: str,
            min_rows: int = 10) -> DataFrame:
    """Least squares with intercept of ``label`` on standardised features, per key.

    Keys with fewer than ``min_rows`` rows give no rows. Among minimisers the coefficient
    vector of smallest norm is returned, with the numerical rank of the centred design,
    ``r2``, ``adj_r2`` (null when ``n <= p + 1``) and ``mse = SSE / n``.
    """
    mom = comoments(df, keys, row_keys, features, label)
    fit = _with_keys(_ols_group(list(features), min_rows, len(features)), keys)
    return mom.groupBy(*keys).applyInPandas(fit, f"{_key_schema(df, keys)}, {OLS_SCHEMA}")


def fit_ols_long(long: DataFrame, keys: Sequence[str], row_keys: Sequence[str], var: str = "feature",
                 value: str = "value", min_rows: int = 10) -> DataFrame:
    """``fit_ols`` over a long table whose keys may each carry a different feature set.

    The label rows have ``var = LABEL``; ``p`` in the adjusted R2 is each key's feature count.
    """
    mom = comoments_long(long, keys, row_keys, var, value)
    fit = _with_keys(_ols_group(None, min_rows, None), keys)
    return mom.groupBy(*keys).applyInPandas(fit, f"{_key_schema(long, keys)}, {OLS_SCHEMA}")


def _linear_group(features: Sequence[str], kind: str, reg: float):
    def fit(key, pdf: pd.DataFrame) -> pd.DataFrame:
        names, n, cov, mean, sd, active = _matrices(pdf, features)
        p = len(names)
        act, r, c = _standardised_system(cov, sd, active, p)
        var_y = cov[p, p]
        sd_y = np.sqrt(max(var_y, 0.0))
        if len(act) == 0 or sd_y == 0:
            u = np.zeros(len(act))
        elif kind == "ridge":
            u = np.linalg.solve(r + (reg / sd_y) * np.eye(len(act)), c)
        else:
            u = _lasso_cd(r, c, reg)
        w = np.zeros(p)
        w[act] = u / sd[act]
        intercept = mean[p] - float(w @ mean[:p])
        sse_n = max(var_y - 2.0 * float(u @ c) + float(u @ r @ u), 0.0) if len(act) else max(var_y, 0.0)
        r2 = None if var_y <= 0 else 1.0 - sse_n / var_y
        out = pd.DataFrame({"feature": ["(intercept)", *names], "coefficient": [intercept, *w]})
        out["n"], out["r2_train"], out["rmse_train"] = n, r2, float(np.sqrt(sse_n))
        return out
    return fit


def fit_penalised(df: DataFrame, keys: Sequence[str], row_keys: Sequence[str], features: Sequence[str],
                  label: str, kind: str, reg: float) -> DataFrame:
    """Ridge (``kind="ridge"``) or lasso (``kind="lasso"``) per key with standardised penalties.

    Ridge minimises ``(1/2n) sum r^2 + (reg / (2 sd_y)) sum (sd_j w_j)^2`` and lasso
    ``(1/2n) sum r^2 + reg * sum sd_j |w_j|``, both with population deviations; these are
    the objectives MLlib's ``LinearRegression`` optimises with standardisation on.
    Coefficients are on the raw scale, with an ``(intercept)`` row, training ``r2`` and RMSE.
    """
    mom = comoments(df, keys, row_keys, features, label)
    fit = _with_keys(_linear_group(list(features), kind, reg), keys)
    return mom.groupBy(*keys).applyInPandas(fit, f"{_key_schema(df, keys)}, {LINEAR_SCHEMA}")


def predict_linear(df: DataFrame, coefs: DataFrame, keys: Sequence[str], features: Sequence[str],
                   out: str = "prediction") -> DataFrame:
    """``intercept + sum w_j x_j`` per row, joining the per-key coefficients (one row per key)."""
    wide = (coefs.groupBy(*keys).pivot("feature", ["(intercept)", *features]).agg(F.first("coefficient"))
            .withColumnsRenamed({f: f"_w_{i}" for i, f in enumerate(features)} | {"(intercept)": "_w_b"}))
    joined = df.join(wide, list(keys), "inner")
    pred = F.col("_w_b")
    for i, f in enumerate(features):
        pred = pred + F.col(f"_w_{i}") * F.col(f)
    return joined.withColumn(out, pred).drop("_w_b", *[f"_w_{i}" for i in range(len(features))])


def regression_metrics(df: DataFrame, keys: Sequence[str], label: str, prediction: str, p: int) -> DataFrame:
    """MSE, RMSE, R2 (null when SST = 0), adjusted R2 (null when ``n <= p + 1``) and MAPE."""
    resid = F.col(label) - F.col(prediction)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(resid * resid).alias("mse"),
        F.sum(resid * resid).alias("_sse"),
        (F.var_pop(label) * F.count(label)).alias("_sst"),
        F.avg(F.when(F.col(label) != 0, F.abs(resid / F.col(label)))).alias("_ape"))
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    adj = F.when(F.col("n") > p + 1, 1 - (1 - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - p - 1))
    return (agg.withColumn("r2", r2).withColumn("adj_r2", adj)
            .select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"), "r2", "adj_r2", (F.col("_ape") * 100).alias("mape")))


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one MLlib vector column; rows with nulls are rejected."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def _best_cut(x: np.ndarray, y: np.ndarray, tries: int, rng) -> tuple[float, int, float]:
    """``(gain, feature, threshold)`` of the cut that lowers the squared error most, over
    ``tries`` features drawn at random; the gain is 0 when none helps."""
    best = (0.0, 0, 0.0)
    centred, n = y - y.mean(), len(y)
    for feature in rng.permutation(x.shape[1])[:tries]:
        order = np.argsort(x[:, feature], kind="stable")
        values = x[order, feature]
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
        if len(cuts) == 0:
            continue
        gains = np.cumsum(centred[order])[cuts - 1] ** 2 * n / (cuts * (n - cuts))
        top = int(gains.argmax())
        if gains[top] > best[0]:
            below, above = values[cuts[top] - 1], values[cuts[top]]
            best = (float(gains[top]), int(feature), min((below + above) / 2, np.nextafter(above, below)))
    return best


def _tree(x: np.ndarray, y: np.ndarray, unseen: np.ndarray, depth: int, tries: int, rng, gains: np.ndarray):
    """Grow a regression tree and return its prediction for each ``unseen`` row; every
    cut's gain is added to its feature in ``gains``."""
    out = np.full(len(unseen), y.mean())
    gain, feature, threshold = _best_cut(x, y, tries, rng) if depth else (0.0, 0, 0.0)
    if gain > 0:
        gains[feature] += gain
        low, low_unseen = x[:, feature] <= threshold, unseen[:, feature] <= threshold
        for side, side_unseen in ((low, low_unseen), (~low, ~low_unseen)):
            out[side_unseen] = _tree(x[side], y[side], unseen[side_unseen], depth - 1, tries, rng, gains)
    return out


def _forest(x: np.ndarray, y: np.ndarray, unseen: np.ndarray, num_trees: int, max_depth: int, seed: int):
    """Mean prediction of trees grown on bootstrap samples, and each feature's share of the gain."""
    rng = np.random.default_rng(seed)
    predicted, importance = np.zeros(len(unseen)), np.zeros(x.shape[1])
    for _ in range(num_trees):
        rows = rng.integers(0, len(y), len(y))
        gains = np.zeros(x.shape[1])
        predicted += _tree(x[rows], y[rows], unseen, max_depth, -(-x.shape[1] // 3), rng, gains)
        importance += gains / (gains.sum() or 1.0)
    return predicted / num_trees, importance / (importance.sum() or 1.0)


def fit_forests(train: DataFrame, test: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
                num_trees: int = 100, max_depth: int = 5, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Fit one random forest per key and return lazy ``(predictions, importances)``.

    All keys are fitted in one grouped pass, so the plan doesn't grow with their number. A
    key's rows meet in one task: this suits series that a calendar bounds, such as quarters.
    ``train`` and ``test`` have the same columns. Each cut tries a third of the features. Rows must be complete. Predictions cover the
    ``test`` rows of keys with training rows; importances sum to one per key, or are all
    zero where no cut helps. Results don't depend on the order or partitioning of the rows.
    """
    features = list(features)

    def fit(seen: pd.DataFrame, unseen: pd.DataFrame):
        seen = seen.sort_values([*features, label])
        return _forest(seen[features].to_numpy("float64"), seen[label].to_numpy("float64"),
                       unseen[features].to_numpy("float64"), num_trees, max_depth, seed)

    def predict(key, rows):
        seen, unseen = (rows[rows["_seen"] == flag].drop(columns="_seen") for flag in (True, False))
        if seen.empty or unseen.empty:
            return unseen.iloc[:0].assign(prediction=np.zeros(0))
        return unseen.assign(prediction=fit(seen, unseen)[0])

    def importances(key, seen):
        return pd.DataFrame({**dict(zip(keys, key)), "feature": features, "importance": fit(seen, seen.iloc[:0])[1]})

    rows = train.withColumn("_seen", F.lit(True)).unionByName(test.withColumn("_seen", F.lit(False)))
    predictions = rows.groupBy(*keys).applyInPandas(
        predict, T.StructType([*test.schema.fields, T.StructField("prediction", T.DoubleType())]))
    return predictions, train.groupBy(*keys).applyInPandas(
        importances, f"{_key_schema(train, keys)}, feature string, importance double")
