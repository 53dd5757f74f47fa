"""Per-pair feature tables and the jobs that explain or predict rates from them.

Quarterly rates meet quarterly indicators of the anchor region (the region of the anchor
currency, USD) and of the partner region (the other currency's). Every job keeps the pair
as a key column, so one plan serves any number of pairs; per-pair model fits run on
co-moment matrices or, for forests, on the pair's quarters (``tidemark.operators.models``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import is_valid_pair
from tidemark.operators.cleaning import align_schema as align_schema_op
from tidemark.operators.cleaning import drop_null_rows, feature_columns, fill_constant, prefix_columns, project_columns
from tidemark.operators.correlation import corr_with_target as corr_with_target_op
from tidemark.operators.correlation import pairwise_correlation
from tidemark.operators.correlation import select_top_correlated as select_top_op
from tidemark.operators.models import (LABEL, assemble_features as assemble_op, fit_forests, fit_ols as fit_ols_op,
                                       fit_ols_long, fit_penalised, predict_linear, random_split as random_split_op,
                                       regression_metrics as metrics_op, standardize_long, time_split as time_split_op)
from tidemark.operators.ranking import rank_coefficients as rank_op
from tidemark.operators.ranking import top_k as top_k_op
from tidemark.operators.reshape import to_long
from tidemark.operators.windows import forward_fill
from tidemark.plans.bars import BAR_CTES_SQL, quarterly_lag_frame, quarterly_rates_of
from tidemark.plans.observations import (MACRO_INDICATORS, OBSERVATION_CTES_SQL, macro_panel_frame, policy_panel_frame,
                                        region_panel_frame)
from tidemark.session import ensure_checkpoint_dir, new_run_dir
from tidemark.tables import read_table

ANCHOR_CURRENCY = "USD"
INDICATORS = ["interest_rate", "foreign_reserves", *MACRO_INDICATORS.values()]
ROLES = ("anchor", "partner")
FEATURES = [f"{role}_{name}" for role in ROLES for name in INDICATORS]
KEYS = ["pair"]
PERIOD = ["year", "quarter"]

# Inputs of the return models: the previous return, trailing volatility, and three
# indicators of the base and quote currencies' regions.
MODEL_FEATURES = ["lag_change", "volatility", "base_interest_rate", "quote_interest_rate", "base_gdp", "quote_gdp",
                  "base_cpi", "quote_cpi"]
MODEL_LABEL = "avg_change"


# ---------------------------------------------------------------- pair feature table


def pair_regions(spark: SparkSession, data_dir: str, rates: DataFrame) -> DataFrame:
    """Pairs with the anchor currency on exactly one side, with anchor and partner regions.

    A partner currency missing from ``currency_regions`` gives a null partner region.
    """
    regions = read_table(spark, data_dir, "currency_regions")
    pairs = rates.select("pair").distinct().where(is_valid_pair("pair")).select(
        "pair", F.substring("pair", 1, 3).alias("base"), F.substring("pair", 4, 3).alias("quote"))
    usd = pairs.where((F.col("base") == ANCHOR_CURRENCY) != (F.col("quote") == ANCHOR_CURRENCY))
    usd = usd.withColumn("partner_ccy", F.when(F.col("base") == ANCHOR_CURRENCY, F.col("quote"))
                         .otherwise(F.col("base")))
    partner = regions.select(F.col("ccy_code").alias("partner_ccy"), F.col("region").alias("partner_region"))
    anchor = regions.select(F.col("ccy_code").alias("anchor_ccy"), F.col("region").alias("anchor_region"))
    return (usd.withColumn("anchor_ccy", F.lit(ANCHOR_CURRENCY))
            .join(anchor, "anchor_ccy", "left").join(partner, "partner_ccy", "left")
            .select("pair", "anchor_region", "partner_region"))


def filled_panel(panel: DataFrame, fill: str = "forward") -> DataFrame:
    """Fill each indicator forward by quarter within region and year, then nulls with 0.

    ``fill="zero"`` only replaces nulls with 0; ``fill="none"`` leaves gaps.
    """
    if fill == "forward":
        panel = forward_fill(panel, ["region"], "quarter", INDICATORS, reset_by=["year"])
    if fill in ("forward", "zero"):
        panel = fill_constant(panel, dict.fromkeys(INDICATORS, 0.0))
    return panel


def _role_panel(panel: DataFrame, role: str) -> DataFrame:
    return prefix_columns(panel, f"{role}_", ["region", "year", "quarter"]) \
        .withColumnRenamed("region", f"{role}_region")


def feature_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Quarterly rates and the region panel, each materialised once in the checkpoint folder.

    Both are small (pairs x quarters, regions x quarters); the feature table, its coverage
    report and the anchor check all start from them.
    """
    ensure_checkpoint_dir(spark)
    rates = quarterly_rates_of(spark, data_dir).checkpoint(eager=True)
    panel = region_panel_frame(spark, data_dir).checkpoint(eager=True)
    return rates, panel


def pair_feature_frame(spark: SparkSession, data_dir: str, fill: str = "forward",
                       inputs: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per pair and quarter: the mean close as ``rate`` with 13 anchor and 13 partner indicators.

    A region-quarter exists when it has any of the eleven macro values; rows are the
    quarters where the rate, the anchor and the partner all exist.
    """
    rates, panel = inputs or (quarterly_rates_of(spark, data_dir), region_panel_frame(spark, data_dir))
    rates = rates.select("pair", "year", "quarter", F.col("avg_close").alias("rate"))
    regions = pair_regions(spark, data_dir, rates).where(F.col("partner_region").isNotNull())
    panel = filled_panel(panel, fill)
    rows = (rates.join(regions, "pair", "inner")
            .join(_role_panel(panel, "anchor"), ["anchor_region", "year", "quarter"], "inner")
            .join(_role_panel(panel, "partner"), ["partner_region", "year", "quarter"], "inner"))
    return rows.select("pair", "year", "quarter", "rate", *FEATURES)


def pair_coverage_frame(spark: SparkSession, data_dir: str,
                        inputs: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Pairs that cannot get a feature table, with the reason: the partner currency has no
    region, the partner region has no panel rows, or it shares no quarter with the rates
    and the anchor."""
    rates, panel = inputs or (quarterly_rates_of(spark, data_dir), region_panel_frame(spark, data_dir))
    regions = pair_regions(spark, data_dir, rates.select("pair"))
    present = panel.select(F.col("region").alias("partner_region")).distinct()
    unknown = regions.where(F.col("partner_region").isNull()).select("pair", F.lit("partner_region_unknown").alias("issue"))
    absent = regions.where(F.col("partner_region").isNotNull()).join(present, "partner_region", "left_anti") \
        .select("pair", F.lit("partner_region_absent").alias("issue"))
    covered = pair_feature_frame(spark, data_dir, "none", (rates, panel)).select("pair").distinct()
    no_quarter = regions.where(F.col("partner_region").isNotNull()).join(present, "partner_region", "left_semi") \
        .join(covered, "pair", "left_anti").select("pair", F.lit("no_shared_quarter").alias("issue"))
    return unknown.unionByName(absent).unionByName(no_quarter)


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that cannot get a feature table, and why."""
    return pair_coverage_frame(spark, data_dir)


def require_anchor(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> None:
    """Fail when the anchor region has no panel rows: no pair could be compared with it."""
    regions = read_table(spark, data_dir, "currency_regions").where(F.col("ccy_code") == ANCHOR_CURRENCY)
    panel = panel if panel is not None else region_panel_frame(spark, data_dir)
    if panel.join(regions.select("region"), "region", "left_semi").isEmpty():
        raise ValueError(f"the anchor region of {ANCHOR_CURRENCY} has no quarterly indicators")


def pair_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair feature table; fails without anchor data and stores the coverage report."""
    inputs = feature_inputs(spark, data_dir)
    require_anchor(spark, data_dir, inputs[1])
    out = new_run_dir(spark, "pair_feature_table")
    pair_coverage_frame(spark, data_dir, inputs).write.mode("overwrite").parquet(f"{out}/coverage")
    return pair_feature_frame(spark, data_dir, "forward", inputs)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair feature table, materialised once in the checkpoint folder.

    The table is small (pairs x quarters) but its plan is long; the jobs below each use it
    several times, so cutting the lineage saves recomputation and planning.
    """
    ensure_checkpoint_dir(spark)
    return pair_feature_frame(spark, data_dir).checkpoint(eager=True)


def feature_long(table: DataFrame) -> DataFrame:
    """The feature table as ``(pair, year, quarter, rate, feature, value)`` rows."""
    return to_long(table, ["pair", "year", "quarter", "rate"], FEATURES, "feature", "value")


def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature columns of the pair feature table, in table order, from its schema."""
    names = feature_columns(pair_feature_frame(spark, data_dir).schema, exclude=("pair", "year", "quarter", "rate"))
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType())])
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], schema)


def _positions(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("position", T.IntegerType())])
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(FEATURES)], schema)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's 26 indicators packed into one MLlib vector, shown as an array of doubles."""
    from pyspark.ml.functions import vector_to_array

    packed = assemble_op(pair_feature_frame(spark, data_dir), FEATURES, "features")
    return packed.select("pair", "year", "quarter", "rate", vector_to_array("features").alias("features"))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, unfilled indicators without entirely-null features, then without incomplete quarters.

    Long output ``(pair, year, quarter, feature, value)``: dropping a feature for one pair
    does not drop it for another.
    """
    wide = pair_feature_frame(spark, data_dir, fill="none")
    long = to_long(wide, ["pair", "year", "quarter"], FEATURES, "feature", "value")
    present = long.groupBy("pair", "feature").agg(F.count("value").alias("_n")).where(F.col("_n") > 0).drop("_n")
    kept = long.join(present, ["pair", "feature"], "inner")
    complete = kept.groupBy("pair", "year", "quarter").agg(
        F.count(F.when(F.col("value").isNull(), 1)).alias("_gaps")).where(F.col("_gaps") == 0).drop("_gaps")
    return kept.join(complete, ["pair", "year", "quarter"], "left_semi") \
        .select("pair", "year", "quarter", "feature", "value")


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete unfilled indicators of every pair in the pair feature table's layout.

    Indicators that no pair has completely are missing from the source; they come back as
    typed nulls, in the layout's place.
    """
    table = feature_table(spark, data_dir)
    complete = complete_cases(spark, data_dir).groupBy("pair", "year", "quarter").pivot("feature").agg(F.first("value"))
    source = complete.join(table.select("pair", "year", "quarter", "rate"), ["pair", "year", "quarter"])
    return align_schema_op(source, table.schema)


# ---------------------------------------------------------------- context joins


def join_period_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quarterly rate row beside every region's policy and macro panel rows of its quarter.

    A rate row becomes one row for every two regions, so the result is far larger than the
    rates. They are spread over all tasks first, and each task gets the panels, which have one
    row per region and quarter: a join by quarter would leave a task for every quarter at most.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rates = quarterly_rates_of(spark, data_dir).select("pair", "year", "quarter", "avg_close").repartition(tasks)
    policy = policy_panel_frame(spark, data_dir).withColumnRenamed("region", "policy_region")
    macro = macro_panel_frame(spark, data_dir).withColumnRenamed("region", "macro_region")
    out = rates.join(F.broadcast(policy), ["year", "quarter"], "left").join(F.broadcast(macro), ["year", "quarter"], "left")
    return out.select("pair", "year", "quarter", "avg_close", "policy_region", "interest_rate", "foreign_reserves",
                      "macro_region", *MACRO_INDICATORS.values())


def join_base_quote_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarterly rate row with the rate, GDP and CPI of its base and quote regions."""
    rates = quarterly_rates_of(spark, data_dir).select("pair", "year", "quarter", "avg_change")
    regions = read_table(spark, data_dir, "currency_regions").select("ccy_code", "region")
    policy = policy_panel_frame(spark, data_dir).select("region", "year", "quarter", "interest_rate")
    macro = macro_panel_frame(spark, data_dir).select("region", "year", "quarter", "gdp", "cpi")
    out = rates.withColumns({"_base": F.substring("pair", 1, 3), "_quote": F.substring("pair", 4, 3)})
    for role in ("base", "quote"):
        reg = regions.select(F.col("ccy_code").alias(f"_{role}"), F.col("region").alias(f"{role}_region"))
        out = out.join(reg, f"_{role}", "left")
        period = {f"{role}_region": "region", "year": "year", "quarter": "quarter"}
        side_policy = project_columns(policy, {**period, f"{role}_interest_rate": "interest_rate"})
        side_macro = project_columns(macro, {**period, f"{role}_gdp": "gdp", f"{role}_cpi": "cpi"})
        out = out.join(side_policy, [f"{role}_region", "year", "quarter"], "left") \
            .join(side_macro, [f"{role}_region", "year", "quarter"], "left")
    return out.select("pair", "year", "quarter", "avg_change", "base_region", "quote_region", "base_interest_rate",
                      "quote_interest_rate", "base_gdp", "quote_gdp", "base_cpi", "quote_cpi")


def join_base_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_base_quote_frame(spark, data_dir)


def quarterly_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and quarter, the base region's policy rate minus the quote region's (the
    carry), beside the quarter's mean intraday return; null when either rate is missing."""
    ctx = join_base_quote_frame(spark, data_dir)
    return ctx.select("pair", "year", "quarter", "avg_change", "base_interest_rate", "quote_interest_rate",
                      (F.col("base_interest_rate") - F.col("quote_interest_rate")).alias("rate_spread"))


# ---------------------------------------------------------------- correlations


def corr_features_frame(table: DataFrame) -> DataFrame:
    return pairwise_correlation(feature_long(table), KEYS, "feature", PERIOD, "value",
                                include_self=False, out_a="feature_a", out_b="feature_b")


def corr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, the Pearson correlation of every two distinct indicator features."""
    return corr_features_frame(feature_table(spark, data_dir))


def select_top_correlated_frame(table: DataFrame, corr: DataFrame) -> DataFrame:
    return select_top_op(corr, _positions(table.sparkSession), KEYS, ("partner_", "anchor_"), 5, 10)


def select_top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, ten features by strongest absolute correlation: five partner, five anchor, topped up."""
    table = feature_table(spark, data_dir)
    return select_top_correlated_frame(table, corr_features_frame(table)).select(
        "pair", "rank", "feature", "side", "score")


def corr_with_target_frame(table: DataFrame) -> DataFrame:
    return corr_with_target_op(feature_long(table), KEYS, "feature", "value", "rate")


def corr_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, each feature's correlation with the rate over the pair's quarters."""
    return corr_with_target_frame(feature_table(spark, data_dir)).select("pair", "feature", "n", "corr")


def pair_driver_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, the five features most correlated with its rate by absolute value."""
    corr = corr_with_target_frame(feature_table(spark, data_dir)).where(F.col("corr").isNotNull())
    ranked = top_k_op(corr, KEYS, [F.abs("corr").desc(), F.col("feature").asc()], 5)
    return ranked.select("pair", F.col("rank").cast("int"), "feature", "corr")


# ---------------------------------------------------------------- linear models on the rate


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, each feature centred and divided by its population deviation (0 when constant)."""
    return standardize_long(feature_table(spark, data_dir), KEYS, PERIOD, FEATURES, ddof=0)


def fit_ols_frame(table: DataFrame) -> DataFrame:
    return fit_ols_op(table, KEYS, PERIOD, FEATURES, "rate", min_rows=10)


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, minimum-norm least squares of the rate on the standardised features."""
    return fit_ols_frame(feature_table(spark, data_dir)).select(
        "pair", "feature", "coefficient", "n", "rank", "r2", "adj_r2", "mse")


def rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS coefficients of at least 1e-6 in magnitude, ranked by signed value per pair."""
    return rank_op(fit_ols_frame(feature_table(spark, data_dir)), KEYS, by_abs=False, threshold=1e-6) \
        .select("pair", "feature", "coefficient", F.col("rank").cast("int"))


def ridge_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, ridge regression of the rate on its features; prediction and residual per quarter."""
    table = feature_table(spark, data_dir)
    coefs = fit_penalised(table, KEYS, PERIOD, FEATURES, "rate", kind="ridge", reg=0.01)
    pred = predict_linear(table, coefs, KEYS, FEATURES, "prediction")
    return pred.select("pair", "year", "quarter", "rate", "prediction",
                       (F.col("rate") - F.col("prediction")).alias("residual"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, MSE, RMSE, R2, adjusted R2 (p = 26) and MAPE of the ridge predictions."""
    return metrics_op(ridge_residuals(spark, data_dir), KEYS, "rate", "prediction", len(FEATURES))


def rate_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: the correlation matrix of its selected features, OLS coefficients on them
    ranked, and fit statistics; pairs with too few rows or without features are listed as
    skipped, with the reason.

    Long output: ``section`` is ``correlation`` (``item_a``, ``item_b``, ``value``),
    ``coefficient`` (``item_a``, ``value``, ``rank``), ``fit`` (``item_a`` names the
    statistic) or ``skipped``.
    """
    inputs = feature_inputs(spark, data_dir)
    ensure_checkpoint_dir(spark)
    table = pair_feature_frame(spark, data_dir, inputs=inputs).checkpoint(eager=True)
    corr = corr_features_frame(table).checkpoint(eager=True)
    selected = select_top_correlated_frame(table, corr).select("pair", "feature")
    sel_a = selected.withColumnRenamed("feature", "feature_a")
    sel_b = selected.withColumnRenamed("feature", "feature_b")
    matrix = corr.join(sel_a, ["pair", "feature_a"], "left_semi").join(sel_b, ["pair", "feature_b"], "left_semi")
    long = feature_long(table).join(selected, ["pair", "feature"], "left_semi")
    label = table.select("pair", "year", "quarter", F.lit(LABEL).alias("feature"), F.col("rate").alias("value"))
    fits = fit_ols_long(long.select("pair", "year", "quarter", "feature", "value").unionByName(label),
                        KEYS, PERIOD, "feature", "value", min_rows=10).checkpoint(eager=True)
    ranked = rank_op(fits, KEYS, by_abs=False, threshold=1e-6)
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    parts = [
        matrix.select("pair", F.lit("correlation").alias("section"), F.col("feature_a").alias("item_a"),
                      F.col("feature_b").alias("item_b"), F.col("corr").alias("value"), null_i.alias("rank")),
        ranked.select("pair", F.lit("coefficient").alias("section"), F.col("feature").alias("item_a"),
                      null_s.alias("item_b"), F.col("coefficient").alias("value"), F.col("rank").cast("int")),
    ]
    stats = fits.groupBy("pair").agg(F.first("n").alias("n"), F.first("rank").alias("design_rank"),
                                     F.first("r2").alias("r2"), F.first("adj_r2").alias("adj_r2"),
                                     F.first("mse").alias("mse"))
    parts.append(to_long(stats, ["pair"], ["n", "design_rank", "r2", "adj_r2", "mse"], "item_a", "value").select(
        "pair", F.lit("fit").alias("section"), "item_a", null_s.alias("item_b"), F.col("value").cast("double"),
        null_i.alias("rank")))
    rows = table.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    skipped = rows.where(F.col("n") < 10).select(
        "pair", F.lit("skipped").alias("section"), F.lit("too_few_rows").alias("item_a"), null_s.alias("item_b"),
        F.col("n").cast("double").alias("value"), null_i.alias("rank"))
    out = parts[0]
    uncovered = pair_coverage_frame(spark, data_dir, inputs).select(
        "pair", F.lit("skipped").alias("section"), F.col("issue").alias("item_a"), null_s.alias("item_b"),
        F.lit(0.0).alias("value"), null_i.alias("rank"))
    for p in [*parts[1:], skipped, uncovered]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- return models


def with_model_split(rows: DataFrame) -> DataFrame:
    """Split by time over each pair's quarters (first 80% train); a pair whose time split
    leaves no test quarter falls back to a seeded random 80/20 row split."""
    split = time_split_op(rows, KEYS, "period_index", 0.8)
    has_test = F.max(F.when(F.col("split") == "test", 1).otherwise(0)).over(Window.partitionBy(*KEYS))
    fallback = random_split_op(split, ["pair", "year", "quarter"], (0.8, 0.2), 42).select(
        "pair", "year", "quarter", F.col("split").alias("_random"))
    return (split.withColumn("_has_test", has_test).join(fallback, ["pair", "year", "quarter"], "inner")
            .withColumn("split", F.when(F.col("_has_test") == 1, F.col("split")).otherwise(F.col("_random")))
            .drop("_has_test", "_random"))


def model_rows_frame(spark: SparkSession, data_dir: str, split_first: bool = True) -> DataFrame:
    """Quarterly lag features with the base and quote indicators and a ``split`` column.

    With ``split_first`` the quarters are split by time before incomplete rows are dropped,
    so the training quarters are the first 80% of all the pair's quarters. Otherwise
    incomplete rows are dropped first and the complete rows split (``with_model_split``),
    which keeps test rows for pairs whose late quarters lack some input.
    """
    lags = quarterly_lag_frame(quarterly_rates_of(spark, data_dir))
    context = join_base_quote_frame(spark, data_dir).drop("avg_change")
    rows = lags.join(context, ["pair", "year", "quarter"], "inner")
    needed = [*MODEL_FEATURES, MODEL_LABEL]
    if split_first:
        rows = drop_null_rows(time_split_op(rows, KEYS, "period_index", 0.8), needed)
    else:
        rows = with_model_split(drop_null_rows(rows, needed))
    ensure_checkpoint_dir(spark)
    return rows.checkpoint(eager=True)


def fit_lasso_frame(rows: DataFrame, reg: float = 0.1) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    return fit_penalised(train, KEYS, PERIOD, MODEL_FEATURES, MODEL_LABEL, kind="lasso", reg=reg)


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, lasso of the quarterly mean return on lags and base/quote indicators (training rows)."""
    return fit_lasso_frame(model_rows_frame(spark, data_dir)).select(
        "pair", "feature", "coefficient", "r2_train", "rmse_train")


def _forests(rows: DataFrame):
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return fit_forests(train, test, KEYS, MODEL_FEATURES, MODEL_LABEL, num_trees=100, max_depth=5, seed=42)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, a 100-tree depth-5 forest fitted on training quarters, predicting test quarters."""
    preds, _ = _forests(model_rows_frame(spark, data_dir, split_first=False))
    return preds.select("pair", "year", "quarter", "period_label", F.col(MODEL_LABEL).alias("label"), "prediction")


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair, each model input's forest importance, largest first."""
    _, imp = _forests(model_rows_frame(spark, data_dir, split_first=False))
    return top_k_op(imp, KEYS, [F.col("importance").desc(), F.col("feature").asc()], len(MODEL_FEATURES)) \
        .select("pair", F.col("rank").cast("int"), "feature", "importance")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: training and test row counts, lasso R2 and RMSE on training rows, and the
    forest's R2 and RMSE on test rows."""
    rows = model_rows_frame(spark, data_dir, split_first=False)
    counts = rows.groupBy("pair").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    lasso = fit_lasso_frame(rows).groupBy("pair").agg(
        F.first("r2_train").alias("lasso_r2"), F.first("rmse_train").alias("lasso_rmse"))
    preds, _ = _forests(rows)
    forest = metrics_op(preds, KEYS, MODEL_LABEL, "prediction", len(MODEL_FEATURES)).select(
        "pair", F.col("r2").alias("forest_r2"), F.col("rmse").alias("forest_rmse"))
    out = counts.join(lasso, "pair", "left").join(forest, "pair", "left")
    return out.select("pair", "n_train", "n_test", F.lit(len(MODEL_FEATURES)).alias("n_features"),
                      "lasso_r2", "lasso_rmse", "forest_r2", "forest_rmse")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _feature_ctes_sql() -> str:
    filled = ",\n    ".join(f"coalesce(last_value({c} IGNORE NULLS) OVER w, 0) AS {c}" for c in INDICATORS)
    roles = ",\n         ".join(f"{role[0]}.{c} AS {role}_{c}" for role in ROLES for c in INDICATORS)
    return "WITH " + BAR_CTES_SQL + "," + OBSERVATION_CTES_SQL + f""",
pairs AS (
  SELECT pair, substr(pair, 1, 3) AS base, substr(pair, 4, 3) AS quote
  FROM (SELECT DISTINCT pair FROM quarterly_rates)
  WHERE regexp_full_match(pair, '[A-Z]{{6}}') AND ((substr(pair, 1, 3) = 'USD') <> (substr(pair, 4, 3) = 'USD'))),
pair_regions AS (
  SELECT p.pair, (SELECT region FROM currency_regions WHERE ccy_code = 'USD') AS anchor_region,
         c.region AS partner_region
  FROM pairs p JOIN currency_regions c ON c.ccy_code = CASE WHEN p.base = 'USD' THEN p.quote ELSE p.base END),
filled AS (
  SELECT region, year, quarter,
    {filled}
  FROM region_panel
  WINDOW w AS (PARTITION BY region, year ORDER BY quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pair_features AS (
  SELECT q.pair, q.year, q.quarter, q.avg_close AS rate,
         {roles}
  FROM quarterly_rates q JOIN pair_regions g USING (pair)
  JOIN filled a ON a.region = g.anchor_region AND a.year = q.year AND a.quarter = q.quarter
  JOIN filled p ON p.region = g.partner_region AND p.year = q.year AND p.quarter = q.quarter),
feature_long AS (
  SELECT pair, year, quarter, rate, feature, value FROM pair_features
  UNPIVOT (value FOR feature IN ({", ".join(FEATURES)})))"""


FEATURE_CTES_SQL = _feature_ctes_sql()

PAIR_FEATURE_TABLE_SQL = FEATURE_CTES_SQL + "\nSELECT * FROM pair_features"

CORR_FEATURES_SQL = FEATURE_CTES_SQL + r"""
SELECT a.pair, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN greatest(-1.0, least(1.0, regr_sxy(b.value, a.value)
                                            / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)))) END AS corr
FROM feature_long a JOIN feature_long b ON a.pair = b.pair AND a.year = b.year AND a.quarter = b.quarter
WHERE a.feature <> b.feature
GROUP BY ALL"""

CORR_WITH_TARGET_SQL = FEATURE_CTES_SQL + r"""
SELECT pair, feature, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(value) < max(value) AND min(rate) < max(rate)
            THEN greatest(-1.0, least(1.0, regr_sxy(rate, value) / sqrt(regr_sxx(rate, value) * regr_syy(rate, value))))
       END AS corr
FROM feature_long GROUP BY ALL"""

PAIR_DRIVER_SCREEN_SQL = "SELECT pair, CAST(rank AS INTEGER) AS rank, feature, corr FROM (\n" \
    "  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY abs(corr) DESC, feature) AS rank\n" \
    "  FROM (" + CORR_WITH_TARGET_SQL.replace("\n", "\n  ") + ") WHERE corr IS NOT NULL)\nWHERE rank <= 5"

STANDARDIZE_SQL = FEATURE_CTES_SQL + r"""
SELECT pair, year, quarter, feature,
       CASE WHEN min(value) OVER g < max(value) OVER g AND stddev_pop(value) OVER g > 0
            THEN (value - avg(value) OVER g) / stddev_pop(value) OVER g ELSE 0.0 END AS z
FROM feature_long WINDOW g AS (PARTITION BY pair, feature)"""

JOIN_BASE_QUOTE_SQL = "WITH " + BAR_CTES_SQL + "," + OBSERVATION_CTES_SQL + r"""
SELECT q.pair, q.year, q.quarter, q.avg_change, b.region AS base_region, c.region AS quote_region,
       bp.interest_rate AS base_interest_rate, cp.interest_rate AS quote_interest_rate,
       bm.gdp AS base_gdp, cm.gdp AS quote_gdp, bm.cpi AS base_cpi, cm.cpi AS quote_cpi
FROM quarterly_rates q
LEFT JOIN currency_regions b ON b.ccy_code = substr(q.pair, 1, 3)
LEFT JOIN currency_regions c ON c.ccy_code = substr(q.pair, 4, 3)
LEFT JOIN policy_panel bp ON bp.region = b.region AND bp.year = q.year AND bp.quarter = q.quarter
LEFT JOIN macro_panel bm ON bm.region = b.region AND bm.year = q.year AND bm.quarter = q.quarter
LEFT JOIN policy_panel cp ON cp.region = c.region AND cp.year = q.year AND cp.quarter = q.quarter
LEFT JOIN macro_panel cm ON cm.region = c.region AND cm.year = q.year AND cm.quarter = q.quarter"""

JOIN_PERIOD_CONTEXT_SQL = "WITH " + BAR_CTES_SQL + "," + OBSERVATION_CTES_SQL + f"""
SELECT q.pair, q.year, q.quarter, q.avg_close, p.region AS policy_region, p.interest_rate, p.foreign_reserves,
       m.region AS macro_region, {", ".join("m." + c for c in MACRO_INDICATORS.values())}
FROM quarterly_rates q
LEFT JOIN policy_panel p ON p.year = q.year AND p.quarter = q.quarter
LEFT JOIN macro_panel m ON m.year = q.year AND m.quarter = q.quarter"""

SELECT_FEATURE_COLUMNS_SQL = "SELECT CAST(position AS INTEGER) AS position, feature FROM (VALUES " + \
    ", ".join(f"({i + 1}, '{f}')" for i, f in enumerate(FEATURES)) + ") AS t(position, feature)"

QUARTERLY_RATE_SPREAD_SQL = "SELECT pair, year, quarter, avg_change, base_interest_rate, quote_interest_rate, " \
    "base_interest_rate - quote_interest_rate AS rate_spread FROM (\n" + JOIN_BASE_QUOTE_SQL + "\n)"
