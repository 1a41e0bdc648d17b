"""Conversion modelling: what makes a booking attempt complete?

Distinct bookings are split into training and test sets by outcome class,
training rows are dealt into outcome-balanced folds, and three feature
recipes feed logistic models and random forests. The jobs report fitted
coefficients, cross-validated sensitivity, specificity and AUC per fold,
tuning sweeps, impurity importances and a side-by-side ranking of drivers.

The event class for sensitivity is 0 (not completed), and a booking is
predicted complete when its probability is at least 0.5.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.numeric import log_offset
from contrail.operators import glm
from contrail.operators.binned_forest import BinnedForest, BinnedForestModel
from contrail.operators.crossval import Candidate, CrossValidation, cross_validate
from contrail.operators.metrics import confusion_metrics, exact_auc, metrics_long, summarize
from contrail.operators.recipe import Recipe, complete_rows, encode, fit_recipe, level_table
from contrail.operators.resample import stratified_folds as deal_folds
from contrail.operators.resample import stratified_split as split_rows

from contrail.sources import snapshots, tables

ID = "booking_id"
OUTCOME = "booking_complete"
SPLIT_SEED = 122
FOLD_SEED = 125
FOLDS = 10
TRAIN_SHARE = 0.75
LOGGED = ("length_of_stay", "purchase_lead")
WHOLE_NUMBERS_AS_DOUBLE = ("purchase_lead", "length_of_stay")

BASIC = Recipe(OUTCOME, (ID, "route", "booking_origin"), double_columns=WHOLE_NUMBERS_AS_DOUBLE)
LOG = Recipe(OUTCOME, (ID, "route", "booking_origin"), log_columns=LOGGED, log_offset=0.5,
             double_columns=WHOLE_NUMBERS_AS_DOUBLE)
TRIMMED = Recipe(OUTCOME, (ID, "route", "booking_origin", "flight_day", "flight_hour",
                           "num_passengers"),
                 log_columns=LOGGED, log_offset=0.5, drop_features=("trip_type_OneWay",),
                 double_columns=WHOLE_NUMBERS_AS_DOUBLE)
RECIPES = {"basic": BASIC, "log": LOG, "trimmed": TRIMMED}

# Forest settings: defaults under cross-validation, and the final fit.
FOREST_TREES = 500
FOREST_MIN_NODE = 10
FOREST_SEED = 123
FINAL_FOREST_TREES = 1000
FINAL_FOREST_SEED = 209
TUNED_FOREST_TREES = 1000
TUNED_FOREST_SEED = 114

ELASTIC_NET_PENALTIES = (1e-10, 1e-5, 1.0)
ELASTIC_NET_MIXTURES = (0.0, 0.5, 1.0)
FOREST_MIN_N = (2, 21, 40)
PARALLEL_FITS = 8


# ---------------------------------------------------------------- data preparation

def distinct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with exact repeated rows collapsed (one row per booking id)."""
    return tables.bookings(spark, data_dir).dropDuplicates()


def split_bookings(bookings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return split_rows(bookings, OUTCOME, ID, seed, TRAIN_SHARE)


def training_rows(bookings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return split_bookings(bookings, seed).where(F.col("split") == "train").drop("split")


def saved_training_rows(bookings: DataFrame) -> DataFrame:
    """The training rows, written once. Splitting reads the bookings twice, so their repeated rows are collapsed before."""
    return snapshots.saved(training_rows(snapshots.saved(bookings)))


def training_folds(bookings: DataFrame, split_seed: int = SPLIT_SEED, fold_seed: int = FOLD_SEED,
                   folds: int = FOLDS) -> DataFrame:
    return deal_folds(training_rows(bookings, split_seed), OUTCOME, ID, fold_seed, folds)


def encoded_training(bookings: DataFrame, recipe: Recipe) -> tuple[DataFrame, list[str]]:
    train = saved_training_rows(bookings)
    fitted = fit_recipe(train, recipe)
    return encode(train, fitted, keep=(ID,)), fitted.features


# ---------------------------------------------------------------- estimators

def logistic() -> LogisticRegression:
    # without a penalty, standardising only improves conditioning; the fit is the same
    return LogisticRegression(regParam=0.0, maxIter=200, tol=1e-9, standardization=True)


def _logistic_candidate(run: str, recipe: Recipe) -> Candidate:
    return Candidate(run, "default", recipe, logistic=(0.0, 0.0))


def default_forest(feats: list[str], trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> BinnedForest:
    return BinnedForest(trees, max(1, math.isqrt(len(feats))), FOREST_MIN_NODE, seed)


def _default_forest_candidate() -> Candidate:
    return Candidate("forest_default", "default", TRIMMED, forest=lambda feats: (default_forest(feats), []))


UNTUNED_RUNS = {
    "logistic_basic": lambda: _logistic_candidate("logistic_basic", BASIC),
    "logistic_log": lambda: _logistic_candidate("logistic_log", LOG),
    "logistic_trimmed": lambda: _logistic_candidate("logistic_trimmed", TRIMMED),
    "forest_default": _default_forest_candidate,
}


def elastic_net_candidates() -> list[Candidate]:
    out = []
    for pen in ELASTIC_NET_PENALTIES:
        for mix in ELASTIC_NET_MIXTURES:
            out.append(Candidate("elastic_net", f"mixture={mix!r},penalty={pen!r}", TRIMMED,
                                 params={"penalty": pen, "mixture": mix}, logistic=(pen, mix)))
    return out


def ridge_penalties() -> list[float]:
    return [-1.0 + 3.0 * i / 7.0 for i in range(8)]


def ridge_candidates() -> list[Candidate]:
    out = []
    for pen in ridge_penalties():
        invalid = None if pen >= 0 else f"invalid penalty {pen!r}: must be non-negative"
        out.append(Candidate("ridge", f"penalty={pen!r}", TRIMMED,
                             params={"penalty": pen}, invalid=invalid, logistic=(pen, 0.0)))
    return out


def mtry_grid(n_columns: int, levels: int = 3) -> list[int]:
    """Whole numbers evenly spaced from 1 to ``n_columns``, halves rounded to even."""
    if levels == 1:
        return [1]
    return [int(round(1 + (n_columns - 1) * i / (levels - 1))) for i in range(levels)]


def forest_candidates(n_columns: int, n_predictors: int) -> list[Candidate]:
    """The forest grid, one fit for each number of predictors that a split can draw.

    ``mtry`` values above ``n_predictors`` are clamped to it and share its fit.
    Trees are grown down to single rows and cut back for each ``min_n``.
    """
    fits: dict[int, list[int]] = {}
    for mtry in mtry_grid(n_columns):
        fits.setdefault(min(mtry, n_predictors), []).append(mtry)
    return [_forest_candidate(use, asked) for use, asked in fits.items()]


def _forest_candidate(use: int, asked: list[int]) -> Candidate:
    names = {(n, m): f"min_n={n},mtry={m}" for n in FOREST_MIN_N for m in asked}

    def make(feats):
        drawn = min(use, len(feats))
        warnings = [(name, f"mtry {m} exceeds the {len(feats)} predictors; clamped to {drawn}")
                    for (_, m), name in names.items() if m > len(feats)]
        return BinnedForest(TUNED_FOREST_TREES, drawn, 1, TUNED_FOREST_SEED), warnings

    return Candidate("forest", f"mtry={use}", TRIMMED, names=tuple(names.values()), forest=make,
                     smallest={name: n for (n, _), name in names.items()})


def tuned_forests(spark: SparkSession, data_dir: str) -> list[Candidate]:
    """``forest_candidates`` for the columns and category levels of the bookings."""
    bookings = distinct_bookings(spark, data_dir)
    return forest_candidates(raw_column_count(bookings), len(fit_recipe(training_rows(bookings), TRIMMED).features))


def raw_column_count(bookings: DataFrame) -> int:
    return len([c for c in bookings.columns if c != ID])


def run_cv(spark: SparkSession, data_dir: str, candidates: list[Candidate],
           name: str) -> CrossValidation:
    folds = deal_folds(saved_training_rows(distinct_bookings(spark, data_dir)), OUTCOME, ID, FOLD_SEED, FOLDS)
    return cross_validate(folds, candidates, ID, OUTCOME, "fold", FOLDS, PARALLEL_FITS, name)


def _per_fold(cv: CrossValidation, run: str) -> DataFrame:
    return (cv.per_fold(OUTCOME).where(F.col("run") == run)
              .select("fold", "n_rows", "sensitivity", "specificity", "roc_auc"))


def _tuning_summary(cv: CrossValidation, params: list[str]) -> DataFrame:
    per_fold = cv.per_fold(OUTCOME)
    summ = summarize(metrics_long(per_fold, ["candidate"]), ["candidate", "metric"])
    return summ.select(*[F.regexp_extract("candidate", fr"(?:^|,){p}=([^,]+)", 1).alias(p)
                         for p in params], "metric", "n", "mean", "std_err")


# ---------------------------------------------------------------- jobs: resampling and features

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three quarters of each outcome class train, reproducibly (seed 122)."""
    return split_bookings(distinct_bookings(spark, data_dir)).select(ID, OUTCOME, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten outcome-balanced folds of the training bookings (seed 125)."""
    return training_folds(distinct_bookings(spark, data_dir)).select(ID, OUTCOME, "fold")


def _features(spark: SparkSession, data_dir: str, recipe: Recipe) -> DataFrame:
    enc, _ = encoded_training(distinct_bookings(spark, data_dir), recipe)
    return enc


def booking_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training bookings encoded by the basic recipe."""
    return _features(spark, data_dir, BASIC)


def booking_features_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training bookings encoded by the basic recipe with log stay and lead time."""
    return _features(spark, data_dir, LOG)


def booking_features_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training bookings encoded by the trimmed recipe."""
    return _features(spark, data_dir, TRIMMED)


def dummy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels learned from training bookings and their indicator columns."""
    train = training_rows(distinct_bookings(spark, data_dir))
    return level_table(fit_recipe(train, BASIC), train)


# ---------------------------------------------------------------- jobs: logistic models

def _coefficients(spark: SparkSession, data_dir: str, recipe: Recipe) -> DataFrame:
    enc, feats = encoded_training(distinct_bookings(spark, data_dir), recipe)
    return glm.coefficient_table(complete_rows(enc, feats), OUTCOME, feats)


def logistic_coefficients_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic coefficients on the basic recipe."""
    return _coefficients(spark, data_dir, BASIC)


def logistic_coefficients_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic coefficients on the log recipe."""
    return _coefficients(spark, data_dir, LOG)


def logistic_coefficients_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final unpenalised logistic model's coefficients (trimmed recipe)."""
    return _coefficients(spark, data_dir, TRIMMED)


def insignificant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of the basic and log fits with p above 0.05, smallest p first."""
    parts = [_coefficients(spark, data_dir, RECIPES[r]).withColumn("recipe", F.lit(r))
             for r in ("basic", "log")]
    rows = parts[0].unionByName(parts[1]).where(F.col("p_value") > 0.05)
    w = Window.partitionBy("recipe").orderBy("p_value", "term")
    return rows.select("recipe", "term", "estimate", "p_value",
                       F.row_number().over(w).cast("int").alias("rank"))


def ranking_from_coefficients(coefs: DataFrame) -> DataFrame:
    rows = coefs.where(F.col("term") != glm.INTERCEPT)
    w = Window.orderBy(F.desc_nulls_last("magnitude"), "term")
    return (rows.withColumn("magnitude", F.abs("estimate"))
                .withColumn("positive", F.col("estimate") > 0)
                .select("term", "estimate", "magnitude", "positive",
                        F.row_number().over(w).cast("int").alias("rank")))


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of completion ranked by the size of their final logistic coefficient."""
    return ranking_from_coefficients(logistic_coefficients_trimmed(spark, data_dir))


# ---------------------------------------------------------------- jobs: cross-validation

def _cv_one(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    return _per_fold(run_cv(spark, data_dir, [UNTUNED_RUNS[run]()], run), run)


def cv_logistic_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold metrics of the basic-recipe logistic model."""
    return _cv_one(spark, data_dir, "logistic_basic")


def cv_logistic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold metrics of the log-recipe logistic model."""
    return _cv_one(spark, data_dir, "logistic_log")


def cv_logistic_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold metrics of the trimmed-recipe logistic model."""
    return _cv_one(spark, data_dir, "logistic_trimmed")


def cv_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold metrics of a default probability forest on the trimmed recipe."""
    return _cv_one(spark, data_dir, "forest_default")


def _untuned(spark: SparkSession, data_dir: str) -> CrossValidation:
    return run_cv(spark, data_dir, [make() for make in UNTUNED_RUNS.values()], "untuned")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training booking's held-out probability and class, per configuration."""
    cv = _untuned(spark, data_dir)
    return cv.predictions.select(F.col("run").alias("config"), ID, "fold", OUTCOME, "p_complete",
                                 "predicted")


def cv_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, fold count and standard error of each metric per configuration."""
    per_fold = _untuned(spark, data_dir).per_fold(OUTCOME)
    summ = summarize(metrics_long(per_fold, ["run"]), ["run", "metric"])
    return summ.select(F.col("run").alias("config"), "metric", "n", "mean", "std_err")


# ---------------------------------------------------------------- jobs: tuning

def tune_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated penalty by mixture grid of penalised logistic models."""
    cv = run_cv(spark, data_dir, elastic_net_candidates(), "elastic_net")
    out = _tuning_summary(cv, ["penalty", "mixture"])
    return out.select(F.col("penalty").cast("double"), F.col("mixture").cast("double"),
                      "metric", "n", "mean", "std_err")


def tune_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated squared-penalty sweep; negative penalties become notes."""
    cv = run_cv(spark, data_dir, ridge_candidates(), "ridge")
    out = _tuning_summary(cv, ["penalty"])
    return out.select(F.col("penalty").cast("double"), "metric", "n", "mean", "std_err")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated 1000-tree forests over minimum node size and mtry."""
    cv = run_cv(spark, data_dir, tuned_forests(spark, data_dir), "forest")
    out = _tuning_summary(cv, ["min_n", "mtry"])
    return out.select(F.col("min_n").cast("int"), F.col("mtry").cast("int"), "metric", "n",
                      "mean", "std_err")


def _all_tuning(spark: SparkSession, data_dir: str) -> CrossValidation:
    cands = elastic_net_candidates() + ridge_candidates() + tuned_forests(spark, data_dir)
    return run_cv(spark, data_dir, cands, "tuning")


def tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean metric against each tuning parameter's value, for every tuning run."""
    cv = _all_tuning(spark, data_dir)
    summ = summarize(metrics_long(cv.per_fold(OUTCOME), ["run", "candidate"]),
                     ["run", "candidate", "metric"])
    params = summ.select("*", F.explode(F.split("candidate", ",")).alias("_kv"))
    return params.select("run", "candidate",
                         F.split("_kv", "=").getItem(0).alias("parameter"),
                         F.split("_kv", "=").getItem(1).cast("double").alias("value"),
                         "metric", "mean")


def tuning_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct warnings and errors raised by every cross-validation and tuning fit."""
    cands = ([make() for make in UNTUNED_RUNS.values()] + elastic_net_candidates()
             + ridge_candidates() + tuned_forests(spark, data_dir))
    return run_cv(spark, data_dir, cands, "notes").notes.distinct()


# ---------------------------------------------------------------- jobs: final models

def final_forest(train_enc: DataFrame, feats: list[str]) -> BinnedForestModel:
    """The forest of the final model, fitted on all encoded training rows without gaps."""
    data = VectorAssembler(inputCols=feats, outputCol="_features").transform(
        complete_rows(train_enc, feats)).withColumn("_label", F.col(OUTCOME).cast("double"))
    est = default_forest(feats, FINAL_FOREST_TREES, FINAL_FOREST_SEED)
    return est.setFeaturesCol("_features").setLabelCol("_label").fit(data)


def importance_table(model, feats: list[str], spark: SparkSession) -> DataFrame:
    imp = model.featureImportances.toArray()
    rows = sorted(((f, float(imp[i])) for i, f in enumerate(feats)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "predictor string, importance double, rank int")


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each predictor in the final 1000-tree forest."""
    enc, feats = encoded_training(distinct_bookings(spark, data_dir), TRIMMED)
    return importance_table(final_forest(enc, feats), feats, spark)


def driver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic and forest rankings of the drivers side by side, saved with the models."""
    enc, feats = encoded_training(distinct_bookings(spark, data_dir), TRIMMED)
    rows = complete_rows(enc, feats).persist()
    coefs = glm.coefficient_table(rows, OUTCOME, feats)
    glm_model, _, _ = glm.fit_logistic(rows, OUTCOME, feats)
    forest_model = final_forest(enc, feats)
    imp = importance_table(forest_model, feats, spark)
    ranking = ranking_from_coefficients(coefs)
    out = (ranking.select(F.col("term").alias("predictor"), F.col("rank").alias("logistic_rank"),
                          "estimate", "positive")
           .join(imp.select("predictor", F.col("rank").alias("forest_rank"), "importance"),
                 "predictor", "full")
           .withColumn("rank_gap", (F.col("logistic_rank") - F.col("forest_rank")).cast("int"))
           .select("predictor", "logistic_rank", "estimate", "positive", "forest_rank",
                   "importance", "rank_gap"))
    base = snapshots.dataset_table(spark, data_dir, "drivers")
    number = (snapshots.versions(spark, f"{base}/fits", committed=False) or [0])[-1] + 1
    path = snapshots.version_path(f"{base}/fits", number)
    glm_model.write().save(f"{path}/logistic")
    forest_model.save(f"{path}/forest")
    snapshots.write_next(coefs, base + "/coefficients", 1)
    snapshots.write_next(imp, base + "/importance", 1)
    result = snapshots.write_next(out, base + "/comparison", 1)
    rows.unpersist()
    return result


# ---------------------------------------------------------------- jobs: metrics of fixed scores

def fixed_scores(bookings: DataFrame) -> DataFrame:
    """Probability scores from a fixed formula, for checking metrics without a model."""
    z = (F.lit(-1.5) + F.when(F.col("trip_type") == "RoundTrip", 0.9).otherwise(0.0)
         - F.when(F.col("sales_channel") == "Mobile", 0.6).otherwise(0.0)
         - F.lit(0.28) * log_offset("length_of_stay", 0.5)
         + F.lit(0.4) * F.col("wants_extra_baggage"))
    return (bookings.where(F.col("length_of_stay") >= 0)
                    .withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-z))))


def _with_all_group(scored: DataFrame) -> DataFrame:
    return scored.select("*", F.explode(F.array(F.col("sales_channel"), F.lit("all"))).alias("group"))


def sensitivity_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, sensitivity and specificity at 0.5, overall and per channel."""
    scored = _with_all_group(fixed_scores(distinct_bookings(spark, data_dir)))
    scored = scored.withColumn("predicted", F.when(F.col("p") >= 0.5, 1).when(F.col("p") < 0.5, 0))
    return confusion_metrics(scored, ["group"], OUTCOME, "predicted").select(
        "group", "tn", "fp", "fn", "tp", "sensitivity", "specificity")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the fixed scores, overall and per channel."""
    scored = _with_all_group(fixed_scores(distinct_bookings(spark, data_dir)))
    return exact_auc(scored, ["group"], OUTCOME, "p")


def regular_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three tuning grids as (grid, candidate, parameter, value) rows."""
    n_cols = raw_column_count(tables.bookings(spark, data_dir))
    rows = []
    i = 0
    for pen in ELASTIC_NET_PENALTIES:
        for mix in ELASTIC_NET_MIXTURES:
            i += 1
            rows += [("elastic_net", i, "penalty", pen), ("elastic_net", i, "mixture", mix)]
    for i, pen in enumerate(ridge_penalties(), start=1):
        rows += [("ridge", i, "penalty", pen), ("ridge", i, "mixture", 0.0)]
    i = 0
    for min_n in FOREST_MIN_N:
        for mtry in mtry_grid(n_cols):
            i += 1
            rows += [("forest", i, "min_n", float(min_n)), ("forest", i, "mtry", float(mtry))]
    return spark.createDataFrame(rows, "grid string, candidate int, parameter string, value double")


