"""Model jobs: cross-fitted classifiers, holdout submissions, ablations.

Every job builds its feature matrix from the source tables, cross-fits or
holdout-fits a learner on Spark, writes its side outputs (out-of-fold scores,
fold and pooled AUC, feature importance, predictions as ``SK_ID_CURR,TARGET``)
under a fresh folder of the shared working folder, and returns one row per
applicant with ``SCORE`` (or the submission itself).

Boosting adds trees until the validation AUC has not improved for the preset's
patience; ``rounds`` lowers the preset's limit of 5000.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.boosting import PRESETS, BoostedTrees, SampledAdaBoost
from riskloom.models.crossfit import FitResult, cross_fit, feature_columns, holdout_fit, refit_all, side_by_side
from riskloom.models.learners import (
    DecisionTree,
    ExtraTrees,
    Logistic,
    RandomForest,
)
from riskloom.models.network import NeuralNet
from riskloom.operators.folds import assign_folds
from riskloom.plans import application as appf
from riskloom.plans import matrix as mx
from riskloom.session import job_dir, shared_dir, stored
from riskloom.sources.outputs import append_results, write_predictions

KEY = "SK_ID_CURR"
# Presets that take every labelled row at any size. Their heavy leaves keep trees shallow, so executors can grow large fits together.
EVERY_ROW = ("standard", "pro", "seed_average", "v2")
SEEDS = (42, 2023, 1024, 555, 999)  # seeds of the seed-averaged boosting


def folds_for(matrix: DataFrame, k: int = 5, seed: int = 42, stratified: bool = True) -> DataFrame:
    lab = matrix.where(F.col("TARGET").isNotNull()).select(KEY, "TARGET")
    return assign_folds(lab, KEY, k, seed, stratify="TARGET" if stratified else None)


def auc_table(spark: SparkSession, res: FitResult) -> DataFrame:
    """FOLD and AUC: each fold, then ``mean`` and ``std`` (population) over the folds, and ``pooled``."""
    folds = res.fold_auc.select(F.col("FOLD").cast("string").alias("FOLD"), "AUC")
    over = folds.agg(F.avg("AUC").alias("mean"), F.stddev_pop("AUC").alias("std")).unpivot([], ["mean", "std"], "FOLD", "AUC")
    pooled = spark.createDataFrame([("pooled", res.pooled_auc)], "FOLD string, AUC double")
    return folds.unionByName(over).unionByName(pooled)


def write_fit(spark: SparkSession, name: str, res: FitResult) -> str:
    """Store OOF scores, the AUC of each fold, their mean and deviation, the pooled AUC, importances and test predictions."""
    path = job_dir(spark, name)
    res.oof.write.mode("overwrite").parquet(f"{path}/oof")
    aucs = auc_table(spark, res)
    aucs.write.mode("overwrite").parquet(f"{path}/auc")
    if res.importance is not None:
        res.importance.write.mode("overwrite").parquet(f"{path}/importance")
    write_predictions(res.test, f"{path}/predictions", score="SCORE")
    return path


def _compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.unique_clean_names(mx.compact_matrix(mx.load_tables(spark, data_dir, mx.LEAN_TABLES)))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.unique_clean_names(mx.wide_matrix(mx.load_tables(spark, data_dir, mx.WIDE_TABLES)))


def _advanced(spark: SparkSession, data_dir: str, history: bool = True) -> DataFrame:
    return mx.unique_clean_names(mx.advanced_matrix(mx.load_tables(spark, data_dir, mx.BASIC_TABLES), history))


def _basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.unique_clean_names(mx.basic_matrix(mx.load_tables(spark, data_dir, mx.BASIC_TABLES)))


def with_interactions(compact: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    app = mx.load_tables(spark, data_dir, ["application"])["application"]
    inter = appf.score_interaction_features(app)
    return compact.join(inter, KEY, "left")


def polynomial_augment(app: DataFrame):
    """Fold hook: polynomial terms whose gap fills are medians of the fold's training rows."""

    def fit(train: DataFrame):
        fit_rows = app.join(train.select(KEY), KEY, "left_semi")
        terms = appf.polynomial_features(app, fit_rows=fit_rows)

        def add(df: DataFrame) -> DataFrame:
            return df.join(terms, KEY, "left")

        return add

    return fit


def run_cv(spark, name, matrix, learner, k=5, seed=42, stratified=True, augment=None) -> DataFrame:
    res = cross_fit(matrix, learner, folds_for(matrix, k, seed, stratified), augment=augment)
    write_fit(spark, name, res)
    return res.scores()


def _boost(preset: str, rounds: int | None, seed: int | None = None) -> BoostedTrees:
    p = PRESETS[preset]
    if rounds is not None:
        p = replace(p, rounds=rounds)
    if seed is not None:
        p = replace(p, seed=seed)
    return BoostedTrees(p, every_row=preset in EVERY_ROW)


# ---------------------------------------------------------------- cross-fitted models


def boosted_trees_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Boosted trees on the compact matrix, five plain folds."""
    return run_cv(spark, "boosted_trees_cv", _compact(spark, data_dir), _boost("standard", rounds), stratified=False)


def boosted_trees_pro_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Boosted trees on the compact matrix plus score interactions, five stratified folds."""
    m = with_interactions(_compact(spark, data_dir), spark, data_dir)
    return run_cv(spark, "boosted_trees_pro_cv", m, _boost("pro", rounds))


def boosted_trees_ultra_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Boosted trees on the compact matrix plus polynomial terms fitted per fold."""
    app = mx.load_tables(spark, data_dir, ["application"])["application"]
    return run_cv(
        spark, "boosted_trees_ultra_cv", _compact(spark, data_dir), _boost("ultra", rounds),
        augment=polynomial_augment(app),
    )


def boosted_trees_v2_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Boosted trees on the wide matrix, five stratified folds drawn with seed 1001."""
    return run_cv(spark, "boosted_trees_v2_cv", _wide(spark, data_dir), _boost("v2", rounds), seed=1001)


def boosted_trees_depthwise_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Depth-6 boosted trees on the compact matrix, five plain folds."""
    return run_cv(
        spark, "boosted_trees_depthwise_cv", _compact(spark, data_dir), _boost("depthwise", rounds), stratified=False
    )


def random_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 trees on the median-filled compact matrix."""
    return run_cv(spark, "random_forest_cv", _compact(spark, data_dir), RandomForest(), stratified=False)


def extra_trees_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 extremely randomised trees (random thresholds, no bootstrap) on the median-filled compact matrix."""
    return run_cv(spark, "extra_trees_cv", _compact(spark, data_dir), ExtraTrees(), stratified=False)


def decision_tree_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-8 decision tree on the median-filled compact matrix."""
    return run_cv(spark, "decision_tree_cv", _compact(spark, data_dir), DecisionTree(), stratified=False)


def adaboost_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete AdaBoost of 50 stumps at rate 0.1 on the median-filled compact matrix."""
    return run_cv(spark, "adaboost_cv", _compact(spark, data_dir), SampledAdaBoost(), stratified=False)


def logistic_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 0.001) on the median-filled, standardised compact matrix."""
    return run_cv(spark, "logistic_regression_cv", _compact(spark, data_dir), Logistic(), stratified=False)


def mlp_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural network (100 and 50 hidden units) on the mean-filled, min-max-scaled wide matrix."""
    return run_cv(spark, "mlp_cv", _wide(spark, data_dir), NeuralNet())


def seed_average_cv(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """The pro boosting cross-fitted under five seeds, each with its own folds; scores averaged."""
    m = stored(with_interactions(_compact(spark, data_dir), spark, data_dir), "seed_average_matrix")

    def scores_of(seed: int) -> DataFrame:
        res = cross_fit(m, _boost("seed_average", rounds, seed=seed), folds_for(m, 5, seed))
        write_fit(spark, f"seed_average_cv-{seed}", res)
        return res.scores()

    parts = side_by_side(spark, scores_of, SEEDS)
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy(KEY).agg(F.avg("SCORE").alias("SCORE"))


# ---------------------------------------------------------------- submissions and experiments


def advanced_cv_submission(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Advanced matrix: stratified 5-fold cross-fit, refit on all labelled rows, score the rest."""
    m = _advanced(spark, data_dir)
    learner = _boost("advanced", rounds)
    res = cross_fit(m, learner, folds_for(m))
    path = write_fit(spark, "advanced_cv_submission", res)
    final_rounds = max(1, round(sum(res.rounds) / len(res.rounds))) if res.rounds else learner.preset.rounds
    refit = BoostedTrees(replace(learner.preset, rounds=final_rounds))
    scored = refit_all(m, refit).select(KEY, F.col("SCORE").alias("TARGET"))
    write_predictions(scored, f"{path}/submission")
    return scored


def _holdout_submission(spark, name, matrix, learner, fraction) -> DataFrame:
    res = holdout_fit(matrix, learner, fraction)
    path = job_dir(spark, name)
    spark.createDataFrame([(res.holdout_auc,)], "HOLDOUT_AUC double").write.parquet(f"{path}/holdout_auc")
    if res.importance is not None:
        res.importance.write.parquet(f"{path}/importance")
    out = res.test.select(KEY, F.col("SCORE").alias("TARGET"))
    write_predictions(out, f"{path}/submission")
    return out


def baseline_holdout_submission(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Basic matrix: stratified 20% holdout, boosted trees stopped on holdout AUC."""
    return _holdout_submission(spark, "baseline_holdout_submission", _basic(spark, data_dir),
                               _boost("baseline", rounds), 0.2)


def quick_holdout_submission(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Advanced matrix: stratified 15% holdout, no refit."""
    return _holdout_submission(spark, "quick_holdout_submission", _advanced(spark, data_dir),
                               _boost("advanced", rounds), 0.15)


def ablation_experiments(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Pooled OOF AUC of the advanced model, without external scores, and without history."""
    full = _advanced(spark, data_dir)
    folds = folds_for(full, k=3, seed=42)
    learner = _boost("advanced", rounds)
    feats = feature_columns(full)
    runs = [
        ("Full_Model", full, feats),
        ("No_Ext_Source", full, [c for c in feats if "EXT_SOURCE" not in c]),
    ]
    app_only = _advanced(spark, data_dir, history=False)
    runs.append(("No_Aggregations", app_only, feature_columns(app_only)))

    def pooled(run) -> tuple[str, float | None]:
        name, m, f = run
        auc = cross_fit(m, learner, folds, features=f).pooled_auc
        return name, None if auc is None else round(auc, 6)

    rows = side_by_side(spark, pooled, runs)
    out = spark.createDataFrame(rows, "Experiment string, AUC double")
    append_results(spark, f"{shared_dir(spark)}/experiment_log", out)  # one log for all runs
    return out


def feature_importance(spark: SparkSession, data_dir: str, rounds: int | None = None, top: int | None = None):
    """Split-gain importance per feature averaged over the five fold models, ranked."""
    from pyspark.sql import Window

    m = _advanced(spark, data_dir)
    res = cross_fit(m, _boost("advanced", rounds), folds_for(m))
    mean = res.importance.groupBy("FEATURE").agg(F.avg("IMPORTANCE").alias("IMPORTANCE"))
    # One row per feature: ranking this small table needs no partitioning.
    w = Window.orderBy(F.col("IMPORTANCE").desc(), F.col("FEATURE"))
    ranked = mean.withColumn("RANK", F.row_number().over(w))
    return ranked.where(F.col("RANK") <= top) if top else ranked


def boosted_trees_round_budget(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Validation AUC after every round of the leaf-wise and the depth-wise boosting, on the same five plain folds.

    Every fit runs until its preset's patience is over. ``BEST_AUC`` is the best so far.
    """
    m = stored(_compact(spark, data_dir), "round_budget_matrix")
    folds, rows = folds_for(m, stratified=False), []
    presets = {"leafwise": "standard", "depthwise": "depthwise"}
    fits = side_by_side(spark, lambda preset: cross_fit(m, _boost(preset, rounds), folds), list(presets.values()))
    for name, fit in zip(presets, fits):
        for fold, curve in fit.curves.items():
            best = None
            for r, auc in curve:
                best = auc if best is None else max(best, auc)
                rows.append((name, int(fold), int(r), auc, best))
    return spark.createDataFrame(rows, "MODEL string, FOLD int, ROUND int, VALID_AUC double, BEST_AUC double")


def early_stopping(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Validation AUC by boosting round on a stratified 20% holdout, and the chosen round."""
    m = _advanced(spark, data_dir)
    res = holdout_fit(m, _boost("advanced", rounds), 0.2)
    curve = getattr(res.model, "curve", [])
    best = res.model.rounds
    return spark.createDataFrame(
        [(int(r), a, int(r) == best) for r, a in curve], "ROUND int, VALID_AUC double, IS_BEST boolean"
    )
