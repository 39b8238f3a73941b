"""A second-level model that learns how to combine the scores of others.

The scores come from one prediction file per model. For each labelled applicant the
combined score is from a second-level model that did not train on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.crossfit import cross_fit
from riskloom.models.learners import Logistic
from riskloom.operators.folds import assign_folds
from riskloom.plans.scores import aligned
from riskloom.session import job_dir, stored
from riskloom.sources.outputs import load_predictions, write_predictions

KEY, LABEL = "SK_ID_CURR", "TARGET"
#: Scores are kept this far from 0 and 1, where their log-odds end.
MARGIN = 1e-6
#: Inverse strength of the penalty. Scores of good models are much alike, and a strong penalty keeps their weights so.
STRENGTH = 0.01


def level_one(scores: DataFrame, app: DataFrame) -> DataFrame:
    """SK_ID_CURR, TARGET and the log-odds of each model's score, for known applicants with any score.

    Repeated rows count once. An applicant with two different scores from a model has
    none from it. There is one column for each model with scores, M0, M1 and so on.
    """
    one = scores.where(F.col("SCORE").isNotNull() & F.col(KEY).isNotNull()).groupBy("MODEL", KEY).agg(
        F.min("SCORE").alias("SCORE"), F.max("SCORE").alias("_other")
    )
    one = stored(one.where(F.col("SCORE") == F.col("_other")).drop("_other"), "level_one")
    models = sorted(r.MODEL for r in one.select("MODEL").distinct().collect())
    safe = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), F.col("SCORE")))
    wide = aligned(one.withColumn("SCORE", F.log(safe / (1 - safe))), models)
    columns = [F.col(f"`{m}`").alias(f"M{i}") for i, m in enumerate(models)]
    return wide.select(KEY, *columns).join(app.select(KEY, LABEL), KEY)


def stack(scores: DataFrame, app: DataFrame, k: int = 5, seed: int = 42):
    """Cross-fit a logistic regression on all models' scores over ``k`` stratified folds."""
    matrix = level_one(scores, app)
    labelled = matrix.where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    return cross_fit(matrix, Logistic(C=STRENGTH), assign_folds(labelled, KEY, k, seed, stratify=LABEL))


def stack_predictions(spark: SparkSession, files: Mapping[str, str], app: DataFrame) -> DataFrame:
    """SK_ID_CURR and SCORE, combined from the prediction files of ``files``, by model name.

    Absent files are skipped; without any the job stops. Writes the pooled AUC over
    labelled applicants, and the unlabelled ones' scores as a submission.
    """
    found = stack(load_predictions(spark, files), app)
    path = job_dir(spark, "stacked_submission")
    spark.createDataFrame([(found.pooled_auc,)], "POOLED_AUC double").write.parquet(f"{path}/auc")
    write_predictions(found.test, f"{path}/submission", score="SCORE")
    return found.scores()
