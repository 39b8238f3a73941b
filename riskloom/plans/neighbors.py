"""Nearest-neighbour default rate: each applicant scored by the labels of the
labelled applicants closest to it on seven standardised features.

Features are filled with medians and standardised over all applicants (both
splits), then the exact k-NN join finds each unlabelled applicant's
``k`` nearest labelled applicants; labelled applicants are scored from the
other folds only. The approximate variant restricts candidates to shared
random-projection buckets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arith import finite_or_null, ieee_div, null_if_equals
from riskloom.operators.folds import assign_folds
from riskloom.operators.neighbors import knn_join
from riskloom.operators.quantiles import median_values
from riskloom.session import job_dir
from riskloom.sources.outputs import write_predictions
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"
K = 500
FEATURES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "CREDIT_TERM", "PAYMENT_RATE", "DAYS_BIRTH", "DAYS_EMPLOYED"]


def standardised_features(app: DataFrame) -> DataFrame:
    """SK_ID_CURR, TARGET and the seven features: median-filled, then standardised over all rows."""
    base = app.select(
        KEY,
        "TARGET",
        *[F.col(c).cast("double").alias(c) for c in FEATURES[:3]],
        finite_or_null(ieee_div("AMT_CREDIT", "AMT_ANNUITY")).alias("CREDIT_TERM"),
        finite_or_null(ieee_div("AMT_ANNUITY", "AMT_CREDIT")).alias("PAYMENT_RATE"),
        F.col("DAYS_BIRTH").cast("double").alias("DAYS_BIRTH"),
        null_if_equals("DAYS_EMPLOYED", 365243).cast("double").alias("DAYS_EMPLOYED"),
    )
    meds = {r["COLUMN_NAME"]: r["MEDIAN"] for r in median_values(base, FEATURES).collect()}
    filled = base.select(
        KEY, "TARGET", *[F.coalesce(F.col(c), F.lit(meds.get(c))).alias(c) for c in FEATURES]
    )
    row = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    out = []
    for c in FEATURES:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return filled.select(KEY, "TARGET", *out)


def test_neighbours(feats: DataFrame, k: int = K, value: str | None = None) -> DataFrame:
    query = feats.where(F.col("TARGET").isNull())
    ref = feats.where(F.col("TARGET").isNotNull())
    return knn_join(query, ref, FEATURES, k, value=value).withColumnRenamed("QUERY_ID", KEY)


def neighbour_rate(pairs: DataFrame) -> DataFrame:
    """Mean label of each query's neighbours (SK_ID_CURR, SCORE); VALUE is a neighbour's label."""
    return pairs.groupBy(KEY).agg(F.avg("VALUE").alias("SCORE"))


def oof_neighbour_rate(feats: DataFrame, k: int = K, folds: int = 5, seed: int = 42) -> DataFrame:
    """Labelled applicants scored from their neighbours in the other folds."""
    lab = feats.where(F.col("TARGET").isNotNull())
    with_folds = assign_folds(lab.select(KEY, "TARGET"), KEY, folds, seed, stratify="TARGET").select(KEY, "FOLD")
    lab = lab.join(with_folds, KEY).checkpoint()
    return neighbour_rate(knn_join(lab, lab, FEATURES, k, group="FOLD", value="TARGET").withColumnRenamed("QUERY_ID", KEY))


# ---------------------------------------------------------------- approximate search


def _projection_buckets(df: DataFrame, tables: int, width: float, seed: int) -> DataFrame:
    """The rows with their random-projection bucket in each table, BUCKET_0 and so on."""
    rng = np.random.RandomState(seed)
    buckets = []
    for t in range(tables):
        a = rng.normal(size=len(FEATURES))
        b = rng.uniform(0, width)
        proj = sum(F.lit(float(w)) * F.col(c) for w, c in zip(a, FEATURES))
        buckets.append(F.floor((proj + F.lit(b)) / F.lit(width)).alias(f"BUCKET_{t}"))
    return df.select("*", *buckets)


def approx_test_neighbours(feats: DataFrame, k: int = K, tables: int = 4, width: float = 4.0, seed: int = 42, value: str | None = None) -> DataFrame:
    """Nearest labelled neighbours among those sharing a projection bucket with the query."""
    rows = _projection_buckets(feats, tables, width, seed)
    query, ref = rows.where(F.col("TARGET").isNull()), rows.where(F.col("TARGET").isNotNull())
    found = knn_join(query, ref, FEATURES, k, value=value, buckets=[f"BUCKET_{t}" for t in range(tables)])
    return found.withColumnRenamed("QUERY_ID", KEY)


# ---------------------------------------------------------------- jobs


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [KEY, "TARGET", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_CREDIT", "AMT_ANNUITY",
            "DAYS_BIRTH", "DAYS_EMPLOYED"]
    return standardised_features(read_table(spark, data_dir, "application", cols)).checkpoint()


def knn_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unlabelled applicant's 500 nearest labelled applicants."""
    return test_neighbours(_features(spark, data_dir))


def knn_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate among each unlabelled applicant's 500 nearest labelled applicants."""
    feats = _features(spark, data_dir)
    test = neighbour_rate(test_neighbours(feats, value="TARGET")).checkpoint()
    path = job_dir(spark, "knn_target_mean")
    oof_neighbour_rate(feats).write.mode("overwrite").parquet(f"{path}/oof")
    write_predictions(test, f"{path}/predictions", score="SCORE")
    return test


def approx_knn_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour default rate from bucketed approximate search, for very large tables."""
    feats = _features(spark, data_dir)
    test = neighbour_rate(approx_test_neighbours(feats, value="TARGET")).checkpoint()
    write_predictions(test, f"{job_dir(spark, 'approx_knn_target_mean')}/predictions", score="SCORE")
    return test

