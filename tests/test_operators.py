"""Aggregation, ranking, quantile, fold and AUC operators against small built inputs."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators.auc import roc_auc
from riskloom.operators.folds import assign_folds, stratified_holdout
from riskloom.operators.quantiles import quantile_binned, quantiles
from riskloom.operators.ranking import average_rank, prefix_sums, row_positions
from riskloom.operators.rollup import count_where, rollup


def test_rollup_missing_and_infinity_rules(spark):
    rows = [(1, None), (1, None), (2, 5.0), (3, math.inf), (3, 1.0), (4, math.inf), (4, -math.inf), (None, 7.0)]
    df = spark.createDataFrame(rows, "k long, x double")
    spec = [("x", ["min", "max", "mean", "sum", "var", "std", "nunique", "size"])]
    got = {r["k"]: r for r in rollup(df, "k", spec, "P").collect()}
    assert set(got) == {1, 2, 3, 4}
    g1 = got[1]
    assert g1["P_x_SUM"] == 0.0 and g1["P_x_MEAN"] is None and g1["P_x_SIZE"] == 2 and g1["P_x_NUNIQUE"] == 0
    assert got[2]["P_x_VAR"] is None and got[2]["P_x_STD"] is None
    g3 = got[3]
    assert g3["P_x_SUM"] == math.inf and g3["P_x_MEAN"] == math.inf and g3["P_x_MAX"] == math.inf
    assert g3["P_x_STD"] is None
    assert got[4]["P_x_SUM"] is None and got[4]["P_x_MEAN"] is None


def test_count_where_is_missing_when_empty(spark):
    df = spark.createDataFrame([(1, "Closed"), (2, "Active"), (2, "Active ")], "k long, s string")
    got = {r["k"]: r["n"] for r in df.groupBy("k").agg(count_where(F.col("s") == "Active").alias("n")).collect()}
    assert got == {1: None, 2: 1}


@pytest.mark.parametrize("buckets", [1, 7])
def test_prefix_sums_match_cumulative_counts(spark, buckets):
    rnd = random.Random(3)
    data = [(g, float(rnd.randint(0, 40)), rnd.randint(1, 3)) for g in ("a", "b") for _ in range(120)]
    pdf = pd.DataFrame(data, columns=["g", "v", "c"]).groupby(["g", "v"], as_index=False)["c"].sum()
    df = spark.createDataFrame(pdf)
    got = prefix_sums(df, ["g"], "v", ["c"], buckets=buckets).toPandas()
    pdf = pdf.sort_values(["g", "v"])
    pdf["exp"] = pdf.groupby("g")["c"].cumsum() - pdf["c"]
    merged = got.merge(pdf, on=["g", "v"])
    assert len(merged) == len(pdf)
    assert (merged["c_BEFORE"] == merged["exp"]).all()


@pytest.mark.parametrize("buckets", [1, 5])
def test_average_rank_example_and_ties(spark, buckets):
    df = spark.createDataFrame([(1, 0.1), (2, 0.5), (3, 0.5), (4, None), (5, 0.9)], "k long, s double")
    got = {r["k"]: r["RANK_PCT"] for r in average_rank(df, [], "s", buckets=buckets).collect()}
    assert got == {1: 0.2, 2: 0.5, 3: 0.5, 4: None, 5: 0.8}


@pytest.mark.parametrize("buckets", [1, 11])
def test_exact_quantiles_match_linear_interpolation(spark, buckets):
    rnd = np.random.default_rng(5)
    vals = np.concatenate([rnd.integers(0, 30, 200).astype(float), [1.0] * 50])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    got = quantiles(df, "v", [], probs, buckets=buckets).first()["QUANTILES"]
    assert got == pytest.approx(list(np.quantile(vals, probs)))


def test_quantile_bins_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 2, 3, 4, 10]], "v double")
    got = [r["BIN"] for r in quantile_binned(df, "v", [], q=4).orderBy("v").collect()]
    assert got == [0, 0, 0, 0, 1, 1, 2, 2]
    single = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "v double")
    assert quantile_binned(single, "v", [], q=4).count() == 0


def test_row_positions_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(500)], "k long, g int")
    a = {r["k"]: r["POSITION"] for r in row_positions(df, ["g"], "k", 42).collect()}
    b = {r["k"]: r["POSITION"] for r in row_positions(df.repartition(7), ["g"], "k", 42, buckets=20).collect()}
    assert a == b
    for g in range(3):
        pos = sorted(v for k, v in a.items() if k % 3 == g)
        assert pos == list(range(len(pos)))


def test_stratified_folds_and_holdout_laws(spark):
    rows = [(i, 1 if i % 11 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "k long, y int")
    folds = assign_folds(df, "k", 5, 42, stratify="y").toPandas()
    counts = folds.groupby(["y", "FOLD"]).size().unstack()
    assert (counts.max(axis=1) - counts.min(axis=1) <= 1).all()
    assert folds["k"].is_unique and len(folds) == 1000
    hold = stratified_holdout(df, "k", "y", 0.2, 42).toPandas()
    assert hold["IN_HOLDOUT"].sum() == math.ceil(0.2 * 1000)
    per = hold.groupby("y")["IN_HOLDOUT"].agg(["sum", "size"])
    assert ((per["sum"] - 0.2 * per["size"]).abs() <= 1).all()


def test_auc_matches_pairs_and_ignores_monotone_transforms(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([0.1, 0.2, 0.3, 0.5, 0.9]), rnd.random() < 0.3) for _ in range(300)]
    df = spark.createDataFrame([(s, int(y)) for s, y in rows], "s double, y int")
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert roc_auc(df, "s", "y").first()["AUC"] == pytest.approx(brute)
    cubed = df.withColumn("s", F.col("s") * F.col("s") * F.col("s") + 4)
    assert roc_auc(cubed, "s", "y", buckets=3).first()["AUC"] == pytest.approx(brute)
