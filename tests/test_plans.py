"""Physical-plan properties: pruned scans, pre-shuffle top-k, no Python in feature jobs."""

import pytest

from riskloom.plans import bureau, installments, matrix, previous, rates


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns(spark, sf001):
    plan = executed(rates.rate_by_refusals(spark, sf001))
    assert "ReadSchema: struct<SK_ID_CURR:bigint,TARGET:int>" in plan
    assert "ReadSchema: struct<SK_ID_CURR:bigint,NAME_CONTRACT_STATUS:string>" in plan


def test_first_k_window_is_limited_before_the_shuffle(spark, sf001):
    plan = executed(previous.recent_applications_mean(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2  # partial (map side) and final


@pytest.mark.parametrize(
    "job",
    [bureau.bureau_features_advanced, installments.installment_features_wide, matrix.feature_matrix_basic],
)
def test_feature_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rollup_is_one_shuffle_per_table(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = executed(bureau.bureau_features_lean(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan  # combined map-side before the shuffle
