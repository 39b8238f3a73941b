"""Earlier applications with this lender reduced to one row per applicant.

One aggregation per recipe. The advanced recipe also averages three figures
over each applicant's three earliest decisions: a ``row_number() <= 3`` filter
over a window partitioned by applicant, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so even an applicant with a very long
history sends at most three rows per task to its reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.arith import ieee_div
from riskloom.operators.clean import null_sentinels
from riskloom.operators.encode import fit_vocabulary, share_exprs
from riskloom.operators.rollup import count_where, rollup, row_count, segment_exprs, spec_exprs, stat_expr
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"
DAYS_CODE = 365243
# Day columns of earlier applications that use the 365243 "not applicable" code.
CODED_DAYS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION"]

_MMM = ["min", "max", "mean"]

BASIC_SPEC = [
    ("AMT_ANNUITY", _MMM),
    ("AMT_APPLICATION", _MMM),
    ("AMT_CREDIT", _MMM),
    ("AMT_DOWN_PAYMENT", _MMM),
    ("AMT_GOODS_PRICE", _MMM),
    ("HOUR_APPR_PROCESS_START", _MMM),
    ("RATE_DOWN_PAYMENT", _MMM),
    ("DAYS_DECISION", _MMM),
    ("CNT_PAYMENT", ["mean", "sum"]),
]

ADVANCED_SPEC = [
    ("AMT_ANNUITY", ["min", "max", "mean", "std"]),
    ("AMT_APPLICATION", ["min", "max", "mean", "sum", "std"]),
    ("AMT_CREDIT", ["min", "max", "mean", "sum", "std"]),
    ("AMT_DOWN_PAYMENT", ["min", "max", "mean", "sum"]),
    ("AMT_GOODS_PRICE", ["min", "max", "mean", "sum"]),
    ("HOUR_APPR_PROCESS_START", _MMM),
    ("RATE_DOWN_PAYMENT", _MMM),
    ("DAYS_DECISION", _MMM),
    ("CNT_PAYMENT", ["mean", "sum", "std"]),
]

LEAN_SPEC = [
    ("AMT_ANNUITY", _MMM),
    ("AMT_APPLICATION", _MMM),
    ("AMT_CREDIT", _MMM),
    ("APP_CREDIT_PERC", _MMM),
    ("CNT_PAYMENT", ["mean", "sum"]),
]

WIDE_SPEC = [
    ("AMT_ANNUITY", _MMM),
    ("AMT_APPLICATION", _MMM),
    ("AMT_CREDIT", _MMM),
    ("APP_CREDIT_PERC", ["min", "max", "mean", "var"]),
    ("AMT_DOWN_PAYMENT", _MMM),
    ("AMT_GOODS_PRICE", _MMM),
    ("HOUR_APPR_PROCESS_START", _MMM),
    ("RATE_DOWN_PAYMENT", _MMM),
    ("DAYS_DECISION", _MMM),
    ("CNT_PAYMENT", ["mean", "sum"]),
]

WIDE_CATEGORIES = [
    "NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS",
    "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_CLIENT_TYPE", "NAME_PORTFOLIO", "NAME_YIELD_GROUP",
]

RECENT_COLUMNS = ["AMT_APPLICATION", "AMT_CREDIT", "DAYS_DECISION"]


def status_is(v: str):
    return F.col("NAME_CONTRACT_STATUS") == v


def app_credit_perc():
    return ieee_div("AMT_APPLICATION", "AMT_CREDIT")


def basic_rollup(prev: DataFrame) -> DataFrame:
    extra = [
        row_count().alias("PREV_COUNT"),
        count_where(status_is("Approved")).alias("PREV_APPROVED_COUNT"),
        count_where(status_is("Refused")).alias("PREV_REFUSED_COUNT"),
    ]
    return rollup(prev, KEY, BASIC_SPEC, "PREV", extra)


def recent_means(prev: DataFrame, k: int = 3, descending: bool = False) -> DataFrame:
    """Means over each applicant's first ``k`` rows by decision day (oldest first by default).

    Missing decision days sort last; ties go to the smaller ``SK_ID_PREV``.
    """
    order = F.col("DAYS_DECISION").desc_nulls_last() if descending else F.col("DAYS_DECISION").asc_nulls_last()
    w = Window.partitionBy(KEY).orderBy(order, F.col("SK_ID_PREV").asc_nulls_last())
    first_k = (
        prev.where(F.col(KEY).isNotNull())
        .select(KEY, "SK_ID_PREV", *RECENT_COLUMNS)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
    )
    return first_k.groupBy(KEY).agg(
        *[stat_expr(F.col(c), "mean").alias(f"PREV_RECENT_{c}_MEAN") for c in RECENT_COLUMNS]
    )


def advanced_rollup(prev: DataFrame) -> DataFrame:
    extra = [
        row_count().alias("PREV_COUNT"),
        count_where(status_is("Approved")).alias("PREV_APPROVED_COUNT"),
        count_where(status_is("Refused")).alias("PREV_REFUSED_COUNT"),
        count_where(status_is("Canceled")).alias("PREV_CANCELED_COUNT"),
    ]
    agg = rollup(prev, KEY, ADVANCED_SPEC, "PREV", extra)
    agg = agg.select(
        *agg.columns,
        ieee_div("PREV_APPROVED_COUNT", "PREV_COUNT").alias("PREV_APPROVED_RATIO"),
        ieee_div("PREV_REFUSED_COUNT", "PREV_COUNT").alias("PREV_REFUSED_RATIO"),
        ieee_div("PREV_CANCELED_COUNT", "PREV_COUNT").alias("PREV_CANCELED_RATIO"),
        ieee_div("PREV_AMT_APPLICATION_MEAN", "PREV_AMT_CREDIT_MEAN").alias("PREV_APP_CREDIT_RATIO"),
        ieee_div("PREV_AMT_DOWN_PAYMENT_MEAN", "PREV_AMT_APPLICATION_MEAN").alias("PREV_DOWN_PAYMENT_RATIO"),
    )
    return agg.join(recent_means(prev), KEY, "left")


def lean_rollup(prev: DataFrame) -> DataFrame:
    return rollup(prev, KEY, LEAN_SPEC, "PREV", source={"APP_CREDIT_PERC": app_credit_perc()})


def wide_rollup(prev: DataFrame, vocab: dict | None = None) -> DataFrame:
    """Statistics, category shares, and the spec over approved and over refused applications."""
    p = null_sentinels(prev, DAYS_CODE, cols=CODED_DAYS).withColumn("APP_CREDIT_PERC", app_credit_perc())
    if vocab is None:
        vocab = fit_vocabulary(p, WIDE_CATEGORIES)
    aggs = spec_exprs(WIDE_SPEC, "PREV") + share_exprs(WIDE_CATEGORIES, vocab, "PREV")
    aggs += segment_exprs(WIDE_SPEC, "APPROVED", status_is("Approved"))
    aggs += segment_exprs(WIDE_SPEC, "REFUSED", status_is("Refused"))
    return p.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)


def sentinel_nulled(prev: DataFrame) -> DataFrame:
    """The five coded day columns with 365243 as missing, keyed by SK_ID_PREV."""
    return null_sentinels(prev.select("SK_ID_PREV", "DAYS_DECISION", *CODED_DAYS), DAYS_CODE, cols=CODED_DAYS)


# ---------------------------------------------------------------- jobs


def previous_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic recipe's 26 earlier-application statistics and three counts."""
    return basic_rollup(read_table(spark, data_dir, "previous_application"))


def previous_features_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advanced recipe's 46 earlier-application columns."""
    return advanced_rollup(read_table(spark, data_dir, "previous_application"))


def previous_features_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lean and compact recipes' fourteen earlier-application statistics."""
    return lean_rollup(read_table(spark, data_dir, "previous_application"))


def previous_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide recipe's earlier-application block with shares and segments."""
    return wide_rollup(read_table(spark, data_dir, "previous_application"))


def recent_applications_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means over each applicant's three earliest-decided earlier applications."""
    prev = read_table(spark, data_dir, "previous_application", [KEY, "SK_ID_PREV", *RECENT_COLUMNS])
    return recent_means(prev)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 365243 code replaced by missing in the day columns of earlier applications."""
    return sentinel_nulled(read_table(spark, data_dir, "previous_application"))


# ---------------------------------------------------------------- SQL twins (DuckDB dialect)

LEAN_ROLLUP_SQL = """
WITH p AS (
  SELECT *, CASE WHEN AMT_APPLICATION = 0 AND AMT_CREDIT = 0 THEN NULL ELSE AMT_APPLICATION / AMT_CREDIT END
    AS APP_CREDIT_PERC
  FROM previous_application
)
SELECT SK_ID_CURR,
  min(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MIN, max(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MAX, avg(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MEAN,
  min(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MIN, max(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MAX,
  avg(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
  min(AMT_CREDIT) AS PREV_AMT_CREDIT_MIN, max(AMT_CREDIT) AS PREV_AMT_CREDIT_MAX, avg(AMT_CREDIT) AS PREV_AMT_CREDIT_MEAN,
  min(APP_CREDIT_PERC) AS PREV_APP_CREDIT_PERC_MIN, max(APP_CREDIT_PERC) AS PREV_APP_CREDIT_PERC_MAX,
  avg(APP_CREDIT_PERC) AS PREV_APP_CREDIT_PERC_MEAN,
  avg(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN, coalesce(sum(CNT_PAYMENT), 0) AS PREV_CNT_PAYMENT_SUM
FROM p WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

RECENT_MEANS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_DECISION ASC NULLS LAST, SK_ID_PREV ASC) AS rn
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR, avg(AMT_APPLICATION) AS PREV_RECENT_AMT_APPLICATION_MEAN,
  avg(AMT_CREDIT) AS PREV_RECENT_AMT_CREDIT_MEAN, avg(DAYS_DECISION) AS PREV_RECENT_DAYS_DECISION_MEAN
FROM r WHERE rn <= 3 GROUP BY SK_ID_CURR
"""

SENTINEL_NULLED_SQL = """
SELECT SK_ID_PREV, DAYS_DECISION,
  CASE WHEN DAYS_FIRST_DRAWING = 365243 THEN NULL ELSE DAYS_FIRST_DRAWING END AS DAYS_FIRST_DRAWING,
  CASE WHEN DAYS_FIRST_DUE = 365243 THEN NULL ELSE DAYS_FIRST_DUE END AS DAYS_FIRST_DUE,
  CASE WHEN DAYS_LAST_DUE_1ST_VERSION = 365243 THEN NULL ELSE DAYS_LAST_DUE_1ST_VERSION END AS DAYS_LAST_DUE_1ST_VERSION,
  CASE WHEN DAYS_LAST_DUE = 365243 THEN NULL ELSE DAYS_LAST_DUE END AS DAYS_LAST_DUE,
  CASE WHEN DAYS_TERMINATION = 365243 THEN NULL ELSE DAYS_TERMINATION END AS DAYS_TERMINATION
FROM previous_application
"""


BASIC_ROLLUP_SQL = """
SELECT SK_ID_CURR,
  min(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MIN,
  max(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MAX,
  avg(AMT_ANNUITY) AS PREV_AMT_ANNUITY_MEAN,
  min(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MIN,
  max(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MAX,
  avg(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
  min(AMT_CREDIT) AS PREV_AMT_CREDIT_MIN,
  max(AMT_CREDIT) AS PREV_AMT_CREDIT_MAX,
  avg(AMT_CREDIT) AS PREV_AMT_CREDIT_MEAN,
  min(AMT_DOWN_PAYMENT) AS PREV_AMT_DOWN_PAYMENT_MIN,
  max(AMT_DOWN_PAYMENT) AS PREV_AMT_DOWN_PAYMENT_MAX,
  avg(AMT_DOWN_PAYMENT) AS PREV_AMT_DOWN_PAYMENT_MEAN,
  min(AMT_GOODS_PRICE) AS PREV_AMT_GOODS_PRICE_MIN,
  max(AMT_GOODS_PRICE) AS PREV_AMT_GOODS_PRICE_MAX,
  avg(AMT_GOODS_PRICE) AS PREV_AMT_GOODS_PRICE_MEAN,
  min(HOUR_APPR_PROCESS_START) AS PREV_HOUR_APPR_PROCESS_START_MIN,
  max(HOUR_APPR_PROCESS_START) AS PREV_HOUR_APPR_PROCESS_START_MAX,
  avg(HOUR_APPR_PROCESS_START) AS PREV_HOUR_APPR_PROCESS_START_MEAN,
  min(RATE_DOWN_PAYMENT) AS PREV_RATE_DOWN_PAYMENT_MIN,
  max(RATE_DOWN_PAYMENT) AS PREV_RATE_DOWN_PAYMENT_MAX,
  avg(RATE_DOWN_PAYMENT) AS PREV_RATE_DOWN_PAYMENT_MEAN,
  min(DAYS_DECISION) AS PREV_DAYS_DECISION_MIN,
  max(DAYS_DECISION) AS PREV_DAYS_DECISION_MAX,
  avg(DAYS_DECISION) AS PREV_DAYS_DECISION_MEAN,
  avg(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN,
  coalesce(sum(CNT_PAYMENT), 0) AS PREV_CNT_PAYMENT_SUM,
  count(*)::BIGINT AS PREV_COUNT,
  nullif(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved'), 0)::BIGINT AS PREV_APPROVED_COUNT,
  nullif(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused'), 0)::BIGINT AS PREV_REFUSED_COUNT
FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""
