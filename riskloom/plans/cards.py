"""Monthly credit-card balances reduced to one row per applicant, per recipe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arith import ieee_div
from riskloom.operators.encode import fit_vocabulary, one_hot
from riskloom.operators.rollup import rollup, row_count, stat_expr
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"

_MMM = ["min", "max", "mean"]
_MMMS = ["min", "max", "mean", "sum"]

BASIC_SPEC = [
    ("MONTHS_BALANCE", _MMM),
    ("AMT_BALANCE", _MMM),
    ("AMT_CREDIT_LIMIT_ACTUAL", _MMM),
    ("AMT_DRAWINGS_ATM_CURRENT", _MMMS),
    ("AMT_DRAWINGS_CURRENT", _MMMS),
    ("AMT_DRAWINGS_POS_CURRENT", _MMMS),
    ("AMT_INST_MIN_REGULARITY", _MMM),
    ("AMT_PAYMENT_CURRENT", _MMMS),
    ("AMT_PAYMENT_TOTAL_CURRENT", _MMMS),
    ("AMT_RECEIVABLE_PRINCIPAL", _MMM),
    ("AMT_RECIVABLE", _MMM),
    ("AMT_TOTAL_RECEIVABLE", _MMM),
    ("CNT_DRAWINGS_ATM_CURRENT", _MMMS),
    ("CNT_DRAWINGS_CURRENT", _MMMS),
    ("CNT_DRAWINGS_POS_CURRENT", _MMMS),
    ("SK_DPD", ["max", "mean"]),
    ("SK_DPD_DEF", ["max", "mean"]),
]

ADVANCED_SPEC = [
    ("MONTHS_BALANCE", _MMM),
    ("AMT_BALANCE", ["min", "max", "mean", "sum", "std"]),
    ("AMT_CREDIT_LIMIT_ACTUAL", ["min", "max", "mean", "std"]),
    ("AMT_DRAWINGS_ATM_CURRENT", _MMMS),
    ("AMT_DRAWINGS_CURRENT", ["min", "max", "mean", "sum", "std"]),
    ("AMT_DRAWINGS_POS_CURRENT", _MMMS),
    ("AMT_INST_MIN_REGULARITY", _MMM),
    ("AMT_PAYMENT_CURRENT", ["min", "max", "mean", "sum", "std"]),
    ("AMT_PAYMENT_TOTAL_CURRENT", _MMMS),
    ("AMT_RECEIVABLE_PRINCIPAL", _MMM),
    ("AMT_RECIVABLE", _MMMS),
    ("AMT_TOTAL_RECEIVABLE", _MMMS),
    ("CNT_DRAWINGS_ATM_CURRENT", _MMMS),
    ("CNT_DRAWINGS_CURRENT", _MMMS),
    ("CNT_DRAWINGS_POS_CURRENT", _MMMS),
    ("SK_DPD", ["max", "mean", "sum"]),
    ("SK_DPD_DEF", ["max", "mean", "sum"]),
    ("BALANCE_LIMIT_RATIO", ["mean", "max", "std"]),
    ("DRAWING_LIMIT_RATIO", ["mean", "max"]),
]

WIDE_STATS = ["min", "max", "mean", "sum", "var"]


def basic_rollup(cc: DataFrame) -> DataFrame:
    return rollup(cc, KEY, BASIC_SPEC, "CC", [row_count().alias("CC_COUNT")])


def advanced_rollup(cc: DataFrame) -> DataFrame:
    source = {
        "BALANCE_LIMIT_RATIO": ieee_div("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", offset=1.0),
        "DRAWING_LIMIT_RATIO": ieee_div("AMT_DRAWINGS_CURRENT", "AMT_CREDIT_LIMIT_ACTUAL", offset=1.0),
    }
    extra = [
        row_count().alias("CC_COUNT"),
        stat_expr(F.col("AMT_DRAWINGS_CURRENT"), "sum").alias("_draw"),
        stat_expr(F.col("AMT_PAYMENT_CURRENT"), "sum").alias("_pay"),
    ]
    agg = rollup(cc, KEY, ADVANCED_SPEC, "CC", extra, source)
    return agg.select(
        *[c for c in agg.columns if not c.startswith("_")],
        ieee_div("CC_AMT_BALANCE_MEAN", "CC_AMT_CREDIT_LIMIT_ACTUAL_MEAN").alias("CC_AVG_BALANCE_LIMIT_RATIO"),
        ieee_div("_draw", F.col("_pay") + 1.0).alias("CC_DRAWING_PAYMENT_RATIO"),
        ieee_div("CC_SK_DPD_SUM", "CC_COUNT").alias("CC_DPD_RATIO"),
    )


def wide_rollup(cc: DataFrame, vocab: dict | None = None) -> DataFrame:
    """Five statistics of every card column after indicator-encoding the status, plus a count."""
    cats = ["NAME_CONTRACT_STATUS"]
    if vocab is None:
        vocab = fit_vocabulary(cc, cats)
    encoded, _ = one_hot(cc.drop("SK_ID_PREV"), cats, vocab, null_category=True)
    spec = [(c, WIDE_STATS) for c in encoded.columns if c != KEY]
    return rollup(encoded, KEY, spec, "CC", [row_count().alias("CC_COUNT")])


def card_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic recipe's 58 credit-card columns per applicant."""
    return basic_rollup(read_table(spark, data_dir, "credit_card_balance"))


def card_features_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advanced recipe's 75 credit-card columns per applicant."""
    return advanced_rollup(read_table(spark, data_dir, "credit_card_balance"))


def card_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide recipe's card block: five statistics of every column and a count."""
    return wide_rollup(read_table(spark, data_dir, "credit_card_balance"))


# ---------------------------------------------------------------- SQL twins (DuckDB dialect)

BASIC_ROLLUP_SQL = """
SELECT SK_ID_CURR,
  min(MONTHS_BALANCE)::DOUBLE AS CC_MONTHS_BALANCE_MIN,
  max(MONTHS_BALANCE)::DOUBLE AS CC_MONTHS_BALANCE_MAX,
  avg(MONTHS_BALANCE) AS CC_MONTHS_BALANCE_MEAN,
  min(AMT_BALANCE)::DOUBLE AS CC_AMT_BALANCE_MIN,
  max(AMT_BALANCE)::DOUBLE AS CC_AMT_BALANCE_MAX,
  avg(AMT_BALANCE) AS CC_AMT_BALANCE_MEAN,
  min(AMT_CREDIT_LIMIT_ACTUAL)::DOUBLE AS CC_AMT_CREDIT_LIMIT_ACTUAL_MIN,
  max(AMT_CREDIT_LIMIT_ACTUAL)::DOUBLE AS CC_AMT_CREDIT_LIMIT_ACTUAL_MAX,
  avg(AMT_CREDIT_LIMIT_ACTUAL) AS CC_AMT_CREDIT_LIMIT_ACTUAL_MEAN,
  min(AMT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_ATM_CURRENT_MIN,
  max(AMT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_ATM_CURRENT_MAX,
  avg(AMT_DRAWINGS_ATM_CURRENT) AS CC_AMT_DRAWINGS_ATM_CURRENT_MEAN,
  coalesce(sum(AMT_DRAWINGS_ATM_CURRENT), 0)::DOUBLE AS CC_AMT_DRAWINGS_ATM_CURRENT_SUM,
  min(AMT_DRAWINGS_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_CURRENT_MIN,
  max(AMT_DRAWINGS_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_CURRENT_MAX,
  avg(AMT_DRAWINGS_CURRENT) AS CC_AMT_DRAWINGS_CURRENT_MEAN,
  coalesce(sum(AMT_DRAWINGS_CURRENT), 0)::DOUBLE AS CC_AMT_DRAWINGS_CURRENT_SUM,
  min(AMT_DRAWINGS_POS_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_POS_CURRENT_MIN,
  max(AMT_DRAWINGS_POS_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_POS_CURRENT_MAX,
  avg(AMT_DRAWINGS_POS_CURRENT) AS CC_AMT_DRAWINGS_POS_CURRENT_MEAN,
  coalesce(sum(AMT_DRAWINGS_POS_CURRENT), 0)::DOUBLE AS CC_AMT_DRAWINGS_POS_CURRENT_SUM,
  min(AMT_INST_MIN_REGULARITY)::DOUBLE AS CC_AMT_INST_MIN_REGULARITY_MIN,
  max(AMT_INST_MIN_REGULARITY)::DOUBLE AS CC_AMT_INST_MIN_REGULARITY_MAX,
  avg(AMT_INST_MIN_REGULARITY) AS CC_AMT_INST_MIN_REGULARITY_MEAN,
  min(AMT_PAYMENT_CURRENT)::DOUBLE AS CC_AMT_PAYMENT_CURRENT_MIN,
  max(AMT_PAYMENT_CURRENT)::DOUBLE AS CC_AMT_PAYMENT_CURRENT_MAX,
  avg(AMT_PAYMENT_CURRENT) AS CC_AMT_PAYMENT_CURRENT_MEAN,
  coalesce(sum(AMT_PAYMENT_CURRENT), 0)::DOUBLE AS CC_AMT_PAYMENT_CURRENT_SUM,
  min(AMT_PAYMENT_TOTAL_CURRENT)::DOUBLE AS CC_AMT_PAYMENT_TOTAL_CURRENT_MIN,
  max(AMT_PAYMENT_TOTAL_CURRENT)::DOUBLE AS CC_AMT_PAYMENT_TOTAL_CURRENT_MAX,
  avg(AMT_PAYMENT_TOTAL_CURRENT) AS CC_AMT_PAYMENT_TOTAL_CURRENT_MEAN,
  coalesce(sum(AMT_PAYMENT_TOTAL_CURRENT), 0)::DOUBLE AS CC_AMT_PAYMENT_TOTAL_CURRENT_SUM,
  min(AMT_RECEIVABLE_PRINCIPAL)::DOUBLE AS CC_AMT_RECEIVABLE_PRINCIPAL_MIN,
  max(AMT_RECEIVABLE_PRINCIPAL)::DOUBLE AS CC_AMT_RECEIVABLE_PRINCIPAL_MAX,
  avg(AMT_RECEIVABLE_PRINCIPAL) AS CC_AMT_RECEIVABLE_PRINCIPAL_MEAN,
  min(AMT_RECIVABLE)::DOUBLE AS CC_AMT_RECIVABLE_MIN,
  max(AMT_RECIVABLE)::DOUBLE AS CC_AMT_RECIVABLE_MAX,
  avg(AMT_RECIVABLE) AS CC_AMT_RECIVABLE_MEAN,
  min(AMT_TOTAL_RECEIVABLE)::DOUBLE AS CC_AMT_TOTAL_RECEIVABLE_MIN,
  max(AMT_TOTAL_RECEIVABLE)::DOUBLE AS CC_AMT_TOTAL_RECEIVABLE_MAX,
  avg(AMT_TOTAL_RECEIVABLE) AS CC_AMT_TOTAL_RECEIVABLE_MEAN,
  min(CNT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_ATM_CURRENT_MIN,
  max(CNT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_ATM_CURRENT_MAX,
  avg(CNT_DRAWINGS_ATM_CURRENT) AS CC_CNT_DRAWINGS_ATM_CURRENT_MEAN,
  coalesce(sum(CNT_DRAWINGS_ATM_CURRENT), 0)::DOUBLE AS CC_CNT_DRAWINGS_ATM_CURRENT_SUM,
  min(CNT_DRAWINGS_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_CURRENT_MIN,
  max(CNT_DRAWINGS_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_CURRENT_MAX,
  avg(CNT_DRAWINGS_CURRENT) AS CC_CNT_DRAWINGS_CURRENT_MEAN,
  coalesce(sum(CNT_DRAWINGS_CURRENT), 0)::DOUBLE AS CC_CNT_DRAWINGS_CURRENT_SUM,
  min(CNT_DRAWINGS_POS_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_POS_CURRENT_MIN,
  max(CNT_DRAWINGS_POS_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_POS_CURRENT_MAX,
  avg(CNT_DRAWINGS_POS_CURRENT) AS CC_CNT_DRAWINGS_POS_CURRENT_MEAN,
  coalesce(sum(CNT_DRAWINGS_POS_CURRENT), 0)::DOUBLE AS CC_CNT_DRAWINGS_POS_CURRENT_SUM,
  max(SK_DPD)::DOUBLE AS CC_SK_DPD_MAX,
  avg(SK_DPD) AS CC_SK_DPD_MEAN,
  max(SK_DPD_DEF)::DOUBLE AS CC_SK_DPD_DEF_MAX,
  avg(SK_DPD_DEF) AS CC_SK_DPD_DEF_MEAN,
  count(*)::BIGINT AS CC_COUNT
FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""
