"""Instalment payments reduced to one row per applicant, per recipe.

This is the largest history table and one applicant may hold a large share of
its rows; every statistic here is combined map-side, so that applicant costs
one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arith import finite_or_null, flag, ieee_div, positive_part
from riskloom.operators.clean import null_sentinels
from riskloom.operators.rollup import rollup, row_count, stat_expr
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"
DAYS_CODE = 365243



def _paid() -> Column:
    return F.col("AMT_PAYMENT")


def _due() -> Column:
    return F.col("AMT_INSTALMENT")


def days_late() -> Column:
    """Days paid after the due day, floored at 0 (0 when either day is missing)."""
    return positive_part(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"))


def days_early() -> Column:
    """Days paid before the due day, floored at 0 (0 when either day is missing)."""
    return positive_part(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT"))


BASIC_SPEC = [
    ("NUM_INSTALMENT_VERSION", ["nunique"]),
    ("DAYS_INSTALMENT", ["min", "max", "mean"]),
    ("DAYS_ENTRY_PAYMENT", ["min", "max", "mean"]),
    ("AMT_INSTALMENT", ["min", "max", "mean", "sum"]),
    ("AMT_PAYMENT", ["min", "max", "mean", "sum"]),
    ("PAYMENT_DIFF", ["min", "max", "mean", "sum"]),
    ("PAYMENT_RATIO", ["min", "max", "mean"]),
    ("DAYS_LATE", ["max", "mean", "sum"]),
]

ADVANCED_SPEC = [
    ("NUM_INSTALMENT_VERSION", ["nunique", "mean"]),
    ("DAYS_INSTALMENT", ["min", "max", "mean"]),
    ("DAYS_ENTRY_PAYMENT", ["min", "max", "mean"]),
    ("AMT_INSTALMENT", ["min", "max", "mean", "sum", "std"]),
    ("AMT_PAYMENT", ["min", "max", "mean", "sum", "std"]),
    ("PAYMENT_DIFF", ["min", "max", "mean", "sum", "std"]),
    ("PAYMENT_RATIO", ["min", "max", "mean", "std"]),
    ("DAYS_LATE", ["max", "mean", "sum"]),
    ("DAYS_EARLY", ["max", "mean", "sum"]),
    ("IS_LATE", ["sum", "mean"]),
    ("IS_UNDERPAID", ["sum", "mean"]),
    ("IS_OVERPAID", ["sum", "mean"]),
]

LEAN_SPEC = [
    ("PAYMENT_PERC", ["mean", "var"]),
    ("PAYMENT_DIFF", ["mean", "var"]),
    ("DPD", ["max", "mean", "sum"]),
]

COMPACT_SPEC = LEAN_SPEC + [("DBD", ["max", "mean", "sum"])]

_WIDE_STATS = ["mean", "max", "min", "sum", "var"]
WIDE_SPEC = [
    (c, _WIDE_STATS)
    for c in (
        "NUM_INSTALMENT_VERSION", "DPD", "DBD", "PAYMENT_PERC", "PAYMENT_DIFF",
        "AMT_INSTALMENT", "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT",
    )
]


def basic_rollup(ins: DataFrame) -> DataFrame:
    paid, due = _paid(), _due()
    source = {"PAYMENT_DIFF": paid - due, "PAYMENT_RATIO": ieee_div(paid, due), "DAYS_LATE": days_late()}
    return rollup(ins, KEY, BASIC_SPEC, "INSTAL", [row_count().alias("INSTAL_COUNT")], source)


def advanced_rollup(ins: DataFrame) -> DataFrame:
    paid, due = _paid(), _due()
    diff = paid - due
    source = {
        "PAYMENT_DIFF": diff,
        "PAYMENT_RATIO": ieee_div(paid, due, offset=1.0),
        "DAYS_LATE": days_late(),
        "DAYS_EARLY": days_early(),
        "IS_LATE": flag(days_late() > 0),
        "IS_UNDERPAID": flag(diff < 0),
        "IS_OVERPAID": flag(diff > 0),
    }
    extra = [
        row_count().alias("INSTAL_COUNT"),
        stat_expr(paid, "sum").alias("_paid"),
        stat_expr(due, "sum").alias("_due"),
    ]
    agg = rollup(ins, KEY, ADVANCED_SPEC, "INSTAL", extra, source)
    return agg.select(
        *[c for c in agg.columns if not c.startswith("_")],
        ieee_div("INSTAL_IS_LATE_SUM", "INSTAL_COUNT").alias("INSTAL_LATE_RATIO"),
        ieee_div("INSTAL_IS_UNDERPAID_SUM", "INSTAL_COUNT").alias("INSTAL_UNDERPAID_RATIO"),
        ieee_div("INSTAL_IS_OVERPAID_SUM", "INSTAL_COUNT").alias("INSTAL_OVERPAID_RATIO"),
        ieee_div("_paid", "_due").alias("INSTAL_PAYMENT_COMPLETION"),
    )


def _share_source() -> dict[str, Column]:
    paid, due = _paid(), _due()
    return {
        "PAYMENT_PERC": ieee_div(paid, due),
        "PAYMENT_DIFF": due - paid,
        "DPD": days_late(),
        "DBD": days_early(),
    }


def lean_rollup(ins: DataFrame) -> DataFrame:
    return rollup(ins, KEY, LEAN_SPEC, "INSTAL", source=_share_source())


def compact_rollup(ins: DataFrame) -> DataFrame:
    return rollup(null_sentinels(ins, DAYS_CODE, contains="DAYS"), KEY, COMPACT_SPEC, "INSTAL", source=_share_source())


def wide_rollup(ins: DataFrame) -> DataFrame:
    return rollup(ins, KEY, WIDE_SPEC, "INSTAL", [row_count().alias("INSTAL_COUNT")], _share_source())


def payment_share_stats(ins: DataFrame) -> DataFrame:
    """Statistics of the paid share, then every infinite or undefined value as missing."""
    spec = [("PAYMENT_PERC", _WIDE_STATS)]
    agg = rollup(ins, KEY, spec, "INSTAL", source={"PAYMENT_PERC": ieee_div(_paid(), _due())})
    return agg.select(KEY, *[finite_or_null(c).alias(c) for c in agg.columns if c != KEY])


# ---------------------------------------------------------------- jobs


def _ins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "installments_payments")


def installment_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic recipe's 26 instalment columns per applicant."""
    return basic_rollup(_ins(spark, data_dir))


def installment_features_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advanced recipe's 44 instalment columns per applicant."""
    return advanced_rollup(_ins(spark, data_dir))


def installment_features_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lean recipe's seven instalment columns per applicant."""
    return lean_rollup(_ins(spark, data_dir))


def installment_features_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact recipe's ten instalment columns per applicant."""
    return compact_rollup(_ins(spark, data_dir))


def installment_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide recipe's 41 instalment columns per applicant."""
    return wide_rollup(_ins(spark, data_dir))


def inf_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-share statistics per applicant with infinities and undefined values nulled."""
    return payment_share_stats(_ins(spark, data_dir))


# ---------------------------------------------------------------- SQL twins (DuckDB dialect)

LEAN_ROLLUP_SQL = """
WITH i AS (
  SELECT SK_ID_CURR, CASE WHEN AMT_PAYMENT = 0 AND AMT_INSTALMENT = 0 THEN NULL ELSE AMT_PAYMENT / AMT_INSTALMENT END AS pp,
    AMT_INSTALMENT - AMT_PAYMENT AS pd,
    coalesce(greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0), 0) AS dpd
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR, avg(pp) AS INSTAL_PAYMENT_PERC_MEAN, var_samp(pp) AS INSTAL_PAYMENT_PERC_VAR,
  avg(pd) AS INSTAL_PAYMENT_DIFF_MEAN, var_samp(pd) AS INSTAL_PAYMENT_DIFF_VAR,
  max(dpd) AS INSTAL_DPD_MAX, avg(dpd) AS INSTAL_DPD_MEAN, coalesce(sum(dpd), 0) AS INSTAL_DPD_SUM
FROM i GROUP BY SK_ID_CURR
"""

PAYMENT_SHARE_SQL = """
WITH i AS (
  SELECT SK_ID_CURR, CASE WHEN AMT_PAYMENT = 0 AND AMT_INSTALMENT = 0 THEN NULL ELSE AMT_PAYMENT / AMT_INSTALMENT END AS pp
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL
), a AS (
  SELECT SK_ID_CURR, avg(pp) AS m, max(pp) AS mx, min(pp) AS mn, coalesce(sum(pp), 0) AS s, var_samp(pp) AS v
  FROM i GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR,
  CASE WHEN isfinite(m) THEN m END AS INSTAL_PAYMENT_PERC_MEAN,
  CASE WHEN isfinite(mx) THEN mx END AS INSTAL_PAYMENT_PERC_MAX,
  CASE WHEN isfinite(mn) THEN mn END AS INSTAL_PAYMENT_PERC_MIN,
  CASE WHEN isfinite(s) THEN s END AS INSTAL_PAYMENT_PERC_SUM,
  CASE WHEN isfinite(v) THEN v END AS INSTAL_PAYMENT_PERC_VAR
FROM a
"""


COMPACT_ROLLUP_SQL = """
WITH i AS (
  SELECT SK_ID_CURR,
    CASE WHEN DAYS_INSTALMENT = 365243 THEN NULL ELSE DAYS_INSTALMENT END AS di,
    CASE WHEN DAYS_ENTRY_PAYMENT = 365243 THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS de,
    AMT_INSTALMENT, AMT_PAYMENT
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL
), d AS (
  SELECT SK_ID_CURR,
    CASE WHEN AMT_PAYMENT = 0 AND AMT_INSTALMENT = 0 THEN NULL ELSE AMT_PAYMENT / AMT_INSTALMENT END AS pp,
    AMT_INSTALMENT - AMT_PAYMENT AS pd,
    CASE WHEN de IS NULL OR di IS NULL THEN 0.0 ELSE greatest(de - di, 0.0) END AS dpd,
    CASE WHEN de IS NULL OR di IS NULL THEN 0.0 ELSE greatest(di - de, 0.0) END AS dbd
  FROM i
)
SELECT SK_ID_CURR, avg(pp) AS INSTAL_PAYMENT_PERC_MEAN, var_samp(pp) AS INSTAL_PAYMENT_PERC_VAR,
  avg(pd) AS INSTAL_PAYMENT_DIFF_MEAN, var_samp(pd) AS INSTAL_PAYMENT_DIFF_VAR,
  max(dpd) AS INSTAL_DPD_MAX, avg(dpd) AS INSTAL_DPD_MEAN, coalesce(sum(dpd), 0) AS INSTAL_DPD_SUM,
  max(dbd) AS INSTAL_DBD_MAX, avg(dbd) AS INSTAL_DBD_MEAN, coalesce(sum(dbd), 0) AS INSTAL_DBD_SUM
FROM d GROUP BY SK_ID_CURR
"""
