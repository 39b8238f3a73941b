"""Credit-bureau history reduced to one row per applicant, per recipe.

Each recipe is one ``groupBy(SK_ID_CURR).agg(...)`` over the bureau table (the
status and credit-type counts are conditional aggregates in the same pass).
The wide recipe first reduces the monthly history to one row per bureau
credit, attaches it by ``SK_ID_BUREAU``, and then aggregates to the applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arith import ieee_div
from riskloom.operators.clean import null_sentinels
from riskloom.operators.encode import fit_vocabulary, share_exprs
from riskloom.operators.rollup import count_where, rollup, row_count, segment_exprs, spec_exprs, stat_expr
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"
DAYS_CODE = 365243

BASIC_SPEC = [
    ("DAYS_CREDIT", ["min", "max", "mean"]),
    ("CREDIT_DAY_OVERDUE", ["max", "mean"]),
    ("DAYS_CREDIT_ENDDATE", ["min", "max", "mean"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["max", "mean"]),
    ("CNT_CREDIT_PROLONG", ["sum", "mean"]),
    ("AMT_CREDIT_SUM", ["max", "mean", "sum"]),
    ("AMT_CREDIT_SUM_DEBT", ["max", "mean", "sum"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["max", "mean", "sum"]),
    ("DAYS_CREDIT_UPDATE", ["min", "max", "mean"]),
    ("AMT_ANNUITY", ["max", "mean"]),
]

ADVANCED_SPEC = [
    ("DAYS_CREDIT", ["min", "max", "mean", "std"]),
    ("CREDIT_DAY_OVERDUE", ["max", "mean", "sum"]),
    ("DAYS_CREDIT_ENDDATE", ["min", "max", "mean"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["max", "mean"]),
    ("CNT_CREDIT_PROLONG", ["sum", "mean", "max"]),
    ("AMT_CREDIT_SUM", ["max", "mean", "sum", "std"]),
    ("AMT_CREDIT_SUM_DEBT", ["max", "mean", "sum", "std"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["max", "mean", "sum"]),
    ("DAYS_CREDIT_UPDATE", ["min", "max", "mean"]),
    ("AMT_ANNUITY", ["max", "mean", "sum"]),
]

LEAN_SPEC = [
    ("DAYS_CREDIT", ["min", "max", "mean", "var"]),
    ("DAYS_CREDIT_ENDDATE", ["min", "max", "mean"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["mean"]),
    ("AMT_CREDIT_SUM", ["max", "mean", "sum"]),
]

COMPACT_SPEC = LEAN_SPEC + [
    ("AMT_ANNUITY", ["mean"]),
    ("CREDIT_DAY_OVERDUE", ["max", "mean"]),
    ("AMT_CREDIT_SUM_DEBT", ["max", "mean", "sum"]),
]

WIDE_SPEC = [
    ("DAYS_CREDIT", ["min", "max", "mean", "var"]),
    ("DAYS_CREDIT_ENDDATE", ["min", "max", "mean"]),
    ("DAYS_CREDIT_UPDATE", ["mean"]),
    ("CREDIT_DAY_OVERDUE", ["max", "mean"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["mean"]),
    ("AMT_CREDIT_SUM", ["max", "mean", "sum"]),
    ("AMT_CREDIT_SUM_DEBT", ["max", "mean", "sum"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["mean"]),
    ("AMT_CREDIT_SUM_LIMIT", ["mean", "sum"]),
    ("AMT_ANNUITY", ["max", "mean"]),
    ("CNT_CREDIT_PROLONG", ["sum"]),
    ("MONTHS_BALANCE_MIN", ["min"]),
    ("MONTHS_BALANCE_MAX", ["max"]),
    ("MONTHS_BALANCE_SIZE", ["mean", "sum"]),
]

# Credit types counted by the advanced recipe: (output name part, stored value).
CREDIT_TYPE_COUNTS = [
    ("CONSUMER_CREDIT", "Consumer credit"),
    ("CREDIT_CARD", "Credit card"),
    ("MORTGAGE", "Mortgage"),
    ("CAR_LOAN", "Car loan"),
]

WIDE_CATEGORIES = ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"]


def status_counts(prefix: str = "BUREAU") -> list:
    return [
        row_count().alias(f"{prefix}_COUNT"),
        count_where(F.col("CREDIT_ACTIVE") == "Active").alias(f"{prefix}_ACTIVE_COUNT"),
        count_where(F.col("CREDIT_ACTIVE") == "Closed").alias(f"{prefix}_CLOSED_COUNT"),
    ]


def basic_rollup(bureau: DataFrame) -> DataFrame:
    return rollup(bureau, KEY, BASIC_SPEC, "BUREAU", status_counts())


def advanced_rollup(bureau: DataFrame) -> DataFrame:
    extra = status_counts() + [
        stat_expr(F.col("AMT_CREDIT_SUM_DEBT"), "sum").alias("_debt"),
        stat_expr(F.col("AMT_CREDIT_SUM_OVERDUE"), "sum").alias("_over"),
        stat_expr(F.col("AMT_CREDIT_SUM"), "sum").alias("_cred"),
        stat_expr(F.col("DAYS_CREDIT_ENDDATE"), "mean").alias("_end"),
        stat_expr(F.col("DAYS_CREDIT"), "mean").alias("_start"),
        F.count_distinct("CREDIT_TYPE").alias("BUREAU_CREDIT_TYPE_COUNT"),
    ]
    extra += [count_where(F.col("CREDIT_TYPE") == v).alias(f"BUREAU_{n}_COUNT") for n, v in CREDIT_TYPE_COUNTS]
    agg = rollup(bureau, KEY, ADVANCED_SPEC, "BUREAU", extra)
    return agg.select(
        *[c for c in agg.columns if not c.startswith("_") and c not in {f"BUREAU_{n}_COUNT" for n, _ in CREDIT_TYPE_COUNTS}
          and c != "BUREAU_CREDIT_TYPE_COUNT"],
        ieee_div("BUREAU_ACTIVE_COUNT", "BUREAU_COUNT").alias("BUREAU_ACTIVE_RATIO"),
        ieee_div("BUREAU_CLOSED_COUNT", "BUREAU_COUNT").alias("BUREAU_CLOSED_RATIO"),
        ieee_div("_debt", "_cred").alias("BUREAU_DEBT_CREDIT_RATIO"),
        ieee_div("_over", "_cred").alias("BUREAU_OVERDUE_RATIO"),
        (F.col("_end") - F.col("_start")).alias("BUREAU_AVG_CREDIT_LENGTH"),
        "BUREAU_CREDIT_TYPE_COUNT",
        *[f"BUREAU_{n}_COUNT" for n, _ in CREDIT_TYPE_COUNTS],
    )


def lean_rollup(bureau: DataFrame) -> DataFrame:
    return rollup(bureau, KEY, LEAN_SPEC, "BURO")


def compact_rollup(bureau: DataFrame) -> DataFrame:
    return rollup(null_sentinels(bureau, DAYS_CODE, contains="DAYS"), KEY, COMPACT_SPEC, "BURO")


def credit_months(balance: DataFrame) -> DataFrame:
    """Monthly history reduced to one row per bureau credit: first/last month, months recorded."""
    return (
        balance.where(F.col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(
            F.min("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MIN"),
            F.max("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MAX"),
            F.count(F.lit(1)).cast("double").alias("MONTHS_BALANCE_SIZE"),
        )
    )


def with_credit_months(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Bureau rows with their credit's monthly rollup (missing when it has none)."""
    return bureau.join(credit_months(balance), "SK_ID_BUREAU", "left")


def monthly_rollup(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Applicant-level rollup of the per-credit monthly figures."""
    b = with_credit_months(bureau.select(KEY, "SK_ID_BUREAU"), balance)
    spec = [("MONTHS_BALANCE_MIN", ["min"]), ("MONTHS_BALANCE_MAX", ["max"]), ("MONTHS_BALANCE_SIZE", ["mean", "sum"])]
    return rollup(b, KEY, spec, "BURO").select(
        KEY,
        F.col("BURO_MONTHS_BALANCE_MIN_MIN"),
        F.col("BURO_MONTHS_BALANCE_MAX_MAX"),
        F.col("BURO_MONTHS_BALANCE_SIZE_MEAN"),
        F.col("BURO_MONTHS_BALANCE_SIZE_SUM"),
    )


def wide_rollup(bureau: DataFrame, balance: DataFrame, vocab: dict | None = None) -> DataFrame:
    """Statistics, monthly rollups, category shares, and the spec over active and closed credits."""
    if vocab is None:
        vocab = fit_vocabulary(bureau, WIDE_CATEGORIES)
    b = with_credit_months(bureau, balance)
    aggs = spec_exprs(WIDE_SPEC, "BURO") + share_exprs(WIDE_CATEGORIES, vocab, "BURO")
    aggs += segment_exprs(WIDE_SPEC, "ACTIVE", F.col("CREDIT_ACTIVE") == "Active")
    aggs += segment_exprs(WIDE_SPEC, "CLOSED", F.col("CREDIT_ACTIVE") == "Closed")
    return b.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)


# ---------------------------------------------------------------- jobs


def bureau_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic recipe's 26 bureau statistics and three credit counts per applicant."""
    return basic_rollup(read_table(spark, data_dir, "bureau"))


def bureau_features_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advanced recipe's 45 bureau columns: statistics, counts, ratios, credit length."""
    return advanced_rollup(read_table(spark, data_dir, "bureau"))


def bureau_features_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lean recipe's eleven bureau statistics per applicant."""
    return lean_rollup(read_table(spark, data_dir, "bureau"))


def bureau_features_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact recipe's seventeen bureau statistics after nulling day codes."""
    return compact_rollup(read_table(spark, data_dir, "bureau"))


def bureau_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide recipe's bureau block with monthly rollups, shares and segments."""
    return wide_rollup(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


def bureau_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bureau history reduced to each credit, then to each applicant."""
    return monthly_rollup(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


# ---------------------------------------------------------------- SQL twins (DuckDB dialect)

LEAN_ROLLUP_SQL = """
SELECT SK_ID_CURR,
  min(DAYS_CREDIT) AS BURO_DAYS_CREDIT_MIN, max(DAYS_CREDIT) AS BURO_DAYS_CREDIT_MAX,
  avg(DAYS_CREDIT) AS BURO_DAYS_CREDIT_MEAN, var_samp(DAYS_CREDIT) AS BURO_DAYS_CREDIT_VAR,
  min(DAYS_CREDIT_ENDDATE) AS BURO_DAYS_CREDIT_ENDDATE_MIN, max(DAYS_CREDIT_ENDDATE) AS BURO_DAYS_CREDIT_ENDDATE_MAX,
  avg(DAYS_CREDIT_ENDDATE) AS BURO_DAYS_CREDIT_ENDDATE_MEAN,
  avg(AMT_CREDIT_MAX_OVERDUE) AS BURO_AMT_CREDIT_MAX_OVERDUE_MEAN,
  max(AMT_CREDIT_SUM) AS BURO_AMT_CREDIT_SUM_MAX, avg(AMT_CREDIT_SUM) AS BURO_AMT_CREDIT_SUM_MEAN,
  coalesce(sum(AMT_CREDIT_SUM), 0) AS BURO_AMT_CREDIT_SUM_SUM
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

MONTHLY_ROLLUP_SQL = """
WITH c AS (
  SELECT SK_ID_BUREAU, min(MONTHS_BALANCE)::DOUBLE AS mn, max(MONTHS_BALANCE)::DOUBLE AS mx, count(*)::DOUBLE AS sz
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
)
SELECT b.SK_ID_CURR, min(c.mn) AS BURO_MONTHS_BALANCE_MIN_MIN, max(c.mx) AS BURO_MONTHS_BALANCE_MAX_MAX,
  avg(c.sz) AS BURO_MONTHS_BALANCE_SIZE_MEAN, coalesce(sum(c.sz), 0) AS BURO_MONTHS_BALANCE_SIZE_SUM
FROM bureau b LEFT JOIN c USING (SK_ID_BUREAU) WHERE b.SK_ID_CURR IS NOT NULL GROUP BY b.SK_ID_CURR
"""


BASIC_ROLLUP_SQL = """
SELECT SK_ID_CURR,
  min(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MIN,
  max(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX,
  avg(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
  max(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MAX,
  avg(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MEAN,
  min(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MIN,
  max(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MAX,
  avg(DAYS_CREDIT_ENDDATE) AS BUREAU_DAYS_CREDIT_ENDDATE_MEAN,
  max(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MAX,
  avg(AMT_CREDIT_MAX_OVERDUE) AS BUREAU_AMT_CREDIT_MAX_OVERDUE_MEAN,
  coalesce(sum(CNT_CREDIT_PROLONG), 0) AS BUREAU_CNT_CREDIT_PROLONG_SUM,
  avg(CNT_CREDIT_PROLONG) AS BUREAU_CNT_CREDIT_PROLONG_MEAN,
  max(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MAX,
  avg(AMT_CREDIT_SUM) AS BUREAU_AMT_CREDIT_SUM_MEAN,
  coalesce(sum(AMT_CREDIT_SUM), 0) AS BUREAU_AMT_CREDIT_SUM_SUM,
  max(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MAX,
  avg(AMT_CREDIT_SUM_DEBT) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
  max(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MAX,
  avg(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_MEAN,
  coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0) AS BUREAU_AMT_CREDIT_SUM_OVERDUE_SUM,
  min(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MIN,
  max(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MAX,
  avg(DAYS_CREDIT_UPDATE) AS BUREAU_DAYS_CREDIT_UPDATE_MEAN,
  max(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MAX,
  avg(AMT_ANNUITY) AS BUREAU_AMT_ANNUITY_MEAN,
  count(*)::BIGINT AS BUREAU_COUNT,
  nullif(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0)::BIGINT AS BUREAU_ACTIVE_COUNT,
  nullif(count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0)::BIGINT AS BUREAU_CLOSED_COUNT
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""
