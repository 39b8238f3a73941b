"""The ledger of instalments: what was paid towards each one, and when it was settled.

Payments of an instalment are first summed per day, so that its running total has
one row for each day, however many payments or re-sent rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.arith import positive_part
from riskloom.sources.tables import read_table

#: What names an instalment.
INSTALMENT = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
#: An instalment is settled if no more than this is open.
OPEN = 0.01


def ledger(payments: DataFrame) -> DataFrame:
    """One row per instalment of ``payments``; rows that are equal in every column count once.

    PAYMENTS and PAID_AMOUNT cover all payments with an amount. SETTLED_DAY is the
    first payment day on which the total so far covers the instalment, and DAYS_LATE
    how long after the due day that is; both are missing while it is open.
    """
    per_day = payments.dropDuplicates().groupBy(*INSTALMENT, F.col("DAYS_ENTRY_PAYMENT").alias("DAY")).agg(
        F.count("AMT_PAYMENT").alias("_n"), F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("_paid")
    )
    # A payment without a day settles nothing: such rows come last and are never asked for their total.
    so_far = Window.partitionBy(*INSTALMENT).orderBy(F.col("DAY").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.sum("_paid").over(so_far) >= F.col("AMT_INSTALMENT") - OPEN
    lines = per_day.withColumn("_settled", F.when(covered, F.col("DAY"))).groupBy(*INSTALMENT).agg(
        F.sum("_n").alias("PAYMENTS"), F.sum("_paid").alias("PAID_AMOUNT"), F.min("_settled").alias("SETTLED_DAY")
    )
    late = F.when(F.col("SETTLED_DAY").isNotNull(), positive_part(F.col("SETTLED_DAY") - F.col("DAYS_INSTALMENT")))
    return lines.withColumn("DAYS_LATE", late)


def instalment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per instalment due: payments, amount paid, day settled and days late."""
    return ledger(read_table(spark, data_dir, "installments_payments"))


LEDGER_SQL = """
WITH p AS (SELECT DISTINCT * FROM installments_payments),
t AS (
  SELECT *, sum(coalesce(AMT_PAYMENT, 0)) OVER (
    PARTITION BY SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT
    ORDER BY DAYS_ENTRY_PAYMENT NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far
  FROM p
), s AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
    count(AMT_PAYMENT) AS PAYMENTS, coalesce(sum(AMT_PAYMENT), 0) AS PAID_AMOUNT,
    min(CASE WHEN so_far >= AMT_INSTALMENT - 0.01 THEN DAYS_ENTRY_PAYMENT END) AS SETTLED_DAY
  FROM t GROUP BY ALL
)
SELECT *, greatest(SETTLED_DAY - DAYS_INSTALMENT, CASE WHEN SETTLED_DAY IS NOT NULL THEN 0 END) AS DAYS_LATE FROM s
"""
