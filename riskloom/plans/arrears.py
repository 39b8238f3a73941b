"""How bureau credits move between arrears states from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table


def monthly_status(balance: DataFrame) -> DataFrame:
    """One row per credit and month; a month with several different statuses is left out."""
    found = balance.groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.min("STATUS").alias("STATUS"), F.max("STATUS").alias("_other"))
    return found.where(F.col("STATUS") == F.col("_other")).drop("_other")


def roll_rates(balance: DataFrame) -> DataFrame:
    """FROM_STATUS, TO_STATUS, MOVES and SHARE of all moves from one month to the very next.

    A gap in a credit's months gives no move. The window of a credit holds one row
    for each of its months.
    """
    months = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    following = F.lead(F.struct("MONTHS_BALANCE", "STATUS")).over(months)
    moves = monthly_status(balance).withColumn("_next", following).where(F.col("_next.MONTHS_BALANCE") == F.col("MONTHS_BALANCE") + 1)
    counts = moves.groupBy(F.col("STATUS").alias("FROM_STATUS"), F.col("_next.STATUS").alias("TO_STATUS")).agg(F.count("*").alias("MOVES"))
    return counts.withColumn("SHARE", F.col("MOVES") / F.sum("MOVES").over(Window.partitionBy("FROM_STATUS")))


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the moves between arrears states over all bureau credits."""
    return roll_rates(read_table(spark, data_dir, "bureau_balance"))


ROLL_RATES_SQL = """
WITH m AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE, min(STATUS) AS STATUS FROM bureau_balance
  GROUP BY ALL HAVING count(DISTINCT STATUS) = 1
), c AS (
  SELECT a.STATUS AS FROM_STATUS, b.STATUS AS TO_STATUS, count(*) AS MOVES
  FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY ALL
)
SELECT *, MOVES / sum(MOVES) OVER (PARTITION BY FROM_STATUS) AS SHARE FROM c
"""
