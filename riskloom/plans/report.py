"""The exploratory risk report and the ingest job, as stored result tables.

The report gathers class balance, the columns with the most missing values,
the default-rate charts' numbers (by decile, refusals, active credits,
lateness and card utilisation) and the correlation table, writes each as a
table under one folder, and returns an index of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans import profile, rates
from riskloom.session import job_dir
from riskloom.sources.ingest import ingest
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"


def report_parts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    app = read_table(spark, data_dir, "application")
    balance = profile.value_share_table(app.select(KEY, "TARGET")).where(F.col("COLUMN_NAME") == "TARGET")
    return {
        "class_balance": balance,
        "missing_values": profile.missing_table(app, 30),
        "default_rate_by_decile": rates.decile_rates(app),
        "default_rate_by_refusals": rates.rate_by_refusals(spark, data_dir),
        "default_rate_by_active_credits": rates.rate_by_active_credits(spark, data_dir),
        "default_rate_by_lateness": rates.rate_by_lateness(spark, data_dir),
        "default_rate_by_utilization": rates.rate_by_utilization(spark, data_dir),
        "default_rate_by_category": rates.rate_by_category(spark, data_dir),
        "correlations": profile.correlation_matrix(spark, data_dir),
    }


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every part of the risk report; one row per part with its row count and folder."""
    root = job_dir(spark, "risk_report")
    rows = []
    for name, df in report_parts(spark, data_dir).items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "REPORT string, ROWS long, PATH string")


def raw_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven source tables with declared types, quarantine bad rows, store clean tables."""
    return ingest(spark, data_dir, job_dir(spark, "raw_table_ingest"))
