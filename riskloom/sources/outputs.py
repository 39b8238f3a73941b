"""Sinks and stored results: prediction files, feature tables, the experiment log.

Prediction files are headered CSV with ``SK_ID_CURR,TARGET``. They are written
by the executors as part files (one file only on request, for small outputs);
the blends read them back per model, skipping models whose file is absent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREDICTION_SCHEMA = "SK_ID_CURR long, TARGET double"
LOG_SCHEMA = "Experiment string, AUC double"


def write_predictions(df: DataFrame, path: str, score: str = "TARGET", single_file: bool = False) -> str:
    """Write key and score as a headered CSV folder ``SK_ID_CURR,TARGET``."""
    out = df.select(F.col("SK_ID_CURR").cast("long"), F.col(score).cast("double").alias("TARGET"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(PREDICTION_SCHEMA).csv(path)


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_predictions(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Long (MODEL, SK_ID_CURR, SCORE) table from per-model files; absent files are skipped.

    Raises if no file exists, so a blend never runs on nothing.
    """
    parts = []
    for model, path in paths.items():
        if exists(spark, path):
            p = read_predictions(spark, path)
            parts.append(p.select(F.lit(model).alias("MODEL"), "SK_ID_CURR", F.col("TARGET").alias("SCORE")))
    if not parts:
        raise FileNotFoundError("none of the prediction files exists")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_features(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def append_results(spark: SparkSession, path: str, rows: DataFrame) -> str:
    """Append (Experiment, AUC) rows to the experiment log table, AUC to six decimals."""
    rows.select(
        F.col("Experiment").cast("string"), F.round(F.col("AUC").cast("double"), 6).alias("AUC")
    ).write.mode("append").parquet(path)
    return path
