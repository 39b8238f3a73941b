"""Fitted preprocessing reported as tables: codes, fills, scales, names, types, folds.

Each job fits on the applicant table (labelled rows where the fit must not see
scoring rows) and returns what was fitted, one row per column or per column
and value, so it can be stored, inspected and applied by the matrix builders.
All fits are long-form aggregations; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.arith import finite_or_null, nan_to_null
from riskloom.operators.clean import clean_name_column, downcast_plan, numeric_columns, string_columns
from riskloom.operators.encode import label_codes, value_counts_long
from riskloom.operators.encode import one_hot as indicators
from riskloom.operators.folds import assign_folds, stratified_holdout
from riskloom.operators.quantiles import quantiles
from riskloom.session import job_dir
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _feature_long(app: DataFrame) -> tuple[DataFrame, list[str]]:
    """Labelled rows of every numeric feature in long form, infinities as missing."""
    lab = app.where(F.col("TARGET").isNotNull())
    cols = numeric_columns(lab, exclude=[KEY, "TARGET"])
    long = lab.select(*[finite_or_null(c).alias(c) for c in cols]).unpivot([], cols, "COLUMN_NAME", "_v")
    return long, cols


def _column_names(spark: SparkSession, cols: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in cols], "COLUMN_NAME string")


def median_fills(app: DataFrame) -> DataFrame:
    """(COLUMN_NAME, FILL_VALUE): median of each feature over labelled rows."""
    long, cols = _feature_long(app)
    med = quantiles(long, "_v", ["COLUMN_NAME"], [0.5]).select(
        "COLUMN_NAME", F.element_at("QUANTILES", 1).alias("FILL_VALUE")
    )
    return _column_names(app.sparkSession, cols).join(med, "COLUMN_NAME", "left")


def standard_params(app: DataFrame) -> DataFrame:
    """(COLUMN_NAME, MEAN, STD) of median-filled features over labelled rows."""
    long, _ = _feature_long(app)
    fills = median_fills(app).where(F.col("FILL_VALUE").isNotNull())
    filled = long.join(F.broadcast(fills), "COLUMN_NAME").select(
        "COLUMN_NAME", F.coalesce(F.col("_v"), F.col("FILL_VALUE")).alias("_x")
    )
    return filled.groupBy("COLUMN_NAME").agg(
        nan_to_null(F.avg("_x")).alias("MEAN"), nan_to_null(F.stddev_pop("_x")).alias("STD")
    )


def minmax_params(app: DataFrame) -> DataFrame:
    """(COLUMN_NAME, MIN, MAX) of mean-filled features over labelled rows."""
    long, _ = _feature_long(app)
    means = long.groupBy("COLUMN_NAME").agg(F.avg("_v").alias("_m")).where(F.col("_m").isNotNull())
    filled = long.join(F.broadcast(means), "COLUMN_NAME").select(
        "COLUMN_NAME", F.coalesce(F.col("_v"), F.col("_m")).alias("_x")
    )
    return filled.groupBy("COLUMN_NAME").agg(F.min("_x").alias("MIN"), F.max("_x").alias("MAX"))


def dummy_names(app: DataFrame) -> DataFrame:
    """Indicator names of every text value, their cleaned form, and case-blind collisions."""
    cols = string_columns(app)
    values = value_counts_long(app, cols).select("COLUMN_NAME", "VALUE")
    named = values.select(
        "COLUMN_NAME",
        "VALUE",
        F.concat(F.col("COLUMN_NAME"), F.lit("_"), F.col("VALUE")).alias("DUMMY_NAME"),
    ).withColumn("CLEAN_NAME", clean_name_column(F.col("DUMMY_NAME")))
    w = Window.partitionBy(F.lower(F.col("CLEAN_NAME")))
    return named.withColumn("COLLIDES", F.count(F.lit(1)).over(w) > 1)


def numeric_status(balance: DataFrame) -> DataFrame:
    """STATUS read as a decimal number after trimming; anything else missing."""
    s = F.trim(F.col("STATUS"))
    num = F.when(s.rlike(NUMBER_PATTERN), F.expr("try_cast(trim(STATUS) AS DOUBLE)"))
    return balance.select("SK_ID_BUREAU", "MONTHS_BALANCE", finite_or_null(num).alias("STATUS_NUM"))


# ---------------------------------------------------------------- jobs


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for every applicant text column, fitted on all rows."""
    app = read_table(spark, data_dir, "application")
    return label_codes(app, string_columns(app))


#: Tables whose text columns become indicators.
CODED_TABLES = ("application", "previous_application", "bureau", "bureau_balance", "pos_cash_balance", "credit_card_balance")


def one_hot(spark: SparkSession, data_dir: str, null_category: bool = True) -> DataFrame:
    """The applicant table with each text column replaced by one 0/1 column per value.

    With ``null_category`` a missing value has a column of its own, ``COLUMN_nan``.
    The history tables are encoded alike. All tables are stored side by side in one
    folder, and with them ``names``, which lists the new columns of each table.
    """
    folder, names = job_dir(spark, "one_hot"), []
    for table in CODED_TABLES:
        df = read_table(spark, data_dir, table)
        encoded, new = indicators(df, string_columns(df), null_category=null_category)
        encoded.write.parquet(f"{folder}/{table}")
        names += [(table, n) for n in new]
    spark.createDataFrame(names, "TABLE_NAME string, DUMMY_NAME string").write.parquet(f"{folder}/names")
    return spark.read.parquet(f"{folder}/application")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill value of every numeric applicant feature, fitted on labelled rows."""
    return median_fills(read_table(spark, data_dir, "application"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each median-filled feature on labelled rows."""
    return standard_params(read_table(spark, data_dir, "application"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of each mean-filled feature on labelled rows."""
    return minmax_params(read_table(spark, data_dir, "application"))


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator names of applicant text values, cleaned, with collisions flagged."""
    return dummy_names(read_table(spark, data_dir, "application"))


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest storage type of each numeric applicant column from its range."""
    return downcast_plan(read_table(spark, data_dir, "application"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bureau status as a number where it is one."""
    return numeric_status(read_table(spark, data_dir, "bureau_balance"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application", [KEY, "TARGET"]).where(F.col("TARGET").isNotNull())


def stratified_holdout_job(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled applicants split into training and a holdout keeping the default ratio."""
    return stratified_holdout(_labelled(spark, data_dir), KEY, "TARGET", fraction, seed).select(
        KEY, "TARGET", "IN_HOLDOUT"
    )


def kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled applicants in k shuffled folds of equal size."""
    return assign_folds(_labelled(spark, data_dir), KEY, k, seed).select(KEY, "FOLD")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled applicants in k folds that keep the default ratio."""
    return assign_folds(_labelled(spark, data_dir), KEY, k, seed, stratify="TARGET").select(KEY, "TARGET", "FOLD")


# ---------------------------------------------------------------- SQL twins (DuckDB dialect)

NUMERIC_STATUS_SQL = """
SELECT SK_ID_BUREAU, MONTHS_BALANCE,
  CASE WHEN regexp_matches(trim(STATUS), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
       THEN try_cast(trim(STATUS) AS DOUBLE) END AS STATUS_NUM
FROM bureau_balance
"""


LABEL_CODES_SQL = """
WITH l AS (
  UNPIVOT (SELECT coalesce(NAME_CONTRACT_TYPE, 'missing') AS NAME_CONTRACT_TYPE, coalesce(CODE_GENDER, 'missing') AS CODE_GENDER, coalesce(FLAG_OWN_CAR, 'missing') AS FLAG_OWN_CAR, coalesce(FLAG_OWN_REALTY, 'missing') AS FLAG_OWN_REALTY, coalesce(NAME_TYPE_SUITE, 'missing') AS NAME_TYPE_SUITE, coalesce(NAME_INCOME_TYPE, 'missing') AS NAME_INCOME_TYPE, coalesce(NAME_EDUCATION_TYPE, 'missing') AS NAME_EDUCATION_TYPE, coalesce(NAME_FAMILY_STATUS, 'missing') AS NAME_FAMILY_STATUS, coalesce(NAME_HOUSING_TYPE, 'missing') AS NAME_HOUSING_TYPE, coalesce(OCCUPATION_TYPE, 'missing') AS OCCUPATION_TYPE, coalesce(WEEKDAY_APPR_PROCESS_START, 'missing') AS WEEKDAY_APPR_PROCESS_START, coalesce(ORGANIZATION_TYPE, 'missing') AS ORGANIZATION_TYPE FROM application)
  ON NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE
  INTO NAME COLUMN_NAME VALUE VALUE
), d AS (SELECT DISTINCT COLUMN_NAME, VALUE FROM l)
SELECT COLUMN_NAME, VALUE, (row_number() OVER (PARTITION BY COLUMN_NAME ORDER BY VALUE) - 1)::INTEGER AS CODE
FROM d
"""
