"""Declared schemas of the credit tables and a pruned reader.

Every table is read with its declared schema so that no job pays for type
inference, and callers name the columns they use so the Parquet scan reads
only those (``ReadSchema`` in the plan shows the pruned set).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

L, I, D, S, T = LongType(), IntegerType(), DoubleType(), StringType(), TimestampType()

# Applicant table: key, label, then the raw columns in stored order.
_APPLICATION = (
    [("SK_ID_CURR", L), ("TARGET", I)]
    + [(c, S) for c in ("NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY")]
    + [(c, D) for c in ("CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE")]
    + [(c, S) for c in ("NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
                        "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE")]
    + [(c, D) for c in ("REGION_POPULATION_RELATIVE", "DAYS_BIRTH", "DAYS_EMPLOYED",
                        "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "OWN_CAR_AGE")]
    + [(c, L) for c in ("FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE",
                        "FLAG_PHONE", "FLAG_EMAIL")]
    + [("OCCUPATION_TYPE", S), ("CNT_FAM_MEMBERS", D), ("REGION_RATING_CLIENT", L),
       ("REGION_RATING_CLIENT_W_CITY", L), ("WEEKDAY_APPR_PROCESS_START", S),
       ("HOUR_APPR_PROCESS_START", L), ("ORGANIZATION_TYPE", S)]
    + [(c, D) for c in ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "YEARS_BEGINEXPLUATATION_AVG",
                        "OBS_30_CNT_SOCIAL_CIRCLE", "DEF_30_CNT_SOCIAL_CIRCLE",
                        "OBS_60_CNT_SOCIAL_CIRCLE", "DEF_60_CNT_SOCIAL_CIRCLE",
                        "DAYS_LAST_PHONE_CHANGE")]
    + [(f"FLAG_DOCUMENT_{i}", L) for i in range(2, 22)]
    + [(f"AMT_REQ_CREDIT_BUREAU_{p}", D) for p in ("HOUR", "DAY", "WEEK", "MON", "QRT", "YEAR")]
)

_BUREAU = [
    ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
    ("DAYS_CREDIT", D), ("CREDIT_DAY_OVERDUE", D), ("DAYS_CREDIT_ENDDATE", D),
    ("DAYS_ENDDATE_FACT", D), ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", D),
    ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D),
    ("AMT_CREDIT_SUM_OVERDUE", D), ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", D), ("AMT_ANNUITY", D),
]

_BUREAU_BALANCE = [("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S)]

_PREVIOUS = [
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
    ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_DOWN_PAYMENT", D), ("AMT_GOODS_PRICE", D),
    ("WEEKDAY_APPR_PROCESS_START", S), ("HOUR_APPR_PROCESS_START", D), ("RATE_DOWN_PAYMENT", D),
    ("NAME_CASH_LOAN_PURPOSE", S), ("NAME_CONTRACT_STATUS", S), ("DAYS_DECISION", D),
    ("NAME_PAYMENT_TYPE", S), ("CODE_REJECT_REASON", S), ("NAME_CLIENT_TYPE", S),
    ("NAME_PORTFOLIO", S), ("CNT_PAYMENT", D), ("NAME_YIELD_GROUP", S), ("DAYS_FIRST_DRAWING", D),
    ("DAYS_FIRST_DUE", D), ("DAYS_LAST_DUE_1ST_VERSION", D), ("DAYS_LAST_DUE", D),
    ("DAYS_TERMINATION", D), ("NFLAG_INSURED_ON_APPROVAL", D),
]

_INSTALMENTS = [
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D), ("NUM_INSTALMENT_NUMBER", L),
    ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D), ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
    ("RECORDED_AT", T),
]

_POS = [
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("CNT_INSTALMENT", D),
    ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
]

_CARDS = [
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
    ("AMT_CREDIT_LIMIT_ACTUAL", D), ("AMT_DRAWINGS_ATM_CURRENT", D), ("AMT_DRAWINGS_CURRENT", D),
    ("AMT_DRAWINGS_OTHER_CURRENT", D), ("AMT_DRAWINGS_POS_CURRENT", D), ("AMT_INST_MIN_REGULARITY", D),
    ("AMT_PAYMENT_CURRENT", D), ("AMT_PAYMENT_TOTAL_CURRENT", D), ("AMT_RECEIVABLE_PRINCIPAL", D),
    ("AMT_RECIVABLE", D), ("AMT_TOTAL_RECEIVABLE", D), ("CNT_DRAWINGS_ATM_CURRENT", D),
    ("CNT_DRAWINGS_CURRENT", L), ("CNT_DRAWINGS_OTHER_CURRENT", D), ("CNT_DRAWINGS_POS_CURRENT", D),
    ("CNT_INSTALMENT_MATURE_CUM", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
]

_MODEL_SCORES = [("MODEL", S), ("SK_ID_CURR", L), ("SCORE", D)]
_EXPERIMENT_LOG = [("Experiment", S), ("AUC", D)]


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "application": _struct(_APPLICATION),
    "bureau": _struct(_BUREAU),
    "bureau_balance": _struct(_BUREAU_BALANCE),
    "previous_application": _struct(_PREVIOUS),
    "installments_payments": _struct(_INSTALMENTS),
    "pos_cash_balance": _struct(_POS),
    "credit_card_balance": _struct(_CARDS),
    "model_scores": _struct(_MODEL_SCORES),
    "experiment_log": _struct(_EXPERIMENT_LOG),
}

SOURCE_TABLES = (
    "application", "bureau", "bureau_balance", "previous_application",
    "installments_payments", "pos_cash_balance", "credit_card_balance",
)

HISTORY_TABLES = (
    "bureau", "bureau_balance", "previous_application",
    "installments_payments", "pos_cash_balance", "credit_card_balance",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read one stored table with its declared schema, optionally pruned."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int) -> DataFrame:
    """The records of a stored table as a stream, oldest file first. ``path`` is a folder of Parquet files or a single one."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return reader.parquet(path)
    folder, _, file = path.rpartition("/")
    return reader.option("pathGlobFilter", file).parquet(folder)
