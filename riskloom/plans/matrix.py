"""Applicant feature matrices: raw columns, derived columns, history rollups.

Every history table is rolled up to one row per applicant first, and only
then left-joined on ``SK_ID_CURR``; all rollups come out hash-partitioned on
that key, so the joins line up without re-shuffling the rollups. Applicants
without history keep their row with missing rollup columns.

The lean, compact and wide builders also clean column names, split labelled
from unlabelled rows and store both in one pass as the ``SPLIT=train`` and
``SPLIT=test`` partitions of a Parquet table under the shared working folder;
the stored table is read back, which also cuts the plan's lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.clean import (
    apply_downcast,
    clean_name,
    downcast_plan,
    null_non_finite,
    null_sentinels,
    numeric_columns,
    string_columns,
)
from riskloom.operators.encode import apply_label_codes, fit_vocabulary, label_codes, one_hot
from riskloom.plans import application as appf
from riskloom.plans import bureau, cards, installments, pos, previous
from riskloom.session import job_dir, stored
from riskloom.sources.outputs import save_features
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"
DAYS_CODE = 365243


def enrich(base: DataFrame, rollups: Sequence[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join one-row-per-key tables onto the base; the base keeps its row count."""
    out = base
    for r in rollups:
        out = out.join(r, key, "left")
    return out


def label_encoded(df: DataFrame, app: DataFrame) -> DataFrame:
    """``df`` with its text columns, which come from ``app``, replaced by codes fitted on all rows (labelled and unlabelled).

    The codes are looked up beside the key alone: each lookup is a join, and carrying
    hundreds of columns through every one of them would take longer than the rest.
    """
    cols = string_columns(df)
    if not cols:
        return df
    texts = app.select(KEY, *cols)
    # Stored codes have a known size, so Spark broadcasts them unless they are many.
    coded = apply_label_codes(texts, stored(label_codes(texts, cols), "label_codes"), cols)
    return df.drop(*cols).join(coded, KEY, "left").select(*df.columns)


def unique_clean_names(df: DataFrame) -> DataFrame:
    """Clean every column name; later names that collide ignoring case get a numeric suffix."""
    seen: set[str] = set()
    names = []
    for c in df.columns:
        n = clean_name(c) or "COLUMN"
        base, i = n, 1
        while n.lower() in seen:
            i += 1
            n = f"{base}_{i}"
        seen.add(n.lower())
        names.append(n)
    return df.toDF(*names)


# ---------------------------------------------------------------- matrices


def basic_applicants(application: DataFrame) -> DataFrame:
    """Applicant columns of the basic recipe, each from the applicant's own row."""
    app = appf.clean_days_employed(application)
    return app.select(*app.columns, *appf.basic_columns(app))


def basic_history(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """The basic recipe's five history rollups."""
    return [
        bureau.basic_rollup(tables["bureau"]),
        previous.basic_rollup(tables["previous_application"]),
        installments.basic_rollup(tables["installments_payments"]),
        cards.basic_rollup(tables["credit_card_balance"]),
        pos.basic_rollup(tables["pos_cash_balance"]),
    ]


def basic_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    applicants = label_encoded(basic_applicants(tables["application"]), tables["application"])
    return enrich(applicants, basic_history(tables))


def advanced_matrix(tables: dict[str, DataFrame], history: bool = True) -> DataFrame:
    app = appf.attach_split_statistics(appf.clean_days_employed(tables["application"]))
    raw = [c for c in tables["application"].columns]
    base = label_encoded(app.select(*raw, *appf.advanced_columns(app)), tables["application"])
    if not history:
        return base
    rollups = [
        bureau.advanced_rollup(tables["bureau"]),
        previous.advanced_rollup(tables["previous_application"]),
        installments.advanced_rollup(tables["installments_payments"]),
        cards.advanced_rollup(tables["credit_card_balance"]),
        pos.advanced_rollup(tables["pos_cash_balance"]),
    ]
    return enrich(base, rollups)


def _one_hot_application(app: DataFrame, null_category: bool) -> DataFrame:
    cols = string_columns(app)
    encoded, _ = one_hot(app, cols, fit_vocabulary(app, cols), null_category=null_category)
    return encoded


def lean_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    app = tables["application"]
    base = _one_hot_application(app.select(*app.columns, *appf.lean_columns()), null_category=True)
    rollups = [
        bureau.lean_rollup(tables["bureau"]),
        previous.lean_rollup(tables["previous_application"]),
        installments.lean_rollup(tables["installments_payments"]),
    ]
    return enrich(base, rollups)


def compact_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    app = appf.clean_all_days(tables["application"], zero_phone_change=True)
    base = _one_hot_application(app.select(*app.columns, *appf.compact_columns()), null_category=True)
    rollups = [
        bureau.compact_rollup(tables["bureau"]),
        previous.lean_rollup(null_sentinels(tables["previous_application"], DAYS_CODE, contains="DAYS")),
        installments.compact_rollup(tables["installments_payments"]),
    ]
    return enrich(base, rollups)


def wide_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    app = appf.clean_days_employed(tables["application"])
    base = _one_hot_application(app.select(*app.columns, *appf.wide_columns()), null_category=False)
    rollups = [
        bureau.wide_rollup(tables["bureau"], tables["bureau_balance"]),
        previous.wide_rollup(tables["previous_application"]),
        pos.wide_rollup(tables["pos_cash_balance"]),
        installments.wide_rollup(tables["installments_payments"]),
        cards.wide_rollup(tables["credit_card_balance"]),
    ]
    return null_non_finite(enrich(base, rollups))


# ---------------------------------------------------------------- stores


def store_split(spark: SparkSession, matrix: DataFrame, name: str, downcast: bool = False) -> DataFrame:
    """Clean names, optionally narrow types, write train and test tables; return both read back."""
    m = unique_clean_names(matrix)
    if downcast:
        # The type plan needs the column ranges before writing: evaluate the matrix once.
        m = m.checkpoint()
        cols = [c for c in numeric_columns(m) if c not in (KEY, "TARGET")]
        m = apply_downcast(m, downcast_plan(m, cols))
    path = job_dir(spark, name)
    split = F.when(F.col("TARGET").isNull(), F.lit("test")).otherwise(F.lit("train"))
    save_features(m.withColumn("SPLIT", split), path, partition_by="SPLIT")
    return spark.read.parquet(path).drop("SPLIT")


def load_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


BASIC_TABLES = ("application", "bureau", "previous_application", "installments_payments",
                "credit_card_balance", "pos_cash_balance")
LEAN_TABLES = ("application", "bureau", "bureau_balance", "previous_application", "installments_payments")
WIDE_TABLES = LEAN_TABLES + ("pos_cash_balance", "credit_card_balance")


def feature_matrix_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic recipe's applicant matrix with label-encoded text columns."""
    return basic_matrix(load_tables(spark, data_dir, BASIC_TABLES))


def feature_matrix_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advanced recipe's applicant matrix with label-encoded text columns."""
    return advanced_matrix(load_tables(spark, data_dir, BASIC_TABLES))


def feature_store_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lean matrix with clean names, stored as train and test tables."""
    return store_split(spark, lean_matrix(load_tables(spark, data_dir, LEAN_TABLES)), "feature_store_lean")


def feature_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact matrix: day codes cleaned, types narrowed, names cleaned, stored split."""
    return store_split(
        spark, compact_matrix(load_tables(spark, data_dir, LEAN_TABLES)), "feature_store_compact", downcast=True
    )


def feature_store_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide matrix: infinities removed, names cleaned, stored split."""
    return store_split(spark, wide_matrix(load_tables(spark, data_dir, WIDE_TABLES)), "feature_store_wide")
