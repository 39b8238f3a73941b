"""Ingest the seven source tables: declared types, key checks, quarantine.

Each table is read, every declared column is brought to its declared type
(values that cannot be converted make the row bad), floating NaN is stored as
missing, and rows with a missing key are bad. In the applicant, bureau and
earlier-application tables the table's own key must be unique: every row of a
repeated key is bad. Repeated keys are found with one aggregation and matched
back with a join on the key (adaptive execution splits a hot key's partition),
never by gathering a key's rows into one window.

A table may also come as a headered CSV file. Its lines are read as text and then
typed like any other; a line with too few or too many cells is bad as a whole, and
its text is kept beside the reason.

Kept rows are stored as one table per source; bad rows are stored with their
reason in a quarantine folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskloom.sources.outputs import exists
from riskloom.sources.tables import SCHEMAS, SOURCE_TABLES, table_path

# Key columns that must be present, per table.
REQUIRED_KEYS = {
    "application": ["SK_ID_CURR"],
    "bureau": ["SK_ID_CURR", "SK_ID_BUREAU"],
    "bureau_balance": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_CURR", "SK_ID_PREV"],
    "installments_payments": ["SK_ID_CURR", "SK_ID_PREV"],
    "pos_cash_balance": ["SK_ID_CURR", "SK_ID_PREV"],
    "credit_card_balance": ["SK_ID_CURR", "SK_ID_PREV"],
}
# Each table's own key, which must not repeat.
UNIQUE_KEY = {"application": "SK_ID_CURR", "bureau": "SK_ID_BUREAU", "previous_application": "SK_ID_PREV"}

REASON = "_REASON"
LINE = "_LINE"  # an unreadable line of a CSV file


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table as it arrived: ``name.parquet``, or else ``name.csv`` with all cells as text."""
    path = table_path(data_dir, name)
    if exists(spark, path):
        return spark.read.parquet(path)
    # Pruned columns would let broken lines pass.
    reader = spark.read.option("header", True).option("columnPruning", False)
    path = f"{data_dir.rstrip('/')}/{name}.csv"
    cells = reader.csv(path).schema.add(LINE, "string")
    return reader.schema(cells).option("columnNameOfCorruptRecord", LINE).csv(path)


def typed(raw: DataFrame, name: str) -> DataFrame:
    """Declared columns in declared types, plus the reason a row is bad (or missing)."""
    schema = SCHEMAS[name]
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols, problems = [], []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f.name)
        if present[f.name] == f.dataType:
            val = src
        else:
            val = F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")
            problems.append(F.when(src.isNotNull() & val.isNull(), F.lit(f"unreadable {f.name}")))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            val = F.nanvl(val, F.lit(None).cast(f.dataType))
        cols.append(val.alias(f.name))
    for k in REQUIRED_KEYS.get(name, []):
        problems.insert(0, F.when(F.col(k).isNull(), F.lit(f"missing {k}")))
    broken = F.col(LINE) if LINE in raw.columns else F.lit(None).cast("string")
    reason = F.coalesce(F.when(broken.isNotNull(), F.lit("broken line")), *problems)
    return raw.select(*cols, broken.alias(LINE), reason.alias(REASON))


def with_repeated_keys(df: DataFrame, name: str) -> DataFrame:
    key = UNIQUE_KEY.get(name)
    if key is None:
        return df
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key, F.lit(True).alias("_rep"))
    )
    return (
        df.join(repeated, key, "left")
        .withColumn(REASON, F.coalesce(F.col(REASON), F.when(F.col("_rep"), F.lit(f"repeated {key}"))))
        .drop("_rep")
        .select(*df.columns)
    )


def ingest_table(spark: SparkSession, data_dir: str, name: str, out_dir: str) -> tuple[int, int, int]:
    """Store kept and quarantined rows of one table; return (rows in, kept, bad)."""
    tagged = with_repeated_keys(typed(read_raw(spark, data_dir, name), name), name).persist(StorageLevel.MEMORY_AND_DISK)
    tagged.where(F.col(REASON).isNull()).drop(REASON, LINE).write.mode("overwrite").parquet(f"{out_dir}/tables/{name}")
    tagged.where(F.col(REASON).isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
    tagged.unpersist()
    kept = spark.read.parquet(f"{out_dir}/tables/{name}").count()
    bad = spark.read.parquet(f"{out_dir}/quarantine/{name}").count()
    return kept + bad, kept, bad


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest every source table; one row per table with ROWS_IN, ROWS_KEPT, ROWS_BAD."""
    rows = [(t, *ingest_table(spark, data_dir, t, out_dir)) for t in SOURCE_TABLES]
    return spark.createDataFrame(rows, "TABLE_NAME string, ROWS_IN long, ROWS_KEPT long, ROWS_BAD long")
