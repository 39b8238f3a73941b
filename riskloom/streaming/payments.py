"""Instalment records as a stream: per-applicant lateness and daily payment totals.

Both jobs read Parquet files of instalment records as they arrive (oldest file
first), drop exact repeats, keep running aggregates in Spark's state store and
write every micro-batch's updated rows to a result table folder named by the
batch's epoch. A restarted query resumes from its checkpoint; a replayed epoch
overwrites its own folder, so no row is lost or counted twice. Readers take
the latest version of each key.

Repeats are dropped however late they arrive, so every distinct record stays in
the state of the stream. That state is kept by RocksDB, which holds on local disk
what doesn't fit in memory and copies it to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.arith import positive_part
from riskloom.session import job_dir
from riskloom.sources.tables import stream_table, table_path

KEY = "SK_ID_CURR"
#: Files read in one micro-batch, each of which writes a result folder.
FILES_AT_ONCE = 1000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def instalment_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_AT_ONCE) -> DataFrame:
    """Stream of instalment records from ``source``, a folder of Parquet files or a single one, oldest file first."""
    return stream_table(spark, source, "installments_payments", files_per_batch)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Exact repeats dropped across all arrivals."""
    return stream.dropDuplicates(stream.columns)


def utc_day(ts):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _dpd():
    return positive_part(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"))


def lateness_updates(stream: DataFrame) -> DataFrame:
    """Running per-applicant totals over distinct records."""
    dpd = _dpd()
    return (
        deduplicated(stream)
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_if(dpd > 0).alias("LATE_ROWS"),
            F.count_if(F.col("DAYS_ENTRY_PAYMENT").isNull()).alias("UNPAID_ROWS"),
            F.sum(dpd).alias("DPD_SUM"),
            F.max(dpd).alias("DPD_MAX"),
            F.max("RECORDED_AT").alias("LAST_RECORDED_AT"),
        )
    )


def daily_updates(stream: DataFrame) -> DataFrame:
    """Running totals per UTC day and applicant over distinct records."""
    late = F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")
    return (
        deduplicated(stream)
        .groupBy(F.window("RECORDED_AT", "1 day").alias("_day"), KEY)
        .agg(
            F.count(F.lit(1)).alias("PAYMENTS"),
            F.sum("AMT_PAYMENT").alias("PAID_AMOUNT"),
            F.sum("AMT_INSTALMENT").alias("DUE_AMOUNT"),
            F.count_if(late).alias("LATE_PAYMENTS"),
        )
        .select(utc_day(F.col("_day.start")).alias("DAY"), KEY, "PAYMENTS", "PAID_AMOUNT", "DUE_AMOUNT",
                "LATE_PAYMENTS")
    )


def _epoch_writer(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch:012d}")

    return write


def start(updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the update stream into the epoch-versioned table at ``sink``."""
    updates.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_lateness(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = FILES_AT_ONCE) -> None:
    """Process every file now under ``source`` and stop (resumable from ``checkpoint``)."""
    q = start(lateness_updates(instalment_stream(spark, source, files_per_batch)), sink, checkpoint)
    q.awaitTermination()


def run_daily_totals(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = FILES_AT_ONCE) -> None:
    q = start(daily_updates(instalment_stream(spark, source, files_per_batch)), sink, checkpoint)
    q.awaitTermination()


def _latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    table = spark.read.parquet(sink)
    values = [c for c in table.columns if c not in keys and c != "epoch"]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, "_v.*")


def lateness_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current per-applicant lateness totals."""
    t = _latest(spark, sink, [KEY])
    return t.select(
        KEY,
        F.col("ROWS").cast("long").alias("ROWS"),
        F.col("LATE_ROWS").cast("long").alias("LATE_ROWS"),
        F.col("UNPAID_ROWS").cast("long").alias("UNPAID_ROWS"),
        F.coalesce(F.col("DPD_SUM"), F.lit(0.0)).alias("DPD_SUM"),
        "DPD_MAX",
        "LAST_RECORDED_AT",
    )


def daily_totals_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current daily totals, from the latest per (day, applicant) partial rows."""
    t = _latest(spark, sink, ["DAY", KEY])
    return t.groupBy("DAY").agg(
        F.sum("PAYMENTS").cast("long").alias("PAYMENTS"),
        F.coalesce(F.sum("PAID_AMOUNT"), F.lit(0.0)).alias("PAID_AMOUNT"),
        F.sum("DUE_AMOUNT").alias("DUE_AMOUNT"),
        F.sum("LATE_PAYMENTS").cast("long").alias("LATE_PAYMENTS"),
        F.count(F.lit(1)).cast("long").alias("APPLICANTS"),
    )


def instalment_lateness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness totals of every applicant, from the stored instalment records read as a stream."""
    root = job_dir(spark, "instalment_lateness")
    run_lateness(spark, table_path(data_dir, "installments_payments"), f"{root}/table", f"{root}/checkpoint")
    return lateness_table(spark, f"{root}/table")


def daily_payment_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment totals of every day, from the stored instalment records read as a stream."""
    root = job_dir(spark, "daily_totals")
    run_daily_totals(spark, table_path(data_dir, "installments_payments"), f"{root}/table", f"{root}/checkpoint")
    return daily_totals_table(spark, f"{root}/table")


# ---------------------------------------------------------------- single-pass equivalents


def lateness_batch(ins: DataFrame) -> DataFrame:
    """The per-applicant totals in one batch pass over the whole table (distinct rows)."""
    dpd = _dpd()
    return ins.dropDuplicates().groupBy(KEY).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(dpd > 0).alias("LATE_ROWS"),
        F.count_if(F.col("DAYS_ENTRY_PAYMENT").isNull()).alias("UNPAID_ROWS"),
        F.coalesce(F.sum(dpd), F.lit(0.0)).alias("DPD_SUM"),
        F.max(dpd).alias("DPD_MAX"),
        F.max("RECORDED_AT").alias("LAST_RECORDED_AT"),
    )


def daily_totals_batch(ins: DataFrame) -> DataFrame:
    """The daily totals in one batch pass over the whole table (distinct rows)."""
    late = F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")
    return ins.dropDuplicates().groupBy(utc_day(F.col("RECORDED_AT")).alias("DAY")).agg(
        F.count(F.lit(1)).alias("PAYMENTS"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("PAID_AMOUNT"),
        F.sum("AMT_INSTALMENT").alias("DUE_AMOUNT"),
        F.count_if(late).alias("LATE_PAYMENTS"),
        F.count_distinct(KEY).alias("APPLICANTS"),
    )
