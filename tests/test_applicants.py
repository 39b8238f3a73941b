"""Scoring of arriving applicants: the stream gives what one batch gives, also after it was stopped."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom.plans import matrix as mx
from riskloom.session import job_dir
from riskloom.streaming import applicants


def test_stream_equals_batch_and_resumes(spark, sf001):
    tables, path = mx.load_tables(spark, sf001, mx.BASIC_TABLES), job_dir(spark, "test_scoring")
    history = applicants.history_table(tables)
    applicants.store_model(tables["application"], history, path)
    assert 0 <= spark.read.parquet(f"{path}/holdout_auc").head().AUC <= 1

    # An applicant without any history, with a text value never seen and with nulls where they are allowed.
    stranger = tables["application"].where("TARGET is null").limit(1)
    stranger = stranger.withColumn("SK_ID_CURR", F.lit(-5).cast("long")).withColumn("ORGANIZATION_TYPE", F.lit("Moon base"))
    stranger = stranger.withColumn("OCCUPATION_TYPE", F.lit(None).cast("string")).withColumn("AMT_ANNUITY", F.lit(None).cast("double"))
    everyone = tables["application"].unionByName(stranger)
    part = F.pmod(F.col("SK_ID_CURR"), F.lit(3))

    def arrive(i):
        everyone.where(part == i).coalesce(2).write.mode("append").parquet(f"{path}/arriving")

    def start():
        return applicants.start_scoring(spark, f"{path}/arriving", history, f"{path}/model", f"{path}/scores", f"{path}/checkpoint", files_per_batch=1)

    arrive(0)
    query = start()
    while not query.lastProgress and query.isActive:
        query.awaitTermination(0.1)
    query.stop()  # in the middle of its work, or just after it
    arrive(1)
    start().awaitTermination()
    arrive(2)
    start().awaitTermination()
    start().awaitTermination()  # nothing new
    got = sorted(tuple(r) for r in spark.read.parquet(f"{path}/scores").collect())
    new = applicants.inputs(everyone.where("TARGET is null"), history)
    batch = applicants.score(PipelineModel.load(f"{path}/model"), new)
    assert got == sorted(tuple(r) for r in batch.collect())
    assert len(got) == everyone.where("TARGET is null").count() and got[0][0] == -5
