"""New applicants scored as their applications arrive, with a default model that was trained and stored once.

Each score depends on the stored model and the applicant's own data alone. The score
table is written by Spark's file sink: what a stopped query had finished stays, and a
restarted one goes on from its checkpoint with the next applicants.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.arith import finite_or_null
from riskloom.models.prepare import MISSING_CODE
from riskloom.operators.auc import roc_auc
from riskloom.operators.clean import numeric_columns, string_columns
from riskloom.operators.folds import stratified_holdout
from riskloom.plans import matrix as mx
from riskloom.session import job_dir, stored
from riskloom.sources.tables import stream_table, table_path

KEY, LABEL = "SK_ID_CURR", "TARGET"
#: Text values with a column of their own: the most frequent ones of the training rows.
TEXT_VALUES = 400
FILES_AT_ONCE = 1000


def history_table(tables: dict[str, DataFrame]) -> DataFrame:
    """One stored row per applicant with any history, with the statistics of all history tables."""
    joined = reduce(lambda a, b: a.join(b, KEY, "full"), mx.basic_history(tables))
    return stored(joined, "applicant_history")


def inputs(applicants: DataFrame, history: DataFrame) -> DataFrame:
    """SK_ID_CURR, TARGET, the numbers of each applicant, and TEXTS, which has ``column=value`` of each text column."""
    df = mx.basic_applicants(applicants).join(history, KEY, "left")
    numbers = [F.coalesce(finite_or_null(c), F.lit(MISSING_CODE)).alias(c) for c in numeric_columns(df) if c not in (KEY, LABEL)]
    texts = F.array_compact(F.array(*(F.concat(F.lit(f"{c}="), F.col(c)) for c in string_columns(df))))
    return df.select(KEY, F.col(LABEL).cast("double").alias(LABEL), *numbers, texts.alias("TEXTS"))


def train(rows: DataFrame, seed: int = 42) -> PipelineModel:
    """A random forest on ``inputs`` with a known TARGET. Only the list of frequent text values is fitted besides."""
    numbers = [c for c in rows.columns if c not in (KEY, LABEL, "TEXTS")]
    return Pipeline(stages=[
        CountVectorizer(inputCol="TEXTS", outputCol="VALUES", vocabSize=TEXT_VALUES, binary=True),
        VectorAssembler(inputCols=[*numbers, "VALUES"], outputCol="features"),
        RandomForestClassifier(labelCol=LABEL, numTrees=200, maxDepth=7, minInstancesPerNode=20, seed=seed),
    ]).fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """SK_ID_CURR and SCORE, the predicted probability of default."""
    return model.transform(rows).select(KEY, vector_to_array("probability")[1].alias("SCORE"))


def store_model(applicants: DataFrame, history: DataFrame, path: str, seed: int = 42) -> None:
    """Train on all labelled applicants and store the model at ``path``/model.

    At ``path``/holdout_auc is the AUC that the same training reaches on a fifth of
    them when it uses only the others.
    """
    spark = applicants.sparkSession
    rows = stored(inputs(applicants.where(F.col(LABEL).isNotNull()), history), "training_rows")
    parts = stratified_holdout(rows.select(KEY, LABEL), KEY, LABEL, 0.2, seed)
    held = stored(rows.join(parts.drop(LABEL), KEY), "holdout_rows")
    trial = train(held.where("not IN_HOLDOUT").drop("IN_HOLDOUT"), seed)
    judged = score(trial, held.where("IN_HOLDOUT")).join(parts, KEY)
    roc_auc(judged, "SCORE", LABEL).write.parquet(f"{path}/holdout_auc")
    train(rows, seed).write().save(f"{path}/model")


def start_scoring(
    spark: SparkSession, source: str, history: DataFrame, model_path: str, table: str, checkpoint: str, files_per_batch: int = FILES_AT_ONCE
) -> StreamingQuery:
    """Score the unlabelled applicants that are in ``source`` and not yet in ``table``, then stop."""
    arriving = stream_table(spark, source, "application", files_per_batch).where(F.col(LABEL).isNull())
    scored = score(PipelineModel.load(model_path), inputs(arriving, history))
    return scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)


def applicant_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all unlabelled applicants, read as a stream, by a model stored beforehand."""
    tables, path = mx.load_tables(spark, data_dir, mx.BASIC_TABLES), job_dir(spark, "applicant_scoring")
    history = history_table(tables)
    store_model(tables["application"], history, path)
    start_scoring(spark, table_path(data_dir, "application"), history, f"{path}/model", f"{path}/scores", f"{path}/checkpoint").awaitTermination()
    return spark.read.schema("SK_ID_CURR long, SCORE double").parquet(f"{path}/scores")
