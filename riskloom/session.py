"""Session helpers: the shared working folder and a local session for tests.

Jobs that must cut lineage or write result tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. When the setting is absent and
Spark runs in local mode (tests, a laptop), a fresh folder is created and set;
on a cluster the setting is required, because a machine-local folder would not
be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _configured_dir(spark: SparkSession) -> str | None:
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    return d or None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder, setting a local one only when unset."""
    d = _configured_dir(spark)
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    d = tempfile.mkdtemp(prefix="riskloom-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/riskloom-out/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    It cuts the lineage: what follows reads the files, also after an executor is lost.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` marked for a broadcast join if it is known to have at most ``rows`` rows; else Spark chooses the join.

    Only for narrow, stored tables: the rows are counted here.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the tests and the timing script use it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("riskloom")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
