"""A name for every row of a documents table, the same in every scan."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import stored


def named_rows(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text, doc`` of a table: ``doc`` is the whole row, ``row`` its file and its place in that file.

    Numbers given out during a scan depend on how the table is dealt over tasks,
    which changes when executors come or go; ``row`` doesn't. ``docs`` is read from
    Parquet files, with no join since. A table made otherwise is written first.
    """
    try:
        docs.select("_metadata.row_index").schema
    except AnalysisException:  # not read from Parquet files
        docs = stored(docs, "documents")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return docs.select(place.alias("row"), "doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
