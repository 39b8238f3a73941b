"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and passes on the same
columns; the last returns the place of every piece in its training sequence. A
stage's result is written to the shared folder and read again, so a lost executor
costs no more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import exact, language, packing, pii, simhash
from riskloom.llm.rows import named_rows
from riskloom.session import broadcast_if_small, stored

#: Chunks of text whose token ids a worker remembers. It keeps them while it serves other stages, so they are few.
REMEMBERED = 200_000


def _kept(rows: DataFrame, decisions: DataFrame, name: str) -> DataFrame:
    """The documents of ``rows(row, doc)`` but for those that ``decisions(row, kept)`` lets go."""
    gone = stored(decisions.where(~F.col("kept")).select("row"), name)
    return rows.join(broadcast_if_small(gone), "row", "left_anti").select("doc.*")


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the language found in their text as ``lang``; texts that are null or have no letter go.

    Where no word is in a script that was learned, as in a table without any known language, ``lang`` stays as it was.
    """
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("doc"), "text")
    found = language.identify_languages(rows, language.learn_from(docs), "doc")
    lang = F.when(F.col("score") > 0, F.col("lang_pred")).otherwise(F.col("doc.lang"))
    return found.select(*((lang if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space; null and empty texts are one such group."""
    rows = named_rows(docs)
    return _kept(rows, exact.find_copies(rows), "copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id. Texts without words are near duplicates of each other."""
    rows = named_rows(docs)
    return _kept(rows, simhash.near_duplicates(rows), "near_copies")


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the text. A null text stays null, and so does its length."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc")
    found = pii.redact(pii.find_personal_data(docs.select(others, "text"), pii.learn_from(docs)))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return found.select(*(new[c] if c in new else F.col("doc")[c].alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece with its token ids and its place in a training sequence. The tokenizer lies in the folder TOKENIZER_DIR.

    A null text counts as empty and has only the id that ends a document.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack_sequences(packing.encode_pieces(docs, tokenizer_file, remembered=REMEMBERED))


STAGES = [
    ("language", identified),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("personal_data", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
