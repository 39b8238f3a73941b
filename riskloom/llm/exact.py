"""Exact duplicates: incoming documents against immutable snapshots.

Texts are equal if they are identical once white space is deleted. A snapshot
holds one row for each text it has seen, by digest, and a static filter for each
bucket of digests. Incoming digests are first grouped among themselves, then the
filters screen them: most new texts are told from known ones without touching
the snapshot's rows. Those that may be known meet the snapshot's rows, and the
bytes of all texts that share a digest are compared.

Digests are grouped before they are shuffled to their group, so a text with very
many copies is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import fuse
from riskloom.llm.rows import named_rows
from riskloom.session import broadcast_if_small, stored

WHITE_SPACE = " \t\n\x0b\f\r"
#: Digests of a snapshot in each filter, about.
FILTER_KEYS = 200_000


@dataclass(frozen=True)
class Snapshot:
    """Texts seen so far: ``groups(digest, group_size, best)`` and ``filters(bucket, filter)``; neither ever changes."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: str = "text") -> F.Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def numbered_texts(docs: DataFrame, digits: int = 64) -> DataFrame:
    """``docs(row, doc_id, text)`` with ``n_chars``, ``text_sha256``, ``digest`` and the normalised ``bytes``."""
    texts = docs.select(
        "row",
        F.col("doc_id").cast("long"),
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        normalised().alias("bytes"),
    ).withColumn("text_sha256", F.sha2("bytes", 256))
    return texts.withColumn("digest", F.substring("text_sha256", 1, digits))


def group_rows(rows: DataFrame) -> DataFrame:
    """``digest``, ``group_size`` and ``best``, which sorts first: most characters, then smallest id, any before null, then first row."""
    best = F.struct((-F.col("n_chars")).alias("short"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    return rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(best).alias("best"))


def _key() -> F.Column:
    return F.xxhash64("digest")


def take_snapshot(rows: DataFrame) -> Snapshot:
    """The snapshot of ``rows(digest, n_chars, doc_id, row)``."""
    groups = stored(group_rows(rows), "snapshot")
    buckets = -(-groups.count() // FILTER_KEYS) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filter_of(keys: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int64()), "filter": [fuse.build(np.concatenate(keys).view(np.uint64))]})

        bucket, keys = None, []
        for batch in batches:
            of, values = (c.to_numpy() for c in batch.columns)
            for b in np.unique(of):
                if keys and b != bucket:
                    yield filter_of(keys)
                    keys = []
                bucket = int(b)
                keys.append(values[of == b])
        if keys:
            yield filter_of(keys)

    dealt = groups.select(F.pmod(_key(), F.lit(buckets)).alias("bucket"), _key().alias("key")).repartition("bucket")
    filters = dealt.sortWithinPartitions("bucket").mapInArrow(run, "bucket long, filter binary")
    return Snapshot(groups, stored(filters, "filters"), buckets)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """``groups`` with ``maybe``: false if the snapshot surely hasn't the digest."""
    rows = groups.select(
        F.pmod(_key(), F.lit(snapshot.buckets)).alias("bucket"), F.lit(None).cast("binary").alias("filter"), _key().alias("key"), F.struct("*").alias("group")
    )
    filters = snapshot.filters.select("bucket", "filter", F.lit(None).cast("long").alias("key"), F.lit(None).cast(rows.schema["group"].dataType).alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = None, b""  # the bucket whose filter is held
        for batch in batches:
            of, found = batch.column(0).to_numpy(), np.zeros(batch.num_rows, bool)
            is_filter = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            keys = batch.column(2).fill_null(0).to_numpy().view(np.uint64)
            for b in np.unique(of):
                at = np.flatnonzero(of == b)
                if is_filter[at[0]]:
                    own, held = b, batch.column(1)[int(at[0])].as_py()
                if own == b:
                    found[at] = fuse.contains(held, keys[at])
            yield pa.RecordBatch.from_arrays([batch.column(3), pa.array(found)], ["group", "maybe"]).filter(pa.array(~is_filter))

    both = rows.unionByName(filters).repartition("bucket").sortWithinPartitions("bucket", F.col("filter").isNull())
    kind = f"group {rows.schema['group'].dataType.simpleString()}, maybe boolean"
    return both.mapInArrow(run, kind).select("group.*", "maybe")


def merge(rows: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Groups over the snapshot and the incoming ``rows`` together, as ``group_rows`` has them."""
    incoming = stored(screen(group_rows(rows), snapshot), "screened")
    known = incoming.where("maybe").drop("maybe")
    exact = snapshot.groups.unionByName(known).groupBy("digest").agg(F.sum("group_size").alias("group_size"), F.min("best").alias("best"))
    return exact.unionByName(incoming.where("not maybe").drop("maybe"))


def _decided(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with the decision of its group; most rows are alone and need no partner."""
    several = groups.where("group_size > 1").select("digest", "group_size", "best")
    return rows.join(several, "digest", "left").select(
        "row",
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("best.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def find_copies(docs: DataFrame, digits: int = 64) -> DataFrame:
    """A decision on every row of ``docs(row, doc_id, text)``, where ``row`` is a value that no other row has.

    Of equal texts the row with the most characters stays, then that with the
    smallest ``doc_id`` (any before null), then the first of repeated rows: exactly one.
    A null text is empty, and empty texts are equal. Returns ``row``, ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Half of the rows, by a hash of their id, become the snapshot against which
    the others come in. ``digits`` is how many hex digits of the SHA-256 a digest
    keeps. Texts that differ although their digests agree are grouped by their bytes.
    """
    texts = numbered_texts(docs, digits)
    rows = stored(texts.drop("bytes"), "digests")
    earlier = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    groups = stored(merge(rows.where(~earlier), take_snapshot(rows.where(earlier))), "groups")

    shared = broadcast_if_small(groups.where("group_size > 1").select("digest"))
    ends = texts.join(shared, "digest", "left_semi").groupBy("digest").agg(F.min("bytes").alias("least"), F.max("bytes").alias("most"))
    mixed = stored(ends.where("least != most").select("digest"), "mixed")
    if mixed.isEmpty():
        return _decided(rows, groups)
    by_bytes = stored(texts.join(mixed, "digest", "left_semi").drop("digest").withColumnRenamed("bytes", "digest"), "by_bytes")
    return _decided(rows.join(mixed, "digest", "left_anti"), groups).unionByName(_decided(by_bytes, group_rows(by_bytes)))


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision on every document: which row of its equals stays."""
    return find_copies(named_rows(spark.read.parquet(f"{data_dir}/documents.parquet"))).drop("row")
