"""Document fingerprints by Order MinHash, which follow the edit distance of texts.

A text's k-mers are numbered by occurrence, so that repeats count. Each of many
hash orders selects its smallest numbered k-mers; these are put back in text order
and hashed together. Two texts share such a hash if they share the k-mers and
have them in the same order.

The hash orders are rotations of one hash: each starts at another point of its
range and goes round. One sort of a text's hashes serves all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of a k-mer, k-mers hashed together, and hashes of a fingerprint.
K, TOGETHER, HASHES = 8, 2, 64
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _ODD[1]
    h = (h ^ (h >> np.uint64(27))) * _ODD[2]
    return h ^ (h >> np.uint64(31))


def fingerprint(text: str, k: int = K, together: int = TOGETHER, hashes: int = HASHES) -> np.ndarray:
    """``hashes`` 16-bit numbers. A text shorter than ``k`` is a single k-mer; an empty text has only zeros."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(hashes, np.uint16)
    n = max(1, len(codes) - k + 1)
    mers = np.zeros(n, np.uint64)
    for i in range(min(k, len(codes))):
        mers = mers * _ODD[0] + codes[i : i + n] + np.uint64(1)
    mers = _mix(mers)
    # Sorting hashes with their places in the low bits puts repeats side by side, in text order.
    bits = np.uint64(n.bit_length())
    low, places = (np.uint64(1) << bits) - np.uint64(1), np.arange(n, dtype=np.uint64)
    by_mer = np.sort((mers & ~low) | places)
    at, index = (by_mer & low).astype(np.int64), np.arange(n)
    fresh = np.r_[True, (by_mer[1:] >> bits) != (by_mer[:-1] >> bits)]
    occurrence = index - np.maximum.accumulate(np.where(fresh, index, 0))
    ranked = np.sort((_mix(mers[at] + occurrence.astype(np.uint64) * _ODD[0] + np.uint64(7)) & ~low) | at.astype(np.uint64))
    starts = np.searchsorted(ranked, np.arange(hashes, dtype=np.uint64) * np.uint64(2**64 // hashes))
    chosen = np.sort((ranked[(starts[:, None] + np.arange(min(together, n))) % n] & low).astype(np.int64), axis=1)
    mixed = np.zeros(hashes, np.uint64)
    for column in chosen.T:
        mixed = _mix(mixed * _ODD[0] + mers[column])
    return (mixed >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of hashes that two fingerprints have in common."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its second half, rounded down, replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` sorted by ``doc_id`` within ranges of ids, each range followed by the first row of the next.

    Rows that only follow have ``after`` true; the last range is followed by the
    first row of all. Null ids come first. Borders are quantiles of the ids, so that
    every range holds about as many rows, however far apart the ids are.
    """
    borders = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [-math.inf, *sorted(set(borders or [0.0])), math.inf]
    dealer = Bucketizer(splits=splits, inputCol="doc_id", outputCol="range", handleInvalid="keep")
    rows = dealer.transform(docs).withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range")).cast("long"))
    firsts = sorted(rows.groupBy("range").agg(F.min("doc_id")).collect())  # no more than ``ranges`` and one
    before = [(r[0], r[1], firsts[i - 1][0]) for i, r in enumerate(firsts)]
    place = docs.sparkSession.createDataFrame(before, "range long, first long, before long")
    own, guest = F.struct("range", F.lit(False).alias("after")), F.struct(F.col("before").alias("range"), F.lit(True).alias("after"))
    goes_to = F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.array(own, guest)).otherwise(F.array(own))
    dealt = rows.join(F.broadcast(place), "range").select("doc_id", "text", F.explode(goes_to).alias("to"))
    dealt = dealt.select("to.range", "to.after", "doc_id", "text").repartition("range")
    return dealt.sortWithinPartitions("range", "after", "doc_id", F.xxhash64("text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` with fingerprints of its text and of its edited text.

    The next document is that with the next larger ``doc_id``, after the last the
    first; a table's only row follows itself. Null ids come before all others,
    rows with the same id in the order of a hash of their text. A null text counts
    as empty. Returns ``doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next``; ``edited`` is the text itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        held = None
        for batch in batches:
            rows, size = [], 0
            for of, after, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None and after:
                    continue
                own = fingerprint(text)
                if held is not None:
                    _, last_id, last_text, last = held
                    new = edited(last_text, text)
                    print_new = fingerprint(new)
                    rows.append((last_id, len(last_text), new, _hex(last), _hex(print_new), likeness(last, print_new), likeness(last, own)))
                    size += len(new)
                held = None if after else (of, doc_id, text, own)
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_ranges(texts, ranges).mapInArrow(run, kind)


def _hex(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u2").tobytes().hex()


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and its neighbour's are."""
    found = compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
