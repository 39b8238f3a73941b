"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, each set if more than half of the document's shingle
hashes have it. Two fingerprints that differ in at most ``bits`` places agree in
all but ``bits`` of any blocks they are cut into. So every fingerprint is filed
under each choice of the remaining blocks, and fingerprints filed together are
compared. More fingerprints get more blocks: the keys become longer, and the
number of chance meetings for each fingerprint stays flat.

Equal fingerprints are reduced to one before that, and fingerprints filed
together are linked by a spanning tree of their close pairs, never by all pairs.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.components import connected_components
from riskloom.llm.rows import named_rows
from riskloom.session import stored

SHINGLE_WORDS, MAX_BITS = 4, 4
HASH_SEED = 42
#: Fingerprints under one key that one task compares; larger groups are linked by their surroundings.
GROUP = 50_000
ROWS_AT_ONCE = 500


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text, 0 if it has no word."""
    found = text.encode().lower().split()  # of bytes: only A-Z change, only ASCII white space divides
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``row``, ``doc_id`` and ``fingerprint`` (long, the 64 bits) of every row of ``docs(row, doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = np.array([fingerprint(x, words) for x in part.column(2).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found.view(np.int64))], ["row", "doc_id", "fingerprint"])

    texts = docs.select("row", F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"row {texts.schema['row'].dataType.simpleString()}, doc_id long, fingerprint long")


def block_masks(count: int, bits: int) -> list[int]:
    """Masks, as signed longs, such that numbers within ``bits`` of each other agree under one of them.

    There are as few blocks as give keys of log2(``count``) bits.
    """
    blocks = bits + 1
    while 64 * (blocks - bits) // blocks < math.log2(max(count, 2)) and blocks < 64:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(parts, blocks - bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def spanning_links(values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Pairs of ``values`` within ``bits`` of each other that connect all that such pairs connect."""
    links, left = [], values
    while len(left) > 1:
        waiting, left = deque(left[:1]), left[1:]
        while waiting and len(left):
            value = waiting.popleft()
            near = np.bitwise_count(left ^ value) <= bits
            if near.any():
                links += [(int(value), int(x)) for x in left[near]]
                waiting.extend(left[near])
                left = left[~near]
    return links


def _links_by_key(filed: DataFrame, bits: int, group: int) -> DataFrame:
    """Links within each key of ``filed(mask, key, value)``; a null ``b`` marks a value of a group that is too large."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(links: list[tuple[int, int]], large: np.ndarray) -> pa.RecordBatch:
            a, b = zip(*links) if links else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(a, pa.int64()), pa.array(large)]), pa.array([*b, *[None] * len(large)], pa.int64())], ["a", "b"]
            )

        rest, spilled = np.empty((3, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]) if rows.shape[1] else np.empty(0, int)
            links, large = [], [np.empty(0, np.int64)]
            sizes = np.diff(starts)
            if spilled and len(sizes):  # the rest of a group whose first rows went out as too large
                large.append(rows[2, : starts[1]])
                starts, sizes, spilled = starts[1:], sizes[1:], False
            pairs = starts[:-1][sizes == 2]
            close = pairs[np.bitwise_count(rows[2, pairs] ^ rows[2, pairs + 1]) <= bits]
            links += zip(rows[2, close].tolist(), rows[2, close + 1].tolist())
            for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
                if size > group:
                    large.append(rows[2, start : start + size])
                else:
                    links += spanning_links(rows[2, start : start + size], bits)
            rest = rows[:, starts[-1] :] if len(starts) else rows
            if spilled or rest.shape[1] > group:
                large.append(rest[2])
                rest, spilled = rest[:, -1:], True
            yield out(links, np.concatenate(large))
        if spilled:
            yield out([], rest[2])
        else:
            yield out(spanning_links(rest[2], bits), np.empty(0, np.int64))

    dealt = filed.repartition("mask", "key").sortWithinPartitions("mask", "key", "value")
    return dealt.mapInArrow(run, "a long, b long")


def _links_by_surroundings(values: DataFrame, bits: int) -> DataFrame:
    """Links of ``values(value)`` through the points between them.

    Two values within ``bits`` have a point within half of that of either; each
    point links its values to the smallest. This grows in proportion to the values.
    """
    flips = [_signed(sum(1 << i for i in chosen)) for n in range(bits // 2 + 1) for chosen in combinations(range(64), n)]
    points = values.select("value", F.explode(F.lit(flips)).alias("flip")).select("value", F.col("value").bitwiseXOR(F.col("flip")).alias("point"))
    least = points.groupBy("point").agg(F.min("value").alias("least"), F.count("*").alias("n")).where("n > 1")
    return points.join(least, "point").where("value != least").select("value", "least").distinct()


def close_components(values: DataFrame, bits: int = MAX_BITS, group: int = GROUP) -> DataFrame:
    """``vertex`` and ``component`` of all distinct ``values`` (one long column) with another within ``bits``, an even number."""
    if bits % 2:
        raise ValueError("bits must be even")
    values = stored(values.toDF("value").distinct(), "fingerprints")
    masks = block_masks(values.count(), bits)
    by_mask = F.explode(F.transform(F.lit(masks), lambda m: F.struct(m.alias("mask"), F.col("value").bitwiseAND(m).alias("key"))))
    links = stored(_links_by_key(values.select(by_mask.alias("at"), "value").select("at.mask", "at.key", "value"), bits, group), "close")
    crowded = links.where("b is null").select(F.col("a").alias("value")).distinct()
    if not crowded.isEmpty():
        links = links.unionByName(_links_by_surroundings(crowded, bits).toDF("a", "b"))
    return connected_components(links.where("b is not null"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``row, doc_id, fingerprint, component_id, kept`` of every row of ``docs(row, doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``bits`` places;
    ``component_id`` is the smallest ``doc_id`` that links reach. ``fingerprint`` has 16
    hex digits. Null texts are empty, and texts without a word have fingerprint 0.
    One row of each component is ``kept``: that with the smallest id, any before
    null, and the first of repeated rows. ``row`` is a value that no other row has.
    """
    found = stored(fingerprints(docs, words), "simhash")
    components = close_components(found.select("fingerprint"), bits)
    first = found.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    named = first.join(components, F.col("fingerprint") == F.col("vertex"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    best = named.groupBy("component").agg(F.min("first").alias("best"))
    return found.join(named.join(best, "component").select("fingerprint", "best"), "fingerprint").select(
        "row",
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("best.doc_id").alias("component_id"),
        (F.col("row") == F.col("best.row")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(named_rows(spark.read.parquet(f"{data_dir}/documents.parquet"))).drop("row", "kept")
