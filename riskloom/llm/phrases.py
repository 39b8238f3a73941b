"""Phrases whose words belong together, found by counting what follows each prefix.

A stripe belongs to a prefix and counts the words that follow it. Tasks make the
stripes of their texts; those of one prefix are then merged word by word. A merged
stripe tells which longer phrases there are, how often, and which of them may
stand for the prefix itself.

Phrases grow by one word at a time. A phrase can only be frequent if what remains
without its first or its last word is, so each length needs stripes only where the
shorter phrases were frequent. Tasks know these by a bitmap of fixed size, which
lets some rare phrases pass but never stops a frequent one.

The stripes of very frequent prefixes are split by the following word, so that no
task gets a share of them that grows with the table. There can be only ``HEAVY``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import bounded
from riskloom.session import broadcast_if_small, stored

LONGEST, LEAST, TOP = 3, 10, 2000
#: A candidate goes if a longer one around it is at least so frequent, in hundredths.
COVERED = 50
UNKNOWN = "und"
#: A prefix is very frequent from one in so many words on.
HEAVY = 2000
#: Bits of the map of frequent phrases.
BITS = 1 << 26
_STRIPE = ["lang", "prefix", "part", "total", "following", "counts"]
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]

#: What each byte is: part of a word, blank, or the end of a piece.
_WORD, _BLANK, _END = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in lower case (A to Z), the text of each, and a number that changes where a piece ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts, kinds = offsets - offsets[0], _KINDS[data]
    inside = kinds == _WORD
    before = np.concatenate([[False], inside])[:-1]
    before[starts[starts < len(data)]] = False
    firsts = np.flatnonzero(inside & ~before)
    of = np.searchsorted(starts, firsts, "right") - 1
    kept = _LOWER[data[inside]]
    ends = np.append(np.cumsum(inside)[firsts] - 1, len(kept)) if len(firsts) else np.zeros(1, np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept)])
    return words, of, np.cumsum(kinds == _END)[firsts] + of


def _hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those without the last word and that of the last word."""
    h = (hashes ^ words) * _ODD[0]
    return (h ^ (h >> np.uint64(31))) * _ODD[1]


def stripes_in(batch: pa.RecordBatch, length: int, frequent: np.ndarray, heavy: np.ndarray, parts: int) -> pa.RecordBatch:
    """``lang, prefix, part, following, counts`` of the prefixes of ``length`` words in ``batch(lang, text)``.

    ``frequent`` is the bitmap of frequent phrases of this length, ``heavy`` has the
    hashes of very frequent ones, whose stripes are split into ``parts``.
    """
    words, of, piece = pieces(batch.column(1))
    words, langs = words.dictionary_encode(), batch.column(0).dictionary_encode()
    codes, lang = words.indices.to_numpy().astype(np.int64), langs.indices.to_numpy().astype(np.int64)[of]
    names = words.dictionary.cast(pa.string())
    own = _hashes(names.to_pylist())[codes] if len(codes) else np.zeros(0, np.uint64)
    # Places where ``length`` words and one more follow each other in one piece.
    at = np.flatnonzero(piece[: max(0, len(piece) - length)] == piece[length:])
    prefix, hashes = lang, _hashes(langs.dictionary.to_pylist())[lang] if len(lang) else own
    if length:
        hashes = reduce(_longer, (np.append(own[i:], own[:i]) for i in range(length)), hashes)
        place = hashes >> np.uint64(38)
        known = (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = at[known[at] & known[at + 1]]
    prefix = prefix[at]
    for i in range(length):
        prefix = np.unique(prefix << 32 | codes[at + i], return_inverse=True)[1]
    part = np.where(np.isin(hashes[at], heavy) | (length == 0), own[at + length] % np.uint64(parts), 0).astype(np.int64)
    stripe, first, group = np.unique(prefix * parts + part, return_index=True, return_inverse=True)
    entries, counts = np.unique(group << 32 | codes[at + length], return_counts=True)
    ends = np.searchsorted(entries >> 32, np.arange(len(stripe) + 1))
    text = [names.take(pa.array(codes[at[first] + i])) for i in range(length)]
    following = names.take(pa.array(entries & 0xFFFFFFFF))
    return pa.RecordBatch.from_arrays(
        [
            langs.dictionary.take(pa.array(lang[at[first]])),
            pc.binary_join_element_wise(*text, " ") if text else pa.array([""] * len(stripe), pa.string()),
            pa.array(part[first]),
            *_packed(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), following), counts),
        ],
        ["lang", "prefix", "part", "following", "counts"],
    )


def _packed(following: pa.ListArray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The words of each stripe joined by blanks, and their counts as little-endian 64-bit integers: less to shuffle than arrays."""
    ends = pa.py_buffer(8 * np.asarray(following.offsets).astype(np.int32))
    return pc.binary_join(following, " "), pa.Array.from_buffers(pa.binary(), len(following), [None, ends, pa.py_buffer(counts.astype("<i8"))])


def _unpacked(words: pa.Array, counts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    _, ends, data = counts.buffers()
    ends = np.frombuffer(ends, np.int32)[counts.offset : counts.offset + len(counts) + 1]
    return pc.split_pattern(words, " "), np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view("<i8")


def merged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One stripe for each run of rows with the same first three columns; all rows of a stripe follow each other.

    ``total`` is the sum of a stripe; of the following words only those remain that come ``least`` times.
    """
    waiting = None
    for batch in batches:
        if batch.num_rows:
            columns = batch.columns if waiting is None else [pa.concat_arrays([a.cast(b.type), b]) for a, b in zip(waiting, batch.columns)]
            whole = _merge(columns)
            waiting = [c.slice(len(c) - 1) for c in whole]  # the next batch may go on with it
            yield _frequent([c.slice(0, len(c) - 1) for c in whole], least)
    if waiting is not None:
        yield _frequent(waiting, least)


def _frequent(columns: list[pa.Array], least: int) -> pa.RecordBatch:
    *keys, following, counts = columns
    if not len(following):
        return pa.RecordBatch.from_arrays([*keys, pa.array([], pa.int64()), pa.array([], pa.list_(pa.string())), pa.array([], pa.list_(pa.int64()))], _STRIPE)
    following, each = _unpacked(following, counts)
    sizes = following.value_lengths().to_numpy()
    kept, ends = each >= least, np.concatenate([[0], np.cumsum(sizes)])
    total = np.diff(np.concatenate([[0], np.cumsum(each)])[ends])
    ends = pa.array(np.concatenate([[0], np.cumsum(kept)])[ends], pa.int32())
    lists = [pa.ListArray.from_arrays(ends, c.filter(pa.array(kept))) for c in (following.flatten(), pa.array(each))]
    return pa.RecordBatch.from_arrays([*keys, pa.array(total), *lists], _STRIPE)


def _merge(columns: list[pa.Array]) -> list[pa.Array]:
    *keys, following, counts = columns
    following, counts = _unpacked(following, counts)
    changes = [pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy(zero_copy_only=False) for c in keys]
    fresh = np.concatenate([[True], np.logical_or.reduce(changes)])
    group = np.repeat(np.cumsum(fresh) - 1, following.value_lengths().to_numpy())
    words = following.flatten().dictionary_encode()
    entries, at = np.unique(group << 32 | words.indices.to_numpy(), return_inverse=True)
    sums = np.zeros(len(entries), np.int64)
    np.add.at(sums, at, counts)
    ends = pa.array(np.searchsorted(entries >> 32, np.arange(fresh.sum() + 1)), pa.int32())
    whole = pa.ListArray.from_arrays(ends, words.dictionary.take(pa.array(entries & 0xFFFFFFFF)))
    return [*(c.take(pa.array(np.flatnonzero(fresh))) for c in keys), *_packed(whole, sums)]


def merged_stripes(texts: DataFrame, length: int, least: int, frequent: np.ndarray, heavy: np.ndarray) -> DataFrame:
    """The merged stripes of all prefixes of ``length`` words in ``texts(lang, text)``."""
    parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = texts.sparkSession.sparkContext.broadcast((frequent, heavy))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            yield stripes_in(batch, length, *sent.value, parts)

    key = ("lang", "prefix", "part")
    stripes = texts.mapInArrow(run, "lang string, prefix string, part long, following string, counts binary").repartition(*key).sortWithinPartitions(*key)
    kind = "lang string, prefix string, part long, total long, following array<string>, counts array<long>"
    return stripes.mapInArrow(lambda batches: merged(batches, least), kind)


def _known(phrases: DataFrame, heavy_from: int) -> tuple[np.ndarray, np.ndarray]:
    """The bitmap of all ``phrases(lang, words, f)``, and the hashes of those found ``heavy_from`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = _hashes(batch.column(1).flatten().to_pylist()).reshape(batch.num_rows, -1)
                hashes = reduce(_longer, words.T, _hashes(batch.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(2)], ["hash", "f"])

    marks = stored(phrases.select("lang", "words", "f").mapInArrow(run, "hash long, f long"), "marks")
    place = F.shiftrightunsigned("hash", 38) + 1
    parts = marks.groupBy(F.bitmap_bucket_number(place).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(BITS // 8, np.uint8)
    for r in parts.collect():
        bitmap[(r.number - 1) * len(r.bits) : r.number * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    heavy = marks.where(F.col("f") >= heavy_from).select("hash").collect()
    return bitmap, np.array([r.hash for r in heavy], np.int64).view(np.uint64)


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words found ``least`` times, and each language's number of words.

    The first table is ``lang, words, phrase, f``, the second ``lang, n``. See ``mine_phrases`` for ``docs``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    frequent, heavy, lengths = np.zeros(0, np.uint8), np.zeros(0, np.uint64), []
    for length in range(longest):
        stripes = stored(merged_stripes(texts, length, least, frequent, heavy), f"stripes_{length}")
        if not length:
            totals = stripes.groupBy("lang").agg(F.sum("total").alias("n"))
            heavy_from = max(least, (totals.agg(F.sum("n")).head()[0] or 0) // HEAVY + 1)
        each = stripes.select("lang", "prefix", F.explode(F.arrays_zip("following", "counts")).alias("e"))
        words = F.concat(F.split("prefix", " ") if length else F.array().cast("array<string>"), F.array("e.following"))
        lengths.append(each.select("lang", words.alias("words"), F.col("e.counts").alias("f")))
        if length + 1 < longest:
            frequent, heavy = _known(lengths[-1], heavy_from)
    every = reduce(DataFrame.union, lengths)
    return every.withColumn("phrase", F.array_join("words", " ")).withColumn("heavy", F.col("f") >= heavy_from), totals


def _with_count(cuts: DataFrame, phrase: str, count: str, phrases: DataFrame) -> DataFrame:
    """``cuts`` with the count of its ``phrase``. The few very frequent ones are broadcast, so that no task gets all their cuts."""
    table = phrases.select("lang", F.col("phrase").alias(phrase), F.col("f").alias(count), "heavy")
    top = table.where("heavy").select("lang", phrase, F.col(count).alias("top"))
    cuts = cuts.join(F.broadcast(top), ["lang", phrase], "left")
    key = F.when(F.col("top").isNull(), F.col(phrase)).otherwise(F.concat(F.lit(" "), "phrase"))
    rest = table.where("not heavy").withColumnRenamed(phrase, "key").drop("heavy")
    found = cuts.withColumn("key", key).join(rest, ["lang", "key"], "left")
    return found.withColumn(count, F.coalesce("top", count)).drop("top", "key")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the longer phrases that no longer one covers, by their weakest cut.

    ``phrases`` is what ``count_phrases`` finds: with a phrase, it has all its parts.
    """
    longer = phrases.where(F.size("words") > 1).select("lang", "words", "phrase", F.col("f").alias("a"))
    size = F.size("words")
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " "))
    cuts = _with_count(_with_count(cuts, "first", "l", phrases), "rest", "r", phrases)
    exact = [F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")]
    cuts = cuts.withColumn("over", exact[0] * exact[0] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", exact[1] * exact[2])
    weakest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)
    starts = F.explode(F.sequence(F.lit(1), size - 1)).alias("start")
    inner = longer.where(size > 2).select("lang", "words", "a", starts)
    inner = inner.select("*", F.explode(F.sequence(F.lit(2), F.least(size - 1, size - F.col("start") + 1))).alias("n"))
    around = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("n")), " ").alias("phrase")).agg(F.max("a").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a")))
    return free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _near_the_top(scored: DataFrame, top: int) -> DataFrame:
    """``scored`` without phrases whose score alone tells that ``top`` others of their language come first."""
    step = F.expr("score div 1000")
    counts = scored.groupBy("lang", step.alias("step")).agg(F.count("*").alias("c"))
    higher = Window.partitionBy("lang").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = counts.withColumn("higher", F.coalesce(F.sum("c").over(higher), F.lit(0))).where(F.col("higher") < top)
    lowest = lowest.groupBy("lang").agg(F.min("step").alias("lowest"))
    return scored.join(broadcast_if_small(lowest), "lang").where(step >= F.col("lowest")).drop("lowest")


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language in ``docs(lang, text)``.

    A phrase has 2 to ``longest`` words within a piece of text between stops or line
    ends, and is found ``a`` times, at least ``least``. Of all ways to cut it in two
    the one with the lowest score counts: a million times ``a`` squared, over the
    counts ``l`` and ``r`` of its parts. A phrase goes if a longer one around it is
    found at least half so often. ``n`` is the language's number of words. A null
    text has no words; a null language counts as ``und``. Repeated rows count each,
    other columns are ignored, and a table without words has no phrases.
    """
    phrases, totals = count_phrases(docs, longest, least)
    scored = _near_the_top(stored(score_phrases(phrases), "scored_phrases"), top)
    scored = scored.withColumn("part", F.xxhash64("phrase") % int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", "part"], ["lang"]):  # first the best of each part, then the best of those
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return scored.join(broadcast_if_small(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
