"""Training sequences: documents as token ids, packed by the sum-of-squares rule.

``encode_pieces`` turns each document into token ids and cuts only those longer
than a sequence. ``pack_sequences`` then places each piece where the squared
counts of open sequences per remaining gap become smallest, which keeps a
variety of gaps open and leaves few sequences part-filled.

Pieces are dealt to tasks by a hash and packed longest first; a task keeps only
its open sequences in memory. Token ids need not take part in that shuffle.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
ROWS_AT_ONCE = 1000
#: Chunks between white space whose ids a worker remembers, and the longest such chunk.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 40
STOPS = ".,;:!?%*#$&|"
#: Words that the tokenizer gets as one text, since each call has its cost.
JOINED = 200
#: Python splits at these separators; the tokenizer keeps them as characters.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Sequence numbers of one task stay below this.
_PER_TASK = 1 << 36


class ChunkEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never merges across it, so the ids of
    a text are those of its chunks between white space, in order. Most chunks
    recur, and their ids are remembered.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, texts: list[str]) -> None:
        """Encodes plain words many at once: each ends with the first token that closes a word."""
        plain = [x for x in texts if x.isalpha() and x.isascii()]
        groups = [plain[i : i + JOINED] for i in range(0, len(plain), JOINED)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) != len(group):
                raise ValueError("the tokenizer doesn't close every word with a token of its own")
            data = ids.tobytes()
            self.known.update((x, data[4 * i : 4 * j]) for x, i, j in zip(group, [0, *ends.tolist()], ends.tolist()))
        others = [x for x in texts if x not in self.known]
        self.known.update(zip(others, (ids.tobytes() for ids in self._encode(others))))

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), 10_000):
            for found in self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False):
                yield np.array(found.ids, "<u4")

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        chunks = [[x] if _SEPARATORS.search(x) else x.split() for x in texts]
        if len(self.known) > self.remembered:
            self.known = {}
        known = self.known
        new = {x for doc in chunks for x in doc if x not in known}
        parts = {x: _word_and_stops(x) for x in new}
        self._learn(list({p for pair in parts.values() for p in pair if p not in known}))
        known.update((x, known[word] + known[stops]) for x, (word, stops) in parts.items())
        for doc in chunks:
            yield b"".join(map(known.__getitem__, doc))
        for x in new:
            if len(x) > REMEMBERED_CHARS:
                known.pop(x, None)
                known.pop(parts[x][0], None)


def _word_and_stops(chunk: str) -> tuple[str, str]:
    """A chunk of letters and the stops after it, which the tokenizer never merges; other chunks stay whole.

    The tokenizer works on lower case, so words of ASCII letters are looked up in
    it. Beyond the Latin letters its normal form can turn a letter into a letter
    and a mark, and marks merge with stops.
    """
    word = chunk.rstrip(STOPS)
    if not word.lower().isalpha() or max(word) > "\u024f":
        return chunk, ""
    return word.lower() if word.isascii() else word, chunk[len(word) :]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, remembered: int) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json, remembered)


def encode_pieces(
    docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, remembered: int = REMEMBERED
) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every row of ``docs(doc_id, text)``.

    A document's ids are its text's ids and then ``end_id``; a null text counts
    as empty and has only the latter. ``ids`` holds little-endian unsigned 32-bit
    integers. Documents longer than ``tokens`` are cut into pieces of ``tokens``
    ids, the last may be shorter; ``start`` counts the document's ids before the
    piece. Repeated rows are encoded each; other columns are ignored. A worker
    remembers the ids of about ``remembered`` chunks: fewer take less memory and more time.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    end, width = np.array([end_id], "<u4").tobytes(), 4 * tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json.value, remembered)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                rows = [
                    (doc_id, cut // width, cut // 4, len(ids := doc[cut : cut + width]) // 4, ids)
                    for doc_id, doc in zip(batch.column(0).to_pylist(), (x + end for x in encode(batch.column(1).to_pylist())))
                    for cut in range(0, len(doc), width)
                ]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class SumOfSquares:
    """Open sequences of one task, as many as there are of each remaining gap."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[int]] = defaultdict(list)
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and its offset there.

        Moving a sequence from gap g to gap g - length changes the sum of
        squared counts by 2 * (count[g - length] - count[g] + 1); a sequence
        that is full counts no more, a new one has the whole capacity as gap.
        Among equals the smallest gap is taken.
        """
        if length > self.capacity:
            raise ValueError(f"a piece of {length} tokens is longer than a sequence of {self.capacity}")
        counts = self.counts
        gaps = np.flatnonzero(counts[length : self.capacity]) + length
        gap = self.capacity
        if len(gaps):
            change = 2 * (counts[gaps - length] - counts[gaps] + 1)
            if gaps[0] == length:
                change[0] = 1 - 2 * counts[length]
            best = int(np.argmin(change))
            fresh = 2 * counts[self.capacity - length] + 1 if length < self.capacity else 0
            if change[best] <= fresh:
                gap = int(gaps[best])
        if gap == self.capacity:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self.open[gap].pop()
            counts[gap] -= 1
        if gap > length:
            self.open[gap - length].append(sequence)
            counts[gap - length] += 1
        return sequence, self.capacity - gap


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its other
    columns are carried along, except older ones named like the two new columns.
    Every sequence is filled from 0 without gaps. Repeated rows get a place each.
    """
    pieces = pieces.drop("sequence_id", "offset")
    fields = [*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]
    at = pieces.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = SumOfSquares(capacity), TaskContext.get().partitionId() * _PER_TASK
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch.column(at).to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])], [*batch.schema.names, "sequence_id", "offset"]
            )

    dealt = pieces.repartition(F.xxhash64("doc_id", "piece"))
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(run, StructType(fields))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids.

    The tokenizer is looked for in ``tokenizer_dir``, else in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = encode_pieces(docs, tokenizer_file)
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
