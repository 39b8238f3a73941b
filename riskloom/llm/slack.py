"""Training sequences filled one after the other, each as full as the waiting documents allow.

This is minimum bin slack. Of the lengths that wait, a subset-sum search over a
bitset finds those that fill a sequence closest to its capacity, the longest always
among them; what is left open is the slack. Backtracking tells how often each
length is used, and the same filling is repeated while there are enough of each.

Documents may be cut, so a slack is filled with the beginning of one that waits.
Each task packs what it encodes: token ids are never shuffled. Its last tokens go
to sequences of a power of two each, which need no padding either.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import bounded, split_words
from riskloom.llm.packing import END_ID, TOKENIZER_FILE

SEQUENCE_TOKENS = 2048
#: Sequences' worth of tokens that wait for a fitting place while more documents come.
WAITING = 512
#: Sequence numbers of one task stay below this.
_PER_TASK = 1 << 36
#: What is encoded by itself: letters that have no marks of their own, and stops.
LETTERS = ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
STOPS = ".,;:!?%*#$&|"
#: Words that the tokenizer gets as one text, since each call has its cost.
TOGETHER = 200
#: Words whose ids a worker remembers, and the longest such word.
REMEMBERED, LONG_WORD = 1_000_000, 40


def fullest(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How often to take each length so that the sum is as near to ``capacity`` as can be, the longest at least once.

    ``counts[n]`` pieces of length n wait, at least one in all and none longer than ``capacity``.
    Bit s of ``sums`` tells that the lengths seen so far can make the sum s.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    longest = lengths[0]
    room = capacity - longest
    full, mask, sums, steps = 1 << room, (2 << room) - 1, 1, []
    for length in lengths:
        if length > room:
            continue
        left, times = min(int(counts[length]) - (length == longest), room // length), 1
        while left > 0 and not sums & full:
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= (sums << length * times) & mask
            left, times = left - times, 2 * times
        if sums & full:
            break
    total, taken = sums.bit_length() - 1, {longest: 1}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            taken[length] = taken.get(length, 0) + times
    return taken


class SlackPacker:
    """Places pieces ``(document, start, length)`` of one task in sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens, self.sequences = capacity, 0, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.waiting: dict[int, deque] = {}

    def add(self, document, length: int) -> Iterator[tuple]:
        """A document that waits for its place; of a longer one all full sequences are placed at once."""
        start = 0
        while length - start > self.capacity:
            yield document, start, self.capacity, self._sequence(), 0
            start += self.capacity
        self._wait(document, start, length - start)

    def _sequence(self) -> int:
        self.sequences += 1
        return self.sequences - 1

    def _wait(self, document, start: int, length: int) -> None:
        self.waiting.setdefault(length, deque()).append((document, start))
        self.counts[length] += 1
        self.tokens += length

    def _next(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.tokens -= length
        return self.waiting[length].popleft()

    def _begin(self, length: int) -> tuple[tuple, int]:
        """The longest waiting piece, or its first ``length`` tokens; the rest goes on waiting."""
        longest = int(np.flatnonzero(self.counts)[-1])
        document, start = self._next(longest)
        if longest > length:
            self._wait(document, start + length, longest - length)
        return (document, start), min(length, longest)

    def place(self, keep: int = 0) -> Iterator[tuple]:
        """``document, start, length, sequence, offset`` of pieces that get their place, until about ``keep`` tokens wait."""
        while self.tokens > max(keep, self.capacity - 1):
            taken = fullest(self.counts, self.capacity)
            for _ in range(min(int(self.counts[n]) // times for n, times in taken.items())):
                sequence, offset = self._sequence(), 0
                for length, times in taken.items():
                    for _ in range(times):
                        yield *self._next(length), length, sequence, offset
                        offset += length
                yield from self._fill(sequence, offset, self.capacity)
                if self.tokens < self.capacity or any(self.counts[n] < times for n, times in taken.items()):
                    break
        while self.tokens > keep:
            yield from self._fill(self._sequence(), 0, 1 << self.tokens.bit_length() - 1)

    def _fill(self, sequence: int, offset: int, end: int) -> Iterator[tuple]:
        while offset < end:
            piece, length = self._begin(end - offset)
            yield *piece, length, sequence, offset
            offset += length


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The tokenizer works on lower case, drops white space and merges neither across
    it nor letters with stops. So each different word of letters is encoded once,
    without its capitals, and the stops after it by themselves. Their ids are
    remembered until there are about ``remembered`` of them.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.remembered, self.known = remembered, {}

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, "<u4")

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Words of letters are encoded many at once: each ends with the first token that closes one."""
        if len(self.known) > self.remembered:
            self.known = {}
        found = list(map(self.known.get, words))
        new = [x for x, ids in zip(words, found) if ids is None]
        plain = [x for x in new if x and not x.strip(LETTERS)]
        groups, fresh = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)], {}
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends, data = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist(), ids.tobytes()
            if len(ends) == len(group):
                fresh.update(zip(group, map(data.__getitem__, map(slice, [0, *ends], ends))))
        others = [x for x in new if x not in fresh]
        fresh.update(zip(others, (ids.tobytes() for ids in self._encode(others))))
        self.known.update((x, ids) for x, ids in fresh.items() if len(x) <= LONG_WORD)
        return [fresh[x] if ids is None else ids for x, ids in zip(words, found)]

    def __call__(self, texts: pa.Array) -> list[memoryview]:
        words, counts = split_words(texts)
        rest = pc.utf8_ltrim(words, LETTERS)
        simple = pc.equal(pc.binary_length(pc.utf8_rtrim(rest, STOPS)), 0)  # letters and then stops, or one of them
        stopped = pc.and_(simple, pc.greater(pc.binary_length(rest), 0))
        lower = pc.if_else(simple, pc.utf8_lower(pc.utf8_rtrim(words, STOPS)), words)
        after = stopped.to_numpy(zero_copy_only=False)
        places = np.arange(len(words)) + np.cumsum(after) - after
        codes, ids = np.zeros(len(words) + int(after.sum()), np.int64), []
        for at, part in ((places, lower), (places[after] + 1, rest.filter(stopped))):
            part = part.dictionary_encode()
            codes[at] = part.indices.to_numpy() + len(ids)
            ids += self._words(part.dictionary.to_pylist())
        ids = pa.array(ids, pa.large_binary()).take(pa.array(codes))
        ends, data = ids.buffers()[1:]
        ends = np.frombuffer(ends, np.int64)[ids.offset :] if len(ids) else np.zeros(1, np.int64)
        cuts = ends[np.append(places, len(codes))[np.concatenate([[0], np.cumsum(counts)])]].tolist()
        whole = memoryview(data or b"")
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` for every piece of ``docs(doc_id, text)``.

    A document's ids are its text's ids and then ``end_id``; a null text counts as
    empty and has only the latter. ``ids`` holds the piece's ids as little-endian
    unsigned 32-bit integers, ``start`` counts the document's ids before it, and
    ``doc_tokens`` all of them. Sequences are filled from 0 without gaps. Each has
    ``capacity`` ids, but for the last few of a task, whose size is a power of two.
    Repeated rows and null ids get a place each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, first = _encoder(tokenizer_json.value), SlackPacker(capacity), TaskContext.get().partitionId() * _PER_TASK

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            table = [
                (doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, first + sequence, offset)
                for (doc_id, ids), start, length, sequence, offset in placed
            ]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*table), kinds)], names)

        for batch in bounded(batches, 1):
            placed = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = bytes(ids) + end
                placed += packer.add((doc_id, ids), len(ids) // 4)
            placed += packer.place(WAITING * capacity)
            if placed:
                yield rows(placed)
        if packer.tokens:
            yield rows(list(packer.place()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def documents_without_slack(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids.

    The tokenizer is looked for in ``tokenizer_dir``, else in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
