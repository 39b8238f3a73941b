"""Byte-level BPE: whole texts to token ids and back, by a local rank file.

``encode_texts`` runs tiktoken inside Spark tasks. The rank file is read once by
the caller's process and sent to the tasks, so executors need no copy of it.
Texts longer than ``LONG_TEXT`` characters are handed over in pieces that end
where the split pattern always ends a match, so the ids are those of the whole
text. ``decode_ids`` joins the raw bytes of the ids and makes no assumption that
a token is valid UTF-8.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_TEXT = 1 << 16
ROWS_AT_ONCE = 1000

#: No match of SPLIT_PATTERN runs across these places, whatever stands around them.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")

#: White space too long for the split pattern, which would need a stack as deep.
_BLANKS = regex.compile(r"\s{10000,}+")


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and rank of each line of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def _encoding(data: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(data), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(data: bytes) -> np.ndarray:
    ranks = parse_ranks(data)
    table = np.full(max(ranks.values(), default=-1) + 1, None, dtype=object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def safe_pieces(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Consecutive pieces of at least ``size`` characters that are encoded alike alone and in place."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def long_blanks(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in pieces that are encoded alike alone and in place, and whether a piece is a single match of white space.

    The split pattern can't match very long white space. Its last character may
    belong to the next word, so it stays out of the match unless the text ends there.
    """
    start = 0
    for run in _BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield text[start : run.start()], False
        yield text[run.start() : end], True
        start = end
    yield text[start:], False


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text of any length."""
    if len(text) <= LONG_TEXT:
        return encoding.encode_ordinary(text)
    ids = []
    for part, blank in long_blanks(text):
        if blank:
            ids += encoding._encode_single_piece(part)
        else:
            ids += (i for piece in safe_pieces(part) for i in encoding.encode_ordinary(piece))
    return ids


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs(doc_id, text)``.

    A null text counts as empty; an empty text has no ids. Rows are taken as
    they are: repeated rows and null ids stay. Other columns are ignored.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                found = [np.array(encode_text(encoding, text), np.int32) for text in batch.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with ``decoded``, the joined raw bytes of the ids."""
    with open(rank_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = batch.column(1)
                values, ends = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
                decoded = [b"".join(table[values[a:b]]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    The rank file is looked for in ``tokenizer_dir``, else in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode_ids(encode_texts(docs, rank_file), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
