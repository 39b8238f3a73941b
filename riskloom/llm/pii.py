"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks find the well-formed ones. A character-level
bidirectional LSTM with CRF transitions (``bilstm``) finds more, such as numbers
without their plus sign or with other separators. It is trained on the spans that
the patterns find in a bounded sample, some of them rewritten in looser forms.

The tagger reads overlapping windows. Every kind has a digit or an ``@``, so only
windows near one are read. A character's tag comes from the window in which it
stands nearest the middle; runs of tags across windows are then joined into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.bilstm import Tagger, classes

KINDS = ["email", "ip", "card", "phone"]
#: Characters of a window, and from one window to the next.
WINDOW, STRIDE = 64, 32
WINDOWS_AT_ONCE = 4096
#: Documents with a digit or an ``@`` from which at most is learned, and rounds of training.
LEARN_FROM, ROUNDS = 400, 300

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number starts where no digit stands before it: from within a run of digits nothing new can match.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) < 4 and int(digits) < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each ``@`` in turn, so that long texts take no longer than they must."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the well-formed items, by kind and then by place. Matches that fail their check are dropped."""
    if not _MARK.search(text):
        return []
    found = [("email", *x) for x in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the windows near a digit or ``@``, and their character classes; window i has its middle half from i * STRIDE."""
    own = classes(text)
    marks = np.unique(np.flatnonzero((own == classes("0")[0]) | (own == classes("@")[0])) // STRIDE)
    near = np.unique(np.concatenate([marks - 1, marks, marks + 1]))
    near = near[(near >= 0) & (near * STRIDE < len(own))]
    padded = np.concatenate([np.zeros(STRIDE // 2, np.int8), own, np.zeros(WINDOW, np.int8)])
    return near, padded[near[:, None] * STRIDE + np.arange(WINDOW)]


def tagged_spans(tagger: Tagger, texts: list[str]) -> Iterator[list[tuple[str, int, int]]]:
    """The spans that the tagger finds in each text, joined over its windows, without blanks and stops at their ends."""
    cut = [_windows(t) for t in texts]
    every = np.concatenate([np.zeros((0, WINDOW), np.int8), *(w for _, w in cut)])
    tags = np.concatenate([np.zeros((0, WINDOW), np.int8), *(tagger.decode(every[i : i + WINDOWS_AT_ONCE]) for i in range(0, len(every), WINDOWS_AT_ONCE))])
    middle, at = tags[:, STRIDE // 2 : STRIDE // 2 + STRIDE], 0
    for text, (numbers, _) in zip(texts, cut):
        own = middle[at : at + len(numbers)].ravel()
        places = (numbers[:, None] * STRIDE + np.arange(STRIDE)).ravel()
        at += len(numbers)
        marked = np.flatnonzero(own)
        runs = np.split(marked, np.flatnonzero((np.diff(places[marked]) > 1) | (np.diff(own[marked]) != 0)) + 1) if len(marked) else []
        spans = []
        for run in runs:
            start, end = int(places[run[0]]), int(places[run[-1]]) + 1
            piece = text[start:end]
            start += len(piece) - len(piece.lstrip(" \n\t.,;:|"))
            end -= len(piece) - len(piece.rstrip(" \n\t.,;:|"))
            spans.append((KINDS[own[run[0]] - 1], start, end))
        yield spans


def _plausible(kind: str, piece: str) -> bool:
    """Bounds that any item of a kind keeps, however it is written."""
    digits = sum(c.isdigit() for c in piece)
    if kind == "email":
        return 0 < piece.find("@") < len(piece) - 3
    return {"ip": 4 <= digits <= 12 and piece.count(".") == 3, "card": 15 <= digits <= 19, "phone": 8 <= digits <= 15 and not piece.isdigit()}[kind]


def find_spans(tagger: Tagger, texts: list[str]) -> Iterator[tuple[list, list]]:
    """The strict spans of each text, and all spans: the strict ones and the tagger's that touch none of them."""
    for text, more in zip(texts, tagged_spans(tagger, texts)):
        strict = strict_spans(text)
        free = [x for x in more if _plausible(x[0], text[x[1] : x[2]]) and all(x[2] <= a or b <= x[1] for _, a, b in strict)]
        yield strict, sorted([*strict, *free], key=lambda x: (KINDS.index(x[0]), x[1]))


def _looser(kind: str, item: str, rng: np.random.Generator) -> str:
    """An item of the same kind with other digits, written less strictly."""
    item = re.sub("[0-9]", lambda _: str(rng.integers(10)), item)
    if kind == "phone":
        item = item.removeprefix("+") if rng.integers(2) else re.sub(r"^\+[0-9]+[ .-]*", "", item)
        return item.replace(" ", str(rng.choice([" ", ".", "-"])))
    if kind == "card":
        digits = re.sub("[^0-9]", "", item)
        return str(rng.choice(["", " ", "-", "."])).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return item


def learn(texts: list[str], rounds: int = ROUNDS) -> Tagger:
    """The tagger of texts whose strict spans serve as labels; half of the items are rewritten in a looser form."""
    rng, windows, tags = np.random.default_rng(0), [], []
    for text in texts:
        for loose in (False, True):
            pieces, marks, end = [], [], 0
            for kind, start, stop in sorted(strict_spans(text), key=lambda x: x[1]):
                if start >= end:
                    item = _looser(kind, text[start:stop], rng) if loose else text[start:stop]
                    pieces += [text[end:start], item]
                    marks += [np.zeros(start - end, np.int8), np.full(len(item), 1 + KINDS.index(kind), np.int8)]
                    end = stop
            numbers, cut = _windows("".join([*pieces, text[end:]]))
            own = np.concatenate([np.zeros(STRIDE // 2, np.int8), *marks, np.zeros(len(text) - end + WINDOW, np.int8)])
            windows.append(cut)
            tags.append(own[numbers[:, None] * STRIDE + np.arange(WINDOW)])
    tagger = Tagger.fresh(1 + len(KINDS))
    if sum(map(len, windows)):
        tagger.train(np.concatenate(windows), np.concatenate(tags), rounds)
    else:
        tagger.p["b"][0] = 9  # nothing to learn from: it finds nothing
    return tagger


def learn_from(docs: DataFrame, documents: int = LEARN_FROM) -> Tagger:
    """The tagger of at most ``documents`` rows of ``docs(doc_id, text)`` with a digit or an ``@``, those with the smallest hash; a repeated id counts once."""
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).collect()
    chosen = docs.where(F.col("doc_id").isin([r.doc_id for r in marked])).groupBy("doc_id").agg(F.max("text").alias("text")).collect()
    return learn([r.text for r in sorted(chosen) if r.text])


SPAN = "struct<kind:string,start:long,end:long>"


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Every column of ``docs``, which has ``text``, with ``strict_spans`` and ``spans``: kind, start and end in code points.

    A null text counts as empty. Repeated rows stay. Older columns named like the two new ones are replaced.
    """
    docs = docs.drop("strict_spans", "spans")
    sent, at = docs.sparkSession.sparkContext.broadcast(tagger), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        names = ("kind", "start", "end")
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                found = zip(*find_spans(sent.value, [x or "" for x in batch.column(at).to_pylist()]))
                more = [pa.array([[dict(zip(names, s)) for s in spans] for spans in rows], kind) for rows in found]
                yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "strict_spans", "spans"])

    spans = StructType.fromDDL(f"strict_spans array<{SPAN}>, spans array<{SPAN}>")
    return docs.mapInArrow(run, StructType([*docs.schema, *spans]))


def redact(found: DataFrame) -> DataFrame:
    """``found`` with each of its ``spans`` in ``text`` replaced by its kind in brackets; overlapping spans are replaced together."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def add(state, span):
        before = F.substring(F.col("text"), (state.at + 1).cast("int"), (span.start - state.at).cast("int"))
        between = F.when(span.start >= state.at, F.concat(before, F.lit("["), F.upper(span.kind), F.lit("]"))).otherwise("")
        return F.struct(F.concat(state.done, between).alias("done"), F.greatest(state.at, span.end).alias("at"))

    text = F.aggregate(ordered, start, add, lambda s: F.concat(s.done, F.substring(F.col("text"), (s.at + 1).cast("int"), F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))).drop("strict_spans", "spans")


def _joined(spans: str) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digest of the strict spans of every document, and all its spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, learn_from(docs))
    kinds = F.col("strict_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("strict_spans"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
