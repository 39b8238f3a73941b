"""Words of many texts at once, as numpy arrays, and steps along many word sequences together."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that are taken at once, unless a single text has more.
CHARS_AT_ONCE = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class Words:
    """Maximal runs of letters of several texts, in lower case."""

    codes: np.ndarray  # code points of all texts, 0 where there is no letter; a 0 before, between and after
    starts: np.ndarray  # of each word in ``codes``
    ends: np.ndarray
    texts: np.ndarray  # where each text begins in ``codes``
    first: np.ndarray  # the first word of each text, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of one value, or one row of values, for each word."""
        sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def lower(text: str) -> str:
    """Lower case, letter by letter where that changes the length, so that places stay the same."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) != 1 else c.lower() for c in text)


def find_words(texts: list[str]) -> Words:
    codes = np.frombuffer(("\0" + "\0".join(map(lower, texts)) + "\0").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes[~_letters()[codes]] = 0
    edges = np.diff((codes > 0).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(codes, starts, ends, begins[:-1], np.searchsorted(starts, begins))


def slices(texts: list[str], chars: int = CHARS_AT_ONCE) -> Iterator[slice]:
    """Consecutive slices of at most ``chars`` characters, or of one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield slice(start, len(texts))


def steps(first: np.ndarray, backwards: bool = False) -> Iterator[np.ndarray]:
    """For each place t, the t-th word of every sequence that is so long, longest sequences first.

    Backwards, the places come in the reverse order.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, lengths = first[:-1][order], counts[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for t in reversed(range(longest)) if backwards else range(longest):
        yield begins[: active[t]] + t


def held_out() -> Column:
    """True for the fifth of documents from which nothing is learned, by a checksum of ``doc_id``; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def sample_by_label(docs: DataFrame, labels: DataFrame, label: str, each: int) -> list[tuple[str, object]]:
    """Whole texts with their label: at most ``each`` documents of each label, those with the smallest hash of their id.

    ``labels(doc_id, label)`` is read without texts; then only the chosen documents are fetched,
    one for each id however often it is repeated.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", label)
    chosen = {
        r.doc_id: value
        for (value,) in known.select(label).distinct().collect()
        for r in known.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each).collect()
    }
    found = docs.where(F.col("doc_id").isin(list(chosen)) & F.col("text").isNotNull()).groupBy("doc_id").agg(F.max("text").alias("text")).collect()
    return [(r.text, chosen[r.doc_id]) for r in sorted(found)]
