"""Periodic runs of words, such as a phrase that a text repeats over and over.

Runs are found online. Each completed block of a power of two words is a catcher:
it waits for its own return within its length. Every appended word completes one
window of each length, which is compared with the one catcher that waits at that
distance. A return starts a suffix comparison, which goes back as far as the words
agree and then advances with each appended word. A comparison as long as its period
is a square; squares of one period that overlap are a single run.

``append`` takes any number of words and handles them as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import bounded, split_words

#: A run has at least so many words, and its period at least so many times.
SHORTEST, TIMES = 6, 4
#: Words appended at once.
STEP = 1 << 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mixed(h: np.ndarray) -> np.ndarray:
    return h ^ (h >> np.uint64(29))


class SquareCatcher:
    """Finds the runs of a growing text of word numbers.

    Every run whose period occurs ``TIMES`` times or more is found. ``longest`` is
    the longest period that is looked for, by default any.
    """

    def __init__(self, longest: int | None = None):
        self.longest = longest
        self.text = np.zeros(0, np.int64)
        self.size = 0
        #: Per window length 1, 2, 4, ...: the last windows' hashes, and the place of the first of them.
        self.windows: list[tuple[np.ndarray, int]] = []
        #: Start, end and period of every comparison that still goes on or has become a square.
        self.found = np.zeros((0, 3), np.int64)

    def append(self, words: np.ndarray) -> None:
        old, self.size = self.size, self.size + len(words)
        if self.size > len(self.text):
            self.text = np.concatenate([self.text[:old], np.zeros(max(len(words), old), np.int64)])
        self.text[old : self.size] = words
        going = np.flatnonzero(self.found[:, 1] == old)
        ends, periods = self.found[going, 1], self.found[going, 2]
        self.found[going, 1] += self._agreeing(ends - periods, ends, 1)
        fresh, block, level = _mixed(words.astype(np.uint64) * _ODD[0]), 1, 0
        while block <= self.size and (self.longest is None or block < 2 * self.longest):
            if level == len(self.windows):
                self.windows.append((np.zeros(0, np.uint64), 0))
            kept, first = self.windows[level]
            hashes = np.concatenate([kept, fresh])
            self._catch(hashes, first, len(kept), block)
            # The next length needs windows from the last that was not complete before.
            start = max(0, old - 2 * block + 1) - first
            stop = max(start, len(hashes) - block)
            fresh = _mixed(hashes[start:stop] * _ODD[1] + hashes[start + block : stop + block] * _ODD[2])
            drop = max(0, self.size - 3 * block - first)
            self.windows[level] = (hashes[drop:].copy(), first + drop)
            block, level = 2 * block, level + 1
        length = self.found[:, 1] - self.found[:, 0]
        self.found = self.found[(length >= 2 * self.found[:, 2]) | (self.found[:, 1] == self.size)]

    def _catch(self, hashes: np.ndarray, first: int, new: int, block: int) -> None:
        """Compares the windows from place ``new`` on with the catchers that wait for them: at half to all of a block's length."""
        half = max(1, block // 2)
        back = 1 if block == 1 else 2
        low, high = max(first + new, back * half), first + len(hashes)
        if low >= high:
            return
        group = -(-low // half)
        heads = np.repeat(hashes[(group - back) * half - first : high - first : half], half)
        skip = low - ((group - 1) * half + 1)
        at = low + np.flatnonzero(heads[skip : skip + high - low] == hashes[low - first :])
        if not len(at):
            return
        catcher = (-(-at // half) - back) * half
        known = self.found[self.found[:, 2] <= block]
        if len(known):
            # What lies within a known run has that run's period, or a multiple of it.
            known = known[np.argsort(known[:, 0], kind="stable")]
            reach = np.concatenate([[0], np.maximum.accumulate(known[:, 1])])
            free = reach[np.searchsorted(known[:, 0], catcher, "right")] < at + block
            at, catcher = at[free], catcher[free]
        order = np.lexsort((catcher, at - catcher))
        at, catcher = at[order], catcher[order]
        # Neighbouring catchers that return at the same distance are in one run.
        apart = np.ones(len(at), bool)
        apart[1:] = (np.diff(at - catcher) != 0) | (np.diff(catcher) != half)
        at, catcher = at[apart], catcher[apart]
        start = catcher - self._agreeing(catcher - 1, at - 1, -1)
        self.found = np.concatenate([self.found, np.stack([start, at + self._agreeing(catcher, at, 1), at - catcher], 1)])

    def _agreeing(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words from places ``a`` on equal those from the later places ``b`` on, forwards or backwards."""
        counts, active, width = np.zeros(len(a), np.int64), np.arange(len(a)), 8
        while len(active):
            ahead = step * (counts[active, None] + np.arange(width))
            left, right = a[active, None] + ahead, b[active, None] + ahead
            inside = (left >= 0) & (right < self.size)
            equal = inside & (self.text[np.where(inside, left, 0)] == self.text[np.where(inside, right, 0)])
            more = np.where(equal.all(1), width, equal.argmin(1))
            counts[active] += more
            active = active[more == width]
            width = max(8, min(2 * width, STEP // max(1, len(active))))
        return counts

    def runs(self) -> np.ndarray:
        """Start, length and period of every run so far, by start and then period."""
        start, end, period = self.found.T
        long = end - start >= np.maximum(SHORTEST, TIMES * period)
        runs = np.stack([start, end - start, period], 1)[long]
        return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text of word numbers from 0 on. The texts are read as one, with a number of its own after each."""
    catcher = SquareCatcher(max(1, max(map(len, texts), default=0) // TIMES))
    joined = np.concatenate([np.zeros(0, np.int64), *(x for i, text in enumerate(texts) for x in (text, [-1 - i]))])
    for at in range(0, len(joined), STEP):
        catcher.append(joined[at : at + STEP])
    runs, starts = catcher.runs(), np.cumsum([0, *(len(t) + 1 for t in texts)])
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def strongest(runs: np.ndarray) -> np.ndarray | None:
    """The run with most repeats of its period; among equals the first, then that with the shortest period."""
    if not len(runs):
        return None
    share = runs[:, 1] / runs[:, 2]
    near = runs[share >= share.max() * (1 - 1e-12)]
    return min(near, key=lambda r: (-Fraction(int(r[1]), int(r[2])), r[0], r[2]))


RUN = "struct<start:long,length:long,period:long>"


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, strongest, collapsed`` for every row of ``docs(doc_id, text)``.

    ``runs`` has start, length and period in words, by start and then period.
    ``strongest`` is the run with most repeats, null where there is none.
    ``collapsed`` joins the words by single blanks, without those that only repeat:
    all of a run after its first period. A null text counts as empty, and has no
    runs and an empty ``collapsed``. Repeated rows and null ids stay; other columns
    are ignored. Texts of any length are read whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "length", "period")
        for batch in bounded(batches, 1):
            words, counts = split_words(batch.column(1))
            ends = np.cumsum(counts)
            numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            found = runs_of(np.split(numbers, ends[:-1]))
            every = np.concatenate([r + [end - n, 0, 0] for r, end, n in zip(found, ends, counts)])
            change = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(change, every[:, 0] + every[:, 2], 1)
            np.add.at(change, every[:, 0] + every[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            places = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
            left = pa.ListArray.from_arrays(pa.array(places, pa.int32()), words.filter(pa.array(kept)))
            table = np.concatenate([np.zeros((0, 3), np.int64), *found])
            rows = pa.StructArray.from_arrays([pa.array(c) for c in table.T], names)
            best = [None if b is None else dict(zip(names, b.tolist())) for b in map(strongest, found)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows),
                    pa.array(best, rows.type),
                    pc.binary_join(left, " "),
                ],
                ["doc_id", "n_words", "runs", "strongest", "collapsed"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, f"doc_id long, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: how many runs it has, the strongest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` says how often the strongest run has its period, in thousandths.
    ``runs_sha256`` is of every run's ``start,length,period`` on a line of its own.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    best = F.col("strongest")
    return find_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(best[c].alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
