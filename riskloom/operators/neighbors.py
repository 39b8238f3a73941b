"""Exact k-nearest-neighbour join by Euclidean distance, in tasks of bounded memory.

Queries near each other go to one task, and every task reads the references as
a stream from where they were stored once; so neither references nor candidates
are shuffled. A task holds its queries with their nearest references so far. It
passes over references too far from the box around a few hundred queries, and
looks closer only at those that may be nearer than a query's ``k``-th. So the
result is exact, and each query leaves its task with its final neighbours. Ties
in distance go to the smaller reference key.

An optional *group* column excludes references of the query's own group, which
is how out-of-fold neighbours are found for labelled rows. With *buckets*, only
references that share one of the query's buckets count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir

QUERY_BLOCK_ROWS = 20_000  # queries of a task, at most about
REF_BLOCK_ROWS = 1_000  # references compared at once
REFS_TOGETHER = 20_000  # stored as one value
QUERIES_AT_ONCE = 250
PLACED_ROWS = 200  # queries for each task, at most about, that show where to part them
NO_KEY = 2**63 - 1  # stands for a missing key, after all others
ROUNDING = 4e-6  # share of a squared length that single precision can change, with room to spare

_OUT_SCHEMA = "QUERY_ID long, NEIGHBOUR_ID long, NEIGHBOUR_RANK int, DISTANCE double, VALUE double"


class Nearest:
    """The ``k`` nearest references of some queries, whatever order references come in; rows of one query key share their ``k``."""

    def __init__(self, ids: np.ndarray, groups: np.ndarray, x: np.ndarray, k: int, bucketed: bool = False):
        self.ids, self.of = np.unique(ids, return_inverse=True)
        self.groups, self.x, self.k, self.bucketed = groups, x, k, bucketed
        self.length = (x * x).sum(axis=1)
        self.low, self.high = x.min(axis=0), x.max(axis=0)
        self.kth = np.full(len(self.ids), np.inf)  # distance of each key's k-th reference so far
        self.kth_id = np.full(len(self.ids), NO_KEY)
        self.limit = self.kth.copy()  # squared distance that no later reference of the k nearest exceeds
        self.found, self.waiting = [], 0
        self.turned = np.column_stack([-2 * x, np.ones(len(x)), np.zeros(len(x))]).T.astype(np.float32)
        self.lower(self.limit)

    def lower(self, limit: np.ndarray) -> None:
        self.limit = np.minimum(self.limit, limit)
        self.turned[-1] = self.length * (1 - ROUNDING) - self.limit[self.of] * (1 + ROUNDING)

    def may_meet(self, query: np.ndarray, ref: np.ndarray) -> np.ndarray:
        same = (query == ref).any(axis=-1)
        return same if self.bucketed else ~same

    def in_reach(self, x: np.ndarray) -> np.ndarray:
        """Places of the references that are near enough to the box around all queries."""
        squares = np.zeros(len(x))
        for low, high, values in zip(self.low, self.high, x.T):
            gap = values - np.clip(values, low, high)
            squares += gap * gap
        return np.flatnonzero(squares <= self.limit.max() * (1 + ROUNDING))

    def sides(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, (x * x).sum(axis=1) * (1 - ROUNDING), np.ones(len(x))]).astype(np.float32)

    def aim(self, groups: np.ndarray, x: np.ndarray) -> None:
        """Lower the limits to what these references allow, before any of them is added."""
        if len(x) >= self.k:
            about = np.where(self.may_meet(self.groups[:, None], groups), self.turned[:-1].T @ self.sides(x)[:, :-1].T, np.inf)
            kth = np.partition(about, self.k - 1, axis=1)[:, self.k - 1]
            limit = self.limit.copy()
            np.minimum.at(limit, self.of, kth + self.length + 4 * ROUNDING * ((x * x).sum(axis=1).max() + self.length))
            self.lower(limit)

    def add(self, ids: np.ndarray, groups: np.ndarray, values: np.ndarray, x: np.ndarray) -> None:
        sides = self.sides(x)
        # Squared distances less the limits, roughly: one row for each reference.
        ref, query = np.divmod(np.flatnonzero(sides @ self.turned <= 0), len(self.x))
        squares = np.zeros(len(ref))
        for a, b in zip(self.x.T, x.T):
            gap = a[query] - b[ref]
            squares += gap * gap
        distance = np.sqrt(squares)
        of = self.of[query]
        near = (distance < self.kth[of]) | ((distance == self.kth[of]) & (ids[ref] < self.kth_id[of]))
        near &= self.may_meet(self.groups[query], groups[ref])
        ref = ref[near]
        self.found.append((of[near].astype(np.int32), distance[near], ids[ref], values[ref]))
        self.waiting += len(ref)
        if 2 * self.waiting > self.k * len(self.ids):
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """Keep the nearest: key number, distance, reference, its value and its rank, by key and rank."""
        of, distance, ids, values = (np.concatenate(c) for c in zip(*self.found))
        order = np.lexsort((ids, distance))
        order = order[np.argsort(of[order].astype(np.uint16), kind="stable")]
        of = of[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        kept = rank < self.k
        order, of, rank = order[kept], of[kept], rank[kept]
        self.found, self.waiting = [(of, distance[order], ids[order], values[order])], 0
        last = rank == self.k - 1
        self.kth[of[last]], self.kth_id[of[last]] = distance[order[last]], ids[order[last]]
        self.lower(self.kth**2)
        return *self.found[0], rank


def halved(x: np.ndarray, rows: np.ndarray, most: int) -> list[np.ndarray]:
    """``rows`` of ``x`` in groups of at most ``most`` rows near each other."""
    if len(rows) <= most:
        return [rows]
    widest = np.argmax(x[rows].std(axis=0))
    order = rows[np.argsort(x[rows, widest], kind="stable")]
    return [part for half in np.array_split(order, 2) for part in halved(x, half, most)]


def place(sample: np.ndarray, parts: int, columns: Sequence[Column], first: int = 0) -> Column:
    """The part, from ``first`` on, of a row with these ``columns``. Parts have about as many rows each, near each other.

    ``sample`` holds the columns of some rows. The last column parts rows that are equal in all others.
    """
    if parts == 1 or not len(sample):
        return F.lit(first)
    for j in [*np.argsort(-sample[:, :-1].std(axis=0)), sample.shape[1] - 1]:
        cut = np.sort(sample[:, j])[max(len(sample) * (parts // 2) // parts - 1, 0)]
        is_below = sample[:, j] <= cut
        share = is_below.mean() * parts
        below = min(max(round(share), 1), parts - 1)
        if max(share / below, (parts - share) / (parts - below)) < 1.1:
            break
    sides = place(sample[is_below], below, columns, first), place(sample[~is_below], parts - below, columns, first + below)
    return F.when(columns[j] <= F.lit(float(cut)), sides[0]).otherwise(sides[1])


def packed(df: DataFrame, name: str, most: float = math.inf) -> DataFrame:
    """The rows of each partition as Arrow batches of about ``most`` rows, each a value of the column ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def together() -> pa.RecordBatch:
            whole = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_pydict({name: pa.array([whole.serialize().to_pybytes()], pa.binary())})

        waiting = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= most:
                yield together()
                waiting = []
        if waiting:
            yield together()

    return df.mapInArrow(run, f"{name} binary")


def _search(k: int, width: int, others: int, bucketed: bool, ref_rows: int):
    schema = pa.schema([("_id", pa.int64()), *[(f"_{i}", pa.float64()) for i in range(1 + width + others)]])

    def columns(value: pa.BinaryScalar) -> tuple[np.ndarray, ...]:
        """Keys, groups, values and features of some packed rows."""
        batch = pa.ipc.read_record_batch(value.as_buffer(), schema)
        ids, values, *numbers = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        return ids, np.column_stack(numbers[width:]), values, np.column_stack(numbers[:width])

    def searches_of(value: pa.BinaryScalar) -> list[Nearest]:
        ids, groups, _, x = columns(value)
        found, first, of = np.unique(ids, return_index=True, return_inverse=True)
        by_key = np.argsort(of, kind="stable")
        starts = np.searchsorted(of[by_key], np.arange(len(found) + 1))
        out = []
        for keys in halved(x[first], np.arange(len(found)), QUERIES_AT_ONCE):
            rows = np.concatenate([by_key[starts[i] : starts[i + 1]] for i in keys])
            out.append(Nearest(ids[rows], groups[rows], x[rows], k, bucketed))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = None
        for batch in batches:
            for queries, refs in zip(batch.column("_queries"), batch.column("_refs")):
                searches = searches or searches_of(queries)
                refs = columns(refs)
                for s in searches:
                    if np.isinf(s.limit).any():
                        s.aim(refs[1], refs[3])
                    near = s.in_reach(refs[3])
                    for at in range(0, len(near), ref_rows):
                        s.add(*(c[near[at : at + ref_rows]] for c in refs))
        for s in searches or []:
            if not s.found:
                continue
            of, distance, ids, values, rank = s.settle()
            yield pa.RecordBatch.from_arrays(
                [pa.array(s.ids[of], mask=s.ids[of] == NO_KEY), pa.array(ids, mask=ids == NO_KEY), pa.array((rank + 1).astype(np.int32)), pa.array(distance), pa.array(values)],
                names=["QUERY_ID", "NEIGHBOUR_ID", "NEIGHBOUR_RANK", "DISTANCE", "VALUE"],
            )

    return run


def knn_join(
    query: DataFrame,
    ref: DataFrame,
    cols: Sequence[str],
    k: int,
    query_key: str = "SK_ID_CURR",
    ref_key: str = "SK_ID_CURR",
    group: str | None = None,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    ref_block_rows: int = REF_BLOCK_ROWS,
    value: str | None = None,
    buckets: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` nearest references of every query row: QUERY_ID, NEIGHBOUR_ID, NEIGHBOUR_RANK, DISTANCE.

    Feature columns must be present (no missing values). With ``group``, a
    column of numbers, references sharing the query's group value are skipped.
    With ``buckets`` instead, references must equal the query in one of these.
    ``value`` names a column of numbers of the reference to return as VALUE.
    """
    rows = query.count()
    parts = max(math.ceil(rows / query_block_rows), min(query.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / QUERIES_AT_ONCE)), 1)

    def rows_of(df: DataFrame, key: str, value: str | None = None) -> DataFrame:
        numbers = [value, *cols, *(buckets or [group])]
        return df.select(
            F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("_id"),
            *[(F.col(c) if c else F.lit(None)).cast("double").alias(f"_{i}") for i, c in enumerate(numbers)],
        )

    shared_dir(query.sparkSession)
    refs = packed(rows_of(ref, ref_key, value), "_refs", REFS_TOGETHER).checkpoint()
    queries = rows_of(query, query_key)
    chance = F.pmod(F.xxhash64(F.lit("place"), "_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    features = [*[F.col(f"_{i + 1}") for i in range(len(cols))], F.pmod(F.xxhash64("_id"), F.lit(1 << 30)).cast("double")]
    part = F.lit(0)
    if parts > 1:
        sample = queries.where(chance < PLACED_ROWS * parts / rows).select(*features).collect()
        part = place(np.array(sample, dtype=float).reshape(len(sample), -1), parts, features)
    # All rows of a key share their neighbours, so they stay together.
    dealt = queries.withColumn("_part", F.min(part).over(Window.partitionBy("_id"))).repartitionById(parts, F.col("_part")).drop("_part")
    # Each task has one part of the queries and reads all references.
    pairs = refs.coalesce(1).hint("shuffle_replicate_nl").crossJoin(packed(dealt, "_queries"))
    found = pairs.mapInArrow(_search(k, len(cols), len(buckets) or 1, bool(buckets), ref_block_rows), _OUT_SCHEMA)
    return found if value else found.drop("VALUE")
