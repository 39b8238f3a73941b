"""Repeatable validation splits: k folds, stratified k folds, stratified holdout.

Rows are put in a seeded-hash order within each class (``row_positions``), so
the assignment depends only on the keys, labels, k and seed, never on row
order or partitioning. Fold ``i`` takes positions ``i, i+k, i+2k, ...``, so fold
sizes within a class differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import row_positions


def assign_folds(
    df: DataFrame,
    key: str,
    k: int = 5,
    seed: int = 42,
    stratify: str | None = None,
    out: str = "FOLD",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out`` in 0..k-1; stratified by ``stratify`` when given."""
    by = [stratify] if stratify else []
    pos = row_positions(df, by, key, seed, buckets, out="_pos")
    return pos.withColumn(out, (F.col("_pos") % k).cast("int")).drop("_pos")


def holdout_sizes(class_counts: dict, fraction: float) -> dict:
    """Per-class holdout sizes summing to ceil(fraction * n), each within 1 of fraction * n_c."""
    n = sum(class_counts.values())
    total = math.ceil(fraction * n - 1e-9)
    base = {c: math.floor(fraction * m + 1e-9) for c, m in class_counts.items()}
    rest = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(fraction * class_counts[c] - base[c]), str(c)))
    for c in order[: max(0, rest)]:
        base[c] += 1
    return base


def stratified_holdout(
    df: DataFrame,
    key: str,
    label: str,
    fraction: float = 0.2,
    seed: int = 42,
    out: str = "IN_HOLDOUT",
    buckets: int | None = None,
) -> DataFrame:
    """Flag a holdout of ``fraction`` of each class (sizes from one small count per class)."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    sizes = holdout_sizes(counts, fraction)
    pos = row_positions(df, [label], key, seed, buckets, out="_pos")
    limit = None
    for c, m in sizes.items():
        cond = F.col(label).eqNullSafe(F.lit(c))
        limit = F.when(cond, F.lit(m)) if limit is None else limit.when(cond, F.lit(m))
    return pos.withColumn(out, F.col("_pos") < limit).drop("_pos")
