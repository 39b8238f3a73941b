"""Global order without a single-partition window.

``Window.orderBy(x)`` with no partition key sends every row to one task. The
helpers here keep ordered work distributed:

* ``prefix_sums`` takes one row per (group, value) with counts, cuts each
  group's value range into buckets at approximate quantiles, sums counts per
  bucket (a tiny table), turns those into running offsets, and finishes with a
  window *inside* each bucket. Buckets hold about equal numbers of distinct
  values whatever the group sizes, and heavy ties were already collapsed into
  one row by the counting aggregation.
* ``row_positions`` numbers rows 0..n-1 within a group in the order of a
  uniform 62-bit hash, bucketing on the hash's top bits.

The number of buckets defaults to ``spark.sql.shuffle.partitions``, the
parallelism the session is already sized for, so no extra pass over the data
is needed to choose it. The small tables that are broadcast hold one row per
group and bucket; their size is set by the bucket count, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 10_000
MAX_BUCKETS = 1 << 16
_G = "_grp"


def _with_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_G, F.lit(0)), [_G]


def bucket_count(df: DataFrame, buckets: int | None) -> int:
    """Requested bucket count, or the session's shuffle parallelism."""
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(MAX_BUCKETS, int(buckets)))


def prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    sums: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """For one row per (by, value), add ``<s>_BEFORE``: the sum of ``s`` over smaller values.

    ``df`` must already hold one row per distinct (by, value) with numeric
    columns ``sums``; rows with a missing value are returned with missing
    ``_BEFORE`` columns.
    """
    df, keys = _with_group(df, by)
    present = df.where(F.col(value).isNotNull())
    buckets = bucket_count(df, buckets)

    if buckets == 1:
        w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        out = present
        for s in sums:
            out = out.withColumn(f"{s}_BEFORE", F.coalesce(F.sum(s).over(w), F.lit(0)))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = present.groupBy(*keys).agg(
            F.percentile_approx(F.col(value).cast("double"), probs, _ACCURACY).alias("_cuts")
        )
        bucketed = present.join(F.broadcast(cuts), keys).withColumn(
            "_bkt", F.size(F.filter("_cuts", lambda c: c < F.col(value).cast("double")))
        ).drop("_cuts")
        totals = bucketed.groupBy(*keys, "_bkt").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
        wb = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *keys, "_bkt", *[F.coalesce(F.sum(f"_t_{s}").over(wb), F.lit(0)).alias(f"_o_{s}") for s in sums]
        )
        out = bucketed.join(F.broadcast(offsets), [*keys, "_bkt"])
        w = Window.partitionBy(*keys, "_bkt").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        for s in sums:
            out = out.withColumn(f"{s}_BEFORE", F.coalesce(F.sum(s).over(w), F.lit(0)) + F.col(f"_o_{s}"))
        out = out.drop("_bkt", *[f"_o_{s}" for s in sums])

    missing = df.where(F.col(value).isNull())
    for s in sums:
        missing = missing.withColumn(f"{s}_BEFORE", F.lit(None).cast(out.schema[f"{s}_BEFORE"].dataType))
    out = out.unionByName(missing)
    return out.drop(_G) if not by else out


def seeded_hash(key: str, seed: int):
    """Uniform non-negative 62-bit hash of a key under a seed; the same on every run."""
    return F.shiftright(F.xxhash64(F.lit(int(seed)), F.col(key)), 2) + F.lit(2**61)


def row_positions(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    seed: int,
    buckets: int | None = None,
    out: str = "POSITION",
) -> DataFrame:
    """Number rows 0..n-1 within each group in seeded-hash order (ties by key).

    The order depends only on the keys and the seed, not on row order or
    partitioning; each window task sees one of ``buckets`` equal hash ranges.
    """
    df, keys = _with_group(df, by)
    h = df.withColumn("_h", seeded_hash(key, seed))
    buckets = bucket_count(df, buckets)
    bits = max(0, math.ceil(math.log2(buckets))) if buckets > 1 else 0
    w_order = [F.col("_h"), F.col(key)]
    if bits == 0:
        w = Window.partitionBy(*keys).orderBy(*w_order)
        res = h.withColumn(out, F.row_number().over(w) - 1)
    else:
        h = h.withColumn("_bkt", F.shiftright(F.col("_h"), 62 - bits))
        totals = h.groupBy(*keys, "_bkt").count()
        wb = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*keys, "_bkt", F.coalesce(F.sum("count").over(wb), F.lit(0)).alias("_off"))
        w = Window.partitionBy(*keys, "_bkt").orderBy(*w_order)
        res = (
            h.join(F.broadcast(offsets), [*keys, "_bkt"])
            .withColumn(out, F.row_number().over(w) - 1 + F.col("_off"))
            .drop("_bkt", "_off")
        )
    res = res.drop("_h")
    return res.drop(_G) if not by else res


def average_rank(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    out: str = "RANK_PCT",
    buckets: int | None = None,
) -> DataFrame:
    """Fractional rank in each group: average rank of ties over the group's row count.

    The smallest present value has rank 1; tied values share the mean of the
    ranks they span; the divisor counts every row of the group, missing values
    included, and a missing value gets a missing rank.
    """
    df, keys = _with_group(df, by)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, keys, value, ["_c"], buckets)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    renamed = {k: f"_k{i}" for i, k in enumerate(keys)}
    ranks = ranked.join(sizes, keys).where(F.col(value).isNotNull()).select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.col(value).alias("_v"),
        ((F.col("_c_BEFORE") + (F.col("_c") + 1) / 2.0) / F.col("_n")).alias(out),
    )
    cond = [F.col(k) == F.col(renamed[k]) for k in keys] + [F.col(value) == F.col("_v")]
    res = df.join(ranks, cond, "left").drop("_v", *renamed.values())
    return res.drop(_G) if not by else res
