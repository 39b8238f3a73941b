"""Exact (interpolated) and sketch-based quantiles per group, and quantile bins.

Exact quantiles follow the linear rule: for ``n`` present values sorted
ascending, quantile ``p`` sits at 0-based position ``p * (n - 1)`` and is
interpolated between its two neighbours. They are computed without gathering a
group into one task: values are counted per distinct value (ties collapse
map-side), running counts come from ``prefix_sums``, and the values at the
wanted positions are picked by a range match against a per-group target table
whose size is groups x probabilities.

Approximate quantiles use Spark's ``percentile_approx`` sketch; each returned
edge is a data value whose rank is within ``n / accuracy`` of the exact one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.binning import edge_bin_index
from riskloom.operators.globals import with_global
from riskloom.operators.ranking import _G, _with_group, prefix_sums

APPROX_ACCURACY = 10_000


def quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probs: Sequence[float],
    exact: bool = True,
    accuracy: int = APPROX_ACCURACY,
    buckets: int | None = None,
) -> DataFrame:
    """One row per group with ``QUANTILES``, an array in the order of ``probs``.

    Missing values are skipped; a group with no present value is absent.
    """
    df, keys = _with_group(df, by)
    x = F.col(value).cast("double")
    present = df.where(x.isNotNull()).select(*keys, x.alias("_x"))
    if not exact:
        out = present.groupBy(*keys).agg(
            F.percentile_approx("_x", list(map(float, probs)), accuracy).alias("QUANTILES")
        )
        return out.drop(_G) if not by else out

    counts = present.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    ranked = prefix_sums(counts, keys, "_x", ["_c"], buckets)
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    targets = sizes.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.floor(F.lit(float(p)) * (F.col("_n") - 1)).alias("_lo"),
                        F.ceil(F.lit(float(p)) * (F.col("_n") - 1)).alias("_hi"),
                        (F.lit(float(p)) * (F.col("_n") - 1) - F.floor(F.lit(float(p)) * (F.col("_n") - 1))).alias(
                            "_f"
                        ),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_t"),
    ).select(*keys, "_t.*")
    start, stop = F.col("_c_BEFORE"), F.col("_c_BEFORE") + F.col("_c")
    at_lo = (F.col("_lo") >= start) & (F.col("_lo") < stop)
    at_hi = (F.col("_hi") >= start) & (F.col("_hi") < stop)
    # The target table has one row per group and probability: bounded, broadcast.
    picked = (
        ranked.join(F.broadcast(targets), keys)
        .where(at_lo | at_hi)
        .groupBy(*keys, "_i")
        .agg(
            F.max(F.when(at_lo, F.col("_x"))).alias("_vlo"),
            F.max(F.when(at_hi, F.col("_x"))).alias("_vhi"),
            F.first("_f").alias("_f"),
        )
        .withColumn("_q", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_f"))
    )
    out = picked.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_q"))), lambda s: s["_q"]).alias("QUANTILES")
    )
    return out.drop(_G) if not by else out


def median_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Median of each column per group, as a long table (by..., COLUMN_NAME, MEDIAN)."""
    long = df.select(*by, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(by), list(columns), "COLUMN_NAME", "_val"
    )
    q = quantiles(long, "_val", [*by, "COLUMN_NAME"], [0.5], exact=exact)
    return q.select(*by, "COLUMN_NAME", F.element_at("QUANTILES", 1).alias("MEDIAN"))


def decile_probs(q: int = 10) -> list[float]:
    return [i / q for i in range(q + 1)]


def quantile_edges(df: DataFrame, value: str, by: Sequence[str], q: int = 10, exact: bool = True) -> DataFrame:
    """Distinct quantile edges at 0, 1/q, ..., 1 per group (``EDGES`` array)."""
    qs = quantiles(df, value, by, decile_probs(q), exact=exact)
    return qs.select(*by, F.array_distinct("QUANTILES").alias("EDGES"))


def quantile_binned(df: DataFrame, value: str, by: Sequence[str], q: int = 10, exact: bool = True) -> DataFrame:
    """Rows of ``df`` with BIN, LOWER and UPPER of their right-closed quantile bin.

    The minimum belongs to bin 0; rows with a missing value, or in a group with
    only one distinct edge, are dropped. The edge table has one row per group.
    """
    edges = quantile_edges(df, value, by, q, exact)
    joined = with_global(df, edges, by, how="inner")
    b = edge_bin_index(value, F.col("EDGES"))
    return (
        joined.withColumn("BIN", b.cast("int"))
        .where(F.col("BIN").isNotNull())
        .withColumn("LOWER", F.element_at("EDGES", F.col("BIN") + 1))
        .withColumn("UPPER", F.element_at("EDGES", F.col("BIN") + 2))
        .drop("EDGES")
    )

