"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex reachable from it.

    ``edges`` has two long columns; direction, repeated rows, self-loops and
    rows with a null don't matter. Only vertices of proper edges are returned.

    Large-star and small-star steps alternate until every vertex hangs on the
    smallest of its component. Rounds grow with the logarithm of a component's
    size. Minima are combined before the shuffle, so a vertex with very many
    edges costs its share of the join and no more; each round is stored.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            return links.select(F.col("high").alias("vertex"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        links, before = stored(_small_star(_large_star(links)), "links"), now


def _large_star(links: DataFrame) -> DataFrame:
    """Each vertex hangs its larger neighbours on the smallest of its neighbourhood."""
    near = links.select("high", "low").union(links.select("low", "high")).toDF("vertex", "other")
    least = near.groupBy("vertex").agg(F.least("vertex", F.min("other")).alias("root"))
    return near.where("other > vertex").join(least, "vertex").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each vertex hangs itself and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(least, "high").where("low != root").select("low", "root")
    return least.union(moved).toDF("high", "low").distinct()
