"""Whole-table or per-group statistics attached to every row.

A statistic such as a median or maximum is computed by one aggregation into a
table with one row per group (or one row in all), then joined back. That table
is broadcast: its size is the number of groups, never the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ONE = "_one"


def with_global(df: DataFrame, stats: DataFrame, by: Sequence[str] = (), how: str = "left") -> DataFrame:
    """Join a small statistics table (one row per group of ``by``) onto every row."""
    if by:
        return df.join(F.broadcast(stats), list(by), how)
    return (
        df.withColumn(_ONE, F.lit(1))
        .join(F.broadcast(stats.withColumn(_ONE, F.lit(1))), _ONE, how)
        .drop(_ONE)
    )


def global_stats(df: DataFrame, aggs: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Compute ``aggs`` over the whole table, or per group of ``by``, and attach them."""
    stats = df.groupBy(*by).agg(*aggs)
    return with_global(df, stats, by)
