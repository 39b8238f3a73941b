"""Reduce a history table to one row per entity with a single aggregation.

A *spec* is plain data: ``[(column, [stat, ...]), ...]``. It compiles to aliased
aggregate expressions named ``PREFIX_COLUMN_STAT`` that all run in one
``groupBy(key).agg(...)``, so each history table is scanned and shuffled once.
Every statistic here is algebraic (or, for ``nunique``, planned by Spark as a
two-level aggregate), so Spark combines rows map-side before the shuffle and a
key holding a large share of the rows costs one partial row per task, not a
hot reducer.

Statistic semantics, the same for every recipe:

* ``min``/``max``/``mean`` skip missing values and are missing when all are;
* ``sum`` skips missing values and is 0 when all are;
* ``var``/``std`` are sample statistics, missing below two values;
* infinities take part as they are, and a result they leave undefined
  (``inf - inf``, a variance over infinity) is missing;
* ``nunique`` counts distinct present values; ``size`` counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arith import ColumnOrName, col, nan_to_null

Spec = Sequence[tuple[str, Sequence[str]]]

STATS = ("min", "max", "mean", "sum", "var", "std", "nunique", "size")


def stat_expr(c: ColumnOrName, stat: str) -> Column:
    """One aggregate statistic of a column, with the rules above."""
    x = col(c)
    d = x.cast("double")
    if stat == "min":
        return F.min(d)
    if stat == "max":
        return F.max(d)
    if stat == "mean":
        return nan_to_null(F.avg(d))
    if stat == "sum":
        return F.when(F.count(d) == 0, F.lit(0.0)).otherwise(nan_to_null(F.sum(d)))
    if stat == "var":
        return nan_to_null(F.var_samp(d))
    if stat == "std":
        return nan_to_null(F.stddev_samp(d))
    if stat == "nunique":
        return F.count_distinct(x)
    if stat == "size":
        return F.count(F.lit(1))
    raise ValueError(f"unknown statistic {stat!r}")


def spec_names(spec: Spec, prefix: str) -> list[str]:
    return [f"{prefix}_{c}_{s.upper()}" for c, stats in spec for s in stats]


def spec_exprs(spec: Spec, prefix: str, source: dict[str, Column] | None = None) -> list[Column]:
    """Aliased aggregates for a spec; ``source`` maps a name to a derived column."""
    out = []
    for c, stats in spec:
        base = (source or {}).get(c, F.col(c))
        for s in stats:
            out.append(stat_expr(base, s).alias(f"{prefix}_{c}_{s.upper()}"))
    return out


def segment_exprs(spec: Spec, prefix: str, segment: Column) -> list[Column]:
    """The spec over the rows where ``segment`` holds; all missing for a key with none."""
    has = F.count_if(F.coalesce(segment, F.lit(False))) > 0
    out = []
    for c, stats in spec:
        base = F.when(segment, F.col(c))
        for s in stats:
            e = F.count_if(F.coalesce(segment, F.lit(False))) if s == "size" else stat_expr(base, s)
            out.append(F.when(has, e).alias(f"{prefix}_{c}_{s.upper()}"))
    return out


def count_where(pred: Column, empty_as_null: bool = True) -> Column:
    """Rows of the key where ``pred`` holds; missing (not 0) when none, if asked."""
    n = F.count_if(F.coalesce(pred, F.lit(False)))
    return F.nullif(n, F.lit(0)) if empty_as_null else n


def row_count() -> Column:
    return F.count(F.lit(1))


def rollup(
    df: DataFrame,
    key: str,
    spec: Spec = (),
    prefix: str = "",
    extra: Sequence[Column] = (),
    source: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``df`` to one row per non-null ``key`` in one pass."""
    aggs = spec_exprs(spec, prefix, source) + list(extra)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
