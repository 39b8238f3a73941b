"""Binning of a numeric column on explicit edges.

Bins are right-closed, ``(edge[i], edge[i+1]]``, as in the risk reports; values
at or below the first edge or above the last fall in no bin (missing).
``include_lowest`` also puts a value equal to the first edge in bin 0, which is
how quantile bins treat the minimum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.arith import ColumnOrName, col


def fixed_bin_index(c: ColumnOrName, edges: Sequence[float], include_lowest: bool = False) -> Column:
    """0-based index of the right-closed bin holding the value, or missing."""
    x = col(c).cast("double")
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = float(edges[i]), float(edges[i + 1])
        cond = (x > lo) & (x <= hi)
        if include_lowest and i == 0:
            cond = (x >= lo) & (x <= hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def fixed_bin_label(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin holding the value, or missing."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    idx = fixed_bin_index(c, edges)
    expr = None
    for i, lab in enumerate(labels):
        expr = F.when(idx == i, F.lit(lab)) if expr is None else expr.when(idx == i, F.lit(lab))
    return expr


def edge_bin_index(c: ColumnOrName, edges: Column) -> Column:
    """Bin index against an array column of sorted, distinct edges.

    Bin ``i`` holds ``(edges[i], edges[i+1]]`` and the first edge itself is in
    bin 0; values outside ``[edges[0], edges[-1]]`` or a single edge give missing.
    """
    x = col(c).cast("double")
    below = F.size(F.filter(edges, lambda e: e < x))
    n = F.size(edges)
    return F.when(
        x.isNotNull() & (n >= 2) & (x >= F.element_at(edges, 1)) & (x <= F.element_at(edges, -1)),
        F.greatest(below, F.lit(1)) - 1,
    )
