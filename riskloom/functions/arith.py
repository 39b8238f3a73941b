"""Row-wise numeric helpers with the missing-value and division rules of the recipes.

Rules kept throughout:

* ``x / 0`` is +infinity or -infinity by the sign of ``x`` and ``0 / 0`` is
  missing (IEEE), even though Spark's ANSI division would raise.
* a comparison flag is 1 when true and 0 when false *or* missing.
* an undefined floating result (NaN) is stored as missing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes missing; every other value is kept."""
    return F.nanvl(col(c).cast("double"), null_double())


def finite_or_null(c: ColumnOrName) -> Column:
    """+/-infinity and NaN become missing."""
    x = col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(math.inf)), x)


def ieee_div(num: ColumnOrName, den: ColumnOrName, offset: float = 0.0) -> Column:
    """``num / (den + offset)`` with IEEE results for a zero denominator."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    if offset:
        d = d + F.lit(float(offset))
    q = (
        F.when(n.isNull() | d.isNull(), null_double())
        .when(d != 0, n / d)
        .when(n > 0, F.lit(math.inf))
        .when(n < 0, F.lit(-math.inf))
    )
    return F.nanvl(q, null_double())


def years_ago(days: ColumnOrName) -> Column:
    """A negative day offset as positive years: ``-days / 365``."""
    return -col(days).cast("double") / F.lit(365.0)


def flag(pred: Column) -> Column:
    """1 when the predicate holds, else 0 (a missing predicate gives 0)."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def positive_part(c: ColumnOrName, keep_null: bool = False) -> Column:
    """Floor at 0. Missing gives 0 unless ``keep_null``."""
    x = col(c).cast("double")
    if keep_null:
        return F.when(x.isNotNull(), F.greatest(x, F.lit(0.0)))
    return F.greatest(x, F.lit(0.0))


def null_if_equals(c: ColumnOrName, value: float) -> Column:
    """In-band code (such as 365243) becomes missing; other values and type kept."""
    x = col(c)
    return F.when(~x.eqNullSafe(F.lit(value)), x)


def row_sum(cols: Sequence[ColumnOrName]) -> Column:
    """Sum across columns with missing counted as 0, so all-missing gives 0."""
    terms = [F.coalesce(col(c), F.lit(0)) for c in cols]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def _present_count(cols: Sequence[Column]) -> Column:
    out = None
    for c in cols:
        t = c.isNotNull().cast("int")
        out = t if out is None else out + t
    return out


def row_mean(cols: Sequence[ColumnOrName]) -> Column:
    xs = [col(c).cast("double") for c in cols]
    n = _present_count(xs)
    return F.when(n > 0, row_sum(xs) / n)


def _squared_deviation_sum(xs: Sequence[Column], mean: Column) -> Column:
    out = None
    for x in xs:
        t = F.coalesce((x - mean) * (x - mean), F.lit(0.0))
        out = t if out is None else out + t
    return out


def row_std(cols: Sequence[ColumnOrName]) -> Column:
    """Sample standard deviation (divisor n - 1) across columns, skipping missing."""
    xs = [col(c).cast("double") for c in cols]
    n = _present_count(xs)
    ss = _squared_deviation_sum(xs, row_mean(xs))
    return nan_to_null(F.when(n > 1, F.sqrt(ss / (n - 1))))


def row_var_pop(cols: Sequence[ColumnOrName]) -> Column:
    """Population variance (divisor n) across columns, skipping missing."""
    xs = [col(c).cast("double") for c in cols]
    n = _present_count(xs)
    ss = _squared_deviation_sum(xs, row_mean(xs))
    return nan_to_null(F.when(n > 0, ss / n))


def row_min(cols: Sequence[ColumnOrName]) -> Column:
    return F.least(*[col(c).cast("double") for c in cols])


def row_max(cols: Sequence[ColumnOrName]) -> Column:
    return F.greatest(*[col(c).cast("double") for c in cols])


def row_median(cols: Sequence[ColumnOrName]) -> Column:
    """Median of the present values across columns (mean of the middle two)."""
    xs = [col(c).cast("double") for c in cols]
    n = _present_count(xs)
    if len(xs) <= 3:
        lo, hi = row_min(xs), row_max(xs)
        return (
            F.when(n == 1, lo)
            .when(n == 2, (lo + hi) / 2.0)
            .when(n == 3, row_sum(xs) - lo - hi)
        )
    arr = F.array_sort(F.array_compact(F.array(*xs)))
    size = F.size(arr)
    mid_hi = F.element_at(arr, (size / 2 + 1).cast("int"))
    mid_lo = F.element_at(arr, ((size + 1) / 2).cast("int"))
    return F.when(size > 0, (mid_lo + mid_hi) / 2.0)


def row_product(cols: Sequence[ColumnOrName]) -> Column:
    """Product; missing if any input is missing."""
    out = col(cols[0]).cast("double")
    for c in cols[1:]:
        out = out * col(c).cast("double")
    return out


def weighted_sum(weights: dict[str, float]) -> Column:
    """Linear combination; missing if any input is missing."""
    out = None
    for name, w in weights.items():
        t = F.lit(float(w)) * col(name).cast("double")
        out = t if out is None else out + t
    return out
