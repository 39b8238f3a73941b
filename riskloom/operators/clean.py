"""Column cleaning: in-band codes, non-finite values, coercion, names and types.

All of these are projections (one ``select``), except ``downcast_plan`` which
needs one aggregation of minima and maxima over the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
)

from riskloom.functions.arith import finite_or_null, null_if_equals

_INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)
_FLOAT_TYPES = (FloatType, DoubleType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def null_sentinels(
    df: DataFrame, value: float, cols: Sequence[str] | None = None, contains: str | None = None
) -> DataFrame:
    """Replace an in-band code with missing in named columns, or numeric columns whose name contains a text."""
    if cols is None:
        cols = [c for c in numeric_columns(df) if contains is None or contains in c]
    targets = set(cols)
    return df.select(*[null_if_equals(c, value).alias(c) if c in targets else F.col(c) for c in df.columns])


def null_non_finite(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """+/-infinity and NaN become missing in every floating column (or the named ones)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, _FLOAT_TYPES)]
    targets = set(cols)
    return df.select(*[finite_or_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def fill(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values per column with constants (0, 0.5, 'missing', ...)."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c) for c in df.columns]
    )


def coerce_numeric(df: DataFrame, cols: Sequence[str] | None = None, suffix: str = "") -> DataFrame:
    """Read text columns as numbers after trimming; anything unreadable becomes missing."""
    if cols is None:
        cols = string_columns(df)
    targets = set(cols)
    out = []
    for c in df.columns:
        if c in targets:
            out.append(F.expr(f"try_cast(trim(`{c}`) AS DOUBLE)").alias(c + suffix))
            if suffix:
                out.append(F.col(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


_NAME_JUNK = re.compile(r"[^A-Za-z0-9_]")


def clean_name(name: str) -> str:
    """Delete every character outside A-Z, a-z, 0-9 and underscore."""
    return _NAME_JUNK.sub("", name)


def clean_name_column(c):
    """The same rule as ``clean_name``, as a Column expression."""
    return F.regexp_replace(c, "[^A-Za-z0-9_]", "")


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename columns by ``clean_name``; refuse names that collide ignoring case."""
    new = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        k = n.lower()
        if k in seen:
            raise ValueError(f"columns {seen[k]!r} and {old!r} both clean to {n!r}")
        seen[k] = old
    return df.toDF(*new)


def downcast_plan(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per numeric column: its range and the narrowest type that holds it.

    Integer columns get the first of byte, short, int, long whose range holds
    both minimum and maximum (an all-missing column keeps its type); floating
    columns get float. One aggregation computes every range.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if cols is None:
        cols = numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "COLUMN_NAME string, MIN_VALUE double, MAX_VALUE double, NEW_TYPE string")
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    ranges = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("COLUMN_NAME"),
                F.col(f"{c}__min").alias("MIN_VALUE"),
                F.col(f"{c}__max").alias("MAX_VALUE"),
                F.lit(isinstance(fields[c], _INTEGER_TYPES)).alias("_int"),
                F.lit(fields[c].simpleString()).alias("_own"),
            )
            for c in cols
        ]
    )
    long = ranges.select(F.explode(rows).alias("r")).select("r.*")
    lo, hi = F.col("MIN_VALUE"), F.col("MAX_VALUE")

    def fits(a: int, b: int):
        return (lo >= a) & (hi <= b)

    own = F.when(F.col("_own") == "bigint", F.lit("long")).otherwise(F.col("_own"))
    int_type = (
        F.when(lo.isNull(), own)
        .when(fits(-(2**7), 2**7 - 1), F.lit("byte"))
        .when(fits(-(2**15), 2**15 - 1), F.lit("short"))
        .when(fits(-(2**31), 2**31 - 1), F.lit("int"))
        .otherwise(F.lit("long"))
    )
    return long.select(
        "COLUMN_NAME", "MIN_VALUE", "MAX_VALUE", F.when(F.col("_int"), int_type).otherwise(F.lit("float")).alias("NEW_TYPE")
    )


def apply_downcast(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast columns to the types chosen by ``downcast_plan`` (collects one row per column)."""
    types = {r["COLUMN_NAME"]: r["NEW_TYPE"] for r in plan.collect()}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def pick_columns(
    df: DataFrame,
    contains: str | None = None,
    dtype: type | None = None,
    exclude: Iterable[str] = (),
) -> list[str]:
    """Column names by substring, type, or exclusion."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if contains is not None and contains not in f.name:
            continue
        if dtype is not None and not isinstance(f.dataType, dtype):
            continue
        out.append(f.name)
    return out


def drop_matching(df: DataFrame, text: str, keep: Iterable[str] = ()) -> DataFrame:
    """Drop every column whose name contains ``text`` (except those in ``keep``)."""
    keep_set = set(keep)
    return df.drop(*[c for c in df.columns if text in c and c not in keep_set])


def split_by_label(df: DataFrame, label: str = "TARGET") -> tuple[DataFrame, DataFrame]:
    """Rows with a label (train) and without (test)."""
    return df.where(F.col(label).isNotNull()), df.where(F.col(label).isNull())


def relabel(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Map listed values of one column and keep every other value."""
    expr = None
    for old, new in mapping.items():
        cond = F.col(column) == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return df.withColumn(column, expr.otherwise(F.col(column)) if expr is not None else F.col(column))
