"""Fitted encoders: vocabularies, one-hot indicators, label codes.

Fitting is one aggregation whose result has one row per column (or per column
and value) and is small by construction; applying is a projection, with the
fitted values inlined as literals. Every distinct value of a text column gets an
indicator; label codes, which name no columns, are joined and never collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING = "missing"


def value_counts_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(COLUMN_NAME, VALUE, COUNT) of present values, one aggregation for all columns."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "COLUMN_NAME", "VALUE"
    )
    return long.where(F.col("VALUE").isNotNull()).groupBy("COLUMN_NAME", "VALUE").agg(
        F.count(F.lit(1)).alias("COUNT")
    )


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct present values per column; they name the indicator columns."""
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    if cols:
        for r in value_counts_long(df, cols).select("COLUMN_NAME", "VALUE").collect():
            vocab[r["COLUMN_NAME"]].append(r["VALUE"])
    return {c: sorted(values) for c, values in vocab.items()}


def one_hot_specs(
    cols: Sequence[str], vocab: Mapping[str, Sequence[str]], null_category: bool = True
) -> list[tuple[str, Column]]:
    """(name, indicator) pairs: ``COL_value`` for every value, plus ``COL_nan`` when asked for."""
    out = []
    seen: set[str] = set()

    def unique(name: str) -> str:
        # Values differing only in case ('Closed', 'CLOSED') would give names
        # that Spark resolves case-insensitively; later ones get a suffix.
        n, i = name, 1
        while n.lower() in seen:
            i += 1
            n = f"{name}_{i}"
        seen.add(n.lower())
        return n

    for c in cols:
        x = F.col(c).cast("string")
        for v in vocab.get(c, []):
            out.append((unique(f"{c}_{v}"), F.coalesce(x == F.lit(v), F.lit(False)).cast("int")))
        if null_category:
            out.append((unique(f"{c}_nan"), x.isNull().cast("int")))
    return out


def one_hot(
    df: DataFrame,
    cols: Sequence[str],
    vocab: Mapping[str, Sequence[str]] | None = None,
    null_category: bool = True,
) -> tuple[DataFrame, list[str]]:
    """Replace each text column by its indicators; returns the frame and the new names."""
    if vocab is None:
        vocab = fit_vocabulary(df, cols)
    specs = one_hot_specs(cols, vocab, null_category)
    dropped = set(cols)
    out = df.select(*[F.col(c) for c in df.columns if c not in dropped], *[e.alias(n) for n, e in specs])
    return out, [n for n, _ in specs]


def share_exprs(
    cols: Sequence[str], vocab: Mapping[str, Sequence[str]], prefix: str, null_category: bool = True
) -> list[Column]:
    """Per-key share of rows in each category: the mean of each indicator."""
    return [F.avg(e).alias(f"{prefix}_{n}_MEAN") for n, e in one_hot_specs(cols, vocab, null_category)]


def label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(COLUMN_NAME, VALUE, CODE): missing becomes 'missing', codes follow code-point order."""
    long = df.select(*[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in cols]).unpivot(
        [], list(cols), "COLUMN_NAME", "VALUE"
    )
    distinct = long.groupBy("COLUMN_NAME", "VALUE").agg(F.count(F.lit(1)).alias("_n"))
    # Binary collation orders strings by UTF-8 bytes, which is code-point order.
    w = Window.partitionBy("COLUMN_NAME").orderBy(F.col("VALUE"))
    return distinct.select("COLUMN_NAME", "VALUE", (F.row_number().over(w) - 1).cast("int").alias("CODE"))


def apply_label_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace text columns by their codes (a value unseen at fit time gets missing).

    The codes are joined without a hint: Spark broadcasts them where they are small.
    """
    res = df
    for c in cols:
        side = codes.where(F.col("COLUMN_NAME") == c).select(F.col("VALUE").alias("_lv"), F.col("CODE").alias("_lc"))
        res = res.join(side, F.coalesce(F.col(c), F.lit(MISSING)) == F.col("_lv"), "left").withColumn(c, F.col("_lc")).drop("_lv", "_lc")
    return res.select(*df.columns)
