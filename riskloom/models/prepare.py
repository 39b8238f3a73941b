"""Fold-wise preprocessing: fitted on training rows only, applied as one projection.

Modes:

* ``"constant"`` (boosted trees): non-finite and missing values become one
  constant far below every real value, so trees can route them apart without
  anything being fitted;
* ``"median"``: exact training medians fill gaps (forests, single trees);
* ``"median_standard"``: medians, then standardising with the training mean
  and population deviation (logistic regression);
* ``"mean_minmax"``: columns with no value dropped, training means fill gaps,
  then scaling to the training range (neural network).

Values are summed up in long form, one group per column, so the plan stays small
however many columns there are. The fitted numbers are collected (one row per
column) and inlined as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arith import finite_or_null
from riskloom.operators.quantiles import quantiles
from riskloom.operators.ranking import prefix_sums
from riskloom.session import stored

MISSING_CODE = -1.0e15


@dataclass
class Prepared:
    """Fitted preprocessing for one fold."""

    mode: str
    features: list[str]
    fills: dict[str, float | None] = field(default_factory=dict)
    scales: dict[str, tuple[float, float]] = field(default_factory=dict)

    def columns(self) -> list:
        out = []
        for c in self.features:
            x = finite_or_null(c)
            if self.mode == "constant":
                out.append(F.coalesce(x, F.lit(MISSING_CODE)).alias(c))
                continue
            fill = self.fills.get(c)
            x = F.coalesce(x, F.lit(float(fill) if fill is not None else 0.0))
            if self.mode == "median_standard":
                m, s = self.scales.get(c, (None, None))
                x = F.lit(0.0) if not s else (x - F.lit(float(m))) / F.lit(float(s))
            elif self.mode == "mean_minmax":
                lo, hi = self.scales.get(c, (None, None))
                if lo is None or hi is None or hi == lo:
                    x = F.lit(0.0)
                else:
                    x = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
            out.append(x.alias(c))
        return out

    def assemble(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        prepared = df.select(*keep, *self.columns())
        return VectorAssembler(inputCols=self.features, outputCol="features", handleInvalid="keep").transform(
            prepared
        ).select(*keep, "features")


def filled_scale(stats: dict, fill: float) -> tuple[float, float]:
    """Mean and population deviation of a column once ``fill`` is in its gaps."""
    share = stats["present"] / stats["rows"]
    mean = share * stats["mean"] + (1 - share) * fill
    variance = share * (stats["std"] ** 2 + (stats["mean"] - mean) ** 2) + (1 - share) * (fill - mean) ** 2
    return mean, math.sqrt(variance)


MODES = ("median", "median_standard", "mean_minmax")


def _long(rows: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    return rows.select(*keep, F.posexplode(F.array(*[finite_or_null(c).cast("double") for c in features])).alias("_at", "_v"))


def _stats(long: DataFrame, *by: str) -> list[dict]:
    return [r.asDict() for r in long.groupBy(*by).agg(
        F.count("_v").alias("present"), F.count(F.lit(1)).alias("rows"), F.avg("_v").alias("mean"),
        F.stddev_pop("_v").alias("std"), F.min("_v").alias("lo"), F.max("_v").alias("hi"),
    ).collect()]


def _prepared(mode: str, features: Sequence[str], found: list[dict], medians: dict[int, float]) -> Prepared:
    stats = {features[r["_at"]]: r for r in found if r["present"]}
    feats = [c for c in features if c in stats]
    if mode == "mean_minmax":
        fills = {c: stats[c]["mean"] for c in feats}
        return Prepared(mode, feats, fills, {c: (stats[c]["lo"], stats[c]["hi"]) for c in feats})
    fills = {features[at]: m for at, m in medians.items()}
    scales = {c: filled_scale(stats[c], fills[c]) for c in feats} if mode == "median_standard" else {}
    return Prepared(mode, feats, fills, scales)


def fit_preparation(train: DataFrame, features: Sequence[str], mode: str) -> Prepared:
    """Fit on ``train``; except in mode ``constant``, columns without any value are dropped."""
    if mode == "constant":
        return Prepared(mode, list(features))
    if mode not in MODES:
        raise ValueError(f"unknown preparation {mode!r}")
    long, medians = _long(train, features), {}
    if mode != "mean_minmax":
        medians = {r["_at"]: r["QUANTILES"][0] for r in quantiles(long, "_v", ["_at"], [0.5]).collect()}
    return _prepared(mode, features, _stats(long, "_at"), medians)


def _together(parts: list[dict]) -> dict:
    """Statistics of a column over several groups of rows."""
    full = [r for r in parts if r["present"]]
    out = {"_at": parts[0]["_at"], "rows": sum(r["rows"] for r in parts), "present": sum(r["present"] for r in full)}
    if full:
        mean = sum(r["present"] * r["mean"] for r in full) / out["present"]
        spread = sum(r["present"] * (r["std"] ** 2 + (r["mean"] - mean) ** 2) for r in full)
        out |= {"mean": mean, "std": math.sqrt(spread / out["present"]), "lo": min(r["lo"] for r in full), "hi": max(r["hi"] for r in full)}
    return out


def medians_without_fold(long: DataFrame, folds: Sequence[int]) -> dict[int, dict[int, float]]:
    """For each fold, the exact median of every column over the rows of the other folds.

    Distinct values are counted and ranked once, with a count for each fold.
    """
    n = range(len(folds))
    counts = stored(long.where(F.col("_v").isNotNull()).groupBy("_at", "_v").agg(
        *[F.count_if(F.col("FOLD") != f).alias(f"_c{i}") for i, f in enumerate(folds)]), "value_counts")
    sizes = counts.groupBy("_at").agg(*[F.sum(f"_c{i}").alias(f"_n{i}") for i in n])
    ranked = prefix_sums(counts, ["_at"], "_v", [f"_c{i}" for i in n]).join(F.broadcast(sizes), "_at")

    def value_at(i: int, place):
        start = F.col(f"_c{i}_BEFORE")
        return F.max(F.when((place >= start) & (place < start + F.col(f"_c{i}")), F.col("_v")))

    middle = [(F.col(f"_n{i}") - 1) / 2 for i in n]
    found = ranked.groupBy("_at").agg(*[value_at(i, F.floor(middle[i])).alias(f"_lo{i}") for i in n],
                                      *[value_at(i, F.ceil(middle[i])).alias(f"_hi{i}") for i in n]).collect()
    return {f: {r["_at"]: r[f"_lo{i}"] + (r[f"_hi{i}"] - r[f"_lo{i}"]) * 0.5 for r in found if r[f"_lo{i}"] is not None}
            for i, f in enumerate(folds)}


def fit_preparations(rows: DataFrame, features: Sequence[str], mode: str, folds: Sequence[int]) -> dict[int, Prepared]:
    """For each fold, what ``fit_preparation`` finds on the rows of the other folds (column FOLD), in one pass for all."""
    if mode not in MODES:
        return {f: fit_preparation(rows, features, mode) for f in folds}
    long = _long(rows, features, "FOLD")
    medians = medians_without_fold(long, folds) if mode != "mean_minmax" else {}
    by_column: dict[int, list[dict]] = {}
    for r in _stats(long, "_at", "FOLD"):
        by_column.setdefault(r["_at"], []).append(r)
    return {f: _prepared(mode, features, [_together(others) for parts in by_column.values() if (others := [r for r in parts if r["FOLD"] != f])],
                         medians.get(f, {})) for f in folds}
