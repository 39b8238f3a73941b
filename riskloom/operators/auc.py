"""Exact ROC AUC per group, ties counting one half.

Scores are first counted per (group, distinct score) as positives and
negatives; ``prefix_sums`` then gives, for every distinct score, the negatives
scored strictly lower. AUC is ``sum(pos * (neg_below + neg / 2)) / (P * N)``.
No group is gathered into one task and no pair of rows is formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import _G, _with_group, prefix_sums


def roc_auc(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """One row per group: N_POS, N_NEG and AUC (missing if either class is empty).

    Rows with a missing score or label are ignored; label 1 is the positive class.
    """
    df, keys = _with_group(df, by)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = rows.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) != 1).alias("_neg"),
    )
    ranked = prefix_sums(counts, keys, score, ["_neg"], buckets)
    out = ranked.groupBy(*keys).agg(
        F.sum("_pos").cast("long").alias("N_POS"),
        F.sum("_neg").cast("long").alias("N_NEG"),
        F.sum(F.col("_pos") * (F.col("_neg_BEFORE") + F.col("_neg") / 2.0)).alias("_u"),
    )
    out = out.select(
        *keys,
        "N_POS",
        "N_NEG",
        F.when((F.col("N_POS") > 0) & (F.col("N_NEG") > 0), F.col("_u") / (F.col("N_POS").cast("double") * F.col("N_NEG"))).alias(
            "AUC"
        ),
    )
    return out.drop(_G) if not by else out
