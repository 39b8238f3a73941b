"""Whether applicants to be scored look like those that a model learned from.

Every feature is cut into bins at tenths of the labelled applicants' values, and the
two groups' shares per bin are compared by the population stability index. All
features go through the same few jobs: each applicant becomes one row per feature,
and equal values are counted before anything is ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arith import finite_or_null
from riskloom.operators.clean import numeric_columns
from riskloom.operators.ranking import prefix_sums
from riskloom.plans.application import application_ratios_compact
from riskloom.plans.bureau import bureau_features_compact
from riskloom.plans.installments import installment_features_compact
from riskloom.plans.matrix import enrich
from riskloom.plans.previous import previous_features_lean
from riskloom.session import stored
from riskloom.sources.tables import read_table

KEY, LABEL = "SK_ID_CURR", "TARGET"
BINS = 10
#: Shares below this count as this, so that an empty bin has a finite distance.
SMALLEST = 0.0001


def value_counts_by_group(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """FEATURE, NUMBER or TEXT, and how many labelled (N_OLD) and unlabelled (N_NEW) rows have that value.

    Numbers are rounded to six decimals; what is no finite number is missing.
    """
    numbers = set(numeric_columns(df))
    values = [
        F.struct(
            F.lit(c).alias("FEATURE"),
            (F.round(finite_or_null(c).cast("double"), 6) if c in numbers else F.lit(None).cast("double")).alias("NUMBER"),
            (F.lit(None).cast("string") if c in numbers else F.col(c)).alias("TEXT"),
        )
        for c in features
    ]
    long = df.select(F.col(LABEL).isNotNull().alias("_old"), F.explode(F.array(*values)).alias("_v")).select("_old", "_v.*")
    return long.groupBy("FEATURE", "NUMBER", "TEXT").agg(F.count_if("_old").alias("N_OLD"), F.count_if(~F.col("_old")).alias("N_NEW"))


def bin_edges(counts: DataFrame, bins: int = BINS) -> DataFrame:
    """FEATURE and EDGES: the observed labelled values at which each of the first ``bins`` - 1 shares of them is reached."""
    old = counts.where(F.col("NUMBER").isNotNull() & (F.col("N_OLD") > 0)).select("FEATURE", "NUMBER", "N_OLD")
    totals = old.groupBy("FEATURE").agg(F.sum("N_OLD").alias("_all"))
    placed = prefix_sums(old, ["FEATURE"], "NUMBER", ["N_OLD"]).join(F.broadcast(totals), "FEATURE")
    before, upto = (F.least(F.lit(bins - 1), F.expr(f"{bins} * {n} div _all")) for n in ("N_OLD_BEFORE", "(N_OLD_BEFORE + N_OLD)"))
    return placed.where(before < upto).groupBy("FEATURE").agg(F.sort_array(F.collect_list("NUMBER")).alias("EDGES"))


def stability_index(df: DataFrame, features: Sequence[str], bins: int = BINS) -> DataFrame:
    """FEATURE and PSI between the labelled and the unlabelled rows of ``df``; missing if either group is empty.

    Number bins are closed on the right, texts have a bin for each value, and missing
    values are a bin of their own. At most ``bins`` - 1 edges per feature are broadcast.
    """
    counts = stored(value_counts_by_group(df, features), "drift_counts")
    cut = counts.join(F.broadcast(bin_edges(counts, bins)), "FEATURE", "left")
    place = F.size(F.filter(F.coalesce("EDGES", F.array().cast("array<double>")), lambda e: e < F.col("NUMBER")))
    number = F.when(F.col("NUMBER").isNotNull(), place)
    in_bins = cut.groupBy("FEATURE", number.alias("_bin"), "TEXT").agg(F.sum("N_OLD").alias("_p"), F.sum("N_NEW").alias("_q"))
    sizes = in_bins.groupBy("FEATURE").agg(F.sum("_p").alias("_old"), F.sum("_q").alias("_new"))
    p, q = (F.greatest(F.try_divide(a, b), F.lit(SMALLEST)) for a, b in (("_p", "_old"), ("_q", "_new")))
    known = (F.col("_old") > 0) & (F.col("_new") > 0)
    distance = F.when(known, (p - q) * F.log(p / q))
    return in_bins.join(F.broadcast(sizes), "FEATURE").groupBy("FEATURE").agg(F.sum(distance).alias("PSI"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability of all applicant columns and of the compact recipe's ratios and history statistics."""
    blocks = [f(spark, data_dir) for f in (application_ratios_compact, bureau_features_compact, previous_features_lean, installment_features_compact)]
    features = stored(enrich(read_table(spark, data_dir, "application"), blocks), "drift_features")
    return stability_index(features, [c for c in features.columns if c not in (KEY, LABEL)])
