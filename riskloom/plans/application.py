"""Derived applicant columns of the five feature recipes.

All derived columns are row-wise expressions over the applicant table, built in
a few staged ``select``s. The only cross-row inputs are medians and maxima
taken *within* the labelled and the unlabelled applicants separately (the
recipes prepare training and scoring rows apart); those come from one small
aggregation per job, one row per group, attached by a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arith import (
    flag,
    ieee_div,
    null_if_equals,
    row_max,
    row_mean,
    row_median,
    row_min,
    row_product,
    row_std,
    row_sum,
    row_var_pop,
    weighted_sum,
    years_ago,
)
from riskloom.functions.binning import fixed_bin_index, fixed_bin_label
from riskloom.operators.globals import with_global
from riskloom.operators.quantiles import median_values
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"
SPLIT = "_IS_UNLABELLED"
DAYS_CODE = 365243  # in-band "not applicable" code of day-offset columns
EXT = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Age groups: right-closed edges in years and their labels.
AGE_EDGES = (0, 25, 35, 45, 55, 100)
AGE_LABELS = ("very_young", "young", "middle", "senior", "old")

# Weights of the weighted external-score summary.
EXT_WEIGHTS = {"EXT_SOURCE_1": 0.3, "EXT_SOURCE_2": 0.5, "EXT_SOURCE_3": 0.2}

CONTACT_FLAGS = ["FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE", "FLAG_EMAIL"]


def with_split(app: DataFrame) -> DataFrame:
    """Mark unlabelled (scoring) rows; statistics are taken within each split."""
    return app.withColumn(SPLIT, F.col("TARGET").isNull())


def clean_days_employed(app: DataFrame) -> DataFrame:
    return app.withColumn("DAYS_EMPLOYED", null_if_equals("DAYS_EMPLOYED", DAYS_CODE))


def clean_all_days(df: DataFrame, zero_phone_change: bool = False) -> DataFrame:
    """365243 becomes missing in every numeric day column; optionally 0 phone-change days too."""
    from riskloom.operators.clean import null_sentinels

    out = null_sentinels(df, DAYS_CODE, contains="DAYS")
    if zero_phone_change and "DAYS_LAST_PHONE_CHANGE" in out.columns:
        out = out.withColumn("DAYS_LAST_PHONE_CHANGE", null_if_equals("DAYS_LAST_PHONE_CHANGE", 0))
    return out


def document_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if "FLAG_DOCUMENT" in c]


# ---------------------------------------------------------------- basic


def basic_columns(app: DataFrame) -> list[Column]:
    """The basic recipe's twelve derived columns (DAYS_EMPLOYED already cleaned)."""
    inc, cred, ann = F.col("AMT_INCOME_TOTAL"), F.col("AMT_CREDIT"), F.col("AMT_ANNUITY")
    return [
        years_ago("DAYS_BIRTH").alias("AGE_YEARS"),
        years_ago("DAYS_EMPLOYED").alias("EMPLOYED_YEARS"),
        ieee_div(cred, inc).alias("CREDIT_INCOME_RATIO"),
        ieee_div(ann, inc).alias("ANNUITY_INCOME_RATIO"),
        ieee_div(cred, ann).alias("CREDIT_TERM"),
        ieee_div("AMT_GOODS_PRICE", cred).alias("GOODS_PRICE_CREDIT_RATIO"),
        ieee_div(inc, "CNT_FAM_MEMBERS", offset=1.0).alias("INCOME_PER_PERSON"),
        ieee_div("CNT_CHILDREN", "CNT_FAM_MEMBERS").alias("CHILDREN_RATIO"),
        row_sum(document_columns(app)).cast("long").alias("DOCUMENT_COUNT"),
        row_mean(EXT).alias("EXT_SOURCE_MEAN"),
        row_std(EXT).alias("EXT_SOURCE_STD"),
        row_product(EXT).alias("EXT_SOURCE_PROD"),
    ]


def basic_features(app: DataFrame) -> DataFrame:
    """Key plus the basic recipe's twelve derived applicant columns."""
    a = clean_days_employed(app)
    return a.select(KEY, *basic_columns(a))


# ---------------------------------------------------------------- group statistics


def split_statistics(app: DataFrame, exact: bool = True) -> DataFrame:
    """Per split: medians of credit and income, maxima of credit/income and employed years."""
    a = clean_days_employed(with_split(app))
    meds = median_values(a, ["AMT_CREDIT", "AMT_INCOME_TOTAL"], by=[SPLIT], exact=exact)
    med_wide = meds.groupBy(SPLIT).agg(
        F.max(F.when(F.col("COLUMN_NAME") == "AMT_CREDIT", F.col("MEDIAN"))).alias("_MED_CREDIT"),
        F.max(F.when(F.col("COLUMN_NAME") == "AMT_INCOME_TOTAL", F.col("MEDIAN"))).alias("_MED_INCOME"),
    )
    maxima = a.groupBy(SPLIT).agg(
        F.max(ieee_div("AMT_CREDIT", "AMT_INCOME_TOTAL")).alias("_MAX_RATIO"),
        F.max(years_ago("DAYS_EMPLOYED")).alias("_MAX_EMP"),
    )
    return maxima.join(med_wide, SPLIT, "full")


def attach_split_statistics(app: DataFrame, exact: bool = True) -> DataFrame:
    return with_global(with_split(app), split_statistics(app, exact), [SPLIT])


def median_flag_columns() -> list[Column]:
    high = flag(F.col("AMT_CREDIT") > F.col("_MED_CREDIT"))
    low = flag(F.col("AMT_INCOME_TOTAL") < F.col("_MED_INCOME"))
    return [high.alias("HIGH_CREDIT"), low.alias("LOW_INCOME"), (high * low).alias("HIGH_CREDIT_LOW_INCOME")]


def risk_columns() -> list[Column]:
    """RISK_SCORE and FINANCIAL_HEALTH; needs the split statistics attached."""
    inc, cred, ann = F.col("AMT_INCOME_TOTAL"), F.col("AMT_CREDIT"), F.col("AMT_ANNUITY")
    ratio = ieee_div(cred, inc)
    age = years_ago("DAYS_BIRTH")
    emp = years_ago("DAYS_EMPLOYED")
    em = row_mean(EXT)
    score = (
        F.lit(0.4) * F.coalesce(em, F.lit(0.5))
        + F.lit(0.3) * (F.lit(1.0) - ieee_div(ratio, "_MAX_RATIO"))
        + F.lit(0.2) * age / F.lit(100.0)
        + F.lit(0.1) * F.coalesce(ieee_div(emp, "_MAX_EMP"), F.lit(0.0))
    )
    health = (
        flag(inc > F.col("_MED_INCOME"))
        + flag(ratio < 3)
        + flag(ieee_div(ann, inc) < 0.3)
        + flag(emp > 2)
    )
    return [F.when(ratio.isNotNull(), score).alias("RISK_SCORE"), health.cast("int").alias("FINANCIAL_HEALTH")]


def risk_score_features(app: DataFrame, exact: bool = True) -> DataFrame:
    a = attach_split_statistics(clean_days_employed(app), exact)
    return a.select(KEY, *risk_columns())


def median_flag_features(app: DataFrame, exact: bool = True) -> DataFrame:
    a = attach_split_statistics(app, exact)
    return a.select(KEY, *median_flag_columns())


# ---------------------------------------------------------------- age bins


def age_columns() -> list[Column]:
    age = years_ago("DAYS_BIRTH")
    return [
        age.alias("AGE_YEARS"),
        fixed_bin_label(age, AGE_EDGES, AGE_LABELS).alias("AGE_GROUP"),
        fixed_bin_index(age, AGE_EDGES).cast("int").alias("AGE_GROUP_INDEX"),
        flag(age < 30).alias("YOUNG_AGE"),
        flag(age > 60).alias("RETIREMENT_AGE"),
    ]


def age_group_features(app: DataFrame) -> DataFrame:
    return app.select(KEY, *age_columns())


# ---------------------------------------------------------------- advanced


def advanced_columns(a: DataFrame) -> list[Column]:
    """The advanced recipe's 71 derived columns.

    ``a`` has DAYS_EMPLOYED cleaned and the split statistics attached. The age
    group is emitted as its ordered bin index so that models can use it.
    """
    inc, cred, ann, goods = (F.col(c) for c in ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"))
    fam, kids = F.col("CNT_FAM_MEMBERS"), F.col("CNT_CHILDREN")
    e1, e2, e3 = (F.col(c) for c in EXT)
    age = years_ago("DAYS_BIRTH")
    emp = years_ago("DAYS_EMPLOYED")
    em = row_mean(EXT)
    docs = row_sum(document_columns(a))
    contact = row_sum([c for c in CONTACT_FLAGS if c in a.columns])
    building = -F.col("YEARS_BEGINEXPLUATATION_AVG")
    cols: list[Column] = [
        age.alias("AGE_YEARS"),
        emp.alias("EMPLOYED_YEARS"),
        years_ago("DAYS_REGISTRATION").alias("REGISTRATION_YEARS"),
        years_ago("DAYS_ID_PUBLISH").alias("ID_PUBLISH_YEARS"),
        ieee_div(cred, inc).alias("CREDIT_INCOME_RATIO"),
        ieee_div(ann, inc).alias("ANNUITY_INCOME_RATIO"),
        ieee_div(goods, inc).alias("GOODS_PRICE_INCOME_RATIO"),
        ieee_div(cred, ann).alias("CREDIT_TERM"),
        ieee_div(goods, cred).alias("GOODS_PRICE_CREDIT_RATIO"),
        ieee_div(ann, cred).alias("ANNUITY_CREDIT_RATIO"),
        (cred - goods).alias("CREDIT_GOODS_DIFF"),
        ieee_div(cred - goods, goods).alias("CREDIT_GOODS_DIFF_RATIO"),
        ieee_div(inc, fam, offset=1.0).alias("INCOME_PER_PERSON"),
        ieee_div(inc, kids, offset=1.0).alias("INCOME_PER_CHILD"),
        ieee_div(kids, fam).alias("CHILDREN_RATIO"),
        (fam - kids).alias("ADULTS_IN_FAMILY"),
        flag(kids > 0).alias("HAS_CHILDREN"),
        flag(fam > 4).alias("LARGE_FAMILY"),
        fixed_bin_index(age, AGE_EDGES).cast("int").alias("AGE_GROUP"),
        flag(age < 30).alias("YOUNG_AGE"),
        flag(age > 60).alias("RETIREMENT_AGE"),
        ieee_div(emp, age).alias("EMPLOYMENT_RATIO"),
        ieee_div(inc, emp, offset=1.0).alias("INCOME_PER_EMPLOYED_YEAR"),
        flag(emp < 2).alias("RECENTLY_EMPLOYED"),
        flag(emp > 10).alias("LONG_EMPLOYED"),
        flag(F.col("DAYS_EMPLOYED").isNull()).alias("UNEMPLOYED"),
        *median_flag_columns(),
        docs.cast("long").alias("DOCUMENT_COUNT"),
        flag(docs == 0).alias("NO_DOCUMENTS"),
        flag(docs > 3).alias("MANY_DOCUMENTS"),
        contact.cast("long").alias("CONTACT_INFO_COUNT"),
        flag(contact == 0).alias("NO_CONTACT"),
        em.alias("EXT_SOURCE_MEAN"),
        row_std(EXT).alias("EXT_SOURCE_STD"),
        row_min(EXT).alias("EXT_SOURCE_MIN"),
        row_max(EXT).alias("EXT_SOURCE_MAX"),
        row_product(EXT).alias("EXT_SOURCE_PROD"),
        weighted_sum(EXT_WEIGHTS).alias("EXT_SOURCE_WEIGHTED"),
        (e1 * e2).alias("EXT_SOURCE_1_2_MUL"),
        (e1 * e3).alias("EXT_SOURCE_1_3_MUL"),
        (e2 * e3).alias("EXT_SOURCE_2_3_MUL"),
        (e1 - e2).alias("EXT_SOURCE_1_2_DIFF"),
        (e1 - e3).alias("EXT_SOURCE_1_3_DIFF"),
        (e2 - e3).alias("EXT_SOURCE_2_3_DIFF"),
        (em * inc).alias("EXT_SOURCE_MEAN_INCOME_RATIO"),
        (em * cred).alias("EXT_SOURCE_MEAN_CREDIT_RATIO"),
        (em * age).alias("EXT_SOURCE_MEAN_AGE"),
        ((F.col("REGION_RATING_CLIENT") + F.col("REGION_RATING_CLIENT_W_CITY")) / 2.0).alias("REGION_RATING_MEAN"),
        (F.col("REGION_RATING_CLIENT") - F.col("REGION_RATING_CLIENT_W_CITY")).alias("REGION_RATING_DIFF"),
        building.alias("YEARS_BEGINEXPLUATATION"),
        building.alias("BUILDING_AGE"),
        flag(building > 50).alias("OLD_BUILDING"),
        flag(building < 10).alias("NEW_BUILDING"),
    ]
    if "OBS_30_CNT_SOCIAL_CIRCLE" in a.columns:
        cols += [
            ieee_div("DEF_30_CNT_SOCIAL_CIRCLE", "OBS_30_CNT_SOCIAL_CIRCLE", offset=1.0).alias(
                "SOCIAL_CIRCLE_DEFAULT_RATIO"
            ),
            ieee_div("DEF_60_CNT_SOCIAL_CIRCLE", "OBS_60_CNT_SOCIAL_CIRCLE", offset=1.0).alias(
                "SOCIAL_CIRCLE_DEFAULT_60_RATIO"
            ),
        ]
    enquiry_cols = [c for c in a.columns if c.startswith("AMT_REQ_CREDIT_BUREAU")]
    if enquiry_cols:
        total = row_sum(enquiry_cols)
        recent = row_sum([c for c in enquiry_cols if c.rsplit("_", 1)[-1] in ("HOUR", "DAY", "WEEK")])
        cols += [
            total.alias("TOTAL_CREDIT_ENQUIRIES"),
            recent.alias("RECENT_CREDIT_ENQUIRIES"),
            flag(total == 0).alias("NO_ENQUIRIES"),
            flag(total > 5).alias("MANY_ENQUIRIES"),
        ]
    cols += [
        (inc * inc).alias("INCOME_SQUARED"),
        (cred * cred).alias("CREDIT_SQUARED"),
        (age * age).alias("AGE_SQUARED"),
        (em * em).alias("EXT_SOURCE_MEAN_SQUARED"),
        F.log1p(inc).alias("INCOME_LOG"),
        F.log1p(cred).alias("CREDIT_LOG"),
        F.log1p(ann).alias("ANNUITY_LOG"),
        F.log1p(goods).alias("GOODS_PRICE_LOG"),
        *risk_columns(),
    ]
    return cols


def advanced_features(app: DataFrame, exact: bool = True) -> DataFrame:
    """Key plus the advanced recipe's 71 derived applicant columns."""
    a = attach_split_statistics(clean_days_employed(app), exact)
    return a.select(KEY, *advanced_columns(a))


# ---------------------------------------------------------------- lean, compact, wide


def lean_columns() -> list[Column]:
    return [
        ieee_div("AMT_ANNUITY", "AMT_CREDIT").alias("PAYMENT_RATE"),
        ieee_div("AMT_INCOME_TOTAL", "AMT_CREDIT").alias("INCOME_CREDIT_PERC"),
    ]


def compact_columns() -> list[Column]:
    return [
        ieee_div("AMT_INCOME_TOTAL", "AMT_CREDIT").alias("INCOME_CREDIT_PERC"),
        ieee_div("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_INCOME_PERC"),
        ieee_div("AMT_CREDIT", "AMT_ANNUITY").alias("CREDIT_TERM"),
        ieee_div("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("INCOME_PER_PERSON"),
        ieee_div("AMT_ANNUITY", "AMT_CREDIT").alias("PAYMENT_RATE"),
        ieee_div("DAYS_EMPLOYED", "DAYS_BIRTH").alias("DAYS_EMPLOYED_PERC"),
    ]


def wide_columns() -> list[Column]:
    return [
        ieee_div("DAYS_EMPLOYED", "DAYS_BIRTH").alias("DAYS_EMPLOYED_PERC"),
        ieee_div("AMT_INCOME_TOTAL", "AMT_CREDIT").alias("INCOME_CREDIT_PERC"),
        ieee_div("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("INCOME_PER_PERSON"),
        ieee_div("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_INCOME_PERC"),
        ieee_div("AMT_ANNUITY", "AMT_CREDIT").alias("PAYMENT_RATE"),
        row_min(EXT).alias("EXT_SOURCES_min"),
        row_max(EXT).alias("EXT_SOURCES_max"),
        row_mean(EXT).alias("EXT_SOURCES_mean"),
        row_median(EXT).alias("EXT_SOURCES_nanmedian"),
        row_var_pop(EXT).alias("EXT_SOURCES_var"),
    ]


def lean_ratios(app: DataFrame) -> DataFrame:
    return app.select(KEY, *lean_columns())


def compact_ratios(app: DataFrame) -> DataFrame:
    return clean_days_employed(app).select(KEY, *compact_columns())


def wide_ratios(app: DataFrame) -> DataFrame:
    return clean_days_employed(app).select(KEY, *wide_columns())


# ---------------------------------------------------------------- score interactions, polynomial terms


def interaction_columns() -> list[Column]:
    cols = [
        row_mean(EXT).alias("NEW_EXT_SOURCES_MEAN"),
        row_std(EXT).alias("NEW_EXT_SOURCES_STD"),
        row_product(EXT).alias("NEW_EXT_SOURCES_PROD"),
    ]
    for i, j in ((1, 2), (1, 3), (2, 3)):
        cols.append((F.col(f"EXT_SOURCE_{i}") * F.col(f"EXT_SOURCE_{j}")).alias(f"EXT_SOURCE_{i}_x_{j}"))
    for d in ("DAYS_BIRTH", "DAYS_EMPLOYED"):
        for i in (1, 2, 3):
            cols.append(ieee_div(f"EXT_SOURCE_{i}", d).alias(f"EXT_SOURCE_{i}_over_{d}"))
    cols += [
        (F.col("AMT_CREDIT") * F.col("AMT_ANNUITY")).alias("AMT_CREDIT_x_ANNUITY"),
        (F.col("AMT_INCOME_TOTAL") * F.col("AMT_ANNUITY")).alias("AMT_INCOME_x_ANNUITY"),
    ]
    return cols


def score_interaction_features(app: DataFrame) -> DataFrame:
    """Key plus the fourteen external-score interactions (day codes nulled first)."""
    return clean_all_days(app).select(KEY, *interaction_columns())


POLY_INPUTS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH", "AMT_ANNUITY"]


def polynomial_names(inputs: Sequence[str] = POLY_INPUTS, degree: int = 3) -> list[tuple[str, tuple[str, ...]]]:
    """(name, factors) of every monomial of degree 2..degree, e.g. POLY_EXT_SOURCE_1_P2."""
    out = []
    for d in range(2, degree + 1):
        for combo in combinations_with_replacement(inputs, d):
            parts = []
            for c in dict.fromkeys(combo):
                k = combo.count(c)
                parts.append(c if k == 1 else f"{c}_P{k}")
            out.append(("POLY_" + "__".join(parts), combo))
    return out


def polynomial_features(
    app: DataFrame,
    fit_rows: DataFrame | None = None,
    inputs: Sequence[str] = POLY_INPUTS,
    degree: int = 3,
    exact: bool = True,
) -> DataFrame:
    """Monomials of degree 2..3 of the inputs after filling gaps with medians.

    Medians are fitted on ``fit_rows`` (default: the labelled applicants).
    """
    fit = fit_rows if fit_rows is not None else app.where(F.col("TARGET").isNotNull())
    meds = median_values(fit, list(inputs), exact=exact)
    fills = meds.groupBy().agg(
        *[F.max(F.when(F.col("COLUMN_NAME") == c, F.col("MEDIAN"))).alias(f"_fill_{c}") for c in inputs]
    )
    a = with_global(app.select(KEY, *inputs), fills)
    filled = a.select(KEY, *[F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}")).alias(c) for c in inputs])
    return filled.select(KEY, *[row_product(list(f)).alias(n) for n, f in polynomial_names(inputs, degree)])


# ---------------------------------------------------------------- jobs


def application_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic recipe's twelve derived applicant columns."""
    return basic_features(read_table(spark, data_dir, "application"))


def application_features_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advanced recipe's 71 derived applicant columns."""
    return advanced_features(read_table(spark, data_dir, "application"))


def application_ratios_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lean recipe's two payment ratios."""
    return lean_ratios(read_table(spark, data_dir, "application"))


def application_ratios_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact recipe's six ratios after nulling day codes."""
    return compact_ratios(read_table(spark, data_dir, "application"))


def application_ratios_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide recipe's five ratios and five external-score summaries."""
    return wide_ratios(read_table(spark, data_dir, "application"))


def score_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen interactions of the external scores with age, employment and amounts."""
    return score_interaction_features(read_table(spark, data_dir, "application"))


def polynomial_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-2 and degree-3 monomials of key scores, gaps filled with labelled medians."""
    return polynomial_features(read_table(spark, data_dir, "application"))


def risk_score_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite RISK_SCORE and FINANCIAL_HEALTH with per-split maxima and medians."""
    return risk_score_features(read_table(spark, data_dir, "application"))


def median_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit above and income below the applicant's split median, and both."""
    return median_flag_features(read_table(spark, data_dir, "application"))


def age_group_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in years, its right-closed age group and young / retirement-age flags."""
    return age_group_features(read_table(spark, data_dir, "application"))


# ---------------------------------------------------------------- SQL twins (DuckDB dialect)

BASIC_FEATURES_SQL = """
WITH a AS (
  SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED)
  FROM application
), e AS (
  SELECT *,
    (CASE WHEN EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END
     + CASE WHEN EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) AS n_ext,
    coalesce(EXT_SOURCE_1, 0) + coalesce(EXT_SOURCE_2, 0) + coalesce(EXT_SOURCE_3, 0) AS s_ext
  FROM a
), m AS (SELECT *, CASE WHEN n_ext > 0 THEN s_ext / n_ext END AS mean_ext FROM e)
SELECT SK_ID_CURR,
  -DAYS_BIRTH / 365 AS AGE_YEARS,
  -DAYS_EMPLOYED / 365 AS EMPLOYED_YEARS,
  AMT_CREDIT / AMT_INCOME_TOTAL AS CREDIT_INCOME_RATIO,
  AMT_ANNUITY / AMT_INCOME_TOTAL AS ANNUITY_INCOME_RATIO,
  AMT_CREDIT / AMT_ANNUITY AS CREDIT_TERM,
  AMT_GOODS_PRICE / AMT_CREDIT AS GOODS_PRICE_CREDIT_RATIO,
  AMT_INCOME_TOTAL / (CNT_FAM_MEMBERS + 1) AS INCOME_PER_PERSON,
  CNT_CHILDREN / CNT_FAM_MEMBERS AS CHILDREN_RATIO,
  (coalesce(FLAG_DOCUMENT_2,0) + coalesce(FLAG_DOCUMENT_3,0) + coalesce(FLAG_DOCUMENT_4,0) + coalesce(FLAG_DOCUMENT_5,0)
   + coalesce(FLAG_DOCUMENT_6,0) + coalesce(FLAG_DOCUMENT_7,0) + coalesce(FLAG_DOCUMENT_8,0) + coalesce(FLAG_DOCUMENT_9,0)
   + coalesce(FLAG_DOCUMENT_10,0) + coalesce(FLAG_DOCUMENT_11,0) + coalesce(FLAG_DOCUMENT_12,0)
   + coalesce(FLAG_DOCUMENT_13,0) + coalesce(FLAG_DOCUMENT_14,0) + coalesce(FLAG_DOCUMENT_15,0)
   + coalesce(FLAG_DOCUMENT_16,0) + coalesce(FLAG_DOCUMENT_17,0) + coalesce(FLAG_DOCUMENT_18,0)
   + coalesce(FLAG_DOCUMENT_19,0) + coalesce(FLAG_DOCUMENT_20,0) + coalesce(FLAG_DOCUMENT_21,0))::BIGINT AS DOCUMENT_COUNT,
  mean_ext AS EXT_SOURCE_MEAN,
  CASE WHEN n_ext > 1 THEN sqrt((coalesce((EXT_SOURCE_1 - mean_ext) ^ 2, 0) + coalesce((EXT_SOURCE_2 - mean_ext) ^ 2, 0)
                                 + coalesce((EXT_SOURCE_3 - mean_ext) ^ 2, 0)) / (n_ext - 1)) END AS EXT_SOURCE_STD,
  EXT_SOURCE_1 * EXT_SOURCE_2 * EXT_SOURCE_3 AS EXT_SOURCE_PROD
FROM m
"""

LEAN_RATIOS_SQL = """
SELECT SK_ID_CURR, AMT_ANNUITY / AMT_CREDIT AS PAYMENT_RATE, AMT_INCOME_TOTAL / AMT_CREDIT AS INCOME_CREDIT_PERC
FROM application
"""

COMPACT_RATIOS_SQL = """
SELECT SK_ID_CURR,
  AMT_INCOME_TOTAL / AMT_CREDIT AS INCOME_CREDIT_PERC,
  AMT_ANNUITY / AMT_INCOME_TOTAL AS ANNUITY_INCOME_PERC,
  AMT_CREDIT / AMT_ANNUITY AS CREDIT_TERM,
  AMT_INCOME_TOTAL / CNT_FAM_MEMBERS AS INCOME_PER_PERSON,
  AMT_ANNUITY / AMT_CREDIT AS PAYMENT_RATE,
  (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) / DAYS_BIRTH AS DAYS_EMPLOYED_PERC
FROM application
"""

AGE_GROUPS_SQL = """
WITH a AS (SELECT SK_ID_CURR, -DAYS_BIRTH / 365 AS AGE_YEARS FROM application)
SELECT SK_ID_CURR, AGE_YEARS,
  CASE WHEN AGE_YEARS > 0 AND AGE_YEARS <= 25 THEN 'very_young' WHEN AGE_YEARS > 25 AND AGE_YEARS <= 35 THEN 'young'
       WHEN AGE_YEARS > 35 AND AGE_YEARS <= 45 THEN 'middle' WHEN AGE_YEARS > 45 AND AGE_YEARS <= 55 THEN 'senior'
       WHEN AGE_YEARS > 55 AND AGE_YEARS <= 100 THEN 'old' END AS AGE_GROUP,
  (CASE WHEN AGE_YEARS > 0 AND AGE_YEARS <= 25 THEN 0 WHEN AGE_YEARS > 25 AND AGE_YEARS <= 35 THEN 1
       WHEN AGE_YEARS > 35 AND AGE_YEARS <= 45 THEN 2 WHEN AGE_YEARS > 45 AND AGE_YEARS <= 55 THEN 3
       WHEN AGE_YEARS > 55 AND AGE_YEARS <= 100 THEN 4 END)::INTEGER AS AGE_GROUP_INDEX,
  (CASE WHEN AGE_YEARS < 30 THEN 1 ELSE 0 END)::INTEGER AS YOUNG_AGE,
  (CASE WHEN AGE_YEARS > 60 THEN 1 ELSE 0 END)::INTEGER AS RETIREMENT_AGE
FROM a
"""

MEDIAN_FLAGS_SQL = """
WITH a AS (SELECT *, TARGET IS NULL AS g FROM application),
m AS (SELECT g, median(AMT_CREDIT) AS mc, median(AMT_INCOME_TOTAL) AS mi FROM a GROUP BY g)
SELECT SK_ID_CURR,
  (CASE WHEN AMT_CREDIT > mc THEN 1 ELSE 0 END)::INTEGER AS HIGH_CREDIT,
  (CASE WHEN AMT_INCOME_TOTAL < mi THEN 1 ELSE 0 END)::INTEGER AS LOW_INCOME,
  ((CASE WHEN AMT_CREDIT > mc THEN 1 ELSE 0 END) * (CASE WHEN AMT_INCOME_TOTAL < mi THEN 1 ELSE 0 END))::INTEGER
    AS HIGH_CREDIT_LOW_INCOME
FROM a JOIN m USING (g)
"""
