"""Default rate of labelled applicants by segment.

Each report reduces a history table to one number per applicant (a count or a
mean) with one aggregation, left-joins it to the labelled applicants on the
applicant key, bins it, and averages the label per bin. Both join inputs are
hash-partitioned on ``SK_ID_CURR`` by their aggregations, so the join adds no
exchange of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arith import ieee_div, positive_part
from riskloom.functions.binning import fixed_bin_label
from riskloom.operators.globals import with_global
from riskloom.operators.quantiles import quantile_binned
from riskloom.operators.rollup import stat_expr
from riskloom.sources.tables import read_table

KEY = "SK_ID_CURR"

# Bin edges and labels of the history-count charts: right-closed bins.
COUNT_EDGES = (-1, 0, 1, 2, 100)
COUNT_LABELS = ("0", "1", "2", "3+")
# Bin edges and labels of the lateness chart (mean days past due).
LATENESS_EDGES = (-1, 0, 1, 5, 1000)
LATENESS_LABELS = ("0", "0-1", "1-5", ">5")


def labelled(app: DataFrame) -> DataFrame:
    return app.where(F.col("TARGET").isNotNull())


def default_rates(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """APPLICANTS, DEFAULTS and DEFAULT_RATE (per cent) per group of labelled rows."""
    return (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("APPLICANTS"),
            F.count_if(F.col("TARGET") == 1).alias("DEFAULTS"),
        )
        .withColumn("DEFAULT_RATE", F.col("DEFAULTS") * 100.0 / F.col("APPLICANTS"))
    )


def rate_by_child_count(
    app: DataFrame,
    child: DataFrame,
    pred: Column,
    bin_name: str,
    edges: Sequence[float] = COUNT_EDGES,
    labels: Sequence[str] = COUNT_LABELS,
) -> DataFrame:
    """Default rate by the number of child rows matching ``pred`` (no history is 0)."""
    counts = (
        child.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count_if(F.coalesce(pred, F.lit(False))).alias("_N"))
    )
    joined = (
        labelled(app.select(KEY, "TARGET"))
        .join(counts, KEY, "left")
        .withColumn(bin_name, fixed_bin_label(F.coalesce(F.col("_N"), F.lit(0)), edges, labels))
        .where(F.col(bin_name).isNotNull())
    )
    return default_rates(joined, [bin_name]).select(bin_name, "APPLICANTS", "DEFAULTS", "DEFAULT_RATE")


def refusal_rates(app: DataFrame, prev: DataFrame) -> DataFrame:
    return rate_by_child_count(app, prev, F.col("NAME_CONTRACT_STATUS") == "Refused", "REFUSED_BIN")


def active_credit_rates(app: DataFrame, bureau: DataFrame) -> DataFrame:
    return rate_by_child_count(app, bureau, F.col("CREDIT_ACTIVE") == "Active", "ACTIVE_BIN")


def lateness_rates(app: DataFrame, ins: DataFrame) -> DataFrame:
    """Default rate by mean days past due; applicants with no lateness figure left out."""
    dpd = positive_part(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"), keep_null=True)
    means = ins.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(stat_expr(dpd, "mean").alias("_M"))
    joined = (
        labelled(app.select(KEY, "TARGET"))
        .join(means.where(F.col("_M").isNotNull()), KEY, "inner")
        .withColumn("DPD_BIN", fixed_bin_label("_M", LATENESS_EDGES, LATENESS_LABELS))
        .where(F.col("DPD_BIN").isNotNull())
    )
    return default_rates(joined, ["DPD_BIN"]).select("DPD_BIN", "APPLICANTS", "DEFAULTS", "DEFAULT_RATE")


def utilization_rates(app: DataFrame, cards: DataFrame, q: int = 10, exact: bool = True) -> DataFrame:
    """Default rate per quantile bin of mean card utilisation ``balance / (limit + 1)``."""
    util = ieee_div("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", offset=1.0)
    means = cards.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(stat_expr(util, "mean").alias("UTIL_MEAN"))
    pop = labelled(app.select(KEY, "TARGET")).join(means.where(F.col("UTIL_MEAN").isNotNull()), KEY, "inner")
    binned = quantile_binned(pop.withColumn("FEATURE", F.lit("UTIL_MEAN")), "UTIL_MEAN", ["FEATURE"], q, exact)
    return (
        default_rates(binned, ["BIN", "LOWER", "UPPER"])
        .select("BIN", "LOWER", "UPPER", "APPLICANTS", "DEFAULTS", "DEFAULT_RATE")
    )


def decile_measures(app: DataFrame, exact: bool = True) -> DataFrame:
    """Long table (SK_ID_CURR, TARGET, FEATURE, VALUE) of the decile-chart measures.

    The credit-to-income ratio is capped at its own 99th percentile over the
    labelled rows before binning.
    """
    from riskloom.operators.quantiles import quantiles

    lab = labelled(app)
    ratio = ieee_div("AMT_CREDIT", "AMT_INCOME_TOTAL", offset=1.0)
    emp = F.when(F.col("DAYS_EMPLOYED") != 365243, F.col("DAYS_EMPLOYED"))
    wide = lab.select(
        KEY,
        "TARGET",
        (-F.col("DAYS_BIRTH") / 365.0).alias("AGE_YEARS"),
        (-emp / 365.0).alias("EMP_YEARS"),
        ratio.alias("CREDIT_INCOME_RATIO"),
        F.col("EXT_SOURCE_1").cast("double").alias("EXT_SOURCE_1"),
        F.col("EXT_SOURCE_2").cast("double").alias("EXT_SOURCE_2"),
        F.col("EXT_SOURCE_3").cast("double").alias("EXT_SOURCE_3"),
    )
    cap = quantiles(
        wide.select(F.lit("CREDIT_INCOME_RATIO").alias("FEATURE"), F.col("CREDIT_INCOME_RATIO").alias("VALUE")),
        "VALUE",
        ["FEATURE"],
        [0.99],
        exact=exact,
    ).select(F.element_at("QUANTILES", 1).alias("_CAP"))
    capped = with_global(wide, cap).withColumn(
        "CREDIT_INCOME_RATIO",
        F.when(F.col("CREDIT_INCOME_RATIO") > F.col("_CAP"), F.col("_CAP")).otherwise(F.col("CREDIT_INCOME_RATIO")),
    ).drop("_CAP")
    names = ["AGE_YEARS", "EMP_YEARS", "CREDIT_INCOME_RATIO", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
    return capped.unpivot([KEY, "TARGET"], names, "FEATURE", "VALUE").where(F.col("VALUE").isNotNull())


def decile_rates(app: DataFrame, q: int = 10, exact: bool = True) -> DataFrame:
    """Default rate per quantile bin of each decile-chart measure."""
    # The measures feed both the quantile edges and the binning: materialise them once.
    long = decile_measures(app, exact).checkpoint()
    binned = quantile_binned(long, "VALUE", ["FEATURE"], q, exact)
    return (
        default_rates(binned, ["FEATURE", "BIN", "LOWER", "UPPER"])
        .select("FEATURE", "BIN", "LOWER", "UPPER", "APPLICANTS", "DEFAULTS", "DEFAULT_RATE")
    )


# Category columns of the category chart, in report order.
RATE_CATEGORY_COLUMNS = (
    "CODE_GENDER", "NAME_CONTRACT_TYPE", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
    "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
)


def category_rates(app: DataFrame, columns: Sequence[str] = RATE_CATEGORY_COLUMNS) -> DataFrame:
    """Default rate per value of each category column, ranked highest first."""
    from pyspark.sql import Window

    long = labelled(app).select("TARGET", *columns).unpivot(["TARGET"], list(columns), "COLUMN_NAME", "VALUE")
    rates = default_rates(long.where(F.col("VALUE").isNotNull()), ["COLUMN_NAME", "VALUE"])
    w = Window.partitionBy("COLUMN_NAME").orderBy(F.col("DEFAULT_RATE").desc(), F.col("VALUE").asc())
    return rates.withColumn("RANK", F.row_number().over(w)).select(
        "COLUMN_NAME", "VALUE", "APPLICANTS", "DEFAULTS", "DEFAULT_RATE", "RANK"
    )


# ---------------------------------------------------------------- jobs


def rate_by_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by number of refused earlier applications: 0, 1, 2 or 3+."""
    app = read_table(spark, data_dir, "application", [KEY, "TARGET"])
    prev = read_table(spark, data_dir, "previous_application", [KEY, "NAME_CONTRACT_STATUS"])
    return refusal_rates(app, prev)


def rate_by_active_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by number of active credit-bureau credits: 0, 1, 2 or 3+."""
    app = read_table(spark, data_dir, "application", [KEY, "TARGET"])
    bureau = read_table(spark, data_dir, "bureau", [KEY, "CREDIT_ACTIVE"])
    return active_credit_rates(app, bureau)


def rate_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by mean days past due on instalments, in four groups."""
    app = read_table(spark, data_dir, "application", [KEY, "TARGET"])
    ins = read_table(spark, data_dir, "installments_payments", [KEY, "DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT"])
    return lateness_rates(app, ins)


def rate_by_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per decile of mean credit-card utilisation."""
    app = read_table(spark, data_dir, "application", [KEY, "TARGET"])
    cards = read_table(spark, data_dir, "credit_card_balance", [KEY, "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"])
    return utilization_rates(app, cards)


def rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per exact decile of age, tenure, capped credit/income and scores."""
    return decile_rates(read_table(spark, data_dir, "application"), exact=True)


def approx_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """As rate_by_decile with sketch-based quantile edges, for very large tables."""
    return decile_rates(read_table(spark, data_dir, "application"), exact=False)


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per value of each applicant category column."""
    app = read_table(spark, data_dir, "application", [KEY, "TARGET", *RATE_CATEGORY_COLUMNS])
    return category_rates(app)


# ---------------------------------------------------------------- SQL twins (DuckDB dialect)

REFUSAL_RATES_SQL = """
WITH n AS (
  SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS k
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
), a AS (
  SELECT a.TARGET, coalesce(n.k, 0) AS k
  FROM application a LEFT JOIN n USING (SK_ID_CURR) WHERE a.TARGET IS NOT NULL
), b AS (
  SELECT TARGET, CASE WHEN k > -1 AND k <= 0 THEN '0' WHEN k > 0 AND k <= 1 THEN '1'
                      WHEN k > 1 AND k <= 2 THEN '2' WHEN k > 2 AND k <= 100 THEN '3+' END AS REFUSED_BIN
  FROM a
)
SELECT REFUSED_BIN, count(*)::BIGINT AS APPLICANTS, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS DEFAULTS,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS DEFAULT_RATE
FROM b WHERE REFUSED_BIN IS NOT NULL GROUP BY REFUSED_BIN
"""

ACTIVE_CREDIT_RATES_SQL = """
WITH n AS (
  SELECT SK_ID_CURR, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS k
  FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
), a AS (
  SELECT a.TARGET, coalesce(n.k, 0) AS k
  FROM application a LEFT JOIN n USING (SK_ID_CURR) WHERE a.TARGET IS NOT NULL
), b AS (
  SELECT TARGET, CASE WHEN k > -1 AND k <= 0 THEN '0' WHEN k > 0 AND k <= 1 THEN '1'
                      WHEN k > 1 AND k <= 2 THEN '2' WHEN k > 2 AND k <= 100 THEN '3+' END AS ACTIVE_BIN
  FROM a
)
SELECT ACTIVE_BIN, count(*)::BIGINT AS APPLICANTS, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS DEFAULTS,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS DEFAULT_RATE
FROM b WHERE ACTIVE_BIN IS NOT NULL GROUP BY ACTIVE_BIN
"""

LATENESS_RATES_SQL = """
WITH m AS (
  SELECT SK_ID_CURR, avg(CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
                           THEN greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) END) AS m
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
), b AS (
  SELECT a.TARGET, CASE WHEN m > -1 AND m <= 0 THEN '0' WHEN m > 0 AND m <= 1 THEN '0-1'
                        WHEN m > 1 AND m <= 5 THEN '1-5' WHEN m > 5 AND m <= 1000 THEN '>5' END AS DPD_BIN
  FROM application a JOIN m USING (SK_ID_CURR) WHERE a.TARGET IS NOT NULL AND m.m IS NOT NULL
)
SELECT DPD_BIN, count(*)::BIGINT AS APPLICANTS, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS DEFAULTS,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS DEFAULT_RATE
FROM b WHERE DPD_BIN IS NOT NULL GROUP BY DPD_BIN
"""

CATEGORY_RATES_SQL = """
WITH l AS (
  UNPIVOT (SELECT TARGET, CODE_GENDER, NAME_CONTRACT_TYPE, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_INCOME_TYPE,
                  NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE
           FROM application WHERE TARGET IS NOT NULL)
  ON CODE_GENDER, NAME_CONTRACT_TYPE, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_INCOME_TYPE,
     NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE
  INTO NAME COLUMN_NAME VALUE VALUE
), r AS (
  SELECT COLUMN_NAME, VALUE, count(*)::BIGINT AS APPLICANTS, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS DEFAULTS,
         100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS DEFAULT_RATE
  FROM l WHERE VALUE IS NOT NULL GROUP BY COLUMN_NAME, VALUE
)
SELECT *, row_number() OVER (PARTITION BY COLUMN_NAME ORDER BY DEFAULT_RATE DESC, VALUE ASC)::INTEGER AS RANK FROM r
"""


UTILIZATION_RATES_SQL = """
WITH u AS (
  SELECT SK_ID_CURR,
    avg(CASE WHEN AMT_BALANCE = 0 AND AMT_CREDIT_LIMIT_ACTUAL + 1 = 0 THEN NULL
             ELSE AMT_BALANCE / (AMT_CREDIT_LIMIT_ACTUAL + 1) END) AS m
  FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
), p AS (
  SELECT a.TARGET, u.m FROM application a JOIN u USING (SK_ID_CURR) WHERE a.TARGET IS NOT NULL AND u.m IS NOT NULL
), e AS (
  SELECT list_sort(list_distinct(quantile_cont(m, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM p
), b AS (
  SELECT p.TARGET, e.edges, greatest(len(list_filter(e.edges, lambda x: x < p.m)), 1) - 1 AS bin
  FROM p, e WHERE len(e.edges) >= 2
)
SELECT bin::INTEGER AS BIN, edges[bin + 1] AS LOWER, edges[bin + 2] AS UPPER, count(*)::BIGINT AS APPLICANTS,
  count(*) FILTER (WHERE TARGET = 1)::BIGINT AS DEFAULTS, 100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS DEFAULT_RATE
FROM b GROUP BY bin, edges
"""


DECILE_RATES_SQL = """
WITH a AS (
  SELECT TARGET, -DAYS_BIRTH / 365 AS AGE_YEARS,
    -(CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END) / 365 AS EMP_YEARS,
    CASE WHEN AMT_CREDIT = 0 AND AMT_INCOME_TOTAL + 1 = 0 THEN NULL ELSE AMT_CREDIT / (AMT_INCOME_TOTAL + 1) END AS r,
    EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3
  FROM application WHERE TARGET IS NOT NULL
), c AS (SELECT quantile_cont(r, 0.99) AS cap FROM a),
w AS (
  SELECT TARGET, AGE_YEARS, EMP_YEARS, CASE WHEN r > cap THEN cap ELSE r END AS CREDIT_INCOME_RATIO,
    EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3
  FROM a, c
), l AS (
  UNPIVOT w ON AGE_YEARS, EMP_YEARS, CREDIT_INCOME_RATIO, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3
  INTO NAME FEATURE VALUE VALUE
), e AS (
  SELECT FEATURE, list_sort(list_distinct(quantile_cont(VALUE, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
    AS edges
  FROM l WHERE VALUE IS NOT NULL GROUP BY FEATURE
), b AS (
  SELECT l.FEATURE, l.TARGET, e.edges, greatest(len(list_filter(e.edges, lambda x: x < l.VALUE)), 1) - 1 AS bin
  FROM l JOIN e USING (FEATURE) WHERE l.VALUE IS NOT NULL AND len(e.edges) >= 2
)
SELECT FEATURE, bin::INTEGER AS BIN, edges[bin + 1] AS LOWER, edges[bin + 2] AS UPPER, count(*)::BIGINT AS APPLICANTS,
  count(*) FILTER (WHERE TARGET = 1)::BIGINT AS DEFAULTS, 100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS DEFAULT_RATE
FROM b GROUP BY FEATURE, bin, edges
"""
