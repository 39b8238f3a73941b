"""URL filters: rules by host and path, and a model for the URLs no rule fits.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small labelled table. Rules name a host with all its subdomains
and the start of a path; the longest that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
FEATURES = 1 << 16


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def train(labelled: DataFrame) -> PipelineModel:
    """The model of ``labelled(url, blocked)``, where ``blocked`` is 0 or 1; rows with a null are left out."""
    rows = labelled.where("url is not null and blocked is not null").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("blocked")
    )
    grams = [NGram(n=n, inputCol="chars", outputCol=f"grams{n}") for n in NGRAMS]
    together = ", ".join(f"grams{n}" for n in NGRAMS)
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, split(concat('^', host, '$', path), '') AS chars FROM __THIS__"),
            *grams,
            SQLTransformer(statement=f"SELECT *, concat({together}) AS grams FROM __THIS__"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=50),
        ]
    ).fit(rows)


def fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest of ``rules`` that fits, else nulls.

    A rule is a verdict and a host with the start of a path, such as
    ``("block", "example.com/en/")``.
    """
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for verdict, rule in sorted(rules, key=lambda x: -len(x[1])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        found = found.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def judge(pages: DataFrame, labelled: DataFrame, rules: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every row of ``pages(page_id, url)``.

    ``verdict`` is the rule's, else the model's: block if ``score``, the
    probability of label 1, is at least a half. A URL without a host, null among
    them, is judged by the model like any other. Repeated rows stay; other columns
    are ignored.
    """
    url = F.col("url")
    rows = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    scored = train(labelled).transform(rows).select("page_id", "host", "path", vector_to_array("probability")[1].alias("score"))
    by_rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("fits", by_rule).select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", by_model).alias("verdict"), "score"
    )
