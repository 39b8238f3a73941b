"""Missing-value, division and binning rules of the row-wise helpers."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions.arith import (
    flag,
    ieee_div,
    positive_part,
    row_mean,
    row_median,
    row_std,
    row_sum,
    row_var_pop,
)
from riskloom.functions.binning import fixed_bin_index


def one_col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_ieee_division(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 1.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(ieee_div("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == 1.5


def test_division_offset(spark):
    df = spark.createDataFrame([(1.0, -1.0), (4.0, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(ieee_div("a", "b", offset=1.0)).collect()]
    assert got == [math.inf, 2.0]


def test_flag_of_missing_is_zero(spark):
    got = [r[0] for r in one_col(spark, [None, 1.0, 3.0]).select(flag(F.col("x") < 2)).collect()]
    assert got == [0, 1, 0]


@pytest.mark.parametrize(
    "row, expected",
    [
        ((0.2, 0.4, 0.9), (1.5, 0.5, 0.4, 0.360555, 0.086667)),
        ((None, 0.5, None), (0.5, 0.5, 0.5, None, 0.0)),
        ((None, None, None), (0.0, None, None, None, None)),
    ],
)
def test_row_statistics(spark, row, expected):
    df = spark.createDataFrame([row], "a double, b double, c double")
    cols = ["a", "b", "c"]
    got = df.select(row_sum(cols), row_mean(cols), row_median(cols), row_std(cols), row_var_pop(cols)).first()
    for g, e in zip(got, expected):
        if e is None:
            assert g is None
        else:
            assert g == pytest.approx(e, abs=1e-6)


def test_positive_part(spark):
    df = one_col(spark, [None, -1.0, 2.0])
    assert [r[0] for r in df.select(positive_part("x")).collect()] == [0.0, 0.0, 2.0]
    assert [r[0] for r in df.select(positive_part("x", keep_null=True)).collect()] == [None, 0.0, 2.0]


def test_right_closed_bins(spark):
    df = one_col(spark, [0.0, 25.0, 25.01, 100.0, 101.0])
    got = [r[0] for r in df.select(fixed_bin_index("x", [0, 25, 35, 100])).collect()]
    assert got == [None, 0, 1, 2, None]
