"""Ledger, roll rates and drift: worked examples, and plain NumPy or SQL on whole tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.plans import arrears, drift, ledger
from riskloom.sources.tables import SCHEMAS
from tests.oracle import assert_same


def payments(spark, rows):
    """(instalment number, due, amount due, day paid, amount paid) rows of one loan."""
    import datetime as dt

    full = [(1, 100, 1.0, n, due, paid, amount, got, dt.datetime(2018, 1, 1)) for n, due, amount, paid, got in rows]
    names = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT", "RECORDED_AT"]
    schema = SCHEMAS["installments_payments"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[c] for c in schema.names) for r in full], schema)


def test_ledger_by_hand(spark):
    rows = [
        (1, -30.0, 100.0, -31.0, 50.0), (1, -30.0, 100.0, -20.0, 50.0),  # settled by the second payment
        (2, -60.0, 100.0, -61.0, 99.995),  # a cent may be open
        (3, -60.0, 100.0, -61.0, 50.0), (3, -60.0, 100.0, None, 50.0),  # a payment without a day settles nothing
        (4, -60.0, 0.0, -50.0, None),  # nothing due, so settled by its first day
        (5, -60.0, 100.0, None, None),
        (6, -60.0, 100.0, -70.0, 120.0), (6, -60.0, 100.0, -65.0, -40.0), (6, -60.0, 100.0, -40.0, 30.0),  # paid back in between
    ]
    got = {r.NUM_INSTALMENT_NUMBER: tuple(r)[6:] for r in ledger.ledger(payments(spark, rows + rows[::-1])).collect()}
    assert got == {
        1: (2, 100.0, -20.0, 10.0), 2: (1, 99.995, -61.0, 0.0), 3: (2, 100.0, None, None), 4: (0, 0.0, -50.0, 10.0),
        5: (0, 0.0, None, None), 6: (3, 110.0, -70.0, 0.0),
    }


def test_roll_rates_by_hand(spark):
    rows = [(1, -3, "0"), (1, -2, "1"), (1, -1, "1"), (1, -1, "1")]  # 0 to 1, 1 to 1
    rows += [(2, -9, "0"), (2, -7, "0"), (2, -6, "C")]  # a gap, then 0 to C
    rows += [(3, -4, "0"), (3, -3, "1"), (3, -3, "2"), (3, -2, "0")]  # month -3 is unclear
    table = spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    got = sorted(tuple(r) for r in arrears.roll_rates(table).collect())
    assert got == [("0", "1", 1, 0.5), ("0", "C", 1, 0.5), ("1", "1", 1, 1.0)]


@pytest.mark.parametrize("job, sql", [(ledger.instalment_ledger, ledger.LEDGER_SQL), (arrears.arrears_roll_rates, arrears.ROLL_RATES_SQL)])
def test_histories_match_sql(spark, sf001, odd_dir, job, sql):
    for folder in (sf001, odd_dir):
        assert_same(job(spark, folder), folder, sql)


def plain_index(old, new):
    """The index of two lists of values, of which None is missing."""
    numbers = sorted(x for x in old if x is not None)
    if any(isinstance(x, str) for x in [*old, *new]):
        place = lambda x: x
    else:
        edges = sorted({numbers[math.ceil(k * len(numbers) / 10) - 1] for k in range(1, 10)}) if numbers else []
        place = lambda x: None if x is None else int(np.searchsorted(edges, x, "left"))
    old, new = [place(x) for x in old], [place(x) for x in new]
    shares = [(max(old.count(b) / len(old), 1e-4), max(new.count(b) / len(new), 1e-4)) for b in {*old, *new}]
    return sum((p - q) * math.log(p / q) for p, q in shares)


def test_drift_equals_plain_counting(spark):
    rng = np.random.default_rng(3)

    def column(kind, n):
        values = {"smooth": rng.normal(size=n), "tied": rng.integers(0, 4, n), "constant": np.ones(n), "few": rng.normal(size=n).round(1)}[kind]
        return [None if kind != "smooth" and rng.random() < 0.2 else round(float(v), 6) for v in values]

    kinds = ["smooth", "tied", "constant", "few"]
    old, new = ({k: column(k, n) for k in kinds} | {"text": [["a", "B", "b", None][i] for i in rng.integers(0, 4, n)], "empty": [None] * n} for n in (237, 90))
    new["smooth"] = [v + 0.5 for v in new["smooth"]]
    names = [*kinds, "text", "empty"]
    rows = [(t, *values) for t, group in ((0, old), (None, new)) for values in zip(*(group[c] for c in names))]
    df = spark.createDataFrame(rows, "TARGET int, smooth double, tied double, constant double, few double, text string, empty double")
    df = df.withColumn("smooth", F.when(F.col("smooth") > 9, F.lit(math.inf)).otherwise(F.col("smooth")))
    got = {r.FEATURE: r.PSI for r in drift.stability_index(df, names).collect()}
    assert got.keys() == set(names) and got["empty"] == 0
    for c in names:
        assert math.isclose(got[c], plain_index(old[c], [round(v, 6) if isinstance(v, float) else v for v in new[c]]), abs_tol=1e-12)
    assert {r.PSI for r in drift.stability_index(df.where("TARGET is null"), names).collect()} == {None}


def test_drift_of_every_feature(spark, sf001):
    rows = drift.feature_drift(spark, sf001).collect()
    names = [r.FEATURE for r in rows]
    assert len(set(names)) == len(names) > 100 and {"ORGANIZATION_TYPE", "EXT_SOURCE_3", "INSTAL_DPD_MEAN"} <= set(names)
    assert all(r.PSI >= 0 for r in rows)
