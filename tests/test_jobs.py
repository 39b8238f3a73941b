"""Job-level checks: neighbours, streams, matrices, models and blends."""

import datetime as dt
import math
import os
import tempfile
import tracemalloc
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.models.crossfit import cross_fit
from riskloom.models.prepare import fit_preparation, fit_preparations
from riskloom.operators.neighbors import Nearest, halved, knn_join
from riskloom.plans import matrix as mx
from riskloom.plans import modelling
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming import payments


def brute_knn(q, r, cols, k, group=None):
    out = []
    r = r.sort_values("id")
    for _, row in q.iterrows():
        cand = r if group is None else r[r[group] != row[group]]
        d = np.sqrt(sum((row[c] - cand[c].to_numpy()) ** 2 for c in cols))
        order = np.lexsort((cand["id"].to_numpy(), d))[:k]
        out += [(int(row["id"]), int(cand["id"].iloc[j]), i + 1) for i, j in enumerate(order)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1_000, 5_000), (3, 7)])
def test_knn_join_equals_brute_force(spark, blocks):
    rng = np.random.default_rng(1)
    pts = rng.integers(0, 4, size=(60, 2)).astype(float)  # small grid: many exact distance ties
    pdf = pd.DataFrame({"id": range(60), "a": pts[:, 0], "b": pts[:, 1], "g": np.arange(60) % 3})
    df = spark.createDataFrame(pdf)
    q, r = df.where("id < 15"), df.where("id >= 15")
    got = knn_join(q, r, ["a", "b"], 8, "id", "id", query_block_rows=blocks[0], ref_block_rows=blocks[1])
    got = sorted((x["QUERY_ID"], x["NEIGHBOUR_ID"], x["NEIGHBOUR_RANK"]) for x in got.collect())
    assert got == brute_knn(pdf[pdf.id < 15], pdf[pdf.id >= 15], ["a", "b"], 8)
    excl = knn_join(df, df, ["a", "b"], 5, "id", "id", group="g", query_block_rows=blocks[0], ref_block_rows=blocks[1])
    excl = sorted((x["QUERY_ID"], x["NEIGHBOUR_ID"], x["NEIGHBOUR_RANK"]) for x in excl.collect())
    assert excl == brute_knn(pdf, pdf, ["a", "b"], 5, group="g")


def test_neighbour_search_shuffles_no_candidates(spark):
    pdf = pd.DataFrame({"id": range(40), "a": np.arange(40) % 7.0, "p": np.arange(40) % 2, "q": np.arange(40) % 3, "y": np.arange(40) % 5})
    df = spark.createDataFrame(pdf)
    found = knn_join(df, df, ["a"], 4, "id", "id", query_block_rows=9, ref_block_rows=6, value="y", buckets=["p", "q"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("MapInArrow")]  # the search is the last step
    rows = found.collect()
    assert all(r.VALUE == r.NEIGHBOUR_ID % 5 for r in rows)
    want = [x for i in range(40) for x in brute_knn(pdf[pdf.id == i], pdf[(pdf.p == i % 2) | (pdf.q == i % 3)], ["a"], 4)]
    assert sorted((r.QUERY_ID, r.NEIGHBOUR_ID, r.NEIGHBOUR_RANK) for r in rows) == want


def test_neighbour_search_shuffles_no_references(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(40)], "id long, a double")
    plan = knn_join(df, df, ["a"], 4, "id", "id", query_block_rows=9)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Scan")]  # from the stored references to the search


def test_nearest_takes_references_in_any_order():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, size=(400, 2)).astype(float)  # small grid: many exact distance ties
    ids, groups, order = np.arange(400), np.zeros((400, 1)), rng.permutation(400)
    for rows in halved(x, ids, 30):
        search = Nearest(ids[rows], groups[rows] + 1, x[rows], 8)
        for part in np.array_split(order, 9):
            part = part[search.in_reach(x[part])]
            search.add(ids[part], groups[part], np.zeros(len(part)), x[part])
        of, _, found, _, rank = search.settle()
        for i, query in enumerate(search.ids):
            distance = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
            assert found[of == i].tolist() == np.lexsort((ids, distance))[:8].tolist()


def _instalment_rows():
    # Made-up instalment records: repeats, an unpaid row, and a row recorded weeks late.
    t0 = dt.datetime(2018, 3, 1, 12, tzinfo=dt.timezone.utc)
    day = dt.timedelta(days=1)
    rows = [
        (1, 10, 1.0, 1, -30.0, -25.0, 100.0, 100.0, t0),
        (1, 10, 1.0, 2, -20.0, -22.0, 100.0, 90.0, t0 + day),
        (2, 20, 1.0, 1, -10.0, None, 50.0, None, t0 + day),
        (2, 20, 1.0, 2, -5.0, 3.0, 50.0, 50.0, t0 + 40 * day),
        (3, 30, 2.0, 1, -8.0, -9.0, 10.0, 10.0, t0 + 2 * day),
    ]
    arrivals = [
        [rows[0], rows[1]],
        [rows[1], rows[3]],  # rows[1] re-sent
        [rows[2], rows[4], rows[0]],  # rows[2] arrives ~39 days late; rows[0] re-sent
    ]
    return rows, arrivals


def _write_arrivals(spark, arrivals):
    root = tempfile.mkdtemp(prefix="arrivals-")
    schema = SCHEMAS["installments_payments"]
    for i, part in enumerate(arrivals):
        tmp = os.path.join(root, "staging", str(i))
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.makedirs(os.path.join(root, "in"), exist_ok=True)
                target = os.path.join(root, "in", f"{i:03d}.parquet")
                os.replace(os.path.join(tmp, name), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return root


def test_streams_equal_one_batch_pass(spark):
    rows, arrivals = _instalment_rows()
    root = _write_arrivals(spark, arrivals)
    payments.run_lateness(spark, f"{root}/in", f"{root}/late", f"{root}/ck1", files_per_batch=1)
    payments.run_daily_totals(spark, f"{root}/in", f"{root}/daily", f"{root}/ck2", files_per_batch=1)
    whole = spark.createDataFrame(rows, SCHEMAS["installments_payments"])
    got = sorted(map(tuple, payments.lateness_table(spark, f"{root}/late").collect()))
    exp = sorted(map(tuple, payments.lateness_batch(whole).collect()))
    assert got == exp
    assert {r[0]: r[1] for r in got} == {10: 2, 20: 2, 30: 1}
    got_d = sorted(map(tuple, payments.daily_totals_table(spark, f"{root}/daily").collect()))
    exp_d = sorted(map(tuple, payments.daily_totals_batch(whole).collect()))
    assert got_d == exp_d


def test_stored_records_as_a_stream_lose_no_late_row(spark, odd_dir):
    from riskloom.sources.tables import read_table

    whole = read_table(spark, odd_dir, "installments_payments")
    got = payments.instalment_lateness_stream(spark, odd_dir)
    assert got.agg(F.sum("ROWS")).first()[0] == whole.distinct().count()
    assert got.count() == whole.select("SK_ID_CURR").distinct().count()


def test_every_value_of_a_wide_column_gets_an_indicator_and_a_code(spark):
    from riskloom.operators import encode

    df = spark.createDataFrame([(i, f"v{i % 300:03d}") for i in range(600)] + [(600, None)], "id long, kind string")
    wide, names = encode.one_hot(df, ["kind"])
    assert len(names) == 301
    assert wide.select(*[F.sum(n) for n in names[:300]]).first() == (2,) * 300
    coded = encode.apply_label_codes(df, encode.label_codes(df, ["kind"]), ["kind"])
    assert coded.columns == ["id", "kind"]
    assert {r.id: r.kind for r in coded.collect()} == {i: i % 300 + 1 for i in range(600)} | {600: 0}


def test_auc_table_has_mean_and_deviation(spark):
    from types import SimpleNamespace

    from riskloom.plans.modelling import auc_table

    fit = SimpleNamespace(fold_auc=spark.createDataFrame([(0, 0.6), (1, 0.8)], "FOLD int, AUC double"), pooled_auc=0.65)
    rows = {r.FOLD: round(r.AUC, 9) for r in auc_table(spark, fit).collect()}
    assert rows == {"0": 0.6, "1": 0.8, "mean": 0.7, "std": 0.1, "pooled": 0.65}


def test_matrix_widths(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    tables = mx.load_tables(spark, d, mx.BASIC_TABLES)
    raw = len(tables["application"].columns)
    basic = mx.basic_matrix(tables)
    advanced = mx.advanced_matrix(tables)
    assert len(basic.columns) - raw == 168
    assert len(advanced.columns) - raw == 305
    n = tables["application"].count()
    assert basic.count() == n and advanced.count() == n


def test_preparation_fits_exact_medians_and_scales(spark):
    rows = [(1.0, None), (2.0, 5.0), (3.0, 7.0), (10.0, float("inf"))]
    df = spark.createDataFrame(rows, "A double, B double").withColumn("EMPTY", F.lit(None).cast("double"))
    prep = fit_preparation(df, ["A", "B", "EMPTY"], "median_standard")
    assert prep.fills == {"A": 2.5, "B": 6.0} and prep.features == ["A", "B"]
    assert prep.scales["A"] == pytest.approx((4.0, np.std([1, 2, 3, 10])))
    assert prep.scales["B"] == pytest.approx((6.0, np.std([6, 5, 7, 6])))
    ranged = fit_preparation(df, ["A", "B"], "mean_minmax")
    assert ranged.fills == {"A": 4.0, "B": 6.0} and ranged.scales == {"A": (1.0, 10.0), "B": (5.0, 7.0)}


def test_preparations_of_all_folds_equal_those_of_each(spark):
    rng = np.random.default_rng(4)
    rows = [(i % 3, float(rng.integers(0, 9)), None if rng.random() < 0.3 else float(rng.normal()), 1.0 if i % 3 == 1 else None)
            for i in range(200)]
    df = spark.createDataFrame(rows, "FOLD int, A double, B double, ONE_FOLD double").cache()
    names = ["A", "B", "ONE_FOLD"]
    for mode in ("median", "median_standard", "mean_minmax"):
        for f, prep in fit_preparations(df, names, mode, [0, 1, 2]).items():
            alone = fit_preparation(df.where(F.col("FOLD") != f), names, mode)
            assert prep.features == alone.features == (names[:2] if f == 1 else names)
            assert prep.fills == (pytest.approx(alone.fills) if mode == "mean_minmax" else alone.fills)
            assert {c: pytest.approx(v) for c, v in alone.scales.items()} == prep.scales


def _planted(spark, n=600, seed=7):
    rng = np.random.default_rng(seed)
    signal = rng.normal(size=n)
    noise = rng.normal(size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-2.5 * signal))).astype(int)
    rows = [
        (i, int(y[i]) if i % 5 else None, float(signal[i]), float(noise[i])) for i in range(n)
    ]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, SIGNAL double, NOISE double")


def test_both_models_of_the_round_budget_are_fitted_at_once(spark, monkeypatch):
    both = Barrier(2, timeout=30)

    def fit(matrix, learner, folds):
        both.wait()
        return SimpleNamespace(curves={0: [(1, 0.6), (2, 0.5)]} if learner.preset.depth == 6 else {0: [(1, 0.7)]})

    matrix = spark.createDataFrame([(1, 0), (2, 1)], "SK_ID_CURR long, TARGET int")
    monkeypatch.setattr(modelling, "_compact", lambda *_: matrix)
    monkeypatch.setattr(modelling, "cross_fit", fit)
    found = [tuple(r) for r in modelling.boosted_trees_round_budget(spark, "").collect()]
    assert found == [("leafwise", 0, 1, 0.7, 0.7), ("depthwise", 0, 1, 0.6, 0.6), ("depthwise", 0, 2, 0.5, 0.6)]
