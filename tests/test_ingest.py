"""Raw tables on their way in: bad rows go to quarantine with their reason. All rows are made up for the test."""

from pyspark.sql import functions as F

from riskloom.plans import fitting
from riskloom.session import job_dir
from riskloom.sources import ingest
from riskloom.sources.tables import SCHEMAS


def test_csv_lines(spark, tmp_path):
    lines = ["MONTHS_BALANCE,SK_ID_BUREAU,STATUS", "-1,7,0", "-2,7,", "-3,,1", "soon,8,1", "-4,9", "-5,10,1,more", '-6,11,"X,Y"', "-1,7,0"]
    (tmp_path / "bureau_balance.csv").write_text("\n".join(lines) + "\n")
    assert ingest.ingest_table(spark, str(tmp_path), "bureau_balance", str(tmp_path / "out")) == (8, 4, 4)
    kept = spark.read.parquet(f"{tmp_path}/out/tables/bureau_balance")
    assert kept.schema == SCHEMAS["bureau_balance"]
    assert sorted(tuple(r) for r in kept.select("SK_ID_BUREAU", "MONTHS_BALANCE", F.coalesce("STATUS", F.lit("-"))).collect()) == [
        (7, -2, "-"), (7, -1, "0"), (7, -1, "0"), (11, -6, "X,Y")
    ]
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine/bureau_balance").collect()
    assert {(r._REASON, r._LINE) for r in bad} == {("missing SK_ID_BUREAU", None), ("unreadable MONTHS_BALANCE", None), ("broken line", "-4,9"), ("broken line", "-5,10,1,more")}


def test_repeated_and_missing_keys(spark, tmp_path):
    names = SCHEMAS["bureau"].names
    rows = [(1, 10), (1, 11), (2, 11), (None, 12), (3, None), (3, 13)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, SK_ID_BUREAU long")
    other = [F.lit(float("nan") if f.dataType.simpleString() == "double" else None).cast(f.dataType).alias(f.name) for f in SCHEMAS["bureau"] if f.name not in df.columns]
    df.select("*", *other).select(*names).write.parquet(str(tmp_path / "bureau.parquet"))
    out = job_dir(spark, "test_ingest")
    assert ingest.ingest_table(spark, str(tmp_path), "bureau", out) == (6, 2, 4)
    kept = spark.read.parquet(f"{out}/tables/bureau").collect()
    assert sorted(r.SK_ID_BUREAU for r in kept) == [10, 13] and {r.AMT_CREDIT_SUM for r in kept} == {None}
    bad = spark.read.parquet(f"{out}/quarantine/bureau").collect()
    assert sorted(r._REASON for r in bad) == ["missing SK_ID_BUREAU", "missing SK_ID_CURR", "repeated SK_ID_BUREAU", "repeated SK_ID_BUREAU"]


def test_every_text_column_becomes_indicators(spark, odd_dir):
    got = fitting.one_hot(spark, odd_dir)
    app = spark.read.parquet(f"{odd_dir}/application.parquet")
    assert "string" not in dict(got.dtypes).values() and got.count() == app.count()
    texts = [c for c, kind in app.dtypes if kind == "string"]
    for c in texts:
        own = [n for n in got.columns if n.startswith(f"{c}_") and n not in app.columns and not any(n.startswith(f"{o}_") for o in texts if len(o) > len(c))]
        assert got.select(sum(F.col(f"`{n}`") for n in own).alias("n")).distinct().collect() == [(1,)]
    nulls = app.where("OCCUPATION_TYPE is null").count()
    assert got.agg(F.sum("OCCUPATION_TYPE_nan")).head()[0] == nulls
