import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import packing
from riskloom.llm.words import held_out


def made_up_rows():
    # Texts made up for the test, long enough that one changed word moves few bits.
    rng = np.random.default_rng(11)
    texts = [" ".join("w" + "".join(rng.choice(list("aeiou"), 6)) for _ in range(400)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(20, texts[0]), (21, " ".join(texts[1].split()[:-1]) + " other"), (5, texts[5]), (22, None), (23, "12 34"), (24, texts[2] + " mail me@example.com")]
    return rows


def test_each_stage_takes_effect(spark, documents, tmp_path):
    rows = made_up_rows()
    documents([(*r, "en", "x", i) for i, r in enumerate(rows)], ", spans string, `a.b` int").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = sorted(r.doc_id for r in docs.collect())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "spans", "a.b"]
    assert left["language"] == sorted([*range(12), 5, 20, 21, 24])
    assert left["exact_copies"] == [*range(12), 21, 24]
    assert left["near_copies"] == left["personal_data"] == [*range(12)]
    assert all(r.spans == "x" and r.lang == "en" and r.n_chars == len(r.text) for r in docs.collect())


def test_documents_stay_where_no_language_is_known(spark, documents):
    # Texts made up for the test.
    texts = ["the old town", "die alte stadt", "ἀρχή λόγος", None, "12 34", ""]
    unlabelled = documents([(i, t) for i, t in enumerate(texts)]).withColumn("lang", F.lit(None).cast("string"))
    rows = corpus_pipeline.identified(spark, unlabelled, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in rows) == [(i, t, None) for i, t in enumerate(texts[:3])]
    only_held_out = documents([(i, "the old town") for i in range(40)]).withColumn("lang", F.when(held_out(), "en"))
    assert sorted(r.doc_id for r in corpus_pipeline.identified(spark, only_held_out, "").collect()) == [*range(40)]


def test_whole_run_packs_every_kept_document(spark, documents, tmp_path):
    documents(made_up_rows()).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows if r.piece == 0) == [*range(12)]
    assert sum(len(r.ids) for r in rows) == 4 * sum(r.length for r in rows)
    assert max(r.offset + r.length for r in rows) <= packing.SEQUENCE_TOKENS


def test_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
