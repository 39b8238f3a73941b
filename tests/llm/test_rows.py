from riskloom.llm.rows import named_rows


def test_names_do_not_depend_on_how_a_table_is_dealt(spark, documents, tmp_path):
    rows = [(i % 50, "text %d" % i) for i in range(2000)] + [(None, None)] * 3
    documents([(*r, "en", "x") for r in rows], ", row string").repartition(3).write.parquet(str(tmp_path / "documents"))

    def named(split):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        found = named_rows(spark.read.parquet(str(tmp_path / "documents")))
        return found.rdd.getNumPartitions(), {r.row: (r.doc_id, r.text, r.doc.row) for r in found.collect()}

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        (many, first), (few, second) = named("2000b"), named("128m")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert many > few
    assert first == second and len(first) == len(rows)
