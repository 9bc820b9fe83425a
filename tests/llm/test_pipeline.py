"""The whole preparation: each stage works on what the one before has kept."""

import corpus_pipeline
from tests.llm.rows import documents, empty_documents, odd_documents, save_tables


def test_stages_keep_the_columns_and_take_effect(spark, tmp_path):
    words = [f"w{i * i % 883}" for i in range(700)]
    more = [(2000 + i, " ".join(words[:600] + [f"new{i}"] + words[600:]), "a") for i in range(5)]
    docs = odd_documents(spark).unionByName(documents(spark, more))
    labels = spark.createDataFrame([(50, 1), (60, 1), (18, 0)], "doc_id long, quality int")
    data = save_tables(tmp_path, documents=docs, labels=labels)
    rows = spark.read.parquet(f"{data}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, rows, data)
        assert name == "encode" or out.columns == docs.columns
        out.write.parquet(f"{data}/{name}")
        rows = spark.read.parquet(f"{data}/{name}")
        counts[name] = rows.count()
    assert counts["quality"] > counts["exact_dedup"] > counts["near_dedup"] > 0
    assert counts["encode"] == counts["mix"]
    assert sorted(map(str, corpus_pipeline.run(spark, data).collect())) == sorted(map(str, rows.collect()))


def test_empty_documents(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert corpus_pipeline.run(spark, save_tables(tmp_path, documents=empty_documents(spark), labels=labels)).count() == 0
