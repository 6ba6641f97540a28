from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_copies_go_when_the_table_is_split_anew(spark, tmp_path, stage):
    """A cluster that gains or loses executors splits a table differently at its next read."""
    texts = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(20)]
    rows = [(k % 7, text) for k, text in enumerate(texts * 3)]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(path)
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        kept = stage(spark, spark.read.parquet(path), str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert kept.columns == ["doc_id", "text"]
        assert sorted(r.text for r in kept.collect()) == sorted(texts)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_documents_that_are_not_in_files(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one  text"), (None, "other"), (None, "other")], "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == ["one  text", "other"]
