from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import functions as F

from tidewater.llm.exact_duplicates import exact_duplicates


def expected(rows):
    groups = {}
    for i, text in rows:
        text = text or ""
        key = re.sub(r"[\x20\x09-\x0D]", "", text)
        groups.setdefault(key, []).append((-len(text), i is not None, i or 0, i))
    out = []
    for i, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        out.append((i, min(groups[key])[3], len(groups[key]), hashlib.sha256(key.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(df, **options):
    return sorted(map(tuple, exact_duplicates(df, **options).select("id", "keep_id", "group_size", "digest").collect()), key=repr)


def test_odd_rows(spark):
    rows = [(3, "a b"), (2, "ab"), (9, "a\n  b"), (4, None), (5, ""), (6, " \t"), (7, "é "), (8, "é"), (8, "é"), (None, "ab"), (1, "x" * 300_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash")).withColumn("run", F.lit(0))
    assert found(df.repartition(5)) == expected(rows)


def test_runs_merge_over_several_rounds(spark):
    rows = [(k, "same text" if k % 3 else f"text {k % 40}") for k in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(30)
    assert found(df, fan_in=2) == found(df, fan_in=64) == expected(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sample_table(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    assert found(df) == expected([tuple(r) for r in df.select("doc_id", "text").collect()])
