from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from tidewater.llm import decontamination
from tidewater.llm.decontamination import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    out = []
    for i, text in docs:
        w, hit, of = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(window, len(p))
            runs = {tuple(p[k : k + n]) for k in range(len(p) - n + 1)} if p else ()
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in runs:
                    hit.update(range(at, at + n))
                    of.add(str(item))
        out.append((i, len(w), len(hit), sorted(of), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


def found(docs, items, window=13):
    return sorted((tuple(r) for r in contamination(docs, items, window).select("id", "n_words", "n_hit", "items", "contaminated").collect()), key=repr)


def test_matches_a_plain_search(spark):
    items = [(10, "The quick Brown fox jumps over it"), (9, "brown fox"), (8, None), (7, "..."), (6, "a a a a"), (6, "a a a a"), (5, "Ärger über")]
    docs = [
        (1, "so the QUICK brown-fox jumps"), (2, "a a a a a a b a"), (3, None), (4, ""), (5, "ärger über"), (6, "Ärger ÜBER Ärger über"),
        (7, "clean text"), (7, "clean text"), (7, "brown fox"), (None, "the quick brown fox"), (8, "x " * 5000 + "brown fox"), (9, "brown\x00fox\x7f"), (9, "!fox jumps over it, brown fox jumps over it!"),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("text_key", F.lit("clash")).withColumn("items", F.lit(1)).repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("length", F.lit(1))
    assert found(df, bench, 4) == expected(docs, items, 4)
    clean = without_contaminated(df, bench, 4)
    assert clean.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in clean.where("text is not null").collect()) == [(4, ""), (5, "ärger über"), (7, "clean text"), (7, "clean text"), (8, docs[-3][1])]


def test_crowded_anchor_filter_without_broadcast(spark, monkeypatch):
    items, docs = [(1, "one two three four five"), (2, "six")], [(1, "one two three four"), (2, "six one two"), (3, "clean"), (4, "seven eight nine ten " * 9)]
    monkeypatch.setattr(decontamination, "ANCHOR_BITS", 2)
    df, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert found(df, bench, 3) == expected(docs, items, 3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert found(docs, none) == [(1, 2, 0, [], False)]
    assert found(docs.limit(0), none) == []


def test_sample_tables(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    items = spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet"))
    rows = [[tuple(r) for r in df.collect()] for df in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    assert found(docs, items) == expected(*rows, 13)
