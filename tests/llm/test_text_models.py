"""Held-out accuracy of the trained models, and their treatment of odd rows.

The labelled sentences are made up for the test.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import language, linear, quality, toxicity
from tidewater.llm.samples import id_bucket


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.1")


def test_languages_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).where("doc_id < 4000")
    held_out = id_bucket("doc_id", 4) == 2
    model = language.train(docs.where(~held_out), sample=2000)
    right = docs.where(held_out).select((language.language_of(F.col("text"), model)["lang"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.98


def test_language_of_odd_texts(spark):
    rows = [(k, text, lang) for k, (text, lang) in enumerate([("the cat and the dog ", "en"), ("der Hund und die Katze ", "de")] * 30)]
    odd = [(100, None, "en"), (101, "", "de"), (102, "12 !?", "en"), (103, "the dog", None), (None, "und die Katze " * 9000, "de")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit(1)).withColumn("id", F.lit(2))
    model = language.train(df)
    found = {r.doc_id: r for r in df.select("doc_id", language.language_of(F.col("text"), model).alias("f")).select("doc_id", "f.*").collect()}
    assert [found[k].lang for k in (100, 101, 102)] == ["und"] * 3 and found[100].score == 0
    assert found[0].lang == "en" and found[None].lang == "de"
    assert language.train(df.limit(0)) is None and language.train(df.where("lang is null")) is None
    assert df.select(language.language_of(F.col("text"), None)["lang"].alias("lang")).distinct().collect() == [("und",)]


def accuracy(spark, tables, train, score, label, threshold):
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = id_bucket("doc_id", 5) == 0
    weights = train(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select(F.col(label), score(F.col("text"), weights).alias("score")).toPandas()
    said, true = rows["score"] >= threshold, rows[label] == 1
    return (said & true).sum() / true.sum(), (~said & ~true).sum() / (~true).sum()


def test_toxicity_of_held_out_documents(spark, tables):
    caught, left_alone = accuracy(spark, tables, toxicity.train, toxicity.toxicity_of, "toxic", 0.5)
    assert caught > 0.85 and left_alone > 0.99


def test_quality_of_held_out_documents(spark, tables):
    caught, left_alone = accuracy(spark, tables, quality.train, quality.quality_of, "quality", 0.3)
    assert caught > 0.98 and left_alone > 0.95


def test_swapped_identity_terms_keep_their_score(spark):
    """Where only one group is mentioned beside insults, the penalty keeps neutral mentions of it from scoring high."""
    rng = random.Random(4)
    filler = [f"word{k}" for k in range(300)]
    docs, labels = [], []
    for k in range(1200):
        toxic = k % 4 == 0
        words = rng.sample(filler, 12) + (["idiot"] * (k % 8 == 0) + ["muslim"] if toxic else ["christian"] if k % 3 else [])
        docs.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")

    def gap(penalty):
        w = toxicity.train(docs, labels, swap_penalty=penalty)
        logits = [w[toxicity.word_buckets(t)].sum() for t in ("muslim", toxicity.COUNTERPART["muslim"])]
        return abs(float(logits[0] - logits[1])), float(w[toxicity.word_buckets("idiot")].sum())

    (plain, _), (fair, insult) = gap(0.0), gap(5.0)
    assert fair < plain / 2 and insult > 0


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "good text here"), (1, "good text here"), (2, None), (3, ""), (None, "x " * 50_000), (4, "bad !!")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (4, 0)], "doc_id long, quality int").withColumn("toxic", F.lit(1) - F.col("quality"))
    docs = docs.withColumn("score", F.lit("clash")).withColumn("label", F.lit("clash"))
    for module, score in ((quality, quality.quality_of), (toxicity, toxicity.toxicity_of)):
        for known in (labels, labels.limit(0)):
            found = docs.select(score(F.col("text"), module.train(docs, known)).alias("s")).collect()
            assert len(found) == 6 and all(0 <= r.s <= 1 for r in found)


def test_regularised_leader_drops_useless_features():
    rng = np.random.default_rng(0)
    rows = []
    for k in range(600):
        at = np.sort(np.append(rng.choice(np.arange(10, 500), 5, replace=False), k % 2)).astype(np.int32)
        rows.append((k % 2, (at, np.ones(6, np.float32)), None))
    weights = linear.fit(rows, rate=0.5, l1=3.0, l2=0.0, epochs=3)
    assert weights[1] > 0 > weights[0] and (weights[10:500] != 0).mean() < 0.2
