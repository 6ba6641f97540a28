"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import near_duplicates as near
from tidewater.llm.caches import WordMemo


def all_pairs_components(rows, words: int, percent: int) -> list[tuple]:
    """(id, set size, smallest reachable id) by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        w = near.spaced_words(text or "")
        n = min(words, len(w)) or 1
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and 100 * shared >= percent * (len(a) + len(sets[j]) - shared) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min(least.get(g, i), i)
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))


@pytest.fixture
def mutated_rows():
    """Texts made up for the test: chains of copies, each with a few words changed, beside unrelated texts."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(4000)]
    rows = []
    for chain in range(12):
        text = rng.choices(vocabulary, k=rng.choice([4, 30, 150, 400]))
        for _ in range(12):
            rows.append((len(rows), " ".join(text)))
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rng.shuffle(rows)
    return rows + [(9000, None), (9001, ""), (9002, " \n"), (9003, "One"), (9004, "one"), (9005, "one two")]


@pytest.mark.parametrize("like", [near.Likeness(3, 85, 48, 8), near.Likeness()])
def test_matches_all_pairs(spark, mutated_rows, like):
    df = spark.createDataFrame(mutated_rows, "doc_id long, text string").withColumn("id", F.lit("clash")).withColumn("node", F.lit(1)).repartition(3)
    found = sorted(map(tuple, near.near_duplicates(df, like).select("id", "n_shingles", "component_id").collect()))
    assert found == all_pairs_components(mutated_rows, like.words, like.percent)


def test_blocks_find_the_same_groups(spark, mutated_rows, monkeypatch):
    df = spark.createDataFrame(mutated_rows, "doc_id long, text string")
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 2000)
    found = sorted(map(tuple, near.near_duplicates(df).select("id", "n_shingles", "component_id").collect()))
    assert found == all_pairs_components(mutated_rows, 5, 80)


def test_sample_tables(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in df.select("doc_id", "text").collect()]
    found = sorted(map(tuple, near.near_duplicates(df).select("id", "n_shingles", "component_id").collect()))
    assert found == all_pairs_components(rows, 5, 80)


def test_repeated_and_null_identifiers(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(5, text), (5, text), (5, "something else entirely here now"), (None, text), (7, text + " end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = near.near_duplicates(df).select("id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(5, 36, None), (5, 36, None), (5, 1, 5), (None, 36, None), (7, 37, None)], key=repr)


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_at_the_default_threshold_share_a_band():
    like = near.Likeness()
    assert (1 - (like.percent / 100) ** like.rows) ** like.bands < 1e-6


def test_sketches_estimate_high_similarities():
    rng = np.random.default_rng(1)
    for similarity in (0.8, 0.9, 0.97):
        shared = rng.integers(0, 2**63, 4000, dtype=np.uint64)
        own = round(4000 * (1 - similarity) / similarity / 2)
        sets = [np.unique(np.concatenate([shared, rng.integers(0, 2**63, own, dtype=np.uint64)])) for _ in range(2)]
        a, b = near.odd_sketches(near.signatures(sets, 512))
        assert abs(int(np.bitwise_count(a ^ b).sum()) - near.differing_bits(similarity, 512)) < 60


def test_short_text_is_one_shingle():
    hashes = WordMemo(near.xxhash.xxh3_64_intdigest)
    assert len(near.shingles("a b", 3, hashes)) == 1 and len(near.shingles(None, 3, hashes)) == 0
