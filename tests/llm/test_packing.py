from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.packing import best_fit, packed, packing_plan
from tidewater.llm.tokens import text_ids, token_pieces


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizers_library(tokenizer_path):
    reference = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as f:
        described = f.read()
    for text in ["", " ", "a  b", " \n a\t\n\n b ", "I'm it's 'll", "日本語 x y", "é ½ ²x", "<|endoftext|>", "a  <|endoftext|>  b<|endoftext|>\n<|endoftext", "a\x1cb c", "\U0001f600" * 9, "x" * 5000, *(f"a{blank * 1_000_000}b" for blank in " \n\t")]:
        assert np.frombuffer(text_ids(text, described), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text[:99])


def test_pieces_join_to_the_whole_text(spark, tokenizer_path):
    rows = [(1, "one two three four five six seven " * 20), (2, None), (3, ""), (3, "short"), (None, "no id"), (4, "word " * 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash")).withColumn("length", F.lit(1))
    decoder, parts = Tokenizer.from_file(tokenizer_path), defaultdict(list)
    for r in sorted(token_pieces(df, tokenizer_path, length=10).collect(), key=lambda r: r.piece):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        key = (r.id, r.id == 3 and len(ids) == 1)
        assert r.length == len(ids) <= 10 and r.start == sum(map(len, parts[key])) and (r.length == 10 or r.piece == 0)
        parts[key].append(ids)
    for i, text in rows:
        ids = sum(parts[i, i == 3 and not text], [])
        assert ids[-1] == 0 and decoder.decode(ids[:-1], skip_special_tokens=False) == (text or "")


@pytest.mark.parametrize("most", [1, 3, 50, 4000])
def test_plan_needs_no_more_sequences_than_best_fit(most):
    counts = np.zeros(65, np.int64)
    counts[1:] = np.random.default_rng(most).integers(0, most + 1, 64)
    plan = packing_plan(counts, 64)
    assert plan.sequences <= sum(times for _, times in best_fit(counts, 64)) * 1.005 + 1


def test_sequences_are_gapless(spark):
    rng = np.random.default_rng(2)
    rows = [(int(k), int(n)) for k, n in enumerate(rng.choice([1, 5, 20, 33, 64], 3000, p=[0.1, 0.4, 0.3, 0.1, 0.1]))]
    df = spark.createDataFrame(rows, "id long, length long").repartition(7)
    out, content = packed(df, 64).collect(), defaultdict(list)
    assert sorted((r.id, r.length) for r in out) == rows
    for r in out:
        content[r.sequence_id].append((r.offset, r.length))
    for places in content.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist() and sum(places[-1]) <= 64
    assert len(content) <= -(-sum(n for _, n in rows) // 64) * 1.05


def test_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed(token_pieces(docs, tokenizer_path).drop("ids")).count() == 0
