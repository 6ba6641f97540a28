"""Word splitting rules and the document top-words job."""

from __future__ import annotations

from conftest import duck, rows_of, same_rows

from tidewater.functions.tokens import space_tokens, text_words
from tidewater.operators.text import word_count
from tidewater.plans.documents import top_document_words
from tidewater.plans.documents_sql import TOP_WORDS_SQL


def test_space_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("a\tb",), (None,)], "v string")
    got = [r.w for r in df.select(space_tokens("v").alias("w")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], []]


def test_text_words_split_lines(spark):
    df = spark.createDataFrame([("The the,\r\nthe  x",), (None,)], "t string")
    got = [r.w for r in df.select(text_words("t").alias("w")).collect()]
    assert got == [["The", "the,", "the", "x"], []]


def test_word_count_sums_to_word_total(spark):
    df = spark.createDataFrame([("a b a",), ("",), (" b",)], "v string")
    got = {r.word: r.n for r in word_count(df, "v").collect()}
    assert got == {"a": 2, "b": 2, "": 2}


def test_top_words_matches_reference_sql(spark, sf_dir):
    assert same_rows(rows_of(top_document_words(spark, sf_dir)), duck(TOP_WORDS_SQL, sf_dir, ["documents"]))
