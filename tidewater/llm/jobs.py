"""Corpus jobs over the tables of a data folder: each takes (spark, data_dir) and returns a DataFrame.

The jobs choose production parameters, the rows that models learn from and the
columns of the result; the operators beside this module do the work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, licenses, quality, toxicity
from tidewater.llm.decontamination import contamination
from tidewater.llm.exact_duplicates import exact_duplicates
from tidewater.llm.html_text import main_text_of
from tidewater.llm.near_duplicates import Likeness, near_duplicates
from tidewater.llm.packing import packed
from tidewater.llm.samples import id_bucket
from tidewater.llm.sharding import sharded
from tidewater.llm.tokens import token_pieces
from tidewater.llm.url_rules import RULE_SCHEMA, judged
from tidewater.sources.tables import read_table

#: Pages to crawl and to leave out: verdict, host and beginning of the path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents, chosen by identifier, is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, chosen by identifier, is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_bucket("doc_id", 5) == 0
    weights = toxicity.train(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), weights).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents, chosen by identifier, is held out from training.

    Documents count as good from a score of 0.3, since losing a good one costs more than keeping a poor one.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = id_bucket("doc_id", 5) == 0
    weights = quality.train(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), weights).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", licenses.licenses_of(F.col("text"), licenses.build_index(docs)).alias("found")).select("doc_id", "found.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy to keep among the documents with the same text but for white space."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    like = Likeness(words=3, percent=85, bands=48, rows=8)
    found = near_duplicates(read_table(spark, data_dir, "documents"), like)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the documents with nearly equal bytes, copies of a text kept together."""
    return sharded(read_table(spark, data_dir, "documents"), shards=8).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def byte_level_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences_of(docs: DataFrame) -> DataFrame:
    """Place of every piece of ``docs`` in training sequences of 2048 tokens."""
    pieces = token_pieces(docs, byte_level_tokenizer(), 2048)
    digests = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(digests, 2048, order_col="doc_id")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return sequences_of(read_table(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every document's words that stand in passages of 13 words from the benchmark."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=13)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text_of(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl's URL rules allow each web page; pages that no rule fits are allowed."""
    return judged(read_table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, RULE_SCHEMA)).withColumnRenamed("id", "page_id")
