"""Exact duplicates by merging sorted runs of text digests in a tree.

Every partition of the corpus is a run of digests.  In each round, groups of
neighbouring runs exchange their rows so that all copies of a digest within a
group meet, are merged in digest order and leave one row: the best document so
far and the number of copies.  A digest that a third of the corpus shares thus
shrinks by the fan-in in every round and never gathers in one task.  What was
decided returns by way of the runs, so the documents join on (digest, run).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def digest_of(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes without ASCII white space; a null text counts as empty."""

    @F.pandas_udf("string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([hashlib.sha256(t.encode().translate(None, WHITE_SPACE)).hexdigest() for t in texts], dtype=object)

    return digest(F.coalesce(text, F.lit("")))


def merge_runs(runs: DataFrame, run: Column) -> DataFrame:
    """One row for each digest and ``run``: the best document of the merged runs, and their copies."""
    return runs.groupBy("digest", run.alias("run")).agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 8) -> DataFrame:
    """Group the documents whose texts are equal but for white space; returns one row for every input row.

    Columns: ``id``; ``keep_id``, the document of the group with the most code
    points, then the smallest identifier (null before all others); ``group_size``;
    ``digest``.  Null texts count as empty ones and form a group with them.
    Rows that repeat an identifier are counted separately; the identifier may
    be a struct, which makes such rows distinct.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        digest_of(text).alias("digest"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("length"),
        F.spark_partition_id().alias("run"),
    ).checkpoint()
    first = merge_runs(rows.select("digest", "run", F.struct((-F.col("length")).alias("shorter"), "id").alias("best"), F.lit(1).alias("copies")), F.col("run"))
    merged, runs = first, rows.rdd.getNumPartitions()
    while runs > 1:
        merged, runs = merge_runs(merged, F.floor(F.col("run") / fan_in)), -(-runs // fan_in)
    groups = merged.select("digest", F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"))
    by_run = first.select("digest", "run").join(groups, "digest")
    return rows.join(by_run, ["digest", "run"]).select("id", "keep_id", "group_size", "digest")
