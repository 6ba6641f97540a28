"""Word counts and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.tokens import space_tokens
from tidewater.operators.aggregates import top_k


def tokenize(df: DataFrame, col: str, keep_empty: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of ``col`` (single-space rule), with its 0-based position ``pos``."""
    return df.select(*keep, F.posexplode(space_tokens(col, keep_empty)).alias("pos", "word"))


def word_count(df: DataFrame, col: str, keep_empty: bool = True) -> DataFrame:
    """Occurrences ``n`` of every word of ``col`` under the single-space rule."""
    words = df.select(F.explode(space_tokens(col, keep_empty)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def document_word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences ``n`` of every non-empty word of prose split at spaces and line breaks.

    Pieces are exploded first and empty ones dropped by a plain filter, which
    stays inside whole-stage code generation.
    """
    words = df.select(F.explode(F.split(F.col(col), "[ \r\n]", -1)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(df: DataFrame, col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` most frequent words with ``rank``, ties to the smaller word."""
    ranked = top_k(document_word_count(df, col), "n", "word", k)
    return ranked.select(F.col("rank").cast("int"), "word", "n")
