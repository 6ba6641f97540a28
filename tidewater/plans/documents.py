"""Jobs over the ``documents`` prose table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.text import top_words
from tidewater.sources.tables import read_table


def top_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words over all documents (rank, word, n)."""
    return top_words(read_table(spark, data_dir, "documents").select("text"), "text", 10)
