"""An inverted index: which pages hold a word, how often, and how much that says about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the pages of a frequent word are dealt when their number is looked up.
DEALT = 64


def visible_text(html: Column) -> Column:
    """``html`` with a space for everything from a ``<`` to the next ``>``; character references stay."""
    return F.regexp_replace(html, "<[^>]*>", " ")


def inverted_index(texts: DataFrame, id_col: str = "url", text_col: str = "text") -> DataFrame:
    """One row for every word of every text: ``word``, the text's identifier, ``n`` and ``weight``.

    Words are what spaces, tabs and line breaks divide, as they are written.
    ``weight`` is n times the logarithm of (texts + 1) / (texts with the word + 1).
    Null texts have no words but count as texts.
    """
    words = texts.select(id_col, F.explode(F.split(F.coalesce(text_col, F.lit("")), "[ \t\n\r]+")).alias("word")).where("word != ''")
    counts = words.groupBy(id_col, "word").agg(F.count("*").alias("n")).withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(DEALT)))
    # A word on every text would put all of them into one task; each part of its texts is told the total by itself.
    parts = counts.groupBy("word", "part").agg(F.count("*").alias("texts"))
    known = parts.select("word", "part", F.sum("texts").over(Window.partitionBy("word")).alias("texts"))
    weight = F.col("n") * F.log((F.lit(texts.count()) + 1) / (F.col("texts") + 1))
    return counts.join(known, ["word", "part"]).select("word", id_col, "n", weight.alias("weight"))
