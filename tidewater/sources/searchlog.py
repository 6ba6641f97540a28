"""The tab-separated search log.

A line is ``AccessTime, UserID, QueryWord, HitRank, HitSequence, HitURL``.
It is valid when it has at least six tab-separated fields and fields 4 and 5,
with spaces trimmed, are 32-bit integers; extra fields are ignored.  Text
fields are kept exactly as written, including a trailing carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.evaluation import with_computed
from tidewater.functions.numbers import int32_or_null
from tidewater.sources.lines import split_valid

SEARCH_LOG_COLUMNS = ("path", "line_no", "access_time", "user_id", "query_word", "hit_rank", "hit_sequence", "hit_url")


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def parse_search_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from a line table of the search log."""
    split = with_computed(lines.select("path", "line_no", "line"), "_f", _fields(F.col("line")))
    f = F.col("_f")
    rank = int32_or_null(F.trim(F.get(f, 3)))
    seq = int32_or_null(F.trim(F.get(f, 4)))
    staged = split.select("path", "line_no", "line", "_f", rank.alias("_rank"), seq.alias("_seq"))
    valid = (F.size("_f") >= 6) & F.col("_rank").isNotNull() & F.col("_seq").isNotNull()
    rows = [
        F.col("path"),
        F.col("line_no"),
        F.get("_f", 0).alias("access_time"),
        F.get("_f", 1).alias("user_id"),
        F.get("_f", 2).alias("query_word"),
        F.col("_rank").alias("hit_rank"),
        F.col("_seq").alias("hit_sequence"),
        F.get("_f", 5).alias("hit_url"),
    ]
    return split_valid(staged, valid, rows)


def valid_search_log(lines: DataFrame) -> DataFrame:
    """Only the parsed rows of a search-log line table."""
    return parse_search_log(lines)[0]
