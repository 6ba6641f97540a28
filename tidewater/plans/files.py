"""Text-dataset jobs over the line tables: repeated appends and compressed writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir
from tidewater.sources.files import append_text, read_text_lines, write_compressed
from tidewater.sources.tables import read_table


def append_text_files(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Append the key/value lines to a new text folder ``runs`` times; read the lines back."""
    target = new_work_dir(spark, "appended_text")
    lines = read_table(spark, data_dir, "kv_lines").select("line")
    for _ in range(runs):
        append_text(lines, target)
    return read_text_lines(spark, target).select("line")


def write_compressed_text(spark: SparkSession, data_dir: str, codec: str = "gzip") -> DataFrame:
    """Write the auction lines as compressed text files; read the lines back."""
    target = new_work_dir(spark, "compressed_text")
    write_compressed(read_table(spark, data_dir, "auction_bids").select("line"), target, codec)
    return read_text_lines(spark, target).select("line")


# Reference SQL (DuckDB): the lines read back.
APPEND_TEXT_FILES_SQL = "SELECT line FROM kv_lines UNION ALL SELECT line FROM kv_lines"

WRITE_COMPRESSED_TEXT_SQL = "SELECT line FROM auction_bids"
