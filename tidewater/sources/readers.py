"""Readers for text files on disk, returning the same shapes as the line-table parsers.

Every reader goes through ``read_lines`` (one row per line with its file
path), so text files and line tables share one set of parsing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.numbers import int32_or_null
from tidewater.operators.numbering import numbered
from tidewater.sources.csv_lines import CSV_OPTIONS
from tidewater.sources.lines import literal, read_lines, split_valid
from tidewater.sources.points import parse_labeled_points, parse_regression_points


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` with ``line_no``, their position within the file from 0.

    Each block of a file is numbered by itself, behind the file's earlier blocks.
    """
    lines = read_lines(spark, path, extra=[F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("order")])
    return numbered(lines, "path", "block", "order", "line_no").select("path", "line_no", "line")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", trim_numbers: bool = True) -> tuple[DataFrame, DataFrame]:
    """Positional delimited text: field i of each line becomes column i of ``schema``.

    There is no header or quoting and extra fields are ignored.  A line is
    rejected when it has too few fields or a numeric field does not parse;
    returns ``(rows, rejected lines)``.
    """
    lines = read_lines(spark, path)
    f = F.split(F.col("line"), literal(sep), -1)
    cols, valid = [], F.size(f) >= len(schema.fields)
    for i, field in enumerate(schema.fields):
        text = F.get(f, i)
        if isinstance(field.dataType, T.IntegerType):
            c = int32_or_null(F.trim(text) if trim_numbers else text)
            valid = valid & c.isNotNull()
        elif isinstance(field.dataType, T.StringType):
            c = text
        else:
            c = (F.trim(text) if trim_numbers else text).try_cast(field.dataType)
            valid = valid & c.isNotNull()
        cols.append(c.alias(field.name))
    staged = lines.select("path", "line", *cols)
    return split_valid(staged, valid, [F.col(c.name) for c in schema.fields], quarantine=("path", "line"))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line: string columns named by the header, empty fields as null."""
    return spark.read.options(header=True, **CSV_OPTIONS).csv(path)


def read_numeric_points(spark: SparkSession, path: str, n_features: int) -> tuple[DataFrame, DataFrame]:
    """``y x1 ... xk`` text files as ``(path, line_no, label, features)`` plus rejected lines."""
    return parse_regression_points(read_numbered_lines(spark, path), n_features)


def read_labeled_points(spark: SparkSession, path: str, n_features: int) -> tuple[DataFrame, DataFrame]:
    """``y,x1 ... xk`` text files (y is 0 or 1) as labeled points plus rejected lines."""
    return parse_labeled_points(read_numbered_lines(spark, path), n_features)
