"""Line tables: ``(path, line_no, line)`` rows, one per line of a text file.

The parsers in this package return ``Parsed``, a pair ``(rows, quarantine)``: typed rows
for the valid lines and the untouched ``(path, line_no, line)`` of the rest,
so nothing is lost and the two always add up to the input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import save_table

LINE_COLUMNS = ("path", "line_no", "line")


def file_path() -> Column:
    """Path of the file that a row comes from, as it is named: the source reports it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n", extra: Sequence[Column] = ()) -> DataFrame:
    """Text files under ``path`` as ``(path, line)`` rows, split only at ``line_sep``; ``extra`` columns of the source follow.

    Carriage returns stay inside lines, so a ``\\r\\n`` file keeps its ``\\r``.
    """
    return (
        spark.read.option("lineSep", line_sep)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(file_path().alias("path"), F.col("value").alias("line"), *extra)
    )


@dataclass(frozen=True)
class Parsed:
    """The outcome of a parse: typed rows for valid input, raw columns for the rest.

    Unpacks as ``rows, rejects``.  Both read the input again when they run;
    ``together`` keeps them in one frame, for writing both in a single pass.
    """

    flagged: DataFrame
    row_columns: list[Column]
    reject_columns: tuple[str, ...]

    def __iter__(self) -> Iterator[DataFrame]:
        yield self.flagged.where(F.col("_valid")).select(*self.row_columns)
        yield self.flagged.where(~F.col("_valid")).select(*self.reject_columns)

    def __getitem__(self, k: int) -> DataFrame:
        return list(self)[k]

    def together(self) -> DataFrame:
        """One row per input row: ``valid``, and either ``row`` or ``reject`` as a struct."""
        valid = F.col("_valid")
        return self.flagged.select(
            F.when(valid, F.struct(*self.row_columns)).alias("row"), F.when(~valid, F.struct(*self.reject_columns)).alias("reject"), valid.alias("valid")
        )


def apart(together: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of a stored ``Parsed.together`` frame; partitioned by ``valid``, each reads only its own files."""
    valid = F.col("valid").cast("boolean")  # read from a path, partition values are text
    return together.where(valid).select("row.*"), together.where(~valid).select("reject.*")


def save_parsed(parsed: Parsed, table: str, rejects: str) -> None:
    """Write rows and rejects in one pass over the input and make them readable as ``table`` and ``rejects``.

    Both names are views of one stored table; saving again replaces its content.
    """
    spark = parsed.flagged.sparkSession
    stored = f"{table}_parsed"
    save_table(parsed.together(), stored, partition="valid")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT row.* FROM {stored} WHERE valid")
    spark.sql(f"CREATE OR REPLACE VIEW {rejects} AS SELECT reject.* FROM {stored} WHERE NOT valid")


def split_valid(df: DataFrame, valid: Column, rows: list[Column], quarantine: tuple[str, ...] = LINE_COLUMNS) -> Parsed:
    """Split ``df`` by the boolean ``valid`` into projected ``rows`` and raw ``quarantine`` rows."""
    return Parsed(df.withColumn("_valid", F.coalesce(valid, F.lit(False))), rows, quarantine)


def literal(separator: str) -> str:
    """The pattern that matches exactly ``separator``, for functions that split at a regular expression."""
    return re.escape(separator)
