"""CSV files held as line tables, named by each file's header line.

Every file's line 0 is its header.  Data lines are parsed with ``from_csv``
(double quotes, doubled-quote escapes, empty fields as null), so the parse
stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _fields(width: int) -> Column:
    """The line's first ``width`` fields as an array."""
    parsed = F.from_csv(F.col("line"), ", ".join(f"c{i} string" for i in range(width)), CSV_OPTIONS)
    return F.array(*(parsed[f"c{i}"] for i in range(width)))


def parse_csv_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row of string columns per data line (``line_no`` above 0) of every file.

    Columns are named by each file's header.  When files have different
    headers, the result has the columns of all of them, in order of first
    appearance, and a column that a file lacks is null there.
    """
    headers = [columns]
    if columns is None:
        found = sorted(r.line for r in lines.where("line_no = 0").select("line").distinct().collect())
        if not found:
            raise ValueError("no header line found")
        headers = list(csv.reader(found))
    width, data = max(map(len, headers)), lines.where("line_no > 0")
    if len(headers) == 1:
        fields = data.select(_fields(width).alias("_f"))
        return fields.select(*(F.col("_f")[i].alias(name) for i, name in enumerate(headers[0])))
    files = lines.where("line_no = 0").select("path", _fields(width).alias("_names"))
    fields = data.join(files, "path").select("_names", _fields(width).alias("_f"))
    names = dict.fromkeys(name for header in headers for name in header)
    return fields.select(*(F.get("_f", F.array_position("_names", name).cast("int") - 1).alias(name) for name in names))
