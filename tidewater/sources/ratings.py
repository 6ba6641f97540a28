"""Qualitative bankruptcy ratings: six ratings and a class per line.

Ratings are coded as numbers with a fixed table; class ``NB`` is 0 and ``B``
is 1.  Anything not in a table (lower case, ``?``, a trailing blank) gets the
unknown code, as the original job does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.lines import literal, split_valid

RATING_NAMES = ("IndustrialRisk", "ManagementRisk", "FinancialFlexibility", "Credibility", "Competitiveness", "OperatingRisk")
CLASS_NAME = "Class"
# Rating codes: positive, average, negative.
RATING_CODES = {"P": 3.0, "A": 2.0, "N": 1.0}
# Class codes: non-bankrupt and bankrupt.
CLASS_CODES = {"NB": 0.0, "B": 1.0}
# Code of any value missing from a table.
UNKNOWN_CODE = 999999.0


def encode_ordinal(col: Column, mapping: dict[str, float], default: float = UNKNOWN_CODE) -> Column:
    """``mapping[col]`` as a double, or ``default`` for values not in ``mapping``."""
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, col), F.lit(default))


def rating_lines(lines: DataFrame, folder: str = "bankruptcy/csv/") -> DataFrame:
    """The lines of files whose path starts with ``folder``."""
    return lines.where(F.col("path").startswith(folder))


def encode_ratings(lines: DataFrame, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """``(path, line_no, features array<double>, label)`` rows and short lines set aside."""
    f = F.split(F.col("line"), literal(sep), -1)
    staged = lines.select("path", "line_no", "line", f.alias("_f"))
    features = F.array(*[encode_ordinal(F.get("_f", i), RATING_CODES) for i in range(6)])
    rows = [F.col("path"), F.col("line_no"), features.alias("features"), encode_ordinal(F.get("_f", 6), CLASS_CODES).alias("label")]
    return split_valid(staged, F.size("_f") >= 7, rows)


def known_class(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Lines with at least seven fields whose class is exactly ``B`` or ``NB``."""
    f = F.split(F.col("line"), literal(sep), -1)
    return lines.where((F.size(f) >= 7) & F.get(f, 6).isin(*CLASS_CODES))
