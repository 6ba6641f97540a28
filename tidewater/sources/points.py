"""Numeric training points held as text lines.

* Regression points: ``y x1 x2 x3`` separated by single spaces.  Trailing
  empty pieces are dropped; any other empty piece, a non-number or a wrong
  count makes the line invalid.
* Labeled points: ``y,x1 x2 ... xk``; ``y`` must equal 0 or 1 and the rest
  must be exactly ``k`` numbers separated by single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import FINITE_NUMBER_TEXT
from tidewater.functions.tokens import space_tokens
from tidewater.sources.lines import split_valid


def _numbers(pieces: Column) -> Column:
    return F.transform(pieces, lambda p: F.when(p.rlike(FINITE_NUMBER_TEXT), p.try_cast("double")))


def _all_finite(values: Column) -> Column:
    return F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def parse_regression_points(lines: DataFrame, n_features: int = 3) -> tuple[DataFrame, DataFrame]:
    """``(points, quarantine)``; points are ``(path, line_no, label, features array<double>)``."""
    staged = lines.select("path", "line_no", "line", _numbers(space_tokens("line")).alias("_v"))
    valid = (F.size("_v") == n_features + 1) & _all_finite(F.col("_v"))
    rows = [F.col("path"), F.col("line_no"), F.get("_v", 0).alias("label"), F.slice("_v", 2, n_features).alias("features")]
    return split_valid(staged, valid, rows)


def parse_labeled_points(lines: DataFrame, n_features: int = 7) -> tuple[DataFrame, DataFrame]:
    """``(points, quarantine)`` of ``label,x1 ... xk`` lines with a 0/1 label."""
    head = F.substring_index(F.col("line"), ",", 1)
    rest = F.substring(F.col("line"), F.length(head) + 2, 1 << 30)
    label = F.when(head.rlike(FINITE_NUMBER_TEXT), head.try_cast("double"))
    staged = lines.select(
        "path",
        "line_no",
        "line",
        F.col("line").contains(",").alias("_comma"),
        label.alias("_y"),
        _numbers(space_tokens(rest)).alias("_v"),
    )
    valid = F.col("_comma") & F.col("_y").isin(0.0, 1.0) & (F.size("_v") == n_features) & _all_finite(F.col("_v"))
    rows = [F.col("path"), F.col("line_no"), F.col("_y").alias("label"), F.col("_v").alias("features")]
    return split_valid(staged, valid, rows)
