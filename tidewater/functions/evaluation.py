"""Evaluate an expensive expression once per row.

Catalyst moves filters below projections and substitutes the projected
expressions into them, so a parse referenced by a filter and by several
output columns runs once per reference.  Emitting the value through a
one-element generator makes it a plain input column of everything above it:
it is computed once, and filters on it stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` holding ``expr``, evaluated once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
