"""Strict text-to-number parsing.

Raw lines are dirty, so numbers are validated by pattern before they are
cast; a value that fails gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by digits (\z: no trailing line break).
INTEGER_TEXT = r"^-?[0-9]+\z"
# Digits with an optional sign and decimal point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A finite decimal number, optionally with an exponent.
FINITE_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def int32_or_null(text: Column) -> Column:
    """The integer written in ``text`` when it fits in 32 bits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def decimal_float_or_null(text: Column) -> Column:
    """``text`` as a 32-bit float when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("float"))


def finite_double_or_null(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal number, else null."""
    return F.when(text.rlike(FINITE_NUMBER_TEXT), text.try_cast("double"))
