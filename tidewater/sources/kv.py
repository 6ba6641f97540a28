"""Key/value text lines: an integer key and a value separated by the byte 0x01."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import int32_or_null

KV_SEPARATOR = "\x01"


def parse_kv(lines: DataFrame) -> DataFrame:
    """``(key int, value string)`` per line: key null unless a 32-bit integer, value null without a separator."""
    f = F.split(F.col("line"), KV_SEPARATOR, -1)
    return lines.select(
        int32_or_null(F.get(f, 0)).alias("key"),
        F.when(F.size(f) >= 2, F.get(f, 1)).alias("value"),
    )
