"""Bounded, repeatable training samples and hold-out rules shared by the trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_bucket(id_col: str | Column, buckets: int) -> Column:
    """crc32 of the identifier written as text, modulo ``buckets``; a null identifier falls into bucket 0."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(col.cast("string").cast("binary")) % buckets, F.lit(0)).cast("int")


def spread_sample(df: DataFrame, key: str, limit: int, rows: int) -> DataFrame:
    """At most ``limit`` rows, those with the smallest hash of ``key``: the same rows on every run.

    ``rows`` is the number of rows of ``df``, or a little more.  A threshold on
    the hash first leaves about twice the sample, so that the tasks together
    hand on a bounded number of rows, however many tasks there are.
    """
    hashed = F.xxhash64(F.col(key).cast("string"))
    span = min(2 * limit / max(rows, 1), 1.0) * 2.0**64
    return df.where(hashed.cast("double") <= span - 2.0**63).orderBy(hashed, F.col(key)).limit(limit)
