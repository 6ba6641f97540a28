"""Keyed uniform numbers that do not depend on partitioning.

``keyed_uniform`` hashes ``'<seed>:<key>'`` with MD5 and reads the first
eight hex digits as an unsigned 32-bit integer over 2^32, so the same row gets
the same number on every run and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(seed: int, *key_parts: Column | str) -> Column:
    """A number in [0, 1) derived from MD5 of ``'<seed>:' + parts joined by ':'``."""
    parts = [F.col(p) if isinstance(p, str) else p for p in key_parts]
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(2**32))
