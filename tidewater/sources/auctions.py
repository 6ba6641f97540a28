"""Comma-separated auction bids without header or quoting.

Fields: auctionid, bid, bidtime, bidder, bidderrate, openbid, price, item,
daystolive.  A line is valid with at least nine fields, fields 2, 3, 6 and 7
plain decimal numbers and fields 5 and 9 32-bit integers; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import decimal_float_or_null, int32_or_null
from tidewater.sources.lines import split_valid

BID_COLUMNS = ("auctionid", "bid", "bidtime", "bidder", "bidderrate", "openbid", "price", "item", "daystolive")


def parse_bids(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(bids, quarantine)`` from a line table of auction bids."""
    f = F.split(F.col("line"), ",", -1)
    floats = {name: decimal_float_or_null(F.get(f, i)) for name, i in (("bid", 1), ("bidtime", 2), ("openbid", 5), ("price", 6))}
    ints = {name: int32_or_null(F.get(f, i)) for name, i in (("bidderrate", 4), ("daystolive", 8))}
    staged = lines.select(
        "path",
        "line_no",
        "line",
        F.size(f).alias("_n"),
        F.get(f, 0).alias("auctionid"),
        F.get(f, 3).alias("bidder"),
        F.get(f, 7).alias("item"),
        *[c.alias(n) for n, c in floats.items()],
        *[c.alias(n) for n, c in ints.items()],
    )
    valid = F.col("_n") >= 9
    for name in list(floats) + list(ints):
        valid = valid & F.col(name).isNotNull()
    return split_valid(staged, valid, [F.col("path"), F.col("line_no"), *[F.col(c) for c in BID_COLUMNS]])
