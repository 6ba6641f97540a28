"""Sets of items that many of the same users have."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import with_ids
from tidewater.session import checkpoint_root

#: Pairs that a task counts at once, 8 bytes each.
PAIRS_AT_ONCE = 1 << 22


def _counted(codes: list[np.ndarray]) -> pa.RecordBatch:
    code, n = np.unique(np.concatenate(codes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(code >> 32), pa.array(code & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs in each row's sorted list ``items``; one pair may have several counts to add up."""
    codes, held = [], 0
    for batch in batches:
        items = batch.column("items")
        row = np.repeat(np.arange(len(items)), np.diff(items.offsets.to_numpy()))
        item = items.flatten().to_numpy().astype(np.int64)
        first, apart = np.arange(len(item)), 1
        while len(first):
            first = first[first + apart < len(item)]
            first = first[row[first + apart] == row[first]]
            codes.append(item[first] << 32 | item[first + apart])
            held, apart = held + len(first), apart + 1
            if held > PAIRS_AT_ONCE:
                yield _counted(codes)
                codes, held = [], 0
    if held:
        yield _counted(codes)


def _larger_sets(having: DataFrame, sets: DataFrame, pairs: DataFrame, baskets: DataFrame, size: int) -> DataFrame:
    """(user, items): users of the sets of ``size`` + 1 items in which every two are a frequent pair."""
    grown = sets.select("items", F.explode("items").alias("a")).join(pairs, "a").where("b > element_at(items, -1)")
    grown = grown.groupBy("items", "b").agg(F.count("*").alias("tied")).where(F.col("tied") == size).select("items", F.col("b").alias("item"))
    return having.join(grown, "items").join(baskets, ["user", "item"]).select("user", F.concat("items", F.array("item")).alias("items"))


def frequent_sets(uses: DataFrame, user: str, item: str, least_users: int = 5, one_in: int = 200) -> DataFrame:
    """(items, size, users): every set of two or more items that enough users have, its items in order.

    Enough are ``least_users`` and one in ``one_in`` of all users.  Rows without
    a user or item are left out, and repeated rows change nothing.

    A user's frequent items are at most ``one_in`` times what users have on
    average, however large the table is.  Their pairs are counted inside the
    tasks; larger sets grow from frequent ones by one item at a time, along
    the users who have them.
    """
    checkpoint_root(uses.sparkSession)
    uses = uses.select(F.col(user).alias("user"), F.col(item).alias("name")).dropna().distinct().checkpoint()
    least = max(least_users, -(-uses.select("user").distinct().count() // one_in))
    names = with_ids(uses.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") >= least), "name", "item").checkpoint()
    baskets = uses.join(names, "name").select("user", "item").checkpoint()
    lists = baskets.groupBy("user").agg(F.array_sort(F.collect_list("item")).alias("items")).select("items")
    counts = lists.mapInArrow(_count_pairs, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("users"))
    pairs = counts.where(F.col("users") >= least).select(F.col("a").cast("int"), F.col("b").cast("int"), "users").checkpoint()
    sets = pairs.select(F.array("a", "b").alias("items"), "users")
    having = baskets.withColumnRenamed("item", "a").join(pairs, "a").select("user", F.col("b").alias("item"), F.array("a", "b").alias("items")).join(baskets, ["user", "item"]).select("user", "items")
    found, size = sets, 2
    while not sets.isEmpty():
        having = _larger_sets(having, sets, pairs.select("a", "b"), baskets, size).checkpoint()
        sets = having.groupBy("items").agg(F.count("*").alias("users")).where(F.col("users") >= least).checkpoint()
        having = having.join(sets.select("items"), "items")
        found, size = found.union(sets), size + 1
    named = found.select("items", "users", F.explode("items").alias("item")).join(names, "item").groupBy("items", "users")
    return named.agg(F.array_sort(F.collect_list("name")).alias("names")).select(F.col("names").alias("items"), F.size("names").alias("size"), "users")
