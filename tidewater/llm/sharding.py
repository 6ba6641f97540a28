"""Shards of nearly equal size for documents whose copies must stay together.

Sizes are balanced by multiway Karmarkar-Karp differencing.  Each item starts
as a partial partition with the item in one shard and nothing in the others;
the two partitions with the largest spread are combined again and again,
largest part onto smallest, until one is left.

The items are counted out on the cluster and are few, whatever the corpus:
groups of equal texts above a fixed share of all bytes are items of their own,
and all smaller groups are bundled by their digest.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import numbered
from tidewater.session import checkpoint_root

#: Number of bundles; a group above total / BUNDLES is an item of its own, so there are fewer than BUNDLES of those.
BUNDLES = 4096


def differencing(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item, by repeatedly combining the partial partitions with the largest spreads.

    A part is (size, members), where members is an item's number or a pair of
    parts' members, so that combining costs the same however many items a part holds.
    """
    heap = []
    for item, size in enumerate(sizes):
        parts = [(size, item)] + [(0, None)] * (shards - 1)
        heap.append((-size, item, parts))
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        joined = [(x + y, (m, n)) for (x, m), (y, n) in zip(a, reversed(b))]
        joined.sort(key=lambda part: -part[0])
        least = joined[-1][0]
        joined = [(size - least, members) for size, members in joined]
        heapq.heappush(heap, (-joined[0][0], serial, joined))
        serial += 1
    found = [0] * len(sizes)
    for shard, (_, members) in enumerate(heap[0][2] if heap else ()):
        stack = [members]
        while stack:
            m = stack.pop()
            if isinstance(m, tuple):
                stack += m
            elif m is not None:
                found[m] = shard
    return found


def sharded(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all rows into ``shards`` shards with nearly equal bytes; equal texts share a shard.

    Columns: ``id``, ``size`` (UTF-8 bytes of the text plus one; a null text
    counts as empty), ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0,
    gapless within the shard).  One group above its fair share of the bytes
    makes its shard larger than the others.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.spark_partition_id().alias("run"),
    ).checkpoint()
    bundle = F.pmod(F.xxhash64("digest"), F.lit(BUNDLES)).cast("int")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.when(F.col("bytes") * BUNDLES > total, F.col("digest"))
    items = groups.select(bundle.alias("bundle"), large.alias("large"), "bytes").groupBy("bundle", "large").agg(F.sum("bytes").alias("bytes")).collect()
    items.sort(key=lambda r: (-r.bytes, r.bundle, r.large or b""))
    placed = [(r.bundle, r.large, shard) for r, shard in zip(items, differencing([r.bytes for r in items], shards))]
    own = spark.createDataFrame([(large, shard) for _, large, shard in placed if large], "digest binary, own int")
    shared = spark.createDataFrame([(bundle, shard) for bundle, large, shard in placed if not large], "bundle int, shared int")
    dealt = rows.withColumn("bundle", bundle).join(F.broadcast(own), "digest", "left").join(F.broadcast(shared), "bundle", "left")
    dealt = dealt.select("id", "size", "text_crc32", "run", F.coalesce("own", "shared").alias("shard"))
    return numbered(dealt, "shard", "run", "id", "slot").select("id", "size", "text_crc32", "shard", "slot")
