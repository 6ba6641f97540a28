from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm.sharding import differencing, sharded


def loads(sizes, shards):
    total = [0] * shards
    for size, shard in zip(sizes, differencing(sizes, shards)):
        total[shard] += size
    return total


def test_differencing_beats_greedy_on_the_textbook_case():
    assert sorted(loads([8, 7, 6, 5, 4], 2)) == [14, 16]


@pytest.mark.parametrize("sizes", [[], [5], [3, 3, 3], [0, 0, 7], list(range(1, 3000))])
def test_every_item_is_placed(sizes):
    total = loads(sizes, 8)
    assert sum(total) == sum(sizes)
    if len(sizes) > 100:
        assert max(total) - min(total) <= 8


def test_documents(spark):
    rows = [(k, "copy of a text" if k % 3 == 0 else "w" * (k % 97) + str(k)) for k in range(3000)] + [(9000, None), (9001, ""), (7, "other text of the same id"), (None, "é")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash")).withColumn("run", F.lit(1)).repartition(6)
    out = sharded(df, 8).collect()
    assert sorted((repr(r.id), r.size, r.text_crc32) for r in out) == sorted((repr(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots, total = defaultdict(list), defaultdict(int)
    for r in out:
        slots[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in out if r.size == len("copy of a text") + 1 and r.id % 3 == 0}) == 1
    assert set(slots) == set(range(8)) and max(total.values()) - min(total.values()) <= 8


def test_empty_table(spark):
    assert sharded(spark.createDataFrame([], "doc_id long, text string")).count() == 0
