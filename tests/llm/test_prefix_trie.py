"""Conversations made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tidewater.llm.prefix_trie import end_digests, prefix_trie, with_positions

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(rows, silent=()):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in talks.items()} | {c: () for c in silent}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (min(c), len(n), min(members[n[:-1]]) if n else None, len(c), children[n], leaves[n], saved[n], sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, c in members.items()
    )


def found(spark, rows, silent=()):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("position", F.lit("clash")).withColumn("run", F.lit(1)).repartition(3)
    placed = with_positions(df)
    convs = placed.select("conv").union(spark.createDataFrame([(c,) for c in silent], "conv long"))
    trie = prefix_trie(placed, convs)
    nodes = trie.nodes.join(end_digests(trie.ends), "node", "left")
    digest = F.coalesce("digest", F.lit(sha256(b"").hexdigest()))
    return sorted(tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", digest).collect())


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 5, "user", "Hi"), (2, 7, "assistant", "Hello"), (2, 9, "user", "é" * 3), (3, 0, "user", "Hi"), (3, None, "system", None),
        (4, 0, None, "userHi"), (5, 0, "user", "Hi"), (6, 1, "user", "b"), (6, 1, "user", "a"), (7, 0, "user", "a"), (7, 1, "user", "b"), (None, 0, "user", "lost"), (8, 0, None, None), (9, 0, "user", "Hi"), (9, 0, "user", "Hi"),
        (-1, 3, "user", "Hi"), (-1, 4, "assistant", "x" * 100_000),
    ]
    assert found(spark, rows, silent=[10, 11]) == expected(rows, [10, 11])
    assert found(spark, []) == []
    assert found(spark, rows[:1]) == expected(rows[:1])


def test_long_shared_beginnings(spark):
    rng, rows, talks = random.Random(5), [], [[]]
    for conv in range(120):
        source = rng.choice(talks)
        talk = source[: rng.choice([0, len(source) // 2, len(source)])] + [rng.choice("abc") * rng.randrange(3) for _ in range(rng.choice([0, 1, 2, 9, 17]))]
        talks.append(talk or ["a"])
        rows += [(conv, k, "user", text) for k, text in enumerate(talks[-1])]
    rows += [(conv, k, "user", "same") for conv in range(200, 500) for k in range(3)]
    assert found(spark, rows) == expected(rows)
