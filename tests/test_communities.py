"""Groups and cores of small graphs, against plain searches."""

from __future__ import annotations

import random

import pytest

from tidewater.operators.communities import core_numbers, mutual_groups


def reached(start, edges):
    seen, todo = {start}, [start]
    while todo:
        for v in edges.get(todo.pop(), ()):
            if v not in seen:
                seen.add(v), todo.append(v)
    return seen


def expected_groups(pairs):
    pairs, edges = {p for p in pairs if None not in p}, {}
    for a, b in pairs:
        edges.setdefault(a, set()).add(b)
    reach = {v: reached(v, edges) for p in pairs for v in p}
    group = {v: {u for u in reach[v] if v in reach[u]} for v in reach}
    return sorted((v, min(g), len(g), all(edges.get(u, set()) <= g for u in g)) for v, g in group.items())


def expected_cores(pairs):
    near = {v: set() for p in pairs if None not in p for v in p}
    for a, b in pairs:
        if None not in (a, b) and a != b:
            near[a].add(b), near[b].add(a)
    left, core, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return sorted((v, len(near[v]), core[v]) for v in near)


def random_graph(seed, vertices, edges):
    rng = random.Random(seed)
    return [(f"v{rng.randrange(vertices)}", f"v{rng.randrange(vertices)}") for _ in range(edges)]


GRAPHS = {
    "odd": [("a", "b"), ("b", "a"), ("b", "a"), ("b", "c"), ("c", "c"), ("d", "d"), ("Z", "é"), ("é", "Z"), (None, "a"), ("x", None), ("a", "d")],
    "sparse": random_graph(1, 60, 75),
    "dense": random_graph(2, 40, 200) + [("v0", f"w{k}") for k in range(30)],
    "ring": [(f"r{k}", f"r{(k + 1) % 12}") for k in range(12)] + [("r3", "t0"), ("t0", "t1"), ("t1", "t0")],
    "no cycle": [("a", "b"), ("b", "c"), ("c", "d")],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_groups_and_cores(spark, name):
    df = spark.createDataFrame(GRAPHS[name], "src string, dst string")
    assert sorted(map(tuple, mutual_groups(df).collect())) == expected_groups(GRAPHS[name])
    assert sorted(map(tuple, core_numbers(df).collect())) == expected_cores(GRAPHS[name])
