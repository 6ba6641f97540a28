"""Frequent sets against a plain search through all users."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tidewater.operators import frequent_sets as fs
from tidewater.plans.search_log import search_host_sets
from tidewater.plans.search_log_sql import VALID_SEARCH_LOG_SQL


def plain_sets(rows, least_users: int, one_in: int) -> dict[tuple, int]:
    """Users of every frequent set, by growing sets in item order."""
    having = defaultdict(set)
    for user, item in rows:
        having[item].add(user)
    least = max(least_users, len({u for u, _ in rows}) / one_in)
    singles = sorted(i for i, users in having.items() if len(users) >= least)
    found, grow = {}, [((i,), having[i]) for i in singles]
    while grow:
        items, users = grow.pop()
        if len(items) > 1:
            found[items] = len(users)
        both = ((items + (i,), users & having[i]) for i in singles if i > items[-1])
        grow += [(s, u) for s, u in both if len(u) >= least]
    return found


@pytest.mark.parametrize("at_once", [fs.PAIRS_AT_ONCE, 50])
def test_sets_of_overlapping_audiences(spark, monkeypatch, at_once):
    monkeypatch.setattr(fs, "PAIRS_AT_ONCE", at_once)
    draw = random.Random(2)
    groups = [["a", "B", "é", "c,d", "z"], ["a", "c,d", "q"], ["m", "n", "", "z"]]
    rows = [(f"u{u}", i) for u in range(150) for i in draw.choice(groups) if draw.random() < 0.8]
    rows += [("all", f"only{k}") for k in range(300)] + [("all", i) for g in groups for i in g]
    expected = plain_sets(rows, 5, 10)
    assert max(map(len, expected)) > 3
    uses = spark.createDataFrame([*rows, *rows[:40], (None, "a"), ("u1", None)], "who string, what string").repartition(3)
    assert {tuple(r["items"]): r.users for r in fs.frequent_sets(uses, "who", "what", 5, 10).collect()} == expected


def test_no_rows(spark):
    assert fs.frequent_sets(spark.createDataFrame([], "who string, what string"), "who", "what").count() == 0


def test_hosts_with_the_same_audience(spark, sf_dir):
    import duckdb

    db = duckdb.connect()
    db.execute(f"CREATE VIEW query_log AS SELECT * FROM read_parquet('{sf_dir}/query_log.parquet')")
    rows = db.execute(f"SELECT DISTINCT user_id, split_part(hit_url, '/', 1) AS host FROM ({VALID_SEARCH_LOG_SQL}) WHERE host <> ''").fetchall()
    expected = {(",".join(s), len(s), n) for s, n in plain_sets(rows, 5, 200).items()}
    assert expected and set(map(tuple, search_host_sets(spark, sf_dir).collect())) == expected
