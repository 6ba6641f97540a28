"""Recommendations against a plain ranking of all scores."""

from __future__ import annotations

import random

import numpy as np

from tidewater.operators.recommend import best_unseen, fit_tastes, recommend_unseen
from tidewater.plans.search_log import clicked_hosts, search_host_recommendations
from tidewater.session import checkpoint_root


def test_best_unseen_items_of_every_user(spark):
    checkpoint_root(spark)
    draw = random.Random(3)
    counts = [1, 2, 3, 4, 15, 16, 40, 58, 60, *(draw.randint(1, 9) for _ in range(40))]
    pairs = {(user, item) for user, n in enumerate(counts) for item in draw.sample(range(60), n)}
    uses = spark.createDataFrame([(u, i, 1.0) for u, i in sorted(pairs)], "user int, item int, strength float")
    model = fit_tastes(uses, rank=4)
    users, items = ({r.id: np.array(r.features, "float32") for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    found = {}
    for r in best_unseen(model, uses, 5).orderBy("user", "rank").collect():
        found.setdefault(r.user, []).append((r.item, r.score))
    assert counts[8] == 60 and 8 not in found and len(found[7]) == 2
    for user, best in found.items():
        scores = sorted((float(users[user] @ f) for i, f in items.items() if (user, i) not in pairs), reverse=True)[:5]
        assert not pairs & {(user, i) for i, _ in best}
        assert np.allclose([s for _, s in best], scores, atol=1e-5)


def test_users_get_what_their_like_use(spark):
    """Two audiences share no host; every user lacks three of their own side's twelve."""
    draw = random.Random(5)
    rows = [(f"{side}{u}", f"{side}.test/{i}", 1.0) for side in "ab" for u in range(30) for i in draw.sample(range(12), 9)]
    rows += [(None, "a.test/1", 1.0), ("a1", None, 1.0)]
    found = recommend_unseen(spark.createDataFrame(rows, "who string, what string, weight double"), "who", "what", "weight", 3, factors=2).collect()
    assert len(found) == 180 and sorted({r.rank for r in found}) == [1, 2, 3]
    assert all(r.what[0] == r.who[0] for r in found) and not {(r.who, r.what) for r in found} & {r[:2] for r in rows}


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "who string, what string, weight double")
    found = recommend_unseen(none, "who", "what", "weight")
    assert found.columns == ["who", "rank", "what", "score"] and found.count() == 0


def test_every_searcher_gets_ten_new_hosts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    clicked = {(r.user_id, r.host) for r in clicked_hosts(spark, folder).collect()}
    found = search_host_recommendations(spark, folder).collect()
    assert len(found) == 10 * len({u for u, _ in clicked}) and not clicked & {(r.user_id, r.host) for r in found}
