"""Search index, ranks, cross-validation, price forecasts and closed visits, against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tidewater.operators.ranks import rank_correlations
from tidewater.plans import auctions, clicks, models, web
from tidewater.sources.points import parse_labeled_points


def test_search_index(spark, tmp_path):
    day = datetime(2026, 11, 3)
    html = {"Content-Type": "text/html; charset=utf-8"}
    rows = [
        ("a", day, 200, html, "<p>old"), ("a", day + timedelta(1), 200, html, "one <b\n>two</b> two,\tOne & <open"), ("a", day + timedelta(1), 200, html, "one"), ("b", day, 500, html, "one &amp; two<br>two\r\n"),
        ("b", day, 500, html, "one &amp; two<br>two\r\n"), ("c", day, 200, html, ""), ("d", day, 200, html, None), ("e", day, 200, {"Content-Type": "image/png"}, "one"), ("f", day, 200, None, "one"),
    ]
    spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, headers map<string,string>, html string").write.parquet(str(tmp_path / "web_pages.parquet"))
    pages = {"a": "one <b\n>two</b> two,\tOne & <open", "b": rows[3][4], "c": ""}
    counts = {url: Counter(w for w in re.split("[ \t\r\n]+", re.sub("<[^>]*>", " ", text)) if w) for url, text in pages.items()}
    on = Counter(w for words in counts.values() for w in words)
    expected = {(w, url): (n, n * math.log((len(pages) + 1) / (on[w] + 1))) for url, words in counts.items() for w, n in words.items()}
    found = {(r.word, r.url): (r.n, r.weight) for r in web.page_search_index(spark, str(tmp_path)).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)


def test_rank_correlations(spark, sf_dir):
    columns = ["y", "x1", "x2", "x3"]
    points = models.regression_points(spark, sf_dir).toPandas()
    table = pd.DataFrame([[y, *x] for y, x in zip(points["label"], points["features"])], columns=columns).rank().corr()
    for r in models.column_rank_correlation(spark, sf_dir).collect():
        assert r.corr == pytest.approx(table[r.first][r.second])
    tied = spark.createDataFrame([(0.0, 5.0, 1.0), (-0.0, 7.0, 1.0), (3.0, 7.0, 1.0), (1e9, 6.0, 1.0)] * 3, "a double, b double, c double")
    expected = tied.toPandas().rank().corr()
    assert [(r[0], r[1], r[2] and round(r[2], 9)) for r in rank_correlations(tied, ["a", "b", "c"]).collect()] == [("a", "b", round(expected["a"]["b"], 9)), ("a", "c", None), ("b", "c", None)]
    assert [r.corr for r in rank_correlations(tied.limit(0), ["a", "b"]).collect()] == [None]


def test_penalty_choice(spark, sf_dir):
    found = models.logistic_penalty_choice(spark, sf_dir, penalties=(0.1, 1.0)).collect()
    points = parse_labeled_points(spark.read.parquet(f"{sf_dir}/labeled_points.parquet"))[0].withColumn("fold", models.fold_of(5)).toPandas()
    x, s, fold = np.array(points["features"].tolist()), points["label"].to_numpy() * 2 - 1, points["fold"].to_numpy()
    for row in found:
        total = 0.0
        for k in range(5):
            a, sign, w = x[fold != k], s[fold != k], np.zeros(x.shape[1])
            for _ in range(50):
                p = 1 / (1 + np.exp(sign * (a @ w)))
                w += np.linalg.solve((a.T * (p * (1 - p))) @ a / len(a) + row.penalty * np.eye(len(w)), a.T @ (sign * p) / len(a) - row.penalty * w)
            total += np.logaddexp(0, -s[fold == k] * (x[fold == k] @ w)).sum()
        assert row.log_loss == pytest.approx(total / len(x), abs=1e-6)
    assert [r.penalty for r in found if r.best] == [min(found, key=lambda r: r.log_loss).penalty]


def test_price_forecast(spark, sf_dir):
    found = {r.auctionid: r for r in auctions.auction_price_forecast(spark, sf_dir).collect()}
    cases = auctions.bids(spark, sf_dir).toPandas().groupby("auctionid")[["openbid", "price", "item", "daystolive"]].max()
    train = cases[~cases.index.isin(found)]
    assert 0.1 < len(found) / len(cases) < 0.3 and found.keys() < set(cases.index)
    items = sorted(set(train["item"]))

    def features(rows):
        return np.column_stack([rows["openbid"].astype(float), rows["daystolive"], *((rows["item"] == i).astype(float) for i in items)])

    x, y = features(train), train["price"].to_numpy(float)
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred / len(x) + 0.1 * np.eye(x.shape[1]), centred.T @ (y - y.mean()) / len(x))
    held_back = cases[cases.index.isin(found)]
    for auction, forecast in zip(held_back.index, y.mean() + (features(held_back) - x.mean(axis=0)) @ w):
        assert found[auction].forecast == pytest.approx(forecast, rel=1e-6, abs=1e-6)


def test_closed_sessions(spark, tmp_path):
    """Made-up clicks: minutes of the events of two users."""
    start = 1_793_664_000_000
    minutes = {"a": [0, 29, 59, 60, 200, 500], "b": [10, 40, 70, 230, 231]}
    events = sorted((m, uid) for uid, ms in minutes.items() for m in ms)
    rows = [("t", 0, k, None, f'{{"uid":"{uid}","event_time":"{start + m * 60_000}","click_count":{k}}}', datetime(2026, 11, 3) + timedelta(minutes=m)) for k, (m, uid) in enumerate(events)]
    spark.createDataFrame([*rows, *rows[:4]], "topic string, partition int, offset long, key string, value string, timestamp timestamp").write.parquet(str(tmp_path / "click_messages.parquet"))
    number = {(uid, m): k for k, (m, uid) in enumerate(events)}
    visits = [("a", [0, 29]), ("a", [59, 60]), ("a", [200]), ("b", [10]), ("b", [40]), ("b", [70]), ("b", [230])]
    expected = sorted((uid, v[0], v[-1], len(v), sum(number[uid, m] for m in v)) for uid, v in visits if v[-1] + 270 <= 500 and v != [230])
    found = clicks.click_closed_sessions(spark, str(tmp_path)).selectExpr("uid", f"(unix_millis(session_start) - {start}) DIV 60000", f"(unix_millis(session_end) - {start}) DIV 60000", "events", "clicks")
    assert sorted(map(tuple, found.collect())) == expected
