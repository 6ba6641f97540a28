"""Links, crawl, PageRank and matrices against reference SQL and brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from conftest import duck, rows_of, same_rows
from pyspark.sql import functions as F

from tidewater.functions.urls import resolve_link
from tidewater.operators.graph import pagerank
from tidewater.operators.matrix import block_pieces, check_problems, multiply
from tidewater.plans import matrices as mt
from tidewater.plans import web
from tidewater.plans import web_sql as wq


def test_resolution_rules(spark):
    df = spark.createDataFrame(
        [
            ("http://h:8080/a/b.html", "//cdn/x.js"),
            ("https://h:80/a/b.html", "/p.html"),
            ("http://h:8080/a/b.html", "/p.html"),
            ("http://h/a/b.html", "http://o/x"),
            ("http://h/a/b.html", "c.html"),
            ("http://h", "c.html"),
            ("http://h/a/", "../x#f"),
        ],
        "url string, link string",
    )
    got = [r.t for r in df.select(resolve_link(df.url, df.link).alias("t")).collect()]
    assert got == [
        "http://cdn/x.js",
        "https://h/p.html",
        "http://h:8080/p.html",
        "http://o/x",
        "http://h/a/c.html",
        "http://h/c.html",
        "http://h/a/../x#f",
    ]


LINK_CASES = [
    (web.broken_page_links, wq.BROKEN_PAGE_LINKS_SQL),
    (web.extract_page_links, wq.PAGE_LINKS_SQL),
    (web.resolve_page_links, wq.RESOLVED_LINKS_SQL),
    (web.html_pages, wq.HTML_PAGES_SQL),
    (web.link_frontier, wq.LINK_FRONTIER_SQL),
    (web.page_inlink_counts, wq.PAGE_INLINK_COUNTS_SQL),
    (web.reachable_pages, wq.REACHABLE_PAGES_SQL),
    (web.page_host_links, wq.PAGE_HOST_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", LINK_CASES, ids=[c[0].__name__ for c in LINK_CASES])
def test_link_jobs_match_sql(spark, sf_dir, job, sql):
    assert same_rows(rows_of(job(spark, sf_dir)), duck(sql, sf_dir, ["web_pages"]))


def brute_pagerank(edges, rounds, damping=None):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    if damping is None:
        ranks = {s: 1.0 for s in out}
    else:
        ranks = {v: 1.0 for e in edges for v in e}
    for _ in range(rounds):
        recv = defaultdict(float)
        for v, r in ranks.items():
            for d in out.get(v, []):
                recv[d] += r / len(out[v])
        if damping is None:
            ranks = dict(recv)
        else:
            ranks = {v: (1 - damping) + damping * recv.get(v, 0.0) for v in ranks}
    return ranks


@pytest.mark.parametrize("damping", [None, 0.85])
def test_pagerank_matches_brute_force(spark, damping):
    # Small graph with a repeated edge, a self-loop, a sink and an unreferenced source.
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "a"), ("c", "e")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.rank for r in pagerank(df, 12, damping=damping, checkpoint_every=5).collect()}
    want = brute_pagerank(edges, 12, damping)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


@pytest.mark.parametrize("damping", [None, 0.85])
def test_pagerank_salting_keeps_results(spark, damping):
    """A hub source with many out-edges, spread over salt buckets, gives the same ranks."""
    edges = [("hub", f"v{i}") for i in range(40)] + [(f"v{i}", "hub") for i in range(0, 40, 3)] + [("v1", "v2"), ("v2", "v2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    plain = {r.id: r.rank for r in pagerank(df, 7, damping=damping).collect()}
    salted = {r.id: r.rank for r in pagerank(df, 7, damping=damping, bucket_edges=4).collect()}
    want = brute_pagerank(edges, 7, damping)
    assert plain.keys() == salted.keys() == want.keys()
    for k in want:
        assert salted[k] == pytest.approx(want[k], rel=1e-9)
        assert plain[k] == pytest.approx(want[k], rel=1e-9)


@pytest.mark.parametrize("damping", [None, 0.85])
def test_pagerank_on_link_edges(spark, sf_dir, damping):
    edges = duck("SELECT src, dst FROM link_edges", sf_dir, ["link_edges"])
    job = web.pagerank_undamped if damping is None else web.pagerank_damped
    got = {r.id: r.rank for r in job(spark, sf_dir).collect()}
    want = brute_pagerank(edges, 50, damping)
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], [want[k] for k in want], rtol=1e-9, atol=1e-12)


def test_site_pagerank_matches_brute_force(spark, sf_dir):
    edges = duck(
        f"SELECT url, target FROM ({wq.RESOLVED_LINKS_SQL}) WHERE target IN (SELECT url FROM web_pages)",
        sf_dir,
        ["web_pages"],
    )
    got = {r.url: r.rank for r in web.site_pagerank(spark, sf_dir).collect()}
    want = brute_pagerank(edges, 50, 0.85)
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], [want[k] for k in want], rtol=1e-9)


def test_matrix_product_matches_numpy(spark, sf_dir):
    import duckdb

    rows = duckdb.sql(f"SELECT problem, side, row_idx, vals FROM '{sf_dir}/matrix_rows.parquet'").fetchall()
    by = defaultdict(dict)
    for p, s, i, v in rows:
        by[(p, s)][i] = v
    got = defaultdict(dict)
    for r in mt.matrix_multiply(spark, sf_dir).collect():
        got[r.problem][(r.i, r.j)] = r.v
    valid = {r.problem for r in check_problems(spark.read.parquet(f"{sf_dir}/matrix_rows.parquet")).where("valid").collect()}
    n_products = 0
    for p in {p for p, _ in by}:
        left, right = by.get((p, "left"), {}), by.get((p, "right"), {})
        ok = bool(left) and bool(right)
        ok = ok and sorted(left) == list(range(len(left))) and sorted(right) == list(range(len(right)))
        ok = ok and len({len(v) for v in left.values()}) == 1 and len({len(v) for v in right.values()}) == 1
        ok = ok and all(x is not None for v in list(left.values()) + list(right.values()) for x in v)
        ok = ok and len(left[0]) == len(right)
        assert (p in valid) == ok
        if not ok:
            assert p not in got
            continue
        a = np.array([left[i] for i in range(len(left))])
        b = np.array([right[i] for i in range(len(right))])
        c = a @ b
        assert len(got[p]) == c.size
        for (i, j), v in got[p].items():
            assert v == pytest.approx(c[i, j])
        n_products += 1
    assert n_products > 0


def test_matrix_checks_on_built_rows(spark):
    rows = spark.createDataFrame(
        [
            ("ok", "left", 0, [1.0, 2.0]),
            ("ok", "left", 1, [3.0, 4.0]),
            ("ok", "right", 0, [1.0]),
            ("ok", "right", 1, [0.0]),
            ("gap", "left", 0, [1.0]),
            ("gap", "left", 2, [1.0]),
            ("gap", "right", 0, [1.0]),
            ("nul", "left", 0, [None]),
            ("nul", "right", 0, [1.0]),
        ],
        "problem string, side string, row_idx long, vals array<double>",
    )
    checks = {r.problem: r.reason for r in check_problems(rows).collect()}
    assert checks == {"ok": None, "gap": "row indices are not 0..n-1", "nul": "null element"}
    assert sorted((r.i, r.j, r.v) for r in multiply(rows).collect()) == [(0, 0, 1.0), (1, 0, 3.0)]


def test_products_larger_than_a_block(spark):
    """No task needs more of a matrix than one block of each side, and the blocks' sums are the whole product."""
    rng = np.random.default_rng(1)
    sides = {p: (rng.normal(size=(m, k)), rng.normal(size=(k, n))) for p, m, k, n in [("wide", 2, 7, 9), ("tall", 10, 3, 1), ("deep", 1, 11, 1), ("even", 6, 6, 6)]}
    rows = spark.createDataFrame(
        [(p, side, i, row.tolist()) for p, pair in sides.items() for side, matrix in zip(("left", "right"), pair) for i, row in enumerate(matrix)],
        "problem string, side string, row_idx long, vals array<double>",
    )
    largest = block_pieces(rows, 3).groupBy("problem", "bi", "bj", "bt", "side").agg(F.count("*").alias("n"), F.max(F.size("vals")).alias("length"))
    assert largest.agg(F.max("n"), F.max("length")).first() == (3, 3)
    got = {(r.problem, r.i, r.j): r.v for r in multiply(rows, block=3).collect()}
    want = {(p, i, j): v for p, (a, b) in sides.items() for (i, j), v in np.ndenumerate(a @ b)}
    assert got.keys() == want.keys() and multiply(rows, block=3).count() == len(want)
    assert all(got[cell] == pytest.approx(v) for cell, v in want.items())


MATRIX_SQL = [
    (mt.matrix_shapes, mt.MATRIX_SHAPES_SQL),
    (mt.matrix_row_slice, mt.MATRIX_ROW_SLICE_SQL),
    (mt.matrix_column_slice, mt.MATRIX_COLUMN_SLICE_SQL),
]


@pytest.mark.parametrize("job,sql", MATRIX_SQL, ids=[c[0].__name__ for c in MATRIX_SQL])
def test_matrix_views_match_sql(spark, sf_dir, job, sql):
    assert same_rows(rows_of(job(spark, sf_dir)), duck(sql, sf_dir, ["matrix_rows"]))


@pytest.mark.parametrize("bucket_edges", [1_000_000, 3])
def test_rounds_do_not_shuffle_the_edges(spark, bucket_edges):
    from tidewater.operators import graph

    edges = spark.range(300).selectExpr("string(id % 40) AS src", "string(id % 23) AS dst", "1L AS m").distinct().checkpoint()
    weighted, hot = graph.weighted_edges(edges, bucket_edges)
    assert (hot is None) == (bucket_edges > 300)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = graph.kept_edges(weighted, hot)
        ranks = edges.selectExpr("src AS id").distinct().selectExpr("id", "1.0D AS rank").checkpoint()
        round_ = graph.contributions(ranks, kept, hot).groupBy("id").agg(F.sum("c"))
        round_.collect()
        plan = round_._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        above = plan[: plan.index("InMemoryTableScan")].splitlines()
        depth = len(above[-1]) - len(above[-1].lstrip(" :|"))
        parents = []
        for line in reversed(above[:-1]):
            if (d := len(line) - len(line.lstrip(" :|"))) < depth:
                parents.append(line)
                depth = d
            if "SortMergeJoin" in line or "ShuffledHashJoin" in line:
                break
        assert parents and not any("Exchange" in line for line in parents), plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
