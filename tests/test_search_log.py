"""Search-log parsing on built rows and the jobs against reference SQL."""

from __future__ import annotations

import pytest
from conftest import duck, rows_of, same_rows

from tidewater.plans import search_log as sl
from tidewater.plans import search_log_sql as q
from tidewater.sources.searchlog import parse_search_log


def test_parse_keeps_text_and_quarantines_bad_lines(spark):
    lines = spark.createDataFrame(
        [
            ("a", 0, "00:00:01\tu1\tspark\t 1\t1\ta.test/x"),
            ("a", 1, "00:00:02\tu1\t天气\t2\t2 \tb.test/y\r"),
            ("a", 2, "00:00:03\tu2\tsql\t3\t1\tc.test/z\textra"),
            ("a", 3, "00:00:04\tu2\tsql\tn/a\t1\tc.test/z"),
            ("a", 4, "00:00:05\tu3\tshort\t1\t1"),
            ("a", 5, ""),
            ("a", 6, "00:00:06\tu4\tbig\t99999999999\t1\tx"),
            ("a", 7, "00:00:07\tu4\tcr\t1\t1\r\tx"),
        ],
        "path string, line_no long, line string",
    )
    rows, bad = parse_search_log(lines)
    got = {r.line_no: r for r in rows.collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0].hit_rank == 1 and got[1].hit_sequence == 2
    assert got[1].hit_url == "b.test/y\r" and got[1].query_word == "天气"
    assert got[2].hit_url == "c.test/z"
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5, 6, 7]


CASES = [
    (sl.search_user_counts, q.SEARCH_USER_COUNTS_SQL),
    (sl.search_log_preview, q.SEARCH_LOG_PREVIEW_SQL),
    (sl.search_top_queries, q.SEARCH_TOP_QUERIES_SQL),
    (sl.search_top_users, q.SEARCH_TOP_USERS_SQL),
    (sl.search_hourly_volume, q.SEARCH_HOURLY_VOLUME_SQL),
    (sl.search_sessions_per_user, q.SEARCH_SESSIONS_PER_USER_SQL),
    (sl.search_next_queries, q.SEARCH_NEXT_QUERIES_SQL),
    (sl.search_click_positions, q.SEARCH_CLICK_POSITIONS_SQL),
    (sl.first_result_click_rate, q.FIRST_RESULT_CLICK_RATE_SQL),
    (sl.search_log_ingest, q.SEARCH_LOG_INGEST_SQL),
    (sl.search_log_merge_retries, q.SEARCH_LOG_MERGE_RETRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert same_rows(rows_of(job(spark, sf_dir)), duck(sql, sf_dir, ["query_log"]))


def test_retried_lines_are_kept_once(spark):
    files = {"d/part-1": "aab", "d/retry-1": "abcc", "d/retry-2": "cde", "e/retry-1": "a", "retry-3": "x", "/retry-3": "x", "d/retry-x/part": "a"}
    lines = spark.createDataFrame([(path, k, line) for path, text in files.items() for k, line in enumerate(text)], "path string, line_no long, line string")
    merged = sl.without_retried_lines(lines)
    kept = {"d/part-1": "aab", "d/retry-1": "cc", "d/retry-2": "de", "e/retry-1": "a", "retry-3": "x", "/retry-3": "x", "d/retry-x/part": "a"}
    found = {path: "".join(r.line for r in sorted(merged.collect(), key=lambda r: r.line_no) if r.path == path) for path in files}
    assert found == kept and same_rows(rows_of(sl.without_retried_lines(merged)), rows_of(merged))


def test_approximate_jobs_within_bounds(spark, sf_dir):
    valid = duck(q.VALID_SEARCH_LOG_SQL, sf_dir, ["query_log"])
    users = {r[3] for r in valid}
    est = sl.approx_distinct_search_users(spark, sf_dir).collect()[0].users
    assert abs(est - len(users)) <= 0.05 * len(users)

    ranks = sorted(r[5] for r in valid)
    n = len(ranks)
    for row in sl.approx_hit_rank_quantiles(spark, sf_dir).collect():
        lo = max(0, int((row.q - 0.01) * n) - 1)
        hi = min(n - 1, int((row.q + 0.01) * n) + 1)
        assert ranks[lo] <= row.hit_rank <= ranks[hi]

    from collections import Counter

    counts = Counter(r[4] for r in valid)
    got = {r.query_word: r.searches for r in sl.approx_top_query_words(spark, sf_dir).collect()}
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.005 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.005 * n


def test_ingest_rerun_replaces_rows(spark, sf_dir, tmp_path):
    from tidewater.session import new_database
    from tidewater.sources.tables import read_table

    db = new_database(spark, "rerun")
    lines = read_table(spark, sf_dir, "query_log")
    sl.ingest_search_log(lines, f"{db}.t", f"{db}.bad")
    sl.ingest_search_log(lines, f"{db}.t", f"{db}.bad")
    n_rows = spark.table(f"{db}.t").count()
    n_bad = spark.table(f"{db}.bad").count()
    assert n_rows + n_bad == lines.count()
    assert n_rows == len(duck(q.VALID_SEARCH_LOG_SQL, sf_dir, ["query_log"]))


def test_sessions_split_at_gaps(spark, tmp_path):
    import os

    from tidewater.plans.search_log import search_sessions_per_user

    rows = [
        ("00:00:01", "u1"), ("00:10:00", "u1"), ("00:40:01", "u1"), ("00:40:01", "u1"),
        ("23:59:59", "u1"), ("12:00:00", "u2"), ("25:00:00", "u2"), ("1:00:00", "u2"),
    ]
    lines = [("p", i, f"{t}\t{u}\tq\t1\t1\turl") for i, (t, u) in enumerate(rows)]
    folder = tmp_path / "tables"
    os.makedirs(folder)
    spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(str(folder / "query_log.parquet"))
    got = {r.user_id: (r.searches, r.sessions) for r in search_sessions_per_user(spark, str(folder)).collect()}
    assert got == {"u1": (5, 3), "u2": (1, 1)}
