"""Physical-plan checks: JVM-side evaluation, no pair-producing joins, top-k without a global sort."""

from __future__ import annotations

import pytest

from tidewater.plans import auctions, documents, incidents, matrices, search_log, web, words

LAZY_JOBS = [
    documents.top_document_words,
    search_log.search_user_counts,
    search_log.search_top_queries,
    search_log.search_top_users,
    search_log.search_hourly_volume,
    search_log.search_sessions_per_user,
    search_log.first_result_click_rate,
    search_log.approx_hit_rank_quantiles,
    auctions.auction_summary,
    auctions.auction_price_vs_open,
    incidents.incident_top_categories,
    incidents.incident_district_weekday,
    words.word_counts,
    words.tokenize_messages,
    words.top_words_per_window,
    web.extract_page_links,
    web.resolve_page_links,
    web.link_frontier,
    web.page_inlink_counts,
    matrices.matrix_multiply,
    matrices.matrix_shapes,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plan_stays_on_the_jvm_without_pair_joins(spark, sf_dir, job):
    plan = physical_plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize(
    "job", [documents.top_document_words, search_log.search_top_queries, search_log.search_top_users, incidents.incident_top_categories], ids=lambda j: j.__name__
)
def test_top_k_without_global_sort(spark, sf_dir, job):
    plan = physical_plan(job(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_per_window_top_k_limits_before_shuffle(spark, sf_dir):
    plan = physical_plan(words.top_words_per_window(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = physical_plan(search_log.search_top_users(spark, sf_dir))
    assert "ReadSchema: struct<line:string>" in plan
    plan = physical_plan(words.word_counts(spark, sf_dir))
    assert "ReadSchema: struct<value:string>" in plan


def test_counts_aggregate_before_the_shuffle(spark, sf_dir):
    plan = physical_plan(search_log.search_top_users(spark, sf_dir))
    assert "partial_count" in plan
