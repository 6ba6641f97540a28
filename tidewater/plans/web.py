"""Jobs over crawled pages: links, resolution, html filter, frontier, crawl, ranks, in-links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.urls import url_host
from tidewater.operators import links as lk
from tidewater.operators.communities import core_numbers, mutual_groups
from tidewater.operators.graph import pagerank
from tidewater.operators.search_index import inverted_index, visible_text
from tidewater.sources.tables import read_table

HUB_HOST = "hub.portal.test"


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.extract_links(pages(spark, data_dir))


def resolve_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.resolve_links(lk.extract_links(pages(spark, data_dir)))


def html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.html_pages(pages(spark, data_dir)).select("url", "fetched_at", "status", "html")


def link_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute web links found on stored pages that are not stored yet."""
    p = pages(spark, data_dir)
    return lk.link_frontier(lk.resolve_links(lk.extract_links(p)), lk.stored_urls(p), lk.web_scope())


def reachable_pages(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Breadth-first crawl from the hub pages, least depth per reached url."""
    p = pages(spark, data_dir)
    return lk.reachable_pages(p, lk.hub_seeds(p, HUB_HOST), max_depth)


def site_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped PageRank (0.85, 50 rounds) over links between stored pages."""
    edges = lk.page_edges(pages(spark, data_dir)).select(F.col("url").alias("src"), F.col("target").alias("dst"))
    return pagerank(edges, 50, damping=0.85).select(F.col("id").alias("url"), "rank")


def page_inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct linking pages per link target."""
    return lk.inlink_counts(lk.resolve_links(lk.extract_links(pages(spark, data_dir))))


def broken_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose target is a stored page that failed (status 400 or more) when it was last fetched."""
    p = pages(spark, data_dir)
    latest = p.groupBy("url").agg(F.max(F.struct("fetched_at", "status"))["status"].alias("status"))
    failed = latest.where("status >= 400").withColumnRenamed("url", "target")
    return lk.resolve_links(lk.extract_links(p)).join(failed, "target").select("url", "target", "status")


def page_host_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between hosts: distinct linking pages and distinct (page, target) links per host pair."""
    edges = lk.resolve_links(lk.extract_links(pages(spark, data_dir)))
    hosts = edges.select(
        url_host(F.col("url")).alias("src_host"), url_host(F.col("target")).alias("dst_host"), "url"
    ).where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())
    per_page = hosts.groupBy("src_host", "dst_host", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("src_host", "dst_host").agg(F.count(F.lit(1)).alias("pages"), F.sum("n").alias("links"))


def page_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every html page, as last fetched, with its count and its weight for ranking pages by the word."""
    stored = lk.html_pages(pages(spark, data_dir)).where("html IS NOT NULL")
    latest = stored.groupBy("url").agg(F.max(F.struct("fetched_at", "html"))["html"].alias("html"))
    return inverted_index(latest.select("url", visible_text(F.col("html")).alias("text")))


def link_mutual_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vertices of the link graph that all reach each other; rank that enters a closed group stays there."""
    return mutual_groups(read_table(spark, data_dir, "link_edges"))


def link_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each vertex sits in the densely linked core of the link graph."""
    return core_numbers(read_table(spark, data_dir, "link_edges"))


def pagerank_undamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty undamped rounds over the edge list; vertices receiving nothing drop out."""
    return pagerank(read_table(spark, data_dir, "link_edges"), 50)


def pagerank_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty rounds with damping 0.85, keeping every vertex of the edge list."""
    return pagerank(read_table(spark, data_dir, "link_edges"), 50, damping=0.85)
