"""Link analysis over stored pages ``(url, headers, html)``.

Re-expresses a crawler as joins: links are extracted and resolved once into
an edge table, a frontier is an anti-join against the stored urls, and a
breadth-first crawl is a loop of frontier joins whose rounds are written out
so each round starts from a short plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.urls import is_html, quoted_links, resolve_link, url_host
from tidewater.session import new_work_dir


def extract_links(pages: DataFrame) -> DataFrame:
    """Distinct ``(url, link)`` pairs of the pages' quoted src/href values."""
    return pages.select("url", F.explode(quoted_links(F.col("html"))).alias("link")).distinct()


def resolve_links(links: DataFrame) -> DataFrame:
    """Distinct ``(url, target)`` with every link made absolute against its page."""
    resolved = links.select("url", resolve_link(F.col("url"), F.col("link")).alias("target"))
    return resolved.where(F.col("target").isNotNull()).distinct()


def html_pages(pages: DataFrame) -> DataFrame:
    """Rows whose ``Content-Type`` header says text/html."""
    return pages.where(is_html(F.col("headers")))


def stored_urls(pages: DataFrame) -> DataFrame:
    return pages.select("url").distinct()


def link_frontier(links: DataFrame, visited: DataFrame, scope: Column | None = None) -> DataFrame:
    """Distinct targets in ``scope`` that are not ``visited`` urls, as ``url``."""
    targets = links.select(F.col("target").alias("url"))
    if scope is not None:
        targets = targets.where(scope)
    return targets.distinct().join(visited.select("url"), "url", "left_anti")


def web_scope() -> Column:
    return F.col("url").startswith("http://") | F.col("url").startswith("https://")


def page_edges(pages: DataFrame, followable_only: bool = False) -> DataFrame:
    """Distinct ``(url, target)`` links between stored pages."""
    source = html_pages(pages) if followable_only else pages
    edges = resolve_links(extract_links(source))
    return edges.join(stored_urls(pages).withColumnRenamed("url", "target"), "target", "left_semi").select("url", "target")


def inlink_counts(edges: DataFrame) -> DataFrame:
    """Distinct linking pages per target, from distinct ``(url, target)`` pairs."""
    return edges.groupBy("target").agg(F.count(F.lit(1)).alias("pages"))


def reachable_pages(pages: DataFrame, seeds: DataFrame, max_depth: int, work: str | None = None) -> DataFrame:
    """Breadth-first crawl: each stored url reached from ``seeds`` with its least depth.

    Only html pages are followed.  Every round joins the new frontier to the
    edge table and anti-joins everything reached so far; rounds are written to
    the work folder so the plan never grows, and the loop stops at an empty
    frontier or at ``max_depth``.
    """
    spark = pages.sparkSession
    work = work or new_work_dir(spark, "crawl")
    edges_path = f"{work}/edges"
    page_edges(pages, followable_only=True).write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    seeds.select("url").distinct().withColumn("depth", F.lit(0)).write.parquet(f"{work}/depth=0")
    reached = spark.read.parquet(f"{work}/depth=0")
    frontier = reached
    for depth in range(1, max_depth + 1):
        nxt = (
            frontier.select("url")
            .join(edges, "url")
            .select(F.col("target").alias("url"))
            .distinct()
            .join(reached.select("url"), "url", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        path = f"{work}/depth={depth}"
        nxt.write.parquet(path)
        frontier = spark.read.parquet(path)
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier)
    return reached.select("url", F.col("depth").cast("int"))


def hub_seeds(pages: DataFrame, host: str) -> DataFrame:
    """Stored urls whose host is ``host``."""
    return stored_urls(pages).where(url_host(F.col("url")) == host)
