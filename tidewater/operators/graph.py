"""PageRank over an edge table ``(src, dst)``.

Distinct edges are weighted by their multiplicity over the source's out-degree,
hash-partitioned by source once and cached.  Each round joins the ranks to them
and sums what every vertex receives; only ranks and partially aggregated sums
are shuffled.  Every few rounds the ranks are checkpointed to the shared
checkpoint folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def _each_bucket(buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), buckets - 1)).alias("salt")


def weighted_edges(edges: DataFrame, bucket_edges: int) -> tuple[DataFrame, DataFrame | None]:
    """``(src, salt, dst, w)`` for distinct ``edges`` (src, dst, m), and the sources that are salted, if any.

    A source with more than ``bucket_edges`` targets is split over several
    salts before anything is joined by source; all other edges have salt 0.
    There are at most edges / ``bucket_edges`` salted sources.
    """
    degrees = edges.groupBy("src").agg(F.sum("m").alias("degree"), F.ceil(F.count("*") / bucket_edges).cast("int").alias("buckets")).checkpoint()
    hot = degrees.where("buckets > 1").select("src", "buckets")
    if hot.isEmpty():
        return edges.join(degrees, "src").select("src", F.lit(0).alias("salt"), "dst", (F.col("m") / F.col("degree")).alias("w")), None
    salt = F.pmod(F.xxhash64("dst"), F.coalesce("buckets", F.lit(1))).cast("int")
    salted = edges.join(hot, "src", "left").select("src", salt.alias("salt"), "dst", "m")
    weighted = salted.join(degrees.select("src", "degree", _each_bucket(F.col("buckets"))), ["src", "salt"])
    return weighted.select("src", "salt", "dst", (F.col("m") / F.col("degree")).alias("w")), hot


def kept_edges(weighted: DataFrame, hot: DataFrame | None) -> DataFrame:
    """The weighted edges partitioned as the rounds join them, and cached: no round shuffles them again."""
    partitions = int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = weighted.repartition(partitions, "src", *(["salt"] if hot else [])).cache()
    kept.count()
    return kept


def contributions(ranks: DataFrame, kept: DataFrame, hot: DataFrame | None) -> DataFrame:
    """``(id, c)``: what each edge passes on to its target."""
    if hot is None:
        joined = ranks.join(kept, ranks["id"] == kept["src"])
    else:
        salted = ranks.join(hot, ranks["id"] == hot["src"], "left").select("id", _each_bucket(F.coalesce("buckets", F.lit(1))), "rank")
        joined = salted.join(kept, (salted["id"] == kept["src"]) & (salted["salt"] == kept["salt"]))
    return joined.select(F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("c"))


def pagerank(edges: DataFrame, iterations: int = 50, damping: float | None = None, checkpoint_every: int = 10, bucket_edges: int = 1_000_000) -> DataFrame:
    """Ranks ``(id, rank)`` after ``iterations`` rounds over ``edges`` (``src``, ``dst``).

    Without ``damping`` the ranks are undamped: sources start at 1.0, a
    vertex's new rank is the sum it receives, and a vertex receiving nothing
    drops out.  With ``damping`` d, every vertex of the edge list starts at 1.0
    and keeps a rank of ``(1 - d) + d * received``.  Repeated edges count
    separately and self-loops count.

    ``edges`` is evaluated once.  No task holds more than about
    ``bucket_edges`` edges of one source: the edges of a source above that are
    spread over buckets, and its rank is repeated once for each.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.select(F.col("src").cast("string"), F.col("dst").cast("string")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")).checkpoint()
    weighted, hot = weighted_edges(edges, bucket_edges)
    kept = kept_edges(weighted, hot)
    vertices = edges.select(F.col("src").alias("id"))
    if damping is not None:
        vertices = vertices.union(edges.select("dst"))
    vertices = vertices.distinct().checkpoint()
    ranks = vertices.withColumn("rank", F.lit(1.0))
    for i in range(1, iterations + 1):
        sent = contributions(ranks, kept, hot)
        if damping is None:
            ranks = sent.groupBy("id").agg(F.sum("c").alias("rank"))
        else:
            received = sent.unionByName(vertices.withColumn("c", F.lit(0.0)))
            ranks = received.groupBy("id").agg((F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("rank"))
        if i % checkpoint_every == 0 or i == iterations:
            ranks = ranks.checkpoint()
    kept.unpersist()
    return ranks
