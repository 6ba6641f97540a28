"""Tightly linked parts of a directed graph, by repeated exchange between neighbours.

Every round is a join of the edges to the vertices that changed and a partial
aggregate by vertex, and its result is checkpointed.  Rounds go on until nothing
changes, so there is no limit on the length of paths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def spread_least(values: DataFrame, edges: DataFrame) -> DataFrame:
    """``values`` (id, value, changed) after every vertex has passed its value on along ``edges`` (src, dst), the least one winning.

    Only vertices marked ``changed`` have something to pass on at first.
    """
    while not values.where("changed").isEmpty():
        sent = values.where("changed").join(edges, F.col("id") == F.col("src")).select(F.col("dst").alias("id"), "value", F.lit(None).alias("own"))
        met = values.select("id", "value", F.col("value").alias("own")).union(sent).groupBy("id").agg(F.min("value").alias("value"), F.max("own").alias("own"))
        values = met.where("own IS NOT NULL").select("id", "value", (F.col("value") < F.col("own")).alias("changed")).checkpoint()
    return values.select("id", "value")


def without_dead_ends(edges: DataFrame) -> DataFrame:
    """``edges`` less those that cannot be part of a cycle since nothing leads to their start or on from their end."""
    while True:
        before = edges.count()
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst").checkpoint()
        if edges.count() >= 0.9 * before:  # what is left goes with the colours
            return edges


def mutual_groups(edges: DataFrame) -> DataFrame:
    """Strongly connected components of ``edges`` (src, dst): vertices that all reach each other.

    Columns: ``id``; ``group_id``, the smallest identifier of the group;
    ``size``; ``closed``, true when no edge leaves the group.  Repeated edges
    and self-loops change nothing; edges with a null end are ignored.

    Each pass colours every vertex with the smallest one that reaches it.  The
    vertices of a colour that lead back to the vertex it is named for form a
    group.  The rest goes on to the next pass, with edges between vertices of
    one colour only, since no group spans two.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select("src", "dst").dropna().distinct().checkpoint()
    vertices = given.select(F.col("src").alias("id")).union(given.select("dst")).distinct()
    left, found = without_dead_ends(given.where("src != dst")), []
    while not left.isEmpty():
        ids = left.select(F.col("src").alias("id")).union(left.select("dst")).distinct()
        colours = spread_least(ids.select("id", F.col("id").alias("value"), F.lit(True).alias("changed")), left).withColumnRenamed("value", "colour")
        of_src, of_dst = (colours.select(F.col("id").alias(end), F.col("colour").alias(f"{end}_colour")) for end in ("src", "dst"))
        inside = left.join(of_src, "src").join(of_dst, "dst").where("src_colour = dst_colour").select("src", "dst").checkpoint()
        leads_back = F.when(F.col("id") == F.col("colour"), 0).otherwise(1)
        back = spread_least(colours.select("id", leads_back.alias("value"), (leads_back == 0).alias("changed")), inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        group = back.where("value = 0").join(colours, "id").select("id", F.col("colour").alias("group_id")).checkpoint()
        found.append(group)
        done = group.select("id")
        left = inside.join(done.withColumnRenamed("id", "src"), "src", "left_anti").join(done.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst")
        left = without_dead_ends(left)
    if found:
        grouped = vertices.join(reduce(DataFrame.union, found), "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    else:
        grouped = vertices.select("id", F.col("id").alias("group_id"))
    grouped = grouped.checkpoint()
    ends = [grouped.select(F.col("id").alias(end), F.col("group_id").alias(f"{end}_group")) for end in ("src", "dst")]
    open_groups = given.join(ends[0], "src").join(ends[1], "dst").where("src_group != dst_group").select(F.col("src_group").alias("group_id"), F.lit(False).alias("closed")).distinct()
    groups = grouped.groupBy("group_id").agg(F.count("*").alias("size")).join(open_groups, "group_id", "left").select("group_id", "size", F.coalesce("closed", F.lit(True)).alias("closed"))
    return grouped.join(groups, "group_id").select("id", "group_id", "size", "closed")


def core_numbers(edges: DataFrame) -> DataFrame:
    """How deep each vertex of ``edges`` (src, dst) sits in the densely linked core of the graph.

    Columns: ``id``; ``neighbours``, the vertices joined to it in either
    direction; ``core``, the largest k for which it belongs to a set of vertices
    that all have k neighbours in the set.  Repeated edges and self-loops change
    nothing; edges with a null end are ignored.

    The number of neighbours is a first bound.  A vertex can only have core k if
    k of its neighbours can, so every round lowers the bounds to what the
    neighbours' bounds allow, until they hold.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select("src", "dst").dropna()
    ids = given.select(F.col("src").alias("id")).union(given.select("dst")).distinct()
    linked = given.where("src != dst")
    pairs = linked.union(linked.select("dst", "src")).distinct().checkpoint()
    degrees = pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("neighbours"))
    bounds, total = degrees.select("id", F.col("neighbours").alias("core")).checkpoint(), None
    while (now := bounds.agg(F.sum("core")).first()[0]) != total:
        total = now
        # Neighbours are counted by bound, of which a vertex sees few, and not listed.
        seen = pairs.join(bounds, F.col("src") == F.col("id")).groupBy("dst", "core").agg(F.count("*").alias("n"))
        as_high = F.expr("sum(n) OVER (PARTITION BY dst ORDER BY core DESC)")
        allowed = seen.select("dst", F.least("core", as_high).alias("core")).groupBy(F.col("dst").alias("id")).agg(F.max("core").alias("allowed"))
        bounds = bounds.join(allowed, "id").select("id", F.least("core", "allowed").alias("core")).checkpoint()
    none = F.lit(0).cast("long")
    return ids.join(degrees, "id", "left").join(bounds, "id", "left").select("id", F.coalesce("neighbours", none).alias("neighbours"), F.coalesce("core", none).alias("core"))
