"""The trie of conversations: every distinct beginning once, with the conversations that share it.

The turns of a conversation stand side by side in blocks of columns, and a SQL
``ROLLUP`` over the columns aggregates all beginnings together; ``grouping_id``
tells how many turns a group has.  A long conversation continues in further
blocks, each keyed by the node at which the one before it ended.  A node's
identity is its depth and two sums of hashes over the turns leading to it, so
the keys of all blocks are known at once and one pass covers any length.

Totals over subtrees come from a second pass over the same blocks.  Each node
belongs to the smallest of its conversations; the nodes of one owner form a
chain, and all that lies below a node is what its conversations own, less what
the node's owner has further up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import in_runs, looked_up, with_totals_before
from tidewater.session import checkpoint_root

#: Turns side by side in a block.
WIDTH = 8
NODE = "struct<depth:bigint,a:decimal(38,0),b:decimal(38,0)>"
TURN = "struct<a:bigint,b:bigint,chars:bigint>"


def with_positions(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv, position, role, text): each conversation's turns numbered from 0.

    Turns are ordered by ``turn_col``, null first, and equal ones by role and
    text.  A null role or text counts as empty; turns without a conversation
    are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text")))
    known = turns.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role, text)
    order = ["turn", "role", "text"]
    return with_totals_before(in_runs(known, "conv", *order), "conv", order, position=F.lit(1)).select("conv", "position", "role", "text")


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row for every distinct beginning, ``ends`` the node at which each conversation ends (conv, node)."""

    nodes: DataFrame
    ends: DataFrame


def _blocks(placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv, run, before, chars_before, t1, ..., t8): turns side by side, behind the node where the block begins."""
    # Hashes depend on the place, so that the same turns in another order lead elsewhere.
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")).cast("binary"), 256)
    codes = placed.select("conv", "position", digest.alias("digest"), F.char_length("text").cast("bigint").alias("chars"))
    codes = codes.select("conv", "position", "chars", *(F.xxhash64(F.lit(n), "position", "digest").alias(n) for n in "ab"))
    wide = {n: F.col(n).cast("decimal(20,0)") for n in "ab"}
    summed = with_totals_before(in_runs(codes, "conv", "position"), "conv", ["position"], sum_a=wide["a"], sum_b=wide["b"], chars_before=F.col("chars"))
    before = F.struct(F.col("position").alias("depth"), F.col("sum_a").alias("a"), F.col("sum_b").alias("b")).cast(NODE)
    cells = summed.select("conv", F.expr(f"position DIV {WIDTH}").alias("block"), F.struct("position", before.alias("before"), "chars_before", F.struct("a", "b", "chars").cast(TURN).alias("turn")).alias("cell"))
    cells = cells.groupBy("conv", "block").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
    filled = cells.select("conv", "cells.turn", F.col("cells")[0]["before"].alias("before"), F.col("cells")[0]["chars_before"].alias("chars_before"))
    root = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("a"), F.lit(0).alias("b")).cast(NODE)
    silent = conversations.join(placed.select("conv"), "conv", "left_anti").distinct()
    silent = silent.select("conv", F.array().cast(f"array<{TURN}>").alias("turn"), root.alias("before"), F.lit(0).cast("bigint").alias("chars_before"))
    columns = [F.get("turn", k).alias(f"t{k + 1}") for k in range(WIDTH)]
    return filled.unionByName(silent).select("conv", F.spark_partition_id().alias("run"), "before", "chars_before", *columns).checkpoint()


def _behind(before: Column, turns: Column) -> Column:
    """The node that ``turns`` lead to from the node ``before``."""
    def total(name: str) -> Column:
        return F.aggregate(turns, before[name], lambda sum_, turn: (sum_ + turn[name]).cast("decimal(38,0)"))

    return F.struct((before["depth"] + F.size(turns)).alias("depth"), total("a").alias("a"), total("b").alias("b")).cast(NODE)


def _rolled_up(blocks: DataFrame, **aggregates: str) -> DataFrame:
    """(node, parent, chars_before and the aggregates) for every beginning of the conversations in ``blocks``."""
    columns = ", ".join(f"t{k}" for k in range(1, WIDTH + 1))
    wanted = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    groups = blocks.sparkSession.sql(
        f"SELECT before, chars_before, array({columns}) AS turns, {WIDTH} - bit_count(grouping_id()) AS level, {wanted} "
        f"FROM {{blocks}} GROUP BY before, chars_before, ROLLUP ({columns})",
        blocks=blocks,
    )
    # Groups that end in an absent turn repeat a shorter one, as does the start of every block but the first.
    real = F.when(F.col("level") == 0, F.col("before.depth") == 0).otherwise(F.get("turns", F.col("level") - 1).isNotNull())
    turns, elder = F.slice("turns", 1, F.col("level")), F.slice("turns", 1, F.greatest(F.col("level") - 1, F.lit(0)))
    chars_before = F.aggregate(elder, F.col("chars_before"), lambda n, turn: n + turn["chars"])
    return groups.where(real).select(
        _behind(F.col("before"), turns).alias("node"),
        F.when(F.col("level") > 0, _behind(F.col("before"), elder)).alias("parent"),
        chars_before.alias("chars_before"),
        *aggregates,
    )


def prefix_trie(placed: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``placed`` (conv, position, role, text; see ``with_positions``).

    ``conversations`` (conv) may name further ones, which have no turn and end
    at the root.  Columns of the nodes: ``node``; ``depth``, its number of
    turns; ``conv_id``, the smallest conversation that begins so;
    ``parent_conv_id``, the parent's, null for the root; ``n_convs``;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree,
    itself included; ``saved_chars``, the characters that need not be stored or
    computed again because conversations share the turns of the subtree.
    Without any conversation there is no node.
    """
    checkpoint_root(placed.sparkSession)
    blocks = _blocks(placed, placed.select("conv") if conversations is None else conversations)
    nodes = _rolled_up(blocks, conv_id="min(conv)", n_convs="count(*)").withColumn("run", F.spark_partition_id()).checkpoint()
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    shape = nodes.select("node", "conv_id", "chars_before").join(children, "node", "left")

    turns = F.filter(F.array(*(f"t{k}" for k in range(1, WIDTH + 1))), lambda t: t.isNotNull())
    chars = F.aggregate(turns, F.lit(0).cast("bigint"), lambda n, turn: n + turn["chars"])
    ends = blocks.groupBy("conv").agg(F.max(_behind(F.col("before"), turns)).alias("node"), F.sum(chars).alias("length"))
    owned = shape.groupBy(F.col("conv_id").alias("conv")).agg(F.min("chars_before").alias("owned_from"), F.count_if(F.col("n_children").isNull()).alias("leaves"))
    owners = ends.join(owned, "conv", "left").select("conv", "length", F.coalesce("owned_from", "length").alias("owned_from"), F.coalesce("leaves", F.lit(0)).alias("leaves"))

    below = _rolled_up(
        looked_up(blocks, "conv", owners),
        shared="sum(length)",
        own="sum(length - owned_from)",
        n_leaves="sum(leaves)",
        owner="min(struct(conv, owned_from))",
    ).select("node", "shared", "own", "n_leaves", "owner.owned_from")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = looked_up(nodes, "parent", parents).join(children, "node", "left").join(below, "node")
    # What the members hold from here on, less one copy of every turn in the subtree.
    held, distinct = F.col("shared") - F.col("n_convs") * F.col("chars_before"), F.col("own") - (F.col("chars_before") - F.col("owned_from"))
    full = full.select(
        "node", F.col("node.depth").alias("depth"), "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", (held - distinct).alias("saved_chars")
    )
    return Trie(full, ends.select("conv", "node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, digest): lower-case hex SHA-256 of the conversations that end at each node, ascending and joined by commas.

    Each run of conversations is joined by itself, and a node's runs are hashed
    one after the other, so a node where very many conversations end needs no
    more memory than a few of its runs.
    """
    runs = in_runs(ends, "node", "conv").groupBy("node", "run").agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("convs"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for at, convs in zip(batch.column("node").to_pylist(), batch.column("convs")):
                if at == node:
                    state.update(b",")
                else:
                    if node is not None:
                        nodes.append(node), digests.append(state.hexdigest())
                    node, state = at, sha256()
                state.update(convs.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.schema.field("node").type), pa.array(digests, pa.string())], ["node", "digest"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], batch.schema.field("node").type), pa.array([state.hexdigest()], pa.string())], ["node", "digest"])

    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "convs").mapInArrow(digest, f"node {NODE}, digest string")
