"""A Merkle manifest of a dataset: one root for all rows, and for every row a witness that it belongs to it.

The rows of a part (a language, say) are leaves in the order of their
identifiers.  Every eight consecutive nodes become one, level by level, until
one is left; the parts' roots in turn are the leaves of one more tree.

A task appends the leaves of an aligned block one after the other.  A new node
starts its witness with the siblings before it in its open subtree, and each
sibling that is completed later extends it.  Block roots are leaves to the next
round of blocks, so a few rounds cover any number of rows.  On the way back
every block's witnesses are extended by that of its root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import in_runs, with_totals_before
from tidewater.session import checkpoint_root

ARITY = 8
WITNESS = "array<struct<before:string,after:string>>"
WITNESS_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Lower-case hex SHA-256 of a row's values: each as its length in UTF-8 bytes, a colon and its text, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def sibling_text(witness: Column) -> Column:
    """All digests of a witness, from the leaf's level up and left to right."""
    return F.array_join(F.transform(witness, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and a witness; it equals the manifest's root only for an unchanged row."""
    return F.aggregate(witness, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


class OpenTree:
    """A tree that grows by appended leaves and keeps every leaf's witness up to date."""

    def __init__(self) -> None:
        self.open: list[list[tuple[str, list[str], list[int]]]] = [[]]
        self.witnesses: list[list[list[str]]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, leaf, [len(self.witnesses) - 1])

    def _add(self, level: int, digest: str, leaves: list[int]) -> None:
        """Add a node to the run that is open at its level; ``leaves`` are those below it, which share its step."""
        if level == len(self.open):
            self.open.append([])
        run = self.open[level]
        step = ["".join(sibling for sibling, _, _ in run), ""]
        for _, earlier, _ in run:
            earlier[1] += digest
        for leaf in leaves:
            self.witnesses[leaf].append(step)
        run.append((digest, step, leaves))
        if len(run) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self._add(level + 1, sha256("".join(digest for digest, _, _ in run).encode()).hexdigest(), [leaf for _, _, leaves in run for leaf in leaves])

    def finish(self, levels: int) -> str:
        """Close the runs below ``levels`` as they are; returns the root, and leaves each witness with so many steps."""
        for level in range(levels):
            if self.open[level]:
                self._close(level)
        for witness in self.witnesses:
            del witness[levels:]
        return self.open[levels][0][0]


def levels_of(leaves: int, most: int) -> int:
    """Levels above the leaves of a block, in a tree of so many leaves: a tree of several blocks has ``most`` in all of them."""
    levels = 0
    while levels < most and ARITY**levels < leaves:
        levels += 1
    return levels


def grown(table: pa.Table, most: int) -> tuple[pa.Table, OpenTree, str]:
    """The block's nodes in order, with their tree and its root."""
    table = table.take(pa.array(np.argsort(table.column("position").to_numpy(), kind="stable")))
    tree = OpenTree()
    for node in table.column("node").to_pylist():
        tree.append(node)
    return table, tree, tree.finish(levels_of(table.column("total")[0].as_py(), most))


def block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks of ``nodes`` (tree, position, total, node), as nodes of the next round."""

    def root(key: tuple, table: pa.Table) -> pa.Table:
        total = table.column("total")[0].as_py()
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "total": [-(-total // ARITY**levels)], "node": [grown(table, levels)[2]]})

    nodes = nodes.select("tree", "position", "total", "node", F.expr(f"position DIV {ARITY**levels}").alias("block"))
    return nodes.groupBy("tree", "block").applyInArrow(root, "tree string, position long, total long, node string")


def witnessed(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the columns of ``above`` (tree, position, subroot, root, witness), which has a row for each of their blocks."""
    kept = [f for f in nodes.schema if f.name != "total"]

    def extend(below: pa.Table, over: pa.Table) -> pa.Table:
        below, tree, _ = grown(below, levels)
        upper = over.column("witness")[0].as_py()
        steps = [[*({"before": before, "after": after} for before, after in witness), *upper] for witness in tree.witnesses]
        columns = {f.name: below.column(f.name) for f in kept}
        columns |= {c: pa.array([over.column(c)[0].as_py()] * len(below), pa.string()) for c in ("subroot", "root")}
        return pa.table(columns | {"witness": pa.array(steps, WITNESS_TYPE)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    blocks = nodes.withColumn("block", F.expr(f"position DIV {ARITY**levels}")).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "position")).applyInArrow(extend, f"{schema}, subroot string, root string, witness {WITNESS}")


def rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the roots of each round of blocks, until there is one for every tree."""
    found = [nodes, block_roots(nodes, levels).checkpoint()]
    while found[-1].where("total > 1").limit(1).count():
        found.append(block_roots(found[-1], levels).checkpoint())
    return found


def manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", part_col: str = "lang", carried: Sequence[str] = (), block_levels: int = 4
) -> DataFrame:
    """Every row's leaf, roots and witness; one row for every input row.

    ``columns`` are the ones that a leaf vouches for.  Columns: ``id``; ``leaf``
    (see ``row_digest``); ``subroot``, the root of the row's part; ``root``, that
    of the dataset; ``witness``, for each level the digests before and after the
    row's own node; and the ``carried`` columns.  Rows with a null part form one
    that comes first; null identifiers come first in their part, and rows that
    repeat an identifier follow each other by leaf.  A dataset of one row has
    its leaf as root and an empty witness.  A task grows blocks of that many
    levels, 4096 rows by default.
    """
    checkpoint_root(docs.sparkSession)
    part = F.col(part_col).cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), part), F.lit("-")).alias("tree"),  # sorts null first
        F.col(id_col).alias("id"),
        row_digest(columns).alias("node"),
        F.struct(*(docs[c] for c in carried)).alias("carried") if carried else F.lit(None).cast("string").alias("carried"),
    )
    placed = with_totals_before(in_runs(leaves, "tree", "id", "node"), "tree", ["id", "node"], position=F.lit(1))
    nodes = placed.select("tree", "position", F.col("position_in_all").alias("total"), "node", "id", "carried")
    parts = rounds(nodes, block_levels)

    subroots = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.col("node"))
    tops = with_totals_before(in_runs(subroots, "part"), "tree", ["part"], position=F.lit(1))
    tops = rounds(tops.select("tree", "position", F.col("position_in_all").alias("total"), "node", "part"), block_levels)
    no_steps = F.array().cast(WITNESS)
    above = tops[-1].select("tree", F.lit(0).cast("long").alias("position"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), no_steps.alias("witness"))
    for level in reversed(tops[:-1]):
        above = witnessed(level, above, block_levels)
    above = above.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("node").alias("subroot"), "root", "witness")
    for level in reversed(parts[:-1]):
        above = witnessed(level, above, block_levels)
    return above.select("id", F.col("node").alias("leaf"), "subroot", "root", "witness", *(F.col("carried")[c].alias(c) for c in carried))
