from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest as m


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """(root, witnesses) built level by level from all nodes at once."""
    at, witnesses = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = nodes[k - k % 8 : k - k % 8 + 8]
            witnesses[leaf].append(("".join(run[: k % 8]), "".join(run[k % 8 + 1 :])))
        nodes, at = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], witnesses


def expected(rows):
    """``rows`` are (id, part, text)."""
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    keyed = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    parts = [[(r[0], leaf(r)) for r in part] for _, part in groupby(keyed, key=lambda r: r[1])]
    trees = [plain_tree([node for _, node in part]) for part in parts]
    root, above = plain_tree([r for r, _ in trees])
    return sorted(((i, node, subroot, root, w + up) for part, (subroot, ws), up in zip(parts, trees, above) for (i, node), w in zip(part, ws)), key=repr)


def found(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("node", F.lit("clash")).withColumn("tree", F.lit(1)).repartition(3)
    return sorted(((r.id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in m.manifest(df, ["doc_id", "lang", "text"], **options).collect()), key=repr)


@pytest.mark.parametrize("size", [1, 8, 9, 64, 65, 700])
def test_appended_trees_equal_trees_built_at_once(size):
    nodes, tree = [digest(str(k)) for k in range(size)], m.OpenTree()
    for node in nodes:
        tree.append(node)
    assert (tree.finish(m.levels_of(size, 4)), [[tuple(s) for s in w] for w in tree.witnesses]) == plain_tree(nodes)


def test_parts_of_several_blocks(spark):
    langs = ["en"] * 600 + ["de"] * 64 + [None] * 9 + ["fr"] + [f"l{k}" for k in range(8)]
    rows = [(k * 7919 % 1009, lang, f"text {k}") for k, lang in enumerate(langs)]
    assert found(spark, rows, block_levels=1) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, "en", None), (1, "en", None), (1, "en", ""), (None, "en", "é"), (2, None, "x" * 100_000), (None, None, "-"), (3, "", "a")]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows[:1]) == expected(rows[:1]) and found(spark, rows[:1])[0][4] == []
    assert found(spark, []) == []


def test_changed_rows_do_not_lead_to_the_root(spark):
    df = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("lang"), F.concat(F.lit("Text "), "id").alias("text"))
    copy = df.withColumn("copied", m.row_digest(["doc_id", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))]))
    rows = m.manifest(copy, ["doc_id", "text"], carried=["copied"]).select("id", "root", m.folded(F.col("copied"), F.col("witness")).alias("folded"), m.sibling_text(F.col("witness")).alias("siblings")).collect()
    assert len({r.root for r in rows}) == 1 and all((r.folded == r.root) == (r.id % 5 != 0) and len(r.siblings) % 64 == 0 for r in rows)
