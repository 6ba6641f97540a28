"""Dense matrices stored as rows ``(problem, side, row_idx, vals)``.

Products are computed block by block: Spark brings the pieces of rows and
columns that meet in a block of the product to one task, which multiplies them.
Shapes are checked first and invalid problems reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024  # rows and columns of a block: 8 MB of doubles


def cells(rows: DataFrame) -> DataFrame:
    """``(problem, side, i, j, v)``: one row per stored element, nulls kept."""
    return rows.select("problem", "side", F.col("row_idx").alias("i"), F.posexplode("vals").alias("j", "v")).select(
        "problem", "side", "i", F.col("j").cast("bigint"), "v"
    )


def matrix_shape(rows: DataFrame) -> DataFrame:
    """``n_rows`` (largest row index + 1) and ``n_cols`` (longest row) per (problem, side)."""
    return rows.groupBy("problem", "side").agg(
        (F.max("row_idx") + 1).cast("bigint").alias("n_rows"),
        F.max(F.size("vals")).cast("bigint").alias("n_cols"),
    )


def matrix_row(rows: DataFrame, index: int) -> DataFrame:
    """Row ``index`` of every stored matrix as ``(problem, side, j, v)``."""
    return rows.where(F.col("row_idx") == index).select(
        "problem", "side", F.posexplode("vals").alias("j", "v")
    ).select("problem", "side", F.col("j").cast("bigint"), "v")


def matrix_column(rows: DataFrame, index: int) -> DataFrame:
    """Column ``index`` of every stored matrix as ``(problem, side, i, v)``."""
    return rows.where(F.size("vals") > index).select(
        "problem", "side", F.col("row_idx").alias("i"), F.col("vals").getItem(index).alias("v")
    )


def check_problems(rows: DataFrame) -> DataFrame:
    """``(problem, valid, reason)`` for every problem, and the rows and columns of a valid one's product, from one aggregate over its rows.

    ``(problem, side, row_idx)`` identifies a stored row, so a side's indices
    are exactly 0..n-1 when the smallest is 0 and the largest is n - 1.
    """

    def on(side: str, col):
        return F.when(F.col("side") == side, col)

    stats = []
    for side, p in (("left", "l"), ("right", "r")):
        stats += [
            F.count(on(side, F.lit(1))).alias(f"{p}_n"),
            F.min(on(side, F.col("row_idx"))).alias(f"{p}_lo"),
            F.max(on(side, F.col("row_idx"))).alias(f"{p}_hi"),
            F.min(on(side, F.size("vals"))).alias(f"{p}_min_len"),
            F.max(on(side, F.size("vals"))).alias(f"{p}_max_len"),
            F.max(on(side, F.exists("vals", lambda x: x.isNull()).cast("int"))).alias(f"{p}_nulls"),
        ]
    agg = rows.groupBy("problem").agg(*stats)

    def dense(p: str):
        return (F.col(f"{p}_lo") == 0) & (F.col(f"{p}_hi") == F.col(f"{p}_n") - 1)

    reason = (
        F.when(F.col("l_n") == 0, "missing left side")
        .when(F.col("r_n") == 0, "missing right side")
        .when(~dense("l") | ~dense("r"), "row indices are not 0..n-1")
        .when((F.col("l_min_len") != F.col("l_max_len")) | (F.col("r_min_len") != F.col("r_max_len")), "rows differ in length")
        .when((F.col("l_nulls") > 0) | (F.col("r_nulls") > 0), "null element")
        .when(F.col("l_min_len") != F.col("r_n"), "inner dimensions differ")
    )
    return agg.select(
        "problem", reason.isNull().alias("valid"), reason.alias("reason"), F.col("l_n").alias("n_rows"), F.col("r_min_len").alias("n_cols")
    )


def block_pieces(rows: DataFrame, block: int) -> DataFrame:
    """The rows of valid problems, cut to ``block`` values and repeated for every block of the product that needs them.

    Product block ``(bi, bj)`` is the sum over ``bt`` of left block ``(bi, bt)`` times right block ``(bt, bj)``.
    """
    shapes = check_problems(rows).where("valid AND n_cols > 0").select("problem", "n_rows", "n_cols")
    is_left = F.col("side") == "left"

    def blocks(length):
        return F.explode(F.sequence(F.lit(0), F.floor((length - 1) / block).cast("int")))

    own = F.floor(F.col("row_idx") / block).cast("int")
    pieces = (
        rows.where(F.col("side").isin("left", "right"))
        .join(shapes, "problem")
        .withColumn("_piece", blocks(F.size("vals")))
        .withColumn("_copy", blocks(F.when(is_left, F.col("n_cols")).otherwise(F.col("n_rows"))))
    )
    return pieces.select(
        "problem",
        F.when(is_left, own).otherwise(F.col("_copy")).alias("bi"),
        F.when(is_left, F.col("_copy")).otherwise(F.col("_piece")).alias("bj"),
        F.when(is_left, F.col("_piece")).otherwise(own).alias("bt"),
        "side",
        "row_idx",
        F.slice("vals", F.col("_piece") * block + 1, block).cast("array<double>").alias("vals"),
    )


def multiply(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(problem, i, j, v)``: every cell of left x right for each valid problem, zeros included.

    A task holds one block of the product and the two blocks being multiplied,
    whatever the size of the matrices and the number of problems.
    """
    keys = ["problem", "bi", "bj"]

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (piece for frame in frames for piece in frame.itertuples(index=False, name=None))
        for (problem, bi, bj), of_block in groupby(pieces, itemgetter(0, 1, 2)):
            total = 0.0
            for _, factors in groupby(of_block, itemgetter(3)):
                left, right = (np.array([piece[6] for piece in side]) for _, side in groupby(factors, itemgetter(4)))
                total = total + left @ right
            i = np.arange(len(total)) + bi * block
            yield pd.DataFrame({"problem": problem, "i": i, "first_j": bj * block, "v": list(total)})

    ordered = block_pieces(rows, block).repartition(*keys).sortWithinPartitions(*keys, "bt", "side", "row_idx")
    product_rows = ordered.mapInPandas(products, f"problem {rows.schema['problem'].dataType.simpleString()}, i bigint, first_j bigint, v array<double>")
    return product_rows.select("problem", "i", "first_j", F.posexplode("v").alias("j", "v")).select(
        "problem", "i", (F.col("first_j") + F.col("j")).alias("j"), "v"
    )
