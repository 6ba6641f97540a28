"""Grouping, distinct, top-k and ratio aggregates.

All aggregates are declared through the DataFrame API so Spark plans a
partial (map-side) aggregate before the shuffle: a key that holds a large
share of the rows is collapsed to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Sum of ``col`` per distinct combination of ``keys``."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name or f"sum_{col}"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``; null is one value."""
    return df.select(col).distinct()


def distinct_count(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Exact number of distinct values of ``col``, counting null as a value."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, score: str, key: str, k: int = 10, rank: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``score``, ties to the smaller ``key`` (nulls last).

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top k and only those rows reach the final merge.  The rank
    column is numbered over those k rows only.
    """
    order = [F.desc(score), F.asc_nulls_last(key)]
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str, score: str, key: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` best rows of every ``group``, by ``score`` descending then ``key``.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a
    per-partition group limit before the shuffle, so a group never moves more
    than k rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc_nulls_last(key))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_values(df: DataFrame, col: str, k: int = 10, name: str = "count") -> DataFrame:
    """Top ``k`` values of ``col`` by ``count(col)``, so the null group counts 0."""
    counted = df.groupBy(col).agg(F.count(col).alias(name))
    return top_k(counted, name, col, k, rank=None)


def match_rate(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: ``total`` rows, ``matches`` where ``predicate`` holds, and their ratio."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("matches"),
    ).select(
        "total",
        "matches",
        F.try_divide(F.col("matches").cast("double"), F.col("total").cast("double")).alias("rate"),
    )


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate; null when a side is constant or has < 2 rows."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    denom = F.stddev_pop(xc) * F.stddev_pop(yc)
    return F.when((F.count(F.lit(1)) >= 2) & (denom > 0), F.covar_pop(xc, yc) / denom)


def correlation(df: DataFrame, x: str, y: str, name: str = "corr") -> DataFrame:
    """One row holding the Pearson correlation of ``x`` and ``y``."""
    return df.agg(safe_corr(x, y).alias(name))


def heavy_hitters(df: DataFrame, col: str, support: float, tracked: int = 20_000) -> DataFrame:
    """Values of ``col`` whose estimated count ``n`` reaches ``support`` of all rows; nulls count as rows only.

    One pass with a frequent-items sketch of at most ``tracked`` values, merged
    over the tasks.  An estimate is off by under 4 / ``tracked`` of the rows.
    """
    most = int(1 / support) + 1
    sketched = df.agg(F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("_top"))
    return sketched.select("_rows", F.inline("_top").alias("_value", "n")).where(F.col("n") >= support * F.col("_rows")).select(F.col("_value").alias(col), "n")
