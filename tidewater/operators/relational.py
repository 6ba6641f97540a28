"""Small relational helpers that carry a rule beyond a single Spark call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name, then run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def format_rows(df: DataFrame, template: str, *cols: str | Column, name: str = "line") -> DataFrame:
    """One text line per row from a ``printf``-style ``template``; null values print as 'null'."""
    args = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    return df.select(F.format_string(template.replace("%d", "%s"), *args).alias(name))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 10, order: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-n, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def sample_with_replacement(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Spark's Poisson sampler: about ``fraction`` copies of each row, depending on partitioning."""
    return df.sample(True, float(fraction), seed)
