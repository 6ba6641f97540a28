"""Gapless numbers, running totals and lookups within a key, without taking a whole key into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def numbered(rows: DataFrame, key: str, run: str, order: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: 0, 1, 2, ... within each value of ``key``.

    ``run`` names a column that cuts the rows into parts of bounded size, such
    as the partition that a checkpoint stored them in.  Each (key, run) part is
    numbered by itself, behind the rows of that key in earlier runs.
    """
    before = Window.partitionBy(key).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, run).agg(F.count("*").alias("_n")).select(key, run, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(key, run).orderBy(order)) - 1
    return rows.withColumn("_place", place).join(starts, [key, run]).withColumn(name, F.col("_start") + F.col("_place")).drop("_start", "_place")


def in_runs(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` sorted into partitions by ``order`` and stored, with column ``run``, the partition's number.

    Runs follow each other in order, and a key with very many rows is spread over several of them.
    """
    checkpoint_root(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn("run", F.spark_partition_id()).checkpoint()


def with_ids(rows: DataFrame, column: str, name: str) -> DataFrame:
    """(``column``, ``name``): every value of ``column`` with a whole number from 0, in the order of the values."""
    values = in_runs(rows.select(column).distinct(), column).withColumn("_all", F.lit(0))
    return numbered(values, "_all", "run", column, name).select(column, F.col(name).cast("int"))


def with_totals_before(rows: DataFrame, key: str, order: list[str], **amounts: Column) -> DataFrame:
    """``rows`` of ``in_runs`` with a column for each amount: its total over the key's earlier rows.

    ``<name>_in_all`` is the total over all rows of the key.  Keys must not be null.
    """
    whole, earlier = Window.partitionBy(key), Window.partitionBy(key).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy(key, "run").agg(*(F.sum(c).alias(n) for n, c in amounts.items()))
    runs = runs.select(
        key,
        "run",
        *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in amounts),
        *(F.sum(n).over(whole).alias(f"{n}_in_all") for n in amounts),
    )
    above = Window.partitionBy(key, "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumns({n: F.coalesce(F.sum(c).over(above), F.lit(0)) for n, c in amounts.items()})
    return inside.join(runs, [key, "run"]).withColumns({n: F.col(n) + F.col(f"_{n}") for n in amounts}).drop(*(f"_{n}" for n in amounts))


def looked_up(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``rows`` left-joined to ``table``, which has each ``key`` once; rows that share a key are met run by run."""
    asked = rows.select(key, "run").where(F.col(key).isNotNull()).distinct()
    return rows.join(asked.join(table, key), [key, "run"], "left")
