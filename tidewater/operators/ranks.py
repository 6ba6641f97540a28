"""Ranks of values among all rows, and how the ranks of two columns agree."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.aggregates import safe_corr
from tidewater.operators.numbering import in_runs, looked_up, with_totals_before
from tidewater.session import checkpoint_root


def column_ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ranks of ``columns`` in every row, from 1 for the least value; equal values share the mean of their places.

    Values are counted, and the counts are added up in order of the values
    over the partitions of one sort, so no task sees a whole column.
    """
    checkpoint_root(rows.sparkSession)
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns)))
    numbered = rows.select(*columns).withColumn("row", F.monotonically_increasing_id())
    cells = numbered.select("row", cells.alias("cell")).select("row", "cell.*", F.spark_partition_id().alias("run")).checkpoint()
    counts = in_runs(cells.groupBy("name", "value").agg(F.count("*").alias("n")), "name", "value")
    places = with_totals_before(counts, "name", ["value"], before=F.col("n"))
    ranks = places.select(F.struct("name", "value").alias("cell"), (F.col("before") + (F.col("n") + 1) / 2).alias("rank"))
    ranked = looked_up(cells.select("row", "run", "name", F.struct("name", "value").alias("cell")), "cell", ranks)
    return ranked.groupBy("row").agg(*(F.max(F.when(F.col("name") == c, F.col("rank"))).alias(c) for c in columns)).drop("row")


def rank_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman's correlation of every two ``columns`` (first, second, corr); null where a column is constant or rows are fewer than two."""
    pairs = list(combinations(columns, 2))
    found = column_ranks(rows, columns).agg(*(safe_corr(F.col(a), F.col(b)).alias(f"{a} {b}") for a, b in pairs))
    return found.select(F.inline(F.array(*(F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"), F.col(f"`{a} {b}`").alias("corr")) for a, b in pairs))))
