"""Reproducible sampling that does not depend on partitioning.

Every row gets a uniform number from MD5 of ``'<seed>:<key>'``
(``keyed_uniform``).  A split buckets that number; resampling with
replacement turns it into a Poisson repeat count through the inverse CDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import keyed_uniform


def range_table(spark: SparkSession, start: int, end: int, step: int = 1, partitions: int | None = None) -> DataFrame:
    """Numbers ``start``..``end`` inclusive by ``step``, as column ``id``."""
    return spark.range(start, end + 1, step, partitions)


def split_label(u: Column, weights: tuple[float, ...] = (0.8, 0.2), names: tuple[str, ...] = ("train", "test")) -> Column:
    """The name of the weight bucket that ``u`` in [0, 1) falls into."""
    total = sum(weights)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        expr = F.when(u < edge, F.lit(name)).otherwise(expr)
    return expr


def train_test_split(df: DataFrame, keys: list[str], seed: int = 11, weights: tuple[float, ...] = (0.8, 0.2)) -> DataFrame:
    """``df`` with a ``split`` column ('train'/'test') from the keyed uniform of ``keys``."""
    return df.withColumn("split", split_label(keyed_uniform(seed, *keys), weights))


def poisson_repeats(u: Column, mean: float, tail: float = 1e-12) -> Column:
    """The Poisson(``mean``) value whose CDF interval holds ``u`` (inverse-CDF sampling)."""
    cdf, k, pmf, thresholds = 0.0, 0, 1.0, []
    while k <= mean or pmf > tail:
        pmf = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)
        cdf += pmf
        thresholds.append(cdf)
        k += 1
    return F.size(F.filter(F.lit(thresholds), lambda threshold: u >= threshold))


def resample(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Sample with replacement: each row repeated Poisson(``fraction``) times, keyed by ``keys``."""
    n = poisson_repeats(keyed_uniform(seed, *keys), fraction)
    return df.withColumn("_n", n).where(F.col("_n") > 0).select(F.explode(F.array_repeat(F.struct(*df.columns), F.col("_n"))).alias("_r")).select("_r.*")
