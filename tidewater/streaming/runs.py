"""Run a streaming aggregate over everything available and read its current result."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir
from tidewater.streaming.sinks import latest_rows, run_update_log


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streams inside this block with ``n`` state partitions (default: the cluster's cores).

    A stream fixes its number of state partitions in its checkpoint when it
    first starts; a restarted stream keeps the stored value.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def aggregate_to_date(
    spark: SparkSession, aggregate: DataFrame, keys: list[str], label: str, work: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Run ``aggregate`` (a streaming aggregation) until its input is consumed; return its result.

    Reusing ``work`` resumes from the checkpoint kept there.  ``partitions``
    sets the number of state partitions of a new checkpoint.
    """
    work = work or new_work_dir(spark, label)
    log = f"{work}/updates"
    with state_partitions(spark, partitions):
        run_update_log(aggregate, log, f"{work}/checkpoint")
    try:
        return latest_rows(spark, log, keys)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        # No batch produced rows: the input held nothing to aggregate.
        return spark.createDataFrame([], aggregate.schema)
