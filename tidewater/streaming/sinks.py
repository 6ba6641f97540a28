"""Stream sinks and runners.

``run_update_log`` runs a streaming aggregate in update mode and appends each
micro-batch's changed rows, tagged with the batch id, to a Parquet folder.
``latest_rows`` reads that folder back and keeps, per key, the row of the
newest batch: the current result of the aggregate.  A batch replayed after a
failure writes the same rows with the same batch id again, so the resolved
result never counts anything twice and nothing has to be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.sources.lines import Parsed

BATCH_COLUMN = "_batch_id"


def run_checkpointed(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``; with ``available_now`` wait until the input is consumed.

    A query restarted with the same checkpoint resumes from its committed
    offsets and state.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def parsed_writer(parsed: Parsed, target: str) -> DataStreamWriter:
    """A writer appending valid rows and rejects of a parsed stream to one table, each record once (see ``apart``)."""
    return parsed.together().writeStream.format("parquet").partitionBy("valid").option("path", target).outputMode("append")


def update_log_writer(aggregate: DataFrame, folder: str) -> DataStreamWriter:
    """A writer appending each batch's updated aggregate rows, tagged by batch id, to ``folder``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("append").parquet(folder)

    return aggregate.writeStream.outputMode("update").foreachBatch(write)


def run_update_log(aggregate: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return run_checkpointed(update_log_writer(aggregate, folder), checkpoint, available_now)


def latest_rows(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The newest row per key of an update log written by ``update_log_writer``."""
    log = spark.read.parquet(folder)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values])


def compact_update_log(spark: SparkSession, folder: str, keys: list[str], target: str) -> DataFrame:
    """Write the current result of an update log to ``target`` and return it.

    A long-running job can start a new log after compaction and resolve
    ``target`` together with the new log, so reads never scan every batch
    written since the stream began.
    """
    latest_rows(spark, folder, keys).write.parquet(target)
    return spark.read.parquet(target)


def console_sink(stream: DataFrame, rows: int = 10, output_mode: str = "append") -> DataStreamWriter:
    """A writer printing the first ``rows`` rows of every batch to the console.

    Spark's own console format fetches whole batches to print their first rows;
    here each task hands over no more than it may have to print.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        line = "-" * 43
        print(f"{line}\nBatch: {batch_id}\n{line}")
        # One row more than printed tells show() whether to say that others follow.
        batch.orderBy(F.monotonically_increasing_id()).limit(rows + 1).show(rows, truncate=False)

    return stream.writeStream.outputMode(output_mode).foreachBatch(show)


def partition_sink(stream: DataFrame, fn: Callable[[Iterable[Row]], None]) -> DataStreamWriter:
    """A writer that calls ``fn`` on every partition of every batch, on the executors."""

    def visit(batch: DataFrame, batch_id: int) -> None:
        batch.foreachPartition(fn)

    return stream.writeStream.foreachBatch(visit)


def per_batch_writer(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], folder: str) -> DataStreamWriter:
    """A writer applying ``transform`` to each micro-batch alone and appending the result.

    Nothing carries over from one batch to the next: this is the per-trigger
    reset of a classic micro-batch job.  Results carry their batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("append").parquet(folder)

    return stream.writeStream.foreachBatch(write)
