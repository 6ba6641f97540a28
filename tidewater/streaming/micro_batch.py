"""Per-trigger jobs: every micro-batch is aggregated on its own and nothing carries over.

These reproduce classic micro-batch programs that print counts for each
batch interval.  Each batch's result is appended with its batch id; a batch
replayed after a failure appends identical rows with the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.text import word_count
from tidewater.sources.messages import parse_click_messages
from tidewater.streaming.sinks import per_batch_writer, run_checkpointed


def batch_word_counts(stream: DataFrame, folder: str, checkpoint: str, interval: str = "1 second", available_now: bool = False) -> StreamingQuery:
    """Word counts of each micro-batch of ``value`` lines, triggered every ``interval``."""
    writer = per_batch_writer(stream, lambda b: word_count(b, "value"), folder)
    return run_checkpointed(writer, checkpoint, available_now=available_now, interval=interval)


def batch_user_click_sums(stream: DataFrame, folder: str, checkpoint: str, interval: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Clicks per user within each micro-batch of click messages, triggered every ``interval``."""

    def per_batch(batch: DataFrame) -> DataFrame:
        events = parse_click_messages(batch)[0]
        return events.groupBy("uid").agg(F.sum("click_count").cast("bigint").alias("clicks"))

    writer = per_batch_writer(stream, per_batch, folder)
    return run_checkpointed(writer, checkpoint, available_now=available_now, interval=interval)
