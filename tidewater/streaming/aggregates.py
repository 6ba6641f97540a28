"""Windowed stream aggregates over message records.

Windows follow a timestamp column: the broker time for arrival-time windows,
or an event time.  ``watermark`` (optional) bounds state: a window's state is
dropped once the watermark passes its end, and rows older than the watermark
left by the previous micro-batch are dropped, so a dropped window is never
reopened by a late row.  Exact jobs leave it unset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.tokens import space_tokens


def _windowed(df: DataFrame, ts: str, length: str, slide: str | None, watermark: str | None):
    if watermark:
        df = df.withWatermark(ts, watermark)
    return df, F.window(ts, length, slide) if slide else F.window(ts, length)


def _flat(df: DataFrame, *rest: str) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def windowed_word_counts(messages: DataFrame, length: str, slide: str | None = None, ts: str = "timestamp", watermark: str | None = None) -> DataFrame:
    """Occurrences ``n`` of each word of ``value`` per time window."""
    words = messages.select(ts, F.explode(space_tokens("value")).alias("word"))
    words, w = _windowed(words, ts, length, slide, watermark)
    counts = words.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return _flat(counts, "word", "n")


def sliding_sums(per_slide: DataFrame, keys: list[str], col: str, length_seconds: int, slide_seconds: int) -> DataFrame:
    """Sums of ``col`` over windows of ``length_seconds`` from sums over adjoining slides of ``slide_seconds``.

    A slide belongs to every window that covers it.  Counting by slide first
    leaves a stream with one row of state per key and slide instead of one per
    key and window.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(length_seconds // slide_seconds - 1))).alias("_back")
    start = F.timestamp_micros(F.unix_micros("window_start") - F.col("_back") * slide_seconds * 1_000_000)
    end = F.timestamp_micros(F.unix_micros("window_start") + length_seconds * 1_000_000)
    spread = per_slide.select("window_start", *keys, col, back).select(start.alias("window_start"), *keys, col)
    sums = spread.groupBy("window_start", *keys).agg(F.sum(col).cast("bigint").alias(col))
    return sums.select("window_start", end.alias("window_end"), *keys, col)


def windowed_message_counts(messages: DataFrame, length: str, slide: str | None = None, ts: str = "timestamp", watermark: str | None = None) -> DataFrame:
    """Records per time window, whatever their key and value."""
    df, w = _windowed(messages.select(ts), ts, length, slide, watermark)
    return _flat(df.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("messages")), "messages")


def windowed_key_sums(events: DataFrame, key: str, col: str, length: str, ts: str = "timestamp", watermark: str | None = None, name: str = "total") -> DataFrame:
    """Sum of ``col`` per ``key`` and tumbling window; totals reset with every window."""
    df, w = _windowed(events.select(ts, key, col), ts, length, None, watermark)
    sums = df.groupBy(w.alias("w"), key).agg(F.sum(col).cast("bigint").alias(name))
    return _flat(sums, key, name)


def drop_redelivered(records: DataFrame, watermark: str | None = None, ts: str = "timestamp") -> DataFrame:
    """Drop repeated deliveries of a record, identified by topic, partition and offset.

    Without ``watermark`` every record id seen stays in state.  With it, the
    broker ``ts`` (identical on redelivered copies) joins the key so Spark can
    expire ids older than the watermark.
    """
    if watermark:
        return records.withWatermark(ts, watermark).dropDuplicates(["topic", "partition", "offset", ts])
    return records.dropDuplicates(["topic", "partition", "offset"])
