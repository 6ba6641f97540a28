"""Word-message jobs: counts, tokens, per-interval and sliding-window counts, mirroring.

Words follow the single-space rule: leading and inner empty words are kept,
trailing ones dropped, an empty value is one empty word and null is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import top_k_per_group
from tidewater.operators.text import tokenize, word_count
from tidewater.session import new_work_dir
from tidewater.sources.messages import publish_stream, read_topic, table_stream
from tidewater.sources.tables import read_table
from tidewater.streaming.aggregates import sliding_sums, windowed_message_counts, windowed_word_counts
from tidewater.streaming.runs import aggregate_to_date
from tidewater.streaming.sinks import console_sink, run_checkpointed

WINDOW, SLIDE = 10, 2  # seconds


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all word messages, redeliveries counted again."""
    return word_count(read_table(spark, data_dir, "word_messages"), "value")


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every message with its 0-based position."""
    words = tokenize(read_table(spark, data_dir, "word_messages"), "value", keep=("topic", "partition", "offset"))
    return words.select("topic", "partition", "offset", F.col("pos").cast("int"), "word")


def top_words_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every 10 s window sliding by 2 s."""
    slides = windowed_word_counts(read_table(spark, data_dir, "word_messages"), f"{SLIDE} seconds")
    counts = sliding_sums(slides, ["word"], "n", WINDOW, SLIDE)
    ranked = top_k_per_group(counts, "window_start", "n", "word", k)
    return ranked.select("window_start", F.col("rank").cast("int"), "word", "n")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: word counts per one-second interval of broker time, no running totals."""
    counts = windowed_word_counts(table_stream(spark, data_dir, "word_messages"), "1 second")
    return aggregate_to_date(spark, counts, ["window_start", "window_end", "word"], "batch_word_count")


def sliding_word_count_stream(spark: SparkSession, messages: DataFrame, work: str | None = None) -> DataFrame:
    """Run the 10 s / 2 s sliding word count over a message stream; state lives in ``work``."""
    slides = windowed_word_counts(messages, f"{SLIDE} seconds")
    slides = aggregate_to_date(spark, slides, ["window_start", "window_end", "word"], "sliding_word_count", work)
    return sliding_sums(slides, ["word"], "n", WINDOW, SLIDE)


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: word counts over 10 s windows sliding every 2 s, checkpointed."""
    return sliding_word_count_stream(spark, table_stream(spark, data_dir, "word_messages"))


def sliding_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: records per 10 s window sliding every 2 s."""
    slides = windowed_message_counts(table_stream(spark, data_dir, "word_messages"), f"{SLIDE} seconds")
    slides = aggregate_to_date(spark, slides, ["window_start", "window_end"], "sliding_message_count")
    return sliding_sums(slides, [], "messages", WINDOW, SLIDE)


def mirror_word_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every non-null word message to another topic as a keyless message; read it back."""
    work = new_work_dir(spark, "mirror_words")
    topic = f"{work}/topic"
    source = table_stream(spark, data_dir, "word_messages").where(F.col("value").isNotNull()).select("value")
    run_checkpointed(publish_stream(source, topic, f"{work}/checkpoint"), f"{work}/checkpoint")
    return read_topic(spark, topic)


def console_preview_sink(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Print the first ``rows`` rows of each batch of the word stream; return rows per batch."""
    work = new_work_dir(spark, "console_preview")
    stream = table_stream(spark, data_dir, "word_messages").select("timestamp", "value")
    query = run_checkpointed(console_sink(stream, rows), f"{work}/checkpoint")
    progress = [(p["batchId"], p["numInputRows"]) for p in query.recentProgress]
    return spark.createDataFrame(progress, "batch_id long, input_rows long")
