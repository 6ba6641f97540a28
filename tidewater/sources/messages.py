"""Message-queue records: ``(topic, partition, offset, key, value, timestamp)``.

Message tables can be read in batch or as a stream from Parquet folders, or
live from Kafka.  ``publish_messages`` writes keyless (or keyed) messages to
a Kafka topic when given ``kafka://brokers/topic`` and otherwise to a topic
folder holding message rows as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.evaluation import with_computed
from tidewater.functions.events import click_event_columns, parse_json_value
from tidewater.sources.lines import Parsed, split_valid
from tidewater.sources.tables import table_path

MESSAGE_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")
RECORD_ID = ("topic", "partition", "offset")


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a file stream (new files become new batches).

    The table is one Parquet file or a folder of them.  A file stream takes
    only folders and patterns, so the name is given as a pattern that matches
    nothing else.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """All Parquet files of ``folder`` (and its subfolders when ``recursive``) read as a file stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", str(recursive).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_messages(spark: SparkSession, brokers: str, topics: str, **options: str) -> DataFrame:
    """A live stream of Kafka records with string key and value.

    ``topics`` is a comma-separated list; extra ``options`` pass to the source
    (for example ``startingOffsets``).  Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", topics)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of text lines from a socket, with arrival ``timestamp`` (for trials only)."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )


def parse_click_messages(messages: DataFrame) -> Parsed:
    """Typed click events, and the records that are not events set aside."""
    parsed = with_computed(messages.select(*MESSAGE_COLUMNS), "_json", parse_json_value(F.col("value")))
    cols = click_event_columns(F.col("_json"))
    staged = parsed.select(*MESSAGE_COLUMNS, *[c.alias(f"_{n}") for n, c in cols.items()])
    rows = [
        *map(F.col, RECORD_ID),
        F.col("_uid").alias("uid"),
        F.col("_event_time").alias("event_time"),
        F.col("_os_type").alias("os_type"),
        F.col("_click_count").alias("click_count"),
        F.col("timestamp"),
    ]
    return split_valid(staged, F.col("_valid"), rows, quarantine=(*RECORD_ID, "value"))


def _kafka_target(target: str) -> tuple[str, str] | None:
    if not target.startswith("kafka://"):
        return None
    brokers, _, topic = target.removeprefix("kafka://").partition("/")
    return brokers, topic


def publish_messages(df: DataFrame, target: str) -> None:
    """Send rows with ``value`` (and optional ``key``) as messages to ``target``."""
    out = df.select(F.col("key").cast("string") if "key" in df.columns else F.lit(None).cast("string").alias("key"), F.col("value").cast("string"))
    kafka = _kafka_target(target)
    if kafka:
        out.write.format("kafka").option("kafka.bootstrap.servers", kafka[0]).option("topic", kafka[1]).save()
    else:
        out.write.mode("append").parquet(target)


def publish_stream(stream: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """A stream writer that appends messages to ``target``; start it to run."""
    out = stream.select(
        F.col("key").cast("string") if "key" in stream.columns else F.lit(None).cast("string").alias("key"),
        F.col("value").cast("string"),
    )
    kafka = _kafka_target(target)
    writer = out.writeStream.option("checkpointLocation", checkpoint)
    if kafka:
        return writer.format("kafka").option("kafka.bootstrap.servers", kafka[0]).option("topic", kafka[1])
    return writer.format("parquet").option("path", target)


def read_topic(spark: SparkSession, target: str) -> DataFrame:
    """The messages published to a topic folder, as ``(key, value)``."""
    return spark.read.parquet(target).select("key", "value")
