"""Click-message jobs: parsing, per-interval and running totals, event-time windows,
exactly-once ingest, encoding and publishing.

Streaming jobs read the click table as a file stream and run until it is
consumed; their results are the aggregate's state at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.events import encode_click_event
from tidewater.session import job_database, new_work_dir
from tidewater.sources.lines import apart, save_parsed
from tidewater.sources.messages import parse_click_messages, publish_messages, read_topic, table_stream
from tidewater.sources.tables import read_table
from tidewater.streaming.aggregates import drop_redelivered, windowed_key_sums
from tidewater.streaming.runs import aggregate_to_date, state_partitions
from tidewater.streaming.sinks import parsed_writer, partition_sink, run_checkpointed


def clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "click_messages")


def click_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click events of every valid record, redeliveries included; malformed records go to table ``clicks.rejects``."""
    db = job_database(spark, "clicks")
    save_parsed(parse_click_messages(read_table(spark, data_dir, "click_messages")), f"{db}.events", f"{db}.rejects")
    return spark.table(f"{db}.events")


def batch_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: clicks per user within each 10 s interval of broker time."""
    events = parse_click_messages(clicks_stream(spark, data_dir))[0]
    sums = windowed_key_sums(events, "uid", "click_count", "10 seconds", name="clicks")
    return aggregate_to_date(spark, sums, ["window_start", "window_end", "uid"], "batch_user_clicks")


def user_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: running events and clicks per user, each record id counted once."""
    events = parse_click_messages(drop_redelivered(clicks_stream(spark, data_dir)))[0]
    totals = events.groupBy("uid").agg(F.count(F.lit(1)).alias("events"), F.sum("click_count").cast("bigint").alias("clicks"))
    return aggregate_to_date(spark, totals, ["uid"], "user_click_totals")


def click_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Stream: each user's visits by event time; a pause of ``gap_seconds`` or more ends a visit.

    The stream keeps events and clicks per user and instant, each record id
    once, so a late event joins or merges the visits that it belongs to when
    the instants are gathered into sessions.  That happens within each hour
    first; only an hour's few visits are then put in order per user, so a user
    with very many events is spread over tasks.
    """
    events = parse_click_messages(drop_redelivered(clicks_stream(spark, data_dir)))[0].where(F.col("event_time").isNotNull())
    instants = events.groupBy("uid", "event_time").agg(F.count(F.lit(1)).alias("events"), F.sum("click_count").cast("bigint").alias("clicks"))
    state = aggregate_to_date(spark, instants, ["uid", "event_time"], "click_sessions")
    return joined_visits(state, gap_seconds)


def joined_visits(instants: DataFrame, gap_seconds: int) -> DataFrame:
    """Visits (uid, session_start, session_end, events, clicks) from sums per user and ``event_time``."""
    # Session windows still join events exactly their gap apart, so the gap is just below the pause.
    visit = F.session_window("event_time", f"{gap_seconds * 1_000_000 - 1} microseconds")
    totals = F.sum("events").alias("events"), F.sum("clicks").alias("clicks")
    hours = instants.withColumn("hour", F.date_trunc("hour", "event_time")).groupBy("uid", "hour", visit)
    parts = hours.agg(F.min("event_time").alias("start"), F.max("event_time").alias("end"), *totals)
    by_time = Window.partitionBy("uid").orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_time))
    parts = parts.withColumn("opens", F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    visits = parts.withColumn("visit", F.sum("opens").over(by_time)).groupBy("uid", "visit")
    return visits.agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), *totals).drop("visit")


def closed_sessions(messages: DataFrame, gap_seconds: int = 1800, lateness: str = "4 hours") -> DataFrame:
    """A stream of visits, each passed on once, when the watermark has left it behind; then its state is forgotten.

    A pause of ``gap_seconds`` ends a visit.  It is passed on when an event
    comes that is later than its last one by that pause and ``lateness``.
    """
    events = parse_click_messages(messages)[0].where("event_time IS NOT NULL")
    unique = events.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    visit = F.session_window("event_time", f"{gap_seconds * 1_000_000 - 1} microseconds")
    visits = unique.groupBy("uid", visit).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count("*").alias("events"), F.sum("click_count").cast("bigint").alias("clicks")
    )
    return visits.drop("session_window")


def click_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: every user visit that is over, as it was passed on."""
    work = new_work_dir(spark, "closed_sessions")
    visits = closed_sessions(clicks_stream(spark, data_dir))
    with state_partitions(spark, None):
        run_checkpointed(visits.writeStream.format("parquet").option("path", f"{work}/visits").outputMode("append"), f"{work}/checkpoint")
    return spark.read.schema(visits.schema).parquet(f"{work}/visits")


def click_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: events, clicks and distinct users per minute of event time.

    The stream keeps per-(minute, user) partial sums in state, so late events
    land in the minute they happened; the per-minute roll-up, including the
    exact distinct-user count, is a batch aggregate over that state.
    """
    events = parse_click_messages(drop_redelivered(clicks_stream(spark, data_dir)))[0].where(F.col("event_time").isNotNull())
    per_user = events.groupBy(F.window("event_time", "1 minute").alias("w"), "uid").agg(
        F.count(F.lit(1)).alias("events"), F.sum("click_count").cast("bigint").alias("clicks")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uid", "events", "clicks")
    state = aggregate_to_date(spark, per_user, ["window_start", "window_end", "uid"], "click_event_time_windows")
    return state.groupBy("window_start", "window_end").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.count(F.lit(1)).alias("users"),
    )


def click_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: messages per minute of broker time, each record id once, scored against the hour before (see ``surges``)."""
    minute = F.window("timestamp", "1 minute").alias("w")
    counts = drop_redelivered(clicks_stream(spark, data_dir)).groupBy(minute).agg(F.count(F.lit(1)).alias("events")).select(F.col("w.start").alias("minute"), "events")
    return surges(aggregate_to_date(spark, counts, ["minute"], "click_traffic_spikes"))


def surges(counts: DataFrame, minutes: int = 60) -> DataFrame:
    """(minute, events, expected, score) of every row of ``counts`` (minute, events).

    ``expected`` is the mean of the ``minutes`` before, in which a minute
    without a row counts as 0; ``score`` is the distance from it in standard
    deviations, null where those minutes are all alike.  Both are null in the
    first ``minutes``.  Each count is passed on to the minutes that it is
    compared with, so no task has to hold the whole history.
    """
    first = counts.agg(F.min(F.unix_seconds("minute"))).first()[0]
    later = F.explode(F.sequence(F.lit(0), F.lit(minutes))).alias("later")
    passed = counts.select(F.unix_seconds("minute").alias("at"), F.col("events").cast("decimal(15,0)").alias("n"), later)
    before = F.when(F.col("later") > 0, F.col("n")).otherwise(0)
    sums = passed.groupBy((F.col("at") + F.col("later") * 60).alias("at")).agg(
        F.max(F.when(F.col("later") == 0, F.col("n"))).cast("bigint").alias("events"), F.sum(before).alias("total"), F.sum(before * before).alias("squares")
    )
    spread = F.sqrt((F.col("squares") * minutes - F.col("total") * F.col("total")).cast("double")) / minutes
    expected = F.when(F.col("at") - F.lit(first) >= minutes * 60, F.col("total").cast("double") / minutes)
    scored = sums.where("events IS NOT NULL").select(F.timestamp_seconds("at").alias("minute"), "events", expected.alias("expected"), spread.alias("spread"))
    return scored.select("minute", "events", "expected", F.when(F.col("spread") > 0, (F.col("events") - F.col("expected")) / F.col("spread")).alias("score"))


def ingest_click_stream(
    messages: DataFrame, target: str, work: str, dedup_watermark: str | None = None, partitions: int | None = None
) -> None:
    """Parse a click stream into ``target``, events and rejects in one table, each record id once (see ``apart``).

    One query reads the stream, drops redelivered record ids and writes to a
    file sink, whose commit log makes it exactly-once; stopping and restarting
    with the same ``work`` folder never loses or repeats a record.
    """
    parsed = parse_click_messages(drop_redelivered(messages, dedup_watermark))
    with state_partitions(messages.sparkSession, partitions):
        run_checkpointed(parsed_writer(parsed, target), f"{work}/checkpoint")


def click_ingest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream click messages into an events table, once per record id."""
    work = new_work_dir(spark, "click_ingest")
    ingest_click_stream(clicks_stream(spark, data_dir), f"{work}/clicks", work)
    events = apart(spark.read.parquet(f"{work}/clicks"))[0]
    return events.select("topic", "partition", "offset", "uid", "click_count", "os_type", "event_time", "timestamp")


def encode_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event rendered back as JSON message text."""
    events = parse_click_messages(read_table(spark, data_dir, "click_messages"))[0]
    return events.select(
        "topic", "partition", "offset",
        encode_click_event(F.col("uid"), F.col("event_time"), F.col("os_type"), F.col("click_count")).alias("value"),
    )


def publish_click_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish each valid event once as a keyless JSON message; read the topic back."""
    records = read_table(spark, data_dir, "click_messages").dropDuplicates(["topic", "partition", "offset"])
    events = parse_click_messages(records)[0]
    encoded = events.select(
        encode_click_event(F.col("uid"), F.col("event_time"), F.col("os_type"), F.col("click_count")).alias("value")
    )
    topic = target or f"{new_work_dir(spark, 'published_clicks')}/topic"
    publish_messages(encoded, topic)
    return read_topic(spark, topic)


def approx_distinct_click_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Stream: HyperLogLog++ estimate of distinct users per hour of broker time."""
    events = parse_click_messages(clicks_stream(spark, data_dir))[0]
    users = events.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(F.approx_count_distinct("uid", rsd).alias("users"))
    users = users.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "users")
    return aggregate_to_date(spark, users, ["window_start", "window_end"], "approx_click_users")


def watermarked_click_windows(spark: SparkSession, messages: DataFrame, watermark: str = "10 minutes", work: str | None = None) -> DataFrame:
    """Stream: clicks per user per event-time minute; events later than ``watermark`` are dropped.

    State is bounded: both the record ids seen and the open windows are
    forgotten once the watermark has passed them.  Lateness is judged against
    the events of earlier micro-batches.
    """
    events = parse_click_messages(messages)[0].where(F.col("event_time").isNotNull())
    unique = events.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    sums = windowed_key_sums(unique, "uid", "click_count", "1 minute", ts="event_time", name="clicks")
    return aggregate_to_date(spark, sums, ["window_start", "window_end", "uid"], "click_watermark_windows", work)


def click_os_share_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour of broker time and os_type (absent os_type is its own group), with the hour's share.

    Each record id counts once.  The share is a window over one hour's rows
    after aggregation, one row per os_type.
    """
    records = read_table(spark, data_dir, "click_messages").dropDuplicates(["topic", "partition", "offset"])
    events = parse_click_messages(records)[0]
    counts = events.groupBy(F.window("timestamp", "1 hour").start.alias("hour"), "os_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("hour", "os_type", "events", (F.col("events") / F.sum("events").over(Window.partitionBy("hour"))).alias("share"))


def click_late_event_share(spark: SparkSession, data_dir: str, late_after_seconds: int = 60) -> DataFrame:
    """Per hour of broker time: valid events, those whose event time trails the broker time by more
    than ``late_after_seconds``, their share, and the largest delay in seconds (each record id once)."""
    records = read_table(spark, data_dir, "click_messages").dropDuplicates(["topic", "partition", "offset"])
    events = parse_click_messages(records)[0]
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    per_hour = events.groupBy(F.window("timestamp", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > late_after_seconds).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )
    return per_hour.select("hour", "events", "late", (F.col("late") / F.col("events")).alias("late_share"), "max_delay_seconds")


def click_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last hour of broker time with a valid event, distinct active hours, events.

    Each record id counts once.  Aggregates (user, hour) first and then the
    user, so a user holding a large share of events is reduced map-side.
    """
    records = read_table(spark, data_dir, "click_messages").dropDuplicates(["topic", "partition", "offset"])
    events = parse_click_messages(records)[0]
    hourly = events.groupBy("uid", F.window("timestamp", "1 hour").start.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return hourly.groupBy("uid").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("active_hours"),
        F.sum("n").alias("events"),
    )


def visit_click_partitions(spark: SparkSession, data_dir: str, fn) -> None:
    """Stream the click table and call ``fn(rows)`` on every partition of every batch."""
    work = new_work_dir(spark, "partition_sink")
    run_checkpointed(partition_sink(clicks_stream(spark, data_dir), fn), f"{work}/checkpoint")


def partition_sink_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit every streamed click record on the executors; report how many were visited."""
    seen = spark.sparkContext.accumulator(0)

    def count_rows(rows) -> None:
        n = 0
        for _ in rows:
            n += 1
        seen.add(n)

    visit_click_partitions(spark, data_dir, count_rows)
    return spark.createDataFrame([(seen.value,)], "rows_visited long")
