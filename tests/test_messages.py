"""Word and click message jobs: parsing rules, streams against reference SQL, restarts."""

from __future__ import annotations

import json

import pytest
from conftest import duck, rows_of, same_rows
from pyspark.sql import functions as F

from tidewater.plans import clicks as ck
from tidewater.plans import clicks_sql as cq
from tidewater.plans import words as wd
from tidewater.plans import words_sql as wq
from tidewater.session import new_work_dir
from tidewater.sources.lines import apart
from tidewater.sources.messages import parse_click_messages, table_stream


def test_a_value_is_one_json_object_and_nothing_else(spark):
    # Made-up message values for the test.
    good = '{"uid":"a","click_count":1,"event_time":"0001793664014286"}'
    bad = [good + " junk", good + good, good + "}", good + "," + good, good + ",1", good + "],[1", good + ",1]", good + ',"e":1}', "[" + good + "]", '"a"', "1", "null", None]
    rows = [("t", 0, k, None, v, None) for k, v in enumerate([good, f"  {good}\n", *bad])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    events, rejects = parse_click_messages(df)
    found = events.select("offset", F.unix_millis("event_time").alias("ms")).collect()
    assert sorted(map(tuple, found)) == [(0, 1793664014286), (1, 1793664014286)] and rejects.count() == len(bad)


@pytest.mark.parametrize(
    "job",
    [
        wd.batch_word_count, wd.sliding_word_count, wd.sliding_message_count, wd.mirror_word_messages, wd.console_preview_sink, ck.batch_user_clicks,
        ck.user_click_totals, ck.click_event_time_windows, ck.approx_distinct_click_users, ck.click_ingest_dedup, ck.partition_sink_rows,
    ],
    ids=lambda job: job.__name__,
)
def test_streams_read_a_table_stored_as_a_folder(spark, data_root, tmp_path, job):
    small = f"{data_root}/sf0.001"
    for table in ("word_messages", "click_messages"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = rows_of(job(spark, str(tmp_path)))
    assert found and same_rows(found, rows_of(job(spark, small)))


def test_a_pause_of_the_gap_ends_a_session(spark, tmp_path):
    # Made-up events, in minutes: a pause of exactly 30 minutes ends a visit, a late event joins two.
    minutes = [0, 30, 59, 100, 129, 115]
    rows = [("t", 0, k, None, json.dumps({"uid": "a", "click_count": 1, "event_time": str(int(m * 60_000))}), None) for k, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    df.write.parquet(str(tmp_path / "click_messages.parquet"))
    found = ck.click_sessions(spark, str(tmp_path)).select(F.unix_seconds("session_start") / 60, "events").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (30, 2), (100, 3)]


def test_click_event_parse_keeps_the_rejects(spark, sf_dir):
    events = ck.click_event_parse(spark, sf_dir).count()
    rejects = spark.table("clicks.rejects").count()
    assert events and rejects and events + rejects == spark.read.parquet(f"{sf_dir}/click_messages.parquet").count()


def test_click_parsing_rules(spark):
    # Made-up message values for the test.
    values = [
        '{"uid":"a","event_time":"1793664014286","os_type":"iOS","click_count":7}',
        '{ "click_count" : 6.0 , "uid" : "b" }',
        '{"uid":"c","click_count":"6","event_time":1793664014286}',
        '{"uid":"d","click_count":6.5}',
        '{"uid":5,"click_count":1}',
        '{"uid":"","click_count":1}',
        '{"uid":"e","click_count":null}',
        '{"uid":"f","click_count":99999999999}',
        '{"uid":"g","click_count":1',
        "",
        None,
        '["uid"]',
        '{"uid":"h","click_count":"x","os_type":"android"}',
    ]
    df = spark.createDataFrame(
        [("t", 0, i, None, v, None) for i, v in enumerate(values)],
        "topic string, partition int, offset long, key string, value string, timestamp timestamp",
    )
    events, bad = parse_click_messages(df)
    got = {r.offset: r for r in events.collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0].event_time is not None and got[0].os_type == "iOS"
    assert got[1].click_count == 6 and got[1].os_type is None and got[1].event_time is None
    assert got[2].click_count == 6 and got[2].event_time == got[0].event_time
    assert bad.count() == len(values) - 3


BATCH_CASES = [
    (wd.word_counts, wq.WORD_COUNTS_SQL, "word_messages"),
    (wd.tokenize_messages, wq.TOKENIZE_MESSAGES_SQL, "word_messages"),
    (wd.top_words_per_window, wq.TOP_WORDS_PER_WINDOW_SQL, "word_messages"),
    (wd.batch_word_count, wq.BATCH_WORD_COUNT_SQL, "word_messages"),
    (wd.sliding_word_count, wq.SLIDING_WORD_COUNT_SQL, "word_messages"),
    (wd.sliding_message_count, wq.SLIDING_MESSAGE_COUNT_SQL, "word_messages"),
    (wd.mirror_word_messages, wq.MIRROR_WORD_MESSAGES_SQL, "word_messages"),
    (ck.click_event_parse, cq.CLICK_EVENT_PARSE_SQL, "click_messages"),
    (ck.batch_user_clicks, cq.BATCH_USER_CLICKS_SQL, "click_messages"),
    (ck.user_click_totals, cq.USER_CLICK_TOTALS_SQL, "click_messages"),
    (ck.click_event_time_windows, cq.CLICK_EVENT_TIME_WINDOWS_SQL, "click_messages"),
    (ck.click_ingest_dedup, cq.CLICK_INGEST_DEDUP_SQL, "click_messages"),
    (ck.click_sessions, cq.CLICK_SESSIONS_SQL, "click_messages"),
    (ck.click_os_share_per_hour, cq.CLICK_OS_SHARE_PER_HOUR_SQL, "click_messages"),
    (ck.click_late_event_share, cq.CLICK_LATE_EVENT_SHARE_SQL, "click_messages"),
    (ck.click_user_retention, cq.CLICK_USER_RETENTION_SQL, "click_messages"),
    (ck.click_traffic_spikes, cq.CLICK_TRAFFIC_SPIKES_SQL, "click_messages"),
]


@pytest.mark.parametrize("job,sql,table", BATCH_CASES, ids=[c[0].__name__ for c in BATCH_CASES])
def test_message_jobs_match_sql(spark, sf_dir, job, sql, table):
    assert same_rows(rows_of(job(spark, sf_dir)), duck(sql, sf_dir, [table]))


def test_encoded_events_round_trip(spark, sf_dir):
    rows = ck.click_event_parse(spark, sf_dir).collect()
    parsed = {(r.topic, r.partition, r.offset): r for r in rows}
    encoded = ck.encode_click_events(spark, sf_dir).collect()
    assert len(encoded) == len(rows)
    for r in encoded:
        e = parsed[(r.topic, r.partition, r.offset)]
        obj = json.loads(r.value)
        assert obj["uid"] == e.uid and obj["click_count"] == e.click_count
        assert obj.get("os_type") == e.os_type
        assert ("event_time" in obj) == (e.event_time is not None)


def test_published_events_once_per_record(spark, sf_dir):
    expected = duck(cq.UNIQUE_CLICK_EVENTS_SQL, sf_dir, ["click_messages"])
    got = ck.publish_click_events(spark, sf_dir).collect()
    assert len(got) == len(expected)
    assert all(r.key is None for r in got)
    assert sorted(json.loads(r.value)["uid"] for r in got) == sorted(e[3] for e in expected)


def test_approx_users_per_hour_within_five_percent(spark, sf_dir):
    exact = dict(
        duck(
            f"SELECT date_trunc('hour', timestamp) AS h, count(DISTINCT uid) FROM ({cq.CLICK_EVENTS_SQL}) GROUP BY 1",
            sf_dir,
            ["click_messages"],
        )
    )
    got = {r.window_start: r.users for r in ck.approx_distinct_click_users(spark, sf_dir).collect()}
    assert len(got) == len(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


def test_click_ingest_survives_restart(spark, sf_dir, tmp_path):
    """Half the records, stop, then all of them plus redeliveries: each record id once."""
    src = str(tmp_path / "in")
    msgs = spark.read.parquet(f"{sf_dir}/click_messages.parquet")
    first = msgs.where("partition % 2 = 0")
    first.write.parquet(f"{src}/a")
    schema = msgs.schema
    work = new_work_dir(spark, "ingest_restart")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        ck.ingest_click_stream(stream, f"{work}/clicks", work)

    run()
    n_first = spark.read.parquet(f"{work}/clicks").where("valid = 'true'").count()
    msgs.write.parquet(f"{src}/b")
    run()
    run()
    events, rejects = apart(spark.read.parquet(f"{work}/clicks"))
    assert events.count() + rejects.count() == msgs.select("topic", "partition", "offset").distinct().count()
    got = rows_of(events.select("topic", "partition", "offset", "uid", "click_count", "os_type", "event_time", "timestamp"))
    assert 0 < n_first < len(got)
    assert same_rows(got, duck(cq.CLICK_INGEST_DEDUP_SQL, sf_dir, ["click_messages"]))


def test_stream_source_reads_one_table(spark, sf_dir):
    stream = table_stream(spark, sf_dir, "word_messages")
    assert stream.isStreaming and "value" in stream.columns


def test_stream_over_empty_input_gives_no_rows(spark, tmp_path):
    from tidewater.streaming.aggregates import windowed_message_counts
    from tidewater.streaming.runs import aggregate_to_date

    folder = tmp_path / "empty"
    folder.mkdir()
    schema = "topic string, partition int, offset long, key string, value string, timestamp timestamp"
    stream = spark.readStream.schema(schema).parquet(str(folder))
    got = aggregate_to_date(spark, windowed_message_counts(stream, "10 seconds", "2 seconds"), ["window_start", "window_end"], "empty")
    assert got.count() == 0 and got.columns == ["window_start", "window_end", "messages"]


@pytest.mark.parametrize(
    "job", [ck.click_os_share_per_hour, ck.batch_user_clicks, ck.click_event_time_windows, wd.sliding_message_count], ids=lambda j: j.__name__
)
def test_results_do_not_depend_on_session_time_zone(spark, sf_dir, job):
    utc = rows_of(job(spark, sf_dir))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows_of(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert same_rows(utc, shifted)


def test_watermark_drops_rows_later_than_the_previous_batch_watermark(spark, tmp_path):
    """Late rows are judged against the watermark left by the previous micro-batch.

    Batch 0 (10:00, 10:20) leaves watermark 10:10.  Batch 1 (10:12) evicts
    windows ending by 10:10.  In batch 2 the 09:55 and 10:00 events are
    dropped and 10:15 counts, so the evicted 10:00 window is never reopened.
    """
    import datetime as dt
    import time

    from tidewater.streaming.aggregates import windowed_key_sums
    from tidewater.streaming.runs import aggregate_to_date

    def ev(minute, clicks):
        return ("u", dt.datetime(2026, 11, 3, 10, 0) + dt.timedelta(minutes=minute), clicks)

    schema = "uid string, event_time timestamp, clicks int"
    src = tmp_path / "events"
    for i, rows in enumerate([[ev(0, 1), ev(20, 2)], [ev(12, 8)], [ev(-5, 4), ev(0, 16), ev(15, 32)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(src / str(i)))
        time.sleep(1.1)
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(str(src))
    sums = windowed_key_sums(stream, "uid", "clicks", "1 minute", ts="event_time", watermark="10 minutes", name="clicks")
    result = aggregate_to_date(spark, sums, ["window_start", "window_end", "uid"], "watermark").collect()
    got = {r.window_start.strftime("%H:%M"): r.clicks for r in result}
    assert got == {"10:00": 1, "10:20": 2, "10:12": 8, "10:15": 32}
