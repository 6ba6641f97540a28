"""Generic readers, relational helpers, per-trigger streams, sinks and connectors."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.aggregates import distinct_count, top_values
from tidewater.operators.relational import format_rows, preview, row_count, sql_over_views
from tidewater.session import new_work_dir
from tidewater.sources.messages import _kafka_target, publish_messages, read_topic
from tidewater.operators.catalog import create_table, load_text_into_table
from tidewater.session import new_database
from tidewater.sources.ratings import encode_ratings, known_class
from tidewater.sources.readers import read_csv, read_delimited, read_labeled_points, read_numeric_points
from tidewater.streaming.micro_batch import batch_word_counts
from tidewater.streaming.sinks import console_sink, partition_sink, run_checkpointed

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("AccessTime", T.StringType()),
        T.StructField("UserID", T.StringType()),
        T.StructField("QueryWord", T.StringType()),
        T.StructField("HitRank", T.IntegerType()),
        T.StructField("HitSequence", T.IntegerType()),
        T.StructField("HitURL", T.StringType()),
    ]
)


def test_delimited_reader_and_sql_view(spark, tmp_path):
    f = tmp_path / "log.tsv"
    f.write_text("00:00:01\tu1\tspark\t 1\t1\ta.test/x\n00:00:02\tu1\t天气\t2\t2 \tb.test/y\n00:00:03\tu2\tsql\t3\t1\tc.test/z\textra\nshort\n")
    rows, bad = read_delimited(spark, str(f), SEARCH_SCHEMA)
    assert rows.count() == 3 and bad.count() == 1
    got = sql_over_views(spark, "SELECT UserID, count(*) AS n FROM log GROUP BY UserID", log=rows)
    assert sorted(tuple(r) for r in got.collect()) == [("u1", 2), ("u2", 1)]


@pytest.mark.parametrize("sep", ["|", ".", "||"])
def test_separators_are_taken_literally(spark, tmp_path, sep):
    (tmp_path / "rows.txt").write_text(f"7{sep}ab\n8{sep}\n")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("name", T.StringType())])
    rows, bad = read_delimited(spark, str(tmp_path), schema, sep)
    assert sorted(map(tuple, rows.collect())) == [(7, "ab"), (8, "")] and bad.count() == 0
    table = f"{new_database(spark, 'separators')}.t"
    create_table(spark, table, "n INT, name STRING")
    load_text_into_table(spark, str(tmp_path), table, sep)
    assert sorted(map(tuple, spark.table(table).collect())) == [(7, "ab"), (8, "")]
    ratings = spark.createDataFrame([("a", 0, sep.join("PANPANB"))], "path string, line_no long, line string")
    assert encode_ratings(ratings, sep)[0].first().features == [3.0, 2.0, 1.0] * 2 and known_class(ratings, sep).count() == 1


def test_csv_reader_top_values(spark, tmp_path):
    f = tmp_path / "inc.csv"
    f.write_text('Category,Resolution\nTHEFT,NONE\nTHEFT,"ARREST, BOOKED"\nFRAUD,NONE\nARSON,\n')
    df = read_csv(spark, str(f))
    assert [tuple(r) for r in top_values(df, "Category", 10).collect()] == [("THEFT", 2), ("ARSON", 1), ("FRAUD", 1)]
    assert [tuple(r) for r in top_values(df, "Resolution", 10).collect()] == [("NONE", 2), ("ARREST, BOOKED", 1), (None, 0)]
    assert distinct_count(df, "Resolution").collect()[0].n == 3


def test_point_readers(spark, tmp_path):
    (tmp_path / "lin.txt").write_text("1 2 3 4\nNA 1 2 3\n")
    (tmp_path / "log.txt").write_text("1,0 1 2\n2,0 1 2\n")
    assert read_numeric_points(spark, str(tmp_path / "lin.txt"), 3)[0].count() == 1
    assert read_labeled_points(spark, str(tmp_path / "log.txt"), 3)[0].count() == 1


def test_format_preview_count(spark):
    df = spark.createDataFrame([(0, "a"), (5, None), (100, "d")], "key int, value string")
    lines = [r.line for r in format_rows(df.where("key < 10").orderBy("key"), "Key: %d, Value: %s", "key", "value").collect()]
    assert lines == ["Key: 0, Value: a", "Key: 5, Value: null"]
    assert [r.key for r in preview(df, 2, [F.desc("key")]).collect()] == [100, 5]
    assert row_count(df).collect()[0].n == 3


def test_per_trigger_counts_reset(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("a b a\n")
    (src / "b.txt").write_text("a\n")
    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(str(src))
    work = new_work_dir(spark, "per_trigger")
    batch_word_counts(stream, f"{work}/out", f"{work}/cp", available_now=True)
    batches: dict[int, set] = {}
    for r in spark.read.parquet(f"{work}/out").collect():
        batches.setdefault(r._batch_id, set()).add((r.word, r.n))
    assert sorted(map(sorted, batches.values())) == [[("a", 1)], [("a", 2), ("b", 1)]]


def test_console_and_partition_sinks(spark, tmp_path, capfd):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("\n".join(f"line {i}" for i in range(25)) + "\n")
    stream = spark.readStream.text(str(src))
    work = new_work_dir(spark, "sinks")
    q = run_checkpointed(console_sink(stream, rows=10), f"{work}/c1")
    assert q.recentProgress and q.recentProgress[0]["numInputRows"] == 25
    seen = spark.sparkContext.accumulator(0)

    def count_rows(rows):
        seen.add(sum(1 for _ in rows))

    run_checkpointed(partition_sink(stream, count_rows), f"{work}/c2")
    assert seen.value == 25


def test_console_sink_fetches_only_what_it_prints(spark, tmp_path, capsys):
    """A batch of 20 MB is printed by an application that may fetch 1 MB of results."""
    src = str(tmp_path / "in")
    spark.range(0, 100_000, 1, 1).selectExpr("lpad(id, 200, '.') AS value").write.text(src)
    conf, key = spark.sparkContext._jsc.sc().conf(), "spark.driver.maxResultSize"
    before = conf.get(key, "1g")
    conf.set(key, "1m")
    try:
        q = run_checkpointed(console_sink(spark.readStream.text(src), rows=10), f"{new_work_dir(spark, 'console')}/c")
    finally:
        conf.set(key, before)
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and "only showing top 10 rows" in printed
    assert [line.strip("| ") for line in printed.splitlines() if line.startswith("|")] == ["value", *(f"{k:.>200}" for k in range(10))]
    assert sum(p["numInputRows"] for p in q.recentProgress) == 100_000


def test_topic_folder_round_trip(spark, tmp_path):
    assert _kafka_target("kafka://b1:9092,b2:9092/words") == ("b1:9092,b2:9092", "words")
    assert _kafka_target(str(tmp_path)) is None
    target = str(tmp_path / "topic")
    # Made-up message values for the test.
    publish_messages(spark.createDataFrame([(" a  b ",), ("",)], "value string"), target)
    assert sorted(r.value for r in read_topic(spark, target).collect()) == ["", " a  b "]
    assert all(r.key is None for r in read_topic(spark, target).collect())
    assert os.path.isdir(target)


def test_grouping_helpers(spark):
    from tidewater.functions.numbers import finite_double_or_null
    from tidewater.operators.aggregates import count_by, distinct_values, sum_by

    df = spark.createDataFrame([("u1", 2), ("u1", 3), ("u2", 1), (None, 4)], "uid string, clicks int")
    assert sorted((tuple(r) for r in count_by(df, "uid").collect()), key=repr) == sorted([("u1", 2), ("u2", 1), (None, 1)], key=repr)
    assert dict((r.uid, r.total) for r in sum_by(df, ["uid"], "clicks", "total").collect()) == {"u1": 5, "u2": 1, None: 4}
    assert distinct_values(df, "uid").count() == 3
    nums = spark.createDataFrame([("1.5",), ("3e-05",), ("NA",), ("",), ("inf",), (" 2",)], "t string")
    got = [r.v for r in nums.select(finite_double_or_null(F.col("t")).alias("v")).collect()]
    assert got == [1.5, 3e-05, None, None, None, None]


def test_per_trigger_click_sums(spark, tmp_path):
    from tidewater.streaming.micro_batch import batch_user_click_sums

    src = tmp_path / "clicks"
    schema = "topic string, partition int, offset long, key string, value string, timestamp timestamp"
    # Made-up click messages for the test, one file per micro-batch.
    first = [("t", 0, 0, None, '{"uid":"a","click_count":2}', None), ("t", 0, 1, None, '{"uid":"a","click_count":"3"}', None)]
    second = [("t", 0, 2, None, '{"uid":"a","click_count":1}', None), ("t", 0, 3, None, "not json", None)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(src / "1"))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(src / "2"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(str(src))
    work = new_work_dir(spark, "click_batches")
    batch_user_click_sums(stream, f"{work}/out", f"{work}/cp", available_now=True)
    totals = sorted(r.clicks for r in spark.read.parquet(f"{work}/out").collect())
    assert totals == [1, 5]


def test_heavy_hitters_match_brute_force(spark):
    from collections import Counter

    from tidewater.operators.aggregates import heavy_hitters

    # Skewed made-up values: one value holds a third of rows, a long tail of singletons.
    values = ["hot"] * 3000 + ["warm"] * 400 + ["mild"] * 95 + [f"tail{i}" for i in range(5505)] + [None] * 120
    df = spark.createDataFrame([(v,) for v in values], "w string").repartition(7)
    got = {r.w: r.n for r in heavy_hitters(df, "w", 0.01).collect()}
    want = {v: n for v, n in Counter(values).items() if n >= 0.01 * len(values)}
    assert got == want
