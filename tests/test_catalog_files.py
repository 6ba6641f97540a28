"""Catalog tables and text datasets: append semantics, external tables, listings, sizes."""

from __future__ import annotations

import gzip
import os
import subprocess
import sys

import pytest
from conftest import duck, rows_of, same_rows
from pyspark.sql import functions as F

from tidewater.operators.catalog import (
    create_external_table,
    create_table,
    drop_external_table,
    drop_table,
    list_tables,
    load_into_table,
    load_text_into_table,
    scan_table,
)
from tidewater.plans import catalog_jobs as cj
from tidewater.plans.clicks_sql import CLICK_INGEST_DEDUP_SQL
from tidewater.plans import files as fl
from tidewater.session import new_database
from tidewater.sources.files import append_text, dataset_size, file_inventory, merge_files, read_text_lines, write_compressed
from tidewater.sources.kv import parse_kv
from tidewater.sources.lines import apart
from tidewater.sources.readers import read_numbered_lines


ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_kv_parsing_rules(spark):
    lines = spark.createDataFrame(
        [(l,) for l in ["5\x01val_5", " 12\x01x", "12.5\x01y", "abc\x01z", "99999999999\x01w", "-3\x01", "7", "8\x01a\x01b"]],
        "line string",
    )
    assert [tuple(r) for r in parse_kv(lines).collect()] == [
        (5, "val_5"), (None, "x"), (None, "y"), (None, "z"), (None, "w"), (-3, ""), (7, None), (8, "a"),
    ]


def test_create_if_absent_then_append(spark):
    db = new_database(spark, "t")
    name = f"{db}.src"
    rows = spark.createDataFrame([(0, "a"), (5, "b"), (5, "c"), (100, "d"), (101, "e")], "key int, value string")
    for _ in range(2):
        create_table(spark, name, cj.KV_SCHEMA)
        load_into_table(rows, name)
    assert scan_table(spark, name).count() == 10
    assert [r.tableName for r in list_tables(spark, db).collect()] == ["src"]
    drop_table(spark, name)
    assert list_tables(spark, db).count() == 0


def test_external_table_keeps_files(spark, tmp_path):
    folder = tmp_path / "tsv"
    folder.mkdir()
    (folder / "a.txt").write_text("P\tA\tN\tP\tA\tN\tB\nP\tA\t\tP\tA\tN\tNB \n\nP\tA\n")
    db = new_database(spark, "ext")
    name = f"{db}.Bankruptcy"
    create_external_table(spark, name, cj.RATINGS_SCHEMA, str(folder), sep="\t")
    got = [tuple(r) for r in scan_table(spark, name).collect()]
    assert got == [
        ("P", "A", "N", "P", "A", "N", "B"), ("P", "A", "", "P", "A", "N", "NB "), ("", *[None] * 6), ("P", "A", *[None] * 5),
    ]
    drop_external_table(spark, name)
    assert list_tables(spark, db).count() == 0
    assert (folder / "a.txt").exists()


def test_lines_are_numbered_within_their_file(spark, tmp_path):
    """Names with a blank, a sign and other scripts are reported as they are."""
    names = ["a b", "天 1%+.txt", "long"]
    for name in names:
        (tmp_path / name).write_text("".join(f"{name} {k}\n" for k in range(3000 if name == "long" else 3)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3006 and all(r.line == f"{r.path.rpartition('/')[2]} {r.line_no}" for r in rows)
    merge_files(spark, str(tmp_path), str(tmp_path / "merged"), contains="a b")
    assert sorted(r.line for r in read_text_lines(spark, str(tmp_path / "merged")).collect()) == ["a b 0", "a b 1", "a b 2"]


def test_kv_jobs_match_sql(spark, sf_dir):
    for job, sql in [
        (cj.kv_table_load, cj.KV_TABLE_LOAD_SQL),
        (cj.kv_table_reload_count, cj.KV_TABLE_RELOAD_COUNT_SQL),
        (cj.kv_small_keys, cj.KV_SMALL_KEYS_SQL),
        (cj.kv_records_join, cj.KV_RECORDS_JOIN_SQL),
    ]:
        assert same_rows(rows_of(job(spark, sf_dir)), duck(sql, sf_dir, ["kv_lines"])), job.__name__


def test_src_readable_by_name(spark, sf_dir):
    n = cj.kv_table_reload_count(spark, sf_dir).collect()[0].n
    assert spark.table("src").count() == n
    cj.kv_table_load(spark, sf_dir).count()
    assert spark.table("src").count() == n // 2


def test_small_keys_in_key_order(spark, sf_dir):
    keys = [r.key for r in cj.kv_small_keys(spark, sf_dir).collect()]
    assert keys == sorted(keys)


def test_append_twice_and_compressed(spark, sf_dir, tmp_path):
    assert same_rows(rows_of(fl.append_text_files(spark, sf_dir)), duck(fl.APPEND_TEXT_FILES_SQL, sf_dir, ["kv_lines"]))
    target = str(tmp_path / "gz")
    lines = spark.createDataFrame([("a\x01b",), ("天气",), ("",), ("a",)], "line string")
    write_compressed(lines, target)
    data = [f for f in os.listdir(target) if not f.startswith((".", "_"))]
    assert data and all(f.endswith(".gz") for f in data)
    for f in data:
        gzip.open(os.path.join(target, f)).read()
    assert same_rows(rows_of(read_text_lines(spark, target).select("line")), [("a\x01b",), ("天气",), ("",), ("a",)])


def test_non_utf8_charset(spark, tmp_path):
    target = str(tmp_path / "latin")
    append_text(spark.createDataFrame([("café",)], "line string"), target, charset="ISO-8859-1")
    raw = b"".join(open(os.path.join(target, f), "rb").read() for f in os.listdir(target) if f.startswith("part-"))
    assert raw == "café\n".encode("latin-1")


def test_merge_inventory_and_size(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "d").mkdir(parents=True)
    (root / "d" / "part-1.tsv").write_bytes("a\nb\r\n\n".encode())
    (root / "d" / "retry-1.tsv").write_bytes(b"x\n")
    (root / "part-2.tsv").write_bytes("天\n".encode())
    (root / "_SUCCESS").write_bytes(b"")
    (root / "empty.tsv").write_bytes(b"")
    inv = {r.path: r.length for r in file_inventory(spark, str(root)).collect()}
    assert inv == {"d/part-1.tsv": 6, "d/retry-1.tsv": 2, "part-2.tsv": 4}
    assert dataset_size(spark, str(root)).collect()[0].bytes == 12
    assert dataset_size(spark, str(tmp_path / "missing")).collect()[0].bytes == 0
    assert file_inventory(spark, str(tmp_path / "missing")).count() == 0
    dst = str(tmp_path / "merged")
    merge_files(spark, str(root), dst, contains="part-", files=1)
    data = [f for f in os.listdir(dst) if f.startswith("part-")]
    assert len(data) == 1
    assert sorted(r.line for r in read_text_lines(spark, dst).collect()) == sorted(["a", "b\r", "", "天"])


@pytest.mark.parametrize("implementation", ["LocalFileSystem", "RawLocalFileSystem"])
def test_large_merged_files_are_written_in_pieces(spark, tmp_path, implementation):
    """Many tasks write each file, on storage that joins files (the raw one) and on storage that does not."""
    root, lines = tmp_path / "logs", [f"{k} 天" * (k % 7) for k in range(4000)]
    root.mkdir()
    for part in range(4):
        (root / f"part-{part}.tsv").write_text("".join(f"{line}\n" for line in lines[part::4]))
    (root / "retry-1.tsv").write_text("left out\n")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("fs.file.impl", f"org.apache.hadoop.fs.{implementation}")
    hadoop.set("fs.file.impl.disable.cache", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    stages = spark.sparkContext.statusTracker()
    try:
        for files in (1, 3):
            dst = str(tmp_path / f"merged-{files}")
            spark.sparkContext.setJobGroup(dst, "merge")
            merge_files(spark, str(root), dst, contains="part-", files=files, piece_bytes=5000)
            tasks = [stages.getStageInfo(s).numTasks for job in stages.getJobIdsForGroup(dst) for s in stages.getJobInfo(job).stageIds if stages.getStageInfo(s)]
            assert max(tasks) >= dataset_size(spark, dst).first().bytes / 5000
            data = [f for f in os.listdir(dst) if not f.startswith((".", "_"))]
            assert len(data) == files and os.listdir(dst).count("_SUCCESS") == 1 and len([f for f in os.listdir(dst) if f.startswith("_")]) == 1
            sizes = [os.path.getsize(os.path.join(dst, f)) for f in data]
            assert max(sizes) < 1.5 * min(sizes)
            assert sorted(r.line for r in read_text_lines(spark, dst).collect()) == sorted(lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        hadoop.unset("fs.file.impl")
        hadoop.unset("fs.file.impl.disable.cache")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_cli_ingest_rerun_replaces(spark, sf_dir, tmp_path):
    from tidewater.cli import main

    out = str(tmp_path / "warehouse")
    args = ["search-log-ingest", "--input", f"{sf_dir}/query_log.parquet", "--output", out, "--database", "cli_logs"]
    main(args)
    first = spark.table("cli_logs.search_log").count()
    main(args)
    assert spark.table("cli_logs.search_log").count() == first
    total = spark.read.parquet(f"{sf_dir}/query_log.parquet").count()
    assert first + spark.table("cli_logs.search_log_rejects").count() == total


def test_ingests_run_again_in_another_process(sf_dir, tmp_path):
    """A new process starts with an empty catalog and finds the files of the earlier one."""
    script = """
import sys
from pyspark.sql import SparkSession
from tidewater.cli import main
from tidewater.session import build_session
spark = build_session("local[4]")
for job, source, table in [("search-log-ingest", "query_log", "search_log"), ("auction-bids-ingest", "auction_bids", "bids"), ("incident-ingest", "incident_files", "incidents")]:
    main([job, "--input", f"{sys.argv[1]}/{source}.parquet", "--output", sys.argv[2]])
    print("rows", spark.table(f"ingest.{table}").count())
"""
    small = sf_dir.replace("sf0.01", "sf0.001")
    runs = [subprocess.run([sys.executable, "-c", script, small, str(tmp_path / "out")], capture_output=True, text=True, cwd=ROOT, check=True).stdout for _ in range(2)]
    found = [[line for line in out.splitlines() if line.startswith("rows")] for out in runs]
    assert len(found[0]) == 3 and found[0] == found[1]


def test_catalog_rebuild_matches_sql(spark, sf_dir, tmp_path):
    tables = ["query_log", "auction_bids", "incident_files", "risk_ratings", "kv_lines"]
    spark.range(1).createOrReplaceTempView("src")  # temporary views of the same name are no tables of the database
    for _ in range(2):
        assert same_rows(rows_of(cj.catalog_rebuild(spark, sf_dir)), duck(cj.CATALOG_REBUILD_SQL, sf_dir, tables))
    assert dict(spark.table("datasets.auctions").dtypes)["bid"] == "float" and {"path", "line_no"} < set(spark.table("dataset_rejects.search_log").columns)
    for table in tables:
        spark.read.parquet(f"{sf_dir}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert sorted(tuple(r) for r in cj.catalog_rebuild(spark, str(tmp_path)).collect()) == [(t, 0, 0) for t in ("auctions", "bankruptcy", "incidents", "search_log", "src")]


def test_load_text_files_appends(spark, tmp_path):
    folder = tmp_path / "kv"
    folder.mkdir()
    (folder / "part-0.txt").write_bytes("1\x01val_1\n 2\x01x\nnokey\n".encode())
    db = new_database(spark, "load")
    name = f"{db}.src"
    create_table(spark, name, cj.KV_SCHEMA)
    load_text_into_table(spark, str(folder), name)
    load_text_into_table(spark, str(folder), name)
    got = sorted((tuple(r) for r in scan_table(spark, name).collect()), key=repr)
    assert got == sorted([(1, "val_1"), (None, "x"), (None, None)] * 2, key=repr)


def test_cli_click_ingest_resumes(spark, sf_dir, tmp_path):
    from tidewater.cli import main

    landing, out, work = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "work")
    msgs = spark.read.parquet(f"{sf_dir}/click_messages.parquet")
    msgs.where("partition = 0").write.parquet(str(landing / "a"))
    args = ["click-ingest", "--input", str(landing), "--output", out, "--work", work]
    main(args)
    msgs.write.parquet(str(landing / "b"))
    main(args)
    events = apart(spark.read.parquet(f"{out}/clicks"))[0]
    events = events.select("topic", "partition", "offset", "uid", "click_count", "os_type", "event_time", "timestamp")
    assert events.count() == events.select("topic", "partition", "offset").distinct().count()
    assert same_rows(rows_of(events), duck(CLICK_INGEST_DEDUP_SQL, sf_dir, ["click_messages"]))


def test_sort_splits_a_frequent_key_across_partitions(spark, sf_dir):
    df = cj.kv_small_keys(spark, sf_dir)
    keys = [r.key for r in df.collect()]
    assert keys == sorted(keys)
    # Made-up rows: one key holding most rows still sorts in order over several partitions.
    rows = spark.createDataFrame([(5, "v")] * 4000 + [(1, "a")] * 10 + [(7, "b")] * 10, "key int, value string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = rows.orderBy("key", F.rand(11))
        sizes = [n for n in ordered.rdd.glom().map(len).collect() if n]
        assert len(sizes) > 2
        assert [r.key for r in ordered.collect()] == [1] * 10 + [5] * 4000 + [7] * 10
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
