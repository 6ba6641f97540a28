"""Key/value catalog jobs: load with append semantics, filter and render, join records.

Each job works in a new database so a run starts from an absent ``src``;
afterwards ``src`` is readable by name in the session through a view of that
run's table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.catalog import create_external_table, create_table, drop_table, list_tables, load_into_table, scan_table
from tidewater.plans.auctions import VALID_BIDS_SQL
from tidewater.session import job_database, new_database
from tidewater.sources.auctions import parse_bids
from tidewater.sources.csv_lines import parse_csv_lines
from tidewater.sources.kv import parse_kv
from tidewater.sources.ratings import CLASS_NAME, RATING_NAMES, rating_lines
from tidewater.sources.searchlog import parse_search_log
from tidewater.sources.tables import read_table, save_table

KV_SCHEMA = "key INT, value STRING"


def load_kv(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Create ``table`` if absent and append the parsed key/value lines."""
    create_table(spark, table, KV_SCHEMA)
    load_into_table(parse_kv(lines), table)


def expose_by_name(spark: SparkSession, table: str, name: str) -> None:
    """Make ``table`` readable as ``name`` in this session (a view resolved at query time)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {table}")


def _loaded_src(spark: SparkSession, data_dir: str, loads: int = 1) -> str:
    table = f"{new_database(spark, 'kv')}.src"
    lines = read_table(spark, data_dir, "kv_lines")
    for _ in range(loads):
        load_kv(spark, lines, table)
    expose_by_name(spark, table, "src")
    return table


def kv_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan of ``src`` after one load into a new table."""
    return scan_table(spark, _loaded_src(spark, data_dir))


def kv_table_reload_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``src`` after loading twice: every line appears twice."""
    return scan_table(spark, _loaded_src(spark, data_dir, loads=2)).agg(F.count(F.lit(1)).alias("n"))


def kv_small_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with key below 10, by key, rendered as ``Key: k, Value: v``.

    Small keys are common, so the sort adds a seeded random tie-breaker: the
    range partitioner can then split one frequent key over several tasks,
    while rows still come out in key order.
    """
    src = scan_table(spark, _loaded_src(spark, data_dir))
    return (
        src.where(F.col("key") < 10)
        .orderBy("key", F.rand(11))
        .select("key", "value", F.format_string("Key: %d, Value: %s", F.col("key"), F.coalesce(F.col("value"), F.lit("null"))).alias("line"))
    )


def records(spark: SparkSession, n: int = 100) -> DataFrame:
    """Generated records ``(key i, value 'val_i')`` for i from 1 to ``n``."""
    return spark.range(1, n + 1).select(F.col("id").cast("int").alias("key"), F.concat(F.lit("val_"), F.col("id")).alias("value"))


def kv_records_join(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Inner join of records 1..``n`` to ``src`` on key; both sides' columns named.

    The records side has exactly ``n`` rows, so it is broadcast.
    """
    src = scan_table(spark, _loaded_src(spark, data_dir))
    rec = F.broadcast(records(spark, n).select(F.col("key").alias("record_key"), F.col("value").alias("record_value")))
    return rec.join(src, rec.record_key == src.key).select(
        "record_key", "record_value", F.col("key").alias("src_key"), F.col("value").alias("src_value")
    )


#: Columns of the incident files.
INCIDENT_COLUMNS = "IncidentId Category Description Weekday Date Time District Resolution Address Lon Lat".split()


def dataset_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Typed rows and rejected lines of each raw dataset, by the name of its table; None where every line is accepted."""
    log, log_rejects = parse_search_log(read_table(spark, data_dir, "query_log"))
    bids, bid_rejects = parse_bids(read_table(spark, data_dir, "auction_bids"))
    reports = read_table(spark, data_dir, "incident_files")
    incidents = parse_csv_lines(reports, INCIDENT_COLUMNS if reports.where("line_no = 0").isEmpty() else None)
    incidents = incidents.select(*(incidents[f"`{c}`"] if c in incidents.columns else F.lit(None).cast("string").alias(c) for c in INCIDENT_COLUMNS))
    f = F.split("line", "\t", -1)
    ratings = rating_lines(read_table(spark, data_dir, "risk_ratings"), "bankruptcy/tsv/").select(*(F.get(f, i).alias(c) for i, c in enumerate([*RATING_NAMES, CLASS_NAME])))
    return {
        "search_log": (log, log_rejects),
        "auctions": (bids, bid_rejects),
        "incidents": (incidents, None),
        "bankruptcy": (ratings, None),
        "src": (parse_kv(read_table(spark, data_dir, "kv_lines")), None),
    }


def rebuild_catalog(spark: SparkSession, tables: dict[str, tuple[DataFrame, DataFrame | None]], database: str, rejects: str) -> DataFrame:
    """Replace the ``tables`` of ``database``, keep rejected lines in tables of the same names in ``rejects``, and list what is there.

    Columns: ``table_name``, as the catalog lists it, ``n_rows`` and ``n_rejected``.
    """
    for name, (rows, rejected) in tables.items():
        for frame, place in ((rows, database), (rejected, rejects)):
            drop_table(spark, f"{place}.{name}")
            if frame is not None:
                save_table(frame, f"{place}.{name}")
    set_aside = {r.tableName for r in list_tables(spark, rejects).collect()}

    def rows_in(table: str) -> DataFrame:
        return scan_table(spark, table).agg(F.count("*").alias("n"))

    counted = []
    for name in (r.tableName for r in list_tables(spark, database).collect()):
        counted.append(rows_in(f"{database}.{name}").select(F.lit(name).alias("table_name"), F.col("n").alias("n_rows"), F.lit(0).cast("bigint").alias("n_rejected")))
        if name in set_aside:
            counted.append(rows_in(f"{rejects}.{name}").select(F.lit(name), F.lit(0).cast("bigint"), "n"))
    return reduce(DataFrame.union, counted).groupBy("table_name").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_rejected").alias("n_rejected"))


def catalog_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild database ``datasets`` from the raw lines and list its tables with their rows and rejected lines."""
    return rebuild_catalog(spark, dataset_tables(spark, data_dir), job_database(spark, "datasets"), job_database(spark, "dataset_rejects"))


# Reference SQL (DuckDB) over kv_lines.
KV_PARSED_SQL = r"""
SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS key,
       CASE WHEN len(f) >= 2 THEN f[2] END AS value
FROM (SELECT string_split(line, chr(1)) AS f FROM kv_lines)
"""

CATALOG_REBUILD_SQL = f"""
SELECT 'search_log' AS table_name, count_if(valid) AS n_rows, count_if(NOT valid) AS n_rejected FROM (
  SELECT len(f) >= 6 AND coalesce(regexp_full_match(trim(f[4], ' '), '-?[0-9]+') AND TRY_CAST(trim(f[4], ' ') AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(f[5], ' '), '-?[0-9]+') AND TRY_CAST(trim(f[5], ' ') AS INTEGER) IS NOT NULL, false) AS valid
  FROM (SELECT string_split(line, chr(9)) AS f FROM query_log))
UNION ALL SELECT 'auctions', (SELECT count(*) FROM ({VALID_BIDS_SQL})), (SELECT count(*) FROM auction_bids) - (SELECT count(*) FROM ({VALID_BIDS_SQL}))
UNION ALL SELECT 'incidents', count(*), 0 FROM incident_files WHERE line_no > 0
UNION ALL SELECT 'bankruptcy', count(*), 0 FROM risk_ratings WHERE starts_with(path, 'bankruptcy/tsv/')
UNION ALL SELECT 'src', count(*), 0 FROM kv_lines
"""

KV_TABLE_LOAD_SQL = KV_PARSED_SQL

KV_TABLE_RELOAD_COUNT_SQL = "SELECT 2 * count(*) AS n FROM kv_lines"

KV_SMALL_KEYS_SQL = f"""
SELECT key, value, 'Key: ' || key || ', Value: ' || coalesce(value, 'null') AS line
FROM ({KV_PARSED_SQL}) WHERE key < 10
"""

KV_RECORDS_JOIN_SQL = f"""
SELECT r.i AS record_key, 'val_' || r.i AS record_value, s.key AS src_key, s.value AS src_value
FROM (SELECT CAST(range AS INTEGER) AS i FROM range(1, 101)) r JOIN ({KV_PARSED_SQL}) s ON s.key = r.i
"""


RATINGS_SCHEMA = ", ".join(
    f"{c} STRING" for c in ("IndustrialRisk", "ManagementRisk", "FinancialFlexibility", "Credibility", "Competitiveness", "OperatingRisk", "Class")
)


def ratings_external_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Declare ``Bankruptcy`` over the tab-separated rating files in ``folder`` and scan it.

    The table is external: dropping it keeps the files.
    """
    name = table or f"{new_database(spark, 'ratings')}.Bankruptcy"
    create_external_table(spark, name, RATINGS_SCHEMA, folder, sep="\t")
    if table is None:
        expose_by_name(spark, name, "Bankruptcy")
    return scan_table(spark, name)
