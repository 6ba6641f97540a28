"""Command-line entry for the ingest jobs.

    python -m tidewater.cli search-log-ingest --input LINES --output FOLDER [--database NAME]
    python -m tidewater.cli auction-bids-ingest --input LINES --output FOLDER [--database NAME]
    python -m tidewater.cli incident-ingest --input LINES --output FOLDER [--database NAME]
    python -m tidewater.cli search-log-stream --input FOLDER --output FOLDER --work FOLDER
    python -m tidewater.cli click-ingest --input FOLDER --output FOLDER --work FOLDER

Batch ingests read a line table (Parquet ``path, line_no, line``) and write
tables of a database stored at ``--output``; a rerun replaces them.  Stream ingests read a folder as files arrive and append valid rows and
rejects, told apart by column ``valid``, to one table under ``--output``,
resuming from ``--work`` on restart.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidewater.plans.auctions import ingest_bids
from tidewater.plans.clicks import ingest_click_stream
from tidewater.plans.search_log import ingest_search_log, ingest_search_log_files
from tidewater.session import build_session
from tidewater.sources.csv_lines import parse_csv_lines
from tidewater.sources.tables import save_table


def _database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="job", required=True)
    for job in ("search-log-ingest", "auction-bids-ingest", "incident-ingest"):
        p = sub.add_parser(job)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--database", default="ingest")
    for job in ("search-log-stream", "click-ingest"):
        p = sub.add_parser(job)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--work", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.getOrCreate() if SparkSession.getActiveSession() else build_session()
    if args.job in ("search-log-ingest", "auction-bids-ingest", "incident-ingest"):
        db = _database(spark, args.database, args.output)
        lines = spark.read.parquet(args.input)
        if args.job == "search-log-ingest":
            ingest_search_log(lines, f"{db}.search_log", f"{db}.search_log_rejects")
        elif args.job == "auction-bids-ingest":
            ingest_bids(lines, f"{db}.bids", f"{db}.bids_rejects")
        else:
            save_table(parse_csv_lines(lines), f"{db}.incidents")
    elif args.job == "search-log-stream":
        ingest_search_log_files(spark, args.input, f"{args.output}/search_log", args.work)
    else:
        messages = spark.readStream.schema(
            "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
        ).option("recursiveFileLookup", "true").parquet(args.input)
        ingest_click_stream(messages, f"{args.output}/clicks", args.work)


if __name__ == "__main__":
    main()
