"""Auction and incident jobs: parsing on built rows, results against reference SQL."""

from __future__ import annotations

import csv

import pytest
from conftest import duck, rows_of, same_rows

from tidewater.plans import auctions as au
from tidewater.plans import incidents as inc
from tidewater.sources.auctions import parse_bids
from tidewater.sources.csv_lines import parse_csv_lines


def test_bid_parsing_rules(spark):
    lines = spark.createDataFrame(
        [
            ("p", 0, "a1,10.5,0.25,u1,3,5,12,lamp,3"),
            ("p", 1, "a1,12,1.5,,0,5,12,lamp,3,extra"),
            ("p", 2, "a2,n/a,2,u1,3,1,7,desk,7"),
            ("p", 3, "a2,7,2,u1,3,1,7,desk"),
            ("p", 4, "a2,7,2,u1, 3,1,7,desk,7"),
            ("p", 5, "a2,7,2,u1,,1,7,desk,7"),
        ],
        "path string, line_no long, line string",
    )
    rows, bad = parse_bids(lines)
    got = {r.line_no: r for r in rows.collect()}
    assert sorted(got) == [0, 1]
    assert got[1].bidder == "" and got[0].bid == pytest.approx(10.5)
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4, 5]


@pytest.mark.parametrize(
    "job,sql",
    [
        (au.auction_bids_ingest, au.AUCTION_BIDS_INGEST_SQL),
        (au.auction_distinct_count, au.AUCTION_DISTINCT_COUNT_SQL),
        (au.auction_summary, au.AUCTION_SUMMARY_SQL),
        (au.auction_price_vs_open, au.AUCTION_PRICE_VS_OPEN_SQL),
        (au.auction_bid_increments, au.AUCTION_BID_INCREMENTS_SQL),
        (au.auction_winners, au.AUCTION_WINNERS_SQL),
    ],
    ids=["ingest", "distinct", "summary", "price_vs_open", "bid_increments", "winners"],
)
def test_auction_jobs_match_sql(spark, sf_dir, job, sql):
    assert same_rows(rows_of(job(spark, sf_dir)), duck(sql, sf_dir, ["auction_bids"]))


def test_csv_lines_quotes_and_nulls(spark):
    lines = spark.createDataFrame(
        [
            ("f", 0, "Id,Category,Resolution"),
            ("f", 1, '1,THEFT,"ARREST, BOOKED"'),
            ("f", 2, '2,"say ""hi""",'),
            ("f", 3, "3,theft ,NONE"),
        ],
        "path string, line_no long, line string",
    )
    got = [tuple(r) for r in parse_csv_lines(lines).orderBy("Id").collect()]
    assert got == [("1", "THEFT", "ARREST, BOOKED"), ("2", 'say "hi"', None), ("3", "theft ", "NONE")]


def test_incident_ingest_matches_python_csv(spark, sf_dir):
    import duckdb

    raw = duckdb.sql(f"SELECT path, line_no, line FROM '{sf_dir}/incident_files.parquet' WHERE line_no > 0").fetchall()
    expected = [tuple(v if v != "" else None for v in next(csv.reader([line]))) for _, _, line in raw]
    assert same_rows(rows_of(inc.incident_ingest(spark, sf_dir)), expected)


@pytest.mark.parametrize(
    "job,sql",
    [
        (inc.incident_distinct_categories, inc.INCIDENT_DISTINCT_CATEGORIES_SQL),
        (inc.incident_top_categories, inc.INCIDENT_TOP_CATEGORIES_SQL),
        (inc.incident_top_resolutions, inc.INCIDENT_TOP_RESOLUTIONS_SQL),
        (inc.incident_category_lines, inc.INCIDENT_CATEGORY_LINES_SQL),
        (inc.incident_district_weekday, inc.INCIDENT_DISTRICT_WEEKDAY_SQL),
        (inc.incident_hot_spots, inc.INCIDENT_HOT_SPOTS_SQL),
    ],
    ids=["distinct", "categories", "resolutions", "lines", "district_weekday", "hot_spots"],
)
def test_incident_jobs_match_sql(spark, sf_dir, job, sql):
    assert same_rows(rows_of(job(spark, sf_dir)), duck(sql, sf_dir, ["incident_files"]))


def test_distinct_categories_same_through_both_interfaces(spark, sf_dir):
    df = inc.incidents(spark, sf_dir)
    a = rows_of(inc.distinct_categories(df, "dataframe"))
    b = rows_of(inc.distinct_categories(df, "sql"))
    assert same_rows(a, b)


def test_csv_files_with_different_headers(spark):
    lines = spark.createDataFrame(
        [
            ("a.csv", 0, "Id,Category"),
            ("a.csv", 1, "1,THEFT"),
            ("b.csv", 0, "Category,Id,Extra"),
            ("b.csv", 1, '"FRAUD, WIRE",2,x'),
            ("b.csv", 2, "ARSON,3,"),
        ],
        "path string, line_no long, line string",
    )
    got = sorted(tuple(r) for r in parse_csv_lines(lines).select("Id", "Category", "Extra").collect())
    assert got == [("1", "THEFT", None), ("2", "FRAUD, WIRE", "x"), ("3", "ARSON", None)]


def test_many_headers_with_blanks_in_their_names(spark):
    """Seventy files, each with a column of its own, are read in one pass."""
    lines = [(f"f{k}", n, line) for k in range(70) for n, line in enumerate([f'"Police District",Own{k}', f"d{k},{k}"])]
    found = parse_csv_lines(spark.createDataFrame(lines, "path string, line_no long, line string")).collect()
    assert sorted(r["Police District"] for r in found) == sorted(f"d{k}" for k in range(70))
    assert all(r[f"Own{r['Police District'][1:]}"] == r["Police District"][1:] and sum(v is not None for v in r) == 2 for r in found)
