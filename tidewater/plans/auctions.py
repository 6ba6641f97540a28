"""Auction-bid jobs: ingest with quarantine, distinct auctions, per-auction summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import keyed_uniform
from tidewater.operators import ml
from tidewater.operators.aggregates import distinct_count
from tidewater.operators.sampling import split_label
from tidewater.session import job_database
from tidewater.sources.auctions import parse_bids
from tidewater.sources.lines import save_parsed
from tidewater.sources.tables import read_table


def bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_bids(read_table(spark, data_dir, "auction_bids"))[0]


def ingest_bids(lines: DataFrame, table: str, quarantine_table: str) -> None:
    """Parse bid lines once and keep the bids and the rejected lines as tables, replacing earlier runs."""
    save_parsed(parse_bids(lines), table, quarantine_table)


def auction_bids_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    db = job_database(spark, "auctions")
    ingest_bids(read_table(spark, data_dir, "auction_bids"), f"{db}.bids", f"{db}.bids_rejects")
    return spark.table(f"{db}.bids")


def auction_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct auction ids among valid bids."""
    return distinct_count(bids(spark, data_dir), "auctionid", "auctions")


def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per auction: bids, highest bid and distinct non-empty bidders.

    Aggregates (auction, bidder) first, then the auction, so a heavily bid
    auction is reduced map-side in both steps.
    """
    per_bidder = bids(spark, data_dir).groupBy("auctionid", "bidder").agg(
        F.count(F.lit(1)).alias("n"), F.max("bid").alias("top")
    )
    return per_bidder.groupBy("auctionid").agg(
        F.sum("n").alias("bids"),
        F.max("top").alias("max_bid"),
        F.count_if(F.col("bidder") != "").alias("bidders"),
    )


def auction_price_vs_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: auctions, bids, bids per auction and the mean final-price markup over the opening bid.

    Each auction is reduced to one row first (its bids, final price and
    opening bid), then auctions are averaged per item.
    """
    per_auction = bids(spark, data_dir).groupBy("auctionid").agg(
        F.min("item").alias("item"),
        F.count(F.lit(1)).alias("n"),
        (F.max("price").cast("double") - F.max("openbid").cast("double")).alias("markup"),
    )
    return per_auction.groupBy("item").agg(
        F.count(F.lit(1)).alias("auctions"),
        F.sum("n").alias("bids"),
        (F.sum("n") / F.count(F.lit(1))).alias("bids_per_auction"),
        F.avg("markup").alias("avg_markup"),
    )


def auction_bid_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per auction with at least two bids, the mean increase from one bid to the next in bid-time order.

    The increases add up to the last bid minus the first, so no auction's bids
    have to be sorted: both are found by partial aggregates.
    """
    order = F.struct("bidtime", "bid")
    per_auction = bids(spark, data_dir).groupBy("auctionid").agg(
        F.count(F.lit(1)).alias("bids"), F.min(order)["bid"].cast("double").alias("first"), F.max(order)["bid"].cast("double").alias("last")
    )
    return per_auction.where("bids > 1").select("auctionid", "bids", ((F.col("last") - F.col("first")) / (F.col("bids") - 1)).alias("mean_increase"))


def auction_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per auction: the highest bid, the earliest of equal ones, with its bidder; the best bid of anybody else; and
    whether the recorded final price is that bid on every line.

    Bids are reduced to one row per bidder first, so a heavily bid auction
    collapses before its bidders are compared.
    """
    best = F.min(F.struct((-F.col("bid")).alias("down"), "bidtime", "bidder", "bid")).alias("best")
    prices = F.min("price").alias("low"), F.max("price").alias("high")
    per_bidder = bids(spark, data_dir).groupBy("auctionid", "bidder").agg(best, *prices)
    won = per_bidder.groupBy("auctionid").agg(F.min("best").alias("won"), F.min("low").alias("low"), F.max("high").alias("high"))
    others = per_bidder.join(won.select("auctionid", "won"), "auctionid").where("bidder != won.bidder").groupBy("auctionid").agg(F.max("best.bid").alias("runner_up_bid"))
    agrees = (F.col("low") == F.col("won.bid")) & (F.col("high") == F.col("won.bid"))
    return won.join(others, "auctionid", "left").select(
        "auctionid", F.col("won.bidder").alias("winner"), F.col("won.bid").alias("winning_bid"), "won.bidtime", "runner_up_bid", agrees.alias("price_agrees")
    )


def auction_price_forecast(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """Final prices of the auctions held back from training, forecast from what is known at opening.

    Every auction is one case: its opening bid, duration and item.  A keyed
    fifth of the auctions is held back.
    """
    cases = bids(spark, data_dir).groupBy("auctionid").agg(*(F.max(c).alias(c) for c in ("openbid", "price", "item", "daystolive")))
    opening, label = F.col("openbid").cast("double").alias("opening"), F.col("price").cast("double").alias("label")
    cases = cases.select("auctionid", "price", label, opening, "daystolive", F.concat(F.lit("item "), "item").alias("item"), split_label(keyed_uniform(11, "auctionid")).alias("split"))
    training, held_back = (cases.where(F.col("split") == split) for split in ("train", "test"))
    if training.isEmpty():
        return held_back.select("auctionid", "price", F.lit(None).cast("double").alias("forecast"))
    model = ml.fit_ridge(training, "label", ["opening", "daystolive"], "item", reg)
    return model.transform(held_back).select("auctionid", "price", F.col("prediction").alias("forecast"))


# Reference SQL (DuckDB) over the raw auction_bids line table.
VALID_BIDS_SQL = r"""
WITH f AS (SELECT path, line_no, string_split(line, ',') AS f FROM auction_bids)
SELECT path, line_no, f[1] AS auctionid, CAST(f[2] AS FLOAT) AS bid, CAST(f[3] AS FLOAT) AS bidtime,
       f[4] AS bidder, CAST(f[5] AS INTEGER) AS bidderrate, CAST(f[6] AS FLOAT) AS openbid,
       CAST(f[7] AS FLOAT) AS price, f[8] AS item, CAST(f[9] AS INTEGER) AS daystolive
FROM f
WHERE len(f) >= 9
  AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
"""

AUCTION_BIDS_INGEST_SQL = f"SELECT * FROM ({VALID_BIDS_SQL})"

AUCTION_DISTINCT_COUNT_SQL = f"SELECT count(DISTINCT coalesce(auctionid, chr(0))) AS auctions FROM ({VALID_BIDS_SQL})"

AUCTION_SUMMARY_SQL = f"""
SELECT auctionid, count(*) AS bids, max(bid) AS max_bid,
       count(DISTINCT bidder) FILTER (WHERE bidder <> '') AS bidders
FROM ({VALID_BIDS_SQL}) GROUP BY auctionid
"""

AUCTION_BID_INCREMENTS_SQL = f"""
SELECT auctionid, count(*) AS bids, avg(increase) AS mean_increase
FROM (
  SELECT auctionid, CAST(bid AS DOUBLE) - lag(CAST(bid AS DOUBLE)) OVER (PARTITION BY auctionid ORDER BY bidtime, bid) AS increase
  FROM ({VALID_BIDS_SQL})
) GROUP BY auctionid HAVING count(*) > 1
"""

AUCTION_WINNERS_SQL = f"""
WITH b AS ({VALID_BIDS_SQL}),
w AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY auctionid ORDER BY bid DESC, bidtime, bidder) = 1)
SELECT w.auctionid, w.bidder AS winner, w.bid AS winning_bid, w.bidtime,
       (SELECT max(bid) FROM b WHERE b.auctionid = w.auctionid AND b.bidder <> w.bidder) AS runner_up_bid,
       (SELECT bool_and(price = w.bid) FROM b WHERE b.auctionid = w.auctionid) AS price_agrees
FROM w
"""

AUCTION_PRICE_VS_OPEN_SQL = f"""
SELECT item, count(*) AS auctions, sum(n) AS bids, sum(n) / count(*) AS bids_per_auction, avg(markup) AS avg_markup
FROM (
  SELECT auctionid, min(item) AS item, count(*) AS n, CAST(max(price) AS DOUBLE) - CAST(max(openbid) AS DOUBLE) AS markup
  FROM ({VALID_BIDS_SQL}) GROUP BY auctionid
) GROUP BY item
"""
