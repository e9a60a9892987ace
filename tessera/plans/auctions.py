"""Auction bid reports.

The bid log has one row per bid; an auction's opening bid, final price, item
type and length repeat on each of its bids. Every report counts bid rows, so
repeated rows count each time. Text keys are compared exactly.

Each query is a function of ``(spark, base_dir, ...)``. Next to most of them is
the same question in portable SQL over tables named after the inputs; the
tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import count_by, describe_column, group_size_stats
from tessera.session import new_work_dir
from tessera.sources.sinks import write_parquet_new
from tessera.sources.tables import read_table
from tessera.streaming.running import run_running_aggregate

# Item type used when none is given: the game-console type.
DEFAULT_ITEM_TYPE = "console"
# Final-price threshold used when none is given.
DEFAULT_PRICE_THRESHOLD = 200.0


def bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bid log with its declared schema."""
    return read_table(spark, base_dir, "bids")


# --- counts --------------------------------------------------------------------------

def bids_per_item_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bid rows per item type."""
    return count_by(bids(spark, base_dir), "itemtype", "bid_count")


BIDS_PER_ITEM_TYPE_SQL = """
SELECT itemtype, count(*) AS bid_count FROM bids GROUP BY itemtype
"""


def bids_per_auction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bid rows per auction."""
    return count_by(bids(spark, base_dir), "auctionid", "bid_count")


BIDS_PER_AUCTION_SQL = """
SELECT auctionid, count(*) AS bid_count FROM bids GROUP BY auctionid
"""


def bids_per_type_auction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bid rows per (item type, auction)."""
    return count_by(bids(spark, base_dir), ["itemtype", "auctionid"], "bid_count")


BIDS_PER_TYPE_AUCTION_SQL = """
SELECT itemtype, auctionid, count(*) AS bid_count FROM bids GROUP BY itemtype, auctionid
"""


def bid_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest, largest and true mean number of bids per (item type, auction)."""
    stats = group_size_stats(bids(spark, base_dir), ["itemtype", "auctionid"])
    return stats.select("min_count", "max_count", "avg_count")


BID_COUNT_STATS_SQL = """
SELECT min(n) AS min_count, max(n) AS max_count, avg(n) AS avg_count
FROM (SELECT count(*) AS n FROM bids GROUP BY itemtype, auctionid) AS g
"""


def bid_amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest, largest and mean bid per (item type, auction)."""
    return bids(spark, base_dir).groupBy("itemtype", "auctionid").agg(
        F.min("bid").alias("min_bid"), F.max("bid").alias("max_bid"),
        F.avg("bid").alias("avg_bid"))


BID_AMOUNT_STATS_SQL = """
SELECT itemtype, auctionid, min(bid) AS min_bid, max(bid) AS max_bid, avg(bid) AS avg_bid
FROM bids GROUP BY itemtype, auctionid
"""


def bid_rows_price_above(spark: SparkSession, base_dir: str,
                         threshold: float = DEFAULT_PRICE_THRESHOLD) -> DataFrame:
    """Bid rows (not auctions) whose auction's final price is above ``threshold``.

    The comparison is pushed into the Parquet scan as a filter on ``price``.
    """
    return (bids(spark, base_dir).where(F.col("price") > F.lit(threshold))
            .agg(F.count(F.lit(1)).alias("row_count")))


BID_ROWS_PRICE_ABOVE_SQL = """
SELECT count(*) AS row_count FROM bids WHERE price > 200
"""


def bids_of_item_type(spark: SparkSession, base_dir: str,
                      item_type: str = DEFAULT_ITEM_TYPE) -> DataFrame:
    """Every bid of one item type: auction, type, bid, final price and opening bid."""
    return (bids(spark, base_dir).where(F.col("itemtype") == F.lit(item_type))
            .select("auctionid", "itemtype", "bid", "price", "openbid"))


BIDS_OF_ITEM_TYPE_SQL = """
SELECT auctionid, itemtype, bid, price, openbid FROM bids WHERE itemtype = 'console'
"""


def describe_price(spark: SparkSession, base_dir: str,
                   item_type: str = DEFAULT_ITEM_TYPE) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of final price over
    the bids of one item type (so an auction weighs by its number of bids)."""
    rows = bids(spark, base_dir).where(F.col("itemtype") == F.lit(item_type))
    return describe_column(rows, "price")


DESCRIBE_PRICE_SQL = """
SELECT count(*) AS price_count, avg(price) AS price_mean, stddev_samp(price) AS price_stddev,
       min(price) AS price_min, max(price) AS price_max
FROM bids WHERE itemtype = 'console'
"""


def distinct_bidders_per_type_approx(spark: SparkSession, base_dir: str,
                                     relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct bidders per item type (HyperLogLog++, nulls ignored).

    Each task keeps a fixed-size sketch per item type, so the estimate costs
    the same memory however many bids or bidders there are.
    """
    return bids(spark, base_dir).groupBy("itemtype").agg(
        F.approx_count_distinct("bidder", rsd=relative_error).alias("approx_bidders"))


def top_bidders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k bidder handles with the most bids (null handles are left out),
    with their bids and distinct auctions, most bids first."""
    rows = bids(spark, base_dir).where(F.col("bidder").isNotNull())
    per_bidder = rows.groupBy("bidder").agg(F.count(F.lit(1)).alias("bid_count"),
                                             F.countDistinct("auctionid").alias("auctions"))
    return per_bidder.orderBy(F.desc("bid_count"), "bidder").limit(k)


TOP_BIDDERS_SQL = """
SELECT bidder, count(*) AS bid_count, count(DISTINCT auctionid) AS auctions FROM bids
WHERE bidder IS NOT NULL GROUP BY bidder ORDER BY bid_count DESC, bidder LIMIT 10
"""


# --- whole jobs ------------------------------------------------------------------------

def auction_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of bids, auctions and item types, and the spread of bids per auction.

    ``avg_bids_per_auction`` is total bids divided by total auctions,
    truncated to an integer. The per-auction counts are one partial aggregate;
    the item-type count is a scalar subquery over the same scan.
    """
    table = bids(spark, base_dir)
    per_auction = count_by(table, "auctionid", "n")
    item_types = table.agg(F.countDistinct("itemtype")).scalar()
    totals = per_auction.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_bids"),
        F.count(F.lit(1)).alias("total_auctions"),
        F.max("n").alias("max_bids_per_auction"),
        F.min("n").alias("min_bids_per_auction"))
    return totals.select(
        "total_bids", "total_auctions", item_types.alias("total_item_types"),
        "max_bids_per_auction", "min_bids_per_auction",
        F.when(F.col("total_auctions") > 0,
               F.expr("total_bids div total_auctions")).alias("avg_bids_per_auction"))


AUCTION_SUMMARY_REPORT_SQL = """
WITH per_auction AS (SELECT auctionid, count(*) AS n FROM bids GROUP BY auctionid)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_bids, count(*) AS total_auctions,
       (SELECT count(DISTINCT itemtype) FROM bids) AS total_item_types,
       max(n) AS max_bids_per_auction, min(n) AS min_bids_per_auction,
       CASE WHEN count(*) > 0 THEN CAST(sum(n) AS BIGINT) // count(*) END AS avg_bids_per_auction
FROM per_auction
"""


def export_bids_parquet(spark: SparkSession, base_dir: str, out_path: str,
                        partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Save the typed bids as Parquet at a new path and report what was saved.

    Fails, leaving ``out_path`` untouched, if it already exists. The report
    (distinct auctions and rows written) is read back from the written table,
    which both avoids a second pass over the source and checks the round trip.
    With ``partition_by`` (for example ``("itemtype",)``) the table is laid
    out for partition pruning.
    """
    write_parquet_new(bids(spark, base_dir), out_path, partition_by)
    written = spark.read.parquet(out_path)
    return written.agg(F.countDistinct("auctionid").alias("distinct_auctions"),
                       F.count(F.lit(1)).alias("rows_written"))


def auction_parquet_export(spark: SparkSession, base_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """:func:`export_bids_parquet` to ``out_path``, by default a new folder in
    the session's shared work folder."""
    return export_bids_parquet(spark, base_dir, out_path or new_work_dir(spark, "bids-export"))


AUCTION_PARQUET_EXPORT_SQL = """
SELECT count(DISTINCT auctionid) AS distinct_auctions, count(*) AS rows_written FROM bids
"""


def auction_stream_totals(spark: SparkSession, base_dir: str, source: str | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """Running bid count, top bid and last bid time per auction over the bid
    log read as a stream.

    ``source`` is the folder new bid files arrive in (by default the bids
    table itself). The stream's state and outputs live in ``work_dir``; run
    again with the same ``work_dir`` and only new files are read.
    """
    return run_running_aggregate(
        spark, base_dir, "bids", keys=["auctionid"],
        aggregates=[F.count(F.lit(1)).alias("bid_count"), F.max("bid").alias("max_bid"),
                    F.max("bidtime").alias("last_bidtime")],
        source=source, work_dir=work_dir or new_work_dir(spark, "auction-stream"))


AUCTION_STREAM_TOTALS_SQL = """
SELECT auctionid, count(*) AS bid_count, max(bid) AS max_bid, max(bidtime) AS last_bidtime
FROM bids GROUP BY auctionid
"""


def auction_price_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of final prices per auction length, one price per auction.

    If the rows of an auction disagree, its largest length and price count.
    """
    auctions = bids(spark, base_dir).groupBy("auctionid").agg(
        F.max("daystolive").alias("daystolive"), F.max("price").alias("price"))
    return auctions.groupBy("daystolive").agg(
        F.count("*").alias("auctions"), F.avg("price").alias("price_mean"),
        F.stddev_samp("price").alias("price_stddev"), F.min("price").alias("price_min"),
        F.max("price").alias("price_max"))


AUCTION_PRICE_BY_LENGTH_SQL = """
WITH auctions AS (SELECT auctionid, max(daystolive) AS daystolive, max(price) AS price
                  FROM bids GROUP BY auctionid)
SELECT daystolive, count(*) AS auctions, avg(price) AS price_mean, stddev_samp(price) AS price_stddev,
       min(price) AS price_min, max(price) AS price_max
FROM auctions GROUP BY daystolive
"""
