"""Announce each auction's winner once, when the auction closes.

Bids arrive as files in a folder. Each row says when the bid arrived and when its
auction closes. Spark keeps one running winner per open auction in its state store
and a clock that follows the bids: an auction is announced, and leaves the state,
once no further bid can be in time for it. Bids that arrive after the close go to a
table of their own. Both outputs and the state belong to one checkpoint folder,
so a job that is stopped and started again neither loses nor repeats an auction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.schemas import TABLE_DDL

ARRIVING_BIDS = f"{TABLE_DDL['bids']}, arrives TIMESTAMP, closes TIMESTAMP"
# The longest time for which an auction is open.
LONGEST_AUCTION = "7 days"


def winners(bids: DataFrame, longest: str = LONGEST_AUCTION) -> DataFrame:
    """One row per closed auction of a stream of bids in time.

    The latest close among the bids so far is at most the longest auction away from
    now, so that a clock this far behind it never passes a bid in time. The largest bid
    wins; ties go to the earlier one, then to the smaller bidder. Rows without a
    bid only move the clock, for hours in which nobody bids.
    """
    best = F.min(F.struct((-F.col("bid")).alias("bid"), "bidtime", F.col("bidder").isNull().alias("unknown"), "bidder"))
    closed = (bids.withWatermark("closes", f"{longest} 1 second").groupBy("auctionid", "daystolive", "closes")
              .agg(F.count("bid").alias("bids"), best.alias("best")))
    return closed.where("bids > 0").select("auctionid", "daystolive", "bids", F.col("best.bidder").alias("winner"),
                                           (-F.col("best.bid")).alias("winning_bid"))


def start_auction_close(spark: SparkSession, source: str, work_dir: str, longest: str = LONGEST_AUCTION,
                        files_at_once: int = 1, every_seconds: float | None = None) -> list[StreamingQuery]:
    """Start both outputs: ``work_dir/winners`` and ``work_dir/late``.

    With ``every_seconds`` they keep running until stopped; without it, they end after
    the files there are now. Starting again with the same folder goes on where
    the last run stopped.
    """
    arriving = spark.readStream.schema(ARRIVING_BIDS).option("maxFilesPerTrigger", files_at_once).parquet(source)
    late = F.col("arrives") > F.col("closes")
    outputs = {"winners": winners(arriving.where(F.coalesce(~late, F.lit(True))), longest), "late": arriving.where(late)}
    trigger = {"processingTime": f"{every_seconds} seconds"} if every_seconds else {"availableNow": True}
    return [rows.writeStream.format("parquet").option("path", f"{work_dir}/{name}")
            .option("checkpointLocation", f"{work_dir}/{name}-checkpoint").trigger(**trigger).start()
            for name, rows in outputs.items()]


def close_auctions(spark: SparkSession, source: str, work_dir: str, longest: str = LONGEST_AUCTION,
                   files_at_once: int = 1) -> DataFrame:
    """Take in the files there are now; return all auctions announced so far."""
    for query in start_auction_close(spark, source, work_dir, longest, files_at_once):
        query.awaitTermination()
    return spark.read.parquet(f"{work_dir}/winners")
