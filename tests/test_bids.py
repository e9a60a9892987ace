"""Bid reports against their SQL statements in DuckDB, on the regular and
the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from tessera.plans import auctions as A
from tessera.schemas import schema_of
from tests.oracle import assert_matches, run_sql

CASES = [
    (A.bids_per_item_type, A.BIDS_PER_ITEM_TYPE_SQL, False),
    (A.bids_per_auction, A.BIDS_PER_AUCTION_SQL, False),
    (A.bids_per_type_auction, A.BIDS_PER_TYPE_AUCTION_SQL, False),
    (A.bid_count_stats, A.BID_COUNT_STATS_SQL, False),
    (A.bid_amount_stats, A.BID_AMOUNT_STATS_SQL, False),
    (A.bid_rows_price_above, A.BID_ROWS_PRICE_ABOVE_SQL, False),
    (A.bids_of_item_type, A.BIDS_OF_ITEM_TYPE_SQL, False),
    (A.describe_price, A.DESCRIBE_PRICE_SQL, False),
    (A.auction_summary_report, A.AUCTION_SUMMARY_REPORT_SQL, False),
    (A.auction_parquet_export, A.AUCTION_PARQUET_EXPORT_SQL, False),
    (A.top_bidders, A.TOP_BIDDERS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql, ordered):
    base = request.getfixturevalue(which)
    assert_matches(query(spark, base), sql, base, ordered)


def test_summary_truncates_mean(spark, scratch):
    # 100 bids over 7 auctions report 14 bids per auction.
    rows = [(f"a{i % 7}", 1.0, 0.5, "b", 1, 1.0, 2.0, "console", 3) for i in range(100)]
    df = spark.createDataFrame(rows, schema_of("bids"))
    df.write.parquet(f"{scratch}/bids.parquet")
    r = A.auction_summary_report(spark, scratch).collect()[0]
    assert (r.total_bids, r.total_auctions, r.avg_bids_per_auction) == (100, 7, 14)


def test_summary_of_empty_log(spark, scratch):
    df = spark.createDataFrame([], schema_of("bids"))
    df.write.parquet(f"{scratch}/bids.parquet")
    r = A.auction_summary_report(spark, scratch).collect()[0]
    assert (r.total_bids, r.total_auctions, r.total_item_types) == (0, 0, 0)
    assert r.max_bids_per_auction is None and r.avg_bids_per_auction is None


def test_export_refuses_existing_path(spark, sf001, scratch):
    out = f"{scratch}/out"
    first = A.export_bids_parquet(spark, sf001, out).collect()[0]
    assert first.rows_written == spark.read.parquet(f"{sf001}/bids.parquet").count()
    with pytest.raises(Exception):
        A.export_bids_parquet(spark, sf001, out)
    assert spark.read.parquet(out).count() == first.rows_written


def test_export_round_trip_is_the_same_bag(spark, odd, scratch):
    out = f"{scratch}/out"
    A.export_bids_parquet(spark, odd, out)
    back = spark.read.parquet(out)
    src = A.bids(spark, odd)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_distinct_bidders_estimate_within_five_percent(spark, odd):
    got = {r.itemtype: r.approx_bidders
           for r in A.distinct_bidders_per_type_approx(spark, odd).collect()}
    exact = run_sql("SELECT itemtype, count(DISTINCT bidder) AS n FROM bids GROUP BY itemtype", odd)
    for itemtype, n in zip(exact["itemtype"], exact["n"]):
        assert abs(got[itemtype] - n) <= 0.05 * n


def test_partitioned_export_prunes_on_read(spark, odd, scratch):
    out = f"{scratch}/by_type"
    r = A.export_bids_parquet(spark, odd, out, partition_by=("itemtype",)).collect()[0]
    assert r.rows_written == A.bids(spark, odd).count()
    back = spark.read.parquet(out).where("itemtype = 'console'")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "itemtype" in plan
    assert back.count() == A.bids(spark, odd).where("itemtype = 'console'").count()
