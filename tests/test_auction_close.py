"""Auctions are announced once, when they close, also across a restart."""

from datetime import datetime, timedelta

from tessera.streaming import auction_close as A

START = datetime(2024, 3, 1)


def _arrive(spark, folder, rows):
    """Bids made up for the test: (auction, days open, bid, bidtime, bidder, delay in days)."""
    found = []
    for auction, days, bid, at, bidder, delay in rows:
        found.append((auction, bid, at, bidder, 1, 1.0, 9.0, "camera", days, START + timedelta(days=at + delay),
                      START + timedelta(days=days)))
    spark.createDataFrame(found, A.ARRIVING_BIDS).coalesce(1).write.mode("append").parquet(folder)


def test_winners_late_bids_and_restart(spark, scratch):
    source, work = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, source, [("a", 1, 5.0, 0.1, "x", 0), ("a", 1, 7.0, 0.3, "z", 0), ("a", 1, 7.0, 0.3, "y", 0),
                            ("b", 7, 3.0, 0.5, "x", 0), ("a", 1, 7.0, 0.3, None, 0), ("a", 3, 1.0, 0.4, None, 0)])
    _arrive(spark, source, [("a", 1, 9.0, 0.5, "late", 1), ("a", 1, 2.0, 1.0, "on time", 0), ("c", 7, 1.0, 0.6, "x", 0)])
    assert A.close_auctions(spark, source, work).count() == 0
    # A week later nobody bids, but the clock moves on.
    quiet = [(None,) * 9 + (START + timedelta(days=n), START + timedelta(days=n + 7)) for n in (4,)]
    spark.createDataFrame(quiet, A.ARRIVING_BIDS).write.mode("append").parquet(source)
    first = {tuple(r) for r in A.close_auctions(spark, source, work).collect()}
    assert first == {("a", 1, 5, "y", 7.0), ("a", 3, 1, None, 1.0)}
    _arrive(spark, source, [("b", 7, 4.0, 6.9, "w", 0), ("d", 7, 4.0, 40.0, "w", -1)])
    spark.createDataFrame([(None,) * 9 + (START + timedelta(days=60), START + timedelta(days=67))], A.ARRIVING_BIDS) \
        .write.mode("append").parquet(source)
    rows = [tuple(r) for r in A.close_auctions(spark, source, work).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == first | {("b", 7, 2, "w", 4.0), ("c", 7, 1, "x", 1.0)}
    late = spark.read.parquet(f"{work}/late")
    assert sorted(r.bidder for r in late.collect()) == ["late", "w"]
    assert A.close_auctions(spark, source, work).count() == 4
